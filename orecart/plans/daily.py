"""Run the full pipeline for one date: source to bronze to silver to gold."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from orecart.errors import ChecksFailed
from orecart.models.catalog import get_layer_models
from orecart.plans.ingest import ingest_tables
from orecart.plans.layers import (
    RunReport,
    build_models,
    check_layer,
    apply_quality_gate,
)
from orecart.quality.verdicts import GateResults
from orecart.session import run_concurrently
from orecart.sources.exports import Source
from orecart.sources.lake import GOLD, SILVER, Lake
from orecart.tables import SHOP_TABLES, TableSpec


def run_day(
    lake: Lake,
    source: Source,
    run_date: date,
    tables: Sequence[TableSpec] = SHOP_TABLES,
    resume: bool = False,
    enforce_checks: bool = False,
) -> RunReport:
    """Ingest, build and test ``run_date`` in the lake's environment. A failed layer stops the downstream ones.

    The run never reads the system clock or writes other dates, so any date can be rerun at any time.

    Args:
        resume: Resume an interrupted run: keep the tables that are complete and up to date, and write
            only the rest. Otherwise the date is overwritten in every layer.
        enforce_checks: Stop the run on a failed data quality check. Otherwise failures are only reported,
            unless the quality gate has already evaluated the date, in which case it must pass again.
    """
    pending_tables = [
        table
        for table in tables
        if not (resume and lake.bronze(table.name).receipt(run_date))
    ]
    ingest_report = ingest_tables(lake, source, run_date, pending_tables)
    ingest_report.raise_on_failure()
    return RunReport(written=ingest_report.landed) + build_day(
        lake, run_date, tables, resume, enforce_checks
    )


def build_day(
    lake: Lake,
    run_date: date,
    tables: Sequence[TableSpec] = SHOP_TABLES,
    resume: bool = False,
    enforce_checks: bool = False,
) -> RunReport:
    """Build and test silver and gold for an ingested date; see :func:`run_day`."""

    def build(layer: str) -> RunReport:
        return build_models(
            lake, get_layer_models(layer), [run_date], tables, only_stale=resume
        )

    def check(layer: str) -> RunReport:
        return check_layer(lake, layer, [run_date], enforce_checks, only_stale=resume)

    silver_report = build(SILVER)
    if apply_quality_gate(lake, GateResults(lake).judged([run_date]), tables):
        raise ChecksFailed(f"the silver of {run_date} has not passed the gate")
    if enforce_checks:
        return silver_report + check(SILVER) + build(GOLD) + check(GOLD)
    # Unenforced checks only report failures, so they do not need to block the gold build.
    silver_check_report, gold_report = run_concurrently(
        lake.spark, lambda: check(SILVER), lambda: build(GOLD) + check(GOLD)
    )
    return silver_report + silver_check_report + gold_report
