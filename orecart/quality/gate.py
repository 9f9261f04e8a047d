"""Quality gate: publish gold only for run dates that pass the silver tests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from orecart.models.catalog import get_layer_models
from orecart.plans.backfill import find_buildable_dates
from orecart.plans.layers import build_models, is_ready, apply_quality_gate
from orecart.quality.verdicts import GateResults
from orecart.schemas import SNAPSHOT_DATE
from orecart.session import create_local_df
from orecart.sources.lake import GOLD, Lake
from orecart.tables import SHOP_TABLES, TableSpec

GATE_REPORT = (
    f"{SNAPSHOT_DATE} date, failed_checks string, published boolean, served_date date"
)


def publish_passing_dates(
    lake: Lake,
    start: date | None = None,
    end: date | None = None,
    tables: Sequence[TableSpec] = SHOP_TABLES,
) -> list[date]:
    """Stage and test every ingested date in the range, build gold for those that pass, and return them.

    A failed date is blocked for all jobs: no gold is built and existing gold is not served until the date is
    re-ingested and passes. Readers fall back to the last good date. Test results are persisted for every date.
    """
    days = find_buildable_dates(lake, start, end)
    blocked_dates = apply_quality_gate(lake, days, tables)
    passing_dates = [day for day in days if day not in blocked_dates]
    build_models(lake, get_layer_models(GOLD), passing_dates, tables, only_stale=True)
    return passing_dates


def gate_report(lake: Lake) -> DataFrame:
    """Return each evaluated date's failed checks, whether it is published, and the date served to readers."""
    rows, served_date = [], None
    for day, failed_checks in GateResults(lake).failed_checks().items():
        if not failed_checks and is_ready(lake, GOLD, day):
            served_date = day
        rows.append((day, ",".join(failed_checks), served_date == day, served_date))
    return create_local_df(lake.spark, rows, GATE_REPORT)
