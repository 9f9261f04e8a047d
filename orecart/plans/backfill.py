"""Build and test silver and gold for a range of run dates, each from its own bronze data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import StructType

from orecart.errors import BuildFailed
from orecart.models.catalog import (
    MODELS,
    Model,
    get_layer_checks,
    get_layer_models,
    with_inline_staging,
)
from orecart.plans.layers import (
    CHECK_RESULTS,
    build_models,
    check_layer,
    check_only,
    apply_quality_gate,
    find_stale_dates,
    find_untested_dates,
)
from orecart.quality.verdicts import GateResults
from orecart.schemas import SNAPSHOT_DATE
from orecart.session import create_local_df, union_by_name, run_concurrently
from orecart.sources.lake import BRONZE, GOLD, SILVER, Lake
from orecart.sources.notes import DatedMetadataStore
from orecart.tables import SHOP_TABLES, TableSpec

log = logging.getLogger(__name__)

# Enough dates per job to saturate a cluster, but few enough that an interruption loses little work.
DATES_PER_JOB = 32
# Stored failure reasons are truncated to this length; the log has the full error.
MAX_REASON_LENGTH = 1000


@dataclass
class BackfillReport:
    """The outcome of a backfill for each date.

    Attributes:
        up_to_date: Dates that needed no work.
        waiting: Skipped dates, mapped to their missing bronze tables.
        refused: Dates whose gold build was blocked by the quality gate.
        failed_checks: Result rows of the failed data quality checks. They do not stop the backfill.
    """

    built: list[date] = field(default_factory=list)
    up_to_date: list[date] = field(default_factory=list)
    waiting: dict[date, list[str]] = field(default_factory=dict)
    refused: list[date] = field(default_factory=list)
    failed: dict[date, Exception] = field(default_factory=dict)
    failed_checks: list[Row] = field(default_factory=list)

    def raise_on_failure(self) -> None:
        """Raise :class:`BuildFailed` if any date failed."""
        if self.failed:
            days = ", ".join(map(str, self.failed))
            raise BuildFailed(f"could not build {days}") from next(
                iter(self.failed.values())
            )


def find_missing_inputs(
    lake: Lake, start: date | None = None, end: date | None = None
) -> dict[date, list[str]]:
    """Map each date in the range that has at least one silver input to the inputs it is missing."""
    input_names = [name for model in get_layer_models(SILVER) for name in model.inputs]
    dates_by_input = {
        name: set(lake.bronze(name).dates(start, end)) for name in input_names
    }
    days = sorted(set().union(*dates_by_input.values()))
    return {
        day: [name for name in input_names if day not in dates_by_input[name]]
        for day in days
    }


def find_buildable_dates(
    lake: Lake, start: date | None = None, end: date | None = None
) -> list[date]:
    """Return the dates in the range for which every silver input has been ingested, oldest first."""
    return [
        day
        for day, missing in find_missing_inputs(lake, start, end).items()
        if not missing
    ]


def backfill(
    lake: Lake,
    start: date | None = None,
    end: date | None = None,
    models: Sequence[Model] = MODELS,
    tables: Sequence[TableSpec] = SHOP_TABLES,
    force: bool = False,
    test: bool = True,
) -> BackfillReport:
    """Bring ``models`` up to date for every ingested date from ``start`` through ``end``.

    Rerunning after an interruption completes the remaining work.

    Args:
        force: Also rebuild up-to-date dates. Needed after a model has changed.
        test: Also run the data quality checks. Results are stored for each layer that ``models`` fully cover.
    """
    return build_dates(
        lake, find_missing_inputs(lake, start, end), models, tables, force, test
    )


def rebuild_stale(lake: Lake, tables: Sequence[TableSpec] = SHOP_TABLES) -> None:
    """Rebuild existing partitions that are older than their inputs. Unlike a backfill, this adds no new dates."""
    for model in MODELS:
        days = set(lake.table(model.layer, model.name).folder_dates())
        variants = (
            [model] if model.layer == SILVER else [model, with_inline_staging(model)]
        )
        for variant in variants:
            buildable = days.intersection(
                *(
                    lake.table(variant.input_layer, name).dates()
                    for name in variant.inputs
                )
            )
            build_models(lake, [variant], sorted(buildable), tables, only_stale=True)
            days -= buildable


def build_dates(
    lake: Lake,
    missing_inputs: dict[date, list[str]],
    models: Sequence[Model] = MODELS,
    tables: Sequence[TableSpec] = SHOP_TABLES,
    force: bool = False,
    test: bool = True,
) -> BackfillReport:
    """Build and test the dates from :func:`find_missing_inputs` that have all their inputs.

    Dates are built in batches. A failed batch is split and retried to isolate the bad date, which is
    recorded in :func:`get_build_failures` and does not block the other dates.
    """
    buildable = [day for day, names in missing_inputs.items() if not names]
    failure_store = get_build_failures(lake)
    pending = set(
        buildable if force else find_stale_dates(lake, models, buildable, tables)
    )
    for layer in (SILVER, GOLD):
        if test and _covers_layer(models, layer):
            pending.update(
                find_untested_dates(
                    lake, layer, [day for day in buildable if day not in pending]
                )
            )
    report = BackfillReport(
        up_to_date=[day for day in buildable if day not in pending],
        waiting={day: names for day, names in missing_inputs.items() if names},
    )
    for day, names in report.waiting.items():
        log.warning("skipping %s: bronze lacks %s", day, ", ".join(names))

    batches = [
        sorted(pending)[offset : offset + DATES_PER_JOB]
        for offset in range(0, len(pending), DATES_PER_JOB)
    ]
    while batches:
        days = batches.pop(0)
        try:
            blocked_days, failed_checks = _build_batch(
                lake, models, days, tables, force, test
            )
        except Exception as error:
            if len(days) > 1:
                batches[:0] = _parts(lake, models, days)
            else:
                log.exception("could not build %s", days[0])
                report.failed[days[0]] = error
                failure_store.set(
                    days[0], f"{type(error).__name__}: {error}"[:MAX_REASON_LENGTH]
                )
        else:
            report.built += [day for day in days if day not in blocked_days]
            report.refused += blocked_days
            report.failed_checks += failed_checks
    report.failed = dict(sorted(report.failed.items()))
    if _covers_layer(models, GOLD):
        for day in (failure_store.all().keys() & buildable) - report.failed.keys():
            failure_store.set(day, None)
    return report


def get_build_failures(lake: Lake) -> DatedMetadataStore:
    """Return the store of failure reasons for dates whose last build failed."""
    return DatedMetadataStore(lake, SILVER, "failures")


def summarize_checks(lake: Lake) -> DataFrame:
    """Return the stored ``failures`` and the ``state`` of every check for every fully ingested date.

    The state is ``passed``, ``failed``, or ``not_built`` if the date's last build failed or has not run.
    """
    days = find_buildable_dates(lake)
    build_failures = get_build_failures(lake).all()
    key_cols = [SNAPSHOT_DATE, "table_name", "column_name", "check_name"]
    result_dfs = []
    untested_rows = []
    for layer in (SILVER, GOLD):
        results_table = lake.table(layer, CHECK_RESULTS)
        tested_days = [
            day
            for day in results_table.dates()
            if day in days and day not in build_failures
        ]
        result_dfs += (
            [results_table.read_dates(tested_days).select(*key_cols, "failures")]
            if tested_days
            else []
        )
        for check in get_layer_checks(layer):
            untested_rows += [
                (day, check.table, check.column, check.name, None)
                for day in days
                if day not in tested_days
            ]
    schema = f"{SNAPSHOT_DATE} date, table_name string, column_name string, check_name string, failures bigint"
    state = (
        when(isnull("failures"), "not_built")
        .when(col("failures") == 0, "passed")
        .otherwise("failed")
    )
    return union_by_name(
        [create_local_df(lake.spark, untested_rows, schema), *result_dfs]
    ).withColumn("state", state)


def _covers_layer(models: Sequence[Model], layer: str) -> bool:
    return {model.name for model in get_layer_models(layer)} <= {
        model.name for model in models
    }


def _parts(lake: Lake, models: Sequence[Model], days: list[date]) -> list[list[date]]:
    """Split a failed batch by isolating each date with missing columns, or bisect it if there are none."""
    invalid_days = [
        day
        for day in days
        if any(_has_missing_columns(lake, model, day) for model in models)
    ]
    if not invalid_days:
        return [days[: len(days) // 2], days[len(days) // 2 :]]
    remaining_days = [day for day in days if day not in invalid_days]
    return [[day] for day in invalid_days] + (
        [remaining_days] if remaining_days else []
    )


def _has_missing_columns(lake: Lake, model: Model, day: date) -> bool:
    """Return whether a bronze schema recorded for ``day`` is missing a column that ``model`` reads."""
    receipts = {
        name: lake.bronze(name).receipt(day)
        for name in model.inputs
        if model.input_layer == BRONZE
    }
    bronze_columns = {
        name: StructType.fromJson(receipt.schema).names
        for name, receipt in receipts.items()
        if receipt
    }
    return any(
        set(model.inputs[name]) - set(columns)
        for name, columns in bronze_columns.items()
    )


def _build_batch(
    lake: Lake,
    models: Sequence[Model],
    days: Sequence[date],
    tables: Sequence[TableSpec],
    force: bool,
    test: bool,
) -> tuple[list[date], list[Row]]:
    """Build one batch and return the dates blocked by the quality gate, along with the failed checks."""
    model_names = {model.name for model in models}

    def build_layer(layer: str, layer_days: Sequence[date]) -> None:
        build_models(
            lake,
            [model for model in models if model.layer == layer],
            layer_days,
            tables,
            only_stale=not force,
        )

    def run_layer_checks(layer: str, layer_days: Sequence[date]) -> list[Row]:
        if not test:
            return []
        if _covers_layer(models, layer):
            return check_layer(lake, layer, layer_days, only_stale=True).failed_checks
        return check_only(
            lake,
            [check for check in get_layer_checks(layer) if check.tables <= model_names],
            layer_days,
        ).failed_checks

    build_layer(SILVER, days)
    blocked_days = apply_quality_gate(lake, GateResults(lake).judged(days), tables)

    def build_and_check_gold() -> list[Row]:
        allowed_days = [day for day in days if day not in blocked_days]
        build_layer(GOLD, allowed_days)
        return run_layer_checks(GOLD, allowed_days)

    silver_failures, gold_failures = run_concurrently(
        lake.spark, lambda: run_layer_checks(SILVER, days), build_and_check_gold
    )
    return blocked_days, silver_failures + gold_failures
