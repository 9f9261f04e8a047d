"""Build and test the models of a layer.

Layers exchange data only through stored files. Each table's receipt records the upstream writes it was
built from, so any process can detect a stale table from the lake alone.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from orecart.errors import ChecksFailed, ConfigError
from orecart.incremental.compaction import read_loads
from orecart.models.catalog import (
    CHECKS,
    Model,
    get_layer_checks,
    get_model,
    get_layer_models,
)
from orecart.operators.latest import deduplicate, fold_loads
from orecart.quality.checks import Check, run_checks
from orecart.quality.verdicts import GateResults
from orecart.schemas import SNAPSHOT_DATE, SOURCE_SCHEMAS, with_run_date
from orecart.session import map_concurrently, create_local_df, union_by_name
from orecart.sources.lake import BRONZE, GOLD, SILVER, Lake, lineage_metadata
from orecart.sources.notes import DatedMetadataStore
from orecart.tables import SHOP_TABLES, TableSpec

log = logging.getLogger(__name__)

COMMANDS = ("run", "test")
CHECK_RESULTS = "check_results"


@dataclass(frozen=True)
class RunReport:
    """The names of the tables that a run wrote, and the result rows of the checks that failed."""

    written: list[str] = field(default_factory=list)
    failed_checks: list[Row] = field(default_factory=list)

    def __add__(self, other: RunReport) -> RunReport:
        return RunReport(
            self.written + other.written, self.failed_checks + other.failed_checks
        )


def run_layer(
    lake: Lake,
    layer: str,
    run_date: date,
    commands: Sequence[str] = COMMANDS,
    tables: Sequence[TableSpec] = SHOP_TABLES,
    enforce_checks: bool = False,
) -> RunReport:
    """Execute ``commands`` in order for one layer and date: ``run`` builds its models, ``test`` checks them."""
    check_fn = partial(check_layer, lake, layer, [run_date], enforce_checks)
    return _run_commands(
        lake, get_layer_models(layer), run_date, commands, tables, check_fn
    )


def run_model(
    lake: Lake,
    model_name: str,
    run_date: date,
    commands: Sequence[str] = COMMANDS,
    tables: Sequence[TableSpec] = SHOP_TABLES,
    enforce_checks: bool = False,
) -> RunReport:
    """Like :func:`run_layer`, but for a single model using its stored inputs. No other table is written."""
    model_checks = [check for check in CHECKS.values() if check.table == model_name]
    check_fn = partial(check_only, lake, model_checks, [run_date], enforce_checks)
    return _run_commands(
        lake, [get_model(model_name)], run_date, commands, tables, check_fn
    )


def _run_commands(
    lake: Lake,
    models: Sequence[Model],
    run_date: date,
    commands: Sequence[str],
    tables: Sequence[TableSpec],
    check_fn: Callable[[], RunReport],
) -> RunReport:
    unknown = [command for command in commands if command not in COMMANDS]
    if unknown:
        raise ConfigError(
            f"unknown command(s) {', '.join(unknown)}; the commands are {', '.join(COMMANDS)}"
        )
    if (
        "run" in commands
        and models[0].layer == GOLD
        and GateResults(lake).holds_back(run_date)
    ):
        raise ChecksFailed(f"the silver of {run_date} has not passed the gate")
    reports = (
        (
            build_models(lake, models, [run_date], tables)
            if command == "run"
            else check_fn()
        )
        for command in commands
    )
    return sum(reports, RunReport())


def build_models(
    lake: Lake,
    models: Sequence[Model],
    days: Sequence[date],
    tables: Sequence[TableSpec] = SHOP_TABLES,
    only_stale: bool = False,
) -> RunReport:
    """Write ``models`` for ``days``, silver before gold, with one job per model regardless of the number of dates.

    A layer writes nothing unless all its inputs are complete.

    Args:
        only_stale: Skip partitions that are complete and were built from the current version of their inputs.
    """
    written = []
    for layer in (SILVER, GOLD):
        builds = [
            _ModelBuild(lake, model, days, tables, only_stale)
            for model in models
            if model.layer == layer
        ]
        map_concurrently(lake.spark, _ModelBuild.write, builds)
        written += [build.model.name for build in builds if build.days]
        if builds:
            map_concurrently(lake.spark, partial(_mark_ready, lake, layer), days)
    return RunReport(written=written)


def find_stale_dates(
    lake: Lake,
    models: Sequence[Model],
    days: Sequence[date],
    tables: Sequence[TableSpec] = SHOP_TABLES,
) -> list[date]:
    """Return the ``days`` on which any of ``models`` is missing, partially written or older than its inputs."""
    fresh_days = list(days)
    for model in models:
        stale_days = _ModelBuild(lake, model, fresh_days, tables, only_stale=True).days
        fresh_days = [day for day in fresh_days if day not in stale_days]
    return [day for day in days if day not in fresh_days]


def read_model(
    lake: Lake, model: Model, days: Sequence[date] | None = None
) -> DataFrame:
    """Read a stored model for ``days``, or for all complete dates, with ``snapshot_date`` as the first column."""
    table = lake.table(model.layer, model.name)
    days = table.dates() if days is None else days
    df = (
        table.read_dates(days)
        if days
        else create_local_df(lake.spark, [], with_run_date(model.schema))
    )
    return df.select(SNAPSHOT_DATE, *model.schema.names)


def check_layer(
    lake: Lake,
    layer: str,
    days: Sequence[date],
    enforce: bool = False,
    only_stale: bool = False,
) -> RunReport:
    """Run data quality checks on a layer's stored models and write the results to its ``check_results`` table.

    Failures are logged and returned. With ``enforce`` they also raise :class:`ChecksFailed`.
    """
    if not days:
        return RunReport()
    model_tables = [lake.table(layer, model.name) for model in get_layer_models(layer)]
    results_table = lake.table(layer, CHECK_RESULTS)
    pending_days = find_untested_dates(lake, layer, days) if only_stale else days
    if pending_days:
        table_dfs = {
            table.name: table.read_dates(pending_days) for table in model_tables
        }
        lineage = {day: lineage_metadata(day, *model_tables) for day in pending_days}
        results_table.write_dates(
            pending_days,
            run_checks(get_layer_checks(layer), table_dfs, pending_days),
            lineage,
        )
    return _report_check_results(results_table.read_dates(days), enforce)


def find_untested_dates(lake: Lake, layer: str, days: Sequence[date]) -> list[date]:
    """Return the built ``days`` that have no stored check results for the current version of the layer's models."""
    model_tables = [lake.table(layer, model.name) for model in get_layer_models(layer)]
    results_table = lake.table(layer, CHECK_RESULTS)
    return [
        day
        for day in days
        if not results_table.has_notes(day, lineage_metadata(day, *model_tables))
    ]


def check_only(
    lake: Lake, checks: Sequence[Check], days: Sequence[date], enforce: bool = False
) -> RunReport:
    """Like :func:`check_layer`, but only for ``checks``. Results are not stored, as they do not cover a full layer."""
    if not (checks and days):
        return RunReport()
    table_dfs = {
        name: lake.table(check.layer, name).read_dates(days)
        for check in checks
        for name in check.tables
    }
    return _report_check_results(run_checks(checks, table_dfs, days), enforce)


def apply_quality_gate(
    lake: Lake, days: Sequence[date], tables: Sequence[TableSpec] = SHOP_TABLES
) -> list[date]:
    """Refresh silver and its checks for ``days``, record the quality gate results, and return the blocked dates."""
    build_models(lake, get_layer_models(SILVER), days, tables, only_stale=True)
    failures = check_layer(lake, SILVER, days, only_stale=True).failed_checks
    failed_keys = {
        (row.snapshot_date, row.table_name, row.column_name, row.check_name)
        for row in failures
    }
    for day in days:
        labels = [
            label
            for label, check in CHECKS.items()
            if (day, check.table, check.column, check.name) in failed_keys
        ]
        GateResults(lake).record(day, labels)
    return sorted({row.snapshot_date for row in failures})


def _report_check_results(results_df: DataFrame, enforce: bool) -> RunReport:
    failures = sorted(results_df.filter(~col("passed")).collect())
    messages = [
        f"{r.table_name}.{r.column_name} {r.check_name} on {r.snapshot_date}: {r.failures}"
        for r in failures
    ]
    for message in messages:
        log.warning("check failed: %s", message)
    if failures and enforce:
        raise ChecksFailed("; ".join(messages))
    return RunReport(failed_checks=failures)


def is_ready(lake: Lake, layer: str, day: date) -> bool:
    """Return whether a run completed all of the layer's models for ``day`` and none has been modified since."""
    write_ids = _get_layer_write_ids(lake, layer, day)
    return write_ids is not None and write_ids == DatedMetadataStore(
        lake, layer, "ready"
    ).get(day)


def _get_layer_write_ids(lake: Lake, layer: str, day: date) -> dict[str, str] | None:
    receipts = {
        model.name: lake.table(layer, model.name).receipt(day)
        for model in get_layer_models(layer)
    }
    return (
        {name: receipt.write_id for name, receipt in receipts.items()}
        if all(receipts.values())
        else None
    )


def _mark_ready(lake: Lake, layer: str, day: date) -> None:
    if write_ids := _get_layer_write_ids(lake, layer, day):
        DatedMetadataStore(lake, layer, "ready").set(day, write_ids)


class _ModelBuild:
    """A planned write of one model. The constructor validates the inputs and selects the dates; nothing runs yet."""

    def __init__(
        self,
        lake: Lake,
        model: Model,
        days: Sequence[date],
        tables: Sequence[TableSpec],
        only_stale: bool,
    ):
        self.lake = lake
        self.model = model
        specs_by_name = {
            table.name: table for table in tables if model.input_layer == BRONZE
        }
        self.inputs = [
            specs_by_name.get(name, TableSpec(name)) for name in model.inputs
        ]
        self.target = lake.table(model.layer, model.name)
        versions = {
            table.name: self._input_versions(table, days) for table in self.inputs
        }
        self.notes = {
            day: {"inputs": {name: versions[name][day] for name in versions}}
            for day in days
        }
        self.days = [
            day
            for day in days
            if not (only_stale and self.target.has_notes(day, self.notes[day]))
        ]

    def write(self) -> None:
        if self.days:
            df = self.model.build(*map(self._input_rows, self.inputs))
            self.target.write_dates(
                self.days,
                df.select(*self.model.schema.names, SNAPSHOT_DATE),
                self.notes,
            )

    def _input_versions(
        self, table: TableSpec, days: Sequence[date]
    ) -> dict[date, str]:
        """Return a version string per date that changes whenever the model's input from ``table`` may have changed."""
        input_table = self.lake.table(self.model.input_layer, table.name)
        versions = {day: input_table.require(day).write_id for day in days}
        if table.incremental and days:
            history_hash = hashlib.sha256()
            for day, receipt in input_table.receipts(end=max(days)).items():
                history_hash.update(receipt.write_id.encode())
                versions[day] = history_hash.hexdigest()
        elif table.deduplicate:
            versions = {
                day: f"{write_id} deduplicated" for day, write_id in versions.items()
            }
        return versions

    def _input_rows(self, table: TableSpec) -> DataFrame:
        columns = self.model.inputs[table.name]
        if table.incremental:
            return union_by_name(
                fold_loads(
                    read_loads(self.lake, table, day, columns), table
                ).withColumn(SNAPSHOT_DATE, lit(day))
                for day in self.days
            )
        input_table = self.lake.table(self.model.input_layer, table.name)
        df = input_table.read_dates(self.days, columns, SOURCE_SCHEMAS.get(table.name))
        return deduplicate(df, table) if table.deduplicate else df
