"""Register gold tables in the Spark catalog so they can be queried without a path or run date."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql.types import StructType

from orecart.errors import ConfigError
from orecart.models.catalog import get_layer_models
from orecart.quality.verdicts import GateResults
from orecart.schemas import SNAPSHOT_DATE
from orecart.sources.lake import GOLD, DatedTable, Lake

MODEL_SCHEMAS = {model.name: model.schema for model in get_layer_models(GOLD)}


class GoldCatalog:
    """A database that exposes each served gold table as:

    * ``<table>_history``, an external table over all complete run dates, partitioned by ``snapshot_date``;
    * ``<table>``, a view of the latest run date common to all served models;
    * ``<table>_as_of_YYYYMMDD``, an on-demand view of the latest run date as of that day.

    No data is copied. Partitions that are incomplete or failed the quality gate are not registered.

    Args:
        tables: Names of the gold models and marts to serve. A mart is registered once it has a servable partition.
    """

    def __init__(
        self,
        lake: Lake,
        database: str | None = None,
        tables: Sequence[str] = tuple(MODEL_SCHEMAS),
    ):
        self.lake = lake
        self.spark = lake.spark
        self.database = _validate_identifier(
            database or re.sub(r"\W", "_", f"{lake.environment}_gold")
        )
        self.tables = [_validate_identifier(name) for name in tables]

    def publish(self) -> None:
        """Create missing catalog objects, sync partitions and update the views. Call this after each run."""
        database_location = _quote_literal(self.lake.control_path(GOLD, "catalog"))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {database_location}"
        )
        rejected_dates = GateResults(self.lake).refused()
        servable_dates = {
            name: set(self.lake.gold(name).dates()) - rejected_dates
            for name in self.tables
        }
        tables_to_publish = [
            name
            for name in self.tables
            if servable_dates[name] or name in MODEL_SCHEMAS
        ]
        for name in tables_to_publish:
            table = self.lake.gold(name)
            days = servable_dates[name]
            self._create_history(
                table, MODEL_SCHEMAS.get(name) or table.read(max(days)).schema
            )
            self._register_dates(table, days)
        for name in tables_to_publish:
            self._define_view(
                name, name, _resolve_served_date(name, servable_dates, date.max)
            )

    def publish_as_of(self, name: str, day: date) -> str:
        """Create a point-in-time view of a published table as of ``day`` and return the view name."""
        view = f"{_validate_identifier(name)}_as_of_{day:%Y%m%d}"
        registered = {
            table: self._listed_dates(table)
            for table in self.tables
            if table == name or table in MODEL_SCHEMAS
        }
        self._define_view(view, name, _resolve_served_date(name, registered, day))
        return view

    def history(self, name: str) -> str:
        """Return the qualified name of the history table for ``name``."""
        return f"{self.database}.{name}_history"

    def _create_history(self, table: DatedTable, schema: StructType) -> None:
        columns = ", ".join(
            f"{_quote_identifier(column.name)} {column.dataType.simpleString()}"
            for column in schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.history(table.name)} ({columns}, {SNAPSHOT_DATE} DATE) "
            f"USING parquet PARTITIONED BY ({SNAPSHOT_DATE}) LOCATION {_quote_literal(table.root)}"
        )

    def _listed_dates(self, name: str) -> set[date]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.history(name)}").collect()
        return {date.fromisoformat(row[0].partition("=")[2]) for row in partitions}

    def _register_dates(self, table: DatedTable, servable: set[date]) -> None:
        history = self.history(table.name)
        registered = self._listed_dates(table.name)
        locations = {day: table.location(day) for day in servable}
        for day in servable & registered:
            if locations[day] != table.path(day):
                self.spark.sql(
                    f"ALTER TABLE {history} {_partition_clause(day)} SET LOCATION {_quote_literal(locations[day])}"
                )
        if servable - registered:
            new_partitions = " ".join(
                f"{_partition_clause(day)} LOCATION {_quote_literal(locations[day])}"
                for day in servable - registered
            )
            self.spark.sql(f"ALTER TABLE {history} ADD IF NOT EXISTS {new_partitions}")
        if registered - servable:
            # The table is external, so dropping partitions removes them from the catalog without deleting their files.
            self.spark.sql(
                f"ALTER TABLE {history} DROP IF EXISTS {', '.join(map(_partition_clause, registered - servable))}"
            )
        self.spark.catalog.refreshTable(history)

    def _define_view(self, view: str, name: str, day: date | None) -> None:
        predicate = f"{SNAPSHOT_DATE} = DATE '{day}'" if day else "false"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.database}.{view} AS "
            f"SELECT {SNAPSHOT_DATE}, * EXCEPT ({SNAPSHOT_DATE}) FROM {self.history(name)} WHERE {predicate}"
        )


def _resolve_served_date(
    name: str, dates: Mapping[str, set[date]], as_of: date
) -> date | None:
    """Return the date to serve. Models use their latest common date so they can be joined; marts never use a later one."""
    model_dates = [dates[table] for table in dates if table in MODEL_SCHEMAS] or [
        dates[name]
    ]
    latest_common_date = max(
        (day for day in set.intersection(*model_dates) if day <= as_of),
        default=date.min,
    )
    return max((day for day in dates[name] if day <= latest_common_date), default=None)


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ConfigError(
            f"a name in the catalog may hold only letters, digits and '_'; got {name!r}"
        )
    return name


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(day: date) -> str:
    return f"PARTITION ({SNAPSHOT_DATE} = DATE '{day}')"
