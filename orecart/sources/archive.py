"""Read historical loads in place as bronze tables, without copying them into the lake.

An archive is a read-only table containing multiple loads, identified by ``snapshot_date``.
A partition ingested into the lake takes precedence over the archived rows for that date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from orecart.schemas import SNAPSHOT_DATE
from orecart.session import map_concurrently
from orecart.sources.lake import (
    BRONZE,
    DatedTable,
    Lake,
    WriteManifest,
    normalize_layer_name,
    run_dates,
)
from orecart.sources.object_store import VersionedTable


@dataclass(frozen=True)
class Archive:
    """Complete loads of one source table and their run dates."""

    rows: DataFrame
    days: Sequence[date]

    @classmethod
    def of_loads(cls, df: DataFrame) -> Archive:
        """Create an archive of all loads in ``df``, which must have a ``snapshot_date`` column."""
        return cls(df, run_dates(df))

    @classmethod
    def of_snapshot(cls, df: DataFrame, day: date) -> Archive:
        """Create an archive from a single snapshot taken on ``day``."""
        return cls(df.withColumn(SNAPSHOT_DATE, lit(day)), [day])


class ArchivedLake(Lake):
    """A lake whose bronze tables also include the dates in ``archives``, keyed by table name."""

    def __init__(self, lake: Lake, archives: Mapping[str, Archive]):
        super().__init__(
            lake.spark, lake.root, lake.environment, lake.domain, lake.attempt
        )
        self.archives = archives
        self._stored = lake

    def table(self, layer: str, name: str) -> DatedTable:
        base_table = self._stored.table(layer, name)
        if normalize_layer_name(layer) != BRONZE or name not in self.archives:
            return base_table
        table_cls = (
            _ArchivedVersionedTable
            if isinstance(base_table, VersionedTable)
            else _ArchivedTable
        )
        return table_cls(self, name, self.archives[name])


def with_earlier_loads(lake: Lake, loads: Mapping[str, DataFrame]) -> ArchivedLake:
    """Wrap ``lake`` so that bronze includes every date in ``loads``, keyed by table name."""
    return ArchivedLake(
        lake,
        dict(
            zip(loads, map_concurrently(lake.spark, Archive.of_loads, loads.values()))
        ),
    )


class _ArchivedTable(DatedTable):
    def __init__(self, lake: Lake, name: str, archive: Archive):
        super().__init__(lake, BRONZE, name)
        self._rows = archive.rows
        self._days = set(archive.days)
        self._schema = StructType(
            [column for column in archive.rows.schema if column.name != SNAPSHOT_DATE]
        )

    def receipt(self, day: date) -> WriteManifest | None:
        if self._is_archived(day):
            return WriteManifest(f"archive-{day}", self._schema.jsonValue(), attempt=0)
        return super().receipt(day)

    def folder_dates(
        self, start: date | None = None, end: date | None = None
    ) -> list[date]:
        archived_dates = {
            day for day in self._days if (start or date.min) <= day <= (end or date.max)
        }
        return sorted(archived_dates.union(super().folder_dates(start, end)))

    def file_schema(self, day: date) -> StructType:
        return self._schema if self._is_archived(day) else super().file_schema(day)

    def read(self, day: date) -> DataFrame:
        return (
            self._loads([day]).drop(SNAPSHOT_DATE)
            if self._is_archived(day)
            else super().read(day)
        )

    def scans(self, schemas: Mapping[date, StructType]) -> list[DataFrame]:
        archived_dates = [day for day in schemas if self._is_archived(day)]
        lake_scans = super().scans(
            {
                day: schema
                for day, schema in schemas.items()
                if day not in archived_dates
            }
        )
        return (
            [self._loads(archived_dates), *lake_scans] if archived_dates else lake_scans
        )

    def _is_archived(self, day: date) -> bool:
        return day in self._days and not self._files.exists(self.path(day))

    def _loads(self, days: Sequence[date]) -> DataFrame:
        return self._rows.filter(col(SNAPSHOT_DATE).isin(*days))


class _ArchivedVersionedTable(_ArchivedTable, VersionedTable):
    """A table that combines an archive with versioned partitions on an object store."""

    def _is_archived(self, day: date) -> bool:
        return day in self._days and not self._has_receipt(self.location(day))
