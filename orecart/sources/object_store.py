"""Data lake layout for object stores without atomic directory renames, such as S3.

    <table>/year=YYYY/month=MM/day=DD/_writes/<number>/

Each partition write goes to a new version folder, with the manifest written last. Readers use the latest version that
has a valid manifest. No data is swapped or overwritten, so the previous version stays readable until the new one is
complete, even if the writer fails. This works with any Spark output committer.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orecart.schemas import SNAPSHOT_DATE
from orecart.session import map_concurrently
from orecart.sources.lake import MANIFEST_FILE, DatedTable, Lake, Metadata


class ObjectStoreLake(Lake):
    """A lake that replaces partitions by writing new versions."""

    def table(self, layer: str, name: str) -> DatedTable:
        return VersionedTable(self, layer, name)


class VersionedTable(DatedTable):
    """A table with versioned partitions. Files in the partition root, such as imported data, are the oldest version."""

    def location(self, day: date) -> str:
        complete_folders = (
            folder
            for folder in reversed(self._writes(day))
            if self._has_receipt(folder)
        )
        return next(complete_folders, self.path(day))

    def write_unmarked(self, day: date, rows: DataFrame) -> DataFrame:
        version = (
            max(
                (int(posixpath.basename(folder)) for folder in self._writes(day)),
                default=0,
            )
            + 1
        )
        folder = f"{self.path(day)}/_writes/{version:08d}"
        self._files.claim(self.path(day))
        self._files.claim(folder)
        rows.write.parquet(folder, compression="snappy")
        return self._read_folder(folder, rows.schema)

    def write_dates(
        self,
        days: Sequence[date],
        rows: DataFrame,
        metadata: Mapping[date, Metadata] | None = None,
    ) -> None:
        def write_partition(day: date) -> None:
            self.write(
                day,
                rows.filter(col(SNAPSHOT_DATE) == day).drop(SNAPSHOT_DATE),
                (metadata or {}).get(day),
            )

        map_concurrently(self.spark, write_partition, days)

    def mark_complete(
        self,
        day: date,
        schema: StructType,
        metadata: Metadata | None = None,
        rows: int | None = None,
    ) -> None:
        """Commit the partition's latest version with its row count, and delete older versions created by this run."""
        *older, latest = self._writes(day) or [self.path(day)]
        self._store_receipt(
            day,
            latest,
            schema,
            metadata,
            self._read_folder(latest, schema).count() if rows is None else rows,
        )
        for folder in older:
            self._files.remove_own(folder)

    def leftovers(self) -> list[str]:
        superseded = []
        for day in self.dates():
            if (current := self.location(day)) != self.path(day):
                superseded += self._files.glob(f"{self.path(day)}/[^_]*")
                superseded += [
                    folder for folder in self._writes(day) if folder < current
                ]
        return super().leftovers() + superseded

    def _writes(self, day: date) -> list[str]:
        return self._files.glob(f"{self.path(day)}/_writes/[0-9]*")

    def _has_receipt(self, folder: str) -> bool:
        return bool(self._files.read_json(f"{folder}/{MANIFEST_FILE}"))

    def _void_receipt(self, day: date) -> None:
        # Invalidate oldest first so that a superseded version never becomes visible again.
        for folder in filter(self._has_receipt, [self.path(day), *self._writes(day)]):
            self._files.write_json(f"{folder}/{MANIFEST_FILE}", None)
