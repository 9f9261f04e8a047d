"""Read source tables delivered as Parquet exports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from orecart.tables import TableSpec


class Source(Protocol):
    """Interface for reading a source table as a DataFrame."""

    def read(self, table: TableSpec, since: datetime | None = None) -> DataFrame:
        """Read all rows and columns of ``table``, preserving the source types.

        Args:
            since: A hint that the caller will keep only rows after this timestamp. A source may use it
                to partition the read, but the caller is responsible for filtering.
        """


@dataclass(frozen=True)
class ParquetSource:
    """A source that reads each table from ``<folder>/<table>.parquet``, either a file or a directory.

    Attributes:
        file_names: File name overrides, without the extension, keyed by table name.
    """

    spark: SparkSession
    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)

    def read(self, table: TableSpec, since: datetime | None = None) -> DataFrame:
        return self.spark.read.parquet(
            f"{self.folder}/{self.file_names.get(table.name, table.name)}.parquet"
        )
