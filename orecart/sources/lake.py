"""Data lake layout: one Parquet partition per environment, layer, table and run date.

    <layer root>/<domain>/<table>/year=YYYY/month=MM/day=DD/

A partition is complete only once it has a manifest, which is written after the data. Overwriting a
partition also replaces its manifest, so a partial write is never treated as complete.
"""

from __future__ import annotations

import logging
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit, lpad, make_date
from pyspark.sql.types import IntegerType, StructType

from orecart.errors import ConfigError, ConflictingTypes, MissingSnapshot
from orecart.functions.conversion import cast_columns
from orecart.schemas import SNAPSHOT_DATE, extend_schema, require_columns
from orecart.session import (
    avoid_write_sorts,
    map_concurrently,
    clone_session,
    union_by_name,
)
from orecart.sources.files import FileSystem
from orecart.tables import validate_folder_name

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")
DEFAULT_ENVIRONMENT = "dev"
# Folder name that identifies the source system.
DEFAULT_DOMAIN = "postgres_ecommerce_db"

DATE_PARTS = ("year", "month", "day")
MANIFEST_FILE = "_RECEIPT.json"
EXPIRY_MARKER = "_EXPIRED"

# Let Spark compute counts from Parquet footers. Only the DataSource V2 reader supports this pushdown.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "",
}

# JSON-serializable metadata that a job stores in a manifest.
Metadata = Mapping[str, Any]


def partition_path(day: date) -> str:
    """Return the zero-padded partition path for a run date."""
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def date_parts(date_col: Column) -> dict[str, Column]:
    """Return the partition columns for ``date_col`` as strings, because Spark does not zero-pad numbers."""
    parts = {
        "year": (F.year(date_col), 4),
        "month": (F.month(date_col), 2),
        "day": (dayofmonth(date_col), 2),
    }
    return {
        name: lpad(value.cast("string"), width, "0")
        for name, (value, width) in parts.items()
    }


def with_date_parts(rows: DataFrame) -> DataFrame:
    """Replace ``snapshot_date`` with the partition columns."""
    _reject_date_parts(name for name in rows.columns if name != SNAPSHOT_DATE)
    return rows.withColumns(date_parts(col(SNAPSHOT_DATE))).drop(SNAPSHOT_DATE)


def read_dated_folders(
    spark: SparkSession, root: str, schema: StructType, folders: Sequence[str] = ()
) -> DataFrame:
    """Read the given partitions under ``root``, or all of them, deriving ``snapshot_date`` from their paths."""
    _reject_date_parts(schema.names)
    reader = spark.read.schema(
        extend_schema(schema, **dict.fromkeys(DATE_PARTS, IntegerType()))
    )
    df = reader.option("basePath", root).parquet(*(folders or [root]))
    return df.withColumn(SNAPSHOT_DATE, make_date(*DATE_PARTS)).drop(*DATE_PARTS)


def _find_date_part_conflicts(columns: Iterable[str]) -> list[str]:
    return [name for name in columns if name.lower() in (*DATE_PARTS, SNAPSHOT_DATE)]


def _reject_date_parts(columns: Iterable[str]) -> None:
    if conflicts := _find_date_part_conflicts(columns):
        raise ConfigError(
            f"column(s) {', '.join(conflicts)} clash with the date folders; use one date at a time"
        )


def run_dates(rows: DataFrame) -> list[date]:
    """Collect the distinct ``snapshot_date`` values of ``rows``, oldest first (at most one per calendar day)."""
    return sorted(row[0] for row in rows.select(SNAPSHOT_DATE).distinct().collect())


def group_dates_by_schema(schemas: Mapping[date, StructType]) -> list[list[date]]:
    """Group dates that have the same column names and types."""
    dates_by_schema = defaultdict(list)
    for day, schema in schemas.items():
        dates_by_schema[schema.simpleString()].append(day)
    return list(dates_by_schema.values())


def normalize_layer_name(layer: str) -> str:
    """Trim, lowercase and validate a layer name."""
    name = layer.strip().lower()
    if name not in LAYERS:
        raise ConfigError(
            f"unknown layer {layer!r}; the layers are {', '.join(LAYERS)}"
        )
    return name


@dataclass(frozen=True)
class WriteManifest:
    """Record of a completed write to one date partition.

    Attributes:
        write_id: Unique per write, so downstream layers can detect that they are stale.
        schema: The written schema, in Spark's JSON format.
        attempt: The scheduler's attempt number for the run date.
        notes: Metadata from the writing job, such as its inputs or watermark.
        rows: The row count, if computed. Extracts always record one.
    """

    write_id: str
    schema: dict
    attempt: int
    notes: dict[str, Any] = field(default_factory=dict)
    rows: int | None = None


class Lake:
    """The bronze, silver and gold layers of one environment.

    Args:
        root: A base path with a subfolder per environment and layer, or a template such as
            ``s3a://{environment}-shop-{layer}`` for one bucket per environment and layer.
        attempt: The scheduler's attempt number, recorded with every write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        environment: str = DEFAULT_ENVIRONMENT,
        domain: str = DEFAULT_DOMAIN,
        attempt: int = 1,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.environment = validate_folder_name(
            "an environment", environment.strip().lower()
        )
        self.domain = validate_folder_name("a domain", domain)
        self.attempt = attempt
        self._template = (
            self.root if "{" in self.root else self.root + "/{environment}/{layer}"
        )
        if "{environment}" not in self._template or "{layer}" not in self._template:
            raise ConfigError(
                f"the root template {root!r} must name both {{environment}} and {{layer}}"
            )

    def layer_root(self, layer: str) -> str:
        """Return the root folder or bucket of a layer in this environment."""
        return self._template.format(
            environment=self.environment, layer=normalize_layer_name(layer)
        )

    def table_path(self, layer: str, name: str) -> str:
        """Return the folder that contains all partitions of a table."""
        return f"{self.layer_root(layer)}/{self.domain}/{validate_folder_name('a table', name)}"

    def control_path(self, layer: str, name: str) -> str:
        """Return a path for a layer's control files, such as progress state and arrival notifications."""
        return f"{self.layer_root(layer)}/control/{self.domain}/{name}"

    def files(self, layer: str) -> FileSystem:
        """Return a layer's file system, which may differ between layers."""
        return FileSystem(self.spark, self.layer_root(layer))

    def table(self, layer: str, name: str) -> DatedTable:
        """Return a handle to a table, which need not exist yet."""
        return DatedTable(self, layer, name)

    def bronze(self, name: str) -> DatedTable:
        return self.table(BRONZE, name)

    def silver(self, name: str) -> DatedTable:
        return self.table(SILVER, name)

    def gold(self, name: str) -> DatedTable:
        return self.table(GOLD, name)

    def quarantine(self, name: str) -> DatedTable:
        """Return the quarantine table for rows rejected from the silver table ``name``."""
        return self.silver(f"quarantine_{name}")


class DatedTable:
    """A table in one layer, partitioned by run date."""

    def __init__(self, lake: Lake, layer: str, name: str):
        self.lake = lake
        self.spark = lake.spark
        self.layer = normalize_layer_name(layer)
        self.name = name
        self.root = lake.table_path(layer, name)
        self._files = lake.files(layer)

    def folder(self, day: date) -> str:
        """Return the partition path relative to the layer root."""
        return f"{self.lake.domain}/{self.name}/{partition_path(day)}"

    def path(self, day: date) -> str:
        return f"{self.root}/{partition_path(day)}"

    def location(self, day: date) -> str:
        """Return the folder that contains the partition's current data files and manifest."""
        return self.path(day)

    def receipt(self, day: date) -> WriteManifest | None:
        """Return the partition's manifest, or None if the partition is missing or incomplete."""
        manifest_json = self._files.read_json(self._receipt_path(day))
        return WriteManifest(**manifest_json) if manifest_json else None

    def require(self, day: date) -> WriteManifest:
        """Return the partition's manifest, or raise :class:`MissingSnapshot`."""
        manifest = self.receipt(day)
        if manifest is None:
            raise MissingSnapshot(
                f"{self.layer} table {self.name} is not complete for {day}"
            )
        return manifest

    def has_notes(self, day: date, metadata: Metadata) -> bool:
        """Return whether the partition is complete and has this ``metadata``, e.g. from :func:`lineage_metadata`."""
        manifest = self.receipt(day)
        return manifest is not None and manifest.notes == metadata

    def folder_dates(
        self, start: date | None = None, end: date | None = None
    ) -> list[date]:
        """List the dates from ``start`` through ``end`` that have a partition folder, complete or not."""
        paths = self._files.glob(f"{self.root}/year=*/month=*/day=*")
        matches = (
            re.search(r"year=(\d{4})/month=(\d\d)/day=(\d\d)$", path) for path in paths
        )
        days = (date(*map(int, match.groups())) for match in matches if match)
        return [day for day in days if (start or date.min) <= day <= (end or date.max)]

    def receipts(
        self, start: date | None = None, end: date | None = None
    ) -> dict[date, WriteManifest]:
        """Return the manifests of complete partitions from ``start`` through ``end``, oldest first."""
        manifests = {day: self.receipt(day) for day in self.folder_dates(start, end)}
        return {day: manifest for day, manifest in manifests.items() if manifest}

    def dates(self, start: date | None = None, end: date | None = None) -> list[date]:
        """List the dates of complete partitions from ``start`` through ``end``, oldest first."""
        return list(self.receipts(start, end))

    def file_schema(self, day: date) -> StructType:
        """Infer the schema from the partition's Parquet files."""
        return (
            self.spark.read.option("recursiveFileLookup", True)
            .parquet(self.location(day))
            .schema
        )

    def file_row_counts(self, days: Sequence[date]) -> dict[date, int]:
        """Return the row count for each of ``days``, read from Parquet footers in a single query.

        Omits empty partitions and those with subfolders, which Spark would treat as extra partition levels.
        """
        folders = [
            folder
            for folder in map(self.path, days)
            if not self._files.glob(f"{folder}/*/*")
        ]
        if not folders:
            return {}
        schema = extend_schema(StructType(), **dict.fromkeys(DATE_PARTS, IntegerType()))
        reader = (
            clone_session(self.spark, AGGREGATE_PUSHDOWN_SETTINGS)
            .read.schema(schema)
            .option("basePath", self.root)
        )
        counts = reader.parquet(*folders).groupBy(*DATE_PARTS).count().collect()
        return {
            date(year, month, day): row_count
            for year, month, day, row_count in counts
            if row_count
        }

    def read(self, day: date) -> DataFrame:
        """Read one complete partition without listing or opening any others."""
        return self._read_folder(
            self.location(day), StructType.fromJson(self.require(day).schema)
        )

    def read_dates(
        self,
        days: Sequence[date],
        columns: Sequence[str] | None = None,
        types: StructType | None = None,
    ) -> DataFrame:
        """Read complete partitions into one DataFrame with ``snapshot_date``, without listing or opening any others.

        Args:
            columns: Columns to select, required in every partition. By default all columns are read,
                with nulls for partitions that lack them.
            types: Target types, cast per partition before the union. Any remaining type mismatch raises
                :class:`ConflictingTypes`, because coercing to a common type would alter values in valid partitions.
        """
        if not days:
            raise MissingSnapshot(f"no date of {self.layer} table {self.name} to read")
        scans = self.scans(self.schemas(days))
        if columns is not None:
            for scan in scans:
                require_columns(scan, columns)
            scans = [scan.select(*columns, SNAPSHOT_DATE) for scan in scans]
        if types is not None:
            scans = [cast_columns(scan, types) for scan in scans]
        typed_columns = {
            (name.lower(), dtype) for scan in scans for name, dtype in scan.dtypes
        }
        if conflicts := [
            name
            for name, count in Counter(name for name, _ in typed_columns).items()
            if count > 1
        ]:
            raise ConflictingTypes(
                f"the dates of {self.name} differ in the type of {', '.join(sorted(conflicts))}"
            )
        return union_by_name(scans)

    def schemas(self, days: Iterable[date]) -> dict[date, StructType]:
        """Return the schema from each partition's manifest. All partitions must be complete."""
        return {day: StructType.fromJson(self.require(day).schema) for day in days}

    def scans(self, schemas: Mapping[date, StructType]) -> list[DataFrame]:
        """Return one DataFrame with ``snapshot_date`` for each group of partitions that share a schema."""
        return [
            self._scan(days, schemas[days[0]])
            for days in group_dates_by_schema(schemas)
        ]

    def write(
        self, day: date, rows: DataFrame, metadata: Metadata | None = None
    ) -> None:
        """Overwrite one partition with ``rows``. Empty input produces an empty partition that retains the schema."""
        self.write_unmarked(day, rows)
        self.mark_complete(day, rows.schema, metadata)

    def write_unmarked(self, day: date, rows: DataFrame) -> DataFrame:
        """Overwrite one partition and return the written data for validation before :meth:`mark_complete`.

        A complete partition stays readable while its replacement is computed, and is preserved if that fails.
        """
        if self.receipt(day) and not _find_date_part_conflicts(rows.columns):
            self._swap_in([day], rows.withColumn(SNAPSHOT_DATE, lit(day)))
        else:
            self._overwrite(day, rows)
        return self._read_folder(self.path(day), rows.schema)

    def write_dates(
        self,
        days: Sequence[date],
        rows: DataFrame,
        metadata: Mapping[date, Metadata] | None = None,
    ) -> None:
        """Overwrite the partitions for ``days`` in a single job, partitioning ``rows`` by ``snapshot_date``."""
        filtered_df = rows.filter(col(SNAPSHOT_DATE).isin(*days))
        output_df = filtered_df.drop(SNAPSHOT_DATE)
        if len(days) > 1:
            self._swap_in(days, filtered_df)
        elif days:
            self.write_unmarked(days[0], output_df)
        map_concurrently(
            self.spark,
            lambda day: self.mark_complete(
                day, output_df.schema, (metadata or {}).get(day)
            ),
            days,
        )

    def mark_complete(
        self,
        day: date,
        schema: StructType,
        metadata: Metadata | None = None,
        rows: int | None = None,
    ) -> None:
        """Write the manifest to make the partition visible. Bronze tables also publish an arrival notification."""
        self._store_receipt(day, self.path(day), schema, metadata, rows)

    def expire(self, day: date) -> None:
        """Hide the partition from readers. Delete its folder if this run created it; otherwise mark it expired."""
        self._void_receipt(day)
        if not self._files.remove_own(self.path(day)):
            self._files.write_json(f"{self.path(day)}/{EXPIRY_MARKER}", True)

    def expired_dates(self) -> list[date]:
        """List the dates of expired partitions whose folders still exist."""
        marked_dates = (
            day
            for day in self.folder_dates()
            if self._files.exists(f"{self.path(day)}/{EXPIRY_MARKER}")
        )
        return [day for day in marked_dates if self.receipt(day) is None]

    def leftovers(self) -> list[str]:
        """List obsolete paths that new readers will not open and the storage owner may delete."""
        return [self.path(day) for day in self.expired_dates()]

    def _store_receipt(
        self,
        day: date,
        folder: str,
        schema: StructType,
        metadata: Metadata | None,
        rows: int | None,
    ) -> None:
        manifest = WriteManifest(
            uuid4().hex,
            schema.jsonValue(),
            self.lake.attempt,
            dict(metadata or {}),
            rows,
        )
        self._files.write_json(f"{folder}/{MANIFEST_FILE}", asdict(manifest))
        log.info("%s table %s is complete for %s", self.layer, self.name, day)
        if self.layer == BRONZE:
            notification_path = (
                f"{self.lake.control_path(BRONZE, 'arrivals')}/{manifest.write_id}.json"
            )
            self._files.publish_json(
                notification_path,
                {"table_name": self.name, SNAPSHOT_DATE: day.isoformat()},
            )

    def _receipt_path(self, day: date) -> str:
        return f"{self.location(day)}/{MANIFEST_FILE}"

    def _void_receipt(self, day: date) -> None:
        if self._files.exists(self.path(day)):
            self._files.write_json(self._receipt_path(day), None)

    def _overwrite(self, day: date, rows: DataFrame) -> None:
        self._files.claim(self.path(day))
        self._void_receipt(day)
        rows.write.parquet(self.path(day), mode="overwrite", compression="snappy")

    def _swap_in(self, days: Sequence[date], rows: DataFrame) -> None:
        """Replace ``days`` using dynamic partition overwrite, which stages the output until the job succeeds."""
        # Dynamic overwrite replaces only partitions that have rows. Ensure every existing folder has a manifest file,
        # valid or not: if it is still there after the write, the partition received no rows and must be truncated.
        for day in days:
            self._files.claim(self.path(day))
            if self.receipt(day) is None:
                self._void_receipt(day)
        avoid_write_sorts(rows.sparkSession)
        writer = with_date_parts(rows).write.option("partitionOverwriteMode", "DYNAMIC")
        writer.parquet(
            self.root,
            mode="overwrite",
            partitionBy=list(DATE_PARTS),
            compression="snappy",
        )
        for day in days:
            if self._files.exists(self._receipt_path(day)) or not self._files.exists(
                self.path(day)
            ):
                self._overwrite(day, rows.drop(SNAPSHOT_DATE).limit(0))

    def _read_folder(self, folder: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(folder)
        )

    def _scan(self, days: Sequence[date], schema: StructType) -> DataFrame:
        if len(days) == 1:
            return self._read_folder(self.location(days[0]), schema).withColumn(
                SNAPSHOT_DATE, lit(days[0])
            )
        return read_dated_folders(
            self.spark, self.root, schema, [self.location(day) for day in days]
        )


def lineage_metadata(day: date, *inputs: DatedTable) -> Metadata:
    """Return metadata with the current write IDs of ``inputs``. It changes whenever an input is rewritten."""
    return {"inputs": {table.name: table.require(day).write_id for table in inputs}}
