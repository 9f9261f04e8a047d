"""Ingest source tables into bronze without transforming them."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from orecart.errors import IngestFailed
from orecart.incremental.extract import ingest_increment
from orecart.session import map_concurrently
from orecart.sources.exports import Source
from orecart.sources.lake import DatedTable, Lake, run_dates
from orecart.tables import SHOP_TABLES, TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """The row count of each ingested table and the exception of each failed one."""

    rows: dict[str, int]
    failed: dict[str, Exception]

    @property
    def landed(self) -> list[str]:
        return list(self.rows)

    def raise_on_failure(self) -> None:
        """Raise :class:`IngestFailed` if any table failed."""
        if self.failed:
            raise IngestFailed(f"could not land {', '.join(self.failed)}") from next(
                iter(self.failed.values())
            )


def ingest_table(lake: Lake, source: Source, table: TableSpec, run_date: date) -> int:
    """Overwrite the bronze partition for ``run_date`` with the full table or, if it is incremental, its new rows.

    Returns:
        The number of rows ingested, which is also recorded in the receipt.
    """
    bronze = lake.bronze(table.name)
    if table.incremental:
        ingest_increment(lake, source, table, run_date)
    else:
        written_df = bronze.write_unmarked(run_date, source.read(table))
        bronze.mark_complete(run_date, written_df.schema, rows=written_df.count())
    row_count = bronze.require(run_date).rows
    if not row_count:
        log.warning("the extract of %s for %s is empty", table.name, run_date)
    return row_count


def ingest_tables(
    lake: Lake,
    source: Source,
    run_date: date,
    tables: Sequence[TableSpec] = SHOP_TABLES,
) -> IngestReport:
    """Ingest all ``tables`` concurrently. A failed table is reported and does not block the others."""

    def try_ingest(table: TableSpec) -> int | Exception:
        try:
            return ingest_table(lake, source, table, run_date)
        except Exception as error:
            log.exception("could not land %s for %s", table.name, run_date)
            return error

    outcomes = dict(
        zip(
            (table.name for table in tables),
            map_concurrently(lake.spark, try_ingest, tables),
        )
    )
    return IngestReport(
        rows={
            name: outcome
            for name, outcome in outcomes.items()
            if isinstance(outcome, int)
        },
        failed={
            name: outcome
            for name, outcome in outcomes.items()
            if isinstance(outcome, Exception)
        },
    )


def ingest_history(
    lake: Lake, loads: Mapping[str, DataFrame], days: Sequence[date] | None = None
) -> None:
    """Ingest historical loads, keyed by table name, into ``snapshot_date`` partitions: all dates or only ``days``."""

    def write_bronze(name: str) -> None:
        lake.bronze(name).write_dates(
            run_dates(loads[name]) if days is None else days, loads[name]
        )

    map_concurrently(lake.spark, write_bronze, loads)


def adopt_folders(
    table: DatedTable, start: date | None = None, end: date | None = None
) -> list[date]:
    """Mark date partitions written by another tool as complete, without copying them, and return their dates.

    The caller must ensure that no writes are in progress in that range.
    """
    days = [day for day in table.folder_dates(start, end) if table.receipt(day) is None]
    try:
        row_counts = table.file_row_counts(days)
    except Exception:
        # Fall back to per-date counts so that an unreadable file only blocks adoption of its own date.
        log.exception(
            "could not count the dates of %s together; counting each by itself",
            table.name,
        )
        row_counts = {}

    def adopt_partition(day: date) -> None:
        df = table.spark.read.option("recursiveFileLookup", True).parquet(
            table.path(day)
        )
        table.mark_complete(
            day, df.schema, rows=row_counts[day] if day in row_counts else df.count()
        )

    map_concurrently(table.spark, adopt_partition, days)
    return days
