"""Extract the rows that are new since the last load.

The source has a creation timestamp but no update timestamp, so each load starts a short lookback before
the bronze watermark. Older updates and deletes are not captured; a periodic full sync finds those.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType, TimestampNTZType

from orecart.errors import ConfigError
from orecart.functions.times import as_timestamp, timestamp_literal
from orecart.sources.exports import Source
from orecart.sources.lake import DatedTable, Lake
from orecart.tables import TableSpec

log = logging.getLogger(__name__)

ONE_DAY = timedelta(days=1)
# Loads are scheduled from Monday to Friday.
SCHEDULED_WEEKDAYS = range(5)


class LoadStats(NamedTuple):
    """Row count and latest event time (ISO format) of one or more loads."""

    rows: int
    newest: str | None

    def less(self, lookback: timedelta) -> datetime | None:
        """Return ``newest`` minus ``lookback``, or None if ``newest`` is unset or the result would underflow."""
        watermark = datetime.fromisoformat(self.newest) if self.newest else None
        return (
            watermark - lookback
            if watermark and watermark - datetime.min >= lookback
            else None
        )


def ingest_increment(
    lake: Lake, source: Source, table: TableSpec, run_date: date
) -> None:
    """Overwrite the bronze partition for ``run_date`` with the new source rows.

    The watermark is the latest event time in earlier partitions, so a rerun selects the same rows. A row
    is new if its event time is after the watermark minus the table's lookback, and before the end of the run date.
    Rows with a null event time are ingested only by the initial load. The predicate is pushed down to the source.
    """
    if table.time_column is None:
        raise ConfigError(
            f"table {table.name} needs a time_column to be loaded incrementally"
        )
    bronze = lake.bronze(table.name)
    event_time = col(table.time_column)
    prior_stats = _get_prior_load_stats(bronze, table.time_column, run_date)

    since = prior_stats.less(table.lookback)
    is_new = event_time < timestamp_literal(run_date + ONE_DAY)
    if since:
        is_new &= event_time > timestamp_literal(since)
        if since.date() >= run_date:
            log.warning(
                "%s has rows dated as late as %s, so earlier new ones are missed",
                table.name,
                prior_stats.newest,
            )
    if not prior_stats.rows:
        is_new |= event_time.isNull()

    written = bronze.write_unmarked(run_date, source.read(table, since).filter(is_new))
    stats = _compute_load_stats(written, table.time_column)
    bronze.mark_complete(
        run_date,
        written.schema,
        {"watermark": prior_stats.newest, "extent": stats},
        stats.rows,
    )


def get_watermarks(
    bronze: DatedTable, days: Sequence[date]
) -> dict[date, datetime | None]:
    """Return the starting watermark of the load for each date in ``days``."""
    raw_watermarks = {day: bronze.require(day).notes.get("watermark") for day in days}
    return {
        day: datetime.fromisoformat(text) if text else None
        for day, text in raw_watermarks.items()
    }


def catch_up(
    lake: Lake, source: Source, table: TableSpec, start: date, end: date
) -> list[date]:
    """Backfill, in order, scheduled dates from ``start`` through ``end`` missing from bronze, and return them."""
    bronze = lake.bronze(table.name)
    date_range = (start + ONE_DAY * offset for offset in range((end - start).days + 1))
    missing_dates = [
        day
        for day in date_range
        if day.weekday() in SCHEDULED_WEEKDAYS and bronze.receipt(day) is None
    ]
    for day in missing_dates:
        ingest_increment(lake, source, table, day)
    return missing_dates


def _compute_load_stats(df: DataFrame, time_column: str) -> LoadStats:
    row_count, max_event_time = df.agg(
        count("*"), F.max(as_timestamp(df, time_column))
    ).first()
    return LoadStats(
        row_count,
        max_event_time.isoformat(timespec="microseconds") if max_event_time else None,
    )


def _get_prior_load_stats(
    bronze: DatedTable, time_column: str, run_date: date
) -> LoadStats:
    # Each load records its stats in its receipt metadata, so the daily run avoids a full history scan.
    receipts = bronze.receipts(end=run_date - ONE_DAY)
    load_stats = [
        LoadStats(*receipt.notes["extent"])
        for receipt in receipts.values()
        if "extent" in receipt.notes
    ]
    dates_to_scan = [
        day for day, receipt in receipts.items() if "extent" not in receipt.notes
    ]
    if dates_to_scan:
        event_times = bronze.read_dates(
            dates_to_scan,
            [time_column],
            StructType().add(time_column, TimestampNTZType()),
        )
        load_stats.append(_compute_load_stats(event_times, time_column))
    max_event_time = max(
        (stats.newest for stats in load_stats if stats.newest), default=None
    )
    return LoadStats(sum(stats.rows for stats in load_stats), max_event_time)
