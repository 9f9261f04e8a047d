"""Expressions on ``timestamp_ntz`` columns, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    month,
    to_date,
    trunc,
    year,
)
from pyspark.sql.types import LongType

EPOCH = datetime(1970, 1, 1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


MICROS_PER_SECOND = to_micros(timedelta(seconds=1))
DAY = to_micros(timedelta(days=1))


def timestamp_literal(value: date | datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat() if value else None).cast("timestamp_ntz")


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer floor division. Unlike ``/``, this never converts to double."""
    divisor = lit(divisor)
    return call_function("div", dividend, divisor) - (dividend % divisor < 0).cast(
        "long"
    )


def _one_microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference from ``start`` to ``end`` in microseconds."""
    return call_function("div", end - start, _one_microsecond())


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00."""
    return micros_between(timestamp_literal(EPOCH), timestamp)


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert nanoseconds since 1970-01-01 00:00 to a timestamp, floored to microsecond precision."""
    return timestamp_literal(EPOCH) + _one_microsecond() * floor_div(nanos, 1000)


def as_timestamp(df: DataFrame, name: str) -> Column:
    """Cast a column to ``timestamp_ntz``. Longs are read as epoch nanoseconds, as in Parquet written by pandas."""
    if isinstance(df.schema[name].dataType, LongType):
        return from_epoch_nanos(col(name)).alias(name)
    return col(name).cast("timestamp_ntz")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Return the number of month boundaries between two dates."""
    return ((year(end) - year(start)) * 12 + month(end) - month(start)).cast("long")


def period_start(date_col: Column | str, grain: str) -> Column:
    """Truncate a date to the start of its day, week (Monday), month, quarter or year."""
    return to_date(date_col) if grain == "day" else trunc(date_col, grain)
