"""Time series operators: date spines, trailing windows and activity periods."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    col,
    date_add,
    datediff,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    months_between,
    row_number,
    sequence,
    struct,
    when,
)

from orecart.functions.times import period_start
from orecart.session import create_local_df


def build_date_spine(
    summary_df: DataFrame, date_col: str, step: str = "DAY"
) -> DataFrame:
    """Return every DAY or MONTH from the first to the last ``date_col`` of ``summary_df``. Dates must not be null."""
    # Comparing whole rows keeps this plan identical to the other uses of the summary, so Spark computes it once.
    row = struct(date_col, *summary_df.drop(date_col).columns)
    bounds_df = summary_df.agg(
        F.min(row)[date_col].alias("first"), F.max(row)[date_col].alias("last")
    )
    num_steps = (
        datediff("last", "first")
        if step == "DAY"
        else months_between("last", "first").cast("int")
    )
    offsets_df = bounds_df.select(
        "first", explode(sequence(lit(0), num_steps)).alias("step")
    )
    return offsets_df.select(
        (date_add if step == "DAY" else add_months)("first", "step").alias(date_col)
    )


def explode_periods(
    daily_df: DataFrame, date_col: str, grains: Sequence[str]
) -> DataFrame:
    """Repeat each row for each of ``grains``, adding the ``grain`` and the ``period_start`` of its ``date_col``.

    The ``total`` grain has a null start and is the only one that includes rows with a null date.
    """
    starts = {
        grain: (
            lit(None).cast("date")
            if grain == "total"
            else period_start(date_col, grain)
        )
        for grain in grains
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return daily_df.select("*", inline(array(*periods))).filter(
        isnotnull(date_col) | (col("grain") == "total")
    )


def with_trailing_windows(
    daily_df: DataFrame,
    date_col: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add the window columns from ``build_columns``, which look back at most a year, to a gapless daily series.

    The window is partitioned by year, and each partition includes the previous year for lookback.
    """
    year = F.year(date_col)
    replicated_df = daily_df.withColumn("_year", explode(array(year, year + 1)))
    windowed_df = replicated_df.withColumns(
        dict(build_columns(Window.partitionBy("_year").orderBy(date_col)))
    )
    return windowed_df.filter(col("_year") == year).drop("_year")


def active_periods(df: DataFrame, entity_col: str, period_col: str) -> DataFrame:
    """Return one row per entity and period in which it is active, with its adjacent active periods.

    ``previous`` and ``next`` are the entity's nearest other periods and ``is_first`` flags its first,
    with nulls sorted first. Rows are deduplicated beforehand, so even the most active entity's
    window partition holds at most one row per calendar period.
    """
    window = Window.partitionBy(entity_col).orderBy(period_col)
    window_columns = {
        "previous": lag(period_col).over(window),
        "next": lead(period_col).over(window),
        "is_first": row_number().over(window) == 1,
    }
    return df.select(entity_col, period_col).distinct().withColumns(window_columns)


def with_latest_date(
    df: DataFrame, day: Column, candidates: Sequence[date], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the latest of the sorted ``candidates`` on or before ``day``, or null if none."""
    if not candidates:
        return df.withColumn(output_col, lit(None).cast("date"))
    max_date = candidates[-1]
    calendar = [
        (start + timedelta(days=offset), start)
        for start, end in zip(candidates, candidates[1:])
        for offset in range((end - start).days)
    ]
    # One row per calendar day between the first and the last candidate turns a range join into an equi-join.
    calendar_df = broadcast(
        create_local_df(
            df.sparkSession,
            [*calendar, (max_date, max_date)],
            f"_day date, {output_col} date",
        )
    )
    clamped_df = df.withColumn("_day", when(day > max_date, max_date).otherwise(day))
    return clamped_df.join(calendar_df, "_day", "left").drop("_day")
