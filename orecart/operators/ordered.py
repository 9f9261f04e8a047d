"""Running totals, lag values and exact ranks over groups that are too large for one task.

A window function sorts each group in a single task. These operators range-partition the rows instead,
apply the window within each partition, and adjust the results using summaries of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from orecart.functions.times import floor_div
from orecart.operators.skew import HotKeys
from orecart.sources.scratch import materialize


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Compute running totals within each ordered group, adding these columns:

    * ``running_<measure>`` (through the current row) and ``total_<measure>`` (whole group) for each measure;
    * ``previous``, a struct of the previous row's ``order_cols``, null for the first row.

    Args:
        group_cols: Low-cardinality grouping columns, such as months or hot keys. Groups can be any size.
        order_cols: Columns that sort each group in ascending order, without ties.
        measures: Numeric columns without nulls.
    """
    # Materialize because Spark resamples range bounds for each plan, and both uses must see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", spark_partition_id()
        )
    )
    sort_key = struct(*order_cols)
    join_key = struct(*group_cols, "_slice").alias("_place")

    partition_totals = partitioned.groupBy(*group_cols, "_slice").agg(
        F.max(sort_key).alias("_end"), *(F.sum(m).alias(m) for m in measures)
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summaries = partition_totals.select(
        join_key,
        lag("_end").over(group_window).alias("_end_before"),
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"_before_{name}"
            )
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in measures),
    )

    # Safe to broadcast: ranges are contiguous, so there are fewer summary rows than partitions plus groups.
    joined = partitioned.select("*", join_key).join(broadcast(summaries), "_place")
    partition_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)
    running_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *df.columns,
        *(
            (col(f"_before_{name}") + F.sum(name).over(running_window)).alias(
                f"running_{name}"
            )
            for name in measures
        ),
        *(f"total_{name}" for name in measures),
        coalesce(lag(sort_key).over(partition_window), "_end_before").alias("previous"),
    )


def with_previous_row(
    df: DataFrame, hot_keys: HotKeys, order_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the previous row's ``order_cols`` within each ``hot_keys.keys`` group.

    Supports any number of groups. Only hot keys are range-partitioned; the rest use a regular window.
    """
    previous = lag(struct(*order_cols)).over(
        Window.partitionBy(*hot_keys.keys).orderBy(*order_cols)
    )
    non_hot_df = hot_keys.others(df).withColumn("previous", previous)
    return (
        non_hot_df.unionByName(
            running_totals(hot_keys.only(df), hot_keys.keys, order_cols, [])
        )
        if hot_keys
        else non_hot_df
    )


def quantile_rank(numerator: int, denominator: int) -> Callable[[Column], Column]:
    """Return a function that maps a group's size to the rank of the given quantile, rounded up."""
    return lambda size: floor_div(size * numerator + (denominator - 1), denominator)


def values_at_ranks(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact order statistics per group: its ``size``, the value at each of ``ranks``, and ``extra_aggs``.

    Args:
        histogram: One row per group and ``value_col`` value, with its frequency in ``count`` (0 for null values).
        ranks: Maps each output column to a function from group size to a 1-based ascending rank.
    """
    cumulative = running_totals(histogram, group_cols, [value_col], ["count"])
    size = col("total_count")
    running_count = col("running_count")
    return cumulative.groupBy(*group_cols).agg(
        F.max(size).alias("size"),
        *(
            F.min(when(running_count >= rank_fn(size), col(value_col))).alias(name)
            for name, rank_fn in ranks.items()
        ),
        *extra_aggs,
    )
