"""Distributed per-group prefix sums that scale to any number and size of groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from orecart.llm.runtime import settle


def add_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry of ``sum_exprs``, holding the expression's inclusive running total per group.

    Rows are range-partitioned into roughly equal partitions, so a large group is summed across many tasks.
    """
    # Materialize because Spark resamples range bounds for each plan, and both uses must see the same partitions.
    partitioned_df = settle(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", spark_partition_id()
        )
    )
    join_key = struct(*group_cols, "_slice").alias("_place")

    totals_df = partitioned_df.groupBy(*group_cols, "_slice").agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = totals_df.select(
        join_key,
        (row_number().over(group_window) > 1).alias("_continued"),
        *(
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in sum_exprs
        ),
    )

    # Only a partition's first group can start in an earlier partition, so the broadcast has at most one row
    # per shuffle partition.
    joined_df = partitioned_df.select("*", join_key).join(
        broadcast(offsets_df.filter("_continued")), "_place", "left"
    )
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined_df.select(
        *df.columns,
        *(
            (zeroifnull(f"_carried_{name}") + F.sum(expr).over(running_window)).alias(
                name
            )
            for name, expr in sum_exprs.items()
        ),
    )
