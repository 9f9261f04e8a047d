"""Point-in-time queries over historical shop snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    date_sub,
    datediff,
    lit,
    when,
)

from orecart.functions.sales import PENDING, as_double, has_status, money_sum
from orecart.operators.distinct import build_id_bitmaps, count_bitmap_ids
from orecart.operators.skew import salted_join
from orecart.operators.timeline import with_latest_date
from orecart.schemas import SNAPSHOT_DATE
from orecart.sources.lake import date_parts

# Inclusive upper bound in days of each pending order age bucket; anything older is 31+.
AGE_BUCKETS = {"future": -1, "0-1": 1, "2-7": 7, "8-30": 30}


def snapshot_sizes(orders: DataFrame) -> DataFrame:
    """Return the partition path, row and order counts, total amount and latest order time per run date."""
    aggs = (
        count("*").alias("rows"),
        F.sum("order_amount").alias("amount"),
        F.max("created_at").alias("newest"),
    )
    bitmaps = build_id_bitmaps(orders, [SNAPSHOT_DATE], "order_id", *aggs)
    stats = bitmaps.groupBy(SNAPSHOT_DATE).agg(
        F.sum("rows").alias("row_count"),
        count_bitmap_ids().alias("distinct_orders"),
        as_double(money_sum("amount")).alias("total_amount"),
        F.max("newest").alias("newest_order"),
    )
    path_parts = (
        concat(lit(f"{name}="), part)
        for name, part in date_parts(col(SNAPSHOT_DATE)).items()
    )
    return stats.select(
        SNAPSHOT_DATE,
        concat_ws("/", *path_parts).alias("partition_path"),
        *stats.columns[1:],
    )


def pending_aging(orders: DataFrame) -> DataFrame:
    """Aggregate staged orders in pending status by run date and age bucket."""
    age = datediff(SNAPSHOT_DATE, "order_date")
    bucket = when(age.isNull(), "unknown")
    for name, max_age in AGE_BUCKETS.items():
        bucket = bucket.when(age <= max_age, name)
    grouped = orders.filter(has_status(PENDING)).groupBy(
        SNAPSHOT_DATE, bucket.otherwise("31+").alias("age_band")
    )
    return grouped.agg(
        count("*").alias("pending_orders"),
        count_distinct("user_id").alias("unique_buyers"),
        as_double(money_sum("order_amount")).alias("pending_amount"),
        F.min("created_at").alias("oldest_order"),
    )


def with_segment_as_of(
    orders: DataFrame, spend: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Join each order to its buyer's spend and segment as of the latest of ``days`` before the order date.

    Using the current segment would leak the order's own effect into the result. A buyer missing from
    that snapshot gets nulls; there is no fallback to older snapshots.

    Args:
        spend: ``customer_spend`` for each run date.
    """
    previous_day = date_sub(col("created_at").cast("date"), 1)
    dimension = spend.select(
        col(SNAPSHOT_DATE).alias("dim_date"),
        "user_id",
        as_double("spend").alias("spend_then"),
        col("customer_segment").alias("segment_then"),
    )
    return salted_join(
        with_latest_date(orders, previous_day, days, "dim_date"),
        dimension,
        ["dim_date", "user_id"],
    )
