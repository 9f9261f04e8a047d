"""Order-level reports based on each buyer's order history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orecart.functions.sales import (
    as_double,
    completed_amount,
    money_sum,
    zero_if_null,
    customer_segment,
)
from orecart.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    to_micros,
    micros_between,
)
from orecart.operators.ordered import running_totals, with_previous_row
from orecart.operators.skew import find_hot_keys, salted_join
from orecart.schemas import ORDERS

RESUBMISSION_WINDOW = timedelta(seconds=60)


def running_spend(orders: DataFrame) -> DataFrame:
    """Return each order that has a buyer and timestamp, with the buyer's order count, spend and segment to date.

    Orders with the same timestamp are included in each other's totals. Hot keys (buyers with too many orders for
    one window partition) are pre-aggregated per timestamp, accumulated in buckets and joined back.
    """
    valid_orders = orders.dropna(subset=["user_id", "created_at"]).select(
        *ORDERS.names, completed_amount().alias("spend")
    )
    hot_keys = find_hot_keys(valid_orders, ["user_id"])

    user_window = Window.partitionBy("user_id").orderBy("_micros")
    running_cols = {
        "running_orders": count("*").over(user_window),
        "running_spend": zero_if_null(F.sum("spend").over(user_window)),
        "previous_order_at": F.max("created_at").over(
            user_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
    }
    non_hot_orders = hot_keys.others(valid_orders).withColumn(
        "_micros", epoch_micros(col("created_at"))
    )
    result = non_hot_orders.withColumns(running_cols).drop("_micros")
    if hot_keys:
        hot_orders = hot_keys.only(valid_orders)
        join_keys = ["user_id", "created_at"]
        per_timestamp = hot_orders.groupBy(*join_keys).agg(
            count("*").alias("orders"), money_sum("spend").alias("spend")
        )
        totals = running_totals(
            per_timestamp, ["user_id"], ["created_at"], ["orders", "spend"]
        )
        totals = totals.withColumn(
            "previous_order_at", col("previous.created_at")
        ).select(*join_keys, *running_cols)
        result = result.unionByName(salted_join(hot_orders, totals, join_keys, "inner"))

    return result.select(
        *ORDERS.names,
        col("running_orders").alias("orders_to_date"),
        as_double("running_spend").alias("spend_to_date"),
        customer_segment(col("running_spend")).alias("segment_to_date"),
        "previous_order_at",
    )


def find_duplicate_submissions(
    orders: DataFrame, max_gap: timedelta = RESUBMISSION_WINDOW
) -> DataFrame:
    """Find orders placed within ``max_gap`` of an earlier order with the same buyer and amount but a different ID.

    Each order is compared only with its immediate predecessor, so a burst of n orders yields n - 1 rows.
    """
    match_keys = ["user_id", "order_amount"]
    valid_orders = orders.select("order_id", *match_keys, "created_at").dropna()
    deduped = valid_orders.groupBy("order_id", *match_keys).agg(
        F.min("created_at").alias("created_at")
    )
    with_previous = with_previous_row(
        deduped, find_hot_keys(valid_orders, match_keys), ["created_at", "order_id"]
    )
    gap = micros_between(col("previous.created_at"), col("created_at"))
    return with_previous.filter(gap <= to_micros(max_gap)).select(
        *deduped.columns,
        col("previous.order_id").alias("previous_order_id"),
        (gap / MICROS_PER_SECOND).alias("gap_seconds"),
    )
