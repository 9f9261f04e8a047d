"""The customer dimension and the daily sales fact table, built from staged users and orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    dayofmonth,
    isnotnull,
    lit,
    month,
    year,
)

from orecart.functions.sales import (
    COMPLETED,
    STATUSES,
    as_double,
    completed_amount,
    has_status,
    money_sum,
    zero_if_null,
    safe_divide,
    revenue,
    customer_segment,
)
from orecart.operators.distinct import count_and_sum
from orecart.operators.skew import salted_join
from orecart.schemas import run_date_columns
from orecart.session import union_by_name

STATUS_COUNTS = {f"{status.lower()}_orders": status for status in STATUSES}
DISTINCT_COUNTS = {"total_orders": "order_id", "unique_buyers": "user_id"}
ADDITIVE_MEASURES = (*STATUS_COUNTS, "total_revenue", "priced_orders")


def order_stats_per_user(orders: DataFrame) -> DataFrame:
    """Aggregate order counts, exact spend and first and last order dates per ``user_id``, including null.

    Rows are not deduplicated. Spend includes only completed orders; the dates include all statuses.
    """
    return orders.groupBy(*run_date_columns(orders), "user_id").agg(
        count("order_id").alias("total_orders"),
        count_if(has_status(COMPLETED)).alias("completed_orders"),
        revenue().alias("lifetime_spend"),
        F.min("created_at").alias("first_order_date"),
        F.max("created_at").alias("most_recent_order_date"),
    )


def customer_dimension(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Build ``dim_users``: every user row with its order metrics and segment.

    Users without orders get zero counts and spend. Orphan orders are excluded. Orders are
    pre-aggregated to one row per user, so high-volume buyers do not skew the join.
    """
    return with_order_stats(users, order_stats_per_user(orders))


def with_order_stats(
    users: DataFrame, stats: DataFrame, unique_users: bool = False
) -> DataFrame:
    """Join staged ``users`` to the output of :func:`order_stats_per_user` to produce ``dim_users`` rows.

    Args:
        unique_users: Whether user ids are known to be unique, so hot key detection and salting can be skipped.
    """
    join_keys = [*run_date_columns(users), "user_id"]
    user_attrs = users.select(
        *join_keys,
        "full_name",
        col("clean_email").alias("email"),
        "signup_date",
        "signup_day",
    )
    spend = zero_if_null("lifetime_spend")
    joined = (
        user_attrs.join(stats, join_keys, "left")
        if unique_users
        else salted_join(user_attrs, stats, join_keys)
    )
    return joined.select(
        *user_attrs.columns,
        zero_if_null("total_orders").alias("total_orders"),
        zero_if_null("completed_orders").alias("completed_orders"),
        as_double(spend).alias("lifetime_spend"),
        "first_order_date",
        "most_recent_order_date",
        customer_segment(spend).alias("customer_segment"),
    )


def customer_spend(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return exact ``spend`` and ``customer_segment``, one row per non-null user id, so joins do not fan out.

    Uses a union and a single aggregation to avoid skew from duplicate users or high-volume buyers.
    """
    keys = [*run_date_columns(users), "user_id"]
    known_users = users.select(*keys, lit(True).alias("is_known"))
    completed_orders = orders.filter(has_status(COMPLETED)).select(
        *keys, "order_amount"
    )
    customers = (
        union_by_name([known_users, completed_orders])
        .filter(isnotnull("user_id"))
        .groupBy(*keys)
        .agg(
            bool_or("is_known").alias("is_known"),
            money_sum("order_amount").alias("spend"),
        )
    )
    return customers.filter("is_known").select(
        *keys, "spend", customer_segment(col("spend")).alias("customer_segment")
    )


def additive_measures() -> list[Column]:
    """Return aggregate expressions for the sales measures that are additive across sets of orders."""
    return [
        *(
            count_if(has_status(status)).alias(name)
            for name, status in STATUS_COUNTS.items()
        ),
        revenue().alias("total_revenue"),
        count(completed_amount()).alias("priced_orders"),
    ]


def published_measures() -> list[Column | str]:
    """Return the analyst-facing sales measures. The average covers completed orders with a non-null amount."""
    avg_order_value = zero_if_null(safe_divide("total_revenue", "priced_orders")).alias(
        "average_order_value"
    )
    return [
        *DISTINCT_COUNTS,
        *STATUS_COUNTS,
        as_double("total_revenue"),
        avg_order_value,
    ]


def fact_columns() -> list[Column | str]:
    """Return the ``fct_daily_sales`` columns, derived from ``order_date``, additive measures and distinct counts."""
    date_parts = {"order_year": year, "order_month": month, "order_day": dayofmonth}
    date_cols = [
        extract("order_date").cast("long").alias(name)
        for name, extract in date_parts.items()
    ]
    return ["order_date", *date_cols, *published_measures()]


def daily_sales_fact(orders: DataFrame) -> DataFrame:
    """Build ``fct_daily_sales``: one row per order date, including null.

    Distinct counts are exact and are partitioned by order and buyer id, so peak days do not cause skew.
    """
    daily_totals = count_and_sum(
        orders,
        [*run_date_columns(orders), "order_date"],
        DISTINCT_COUNTS,
        *additive_measures(),
    )
    return daily_totals.select(*run_date_columns(orders), *fact_columns())
