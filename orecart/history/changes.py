"""Change detection between consecutive snapshots.

Each function takes the rows of all snapshots and their sorted run dates, and compares every
consecutive pair in a single query plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    struct,
    when,
)

from orecart.functions.sales import (
    as_double,
    money_sum,
    zero_if_null,
    safe_divide,
    revenue,
    customer_segment,
    status_group,
)
from orecart.functions.text import upper_case
from orecart.models.gold import customer_spend
from orecart.operators.compare import consecutive_states, differing_columns
from orecart.operators.distinct import count_and_sum
from orecart.schemas import SNAPSHOT_DATE
from orecart.tables import ORDERS_TABLE, TableSpec

DATE_PAIR_COLUMNS = (SNAPSHOT_DATE, "previous_date")


def _pair_versions(
    snapshots: DataFrame, table: TableSpec, dates: Sequence[date]
) -> DataFrame:
    """Return each key's old and new version per date pair, deduplicating and pairing in a single aggregation."""
    version = struct(*table.precedence(snapshots.drop(SNAPSHOT_DATE).columns))
    return consecutive_states(
        snapshots.filter(isnotnull(table.key)), [table.key], version, dates
    )


def build_change_feed(
    snapshots: DataFrame, table: TableSpec, dates: Sequence[date]
) -> DataFrame:
    """Build a change feed of inserts, updates and deletes between consecutive full snapshots.

    The first date is all inserts, so replaying the feed rebuilds any date. Deletes carry the last
    known values, and updates list their ``changed_columns``.
    """
    value_columns = table.value_columns(snapshots.columns)
    changes = _pair_versions(snapshots, table, dates).filter(~equal_null("old", "new"))
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return changes.select(
        SNAPSHOT_DATE,
        table.key,
        *(coalesce("new", "old")[name].alias(name) for name in value_columns),
        change_type.alias("change_type"),
        differing_columns(value_columns).alias("changed_columns"),
    )


def status_transitions(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the order count, total amount and share per status transition, including unchanged statuses."""
    matched_orders = _pair_versions(snapshots, ORDERS_TABLE, dates).dropna(
        subset=["old", "new"]
    )
    transitions = matched_orders.groupBy(
        *DATE_PAIR_COLUMNS,
        status_group(upper_case("old.order_status")).alias("from_status"),
        status_group(upper_case("new.order_status")).alias("to_status"),
    ).agg(
        count("*").alias("order_count"),
        as_double(money_sum("new.order_amount")).alias("total_amount"),
    )
    from_status_total = F.sum("order_count").over(
        Window.partitionBy(SNAPSHOT_DATE, "from_status")
    )
    return transitions.withColumn(
        "share", safe_divide("order_count", from_status_total)
    )


def segment_migration(
    users: DataFrame, orders: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return the user count and spend change per segment transition. Missing users are labelled ``Absent``."""
    customers = customer_spend(users, orders)
    spend = consecutive_states(customers, ["user_id"], col("spend"), dates).dropna(
        subset="previous_date"
    )
    from_segment, to_segment = (
        when(isnull(side), "Absent").otherwise(customer_segment(col(side)))
        for side in ("old", "new")
    )
    return spend.groupBy(
        *DATE_PAIR_COLUMNS,
        from_segment.alias("from_segment"),
        to_segment.alias("to_segment"),
    ).agg(
        count("*").alias("user_count"),
        as_double(money_sum("new") - money_sum("old")).alias("spend_change"),
    )


def sales_restatements(orders: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return order dates that had ended before one run and whose order count or revenue changed in the next."""
    past_orders = orders.filter(col("order_date") < col(SNAPSHOT_DATE))
    daily_sales = count_and_sum(
        past_orders,
        [SNAPSHOT_DATE, "order_date"],
        {"orders": "order_id"},
        revenue().alias("revenue"),
    )
    sales_pairs = consecutive_states(
        daily_sales, ["order_date"], struct("orders", "revenue"), dates
    )
    comparison = sales_pairs.filter(
        col("order_date") < col("previous_date")
    ).withColumns(
        {
            f"{side}_{name}": zero_if_null(f"{side}.{name}")
            for side in ("old", "new")
            for name in ("orders", "revenue")
        }
    )
    revenue_change = col("new_revenue") - col("old_revenue")
    restatements = comparison.filter(
        (col("old_orders") != col("new_orders")) | (revenue_change != 0)
    )
    return restatements.select(
        *DATE_PAIR_COLUMNS,
        "order_date",
        "old_orders",
        "new_orders",
        as_double("old_revenue"),
        as_double("new_revenue"),
        as_double(revenue_change).alias("revenue_change"),
    )
