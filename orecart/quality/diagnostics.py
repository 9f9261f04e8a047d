"""Diagnostic reports for failed tests and discrepancies between tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    trim,
    trunc,
    when,
)
from pyspark.sql.types import StringType

from orecart.functions.sales import as_double, money_sum, zero_if_null, revenue
from orecart.functions.text import concat_matching_names
from orecart.models.gold import order_stats_per_user
from orecart.operators.skew import salted_join
from orecart.schemas import SNAPSHOT_DATE, run_date_columns
from orecart.session import union_by_name


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once in a column."""
    return (
        df.filter(isnotnull(column))
        .groupBy(column)
        .count()
        .filter(col("count") > 1)
        .select(column)
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each non-null duplicate key and the columns in which its rows differ.

    ``differing_columns`` is empty for exact duplicates. Keys are counted first, so full rows are
    compared only for the few keys that are duplicated.
    """
    duplicates_df = salted_join(df, find_duplicate_values(df, key), [key], "left_semi")
    distinct_rows = duplicates_df.groupBy(*df.columns).agg(
        F.count("*").alias("_copies")
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    key_stats = distinct_rows.groupBy(col(key).alias("key_value")).agg(
        F.sum("_copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        concat_matching_names(
            {name: has_conflict(name) for name in df.columns if name != key}
        ).alias("differing_columns"),
    )
    return key_stats.filter(col("row_count") > 1)


def orphan_orders(
    orders: DataFrame, users: DataFrame, user_history: DataFrame
) -> DataFrame:
    """Return per-user metrics for staged ``orders`` missing from the customer dimension, with the ``cause``.

    The cause is ``no_user`` for a null id, ``deleted`` if the id appears in ``user_history``, else ``unknown``.
    """
    user_id_dfs = [
        users.select("user_id", lit(True).alias("exists")),
        user_history.select("user_id", SNAPSHOT_DATE),
    ]
    accounts = (
        union_by_name(user_id_dfs)
        .groupBy("user_id")
        .agg(bool_or("exists").alias("exists"), F.max(SNAPSHOT_DATE).alias("last_seen"))
    )
    orphans = (
        order_stats_per_user(orders)
        .join(accounts, "user_id", "left")
        .filter(isnull("exists"))
    )
    cause = (
        when(isnull("user_id"), "no_user")
        .when(isnull("last_seen"), "unknown")
        .otherwise("deleted")
    )
    return orphans.select(
        "user_id",
        cause.alias("cause"),
        "last_seen",
        "total_orders",
        "completed_orders",
        as_double("lifetime_spend"),
        "first_order_date",
        "most_recent_order_date",
    )


def revenue_bridge(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Reconcile monthly revenue in the sales fact with spend in the customer dimension.

    The dimension excludes orders without a known user, and counts an order once per matching user row.
    """
    month = trunc("order_date", "month").alias("order_month")
    monthly_spend = orders.groupBy(month, "user_id").agg(revenue().alias("amount"))
    user_counts = users.groupBy("user_id").agg(F.count("*").alias("user_rows"))
    joined_df = monthly_spend.join(user_counts, "user_id", "left")

    amount = col("amount")
    is_anonymous = isnull("user_id")
    # The narrower decimals keep the product within 38 digits of precision, so Spark does not round off the cents.
    dim_spend = amount.cast("decimal(25,2)") * col("user_rows").cast("decimal(12,0)")
    metrics = {
        "fact_revenue": amount,
        "no_user_revenue": when(is_anonymous, amount),
        "unknown_user_revenue": when(~is_anonymous & isnull("user_rows"), amount),
        "repeated_user_revenue": dim_spend - amount,
        "dim_spend": dim_spend,
    }
    return joined_df.groupBy("order_month").agg(
        *(as_double(money_sum(expr)).alias(name) for name, expr in metrics.items())
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile null counts, exact cardinality, top value frequency and string quality per run date and column.

    Each column is scanned separately and aggregated in its native type. On Parquet this reads the
    same number of bytes as one full scan and keeps the shuffled rows narrow.
    """
    group_columns = run_date_columns(df)
    value_counts = union_by_name(
        _value_counts(df, group_columns, name)
        for name in df.columns
        if name not in group_columns
    )
    count, is_null = col("count"), col("missing")
    return value_counts.groupBy(*group_columns, "column_name").agg(
        F.sum(count).alias("row_count"),
        zero_if_null(F.sum(when(is_null, count))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        zero_if_null(F.max(when(~is_null, count))).alias("top_count"),
        F.sum("blanks").alias("blank_count"),
        F.max("length").alias("max_length"),
    )


def _value_counts(df: DataFrame, group_columns: list[str], column: str) -> DataFrame:
    """Return one row of profiling statistics per group and distinct value of a column."""
    blank_count = length = lit(None)
    if isinstance(df.schema[column].dataType, StringType):
        blank_count = when(trim("value") == "", col("count")).otherwise(0)
        length = F.length("value")
    value_counts = df.groupBy(*group_columns, col(column).alias("value")).count()
    return value_counts.select(
        *group_columns,
        lit(column).alias("column_name"),
        "count",
        isnull("value").alias("missing"),
        blank_count.cast("long").alias("blanks"),
        length.cast("long").alias("length"),
    )
