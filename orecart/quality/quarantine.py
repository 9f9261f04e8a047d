"""Route invalid rows to a quarantine table instead of silver."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orecart.functions.sales import STATUSES
from orecart.functions.text import concat_matching_names, upper_case
from orecart.models.silver import stage_orders
from orecart.operators.compare import unmatched_values
from orecart.operators.skew import find_hot_keys
from orecart.quality.diagnostics import find_duplicate_values
from orecart.session import map_concurrently, run_concurrently
from orecart.sources.lake import Lake, Metadata
from orecart.sources.scratch import materialize


def write_with_quarantine(
    lake: Lake,
    name: str,
    run_date: date,
    valid_df: DataFrame,
    rejected_df: DataFrame,
    metadata: Metadata | None = None,
) -> None:
    """Overwrite one date partition of the silver table ``name`` and of its quarantine table.

    Silver is marked complete last, so a date only counts as staged once its rejected rows are written.
    """
    silver = lake.silver(name)
    run_concurrently(
        lake.spark,
        lambda: silver.write_unmarked(run_date, valid_df),
        lambda: lake.quarantine(name).write(run_date, rejected_df, metadata),
    )
    silver.mark_complete(run_date, valid_df.schema, metadata)


def with_rejection_reasons(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing the validation rules each order fails, empty for valid orders.

    All rows with a duplicate order ID are rejected, since there is no way to tell which is correct.
    A null status, user ID, amount or timestamp is allowed.
    """
    duplicate_ids = find_duplicate_values(orders, "order_id")
    unknown_user_ids = unmatched_values(orders, users, "user_id")

    # Join back only the invalid IDs. Materializing them gives Spark size statistics, so it can broadcast
    # them and avoid shuffling the orders in the usual case where there are few.
    spark = orders.sparkSession
    duplicate_ids, unknown_user_ids = map_concurrently(
        spark, materialize, [duplicate_ids, unknown_user_ids]
    )
    hot_orders, hot_users = map_concurrently(
        spark, lambda key: find_hot_keys(orders, [key]), ["order_id", "user_id"]
    )
    flagged_df = hot_orders.join(
        orders, duplicate_ids.withColumn("_repeated", lit(True))
    )
    flagged_df = hot_users.join(
        flagged_df, unknown_user_ids.withColumn("_stranger", lit(True))
    )
    rules = {
        "null_order_id": col("order_id").isNull(),
        "repeated_order_id": col("_repeated"),
        "unaccepted_status": ~upper_case("order_status").isin(*STATUSES),
        "unknown_user": col("_stranger"),
    }
    return flagged_df.select(
        *orders.columns, concat_matching_names(rules).alias("reasons")
    )


def split_orders(
    lake: Lake,
    orders: DataFrame,
    users: DataFrame,
    run_date: date,
    metadata: Metadata | None = None,
) -> None:
    """Write the date's valid orders to ``stg_orders`` and quarantine the rest with their rejection reasons."""
    checked_df = with_rejection_reasons(orders, users)
    is_valid = col("reasons") == ""
    write_with_quarantine(
        lake,
        "stg_orders",
        run_date,
        stage_orders(checked_df.filter(is_valid)),
        checked_df.filter(~is_valid),
        metadata,
    )
