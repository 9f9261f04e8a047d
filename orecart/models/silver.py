"""Staging models: enforce the schema, standardise strings and derive dates.

Nothing is filtered, trimmed or deduplicated here, so silver always has the same row count as its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orecart.functions.conversion import cast_columns
from orecart.functions.text import lower_case, upper_case
from orecart.schemas import ORDERS, USERS, require_columns, run_date_columns


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    require_columns(df, schema.names)
    return cast_columns(df, schema).select(*schema.names, *run_date_columns(df))


def standardise_orders(orders: DataFrame) -> DataFrame:
    """Add ``clean_order_status`` and ``order_date`` to typed orders, keeping all other columns."""
    return orders.withColumns(
        {
            "clean_order_status": upper_case("order_status"),
            "order_date": col("created_at").cast("date"),
        }
    )


def standardise_users(users: DataFrame) -> DataFrame:
    """Add ``clean_email`` and ``signup_day`` to typed users, keeping all other columns."""
    return users.withColumns(
        {
            "clean_email": lower_case("email"),
            "signup_day": col("signup_date").cast("date"),
        }
    )


def stage_orders(orders: DataFrame) -> DataFrame:
    """Build ``stg_orders``. Extra source columns are dropped; missing columns raise an error."""
    return standardise_orders(_cast_to_schema(orders, ORDERS))


def stage_users(users: DataFrame) -> DataFrame:
    """Build ``stg_users``. Extra source columns are dropped; missing columns raise an error."""
    return standardise_users(_cast_to_schema(users, USERS))
