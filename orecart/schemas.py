"""Schemas and column definitions shared across layers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orecart.errors import MissingColumn

SNAPSHOT_DATE = "snapshot_date"

# Sum monetary amounts as decimals so that totals do not depend on row order.
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(30, 2)


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended as nullable fields."""
    return StructType(
        [
            *schema.fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def with_run_date(schema: StructType) -> StructType:
    """Return ``schema`` plus the ``snapshot_date`` column that is present when reading multiple run dates."""
    return extend_schema(schema, snapshot_date=DateType())


USERS = extend_schema(
    StructType(),
    user_id=LongType(),
    full_name=StringType(),
    email=StringType(),
    signup_date=TimestampNTZType(),
)
ORDERS = extend_schema(
    StructType(),
    order_id=LongType(),
    user_id=LongType(),
    order_status=StringType(),
    order_amount=MONEY,
    created_at=TimestampNTZType(),
)
SOURCE_SCHEMAS = {"users": USERS, "orders": ORDERS}
USER_LOADS = with_run_date(USERS)
ORDER_LOADS = with_run_date(ORDERS)
STG_USERS = extend_schema(USERS, clean_email=StringType(), signup_day=DateType())
STG_ORDERS = extend_schema(
    ORDERS, clean_order_status=StringType(), order_date=DateType()
)
DIM_USERS = extend_schema(
    USERS,
    signup_day=DateType(),
    total_orders=LongType(),
    completed_orders=LongType(),
    lifetime_spend=DoubleType(),
    first_order_date=TimestampNTZType(),
    most_recent_order_date=TimestampNTZType(),
    customer_segment=StringType(),
)
DAILY_SALES = extend_schema(
    StructType(),
    order_date=DateType(),
    order_year=LongType(),
    order_month=LongType(),
    order_day=LongType(),
    total_orders=LongType(),
    unique_buyers=LongType(),
    completed_orders=LongType(),
    cancelled_orders=LongType(),
    pending_orders=LongType(),
    total_revenue=DoubleType(),
    average_order_value=DoubleType(),
)


def run_date_columns(df: DataFrame) -> list[str]:
    """Return ``["snapshot_date"]`` if ``df`` has that column, otherwise an empty list.

    Models add this to all grouping and join keys, so the same plan can build one date or many.
    """
    return [SNAPSHOT_DATE] if SNAPSHOT_DATE in df.columns else []


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise :class:`MissingColumn` if any column in ``names`` is missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumn(
            f"missing column(s) {', '.join(missing)}; found {', '.join(df.columns)}"
        )
