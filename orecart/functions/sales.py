"""Shared business rules for staged orders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from orecart.schemas import MONEY, MONEY_TOTAL

# Order statuses recognised by the sales metrics.
COMPLETED, CANCELLED, PENDING = STATUSES = ("COMPLETED", "CANCELLED", "PENDING")

# Customer segments from highest to lowest spend, and the minimum spend for VIP.
VIP, ACTIVE, INACTIVE = SEGMENTS = ("VIP", "Active", "Inactive")
VIP_SPEND = 200


def has_status(status: str) -> Column:
    """Check whether an order has ``status``. The order's status is upper-cased in staging but not trimmed."""
    return col("clean_order_status") == status


def status_group(status: Column) -> Column:
    """Return ``status`` if it is a known status, otherwise OTHER. Expects upper-case input."""
    return when(status.isin(*STATUSES), status).otherwise("OTHER")


def completed_amount() -> Column:
    """Return an order's revenue contribution: its amount if completed, otherwise null."""
    return when(has_status(COMPLETED), col("order_amount"))


def zero_if_null(number: Column | str) -> Column:
    """Return ``number``, replacing null with 0."""
    return coalesce(number, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts as an exact decimal, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def revenue() -> Column:
    """Sum the completed order amounts as an exact decimal."""
    return money_sum(completed_amount())


def customer_segment(spend: Column) -> Column:
    """Return the customer segment for a total ``spend`` on completed orders."""
    return when(spend >= VIP_SPEND, VIP).when(spend > 0, ACTIVE).otherwise(INACTIVE)


def as_double(number: Column | str) -> Column:
    """Cast an exact value to double for output. Apply last, after all sums and comparisons."""
    return (
        col(number).cast("double").alias(number)
        if isinstance(number, str)
        else number.cast("double")
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null if ``denominator`` is 0."""
    return try_divide(as_double(numerator), as_double(denominator))


def cents(amount: str) -> Column:
    """Convert an amount to integer cents."""
    return (col(amount) * 100).cast("long")


def from_cents(amount_cents: Column) -> Column:
    """Convert integer cents to a decimal amount. Inverse of :func:`cents`."""
    return (amount_cents.cast("decimal(20,0)") / 100).cast(MONEY)
