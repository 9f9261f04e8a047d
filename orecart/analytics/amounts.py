"""Exact distribution statistics for order amounts. Both reports operate on histograms rather than individual orders."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import isqrt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, lit, pmod

from orecart.functions.sales import COMPLETED, cents, has_status
from orecart.functions.times import floor_div, period_start
from orecart.operators.ordered import quantile_rank, values_at_ranks
from orecart.session import create_local_df
from orecart.sources.scratch import materialize

PERCENTILES = (25, 50, 75, 95, 99)
OUTLIER_DEVIATIONS = 5

# Squaring large amounts overflows Spark's decimal type, so split them into high and low nine-digit parts first.
_SPLIT_BASE = 10**9
_RANGE_SCHEMA = (
    "order_month date, rounds bigint, kept_rows bigint, outlier_rows bigint, "
    "lowest_kept decimal(18,2), highest_kept decimal(18,2), mean_kept double"
)


def value_percentiles(orders: DataFrame) -> DataFrame:
    """Compute percentiles of completed order amounts per month and overall (``all``), without interpolation."""
    valid_orders = orders.filter(has_status(COMPLETED)).dropna(subset="order_amount")
    monthly_counts = valid_orders.groupBy(
        period_start("order_date", "month").alias("month"), "order_amount"
    ).count()
    period = explode(array(col("month").cast("string").substr(1, 7), lit("all")))
    period_counts = monthly_counts.withColumn("period", period).dropna(subset="period")
    histogram = period_counts.groupBy("period", "order_amount").agg(
        F.sum("count").alias("count")
    )
    ranks = {
        f"p{percentile}": quantile_rank(percentile, 100) for percentile in PERCENTILES
    }
    return values_at_ranks(
        histogram, ["period"], "order_amount", ranks
    ).withColumnRenamed("size", "order_rows")


class Moments(NamedTuple):
    """Exact summary statistics for a month's current inlier amounts, in cents."""

    rows: int
    total: int
    squares: int
    lowest: int
    highest: int

    def limits(self, num_stddevs: int) -> tuple[int, int]:
        """Return the current range clipped to within ``num_stddevs`` standard deviations of the mean."""
        scaled_margin = isqrt(
            num_stddevs**2 * (self.rows * self.squares - self.total**2)
        )
        # Mean +/- margin in whole cents, rounding the lower bound up and the upper bound down.
        low = -((scaled_margin - self.total) // self.rows)
        high = (self.total + scaled_margin) // self.rows
        return max(self.lowest, low), min(self.highest, high)

    def range_and_mean(self) -> tuple[Decimal, Decimal, float]:
        """Return the minimum, maximum and mean amount, converted from cents to currency units."""
        mean = Fraction(self.total, 100 * self.rows)
        return (
            Decimal(self.lowest).scaleb(-2),
            Decimal(self.highest).scaleb(-2),
            float(mean),
        )


def compute_inlier_ranges(
    orders: DataFrame, num_stddevs: int = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Compute each month's range of inlier amounts using iterative sigma clipping.

    Iteration is needed because a large outlier can inflate the standard deviation enough to mask smaller ones.
    Each iteration runs one aggregation over the unconverged months and collects five statistics per month.
    Bounds are derived with integer arithmetic, so amounts exactly on a bound are classified correctly.
    """
    month = period_start("order_date", "month").alias("order_month")
    valid_orders = orders.dropna(subset="order_amount")
    histogram = materialize(
        valid_orders.groupBy(month, cents("order_amount").alias("cents")).count()
    )

    pending = _compute_moments(histogram)
    row_counts = {month: moments.rows for month, moments in pending.items()}
    results, iteration = [], 0
    while pending:
        next_limits = {}
        for month, stats in pending.items():
            limits = stats.limits(num_stddevs)
            if limits == (stats.lowest, stats.highest):
                results.append(
                    (
                        month,
                        iteration,
                        stats.rows,
                        row_counts[month] - stats.rows,
                        *stats.range_and_mean(),
                    )
                )
            else:
                next_limits[month] = limits
        pending = (
            _compute_moments(_filter_within_limits(histogram, next_limits))
            if next_limits
            else {}
        )
        iteration += 1
    return create_local_df(orders.sparkSession, results, _RANGE_SCHEMA)


def _filter_within_limits(
    histogram: DataFrame, limits: dict[date | None, tuple[int, int]]
) -> DataFrame:
    """Filter the histogram to the given months and to amounts within each month's inclusive limits."""
    rows = [(month, *bounds) for month, bounds in limits.items()]
    # Small enough to broadcast: one row per month.
    bounds = broadcast(
        create_local_df(
            histogram.sparkSession, rows, "month date, low bigint, high bigint"
        )
    )
    joined = histogram.join(bounds, col("order_month").eqNullSafe(col("month")))
    return joined.filter(col("cents").between(col("low"), col("high")))


def _compute_moments(histogram: DataFrame) -> dict[date | None, Moments]:
    amount = col("cents")
    count = col("count").cast("decimal(17,0)")
    high_part = floor_div(amount, _SPLIT_BASE)
    low_part = pmod(amount, lit(_SPLIT_BASE))
    terms = (amount, high_part * high_part, high_part * low_part, low_part * low_part)
    monthly_stats = histogram.groupBy("order_month").agg(
        F.sum("count"),
        F.min(amount),
        F.max(amount),
        *(F.sum(term.cast("decimal(20,0)") * count) for term in terms),
    )
    return {
        month: Moments(
            n,
            int(total),
            (int(high_sq) * _SPLIT_BASE + 2 * int(cross)) * _SPLIT_BASE + int(low_sq),
            min_cents,
            max_cents,
        )
        for month, n, min_cents, max_cents, total, high_sq, cross, low_sq in monthly_stats.collect()
    }
