"""Time-series sales reports: rollups, trends and anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    isnotnull,
    lag,
    lit,
    sort_array,
    transform,
    when,
)

from orecart.functions.sales import (
    as_double,
    money_sum,
    zero_if_null,
    safe_divide,
    revenue,
    customer_segment,
)
from orecart.functions.times import period_start
from orecart.models.gold import (
    ADDITIVE_MEASURES,
    DISTINCT_COUNTS,
    additive_measures,
    published_measures,
)
from orecart.operators.distinct import count_and_sum, build_id_bitmaps, count_bitmap_ids
from orecart.operators.skew import salted_join
from orecart.operators.timeline import (
    build_date_spine,
    explode_periods,
    with_trailing_windows,
)
from orecart.session import create_local_df, union_by_name
from orecart.sources.scratch import materialize

ROLLUP_GRAINS = ("day", "month", "quarter", "year", "total")
# 52 weeks, so year-over-year comparisons use the same weekday.
YEAR_IN_DAYS = 364
BASELINE_WEEKS = 8
ANOMALY_MAD_THRESHOLD = 5


def rollup(orders: DataFrame) -> DataFrame:
    """Roll up sales by day, month, quarter and year, plus a ``total`` row that includes undated orders.

    Distinct counts are not additive, but their ID bitmaps can be merged. Orders are therefore aggregated
    to daily grain once, and coarser grains are derived from the daily aggregates.
    """
    period_keys = ["grain", "period_start"]
    partial_aggs = [
        create_local_df(orders.sparkSession, [("total",)], "grain string"),
        explode_periods(
            orders.groupBy("order_date").agg(*additive_measures()),
            "order_date",
            ROLLUP_GRAINS,
        ),
    ]
    for measure, id_column in DISTINCT_COUNTS.items():
        # Partition by bitmap word so merging days into periods needs no additional shuffle.
        daily_bitmaps = build_id_bitmaps(orders, ["order_date"], id_column).repartition(
            "word"
        )
        grouped_bitmaps = explode_periods(
            daily_bitmaps, "order_date", ROLLUP_GRAINS
        ).groupBy(*period_keys, "word")
        partial_aggs.append(grouped_bitmaps.agg(bit_or("bits").alias(measure)))

    period_totals = (
        union_by_name(partial_aggs)
        .groupBy(*period_keys)
        .agg(
            *(count_bitmap_ids(name).alias(name) for name in DISTINCT_COUNTS),
            *(zero_if_null(F.sum(name)).alias(name) for name in ADDITIVE_MEASURES),
        )
    )
    return period_totals.select(*period_keys, *published_measures())


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Return exact daily ``revenue`` from the first to the last order date, filling days without orders with 0."""
    daily = (
        orders.filter(isnotnull("order_date"))
        .groupBy("order_date")
        .agg(revenue().alias("revenue"))
    )
    return (
        build_date_spine(daily, "order_date")
        .join(daily, "order_date", "left")
        .withColumn("revenue", zero_if_null("revenue"))
    )


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Return daily revenue with moving averages, month-to-date totals, and week-over-week and year-over-year changes."""

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        def moving_average(num_days: int) -> Column:
            trailing_window = window.rowsBetween(1 - num_days, 0)
            return safe_divide(
                F.sum("revenue").over(trailing_window), count("*").over(trailing_window)
            )

        def revenue_change(lag_days: int) -> Column:
            return as_double(col("revenue") - lag("revenue", lag_days).over(window))

        return {
            "average_7d": moving_average(7),
            "average_28d": moving_average(28),
            "week_change": revenue_change(7),
            "year_change": revenue_change(YEAR_IN_DAYS),
        }

    month_window = Window.partitionBy(period_start("order_date", "month")).orderBy(
        "order_date"
    )
    return with_trailing_windows(
        daily_revenue(orders), "order_date", build_trend_columns
    ).select(
        "order_date",
        as_double("revenue"),
        "average_7d",
        "average_28d",
        as_double(F.sum("revenue").over(month_window)).alias("month_to_date"),
        "week_change",
        "year_change",
    )


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    n = BASELINE_WEEKS
    return (sorted_values[(n - 1) // 2] + sorted_values[n // 2]).cast(
        "decimal(32,3)"
    ) * lit(0.5).cast("decimal(1,1)")


def detect_revenue_anomalies(orders: DataFrame) -> DataFrame:
    """Compare daily revenue with the same weekday in the previous eight weeks and classify it in ``verdict``.

    Uses the median and median absolute deviation (MAD), so an earlier spike does not mask a later one.
    The arithmetic is exact, so values on the threshold are classified deterministically.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "before": array(
                *(
                    lag("revenue", 7 * week).over(window)
                    for week in range(1, BASELINE_WEEKS + 1)
                )
            )
        }

    with_baseline = (
        with_trailing_windows(daily_revenue(orders), "order_date", build_lag_columns)
        .filter(col("before")[BASELINE_WEEKS - 1].isNotNull())
        .withColumn("expected", _median(col("before")))
        .withColumn(
            "spread", _median(transform("before", lambda x: F.abs(x - col("expected"))))
        )
    )
    deviation = col("revenue") - col("expected")
    threshold = col("spread") * ANOMALY_MAD_THRESHOLD
    label = (
        when(deviation > threshold, "high")
        .when(-deviation > threshold, "low")
        .otherwise("normal")
    )
    return with_baseline.select(
        "order_date",
        *map(as_double, ("revenue", "expected", "spread")),
        label.alias("verdict"),
    )


def monthly_by_segment(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate monthly sales by the buyer's current segment, using ``Unknown`` for orders with no matching user.

    Segments, buyer counts and revenue are derived from one row per buyer and month. Only the distinct order
    count needs a row-level join to the segments, because an order ID can appear under multiple buyers.
    """
    group_keys = ["order_month", "customer_segment"]
    with_month = orders.withColumn("order_month", period_start("order_date", "month"))
    monthly_spend = materialize(
        with_month.groupBy("order_month", "user_id").agg(revenue().alias("spend"))
    )
    buyer_segments = monthly_spend.groupBy("user_id").agg(
        customer_segment(money_sum("spend")).alias("customer_segment")
    )
    known_segments = materialize(
        buyer_segments.join(users.select("user_id").distinct(), "user_id")
    )
    defaults = {"customer_segment": "Unknown"}

    buyers = monthly_spend.join(known_segments, "user_id", "left").fillna(defaults)
    order_ids = salted_join(
        with_month.select("order_month", "order_id", "user_id"),
        known_segments,
        ["user_id"],
    ).fillna(defaults)
    order_counts = count_and_sum(order_ids, group_keys, {"total_orders": "order_id"})
    sales = (
        union_by_name([buyers, order_counts])
        .groupBy(*group_keys)
        .agg(
            F.sum("total_orders").alias("total_orders"),
            count("user_id").alias("unique_buyers"),
            money_sum("spend").alias("total_revenue"),
        )
    )
    share = safe_divide(
        "total_revenue", F.sum("total_revenue").over(Window.partitionBy("order_month"))
    )
    return sales.withColumns(
        {"total_revenue": as_double("total_revenue"), "revenue_share": share}
    )
