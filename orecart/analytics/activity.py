"""Buyer activity, conversion, retention and churn metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    least,
    lit,
    sequence,
    when,
)

from orecart.functions.sales import (
    COMPLETED,
    as_double,
    has_status,
    money_sum,
    zero_if_null,
    safe_divide,
    revenue,
)
from orecart.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
    months_apart,
    period_start,
)
from orecart.operators.ordered import quantile_rank, values_at_ranks
from orecart.operators.skew import salted_join
from orecart.operators.timeline import (
    active_periods,
    build_date_spine,
    with_trailing_windows,
)
from orecart.session import union_by_name

# Window lengths, in days, for the activity and conversion metrics.
ROLLING_WINDOW_DAYS = (1, 7, 30)


def rolling_buyers(orders: DataFrame) -> DataFrame:
    """Return exact distinct buyer counts over trailing 1-, 7- and 30-day windows for each calendar day.

    On any given day, a buyer is counted under their most recent order date. Grouping order dates by how long
    they remain the most recent yields a small daily histogram. All windows are derived from it, which avoids
    exploding each order or buyer into 30 rows.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS)
    buyer_days = active_periods(
        orders.dropna(subset="order_date"), "user_id", "order_date"
    )
    days_as_latest = least(datediff("next", "order_date"), lit(max_window_days)).alias(
        "days"
    )
    histogram = buyer_days.groupBy("order_date", days_as_latest).agg(
        F.count("user_id").alias("buyers")
    )

    exploded = histogram.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
    window_counts = exploded.groupBy(
        date_add("order_date", "age").alias("order_date")
    ).agg(
        *(
            F.sum(when(col("age") < days, col("buyers"))).alias(f"buyers_{days}d")
            for days in ROLLING_WINDOW_DAYS
        )
    )
    daily_counts = (
        build_date_spine(histogram, "order_date")
        .join(window_counts, "order_date", "left")
        .fillna(0)
    )
    return daily_counts.withColumn(
        "stickiness", safe_divide("buyers_1d", f"buyers_{max_window_days}d")
    )


def growth_accounting(orders: DataFrame) -> DataFrame:
    """Count active, new, retained, returning and churned buyers per month, based on completed orders."""
    month = col("order_month")
    completed_orders = orders.filter(has_status(COMPLETED)).dropna(
        subset=["user_id", "order_date"]
    )
    buyer_months = active_periods(
        completed_orders.withColumn("order_month", period_start("order_date", "month")),
        "user_id",
        "order_month",
    )
    gap_months = months_apart("previous", month)
    counts = buyer_months.groupBy(month).agg(
        F.count("*").alias("active_buyers"),
        count_if(gap_months.isNull()).alias("new_buyers"),
        count_if(gap_months == 1).alias("retained_buyers"),
        count_if(gap_months > 1).alias("returning_buyers"),
    )
    monthly_counts = (
        build_date_spine(counts, "order_month", "MONTH")
        .join(counts, "order_month", "left")
        .fillna(0)
    )
    return with_trailing_windows(
        monthly_counts,
        "order_month",
        lambda window: {
            "lost_buyers": zero_if_null(lag("active_buyers").over(window))
            - col("retained_buyers")
        },
    )


def _signup_dates(users: DataFrame) -> DataFrame:
    valid_users = users.dropna(subset=["user_id", "signup_date"])
    return valid_users.groupBy("user_id").agg(F.min("signup_date").alias("signup_date"))


def cohort_retention(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per user by signup month and months since signup."""
    cohort_month = period_start(col("signup_date").cast("date"), "month").alias(
        "cohort_month"
    )
    user_cohorts = _signup_dates(users).select("user_id", cohort_month)
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_users")
    )

    # Pre-aggregate to one row per buyer and month so high-volume buyers don't skew the join.
    month = period_start("order_date", "month").alias("month")
    monthly_spend = orders.groupBy("user_id", month).agg(revenue().alias("spent"))
    activity = monthly_spend.join(user_cohorts, "user_id").withColumn(
        "month_offset", months_apart("cohort_month", "month")
    )
    cohort_metrics = (
        activity.filter(col("month_offset") >= 0)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count("*").alias("active_users"), money_sum("spent").alias("revenue"))
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("month_offset")
    )
    return cohort_metrics.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_users",
        "active_users",
        safe_divide("active_users", "cohort_users").alias("retention"),
        as_double("revenue"),
        safe_divide(cumulative_revenue, "cohort_users").alias("value_per_user"),
    )


def signup_conversion(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Compute conversion counts and the exact median time to first completed order for each signup week."""
    signups = _signup_dates(users)
    completed = (
        orders.filter(has_status(COMPLETED)).select("user_id", "created_at").dropna()
    )
    after_signup = salted_join(completed, signups, ["user_id"], "inner").filter(
        col("created_at") >= col("signup_date")
    )
    first_order_at = F.min("created_at").alias("created_at")
    user_conversions = (
        union_by_name([signups, after_signup])
        .groupBy("user_id", "signup_date")
        .agg(first_order_at)
    )

    week = period_start(col("signup_date").cast("date"), "week").alias("signup_week")
    delay = micros_between(col("signup_date"), col("created_at")).alias("delay")
    histogram = user_conversions.groupBy(week, delay).agg(
        F.count("*").alias("members"), F.count("created_at").alias("count")
    )

    window_counts = {
        f"within_{days}d": F.sum(when(col("delay") < days * DAY, col("count")))
        for days in ROLLING_WINDOW_DAYS
    }
    weekly_stats = values_at_ranks(
        histogram,
        ["signup_week"],
        "delay",
        {"lower": quantile_rank(1, 2), "upper": lambda size: floor_div(size, 2) + 1},
        F.sum("members").alias("signups"),
        *(zero_if_null(count).alias(name) for name, count in window_counts.items()),
    )
    median = (col("lower") + col("upper")) / (2 * MICROS_PER_SECOND)
    return weekly_stats.select(
        "signup_week",
        "signups",
        col("size").alias("converted"),
        *window_counts,
        median.alias("median_delay_seconds"),
    )
