"""Entry points for running the sales and customer reports on a directory of shop exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orecart.analytics import activity, amounts, customers, orders, sales, sketches
from orecart.functions.sales import as_double
from orecart.models.gold import order_stats_per_user
from orecart.models.silver import stage_orders
from orecart.shop import RUN_DATE, ShopExport, scratch_lake


def user_order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, spend and first and last order per buyer, including buyers with no user record."""
    stats = order_stats_per_user(ShopExport(spark, data_dir).staged_orders)
    return stats.withColumn("lifetime_spend", as_double("lifetime_spend"))


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by day, month, quarter, year and overall, with exact distinct counts at each grain."""
    return sales.rollup(ShopExport(spark, data_dir).staged_orders)


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with moving averages and week-over-week and year-over-year changes."""
    return sales.revenue_trend(ShopExport(spark, data_dir).staged_orders)


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily revenue anomalies relative to the same weekday in previous weeks."""
    return sales.detect_revenue_anomalies(ShopExport(spark, data_dir).staged_orders)


def segment_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by the buyer's current segment."""
    shop = ShopExport(spark, data_dir)
    return sales.monthly_by_segment(shop.staged_orders, shop.staged_users)


def rolling_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active buyers for each calendar day."""
    return activity.rolling_buyers(ShopExport(spark, data_dir).staged_orders)


def buyer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned buyers by month."""
    return activity.growth_accounting(ShopExport(spark, data_dir).staged_orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each signup cohort."""
    shop = ShopExport(spark, data_dir)
    return activity.cohort_retention(shop.staged_orders, shop.staged_users)


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion counts and time to first completed order by signup week."""
    shop = ShopExport(spark, data_dir)
    return activity.signup_conversion(shop.staged_orders, shop.staged_users)


def top_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend for each month."""
    shop = ShopExport(spark, data_dir)
    return customers.top_by_month(shop.staged_orders, shop.staged_users)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buyers by spend and compute their cumulative share of revenue."""
    return customers.concentration(ShopExport(spark, data_dir).staged_orders)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend as of the run date."""
    return customers.rfm_scores(ShopExport(spark, data_dir).staged_orders, RUN_DATE)


def order_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the buyer's cumulative spend and segment at order time."""
    return orders.running_spend(ShopExport(spark, data_dir).staged_orders)


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders placed within a minute of an earlier order with the same buyer and amount."""
    return orders.find_duplicate_submissions(ShopExport(spark, data_dir).staged_orders)


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of completed order value, by month and overall."""
    return amounts.value_percentiles(ShopExport(spark, data_dir).staged_orders)


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of inlier order amounts and the outlier count for each month."""
    return amounts.compute_inlier_ranges(ShopExport(spark, data_dir).staged_orders)


def approx_buyers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches, then merge them to estimate distinct orders and buyers over longer periods."""
    sketch_table = scratch_lake(spark).gold("daily_sales_sketches")
    sketch_table.write(
        RUN_DATE,
        sketches.build_daily_sketches(ShopExport(spark, data_dir).staged_orders),
    )
    return sketches.estimate_distinct_by_period(sketch_table.read(RUN_DATE))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles for each snapshot and status."""
    return sketches.value_quantiles(
        stage_orders(ShopExport(spark, data_dir).order_snapshots)
    )


def approx_heavy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buyers who account for a large share of each snapshot's orders."""
    return sketches.find_heavy_hitter_buyers(
        ShopExport(spark, data_dir).order_snapshots
    )
