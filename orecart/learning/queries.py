"""Entry points that run the models on a folder of shop exports, with cutoffs early enough to compare with actuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orecart.learning.buyers import future_spend, repeat_purchase
from orecart.learning.cancellation import cancellation_risk, predict_cancellation_risk
from orecart.learning.clusters import customer_clusters
from orecart.learning.forecast import forecast_revenue
from orecart.shop import RUN_DATE, ShopExport

CUTOFF = date(2026, 5, 1)
FORECAST_START = date(2026, 7, 1)


def predict_repeat_purchase(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each buyer's probability of reordering within 90 days of ``cutoff``."""
    return repeat_purchase(ShopExport(spark, folder).staged_orders, cutoff)


def predict_customer_spend(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each buyer's spend within 90 days of ``cutoff``."""
    return future_spend(ShopExport(spark, folder).staged_orders, cutoff)


def predict_cancellation(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the cancellation probability of each settled order created on or after ``cutoff``."""
    return cancellation_risk(ShopExport(spark, folder).staged_orders, cutoff)


def score_pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the cancellation probability of each pending order."""
    return predict_cancellation_risk(ShopExport(spark, folder).staged_orders)


def forecast_daily_revenue(
    spark: SparkSession, folder: str, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual daily revenue for the four weeks from ``start``."""
    return forecast_revenue(ShopExport(spark, folder).staged_orders, start)


def cluster_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each buyer to one of five clusters based on recency, frequency and spend."""
    return customer_clusters(ShopExport(spark, folder).staged_orders, RUN_DATE)
