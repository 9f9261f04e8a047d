"""Predict the cancellation risk of new orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, log, log1p, when

from orecart.functions.sales import (
    CANCELLED,
    COMPLETED,
    PENDING,
    has_status,
    zero_if_null,
)
from orecart.functions.times import timestamp_literal
from orecart.learning.regression import fit_logistic_regression
from orecart.operators.skew import HotKeys, find_hot_keys
from orecart.sources.scratch import materialize

ORDER_COLUMNS = ("order_id", "user_id", "order_amount", "created_at")
# Smoothing strength: at this many orders, a buyer's own cancellation rate has the same weight as the shop-wide rate.
PRIOR_ORDERS = 5
# Start hours of the morning, afternoon and evening buckets.
DAY_PARTS = (6, 12, 18)


def cancellation_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return settled orders on or after ``cutoff`` with their ``cancelled`` label and predicted ``probability``.

    The model is trained only on orders before ``cutoff``, so the result serves as a backtest.
    """
    settled = _label_settled_orders(orders)
    is_past = col("created_at") < timestamp_literal(cutoff)
    return _score_orders(
        settled.filter(~is_past),
        settled.filter(is_past),
        find_hot_keys(orders, ["user_id"]),
    )


def predict_cancellation_risk(orders: DataFrame) -> DataFrame:
    """Predict the cancellation ``probability`` of each pending order, training on all settled orders."""
    pending = orders.filter(has_status(PENDING)).select(*ORDER_COLUMNS)
    return _score_orders(
        pending, _label_settled_orders(orders), find_hot_keys(orders, ["user_id"])
    )


def _label_settled_orders(orders: DataFrame) -> DataFrame:
    settled = orders.filter(has_status(COMPLETED) | has_status(CANCELLED))
    return settled.select(*ORDER_COLUMNS, has_status(CANCELLED).alias("cancelled"))


def _score_orders(
    orders: DataFrame, history_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Score ``orders`` using their amount, time of day and the buyer's cancellation rate in ``history_df``."""
    cancelled = col("cancelled")
    buyer_stats = materialize(
        history_df.groupBy("user_id").agg(
            count("*").alias("orders"), count_if(cancelled).alias("cancellations")
        )
    )
    total_orders, total_cancelled = buyer_stats.agg(
        zero_if_null(F.sum("orders")), zero_if_null(F.sum("cancellations"))
    ).first()

    # Leave each training row out of its buyer's stats to avoid target leakage: a new order's outcome is unknown.
    train_df = hot_keys.join(history_df.drop("order_id"), buyer_stats).withColumns(
        {
            "orders": col("orders") - 1,
            "cancellations": col("cancellations") - cancelled.cast("int"),
        }
    )
    probability = fit_logistic_regression(
        train_df, _build_features((total_cancelled + 1) / (total_orders + 2)), cancelled
    )
    return hot_keys.join(orders, buyer_stats).select(
        *orders.columns, probability.alias("probability")
    )


def _build_features(prior_rate: float) -> list[Column]:
    rate = (zero_if_null("cancellations") + PRIOR_ORDERS * prior_rate) / (
        zero_if_null("orders") + PRIOR_ORDERS
    )
    has_positive_amount = coalesce(col("order_amount") > 0, lit(False))
    log_amount = when(has_positive_amount, log1p("order_amount")).otherwise(0.0)
    hour = zero_if_null(F.hour("created_at"))
    return [
        log(rate / (1 - rate)),
        log_amount,
        has_positive_amount,
        *(hour >= start for start in DAY_PARTS),
    ]
