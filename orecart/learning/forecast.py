"""Forecast daily revenue for the coming weeks from a robust weekly trend and day-of-week seasonality."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, datediff, lit

from orecart.functions.sales import (
    COMPLETED,
    as_double,
    has_status,
    zero_if_null,
    revenue,
)
from orecart.functions.times import timestamp_literal
from orecart.session import create_local_df

# Weights decay to a quarter at this many weeks before the last week with sales.
RECENT_WEEKS = 26
# Maximum number of lags used for pairwise slopes, so the slope count grows linearly with the history length.
NUM_LAGS = 128


def forecast_revenue(orders: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Return ``forecast_revenue`` and ``actual_revenue`` for ``days`` days from ``start``, fitted on earlier orders."""

    def aggregate_daily(in_period: Column) -> DataFrame:
        completed = orders.filter(in_period & has_status(COMPLETED))
        return completed.groupBy("order_date").agg(
            count("*").alias("orders"), as_double(revenue()).alias("revenue")
        )

    # Only one row per day with sales is collected to fit the model, regardless of order volume.
    is_past = col("created_at") < timestamp_literal(start)
    history = (
        aggregate_daily(is_past)
        .select(datediff("order_date", lit(start)), "orders", "revenue")
        .collect()
    )
    predictions = [
        (start + timedelta(days=offset), value)
        for offset, value in enumerate(_extrapolate(history, days))
    ]

    forecast_df = create_local_df(
        orders.sparkSession, predictions, "order_date date, forecast_revenue double"
    )
    actual_df = aggregate_daily(
        ~is_past & (col("created_at") < timestamp_literal(start + timedelta(days=days)))
    )
    joined_df = forecast_df.join(actual_df, "order_date", "left")
    return joined_df.select(
        "order_date",
        zero_if_null("revenue").alias("actual_revenue"),
        "forecast_revenue",
    )


def _extrapolate(history: list[Row], days: int) -> list[float]:
    """Forecast from ``history``: one (day offset, orders, revenue) row per day with sales, with offsets up to -1.

    The trend is a recency-weighted Theil-Sen line, and weekday shares are based on order counts rather than
    revenue. This makes the forecast robust to promotions, outages and outlier amounts. After a period with no
    sales, the trend resumes from the last week that had any.
    """
    if not history:
        return [0.0] * days
    day_offsets, orders, revenues = map(np.array, zip(*sorted(history)))
    weeks = day_offsets // 7 - day_offsets[0] // 7
    weekly_revenue = np.bincount(weeks, revenues)
    ages = np.arange(len(weekly_revenue))[::-1]
    weights = (1 + (ages / RECENT_WEEKS) ** 2) ** -2

    slope = 0.0
    if len(weekly_revenue) > 1:
        lags = np.unique(
            np.geomspace(1, len(weekly_revenue) - 1, NUM_LAGS).round().astype(int)
        )
        slopes = np.concatenate(
            [(weekly_revenue[lag:] - weekly_revenue[:-lag]) / lag for lag in lags]
        )
        slope = _weighted_median(
            slopes, np.concatenate([weights[lag:] * weights[:-lag] for lag in lags])
        )
    # If most weeks have no sales, the median is zero and uninformative, so fall back to the weighted mean.
    level = _weighted_median(weekly_revenue + slope * ages, weights) or np.average(
        weekly_revenue, weights=weights
    )

    shares = np.bincount(
        day_offsets % 7,
        weights[weeks] * orders / np.bincount(weeks, orders)[weeks],
        minlength=7,
    )
    days_ahead = np.arange(days)
    return (
        np.maximum(0, level + slope * (days_ahead // 7 + 1))
        * shares[days_ahead % 7]
        / shares.sum()
    ).tolist()


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")
