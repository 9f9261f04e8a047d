"""Predict each buyer's repeat purchases and spend in the months after a cutoff date.

The models are trained on features as of one horizon before the cutoff, with labels from the period
up to the cutoff. To prevent leakage, data on or after the cutoff never affects a prediction and is
used only for the actual outcome columns.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    explode,
    isnull,
    least,
    lit,
    log,
    log1p,
    when,
)

from orecart.functions.sales import as_double, completed_amount, money_sum
from orecart.learning.regression import fit_logistic_regression, fit_linear_regression
from orecart.session import run_concurrently
from orecart.sources.scratch import materialize

HORIZON = timedelta(days=90)
RECENT_DAYS = (30, 90, 270)
# Cap on predicted log spend, which keeps every prediction finite.
MAX_LOG_SPEND = 40.0


def repeat_purchase(
    orders: DataFrame, cutoff: date, horizon: timedelta = HORIZON
) -> DataFrame:
    """Predict each pre-cutoff buyer's reorder ``probability`` within ``horizon``, alongside the ``reordered`` label."""
    train_df, scoring_df = _build_train_and_scoring_sets(orders, cutoff, horizon)
    probability = fit_logistic_regression(
        train_df, _activity_features(), col("reordered")
    )
    return scoring_df.select("user_id", "reordered", probability.alias("probability"))


def future_spend(
    orders: DataFrame, cutoff: date, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return each pre-cutoff buyer's ``predicted_spend`` and ``actual_spend`` within ``horizon``.

    This is a hurdle model: the probability of any spend times the typical spend when it is positive. The latter is
    fitted on a log scale to limit the influence of outliers, such as an amount mistyped into the billions.
    """
    train_df, scoring_df = _build_train_and_scoring_sets(orders, cutoff, horizon)
    spend = col("actual_spend")
    amount_features = [coalesce("log_amount", lit(0.0)), isnull("log_amount")]
    spend_probability, log_spend = run_concurrently(
        orders.sparkSession,
        lambda: fit_logistic_regression(train_df, _activity_features(), spend > 0),
        lambda: fit_linear_regression(
            train_df.filter(spend > 0),
            _activity_features() + amount_features,
            log(spend),
        ),
    )
    prediction = spend_probability * exp(least(log_spend, lit(MAX_LOG_SPEND)))
    return scoring_df.select(
        "user_id", as_double("actual_spend"), prediction.alias("predicted_spend")
    )


def _activity_features() -> list[Column]:
    return [
        log1p(name)
        for name in (
            "orders",
            "days_idle",
            "days_known",
            *(f"orders_{n}d" for n in RECENT_DAYS),
        )
    ]


def _build_train_and_scoring_sets(
    orders: DataFrame, cutoff: date, horizon: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Build buyer features and labels as of ``cutoff - horizon`` (training) and ``cutoff`` (scoring) in one pass."""
    as_of_dates = (cutoff - horizon, cutoff)
    exploded_df = orders.dropna(subset="user_id").withColumn(
        "viewpoint", explode(lit(list(as_of_dates)))
    )
    age_days = datediff("viewpoint", "order_date")
    is_past = age_days > 0
    log_amount = when(is_past & (completed_amount() > 0), log("order_amount")).cast(
        "decimal(9,6)"
    )
    buyers = materialize(
        exploded_df.filter(age_days > -horizon.days)
        .groupBy("viewpoint", "user_id")
        .agg(
            count_if(is_past).alias("orders"),
            F.min(when(is_past, age_days)).alias("days_idle"),
            F.max(age_days).alias("days_known"),
            *(
                count_if(age_days.between(1, days)).alias(f"orders_{days}d")
                for days in RECENT_DAYS
            ),
            avg(log_amount).cast("double").alias("log_amount"),
            bool_or(~is_past).alias("reordered"),
            money_sum(when(~is_past, completed_amount())).alias("actual_spend"),
        )
        .filter(col("orders") > 0)
    )
    train_df, scoring_df = (
        buyers.filter(col("viewpoint") == as_of) for as_of in as_of_dates
    )
    return train_df, scoring_df
