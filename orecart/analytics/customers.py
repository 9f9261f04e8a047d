"""Customer value reports: top spenders, revenue concentration and RFM scores."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, lit, row_number

from orecart.functions.sales import (
    COMPLETED,
    as_double,
    has_status,
    safe_divide,
    revenue,
)
from orecart.functions.times import timestamp_literal, period_start
from orecart.operators.ordered import quantile_rank, running_totals, values_at_ranks
from orecart.schemas import MONEY_TOTAL
from orecart.sources.scratch import materialize

SCORE_LEVELS = 5


def top_by_month(orders: DataFrame, users: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` known customers by completed spend per month, breaking ties by lowest user ID.

    Spark applies the top-N limit within each task before shuffling by month.
    """
    completed_orders = orders.filter(has_status(COMPLETED)).dropna(subset="order_date")
    monthly_spend = completed_orders.groupBy(
        period_start("order_date", "month").alias("order_month"), "user_id"
    ).agg(count("*").alias("completed_orders"), revenue().alias("spend"))
    known_users = users.groupBy("user_id").agg(F.min("clean_email").alias("email"))
    rank = row_number().over(
        Window.partitionBy("order_month").orderBy(desc("spend"), "user_id")
    )
    ranked = (
        monthly_spend.filter(col("spend") > 0)
        .join(known_users, "user_id")
        .withColumn("spend_rank", rank)
    )
    return ranked.filter(col("spend_rank") <= top_n).select(
        "order_month",
        col("spend_rank").cast("long"),
        "user_id",
        "email",
        "completed_orders",
        as_double("spend"),
    )


def concentration(orders: DataFrame) -> DataFrame:
    """Rank buyers with positive spend and compute the cumulative share of buyers and revenue at each rank."""
    user_spend = (
        orders.dropna(subset="user_id").groupBy("user_id").agg(revenue().alias("spend"))
    )
    buyers = user_spend.filter(col("spend") > 0).withColumns(
        {"descending": -col("spend"), "buyers": lit(1)}
    )
    return running_totals(
        buyers, [], ["descending", "user_id"], ["buyers", "spend"]
    ).select(
        "user_id",
        as_double("spend").alias("lifetime_spend"),
        col("running_buyers").alias("spend_rank"),
        safe_divide("running_buyers", "total_buyers").alias("buyer_share"),
        safe_divide("running_spend", "total_spend").alias("revenue_share"),
    )


def recency_frequency_monetary(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's recency in days, order count and exact spend from completed orders through ``as_of``."""
    eligible_orders = orders.filter(
        has_status(COMPLETED)
        & (col("created_at") < timestamp_literal(as_of + timedelta(days=1)))
    )
    return (
        eligible_orders.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), F.max("order_date"))
            .cast("long")
            .alias("recency_days"),
            count("*").alias("frequency"),
            revenue().alias("monetary"),
        )
    )


def rfm_scores(orders: DataFrame, as_of: date) -> DataFrame:
    """Assign each buyer quintile scores from 1 (worst) to 5 for recency, frequency and spend.

    Ties get the same score. A buyer scores above a quintile only when their value strictly exceeds its
    cutoff, so twelve exact order statistics are enough to score all buyers without a global ranking.
    """
    buyers = materialize(recency_frequency_monetary(orders, as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    metric_values = buyers.select(
        *(
            metric.cast(MONEY_TOTAL).alias(score_name)
            for score_name, metric in metrics.items()
        )
    )
    histogram = (
        metric_values.unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    cutoff_ranks = {
        f"step_{level}": quantile_rank(level, SCORE_LEVELS)
        for level in range(1, SCORE_LEVELS)
    }
    cutoff_rows = values_at_ranks(histogram, ["score"], "merit", cutoff_ranks).collect()
    cutoffs = {row.score: [row[name] for name in cutoff_ranks] for row in cutoff_rows}

    min_score = lit(1).cast("long")
    scores = {
        score_name: sum(
            ((metric > cutoff).cast("long") for cutoff in cutoffs.get(score_name, [])),
            min_score,
        )
        for score_name, metric in metrics.items()
    }
    return buyers.withColumns({"monetary": as_double("monetary"), **scores})
