"""Tests for the ML models: holdout accuracy after the cutoff, data leakage and small training sets."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from orecart.learning import queries
from orecart.learning.buyers import future_spend, repeat_purchase
from orecart.learning.cancellation import cancellation_risk, predict_cancellation_risk
from orecart.learning.clusters import RFM_COLUMNS, customer_clusters
from orecart.learning.forecast import forecast_revenue
from orecart.learning.regression import fit_linear_regression
from orecart.models.silver import stage_orders
from orecart.shop import RUN_DATE, ShopExport
from tests.support import (
    EXPORT_KINDS,
    assert_tables_equal,
    make_order,
    make_orders_df,
    collect_sorted_rows,
    run_sql,
)

COMPLETED = "upper(order_status) = 'COMPLETED'"
HORIZON_FILTER = "created_at >= '2026-05-01' AND created_at < '2026-07-30'"
PRIOR_BUYERS_SQL = "FROM shop_orders WHERE user_id IS NOT NULL GROUP BY ALL HAVING min(created_at) < '2026-05-01'"
# Per model: SQL for the expected rows without the prediction (the last column), and the prediction's upper bound.
GROUND_TRUTH_QUERIES = {
    "predict_repeat_purchase": (
        f"SELECT user_id, bool_or({HORIZON_FILTER}) AS reordered {PRIOR_BUYERS_SQL}",
        1,
    ),
    "predict_customer_spend": (
        f"""SELECT user_id, coalesce(sum(order_amount) FILTER ({COMPLETED} AND {HORIZON_FILTER}), 0)::DOUBLE AS actual_spend
            {PRIOR_BUYERS_SQL}""",
        1e18,
    ),
    "predict_cancellation": (
        f"""SELECT order_id, user_id, order_amount, created_at, NOT {COMPLETED} AS cancelled FROM shop_orders
            WHERE upper(order_status) IN ('COMPLETED', 'CANCELLED') AND created_at >= '2026-05-01'""",
        1,
    ),
    "score_pending_orders": (
        "SELECT order_id, user_id, order_amount, created_at FROM shop_orders WHERE upper(order_status) = 'PENDING'",
        1,
    ),
    "forecast_daily_revenue": (
        f"""SELECT order_date, coalesce(sum(order_amount) FILTER ({COMPLETED}), 0)::DOUBLE AS actual_revenue
            FROM (SELECT DATE '2026-07-01' + unnest(range(28))::INT AS order_date)
            LEFT JOIN shop_orders ON created_at::DATE = order_date GROUP BY ALL""",
        1e18,
    ),
    "cluster_customers": (
        f"""SELECT user_id, DATE '2026-08-05' - max(created_at)::DATE AS recency_days, count(*) AS frequency,
                   coalesce(sum(order_amount), 0)::DOUBLE AS monetary
            FROM shop_orders WHERE {COMPLETED} AND user_id IS NOT NULL AND created_at < '2026-08-06' GROUP BY ALL""",
        4,
    ),
}


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("kind", EXPORT_KINDS)
@pytest.mark.parametrize("name", GROUND_TRUTH_QUERIES)
def test_rows_match_ground_truth_and_predictions_are_in_range(exports, name, kind):
    (sql, upper_bound), result = (
        GROUND_TRUTH_QUERIES[name],
        getattr(queries, name)(*exports[kind]).toArrow(),
    )
    assert_tables_equal(
        result.drop(result.column_names[-1:]), run_sql(exports[kind][1], sql)
    )
    assert all(0 <= value <= upper_bound for value in result.columns[-1].to_pylist())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_repeat_purchase_model_meets_auc_and_brier_score_thresholds(
    spark, data_dir, scale
):
    predictions = queries.predict_repeat_purchase(
        spark, str(data_dir / scale)
    ).toPandas()
    assert compute_roc_auc(predictions.reordered, predictions.probability) >= 0.78
    assert (
        (predictions.reordered - predictions.probability) ** 2
    ).mean() <= 0.85 * predictions.reordered.var(ddof=0)


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.6), ("sf0.1", 0.65)])
def test_cancellation_model_meets_auc_threshold(spark, data_dir, scale, least):
    predictions = queries.predict_cancellation(spark, str(data_dir / scale)).toPandas()
    assert compute_roc_auc(predictions.cancelled, predictions.probability) >= least


def test_pending_order_scores_meet_auc_threshold_on_held_out_labels(spark, data_dir):
    orders_df = ShopExport(spark, str(data_dir / "sf0.1")).staged_orders.where(
        "clean_order_status <> 'PENDING'"
    )
    masked_status = when(col("order_date") >= queries.CUTOFF, "PENDING").otherwise(
        col("clean_order_status")
    )
    predictions = predict_cancellation_risk(
        orders_df.withColumn("clean_order_status", masked_status)
    ).toPandas()
    cancelled_ids = (
        orders_df.where("clean_order_status = 'CANCELLED'")
        .select("order_id")
        .toPandas()
        .order_id
    )
    assert (
        compute_roc_auc(
            predictions.order_id.isin(cancelled_ids), predictions.probability
        )
        >= 0.65
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_spend_model_meets_rank_correlation_threshold_and_beats_zero_baseline(
    spark, data_dir, scale
):
    predictions = queries.predict_customer_spend(
        spark, str(data_dir / scale)
    ).toPandas()
    assert (
        predictions.actual_spend.rank().corr(predictions.predicted_spend.rank()) >= 0.45
    )
    assert (
        predictions.actual_spend - predictions.predicted_spend
    ).abs().sum() < predictions.actual_spend.abs().sum()


@pytest.mark.parametrize(("scale", "most"), [("sf0.01", 0.45), ("sf0.1", 0.16)])
def test_revenue_forecast_meets_wape_threshold(spark, data_dir, scale, most):
    predictions = queries.forecast_daily_revenue(
        spark, str(data_dir / scale)
    ).toPandas()
    assert (
        predictions.actual_revenue - predictions.forecast_revenue
    ).abs().sum() <= most * predictions.actual_revenue.abs().sum()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_match_nearest_centroids_and_have_low_inertia(spark, data_dir, scale):
    customers = queries.cluster_customers(spark, str(data_dir / scale)).toPandas()
    log_features = np.log1p(customers[list(RFM_COLUMNS)].clip(lower=0).to_numpy(float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    cluster_ids = customers.cluster_id.to_numpy()
    assert set(cluster_ids) == set(range(5))
    squared_distances = np.stack(
        [
            ((points - points[cluster_ids == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(5)
        ]
    )
    assert (squared_distances.argmin(axis=0) == cluster_ids).mean() >= 0.95
    assert np.choose(cluster_ids, squared_distances).sum() <= 0.33 * (points**2).sum()


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (repeat_purchase, ["user_id", "probability"]),
        (future_spend, ["user_id", "predicted_spend"]),
        (cancellation_risk, ["order_id", "probability"]),
        (forecast_revenue, ["order_date", "forecast_revenue"]),
    ],
)
def test_data_on_or_after_cutoff_does_not_leak_into_predictions(
    spark, data_dir, model, columns
):
    orders_df = ShopExport(spark, str(data_dir / "sf0.01")).staged_orders
    is_holdout = coalesce(col("order_date") >= queries.CUTOFF, lit(False))
    holdout_df = orders_df.where(is_holdout).replace(
        {"COMPLETED": "CANCELLED", "CANCELLED": "COMPLETED"}
    )
    if model is not cancellation_risk:
        holdout_df = holdout_df.withColumn("user_id", col("user_id") + 1)
    perturbed_df = orders_df.where(~is_holdout).union(holdout_df).repartition(5)
    assert collect_sorted_rows(
        model(perturbed_df, queries.CUTOFF), *columns
    ) == collect_sorted_rows(model(orders_df, queries.CUTOFF), *columns)


def test_forecast_extrapolates_trend_despite_outlier(spark):
    start = date(2026, 7, 6)
    monday_orders = [
        make_order(
            n,
            amount=f"{100 - 10 * n}.00",
            created=f"{start - timedelta(weeks=n)} 12:00",
        )
        for n in range(1, 9)
    ]
    orders_df = stage_orders(
        make_orders_df(
            spark,
            [
                *monday_orders,
                make_order(0, amount="8000000000.00", created="2026-06-22 13:00"),
            ],
        )
    )
    forecast = [
        value
        for _, value in collect_sorted_rows(
            forecast_revenue(orders_df, start, 14), "order_date", "forecast_revenue"
        )
    ]
    assert forecast == pytest.approx([100, 0, 0, 0, 0, 0, 0, 110, 0, 0, 0, 0, 0, 0])


def test_forecast_works_without_recent_history(spark):
    old_orders = [
        make_order(n, created=f"{date(2024, 1, 1) + timedelta(days=n)} 12:00")
        for n in range(70)
    ]
    forecast_df = forecast_revenue(
        stage_orders(make_orders_df(spark, old_orders)), date(2026, 7, 6)
    )
    assert [
        value for (value,) in collect_sorted_rows(forecast_df, "forecast_revenue")
    ] == pytest.approx([10] * 28)


def test_linear_regression_fits_small_low_variance_training_set(spark):
    train_df = spark.range(5).select((col("id") / 100).alias("x"))
    predictions_df = train_df.select(
        fit_linear_regression(train_df, [col("x")], col("x") * 100)
    )
    assert [value for (value,) in collect_sorted_rows(predictions_df)] == pytest.approx(
        range(5), abs=0.01
    )


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    orders_df = stage_orders(
        make_orders_df(
            spark,
            [make_order(n, n, amount="5.00" if n < 3 else "500.00") for n in range(5)],
        )
    )
    assert collect_sorted_rows(
        customer_clusters(orders_df, RUN_DATE), "user_id", "cluster_id"
    ) == list(enumerate([0, 0, 0, 1, 1]))
    assert collect_sorted_rows(
        customer_clusters(orders_df.where("user_id < 2"), RUN_DATE), "cluster_id"
    ) == [(0,), (0,)]
