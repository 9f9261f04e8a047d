"""Customer segmentation with k-means, as an alternative to the fixed spend segments."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from orecart.analytics.customers import recency_frequency_monetary
from orecart.functions.sales import as_double
from orecart.session import map_concurrently
from orecart.sources.scratch import materialize

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
NUM_RESTARTS = 4


def customer_clusters(
    orders: DataFrame, as_of: date, num_clusters: int = 5
) -> DataFrame:
    """Return each buyer's recency, frequency and spend with a ``cluster_id``, numbered from 0 by ascending spend.

    Features are log-transformed and standardised so that they carry equal weight and an outlier,
    such as a reseller, does not form a singleton cluster.
    """
    buyers = materialize(recency_frequency_monetary(orders, as_of)).withColumn(
        "monetary", as_double("monetary")
    )
    log_cols = [log1p(greatest(name, lit(0))) for name in RFM_COLUMNS]
    stats = buyers.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    features = [
        (col - mean) / stddev if varies else lit(0.0)
        for col, (mean, stddev, varies) in zip(log_cols, stats)
    ]
    if not any(varies for _, _, varies in stats):
        return buyers.withColumn("cluster_id", lit(0).cast("long"))

    centroids = _fit_centroids(buyers, features, num_clusters)
    distances = array(
        *(
            sum((col - coord) ** 2 for col, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    return buyers.withColumn(
        "cluster_id", array_position(distances, array_min(distances)) - 1
    )


def _fit_centroids(
    buyers: DataFrame, features: list[Column], num_clusters: int
) -> list[list[float]]:
    points = materialize(
        buyers.groupBy(array(*features).alias("point")).agg(count("*").alias("n"))
    )
    train_df = points.select(array_to_vector("point").alias("features"), "n")

    def fit(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        return KMeans(
            k=num_clusters, seed=seed, maxIter=60, tol=5e-3, weightCol="n", solver="row"
        ).fit(train_df)

    models = map_concurrently(buyers.sparkSession, fit, range(NUM_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()),
        key=lambda centroid: centroid[::-1],
    )
