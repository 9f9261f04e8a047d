"""Connected components using alternating large-star and small-star contractions.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations grows with the logarithm of a component's size rather than with its diameter, and the
edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from orecart.operators.skew import find_hot_keys, get_hot_key_threshold
from orecart.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum id in its component.

    Root nodes have no output row of their own.
    """
    src, dst = edge_list.columns
    directed_edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = materialize(directed_edges.filter(col("node") != col("root")).distinct())
    while True:
        converged, max_degree = _get_graph_stats(edges)
        if converged:
            return edges
        edges = materialize(
            _contract_edges(
                edges,
                may_have_hubs=max_degree
                >= get_hot_key_threshold(edge_list.sparkSession),
            )
        )


def _get_graph_stats(edges: DataFrame) -> tuple[bool, int]:
    """Return ``(converged, max_degree)``. Converged means every node that points to a smaller id has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("points_down", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("points_down").alias("points_down"), count("*").alias("edges")
    )
    unconverged_count = count_if((col("points_down") == 1) & (col("edges") > 1))
    return degrees.agg(unconverged_count == 0, F.max("edges")).first()


def _contract_edges(edges: DataFrame, may_have_hubs: bool) -> DataFrame:
    centre = col("centre")
    neighbour = col("neighbour")
    min_neighbour = col("least")
    symmetric_edges = edges.union(edges.select("root", "node")).toDF(
        "centre", "neighbour"
    )
    hot_keys = find_hot_keys(symmetric_edges, ["centre"]) if may_have_hubs else None

    def with_min_neighbour(df: DataFrame) -> DataFrame:
        if hot_keys:
            return hot_keys.join(
                df, df.groupBy(centre).agg(F.min(neighbour).alias("least"))
            )
        return df.withColumn("least", F.min(neighbour).over(Window.partitionBy(centre)))

    # Large-star: connect each node's larger neighbours to the minimum id in its neighbourhood, including itself.
    large_star_edges = (
        with_min_neighbour(symmetric_edges)
        .filter(neighbour > centre)
        .select(neighbour, least(min_neighbour, centre))
    )

    # Small-star: connect each node and its smaller neighbours to the minimum id among them.
    smaller_neighbours = with_min_neighbour(
        large_star_edges.toDF("centre", "neighbour")
    )
    source_node = when(neighbour == min_neighbour, centre).otherwise(neighbour)
    return smaller_neighbours.select(
        source_node.alias("node"), min_neighbour.alias("root")
    ).distinct()
