"""Approximate aggregates from compact, mergeable sketches, for queries that run too often to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from orecart.errors import ConfigError
from orecart.functions.sales import cents, from_cents, status_group
from orecart.operators.timeline import explode_periods
from orecart.schemas import run_date_columns

# 2**14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
# KLL sketches of this size have a rank error of about 0.07%.
KLL_SIZE = 4096
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# This many counters keeps the frequent-items sketch error below 0.03% of the row count.
MAX_TRACKED_BUYERS = 10_000


def build_daily_sketches(orders: DataFrame) -> DataFrame:
    """Build one bounded-size row per order date, with the row count and HLL sketches of order and buyer IDs."""
    return (
        orders.dropna(subset="order_date")
        .groupBy("order_date")
        .agg(
            count("*").alias("order_rows"),
            hll_sketch_agg("order_id", HLL_PRECISION).alias("orders"),
            hll_sketch_agg("user_id", HLL_PRECISION).alias("buyers"),
        )
    )


def estimate_distinct_by_period(
    sketches: DataFrame, grains: Sequence[str] = ("day", "week", "month", "year")
) -> DataFrame:
    """Estimate distinct orders and buyers per period using only the output of :func:`build_daily_sketches`."""
    return (
        explode_periods(sketches, "order_date", grains)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
                for name in ("orders", "buyers")
            ),
        )
    )


def value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate order amount quantiles for each run date and status.

    The sketch stores integer cents, so every estimate is an amount present in the input.
    """
    group_keys = [*run_date_columns(orders), "status"]
    valid_orders = orders.dropna(subset="order_amount").withColumn(
        "status", status_group(col("clean_order_status"))
    )
    sketches = valid_orders.groupBy(*group_keys).agg(
        count("*").alias("order_rows"),
        kll_sketch_agg_bigint(cents("order_amount"), KLL_SIZE).alias("sketch"),
    )
    estimates = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank))
        for name, rank in QUANTILES.items()
    }
    return sketches.select(
        *group_keys,
        "order_rows",
        *(from_cents(value).alias(name) for name, value in estimates.items()),
    )


def find_heavy_hitter_buyers(orders: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Find buyers estimated to account for at least ``min_share`` of a run date's orders, without shuffling by buyer."""
    if not 2 / MAX_TRACKED_BUYERS <= min_share <= 1:
        raise ConfigError(
            f"the sketch can find shares from {2 / MAX_TRACKED_BUYERS} to 1; got {min_share}"
        )
    # Upper bound on the number of buyers that can reach min_share, allowing for sketch error.
    top_k = int(2 / min_share)
    top_buyers = call_function(
        "approx_top_k", col("user_id"), lit(top_k), lit(MAX_TRACKED_BUYERS)
    )
    by_run_date = orders.dropna(subset="user_id").groupBy(*run_date_columns(orders))
    candidates = by_run_date.agg(
        count("*").alias("snapshot_rows"), top_buyers.alias("leaders")
    ).select("*", inline("leaders"))
    return candidates.filter(col("count") >= min_share * col("snapshot_rows")).select(
        *run_date_columns(orders),
        col("item").alias("user_id"),
        "snapshot_rows",
        col("count").alias("approx_rows"),
    )
