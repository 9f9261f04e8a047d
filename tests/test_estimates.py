"""Validate sketches, sampling and outlier removal against exact brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from math import sqrt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orecart.analytics import queries
from orecart.analytics.amounts import compute_inlier_ranges
from orecart.analytics.sketches import (
    QUANTILES,
    find_heavy_hitter_buyers,
    value_quantiles,
)
from orecart.models.silver import stage_orders
from orecart.plans.queries import sample_dev_environment
from orecart.plans.sampling import sample_environment
from tests.support import (
    EXPORT_KINDS,
    MONDAY,
    sort_rows,
    make_order,
    make_orders_df,
    collect_sorted_rows,
    run_sql,
    make_shop_source,
    user,
)


@pytest.fixture(params=[*EXPORT_KINDS, "large"])
def export(request, exports, spark, data_dir):
    return exports.get(request.param, (spark, str(data_dir / "sf0.1")))


def query_tuples(folder, sql):
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def test_distinct_counts_from_daily_sketches_are_within_tolerance(export):
    exact_rows = query_tuples(
        export[1],
        """SELECT grain, date_trunc(grain, created_at)::DATE,
                  count(*), count(DISTINCT order_id), count(DISTINCT user_id)
           FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM shop_orders)
           WHERE created_at IS NOT NULL GROUP BY ALL""",
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(queries.approx_buyers_rollup(*export)),
        sorted(exact_rows),
        strict=True,
    ):
        assert approx_row[:3] == exact_row[:3]
        for estimate, count in zip(approx_row[3:], exact_row[3:]):
            assert abs(estimate - count) <= 0.05 * count


def test_approx_quantiles_are_observed_values_within_rank_tolerance(export):
    groups = query_tuples(
        export[1],
        """SELECT snapshot_date,
                  if(upper(order_status) IN ('COMPLETED', 'CANCELLED', 'PENDING'), upper(order_status), 'OTHER'),
                  list(order_amount ORDER BY order_amount)
           FROM order_snapshots WHERE order_amount IS NOT NULL GROUP BY ALL""",
    )
    approx_rows = collect_sorted_rows(queries.approx_order_value_quantiles(*export))
    for row, (*key, amounts) in zip(approx_rows, sorted(groups), strict=True):
        assert row[:3] == (*key, len(amounts))
        assert list(row[3:]) == sorted(row[3:])
        for estimate, quantile in zip(row[3:], QUANTILES.values()):
            lower_rank = bisect_left(amounts, estimate)
            upper_rank = bisect_right(amounts, estimate)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.005) * len(amounts) + 1
            assert upper_rank >= (quantile - 0.005) * len(amounts) - 1


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    orders_df = stage_orders(
        make_orders_df(spark, [make_order(1, amount="9999999999999999.99")])
    )
    assert collect_sorted_rows(value_quantiles(orders_df), "p50") == [
        (Decimal("9999999999999999.99"),)
    ]


def test_heavy_hitters_include_frequent_and_exclude_infrequent_buyers(export):
    exact_rows = query_tuples(
        export[1],
        """SELECT snapshot_date, user_id, sum(count(*)) OVER (PARTITION BY snapshot_date)::BIGINT, count(*)
           FROM order_snapshots WHERE user_id IS NOT NULL GROUP BY snapshot_date, user_id""",
    )
    approx_counts = {
        row[:3]: row[3]
        for row in collect_sorted_rows(queries.approx_heavy_buyers(*export))
    }
    assert set(approx_counts) <= {row[:3] for row in exact_rows}
    for day, user_id, total_orders, count in exact_rows:
        if (day, user_id, total_orders) in approx_counts:
            assert (
                count
                >= 0.002 * total_orders
                >= abs(approx_counts[day, user_id, total_orders] - count)
            )
        else:
            assert count < 0.004 * total_orders


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_id_expr = "CASE WHEN id % 250 = 0 THEN -1 WHEN id % 601 = 0 THEN -2 ELSE id END AS user_id"
    orders_df = spark.range(1_000_000).selectExpr(user_id_expr)
    [(user_id, _, estimate)] = collect_sorted_rows(find_heavy_hitter_buyers(orders_df))
    assert user_id == -1 and abs(estimate - 4000) < 500


def sigma_clip(amounts):
    inliers, passes = Counter(map(Fraction, amounts)), 0
    while True:
        mean = sum(value * count for value, count in inliers.items()) / inliers.total()
        squared_threshold = (
            25
            * sum((value - mean) ** 2 * count for value, count in inliers.items())
            / inliers.total()
        )
        remaining = Counter(
            {
                value: count
                for value, count in inliers.items()
                if (value - mean) ** 2 <= squared_threshold
            }
        )
        if remaining == inliers:
            return (
                passes,
                inliers.total(),
                len(amounts) - inliers.total(),
                min(inliers),
                max(inliers),
                float(mean),
            )
        inliers, passes = remaining, passes + 1


@pytest.mark.parametrize("kind", EXPORT_KINDS)
def test_outlier_removal_matches_reference_implementation(exports, kind):
    amounts_by_month = defaultdict(list)
    for row in pq.read_table(f"{exports[kind][1]}/shop_orders.parquet").to_pylist():
        if row["order_amount"] is not None:
            amounts_by_month[
                row["created_at"] and row["created_at"].date().replace(day=1)
            ].append(row["order_amount"])
    expected = sort_rows(
        (month, *sigma_clip(amounts)) for month, amounts in amounts_by_month.items()
    )
    assert (
        collect_sorted_rows(queries.order_amount_outliers(*exports[kind])) == expected
    )


@pytest.mark.parametrize(
    ("amounts", "passes"),
    [
        (["0.10"] * 25 + ["0.37"], 0),
        (["0.10"] * 26 + ["0.11"], 1),
        (["9999999999999999.98"] * 26 + ["9999999999999999.99"], 1),
        (["1.00", "2.00"] * 50 + ["500.00", "-900000.00", "-9999999999999999.99"], 3),
    ],
)
def test_outlier_thresholds_are_exact_at_any_magnitude(spark, amounts, passes):
    [row] = collect_sorted_rows(
        compute_inlier_ranges(
            stage_orders(
                make_orders_df(spark, [make_order(1, amount=text) for text in amounts])
            )
        )
    )
    assert row[1] == passes
    assert row[1:] == sigma_clip(amounts)


def test_samples_ten_percent_of_users_uniformly_with_all_their_rows(export):
    counts = query_tuples(
        export[1],
        """SELECT user_id, count(*) AS users, (SELECT count(*) FROM shop_orders o WHERE o.user_id = u.user_id)
           FROM shop_users u WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY user_id""",
    )
    sampled_rows = set(collect_sorted_rows(sample_dev_environment(*export)))
    assert sampled_rows <= set(counts)
    for subset in (counts, counts[: len(counts) // 2], counts[len(counts) // 2 :]):
        assert abs(
            len(sampled_rows.intersection(subset)) - len(subset) / 10
        ) <= 1.5 * sqrt(len(subset))


def test_sampling_is_stable_as_source_grows_and_writes_only_target_environment(
    spark, lake
):
    def sample_user_ids(num_users):
        source = make_shop_source(
            spark,
            [user(n) for n in range(num_users)],
            [make_order(n, n) for n in range(1000)],
        )
        sample_environment(lake, source, MONDAY)
        users, buyers = (
            collect_sorted_rows(lake.bronze(name).read(MONDAY), "user_id")
            for name in ("users", "orders")
        )
        assert users == buyers
        return users

    assert sample_user_ids(200) == [row for row in sample_user_ids(400) if row[0] < 200]
    assert [path.name for path in Path(lake.root).iterdir()] == ["dev"]
