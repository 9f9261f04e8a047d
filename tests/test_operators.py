"""Tests that the generic operators match brute-force results and mitigate key skew."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    lit,
    spark_partition_id,
    when,
)

from orecart.operators.compare import consecutive_states
from orecart.operators.components import connected_components
from orecart.operators.distinct import count_and_sum
from orecart.operators.latest import latest_per_key
from orecart.operators.near_text import find_candidate_pairs, find_similar_pairs
from orecart.operators.ordered import quantile_rank, running_totals, values_at_ranks
from orecart.operators.skew import aggregate_evenly, find_hot_keys, salted_join
from orecart.quality.accounts import resolve_identities, find_similar_accounts
from orecart.session import create_local_df
from orecart.shop import ShopExport
from tests.support import sort_rows, collect_sorted_rows, user, make_users_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(strained_spark, how):
    keys = [1] * 40 + [None] * 30 + [2] * 20 + list(range(3, 12))
    skewed_df = create_local_df(
        strained_spark, [(key, n % 7) for n, key in enumerate(keys)], "id bigint, n int"
    )
    lookup_df = create_local_df(
        strained_spark,
        [(1, "a"), (1, "b"), (None, "c"), (5, "d")],
        "id bigint, label string",
    )
    assert collect_sorted_rows(
        find_hot_keys(skewed_df, ["id"]).only(skewed_df).select("id").distinct()
    ) == [(None,), (1,), (2,)]
    assert collect_sorted_rows(
        salted_join(skewed_df, lookup_df, ["id"], how)
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "id", how))


@pytest.mark.parametrize("hot_key", [1, None])
def test_salted_join_spreads_identical_hot_key_rows_across_partitions(spark, hot_key):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id")).alias("key")
    skewed_df = session.range(0, 300_000, numPartitions=32).select(key)
    joined_df = salted_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("count")
    )
    assert partition_sizes_df.agg(F.max("rows")).first()[0] < 30_000


def test_salt_replication_is_bounded_by_task_count(strained_spark):
    hot_keys = find_hot_keys(
        strained_spark.range(100_000).select((col("id") % 50).alias("key")), ["key"]
    )
    assert len(hot_keys.slices) == 6 and sum(hot_keys.slices.values()) <= 12 * 3


@pytest.mark.parametrize("keys", [["id"], ["ID"], ["id", "n"], ["id", "tags"]])
def test_skew_aware_aggregation_matches_plain_group_by(strained_spark, keys):
    ids = [1] * 40 + [None] * 30 + [2] * 2 + list(range(3, 12))
    df = create_local_df(
        strained_spark, [(key, n % 7) for n, key in enumerate(ids)], "id bigint, n int"
    )
    df = df.withColumn("tags", create_map(lit("odd"), col("n") % 2))
    agg_exprs = F.count("*"), F.min("n")
    actual_df = aggregate_evenly(df, keys, *agg_exprs)
    expected_df = df.groupBy(*keys).agg(*agg_exprs)
    assert collect_sorted_rows(actual_df.drop("tags")) == collect_sorted_rows(
        expected_df.drop("tags")
    )


@pytest.mark.parametrize("hot_key", [1, None])
def test_skew_aware_aggregation_isolates_hot_key_in_own_partition(spark, hot_key):
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id")).alias("key")
    counts_df = aggregate_evenly(
        spark.range(300_000).select(key), ["key"], F.count("*").alias("rows")
    )
    partition_stats = (
        counts_df.groupBy(spark_partition_id())
        .agg(F.max("rows"), F.count("*"))
        .collect()
    )
    assert [
        key_count
        for _, max_group_size, key_count in partition_stats
        if max_group_size >= 100_000
    ] == [1]


def test_bitmap_distinct_counts_are_exact(spark):
    rng = random.Random(1)
    ids = [
        None,
        -(2**63),
        2**63 - 1,
        *range(-70, 70),
        *(rng.getrandbits(62) for _ in range(20)),
    ]
    rows = [
        (rng.choice(["a", "b", None]), rng.choice(ids), rng.choice(ids))
        for _ in range(900)
    ]
    df = create_local_df(
        spark, [*rows, ("without ids", None, None)], "name string, x bigint, y bigint"
    )
    actual_df = count_and_sum(
        df, ["name"], {"xs": "x", "ys": "y"}, F.count("*").alias("rows")
    )
    expected_df = df.groupBy("name").agg(
        count_distinct("x"), count_distinct("y"), F.count("*")
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_latest_per_key_is_unaffected_by_extra_aggregates(spark, awkward_export):
    increments_df = ShopExport(spark, awkward_export).user_increments
    with_counts_df = latest_per_key(
        increments_df, ["user_id"], ["email"], F.count("*").alias("rows")
    )
    assert collect_sorted_rows(
        latest_per_key(increments_df, ["user_id"], ["email"])
    ) == collect_sorted_rows(with_counts_df.drop("rows"))


@pytest.mark.parametrize("dates_per_pass", [1, 3, 12])
def test_consecutive_dates_are_compared_across_passes(spark, dates_per_pass):
    rng = random.Random(2)
    days = [date(2026, 1, day) for day in (1, 2, 5, 6, 7, 20, 31)]
    rows = [
        (rng.randrange(9), rng.choice([*days, date(2026, 1, 3)]), rng.randrange(99))
        for _ in range(80)
    ]
    df = create_local_df(spark, rows, "id int, snapshot_date date, n int")
    max_values = {(key, day): value for key, day, value in sorted(rows)}
    expected = [
        (
            key,
            day,
            previous_day,
            max_values.get((key, previous_day)),
            max_values.get((key, day)),
        )
        for key in range(9)
        for previous_day, day in zip([None, *days], days)
    ]
    states_df = consecutive_states(df, ["id"], col("n"), days, dates_per_pass)
    assert collect_sorted_rows(states_df) == sort_rows(
        row for row in expected if row[-2:] != (None, None)
    )


def test_running_totals_carry_across_partitions(strained_spark):
    rng = random.Random(3)
    groups = {
        "large": [rng.randint(-5, 9) for _ in range(300)],
        None: [4, 5],
        "small": [1],
    }
    rows = [
        (name, position, value)
        for name, values in groups.items()
        for position, value in enumerate(values)
    ]
    rng.shuffle(rows)
    df = create_local_df(strained_spark, rows, "name string, place int, n int")
    totals_df = running_totals(df, ["name"], ["place"], ["n"])
    assert collect_sorted_rows(
        totals_df, "name", "place", "running_n", "total_n", "previous.place"
    ) == sort_rows(
        (name, position, total, sum(values), position - 1 if position else None)
        for name, values in groups.items()
        for position, total in enumerate(accumulate(values))
    )


def test_order_statistics_match_sorted_values(strained_spark):
    rng = random.Random(4)
    values = sorted([rng.randint(-50, 50) for _ in range(200)] + [7] * 101)
    histogram_df = create_local_df(
        strained_spark, Counter(values).items(), "value int, count bigint"
    )
    ranks = {
        f"p{percentile}": quantile_rank(percentile, 100)
        for percentile in (1, 25, 50, 99, 100)
    }
    expected = [values[index] for index in (3, 75, 150, 297, 300)]
    assert collect_sorted_rows(values_at_ranks(histogram_df, [], "value", ranks)) == [
        (301, *expected)
    ]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_connected_components_handles_long_chains_cycles_and_stars(request, session):
    ids = random.Random(5).sample(range(-500, 500), 200)
    chain = ids[:130]
    cycle = ids[130:150]
    star = ids[150:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((max(star), node) for node in star),
    ]
    components_df = connected_components(
        create_local_df(request.getfixturevalue(session), edges, "a bigint, b bigint")
    )
    expected = [
        (node, min(component))
        for component in (chain, cycle, star)
        for node in component
        if node > min(component)
    ]
    assert collect_sorted_rows(components_df) == sorted(expected)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "pairs_per_text", "short_text"),
    [(2, 1000, 99), (2, 1, 99), (2, 1, 3), (1, 1, 3), (3, 1, 5)],
)
def test_segment_and_deletion_blocking_finds_all_similar_pairs(
    spark, max_edits, pairs_per_text, short_text
):
    rng = random.Random(6)
    texts = {
        (rng.choice("xy"), "".join(rng.choices("ab😀", k=rng.randint(1, 9))))
        for _ in range(300)
    }
    texts |= {("z", f"a😀{text}ab") for group, text in texts if group == "x"}
    actual_df = find_similar_pairs(
        create_local_df(spark, texts, "group string, text string"),
        max_edits,
        pairs_per_text,
        short_text,
    )
    pairs = combinations(sorted(texts, key=lambda row: (len(row[1]), row[1])), 2)
    distances = (
        (group, a, b, edit_distance(a, b))
        for (group, a), (other_group, b) in pairs
        if group == other_group
    )
    assert collect_sorted_rows(actual_df) == sorted(
        row for row in distances if row[-1] <= max_edits
    )


@pytest.mark.parametrize("pattern", ["{0}{1}@{2}.example", "{0}@{2}.{1}"])
def test_candidate_pairs_scale_linearly_for_long_emails_with_same_name(spark, pattern):
    rng, domain = random.Random(7), "mail-" * 30
    for count in (1000, 2000):
        token_pairs = (
            [f"{rng.getrandbits(20):05x}" for _ in range(2)] for _ in range(count)
        )
        rows = [
            (n, "ann", pattern.format(*tokens, domain))
            for n, tokens in enumerate(token_pairs)
        ]
        assert (
            find_candidate_pairs(
                create_local_df(spark, rows, "id long, group string, text string"), 2
            ).count()
            < 10 * count
        )


def test_accounts_sharing_frequent_email_are_all_paired_across_tiles(strained_spark):
    users_df = make_users_df(
        strained_spark, [user(n, email=f"ann{n // 20}@shop.example") for n in range(30)]
    )
    expected = [(a, b, int(a // 20 != b // 20)) for a, b in combinations(range(30), 2)]
    assert collect_sorted_rows(find_similar_accounts(users_df, tile_size=3)) == expected


def test_identity_resolution_ignores_emails_shared_by_more_than_20_accounts(spark):
    users = [user(n, email="shared@shop.example") for n in range(20)] + [
        user(n) for n in range(100, 121)
    ]
    identities_df = resolve_identities(make_users_df(spark, users * 2))
    assert collect_sorted_rows(identities_df) == [(n, 0, 20) for n in range(20)] + [
        (n, n, 1) for n in range(100, 121)
    ]
