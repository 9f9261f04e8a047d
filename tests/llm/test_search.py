import math
import random

import numpy as np
import pytest

from orecart.llm import search
from orecart.llm.search import prune_candidates, quantize, top_inner_products
from orecart.session import create_local_df
from tests.llm.support import collect_by_id, get_executed_plan, with_clashing_columns
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k):
    def rank_candidates(query_id, query):
        return sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )

    return sorted(
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in queries
        for rank, (neg_score, vec_id) in enumerate(
            rank_candidates(query_id, query)[:k], 1
        )
    )


@pytest.mark.parametrize(
    ("largest", "block_values"), [(1, 1 << 22), (100, 700), (10**8, 3000)]
)
def test_top_k_is_exact_and_breaks_ties_by_lowest_id(
    strained_spark, largest, block_values
):
    rng = random.Random(largest)
    vectors = [
        [rng.randint(-largest, largest) for _ in range(rng.choice([37, 37, 20]))]
        for _ in range(200)
    ]
    rows = list(enumerate([*vectors, *[vectors[0]] * 100, [], [0] * 37], -50))
    queries_df, candidates_df = (
        create_local_df(strained_spark, data, VECTORS_SCHEMA)
        for data in (rows[::7], rows)
    )
    result_df = top_inner_products(
        queries_df, with_clashing_columns(candidates_df), 5, block_values
    )
    assert collect_sorted_rows(result_df) == reference_top_k(rows[::7], rows, 5)
    assert "Cartesian" not in get_executed_plan(
        result_df
    ) and "NestedLoop" not in get_executed_plan(result_df)


def test_pruning_retains_only_top_k_candidates():
    columns = np.random.default_rng(0).integers(-100, 100, (64, 2000)).astype(float)
    norms = search._remaining_norms(columns)
    retained_indices, scores = prune_candidates(
        columns[:, 0], norms[:, 0], columns, norms, np.ones(2000, bool), np.empty(0), 5
    )
    assert (
        sorted(scores) == sorted(columns[:, 0] @ columns)[-5:]
        and len(retained_indices) == 5
    )


def test_quantize_drops_invalid_vectors(spark):
    vectors = [[0.5, -0.001], None, [1.0, None], [math.nan, 0.0], [0.0, -math.inf], []]
    rows = [*enumerate(vectors), (0, [0.5, -0.001]), (None, [1.0])]
    embeddings_df = with_clashing_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<float>")
    )
    assert collect_by_id(quantize(embeddings_df, 256), "vector", key="vec_id") == {
        0: [128, -1],
        5: [],
    }


@pytest.mark.parametrize(
    ("queries", "candidates"), [(2, 2), (1, 1), (0, 2), (2, 0), (0, 0)]
)
def test_returns_all_candidates_when_fewer_than_k(spark, queries, candidates):
    rows = [(1, [1, 2]), (2, [-3, 1])]
    result_df = top_inner_products(
        *(
            create_local_df(spark, rows[:count], VECTORS_SCHEMA)
            for count in (queries, candidates)
        ),
        5
    )
    assert collect_sorted_rows(result_df) == reference_top_k(
        rows[:queries], rows[:candidates], 5
    )


def test_raises_when_scores_may_overflow(spark):
    vectors_df = create_local_df(spark, [(1, [2**40]), (2, [2**40])], VECTORS_SCHEMA)
    with pytest.raises(Exception, match="too large"):
        top_inner_products(vectors_df, vectors_df, 1).collect()
