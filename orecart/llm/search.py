"""Exact top-k inner product search using column-wise branch and bound.

Queries and candidates are partitioned into blocks of bounded size, and each pair of blocks (a tile) is one shuffle
group. Within a tile, candidates are stored in vertical layout, one row per dimension, and scores are accumulated a few
dimensions at a time. The remaining dimensions contribute at most the product of the two remaining norms, so candidates
that can no longer reach the k-th best known score are pruned and the rest are compacted. Based on de Vries et al.,
"Efficient k-NN Search on Vertically Decomposed Data" (2002).
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
    zeroifnull,
)

from orecart.llm.corpus import deduplicate_by_id
from orecart.llm.runtime import ship_package
from orecart.session import shuffle_partitions

DIMENSIONS_PER_STEP = 16
CANDIDATES_PER_SCAN = 8192


def quantize(embeddings_df: DataFrame, scale: int) -> DataFrame:
    """Quantize each component of ``embedding`` to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Vectors that are null or contain a null, NaN or infinite component are dropped. Ids are handled as in
    :func:`deduplicate_by_id`, and other columns are ignored.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    deduped_df = deduplicate_by_id(
        embeddings_df.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    vector = transform(components, lambda x: floor(x * scale))
    return deduped_df.filter(is_finite).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, values_per_block: int = 1 << 22
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A candidate with the query's own id is excluded, and ties go to the smaller id. Shorter vectors are zero-padded.
    The result is empty if either input is empty. Scores are exact; vectors large enough that a score could overflow
    64 bits raise an error.

    Args:
        queries, candidates: DataFrames with ``vec_id`` and an integer ``vector``, as returned by :func:`quantize`.
        values_per_block: Approximate number of vector components from each side that one task holds at a time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    ship_package(spark)
    (num_queries, query_dims), (num_candidates, candidate_dims) = _get_shape(
        queries
    ), _get_shape(candidates)
    num_dims = max(query_dims, candidate_dims, 1)
    num_query_blocks = max(1, ceil(num_queries * num_dims / values_per_block))
    min_parallelism = min(
        shuffle_partitions(spark), ceil(num_candidates / CANDIDATES_PER_SCAN)
    )
    num_candidate_blocks = max(
        1, min_parallelism, ceil(num_candidates * num_dims / values_per_block)
    )

    def group_by_tile(df: DataFrame, query_block: Column, candidate_block: Column):
        # Alias the columns to avoid ambiguous references, since both sides usually come from the same table.
        aliased_df = df.select(
            col("vec_id").alias("id"), col("vector").alias("components")
        )
        return aliased_df.withColumns(
            {"row": query_block, "column": candidate_block}
        ).groupBy("row", "column")

    query_tiles = group_by_tile(
        queries,
        _hash_block_id(num_query_blocks),
        _explode_block_ids(num_candidate_blocks),
    )
    candidate_tiles = group_by_tile(
        candidates,
        _explode_block_ids(num_query_blocks),
        _hash_block_id(num_candidate_blocks),
    )
    tile_top_k_df = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda left, right: _search_tile(left, right, k, num_dims),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _get_shape(vectors_df: DataFrame) -> tuple[int, int]:
    return vectors_df.agg(count("*"), zeroifnull(F.max(size("vector")))).first()


def _hash_block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, num_dims: int
) -> pa.Table:
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    query_matrix = _to_column_vectors(queries, num_dims)
    candidate_matrix = _to_column_vectors(candidates, num_dims)
    dtype = _choose_exact_dtype(query_matrix, candidate_matrix)
    query_matrix = query_matrix.astype(dtype)
    query_tail_norms = _remaining_norms(query_matrix)

    empty = np.empty(0, np.int64)
    top_k = [(empty, empty)] * len(query_ids)
    for start in range(0, len(candidate_ids), CANDIDATES_PER_SCAN):
        batch = slice(start, start + CANDIDATES_PER_SCAN)
        batch_matrix = candidate_matrix[:, batch].astype(dtype, order="C")
        batch_tail_norms = _remaining_norms(batch_matrix)
        for i, (best_ids, best_scores) in enumerate(top_k):
            is_eligible = candidate_ids[batch] != query_ids[i]
            indices, scores = prune_candidates(
                query_matrix[:, i],
                query_tail_norms[:, i],
                batch_matrix,
                batch_tail_norms,
                is_eligible,
                best_scores,
                k,
            )
            merged_ids = np.concatenate([best_ids, candidate_ids[batch][indices]])
            merged_scores = np.concatenate([best_scores, scores.astype(np.int64)])
            top_indices = np.lexsort((merged_ids, -merged_scores))[:k]
            top_k[i] = merged_ids[top_indices], merged_scores[top_indices]
    return pa.table(
        {
            "query_id": np.repeat(query_ids, [len(ids) for ids, _ in top_k]),
            "vec_id": np.concatenate([empty, *(ids for ids, _ in top_k)]),
            "score": np.concatenate([empty, *(scores for _, scores in top_k)]),
        }
    )


def prune_candidates(
    query: np.ndarray,
    query_tail_norms: np.ndarray,
    candidates: np.ndarray,
    candidate_tail_norms: np.ndarray,
    is_eligible: np.ndarray,
    known_scores: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of eligible candidates that may rank in the top ``k``, given ``known_scores``."""
    active_indices = np.flatnonzero(is_eligible)
    scores = np.zeros(len(active_indices), candidates.dtype)
    threshold = -np.inf
    for step, start in enumerate(range(0, len(query), DIMENSIONS_PER_STEP)):
        step_dims = slice(start, start + DIMENSIONS_PER_STEP)
        tail_dims = slice(start + DIMENSIONS_PER_STEP, None)
        # While many candidates remain, multiplying all of them is cheaper than gathering the active ones.
        if 4 * len(active_indices) > len(is_eligible):
            scores += (query[step_dims] @ candidates[step_dims])[active_indices]
        else:
            scores += query[step_dims] @ candidates[step_dims, active_indices]

        top_indices = (
            np.argpartition(scores, -k)[-k:] if len(active_indices) > k else slice(None)
        )
        exact_scores = np.concatenate(
            [
                known_scores,
                scores[top_indices]
                + query[tail_dims] @ candidates[tail_dims, active_indices[top_indices]],
            ]
        )
        if len(exact_scores) >= k:
            threshold = max(threshold, np.sort(exact_scores)[-k])
        can_reach_threshold = (
            scores + query_tail_norms[step] * candidate_tail_norms[step, active_indices]
            >= threshold
        )
        active_indices = active_indices[can_reach_threshold]
        scores = scores[can_reach_threshold]
    return active_indices, scores


def _to_column_vectors(table: pa.Table, num_dims: int) -> np.ndarray:
    """Build a zero-padded matrix with one row per dimension and one column per vector."""
    vectors = table["components"].combine_chunks()
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix.T


def _choose_exact_dtype(*matrices: np.ndarray) -> type:
    """Return float64, which multiplies fastest, if it can represent every sum exactly; otherwise return int64."""
    norms = [
        np.sqrt(np.square(matrix, dtype=np.float64).sum(axis=0).max(initial=0)) + 2
        for matrix in matrices
    ]
    if np.prod(norms) >= 2.0**62:
        raise OverflowError(
            "the vectors are too large for 64-bit scores; quantize them with a smaller scale"
        )
    return np.float64 if np.prod(norms) < 2.0**52 else np.int64


def _remaining_norms(matrix: np.ndarray) -> np.ndarray:
    """Return, for each step and vector, an integer upper bound on the norm of the dimensions after that step."""
    squared_norms = np.add.reduceat(
        np.square(matrix, dtype=np.float64), range(0, len(matrix), DIMENSIONS_PER_STEP)
    )
    tail_squared_norms = np.zeros_like(squared_norms)
    tail_squared_norms[:-1] = np.cumsum(squared_norms[:0:-1], axis=0)[::-1]
    return np.ceil(np.sqrt(tail_squared_norms) * (1 + 1e-9)).astype(matrix.dtype)
