"""Group near-duplicate documents using an exact, size-aware Jaccard similarity join on word shingles.

The join uses prefix filtering: with shingles sorted by ascending frequency, two similar sets share one shingle in their
prefixes, and two if the prefixes are extended by one. As in Deng, Tao and Li, "Overlap Set Similarity Joins with
Theoretical Guarantees" (2018), small and large sets are handled differently. A small (*light*) set enumerates the
two-element subsets of its prefix, which are rare even if all its shingles are common. A large (*heavy*) set would have
too many subsets, so it scans the inverted lists of its prefix shingles. The size boundary minimizes the estimated cost.

Candidate pairs are never materialized. Sets that share a blocking key are compared in blocks of bounded size, which
emit only the edges that merge separate components.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    first,
    flatten,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from orecart.llm.corpus import deduplicate_by_id, filter_by_ids
from orecart.llm.neighbourhoods import link_block
from orecart.llm.runtime import settle
from orecart.llm.shingles import build_shingle_sets
from orecart.operators.components import connected_components
from orecart.operators.skew import salted_join

# Shuffling one key costs about as much as scanning this many inverted list entries.
KEY_COST = 500
BLOCK_SHINGLES = 1 << 20
# Each set counts as at least this many shingles towards the block size, which also bounds the rows per block.
ROW_SHINGLES = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Two documents are connected if the Jaccard similarity of their shingle sets (see :func:`build_shingle_sets`) is at
    least ``threshold``. A text that is null or has no words matches nothing. Ids are handled as in
    :func:`deduplicate_by_id`, other columns are ignored, and empty input returns an empty result.

    Args:
        block_shingles: Approximate number of shingles a task compares at a time. Does not affect the result.
    """
    return _assign_components(
        deduplicate_by_id(docs.select("doc_id", "text")),
        shingle_size,
        threshold,
        block_shingles,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns."""
    unique_docs = deduplicate_by_id(docs)
    groups = _assign_components(unique_docs, shingle_size, threshold, BLOCK_SHINGLES)
    return filter_by_ids(
        unique_docs, groups.filter(col("doc_id") == col("component_id"))
    )


def _assign_components(
    docs: DataFrame, shingle_size: int, min_similarity: float, block_shingles: int
) -> DataFrame:
    if not 0 < min_similarity <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    shingle_sets = settle(
        build_shingle_sets(
            docs, shingle_size, share=min(1.0, 0.025 + 1.5 * (1 - min_similarity))
        )
    )
    non_empty = shingle_sets.filter(col("size") > 0)

    # Deduplicate identical sets, using the smallest id as the representative.
    by_digest = non_empty.groupBy("digest", "size")
    distinct_sets = by_digest.agg(
        F.min("doc_id").alias("doc_id"), first("shingles").alias("shingles")
    )
    candidates = filter_by_ids(
        docs, settle(_prefilter_candidates(distinct_sets, threshold))
    )
    ordered_sets = settle(
        _order_shingles_by_frequency(
            settle(build_shingle_sets(candidates, shingle_size)), threshold
        )
    )
    edges = _find_edges(ordered_sets, threshold, block_shingles)

    representatives = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("copies")
    )
    duplicates = salted_join(
        non_empty.select("doc_id", "digest"),
        representatives.filter(col("copies") > 1),
        ["digest"],
        "inner",
    )
    components = connected_components(edges.union(duplicates.select("doc_id", "first")))
    return shingle_sets.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "doc_id").alias("component_id"),
    )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another to reach ``threshold``."""
    return expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    )


def _max_candidate_size(threshold: Fraction) -> Column:
    return expr(f"size * {threshold.denominator} DIV {threshold.numerator}")


def _prefilter_candidates(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate ids, pruning sets that cannot match because too many of their shingles occur in no other set.

    Most documents have no near duplicate, and a sample of their shingles is enough to prove it. Sets that the sample
    cannot rule out simply proceed to the join.
    """
    postings = shingle_sets.select("doc_id", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("sets")
    )
    unshared_counts = frequencies.filter(col("sets") == 1).groupBy("doc_id").count()
    with_counts = shingle_sets.select("doc_id", "size").join(
        unshared_counts, "doc_id", "left"
    )
    return with_counts.filter(
        col("size") - zeroifnull("count") >= _min_overlap(threshold)
    ).select("doc_id")


def _order_shingles_by_frequency(
    shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each candidate set's shared shingles, rarest first, and the cost of scanning its prefix.

    Unshared shingles are the rarest, so they take up part of the prefix but need not be stored. ``prefix`` is the
    remaining prefix length, and ``scanned`` is the total length of the inverted lists of those prefix shingles.
    """
    postings = shingle_sets.select("doc_id", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().filter(col("count") > 1)
    with_counts = salted_join(postings, frequencies, ["shingle"], "inner")
    ranked = with_counts.groupBy("doc_id").agg(
        sort_array(collect_list(struct("count", "shingle"))).alias("ranked")
    )
    prefix_length = (F.size("ranked") - _min_overlap(threshold) + 1).cast("int")
    scan_cost = aggregate(
        F.slice("ranked.count", 1, greatest(prefix_length, lit(0))),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    candidates = ranked.join(shingle_sets.select("doc_id", "size"), "doc_id").filter(
        prefix_length > 0
    )
    shared = col("ranked.shingle").alias("shared")
    return candidates.select(
        "doc_id",
        "size",
        shared,
        prefix_length.alias("prefix"),
        scan_cost.alias("scanned"),
    )


def size_boundary(ordered_sets: DataFrame) -> int:
    """Return the maximum size of a light set, chosen to minimize the estimated join cost."""
    prefix_length = col("prefix").cast("double")
    # Use four size buckets per power of two.
    size_bucket = floor(F.pow(2.0, ceil(4 * log2("size")) / 4))
    costs = ordered_sets.groupBy(size_bucket).agg(
        F.sum(KEY_COST * prefix_length * (prefix_length + 1) / 2),
        F.sum(KEY_COST * prefix_length + col("scanned")),
    )
    return choose_size_boundary(
        {max_size: (light, heavy) for max_size, light, heavy in costs.collect()}
    )


def choose_size_boundary(costs: Mapping[int, tuple[float, float]]) -> int:
    """Return the size boundary with the lowest total cost, given the (light, heavy) costs of each size bucket.

    The last light bucket incurs both costs, since its sets may match heavy sets.
    """

    def total_cost(boundary: int) -> float:
        return sum(
            light * (size <= boundary) + heavy * (size >= boundary)
            for size, (light, heavy) in costs.items()
        )

    return min([0, *sorted(costs)], key=total_cost)


def _keys(ordered_sets: DataFrame, threshold: Fraction, boundary: int) -> DataFrame:
    """Return one row per set and blocking ``key``, such that any two matching sets share a key."""
    extended_prefix = col("longer")

    def hash_pairs(shingle: Column, index: Column) -> Column:
        return transform(
            F.slice(extended_prefix, index + 2, F.size(extended_prefix)),
            lambda other: xxhash64(shingle, other),
        )

    pair_hashes = flatten(transform(extended_prefix, hash_pairs))
    empty_array = array().cast("array<long>")
    # Sets small enough to match on one shingle may not share a pair, so they also need single-shingle keys.
    needs_scan = (_max_candidate_size(threshold) > boundary) | (
        _min_overlap(threshold) < 2
    )
    signatures = concat(
        when(col("size") <= boundary, pair_hashes).otherwise(empty_array),
        when(needs_scan, F.slice(extended_prefix, 1, col("prefix"))).otherwise(
            empty_array
        ),
    )
    # Length filter: key each set by its own size magnitude and those of any larger sets it could match.
    magnitudes = sequence(
        floor(log2("size")), floor(log2(_max_candidate_size(threshold)))
    )
    return (
        ordered_sets.withColumn("longer", F.slice("shared", 1, col("prefix") + 1))
        .select(
            "doc_id",
            "size",
            F.size("shared").alias("n_shared"),
            explode(signatures).alias("signature"),
        )
        .withColumn("magnitude", explode(magnitudes))
        .select(
            "doc_id",
            "size",
            "n_shared",
            xxhash64("signature", "magnitude").alias("key"),
        )
    )


def _build_neighbourhoods(keyed: DataFrame, threshold: Fraction) -> DataFrame:
    """Merge inverted lists that have the same ``pivot``, the member with the fewest unshared shingles.

    Near duplicates share most of their keys, but those keys map to few pivots, so each set is replicated only a few
    times.
    """
    n_unshared = (col("size") - col("n_shared")).alias("own")
    key_pivots = keyed.groupBy("key").agg(
        F.min(struct(n_unshared, "doc_id")).alias("best"), count("*").alias("sets")
    )
    postings = salted_join(keyed, key_pivots.filter(col("sets") > 1), ["key"], "inner")
    # The union includes this set and the other's unshared shingles. This bound prunes texts sharing only a template.
    min_union_size = col("size") + col("best.own")
    candidates = postings.filter(
        col("n_shared").cast("long") * threshold.denominator
        >= min_union_size * threshold.numerator
    )
    pivot = col("best.doc_id").alias("pivot")
    return candidates.groupBy(pivot, "doc_id", "n_shared").agg(
        collect_list("key").alias("keys")
    )


def _find_edges(
    ordered_sets: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return id pairs that form the same connected components as the full similarity graph.

    Most neighbourhoods fit in one block. Larger ones are split into blocks with the pivot replicated to each, which
    connects a group of near duplicates at linear cost. Only members that remain outside the pivot's component need to
    be compared against the other blocks.
    """
    members = settle(
        _build_neighbourhoods(
            _keys(ordered_sets, threshold, size_boundary(ordered_sets)), threshold
        )
    )

    def count_blocks(rows: DataFrame, output_col: str) -> DataFrame:
        total_shingles = F.sum(greatest("n_shared", lit(ROW_SHINGLES)))
        return rows.groupBy("pivot").agg(
            ceil(total_shingles / block_shingles).alias(output_col)
        )

    def assign_blocks(replicate: Column, n_blocks: Column) -> Column:
        hashed_block = array(pmod(xxhash64("doc_id"), n_blocks))
        return explode(
            when(replicate, sequence(lit(0), n_blocks - 1)).otherwise(hashed_block)
        )

    def find_block_edges(assignments: DataFrame, *block_cols: str) -> DataFrame:
        with_shingles = salted_join(
            assignments,
            ordered_sets.select("doc_id", "size", "shared"),
            ["doc_id"],
            "inner",
        )
        blocks = with_shingles.groupBy("pivot", *block_cols)
        return settle(
            blocks.applyInArrow(
                lambda table: link_block(table, threshold), "group long, joined long"
            )
        )

    oversized = settle(count_blocks(members, "blocks").filter(col("blocks") > 1))
    with_block_counts = salted_join(members, oversized, ["pivot"]).fillna({"blocks": 1})
    with_blocks = with_block_counts.withColumn(
        "block", assign_blocks(col("doc_id") == col("pivot"), col("blocks"))
    )
    edges = find_block_edges(
        with_blocks.withColumns({"group": col("doc_id"), "probes": lit(True)}), "block"
    )
    if oversized.isEmpty():
        return edges

    components = connected_components(edges)
    pivots = _with_component(oversized, "pivot", components).withColumnRenamed(
        "group", "pivot_group"
    )
    grouped = salted_join(
        _with_component(members, "doc_id", components), pivots, ["pivot"], "inner"
    )
    grouped = settle(grouped.withColumn("probes", col("group") != col("pivot_group")))
    unresolved = settle(
        salted_join(
            grouped,
            count_blocks(grouped.filter("probes"), "stray_blocks"),
            ["pivot"],
            "inner",
        )
    )

    probes_and_targets = unresolved.filter("probes").unionByName(
        unresolved.withColumn("probes", lit(False))
    )
    tiled = probes_and_targets.withColumn(
        "block", assign_blocks(col("probes"), col("blocks"))
    )
    tiled = tiled.withColumn(
        "stray_block", assign_blocks(~col("probes"), col("stray_blocks"))
    )
    return components.union(find_block_edges(tiled, "block", "stray_block"))


def _with_component(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    joined = rows.join(components, col(column) == col("node"), "left")
    return joined.select(*rows.columns, coalesce("root", column).alias("group"))
