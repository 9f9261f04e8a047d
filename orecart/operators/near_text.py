"""Edit-distance similarity join within each group, without an all-pairs comparison.

Strings are bucketed so that every similar pair shares a bucket, with the shorter string on its short side and the
other on its long side. Only the two sides of a bucket are compared, and oversized buckets are split again. All three
steps are exact:

* Segment partitioning (Li et al., "Pass-Join", 2011). Of ``max_edits + 1`` segments, at least one is unchanged and
  near its original offset. Removing it from both strings preserves their distance, so the remainder can be split again.
* Affix trimming. Stripping a bucket's common prefix and suffix, such as a domain, preserves all distances.
* Deletion neighbourhoods (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Similar strings are
  equal after at most ``max_edits`` deletions from each. This resolves oversized buckets once the remainders are short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnull,
    least,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    reverse,
    sequence,
    split,
    struct,
    substr,
    xxhash64,
    zeroifnull,
    zip_with,
)

from orecart.functions.times import floor_div
from orecart.operators.skew import salted_join
from orecart.session import union_by_name
from orecart.sources.scratch import materialize

# A bucket is split again if it exceeds this many candidate pairs per string.
PAIRS_PER_TEXT = 16
SHORT_TEXT = 12


def find_similar_pairs(
    texts: DataFrame,
    max_edits: int,
    max_pairs_per_text: int = PAIRS_PER_TEXT,
    short_text_length: int = SHORT_TEXT,
) -> DataFrame:
    """Find all pairs of distinct strings in a group with an edit distance of at most ``max_edits``.

    Args:
        texts: Distinct rows of ``group`` and ``text``, both non-null.
        max_pairs_per_text: Candidate pairs per string above which a bucket is split. Affects performance only.
        short_text_length: Maximum length in code points for using deletion neighbourhoods. Affects performance only.

    Returns:
        One row per pair with ``group``, ``text_a``, ``text_b`` and their ``distance`` in code points.
    """
    multi_text_groups = (
        texts.groupBy("group").count().filter(col("count") > 1).select("group")
    )
    indexed_texts = materialize(
        salted_join(texts, multi_text_groups, ["group"], "inner").withColumn(
            "id", monotonically_increasing_id()
        )
    )
    candidates = find_candidate_pairs(
        indexed_texts, max_edits, max_pairs_per_text, short_text_length
    ).distinct()
    left, right = (
        indexed_texts.select("id", "group", "text").toDF(
            f"id_{side}", "group", f"text_{side}"
        )
        for side in "ab"
    )
    text_pairs = (
        candidates.join(left, "id_a")
        .join(right, ["id_b", "group"])
        .filter(_rank("text_a") < _rank("text_b"))
    )
    distance = levenshtein("text_a", "text_b", max_edits).alias("distance")
    return text_pairs.select("group", "text_a", "text_b", distance).filter(
        col("distance") >= 0
    )


def find_candidate_pairs(
    texts: DataFrame,
    max_edits: int,
    max_pairs_per_text: int = PAIRS_PER_TEXT,
    short_text_length: int = SHORT_TEXT,
) -> DataFrame:
    """Return ``id_a`` and ``id_b`` once per shared bucket, given rows with ``id``, ``group`` and ``text``."""
    # Each string is on the short side for its own length, and on the long side for lengths 0 to max_edits shorter.
    length_diff = explode(lit([None, *range(max_edits + 1)]).cast("array<int>"))
    exploded = texts.select(
        "id", "group", col("text").alias("rest"), length_diff.alias("longer_by")
    )
    pending = (
        exploded.withColumn("bucket", xxhash64("group", _short_side_length()))
        .drop("group")
        .filter(_short_side_length() >= 0)
    )

    resolved_dfs = []
    while True:
        bucketed = materialize(_split_by_segments(pending, max_edits))
        oversized_buckets = materialize(
            _find_oversized_buckets(bucketed, max_pairs_per_text)
        )
        if oversized_buckets.isEmpty():
            resolved_dfs.append(bucketed)
            break
        affix_lengths = materialize(
            _common_affix_lengths(
                salted_join(bucketed, oversized_buckets, ["bucket"], "left_semi")
            )
        )
        with_affixes = salted_join(bucketed, affix_lengths, ["bucket"])
        resolved_dfs.append(with_affixes.filter(isnull("head")))
        remainder = substr(
            "rest", col("head") + 1, length("rest") - col("head") - col("tail")
        )
        trimmed = (
            with_affixes.dropna(subset="head")
            .withColumn("rest", remainder)
            .select(*bucketed.columns)
        )
        is_short = _short_side_length() <= max(short_text_length, max_edits)
        resolved_dfs.append(_split_by_deletions(trimmed.filter(is_short), max_edits))
        pending = trimmed.filter(~is_short)

    bucketed = union_by_name(
        df.select("bucket", "id", isnull("longer_by").alias("is_short"))
        for df in resolved_dfs
    )
    short_side = bucketed.filter("is_short").select("bucket", col("id").alias("id_a"))
    long_side = bucketed.filter(~col("is_short")).select(
        "bucket", col("id").alias("id_b")
    )
    # Force a sort-merge join: Spark cannot estimate the bucket fan-out per string and might otherwise broadcast.
    candidates = short_side.join(long_side.hint("merge"), "bucket")
    return candidates.filter(col("id_a") != col("id_b")).select("id_a", "id_b")


def _rank(text_col: str) -> Column:
    return struct(length(text_col).alias("length"), col(text_col).alias("text"))


def _short_side_length() -> Column:
    """Return the length of the strings on the short side of a row's bucket."""
    return length("rest") - zeroifnull("longer_by")


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _split_by_segments(bucketed: DataFrame, max_edits: int) -> DataFrame:
    """Split buckets by each short-side segment and the long-side substrings that could match it."""
    segment = col("piece")
    shift = col("shift")
    length_diff = col("longer_by")
    # At least one unchanged segment has no more edits than segments before it, and likewise after it.
    is_valid_shift = (F.abs(shift) <= segment) & (
        F.abs(length_diff - shift) <= max_edits - segment
    )
    positions = bucketed.withColumn("piece", _explode_range(0, max_edits)).withColumn(
        "shift", _explode_range(-max_edits, max_edits)
    )
    positions = positions.filter(coalesce(is_valid_shift, shift == 0))

    start, end = (
        (floor_div(_short_side_length() * n, max_edits + 1) + shift).cast("int")
        for n in (segment, segment + 1)
    )
    return positions.filter((start >= 0) & (end <= length("rest"))).select(
        "id",
        concat(F.left("rest", start), substr("rest", end + 1)).alias("rest"),
        "longer_by",
        xxhash64("bucket", segment, substr("rest", start + 1, end - start)).alias(
            "bucket"
        ),
    )


def _find_oversized_buckets(bucketed: DataFrame, max_pairs_per_text: int) -> DataFrame:
    pair_count = count_if(isnull("longer_by")).cast("double") * count("longer_by")
    buckets = bucketed.groupBy("bucket").agg(
        (pair_count > max_pairs_per_text * count("*")).alias("is_crowded")
    )
    return buckets.filter("is_crowded").select("bucket")


def _common_affix_lengths(bucketed: DataFrame) -> DataFrame:
    """Return the common prefix (``head``) and suffix (``tail``) lengths per ``bucket``, in code points."""

    def common_prefix_length(text: Column) -> Column:
        # The common prefix of the lexicographic minimum and maximum is shared by every string between them.
        mismatches = zip_with(
            split(F.min(text), ""),
            split(F.max(text), ""),
            lambda a, b: ~a.eqNullSafe(b),
        )
        return array_position(array_append(mismatches, True), True).cast("int") - 1

    affix_lengths = bucketed.groupBy(
        "bucket", _short_side_length().alias("length")
    ).agg(
        common_prefix_length(col("rest")).alias("head"),
        common_prefix_length(reverse("rest")).alias("tail"),
    )
    prefix_length = least("head", "length")
    return affix_lengths.select(
        "bucket",
        prefix_length.alias("head"),
        least("tail", col("length") - prefix_length).alias("tail"),
    )


def _split_by_deletions(bucketed: DataFrame, max_edits: int) -> DataFrame:
    """Split buckets by every variant of a string with up to ``max_edits`` code points deleted."""
    remainder = col("rest")
    delete_pos = col("cut")
    # Deduplicating also rebalances rows across partitions before the explode.
    variants = bucketed.distinct().withColumn("cut", lit(1))
    for _ in range(max_edits):
        # Delete left to right so no set of positions is generated twice; a position past the end is a no-op.
        variants = variants.withColumn(
            "cut", _explode_range(delete_pos, length(remainder) + 1)
        )
        variants = variants.withColumn(
            "rest",
            concat(
                F.left(remainder, delete_pos - 1), substr(remainder, delete_pos + 1)
            ),
        )
    return variants.withColumn("bucket", xxhash64("bucket", "rest"))
