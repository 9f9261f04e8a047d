"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

All documents in a source have the same expected copy count: the source's target divided by its size. The sampler takes
a running sum of these counts per source, adds one random offset, and emits a copy of a document for each integer that
its interval of the sum crosses. Each copy count is therefore the expected count rounded up or down. Documents are
ordered by size, so a source's sampled word count differs from its target by less than its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from orecart.llm.corpus import deduplicate_by_id, empty_if_null
from orecart.llm.prefix_sums import add_prefix_sums
from orecart.llm.runtime import settle
from orecart.operators.skew import salted_join
from orecart.session import create_local_df

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Expected copy counts are decimals so that their sums do not depend on partitioning.
DECIMAL_SCALE = 12
DECIMAL_TYPE = f"decimal(18, {DECIMAL_SCALE})"


@dataclass(frozen=True)
class MixConfig:
    """Settings that control how much is sampled from each source.

    Attributes:
        weights: Either a mapping from source name to weight (unlisted sources get 0), or a sequence of
            weights cycled over the sources in code point order, with the null source last.
        volume: Target word count of the mix, as a multiple of the corpus word count.
        max_repeats: Cap on each source's target, as a multiple of its size. Any excess is redistributed to
            the other sources by weight; if all are capped, the mix is smaller than ``volume``.
        seed: Random seed for sampling.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_repeats) < 0:
            raise ValueError(
                "a recipe needs at least one weight, and no negative numbers"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each document.

    Sizes and targets are word counts. Null text has size 0, a null source is treated as a separate source, and a source
    with no words yields no copies. Ids are handled as in :func:`deduplicate_by_id`, other columns are ignored, and
    empty input gives an empty plan. The plan depends only on the rows and the config, not on their physical layout.
    """
    return _build_plan(
        deduplicate_by_id(docs.select("doc_id", "source", "text")), config
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count from :func:`plan_mix`, preserving all columns."""
    deduped_df = deduplicate_by_id(docs)
    copies_df = settle(
        _build_plan(deduped_df, config)
        .filter(col("copies") > 0)
        .select("doc_id", "copies")
    )
    joined_df = deduped_df.select("doc_id", struct("*").alias("row")).join(
        copies_df, "doc_id"
    )
    return joined_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _build_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = regexp_count(empty_if_null("text"), lit(WORD_PATTERN)).cast("long")
    sizes_df = settle(
        docs.select("doc_id", "source", word_count.alias("size"))
    ).withColumn("origin", _source_key())
    sources_df = _assign_weights(
        settle(sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))),
        config.weights,
    )
    expected_copies_df = salted_join(
        sizes_df, settle(_allocate_targets(sources_df, config)), ["origin"], "inner"
    ).withColumns(
        {
            "expected": zeroifnull(try_divide("target", "source_size")).cast(
                DECIMAL_TYPE
            ),
            "lot": xxhash64("doc_id", lit(config.seed)),
        }
    )
    cumulative_df = add_prefix_sums(
        expected_copies_df,
        ["origin"],
        ["size", "lot", "doc_id"],
        {"reached": col("expected")},
    )

    offset = pmod(xxhash64("origin", lit(config.seed)), lit(10**DECIMAL_SCALE)) * lit(
        Decimal(10) ** -DECIMAL_SCALE
    )
    interval_end = col("reached") + offset.cast(DECIMAL_TYPE)
    copies = (floor(interval_end) - floor(interval_end - col("expected"))).cast("long")
    return cumulative_df.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def _source_key() -> Column:
    """Build a non-null join key from ``source`` that sorts the null source last."""
    return struct(
        col("source").isNull().alias("unnamed"),
        empty_if_null(col("source").cast("string")).alias("name"),
    )


def _assign_weights(
    sources_df: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_local_df(
            sources_df.sparkSession, weights.items(), "source string, weight double"
        )
        return sources_df.join(
            weights_df.select(_source_key().alias("origin"), "weight"), "origin", "left"
        ).fillna({"weight": 0})
    weight_cycle = array(*(lit(float(weight)) for weight in weights))
    ranked_df = add_prefix_sums(sources_df, [], ["origin"], {"rank": lit(1)})
    weight = get(weight_cycle, ((col("rank") - 1) % len(weights)).cast("int"))
    return settle(ranked_df.select("origin", "source_size", weight.alias("weight")))


def _allocate_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the target volume by weight, up to each source's cap (water-filling).

    All uncapped sources get the same number of words per unit of weight, and sources reach their caps in order of cap
    divided by weight. For each source, compute that rate assuming exactly the preceding sources are capped. None of
    these candidates is too high and one is exact, so their maximum is the rate that iterative redistribution reaches.
    """
    weight = col("weight")
    cap = col("source_size") * float(config.max_repeats)
    total_words, total_weight = sources_df.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum(weight))
    ).first()
    weighted_df = sources_df.filter(weight > 0).withColumn(
        "room", try_divide(cap, weight)
    )
    cumulative_df = add_prefix_sums(
        weighted_df, [], ["room", "origin"], {"limits": cap, "weights": weight}
    )
    remaining_words = config.volume * total_words - (col("limits") - cap)
    remaining_weight = total_weight - (col("weights") - weight)
    words_per_weight = (
        cumulative_df.agg(F.max(try_divide(remaining_words, remaining_weight))).first()[
            0
        ]
        or 0.0
    )
    return sources_df.select(
        "origin", "source_size", least(cap, weight * words_per_weight).alias("target")
    )
