"""Format chat logs as training text, dropping conversations that are a prefix of a longer one.

A service that logs every request stores one snapshot of the conversation per reply, each with the full history. Each
turn gets a rolling hash of the conversation up to that turn. A conversation whose final hash matches an intermediate
hash of another is such a snapshot and is removed by an anti-join. Deduplication uses only digests; the texts are
shuffled once, for rendering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    lag,
    length,
    lit,
    md5,
    row_number,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from orecart.llm.corpus import empty_if_null
from orecart.llm.prefix_sums import add_prefix_sums
from orecart.llm.runtime import settle
from orecart.operators.skew import find_hot_keys

UNKNOWN_ROLE = "unknown"
TURN_KEY = ["conv_id", "place"]
LANE_KEY = ["conv_id", "lane"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the role whose turns the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_role: str = "assistant"


CHATML = ChatTemplate()


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, turns_per_row: int = 4096
) -> DataFrame:
    """Render conversations that are not a prefix of a longer one, keeping the smallest id among duplicates.

    Conversations are compared by the roles and texts of their turns, ordered by ``turn`` with nulls last. Ties are
    broken by role and then by digest. Duplicate rows count once, a null text is treated as empty, a null role becomes
    ``unknown``, and rows with a null ``conv_id`` are dropped. Other columns are ignored, and empty input returns an
    empty result.

    Args:
        turns: DataFrame with columns ``conv_id``, ``turn``, ``role`` and ``text``.
        turns_per_row: Maximum turns per output row. Longer conversations are split so none has to fit in one task.

    Returns:
        One row per part, with ``conv_id``, ``part`` (0-based), ``n_turns``, ``text`` and ``learned_spans``. Each span
        holds the ``start`` and exclusive ``end``, in code points, of a ``learned_role`` text and its end delimiter.
    """
    cleaned = _clean_turns(turns)
    prefixes = _add_prefix_hashes(cleaned.select(*TURN_KEY).distinct())
    maximal = settle(_find_maximal_conversations(prefixes))

    # ``lane`` salts the shuffle key: it is the part index for skewed conversations and 0 for all others.
    hot_keys = find_hot_keys(cleaned, ["conv_id"])
    default_salt = lit(0).alias("lane")
    salted_turns, salted_keys = (
        hot_keys.others(df).select("*", default_salt)
        for df in (cleaned, maximal.select("conv_id"))
    )
    if hot_keys:
        parts = hot_keys.only(prefixes).select(
            *TURN_KEY, _part_index("position", turns_per_row).alias("lane")
        )
        salted_turns = salted_turns.unionByName(
            hot_keys.only(cleaned).distinct().join(parts, TURN_KEY)
        )
        part_indices = explode(sequence(lit(0), _part_index("n_turns", turns_per_row)))
        salted_keys = salted_keys.union(
            hot_keys.only(maximal).select("conv_id", part_indices)
        )
    return _render_turns(
        salted_turns.join(salted_keys, LANE_KEY, "left_semi"), template, turns_per_row
    )


def _part_index(position_col: str, turns_per_row: int) -> Column:
    return floor((col(position_col) - 1) / turns_per_row).cast("int")


def _clean_turns(turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``text`` and ``place``, a sort key that also identifies a turn within its conversation."""
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = empty_if_null("text")
    sort_key = struct(
        col("turn").isNull().alias("unnumbered"),
        zeroifnull("turn").alias("turn"),
        role.alias("role"),
        unhex(md5(text)).alias("digest"),
    )
    return turns.filter(col("conv_id").isNotNull()).select(
        "conv_id", sort_key.alias("place"), text.alias("text")
    )


def _add_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add ``position`` (1-based) and ``prefix``: two cumulative sums of 64-bit hashes of each turn and its position."""

    def hash_turn(seed: int) -> Column:
        return xxhash64(lit(seed), "position", "place.digest", "place.role").cast(
            "decimal(19, 0)"
        )

    numbered = add_prefix_sums(turns, ["conv_id"], ["place"], {"position": lit(1)})
    hashed = add_prefix_sums(
        numbered, ["conv_id"], ["position"], {"low": hash_turn(0), "high": hash_turn(1)}
    )
    return settle(
        hashed.select(*TURN_KEY, "position", struct("low", "high").alias("prefix"))
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_turns`` for each distinct conversation that is not a prefix of a longer one."""
    last_turns = prefixes.groupBy("conv_id").agg(
        F.max(struct("position", "prefix")).alias("end")
    )
    by_final_hash = last_turns.groupBy(
        "end.prefix", col("end.position").alias("n_turns")
    )
    deduplicated = by_final_hash.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("ending")
    )
    prefix_counts = prefixes.groupBy(col("prefix").alias("passed")).agg(
        count("*").alias("reaching")
    )
    # If more conversations share a prefix than end with it, at least one of them extends it.
    is_extended = (col("prefix") == col("passed")) & (col("reaching") > col("ending"))
    return deduplicated.join(
        prefix_counts.filter(col("reaching") > 1), is_extended, "left_anti"
    ).select("conv_id", "n_turns")


def _render_turns(
    turns: DataFrame, template: ChatTemplate, turns_per_row: int
) -> DataFrame:
    header = concat(lit(template.before_role), "place.role", lit(template.after_role))
    body = concat("text", lit(template.after_text))
    turn_window = Window.partitionBy(*LANE_KEY).orderBy("place")
    deduplicated = turns.withColumn(
        "is_new", ~lag("place").over(turn_window).eqNullSafe(col("place"))
    ).filter("is_new")
    formatted = deduplicated.withColumn(
        "position", row_number().over(turn_window)
    ).select(
        *LANE_KEY,
        (col("lane") + _part_index("position", turns_per_row)).alias("part"),
        "position",
        concat(header, body).alias("piece"),
        when(col("place.role") == template.learned_role, length(body)).alias("learned"),
    )
    running_window = (
        Window.partitionBy(*LANE_KEY, "part")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = formatted.withColumn(
        "end", F.sum(length("piece")).over(running_window)
    )
    span = when(
        col("learned").isNotNull(),
        struct((col("end") - col("learned")).alias("start"), "end"),
    )
    rendered = with_offsets.groupBy(*LANE_KEY, "part").agg(
        count("*").alias("n_turns"),
        array_join(
            sort_array(collect_list(struct("position", "piece")))["piece"], ""
        ).alias("text"),
        sort_array(collect_list(span)).alias("learned_spans"),
    )
    return rendered.drop("lane")
