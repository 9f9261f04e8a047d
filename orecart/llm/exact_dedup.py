"""Skew-resistant exact deduplication using only DataFrame operations.

Duplicates are aggregated in three stages: map-side, then by digest and salt, and finally by digest. The text is part
of the grouping key at every stage, so a hash collision never merges different texts. The final stage receives one row
per salt for each text, even if that text makes up much of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    explode,
    lit,
    lower,
    pmod,
    sha2,
    shiftright,
    size,
    unhex,
    xxhash64,
)

from orecart.llm.corpus import deduplicate_by_id, empty_if_null, filter_by_ids
from orecart.llm.runtime import settle
from orecart.session import shuffle_partitions

# Ids that differ only in these low bits tend to be read together. Sharing a salt lets them combine map-side.
NEIGHBOUR_BITS = 10


def find_exact_duplicates(docs: DataFrame, content: Column | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Among documents with equal content, the one with the largest id is kept. Null is treated as the empty string. Ids
    are handled as in :func:`deduplicate_by_id`, other columns are ignored, and empty input returns an empty result.

    Args:
        content: Expression to deduplicate on, such as ``lower("text")``. Defaults to the ``text`` column.
    """
    return _group_by_digest(deduplicate_by_id(docs.select("doc_id", "text")), content)


def drop_exact_duplicates(docs: DataFrame, content: Column | None = None) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their columns."""
    unique_docs = deduplicate_by_id(docs)
    return filter_by_ids(
        unique_docs,
        settle(_group_by_digest(unique_docs, content).filter("kept").select("doc_id")),
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _group_by_digest(docs: DataFrame, content: Column | None) -> DataFrame:
    text = empty_if_null("text" if content is None else content)
    salt = pmod(
        xxhash64(shiftright("doc_id", NEIGHBOUR_BITS)),
        lit(shuffle_partitions(docs.sparkSession)),
    )
    keyed = docs.select(
        "doc_id", _digest(text).alias("digest"), salt.alias("salt"), text.alias("text")
    )

    # The partial aggregation before this shuffle is the map-side stage. Both branches below reuse the shuffle files.
    salted = keyed.groupBy("digest", "salt", "text").agg(
        collect_list("doc_id").alias("members")
    )
    salted = salted.withColumn("winner", array_max("members"))

    groups = salted.groupBy("digest", "text").agg(
        F.max("winner").alias("keep_id"),
        F.sum(size("members")).alias("group_size"),
        collect_list("winner").alias("winners"),
    )
    group_lookup = groups.select(
        explode("winners").alias("winner"), "keep_id", "group_size", "digest"
    )
    members = (
        salted.select("winner", "members")
        .join(group_lookup, "winner")
        .withColumn("doc_id", explode("members"))
    )
    return members.select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )
