"""Count tokens with a map-side, two-tier lookup that needs no shuffle.

The first tier is a compact broadcast hash table with the token counts of the most frequent pre-tokens, small enough to
fit in the CPU cache. On a miss, the pre-token is encoded once per worker and then served from that worker's local
cache. Both tiers store exact tokenizer output, so their contents affect performance but never the counts.
The texts are scanned twice: once to find the frequent pre-tokens, and once to count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from orecart.llm.buffers import TextChunk, lengths_to_offsets, iter_text_chunks
from orecart.llm.corpus import sanitize_utf8, empty_if_null
from orecart.llm.frequent import frequent_pre_tokens
from orecart.llm.runtime import ship_package
from orecart.llm.tokenizing import MISSING, CachingTokenizer, KeyTable


def count_tokens(
    docs: DataFrame, tokenizer_file: str, top_k: int = 1 << 15
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` (UTF-8) and ``n_tokens`` of its full text.

    No special tokens are added; any that appear in a text count as one token each, which is the tokenizer's default.
    Null text is treated as empty. Rows with a null or duplicate id are counted like any other, other columns are
    ignored, and an empty input produces an empty result.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file. It only needs to be accessible from the driver.
        top_k: Maximum number of frequent pre-tokens in the broadcast table, at 34 bytes each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = spark.sparkContext.broadcast(CachingTokenizer(tokenizer_file))
    count_table = spark.sparkContext.broadcast(
        build_token_count_table(
            frequent_pre_tokens(docs, tokenizer, top_k), tokenizer_file
        )
    )

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = [
                _count_chunk_tokens(chunk, count_table.value, tokenizer.value)
                for chunk in iter_text_chunks(texts)
            ]
            yield pa.array(np.concatenate(counts))

    n_bytes = octet_length(empty_if_null("text")).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        count_tokens_udf(sanitize_utf8("text")).alias("n_tokens"),
    )


def build_token_count_table(pre_tokens: list[str], tokenizer_file: str) -> KeyTable:
    """Build the first-tier lookup table from pre-token to token count. ``pre_tokens`` must be distinct."""
    tokenizer = CachingTokenizer(tokenizer_file, len(pre_tokens))
    count_table = KeyTable(len(pre_tokens), np.uint8)
    for batch in map(
        tokenizer.split, iter_text_chunks(pa.array(pre_tokens, pa.string()))
    ):
        count_table.put(
            batch.keys, tokenizer.lengths(batch, np.arange(len(batch.keys)))
        )
    return count_table


def _count_chunk_tokens(
    chunk: TextChunk, count_table: KeyTable, tokenizer: CachingTokenizer
) -> np.ndarray:
    pre_tokens = tokenizer.split(chunk)
    token_counts = count_table.get(pre_tokens.keys)
    misses = np.flatnonzero(token_counts == MISSING)
    token_counts[misses] = tokenizer.lengths(pre_tokens, misses)
    return np.diff(lengths_to_offsets(token_counts)[pre_tokens.bounds])
