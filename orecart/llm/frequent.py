"""Find the most frequent pre-tokens in a corpus, in bounded memory and without a shuffle.

Each task counts the pre-tokens in its partition and materializes its top-k counts. These partial counts are then merged
in a tree reduction, with the same truncation at each level. A pre-token evicted from the top k loses its count, so the
ranking is approximate near the end of the list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from orecart.llm.buffers import iter_text_chunks
from orecart.llm.corpus import sanitize_utf8
from orecart.llm.runtime import settle, ship_package
from orecart.llm.tokenizing import CachingTokenizer

COUNTS_SCHEMA = "pre_tokens array<string>, counts array<long>"
TALLIES_PER_TASK = 64
ENTRIES_PER_SUM = 1 << 20


class PreTokenCounts(NamedTuple):
    """Pre-tokens and their occurrence counts."""

    pre_tokens: pa.Array
    counts: np.ndarray


def frequent_pre_tokens(
    docs: DataFrame, tokenizer: Broadcast[CachingTokenizer], capacity: int
) -> list[str]:
    """Return up to ``capacity`` distinct pre-tokens of ``docs`` short enough to be cache keys, most frequent first."""
    ship_package(docs.sparkSession)

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[PreTokenCounts]:
        for batch in batches:
            for pre_tokens, keys, _ in map(
                tokenizer.value.split, iter_text_chunks(batch["text"])
            ):
                distinct, counts = (
                    pre_tokens.filter(keys[:, 1] != 0).value_counts().flatten()
                )
                yield PreTokenCounts(distinct.cast(pa.string()), counts.to_numpy())

    texts = docs.select(sanitize_utf8("text").alias("text"))
    partials = settle(
        texts.mapInArrow(
            lambda batches: _counts_to_batch(count_pre_tokens(batches), capacity),
            COUNTS_SCHEMA,
        )
    )
    while (n_partials := partials.count()) > 1:
        coalesced = partials.coalesce(ceil(n_partials / TALLIES_PER_TASK))
        partials = settle(
            coalesced.mapInArrow(
                lambda batches: _counts_to_batch(
                    _counts_from_batches(batches), capacity
                ),
                COUNTS_SCHEMA,
            )
        )
    return partials.first()["pre_tokens"] if n_partials else []


def _counts_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[PreTokenCounts]:
    return (
        PreTokenCounts(
            batch["pre_tokens"].flatten(), batch["counts"].flatten().to_numpy()
        )
        for batch in batches
    )


def _counts_to_batch(
    partials: Iterable[PreTokenCounts], capacity: int
) -> Iterator[pa.RecordBatch]:
    pending, n_entries = [], 0
    for partial in partials:
        pending.append(partial)
        n_entries += len(partial.counts)
        if n_entries >= ENTRIES_PER_SUM:
            pending = [_most_common(pending, capacity)]
            n_entries = 0
    if pending:
        merged = _most_common(pending, capacity)
        yield pa.record_batch(
            [pa.ListArray.from_arrays([0, len(column)], column) for column in merged],
            PreTokenCounts._fields,
        )


def _most_common(partials: list[PreTokenCounts], capacity: int) -> PreTokenCounts:
    encoded = pa.concat_arrays(
        [partial.pre_tokens for partial in partials]
    ).dictionary_encode()
    counts = np.bincount(
        encoded.indices.to_numpy(),
        np.concatenate([partial.counts for partial in partials]),
    )
    top_indices = np.argsort(-counts, kind="stable")[:capacity]
    return PreTokenCounts(
        encoded.dictionary.take(top_indices), counts[top_indices].astype(np.int64)
    )
