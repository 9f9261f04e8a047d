"""Convert documents to sets of word shingles. Each shingle is represented by a 64-bit hash of its words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orecart.llm.buffers import (
    TextChunk,
    keep_low_bytes,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    iter_text_chunks,
)
from orecart.llm.runtime import ship_package

SHINGLE_SETS_SCHEMA = "doc_id long, size long, digest binary, shingles array<long>"


def build_shingle_sets(
    docs: DataFrame, ngram_size: int, share: float = 1.0
) -> DataFrame:
    """Return each row's ``doc_id``, the ``size`` and 128-bit ``digest`` of its shingle set, and its ``shingles``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``ngram_size`` words produces
    a single shingle, and a text with no words produces none.

    Args:
        share: Fraction of the hash space to sample. Only shingles in this lowest fraction are returned; size and
            digest are always computed over the full set.
    """
    ship_package(docs.sparkSession)
    max_hash = np.uint64(int(share * 2**64) - 1)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                full_sets = list(_iter_shingle_sets(chunk, ngram_size))
                sampled_sets = [
                    shingles[shingles <= max_hash] for shingles in full_sets
                ]
                offsets = lengths_to_offsets(
                    np.array([len(shingles) for shingles in sampled_sets])
                ).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk.rows],
                        "size": [len(shingles) for shingles in full_sets],
                        "digest": [
                            xxhash.xxh3_128_digest(shingles) for shingles in full_sets
                        ],
                        "shingles": pa.ListArray.from_arrays(
                            offsets, np.concatenate(sampled_sets).view(np.int64)
                        ),
                    }
                )

    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string")
    ).mapInArrow(shingle_batches, SHINGLE_SETS_SCHEMA)


def _iter_shingle_sets(chunk: TextChunk, ngram_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    hashes, word_offsets = _word_hashes(chunk)
    shingles = _ngram_hashes(hashes, ngram_size)
    for start, end in pairwise(word_offsets.tolist()):
        if end - start < ngram_size:
            yield _ngram_hashes(hashes[start:end], end - start)
        else:
            sorted_shingles = np.sort(shingles[start : end - ngram_size + 1])
            yield np.concatenate(
                [
                    sorted_shingles[:1],
                    sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
                ]
            )


def _ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every sequence of ``ngram_size`` consecutive words."""
    ngram_hashes = word_hashes
    for offset in range(1, ngram_size):
        ngram_hashes = mix64(ngram_hashes[:-1]) + word_hashes[offset:]
    return ngram_hashes


def _word_hashes(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the index of each text's first word."""
    data = np.insert(chunk.data, chunk.offsets, ord(" "))
    is_whitespace = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    data |= (data - ord("A") <= ord("Z") - ord("A")).view(np.uint8) << 5
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Hash each 8-byte block of a word with the number of bytes remaining from its start, then sum the block hashes.
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(np.zeros_like(block_counts), block_counts)
    remaining = np.repeat(lengths, block_counts) - block_offsets
    blocks = keep_low_bytes(
        sliding_uint64(data)[np.repeat(starts, block_counts) + block_offsets], remaining
    )
    hashes = np.add.reduceat(
        mix64(mix64(blocks) + remaining.view(np.uint64)),
        lengths_to_offsets(block_counts)[:-1],
    )
    return hashes, np.searchsorted(
        starts, chunk.offsets + np.arange(len(chunk.offsets))
    )
