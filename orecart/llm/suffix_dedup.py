"""Exact substring deduplication across documents, using a log-structured suffix array index.

Each task builds suffix arrays for its documents one batch at a time and partitions them into shards by key. After a
single shuffle, each shard builds its own ``IndexFamily``: every batch is scanned against the existing levels for long
matches, and levels of equal size are merged. The shard count scales with the corpus, so shard size stays bounded.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, struct, zeroifnull

from orecart.llm.buffers import (
    CHUNK_BYTES,
    keep_low_bytes,
    sliding_uint64,
    lengths_to_offsets,
    iter_text_chunks,
)
from orecart.llm.corpus import deduplicate_by_id, empty_if_null
from orecart.llm.runtime import settle, ship_package
from orecart.llm.suffix_arrays import (
    IndexFamily,
    Windows,
    joined,
    take_entries,
    sort_entries,
    split_repeats,
    suffix_hashes,
)
from orecart.operators.skew import get_hot_key_threshold
from orecart.session import shuffle_partitions

# Expected sample count of a key at the hot key threshold, and the maximum number of hot keys to broadcast (8 MB).
HOT_KEY_OCCURRENCES = 40
MAX_HOT_KEYS = 1 << 20
ROWS_PER_OUTPUT = 100_000

# Flipping the sign bit makes an id's unsigned byte order match its signed numeric order.
SIGN_BIT = np.uint64(1 << 63)

SUFFIX_ARRAYS_SCHEMA = "shard int, batch long, known_repeats boolean, entries binary"
MATCHES_SCHEMA = "doc_id long, start int, end int, recurs boolean"
CLEANED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 1 << 23,
    batch_entries: int = 400_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, null is treated as empty, and matches are evaluated on the original input.
    Repeats within a single document are preserved. Ids are handled as in :func:`deduplicate_by_id`, other columns are
    ignored, and an empty input produces an empty result.

    Args:
        shard_bytes: Approximate amount of text per shard. A shard's index needs about 20 times as much memory.
        batch_entries: Number of suffixes sorted per batch. Neither this nor ``shard_bytes`` affects the result.

    Returns:
        One row per document with ``doc_id``, ``n_bytes``, ``removed`` (``start`` and exclusive ``end`` of each maximal
        removed span) and ``kept``, the remaining bytes. A span boundary may fall inside a multi-byte character.
    """
    ship_package(docs.sparkSession)
    unique_docs = deduplicate_by_id(docs.select("doc_id", "text"))
    texts = unique_docs.select(
        col("doc_id").cast("long"), empty_if_null("text").cast("binary").alias("text")
    )
    matches = settle(
        _find_duplicate_spans(texts, Windows(min_bytes), shard_bytes, batch_entries)
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        collect_list(struct("start", "end", "recurs")).alias("found")
    )
    return texts.join(matches_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans, CLEANED_SCHEMA
    )


def _find_duplicate_spans(
    texts: DataFrame, windows: Windows, shard_bytes: int, batch_entries: int
) -> DataFrame:
    """Find spans that also occur in an earlier document. They may overlap, and together cover all bytes to remove."""
    spark = texts.sparkSession
    total_bytes = texts.agg(zeroifnull(F.sum(F.length("text")))).first()[0]
    num_partitions = shuffle_partitions(spark)
    num_shards = num_partitions * max(
        1, round(total_bytes / shard_bytes / num_partitions)
    )
    hot_key_hashes = spark.sparkContext.broadcast(
        _find_hot_key_hashes(texts, windows, batch_entries)
    )

    def index_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for array, duplicates in _build_suffix_arrays(rows, windows, batch_entries):
            yield from _partition_by_shard(
                duplicates, duplicates["doc"] % num_shards, known_repeats=True
            )
            key_hashes = suffix_hashes(array, windows.key_length)
            is_hot = np.isin(key_hashes, hot_key_hashes.value)
            yield from _partition_by_shard(
                take_entries(array, ~is_hot), key_hashes[~is_hot] % num_shards
            )
            # A key with many distinct contexts would skew its shard, so partition its windows by their full content.
            hot_entries = take_entries(array, is_hot)
            step = max(1, batch_entries // windows.length)
            for offset in range(0, len(hot_entries), step):
                exploded, duplicates = split_repeats(
                    sort_entries([windows.singled(hot_entries[offset : offset + step])])
                )
                yield from _partition_by_shard(
                    duplicates, duplicates["doc"] % num_shards, known_repeats=True
                )
                yield from _partition_by_shard(
                    exploded, suffix_hashes(exploded, windows.length) % num_shards
                )

    def scan_shards(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            to_match_batch,
            _rebatch(_find_repeated_entries(rows, windows), ROWS_PER_OUTPUT, joined),
        )

    def to_match_batch(duplicates: np.ndarray) -> pa.RecordBatch:
        starts = duplicates["start"].astype(np.int32)
        ends = starts + duplicates["count"] + (windows.length - 1)
        return pa.record_batch(
            {
                "doc_id": _decode_doc_ids(duplicates),
                "start": starts,
                "end": ends,
                "recurs": duplicates["recurs"],
            }
        )

    # Sort so that a retried task produces the same batches; some shards may have already read the previous attempt.
    suffix_arrays = texts.sortWithinPartitions("doc_id").mapInArrow(
        index_batches, SUFFIX_ARRAYS_SCHEMA
    )
    partitioned = suffix_arrays.repartitionById(num_partitions, "shard")
    return partitioned.sortWithinPartitions("shard", "batch").mapInArrow(
        scan_shards, MATCHES_SCHEMA
    )


def _find_hot_key_hashes(
    texts: DataFrame, windows: Windows, batch_entries: int
) -> np.ndarray:
    """Sample the texts to find the hashes of keys with many distinct entries. This only affects partitioning."""
    hot_key_threshold = get_hot_key_threshold(texts.sparkSession)
    min_count = min(HOT_KEY_OCCURRENCES, hot_key_threshold)

    def count_keys(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for array, _ in _build_suffix_arrays(rows, windows, batch_entries):
            key_hashes, counts = np.unique(
                suffix_hashes(array, windows.key_length), return_counts=True
            )
            yield pa.record_batch({"key": key_hashes.view(np.int64), "seen": counts})

    key_counts = texts.sample(min_count / hot_key_threshold, seed=0).mapInArrow(
        count_keys, "key long, seen long"
    )
    hot_keys = (
        key_counts.groupBy("key")
        .agg(F.sum("seen").alias("seen"))
        .filter(col("seen") >= min_count)
    )
    return (
        hot_keys.orderBy(desc("seen"))
        .limit(MAX_HOT_KEYS)
        .toArrow()["key"]
        .to_numpy()
        .view(np.uint64)
    )


def _build_suffix_arrays(
    rows: Iterable[pa.RecordBatch], windows: Windows, batch_entries: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array and the within-batch duplicates for each batch of a task's documents."""

    def iter_entries() -> Iterator[np.ndarray]:
        for batch in rows:
            doc_ids = batch["doc_id"].to_numpy().view(np.uint64) ^ SIGN_BIT
            for chunk in iter_text_chunks(batch["text"]):
                yield from windows.anchored(chunk, doc_ids[chunk.rows])

    return map(split_repeats, _rebatch(iter_entries(), batch_entries, sort_entries))


def _rebatch(
    parts: Iterable[np.ndarray], batch_size: int, combine: Callable[..., np.ndarray]
) -> Iterator[np.ndarray]:
    """Combine ``parts`` into arrays of about ``batch_size`` entries, releasing each part once it is combined."""
    pending, count = deque(), 0
    for part in parts:
        pending.append(part)
        count += len(part)
        if count >= batch_size:
            yield combine(pending.popleft() for _ in range(len(pending)))
            count = 0
    if count:
        yield combine(pending)


def _decode_doc_ids(entries: np.ndarray) -> np.ndarray:
    return (entries["doc"] ^ SIGN_BIT).view(np.int64)


def _partition_by_shard(
    array: np.ndarray, shards: np.ndarray, known_repeats: bool = False
) -> Iterator[pa.RecordBatch]:
    """Serialize the entries of ``array`` into one row per non-empty shard, preserving their order."""
    if not len(array):
        return
    order = np.argsort(shards, kind="stable")
    shard_ids, starts = np.unique(shards[order], return_index=True)
    yield pa.record_batch(
        {
            "shard": shard_ids.astype(np.int32),
            "batch": np.full(len(shard_ids), _decode_doc_ids(array).min()),
            "known_repeats": np.full(len(shard_ids), known_repeats),
            "entries": [
                _serialize_entries(take_entries(array, indices), known_repeats)
                for indices in np.split(order, starts[1:])
            ],
        }
    )


def _serialize_entries(entries: np.ndarray, known_repeats: bool) -> bytes:
    """Compress entries with text stored row-wise and numeric fields byte-shuffled, the best layout for each."""
    text, metadata = np.split(
        entries.view(np.uint8).reshape(len(entries), -1),
        [_text_width(entries.dtype)],
        axis=1,
    )
    compressor = zstandard.ZstdCompressor(level=3).compressobj(entries.nbytes)
    parts = [np.zeros_like(text) if known_repeats else text, *metadata.T]
    blocks = [
        compressor.compress(part.copy())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join([*blocks, compressor.flush()])


def _deserialize_entries(compressed: bytes, dtype: np.dtype) -> np.ndarray:
    data = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    count = len(data) // dtype.itemsize
    text, metadata = np.split(data, [count * _text_width(dtype)])
    return (
        np.hstack([text.reshape(count, -1), metadata.reshape(-1, count).T])
        .ravel()
        .view(dtype)
    )


def _text_width(dtype: np.dtype) -> int:
    return dtype.fields["lead"][1]


def _find_repeated_entries(
    rows: Iterable[pa.RecordBatch], windows: Windows
) -> Iterator[np.ndarray]:
    array_rows = (
        row
        for batch in rows
        for i in range(len(batch))
        for row in batch.slice(i, 1).to_pylist()
    )
    for _, shard_rows in groupby(array_rows, itemgetter("shard")):
        index = IndexFamily(windows)
        for row in shard_rows:
            array = _deserialize_entries(row["entries"], windows.dtype)
            yield from [array] if row["known_repeats"] else index.add(array)
        if index.levels:
            yield from index.finish()


def _remove_spans(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for chunk in iter_text_chunks(batch["text"]):
            matches = batch["found"][chunk.rows]
            starts, ends, recurs = (
                field.to_numpy(zero_copy_only=False)
                for field in matches.flatten().flatten()
            )
            bounds = lengths_to_offsets(matches.value_lengths().fill_null(0).to_numpy())
            removed_spans, cleaned_texts = [], []
            for i in range(len(matches)):
                text, doc_slice = chunk.data[
                    chunk.offsets[i] : chunk.offsets[i + 1]
                ].tobytes(), slice(*bounds[i : i + 2])
                edges = (
                    _removal_boundaries(
                        text, starts[doc_slice], ends[doc_slice], recurs[doc_slice]
                    )
                    if doc_slice.stop > doc_slice.start
                    else []
                )
                removed_spans.append(list(zip(edges[::2], edges[1::2])))
                cleaned_texts.append(
                    b"".join(
                        text[a:b]
                        for a, b in zip([0, *edges[1::2]], [*edges[::2], len(text)])
                    )
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk.rows],
                    "n_bytes": np.diff(chunk.offsets),
                    "removed": pa.array(
                        removed_spans,
                        pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
                    ),
                    "kept": pa.array(cleaned_texts, pa.binary()),
                }
            )


def _removal_boundaries(
    text: bytes, starts: np.ndarray, ends: np.ndarray, recurs: np.ndarray
) -> list[int]:
    """Merge the spans to remove and return their boundaries as alternating start and end offsets."""
    max_ends = np.zeros(len(text), np.int32)
    np.maximum.at(max_ends, starts, ends)
    if recurs.any():
        for start, end in _find_occurrences(
            text, {text[start:end] for start, end in zip(starts[recurs], ends[recurs])}
        ):
            max_ends[start] = max(max_ends[start], end)
    is_removed = np.maximum.accumulate(max_ends) > np.arange(len(text), dtype=np.int32)
    return np.flatnonzero(np.diff(is_removed, prepend=False, append=False)).tolist()


def _find_occurrences(text: bytes, passages: set[bytes]) -> Iterator[tuple[int, int]]:
    """Yield the start and end of every occurrence of any of the ``passages``, in a single pass over the text."""
    min_length = min(map(len, passages))
    lengths_by_prefix = defaultdict(set)
    for passage in passages:
        lengths_by_prefix[passage[:min_length]].add(len(passage))
    prefix_keys = np.sort(
        np.array(
            [int.from_bytes(prefix[:8], "little") for prefix in lengths_by_prefix],
            np.uint64,
        )
    )
    lookahead = sliding_uint64(np.frombuffer(text, np.uint8))[: len(text)]
    for offset in range(0, len(text), CHUNK_BYTES):
        chunk_keys = keep_low_bytes(
            lookahead[offset : offset + CHUNK_BYTES], min_length
        )
        is_candidate = (
            prefix_keys.take(np.searchsorted(prefix_keys, chunk_keys), mode="clip")
            == chunk_keys
        )
        for start in (offset + np.flatnonzero(is_candidate)).tolist():
            for length in lengths_by_prefix.get(text[start : start + min_length], ()):
                if (
                    start + length <= len(text)
                    and text[start : start + length] in passages
                ):
                    yield start, start + length
