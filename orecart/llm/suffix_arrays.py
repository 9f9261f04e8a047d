"""Sparse suffix arrays that store their text inline, and a log-structured index built from them.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer, the position with the smallest
hash, so equal windows select the same anchor and adjacent windows usually share one (Grabowski and Raniszewski,
"Sampling the Suffix Array with Minimizers", 2015). Only suffixes that start at an anchor are sorted. Each entry stores
the bytes that its windows cover before and after the anchor, so arrays can be sharded and compared without access to
the source documents. Equal windows belong to entries whose suffixes share a prefix, the *key*. Hashes are only used to
select anchors and shards; every match is an exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orecart.llm.buffers import (
    TextChunk,
    keep_low_bytes,
    sliding_uint64,
    concat_ranges,
    mix64,
)

POSITION_BITS = 16
# Maximum number of identical entries retained per document. The rest are recovered by rescanning the document.
MAX_RETAINED_REPEATS = 32
ENTRIES_PER_COMPARISON = 4000


@dataclass(frozen=True)
class Windows:
    """Builds and compares suffix array entries for windows of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if not 1 <= self.length <= 255:
            raise ValueError("windows must be 1 to 255 bytes long")

    @property
    def key_length(self) -> int:
        """Key size in bytes. Longer keys collide less, but leave fewer positions per window and need more anchors."""
        return max(1, 9 * self.length // 25)

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor within its window."""
        return self.length - self.key_length

    @cached_property
    def dtype(self) -> np.dtype:
        """Record layout of an entry. Bytewise order sorts by suffix, then by remaining content, then by document.

        Unused bytes are zero. ``lead`` is the number of bytes from ``start`` to the anchor, and ``count`` is the number
        of consecutive windows beginning at ``start``.
        """
        content = [
            ("suffix", "u1", (self.length,)),
            ("before", "u1", (self.reach,)),
            ("lead", "u1"),
            ("count", "u1"),
        ]
        return np.dtype([*content, ("doc", ">u8"), ("start", ">u4"), ("recurs", "?")])

    def anchored(self, chunk: TextChunk, doc_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield bounded batches of unsorted entries for all windows that lie within a single text of ``chunk``."""
        step = (1 << POSITION_BITS) - self.length
        for offset in range(0, len(chunk.data) - self.length + 1, step):
            data = chunk.data[offset : offset + step + self.length - 1]
            anchors = self._anchors(data)
            text_ends = (
                chunk.offsets[
                    (chunk.offsets > offset) & (chunk.offsets < offset + len(data))
                ]
                - offset
            )
            crossing_starts = np.maximum(0, text_ends - self.length + 1)
            anchors[
                concat_ranges(
                    crossing_starts,
                    np.minimum(text_ends, len(anchors)) - crossing_starts,
                )
            ] = -1

            boundaries = np.flatnonzero(np.diff(anchors, prepend=-2, append=-2))
            is_within_text = anchors[boundaries[:-1]] >= 0
            starts = boundaries[:-1][is_within_text]
            counts = np.diff(boundaries)[is_within_text]
            rows = np.searchsorted(chunk.offsets, offset + starts, "right") - 1
            entries = self._entries(
                data, anchors[starts], anchors[starts] - starts, counts
            )
            entries["doc"], entries["start"] = (
                doc_ids[rows],
                offset + starts - chunk.offsets[rows],
            )
            yield entries

    def singled(self, entries: np.ndarray) -> np.ndarray:
        """Explode ``entries`` into one entry per window, each anchored at its first byte."""
        counts = entries["count"].astype(np.int64)
        rows = np.repeat(np.arange(len(entries)), counts)
        shifts = concat_ranges(np.zeros_like(counts), counts)
        windows = sliding_window_view(
            np.hstack([entries["before"], entries["suffix"]]), self.length, axis=1
        )
        exploded = np.zeros(len(rows), self.dtype)
        exploded["suffix"] = windows[rows, self.reach - entries["lead"][rows] + shifts]
        exploded["count"], exploded["start"] = 1, entries["start"][rows] + shifts
        exploded["doc"], exploded["recurs"] = (
            entries["doc"][rows],
            entries["recurs"][rows],
        )
        return exploded

    def partial_repeats(self, array: np.ndarray) -> Iterator[np.ndarray]:
        """Yield duplicate windows from entries that share a key but differ in content, e.g. at the ends of a match."""
        starts = np.flatnonzero(
            _differs_from_previous(_prefixes(array, self.key_length))
        )
        sizes = np.diff(starts, append=len(array))
        doc_ids = array["doc"].astype(np.uint64)
        has_multiple_docs = np.minimum.reduceat(doc_ids, starts) != np.maximum.reduceat(
            doc_ids, starts
        )
        starts = starts[has_multiple_docs]
        sizes = sizes[has_multiple_docs]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes) // ENTRIES_PER_COMPARISON)) + 1
        )
        for batch_starts, batch_sizes in zip(
            np.split(starts, split_points), np.split(sizes, split_points)
        ):
            yield split_repeats(
                sort_entries(
                    [
                        self.singled(
                            take_entries(
                                array, concat_ranges(batch_starts, batch_sizes)
                            )
                        )
                    ]
                )
            )[1]

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor position of each window in ``data``, breaking hash ties by the leftmost position."""
        ngrams = keep_low_bytes(
            sliding_uint64(data)[: len(data) - self.key_length + 1], self.key_length
        )
        hashes = (
            (ngrams * np.uint64(0x9E3779B97F4A7C15)) >> (32 + POSITION_BITS)
        ).astype(np.uint32)
        minima = (hashes << POSITION_BITS) | np.arange(len(hashes), dtype=np.uint32)
        width = 1
        while width <= self.reach:
            shift = min(width, self.reach + 1 - width)
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift
        return (minima & ((1 << POSITION_BITS) - 1)).view(np.int32)

    def _entries(
        self,
        data: np.ndarray,
        anchors: np.ndarray,
        leads: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        context = sliding_window_view(
            np.pad(data, (self.reach, self.length)), self.reach + self.length
        )[anchors]
        masks = np.tri(self.length + 1, self.length, -1, np.uint8) * np.uint8(255)
        entries = np.zeros(len(anchors), self.dtype)
        entries["suffix"] = context[:, self.reach :] & masks.take(
            self.length - 1 + counts - leads, axis=0
        )
        entries["before"] = context[:, : self.reach] & (~masks[:, : self.reach]).take(
            self.reach - leads, axis=0
        )
        entries["lead"], entries["count"] = leads, counts
        return entries


class IndexFamily:
    """A log-structured suffix array index whose levels hold 1, 2, 4, ... batches (Bentley and Saxe, 1980).

    Each batch is compared with O(log n) levels, and each entry is merged O(log n) times. Entries that duplicate an
    earlier document are emitted rather than stored, so duplicates use no index memory.
    """

    def __init__(self, windows: Windows):
        self._windows = windows
        self.levels: dict[int, np.ndarray] = {}

    def add(self, array: np.ndarray) -> Iterator[np.ndarray]:
        """Scan a batch's suffix array against every level, yield the duplicates, and index the remaining entries.

        Batches may arrive in any order. If a later batch makes an indexed entry a duplicate, it is detected on merge.
        """
        for level in self.levels.values():
            if len(level):
                # Both are sorted, so this is one pass over the level. An earlier document's match is the predecessor.
                predecessors = take_entries(
                    level,
                    np.maximum(
                        np.searchsorted(_prefixes(level), _prefixes(array)) - 1, 0
                    ),
                )
                is_duplicate = (_contents(predecessors) == _contents(array)) & (
                    predecessors["doc"] < array["doc"]
                )
                yield take_entries(array, is_duplicate)
                array = take_entries(array, ~is_duplicate)
        level_size = 1
        while level_size in self.levels:
            array, duplicates = split_repeats(
                sort_entries([self.levels.pop(level_size), array])
            )
            yield duplicates
            level_size *= 2
        self.levels[level_size] = array

    def finish(self) -> Iterator[np.ndarray]:
        """Merge the remaining levels and yield all duplicates that have not been emitted yet."""
        array, duplicates = split_repeats(
            sort_entries([self.levels.pop(size) for size in list(self.levels)])
        )
        yield duplicates
        yield from self._windows.partial_repeats(array)


def joined(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate the entry arrays in ``parts``. At least one array is required."""
    parts = list(parts)
    return np.concatenate([_prefixes(part) for part in parts]).view(parts[0].dtype)


def sort_entries(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Concatenate and sort ``parts`` into a suffix array. Presorted parts are merged in linear time."""
    array = joined(parts)
    _prefixes(array).sort(kind="stable")
    return array


def split_repeats(array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split a suffix array into entries from the first document with each content and duplicates from later documents.

    If the first document has more than ``MAX_RETAINED_REPEATS`` entries with the same content, the excess is dropped
    and ``recurs`` is set on the last retained entry.
    """
    positions = np.arange(len(array))
    group_starts = np.maximum.accumulate(
        positions * _differs_from_previous(_contents(array))
    )
    doc_ids = array["doc"].astype(np.uint64)
    is_duplicate = doc_ids > doc_ids[group_starts]
    exceeds_limit = ~is_duplicate & (positions - group_starts >= MAX_RETAINED_REPEATS)
    array["recurs"][group_starts[exceeds_limit] + MAX_RETAINED_REPEATS - 1] = True
    return take_entries(array, ~is_duplicate & ~exceeds_limit), take_entries(
        array, is_duplicate
    )


def take_entries(entries: np.ndarray, indexer: np.ndarray) -> np.ndarray:
    """Return ``entries[indexer]``, copying whole records rather than individual fields."""
    return (
        _prefixes(entries)
        .take(np.flatnonzero(indexer) if indexer.dtype == bool else indexer)
        .view(entries.dtype)
    )


def suffix_hashes(entries: np.ndarray, length: int) -> np.ndarray:
    """Hash the first ``length`` bytes of each suffix."""
    padded = np.zeros((len(entries), -(-length // 8) * 8), np.uint8)
    padded[:, :length] = entries["suffix"][:, :length]
    hashes = np.zeros(len(entries), np.uint64)
    for column in padded.view("<u8").T:
        hashes = mix64(hashes ^ column)
    return hashes


def _prefixes(entries: np.ndarray, length: int | None = None) -> np.ndarray:
    """Return a byte string view of the first ``length`` bytes of each entry, or of the whole entry by default."""
    return np.ndarray(
        len(entries), f"S{length or entries.itemsize}", entries, strides=entries.strides
    )


def _contents(entries: np.ndarray) -> np.ndarray:
    return _prefixes(entries, entries.dtype.fields["doc"][1])


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs
