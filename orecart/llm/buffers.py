"""Array helpers for vectorised byte-level processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Sized so that the arrays derived from one chunk roughly fit in a CPU core's cache.
CHUNK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextChunk(NamedTuple):
    """A chunk of consecutive texts, where the n-th text in ``rows`` is ``data[offsets[n]:offsets[n + 1]]``."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[TextChunk]:
    """Yield ``texts`` as UTF-8 byte chunks, treating null as empty. A text over ``max_bytes`` gets its own chunk."""
    if not len(texts):
        return
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    start = 0
    while start < len(binary):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield TextChunk(
            slice(start, end),
            data[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given ``lengths``, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, plus eight offsets past the end, zero-padding ``data``."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))


def keep_low_bytes(values: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    """Mask ``values`` from :func:`sliding_uint64`, zeroing all but their lowest ``byte_counts`` bytes."""
    return values & _LOW_BYTE_MASKS.take(byte_counts, mode="clip")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
