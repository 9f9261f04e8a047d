"""Cached tokenization that encodes each distinct pre-token once per worker.

A tokenizer splits a text into pre-tokens, roughly words, and encodes each independently. This module splits texts
wherever two adjacent bytes guarantee a pre-token boundary. Where they are ambiguous, as between some non-ASCII
characters, several pre-tokens are looked up as one. In both cases the ids exactly match those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
import string
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orecart.llm.buffers import (
    TextChunk,
    keep_low_bytes,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
)

MISSING = np.iinfo(np.uint32).max
# A key packs a pre-token's bytes into two 64-bit integers, with its length in the last byte.
KEY_BYTES = 15
CACHED_PRE_TOKENS = 2_000_000

# Pre-tokenization pipelines for which the boundaries are known to be correct, as they appear in a tokenizer file.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_LEVEL_STEPS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

CUT_BEFORE, CUT_BETWEEN = 1, 2

# Latin-1 and basic Cyrillic letters. In both pipelines, a run of them with an optional leading space is one pre-token.
PLAIN_LETTERS = "".join(
    filter(
        str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100), *range(0x400, 0x460)])
    )
)
PLAIN_WORD = re.compile(f" ?[{PLAIN_LETTERS}]+")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class PreTokens(NamedTuple):
    """The pre-tokens of a chunk. Those of the n-th text are at indices ``bounds[n]:bounds[n + 1]``."""

    texts: pa.Array
    keys: np.ndarray
    bounds: np.ndarray


class KeyTable:
    """A vectorized open-addressing hash table that maps pre-token keys to integers."""

    def __init__(self, capacity: int, dtype: type = np.uint32):
        self._bits = max(1, (2 * capacity - 1).bit_length())
        self._keys = np.zeros((1 << self._bits, 2), np.uint64)
        self._values = np.zeros(1 << self._bits, dtype)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is absent."""
        values = np.full(len(keys), MISSING, np.uint32)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(pending):
            stored_keys = self._keys.take(slots, axis=0)
            is_occupied = stored_keys[:, 1] != 0
            is_match = (stored_keys[:, 0] == keys[:, 0]) & (
                stored_keys[:, 1] == keys[:, 1]
            )
            hits = np.flatnonzero(is_occupied & is_match)
            collisions = np.flatnonzero(is_occupied & ~is_match)
            values[pending[hits]] = self._values[slots[hits]]
            pending = pending[collisions]
            keys = keys.take(collisions, axis=0)
            slots = self._next(slots[collisions])
        return values

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert keys, which must be distinct, new and within capacity. Zero keys (overlong pre-tokens) are skipped."""
        pending = np.flatnonzero(keys[:, 1])
        slots = self._home(keys[pending])
        while len(pending):
            free = np.flatnonzero(self._keys[slots, 1] == 0)
            placed = free[np.unique(slots[free], return_index=True)[1]]
            self._keys[slots[placed]], self._values[slots[placed]] = (
                keys[pending[placed]],
                values[pending[placed]],
            )
            pending = np.delete(pending, placed)
            slots = self._next(np.delete(slots, placed))

    def _home(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys[:, 0] * np.uint64(0x9E3779B97F4A7C15) + keys[:, 1]
        return (
            ((mixed ^ (mixed >> 32)) * np.uint64(0xBF58476D1CE4E5B9))
            >> (64 - self._bits)
        ).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._values) - 1)


class _Cache:
    """A cache of token ids keyed by pre-token. The ids of entry n are ``ids[offsets[n]:offsets[n + 1]]``."""

    def __init__(self, capacity: int):
        self.capacity, self.size = capacity, 0
        self.entries = KeyTable(capacity)
        self.offsets = np.zeros(capacity + 1, np.int64)
        self.ids = np.empty(capacity, np.uint32)

    def has_room(self, num_pre_tokens: int) -> bool:
        return (
            self.size + num_pre_tokens <= self.capacity
            and self.offsets[self.size] <= 8 * self.capacity
        )

    def add(self, keys: np.ndarray, encoded: pa.ListArray) -> int:
        """Append new entries and return the index of the first one."""
        first_index = self.size
        id_offset = self.offsets[self.size]
        ids = encoded.flatten().to_numpy()
        if id_offset + len(ids) > len(self.ids):
            self.ids = np.concatenate(
                [self.ids[:id_offset], np.empty(id_offset // 2 + len(ids), np.uint32)]
            )
        self.size += len(keys)
        self.ids[id_offset : id_offset + len(ids)] = ids
        self.offsets[first_index : self.size + 1] = (
            id_offset + encoded.offsets.to_numpy()
        )
        self.entries.put(keys, np.arange(first_index, self.size))
        return first_index


class CachingTokenizer:
    """Wraps a ``tokenizers`` tokenizer with a bounded cache that is cleared when full.

    No special tokens are added, and truncation and padding are disabled. When broadcast, the instance and its cache
    live as long as a worker runs tasks of that job. Texts are encoded whole if the pre-tokenization rules are unknown.
    """

    def __init__(self, path: str, cached_pre_tokens: int = CACHED_PRE_TOKENS):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._definition = tokenizer.to_str()
        self._cuts = _build_boundary_table(json.loads(self._definition))
        self._capacity = cached_pre_tokens
        self._cache = _Cache(0)

    def split(self, chunk: TextChunk) -> PreTokens:
        """Split the texts of ``chunk`` into pre-tokens."""
        data = chunk.data
        boundary_types = self._cuts.take((data[:-1].astype(np.uint16) << 8) | data[1:])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(boundary_types)] = boundary_types == CUT_BEFORE
        # A text's last byte is paired with the next text's first byte, so ignore any boundary inferred from that pair.
        is_boundary[chunk.offsets - 1] = False
        is_boundary[1 : len(data)] |= boundary_types == CUT_BETWEEN
        is_boundary[chunk.offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        blocks = sliding_uint64(data)
        keys = np.empty((len(starts), 2), np.uint64)
        keys[:, 0] = keep_low_bytes(blocks[starts], lengths)
        keys[:, 1] = keep_low_bytes(blocks[starts + 8], lengths - 8) | (
            lengths.view(np.uint64) << 56
        )
        keys[lengths > KEY_BYTES] = 0
        texts = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return PreTokens(texts, keys, np.searchsorted(boundaries, chunk.offsets))

    def lengths(self, pre_tokens: PreTokens, indices: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token selected by ``indices``."""
        entries = self._entries(pre_tokens, indices)
        return self._cache.offsets[entries + 1] - self._cache.offsets[entries]

    def encode(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``chunk``, and each text's start offset plus the final end offset."""
        pre_tokens = self.split(chunk)
        entries = self._entries(pre_tokens, np.arange(len(pre_tokens.keys)))
        starts = self._cache.offsets[entries]
        lengths = self._cache.offsets[entries + 1] - starts
        return (
            self._cache.ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[pre_tokens.bounds],
        )

    def _entries(self, pre_tokens: PreTokens, indices: np.ndarray) -> np.ndarray:
        """Return the cache entry index of each selected pre-token, encoding and caching any misses."""
        if not self._cache.has_room(len(indices)):
            self._cache = _Cache(max(self._capacity, len(indices)))
        keys = pre_tokens.keys.take(indices, axis=0)
        entries = self._cache.entries.get(keys).astype(np.int64)
        misses = np.flatnonzero(entries == MISSING)
        uncached = pre_tokens.texts.take(indices[misses]).dictionary_encode()
        dict_indices = uncached.indices.to_numpy()
        new_keys = np.empty((len(uncached.dictionary), 2), np.uint64)
        new_keys[dict_indices] = keys[misses]
        entries[misses] = (
            self._cache.add(
                new_keys, self._encode_each(uncached.dictionary.to_pylist())
            )
            + dict_indices
        )
        return entries

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        """Encode each text. Plain words go directly to the model, which takes a third of the full pipeline's time."""
        tokenizer = self._tokenizer
        char_map = self._spelling
        tokenize = self._tokenizer.model.tokenize
        ids = [
            (
                [token.id for token in tokenize(text.translate(char_map))]
                if char_map and PLAIN_WORD.fullmatch(text)
                else tokenizer.encode(text, add_special_tokens=False).ids
            )
            for text in texts
        ]
        return pa.array(ids, pa.large_list(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table that normalizes and pre-tokenizes plain words; empty if this fast path is unsafe."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not self._cuts.any() or any(
            set(token.content) <= set(" " + PLAIN_LETTERS) for token in added_tokens
        ):
            return {}
        normalize = normalizer.normalize_str if normalizer else str
        return {
            ord(character): "".join(
                part for part, _ in pre_tokenizer.pre_tokenize_str(normalize(character))
            )
            for character in " " + PLAIN_LETTERS
        }


def _build_boundary_table(definition: dict) -> np.ndarray:
    """Build a byte-pair lookup table marking whether a pre-token must start at the first or the second byte."""
    table = np.zeros((256, 256), np.uint8)
    added_tokens = definition["added_tokens"]
    added_tokens_supported = all(
        not (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        for token in added_tokens
    )
    if (
        not added_tokens_supported
        or definition["model"].get("dropout")
        or not _has_known_steps(definition)
    ):
        return table.ravel()

    letters = list(string.ascii_letters.encode())
    digits = list(string.digits.encode())
    punctuation = list(string.punctuation.encode())
    whitespace = list(string.whitespace.encode())
    # No whitespace character starts with any of these bytes.
    non_whitespace = [
        *letters,
        *digits,
        *punctuation,
        *range(0xC3, 0xE1),
        *range(0xE4, 0xF5),
    ]
    table[np.ix_(whitespace, non_whitespace)] = CUT_BEFORE
    for left, right in (
        (letters, digits),
        (letters, punctuation),
        (digits, punctuation),
    ):
        table[np.ix_(left, right)] = table[np.ix_(right, left)] = CUT_BETWEEN
    table[ord("'")] = 0

    for token in added_tokens:
        token_bytes = list(token["content"].encode())
        # Added tokens are extracted first, so they must not be split, and whitespace before one is treated as trailing.
        table[token_bytes[:-1], token_bytes[1:]] = table[whitespace, token_bytes[0]] = 0
        if token_bytes[-1] in whitespace:
            table[token_bytes[-1]] = 0
    return table.ravel()


def _has_known_steps(definition: dict) -> bool:
    def get_steps(component: dict | None, sequence_key: str) -> list[dict]:
        return component.get(sequence_key, [component]) if component else []

    steps = get_steps(definition["normalizer"], "normalizers") + get_steps(
        definition["pre_tokenizer"], "pretokenizers"
    )
    return any(
        len(steps) == len(known_steps)
        and all(step | expected == step for step, expected in zip(steps, known_steps))
        for known_steps in (BYTE_LEVEL_STEPS, WORD_LEVEL_STEPS)
    )
