import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orecart.llm import queries
from orecart.llm.buffers import iter_text_chunks
from orecart.llm.corpus import read_table
from orecart.llm.suffix_arrays import IndexFamily, Windows, sort_entries
from orecart.llm.suffix_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)

PASSAGE = generate_text("passage", 40)
LONG = generate_text("long", 30_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *(
        f"{generate_text(n, n % 9)} {PASSAGE[n % 20 :]} {generate_text(-n, n % 7)}"
        for n in range(60)
    ),
    *(replace_random_words(PASSAGE, n, 2) for n in range(20)),
    *(PASSAGE[:length] for length in (49, 50, 51)),
    *(LONG, replace_random_words(LONG, 1, 50), LONG[70_000:140_000]),
    *(
        "a" * 70_000,
        "a" * 60,
        "ab" * 3000,
        "b" + "ab" * 30,
        f"{PASSAGE} " * 100,
        generate_text("own", 30) * 50,
    ),
    *("é" * 30, "ü" + "é" * 25, "\0" * 55, "\0" * 52),
]


def reference_suffix_dedup(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        seen.update(windows)
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            retained_bytes,
        )
    return results


@pytest.mark.parametrize(
    ("seed", "length", "hot_keys"),
    [(0, 50, False), (1, 50, True), (2, 7, True), (3, 120, False)],
)
def test_removes_only_bytes_duplicated_from_earlier_documents(
    spark, strained_spark, seed, length, hot_keys
):
    rows = list(zip(random.Random(seed).sample(range(-500, 500), len(TEXTS)), TEXTS))
    docs = with_clashing_columns(
        documents(
            strained_spark if hot_keys else spark, [*rows, rows[-1], (None, LONG)]
        )
    )
    deduped_df = remove_repeated_passages(
        docs, length, shard_bytes=100_000, batch_entries=2000
    )
    assert collect_by_id(
        deduped_df, "n_bytes", "removed", "kept"
    ) == reference_suffix_dedup(rows, length)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", max_size=30), min_size=1, max_size=12),
    st.integers(1, 9),
    st.randoms(),
)
def test_index_family_finds_all_duplicates_in_any_batch_order(texts, window_size, rng):
    windows = Windows(window_size)
    rows = list(enumerate(texts))
    index_family, duplicates, n_batches = IndexFamily(windows), [], 0
    for doc_id, text in rng.sample(rows, len(rows)):
        [chunk] = iter_text_chunks(pa.array([text]))
        for entries in windows.anchored(chunk, np.array([doc_id])):
            duplicates += index_family.add(sort_entries([entries]))
            n_batches += 1
            assert (
                sum(index_family.levels) == n_batches
                and len(index_family.levels) == n_batches.bit_count()
            )
    duplicates += index_family.finish() if n_batches else []

    duplicate_positions = {
        (entry["doc"], position)
        for batch in duplicates
        for entry in batch
        for position in range(
            entry["start"], entry["start"] + entry["count"] + window_size - 1
        )
    }
    expected = reference_suffix_dedup(rows, window_size)
    assert duplicate_positions == {
        (n, position)
        for n in expected
        for span in expected[n][1]
        for position in range(*span)
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    expected = reference_suffix_dedup(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect(),
        50,
    )
    assert collect_by_id(
        queries.suffix_dedup(spark, corpus_dir),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ) == {
        doc_id: (
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in expected.items()
    }
