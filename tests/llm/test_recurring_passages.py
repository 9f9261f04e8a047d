"""Tests for finding passages from an earlier document that recur within a single synthetic document."""

import time

from hypothesis import given, settings
from hypothesis import strategies as st

from orecart.llm.suffix_dedup import _find_occurrences
from tests.llm.support import generate_text


def byte_strings(min_size, max_size):
    return st.lists(
        st.sampled_from(b"\x00\xff"), min_size=min_size, max_size=max_size
    ).map(bytes)


@settings(max_examples=300, deadline=None, database=None)
@given(
    byte_strings(0, 60),
    st.integers(1, 12).flatmap(
        lambda n: st.sets(byte_strings(n, n + 3), min_size=1, max_size=6)
    ),
)
def test_finds_all_occurrences(separator, passages):
    text = separator.join(sorted(passages) * 2)
    expected = [
        (n, n + len(passage))
        for n in range(len(text))
        for passage in passages
        if text.startswith(passage, n)
    ]
    assert sorted(_find_occurrences(text, passages)) == sorted(expected)


def test_long_document_is_not_rescanned_per_passage():
    half = generate_text(0, 300_000).encode()
    starts = range(0, len(half) - 66, 17)
    start_time = time.process_time()
    match_starts = [
        start
        for start, _ in _find_occurrences(
            half + half, {half[start : start + 66] for start in starts}
        )
    ]
    assert match_starts == [*starts, *(len(half) + start for start in starts)]
    assert time.process_time() - start_time < 20
