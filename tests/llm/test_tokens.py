from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from orecart.llm import queries
from orecart.llm.buffers import iter_text_chunks
from orecart.llm.corpus import read_table
from orecart.llm.frequent import frequent_pre_tokens
from orecart.llm.token_counts import count_tokens, build_token_count_table
from orecart.llm.tokenizing import (
    MISSING,
    PLAIN_LETTERS,
    CachingTokenizer,
    KeyTable,
    tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"aZs1.'<|> \n\t\0\x1cé×\u0301\u0338\xa0\x85\u2003\u3000Σİ漢🙂",
    "'ll",
    "  ",
    "<|endoftext|>",
    "w" * 15,
]


@cache
def both(name):
    return CachingTokenizer(
        tokenizer_path(name), cached_pre_tokens=300
    ), Tokenizer.from_file(tokenizer_path(name))


def assert_same_token_ids(caching_tokenizer, ref_tokenizer, texts):
    encoded = [
        caching_tokenizer.encode(chunk)
        for chunk in iter_text_chunks(pa.array(texts, pa.string()), max_bytes=100)
    ]
    actual = [
        ids[start:end].tolist()
        for ids, offsets in encoded
        for start, end in pairwise(offsets)
    ]
    assert actual == [
        ref_tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        max_size=6,
    )
)
def test_caching_tokenizer_matches_reference(name, texts):
    assert_same_token_ids(*both(name), texts)


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_caching_tokenizer_matches_reference_on_letters_and_ascii_pairs(name):
    pairs = [
        "".join(f"a{chr(first)}{chr(second)}s " for second in range(128))
        for first in range(128)
    ]
    assert_same_token_ids(
        *both(name),
        [
            *EDGE_CASE_TEXTS,
            "\n\n",
            *pairs,
            *(f"{letter} a{letter}" for letter in PLAIN_LETTERS),
        ],
    )


def test_unrecognized_tokenizer_config_falls_back_to_full_text_encoding(tmp_path):
    ref_tokenizer = Tokenizer.from_file(tokenizer_path(queries.COUNTING_TOKENIZER))
    ref_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ref_tokenizer.enable_truncation(2)
    ref_tokenizer.save(str(tmp_path / "other.json"))
    ref_tokenizer.no_truncation()
    assert_same_token_ids(
        CachingTokenizer(str(tmp_path / "other.json")),
        ref_tokenizer,
        [*EDGE_CASE_TEXTS, "a.b\nc1"],
    )


def test_key_table_at_capacity_finds_only_inserted_keys():
    keys = np.random.default_rng(0).integers(1, 2**63, (2048, 2), np.uint64)
    table = KeyTable(1024)
    table.put(keys[:1024], np.arange(1024))
    assert table.get(keys).tolist() == [*range(1024), *[MISSING] * 1024]


def test_token_count_table_contains_most_frequent_pre_tokens(spark):
    docs = documents(spark, [(1, "rare" + " the" * 9 + " zqzq" * 8 + " few" * 2)])
    caching_tokenizer, ref_tokenizer = both(queries.COUNTING_TOKENIZER)
    keys = caching_tokenizer.split(*iter_text_chunks(pa.array([" the zqzq few"]))).keys
    path = tokenizer_path(queries.COUNTING_TOKENIZER)
    table = build_token_count_table(
        frequent_pre_tokens(
            docs, spark.sparkContext.broadcast(CachingTokenizer(path)), 2
        ),
        path,
    )
    assert table.get(keys).tolist() == [1, len(ref_tokenizer.encode(" zqzq")), MISSING]


@pytest.mark.parametrize("frequent", [1, 1000])
def test_counts_tokens_in_every_row_for_any_lookup_table_size(spark, frequent):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, "again"),
        (1, "again"),
        (None, generate_text(0, 150_000)),
    ]
    docs, (_, ref_tokenizer) = with_clashing_columns(documents(spark, rows)), both(
        queries.COUNTING_TOKENIZER
    )
    counts_df = count_tokens(docs, tokenizer_path(queries.COUNTING_TOKENIZER), frequent)
    expected = [
        (doc_id, len((text or "").encode()), len(ref_tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]
    assert Counter(collect_sorted_rows(counts_df)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        documents(spark, []), tokenizer_path(queries.COUNTING_TOKENIZER)
    ).isEmpty()


def test_query_counts_sample_corpus_tokens_without_shuffle(spark, data_dir):
    corpus_dir, (_, ref_tokenizer) = str(data_dir / "sf0.01"), both(
        queries.COUNTING_TOKENIZER
    )
    expected = {
        doc_id: len(ref_tokenizer.encode(text))
        for doc_id, text in collect_by_id(
            read_table(spark, corpus_dir, "documents"), "text"
        ).items()
    }
    counts_df = queries.token_counts(spark, corpus_dir)
    assert collect_by_id(counts_df, "n_tokens", "over_limit") == {
        doc_id: (count, count > 1024) for doc_id, count in expected.items()
    }
    assert "Exchange" not in get_executed_plan(counts_df)
