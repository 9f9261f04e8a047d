import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from orecart.llm import jaccard, queries
from orecart.llm.corpus import read_table
from orecart.llm.jaccard import (
    choose_size_boundary,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def make_edge_case_texts():
    base = generate_text("base", 150)
    template = generate_text("template", 100)
    long_text = generate_text("long", 40_000)
    chain = [generate_text("chain", 120)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 1))
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *(replace_random_words(base, n, n % 6) for n in range(120)),
        *(f"{template} {generate_text(n, 4 + n % 16)}" for n in range(60)),
        *(" ".join(base.split()[:length]).upper() for length in range(1, 70, 3)),
        *(generate_text(n, 3 + n % 12, vocabulary=2) for n in range(120)),
        *(
            long_text,
            replace_random_words(long_text, 0, 100),
            replace_random_words(long_text, 1, 3000),
        ),
    ]


def reference_jaccard_clusters(rows, shingle_size, threshold):
    def build_shingles(text):
        tokens = split_words(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        return (
            {
                tuple(tokens[n : n + shingle_size])
                for n in range(max(1, len(tokens) - shingle_size + 1))
            }
            if tokens
            else set()
        )

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in rows}
    min_similarity = Fraction(str(threshold))
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        overlap = (
            len(shingle_sets[a] & shingle_sets[b]) if 2 * min_size >= max_size else 0
        )
        if overlap and overlap >= min_similarity * (min_size + max_size - overlap):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    }


def numbered(texts):
    return list(zip(random.Random(0).sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("words", "threshold", "boundary"),
    [(4, 0.85, 0), (4, 0.85, 8), (5, 0.8, 128), (1, 0.6, 2)],
)
def test_groups_match_brute_force_for_any_size_boundary(
    spark, monkeypatch, words, threshold, boundary
):
    monkeypatch.setattr(jaccard, "size_boundary", lambda ordered: boundary)
    rows = numbered(make_edge_case_texts())
    groups_df = find_near_duplicate_groups(documents(spark, rows), words, threshold)
    assert collect_by_id(
        groups_df, "n_shingles", "component_id"
    ) == reference_jaccard_clusters(rows, words, threshold)


def test_groups_spanning_multiple_blocks_match_brute_force(strained_spark):
    rows = numbered(make_edge_case_texts())
    groups_df = find_near_duplicate_groups(
        with_clashing_columns(documents(strained_spark, rows)),
        4,
        0.85,
        block_shingles=1500,
    )
    assert collect_by_id(
        groups_df, "n_shingles", "component_id"
    ) == reference_jaccard_clusters(rows, 4, 0.85)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:85])), (3, " ".join(words[16:]))]
    assert collect_by_id(
        find_near_duplicate_groups(documents(spark, rows), 1, 0.85), "component_id"
    ) == {1: 1, 2: 1, 3: 3}


def test_chooses_size_boundary_by_cost():
    assert choose_size_boundary({}) == 0
    assert choose_size_boundary({4: (5, 1), 16: (50, 10)}) == 0
    assert (
        choose_size_boundary(
            {4: (5, 900), 16: (50, 800), 64: (60, 70), 256: (5000, 90)}
        )
        == 64
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(0, 200)
    rows = [
        (5, text),
        (3, replace_random_words(text, 0, 1)),
        (3, replace_random_words(text, 0, 1)),
        (4, None),
        (6, ""),
        (None, text),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_sorted_rows(
        deduped_df, "doc_id"
    ) == [(3,), (4,), (6,)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    expected = reference_jaccard_clusters(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect(),
        4,
        0.85,
    )
    assert (
        collect_by_id(
            queries.jaccard_join(spark, corpus_dir), "n_shingles", "component_id"
        )
        == expected
    )
