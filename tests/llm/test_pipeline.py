from collections import Counter

import corpus_pipeline
from orecart.llm.corpus import read_table
from orecart.llm.runtime import settle
from tests.llm import test_jaccard
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    with_clashing_columns,
)
from tests.llm.test_packing import count_sequences
from tests.support import collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    sample = (
        read_table(spark, str(data_dir / "sf0.001"), "documents")
        .drop("n_chars")
        .collect()
    )
    longest_doc = max(sample, key=lambda row: len(row.text))
    injected_rows = [
        (1000, *longest_doc[1:]),
        (1001, replace_random_words(longest_doc.text, 0, 3)),
        (1002, longest_doc.text[::-1] * 30),
    ]
    rows = [
        *sample,
        *injected_rows,
        *sample[:3],
        (None, "of the and"),
        *enumerate(EDGE_CASE_TEXTS, 2000),
    ]
    docs = input_df = with_clashing_columns(documents(spark, rows))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = settle(stage(spark, docs, ""))
        stage_outputs.append(docs)
    lang_filtered, exact_deduped, near_deduped, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in stage_outputs[:-1]
    )

    assert {
        row[:2] for row in sample if len(row.text) > 200 and row.text[0].isalpha()
    } <= set(lang_filtered)
    assert not {None, "", "1234 5678 !!!"} & {text for _, text in lang_filtered}
    rows_with_id = [row for row in lang_filtered if row[0] is not None]
    assert exact_deduped == sorted(
        (doc_id, text)
        for text, doc_id in {text: doc_id for doc_id, text in rows_with_id}.items()
    )
    groups = test_jaccard.reference_jaccard_clusters(exact_deduped, 5, 0.8)
    assert near_deduped == [
        row for row in exact_deduped if groups[row[0]][1] == row[0]
    ] and 1001 not in dict(near_deduped)
    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    assert collect_sorted_rows(docs.filter("piece = 0"), "doc_id") == [
        row[:1] for row in mixed
    ]
    count_sequences(docs, 4096)


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_training_sequences_contain_tokens_of_mixed_documents(spark, tmp_path):
    rows = [(1, "a b", "xx"), (2, "a b", "xx"), (3, "c d", "xx"), (4, "42", "xx")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    [sequence] = corpus_pipeline.training_sequences(spark, str(tmp_path)).collect()
    assert sequence.offsets == [0, 3, 6] and len(sequence.ids) == 4 * 9
