import hashlib
from collections import defaultdict

from pyspark.sql.functions import lit, lower

from orecart.llm import exact_dedup
from orecart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

LONG_TEXT = generate_text(0, 200_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT + ".",
    *["the same everywhere"] * 200,
]
ROWS = [(n * 977 - 5000, text) for n, text in enumerate(TEXTS)]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {
        doc_id: (max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    }


def test_finds_duplicates_across_salt_buckets(strained_spark):
    result_df = find_exact_duplicates(
        with_clashing_columns(documents(strained_spark, ROWS))
    )
    assert collect_by_id(
        result_df, "keep_id", "group_size", "kept"
    ) == reference_exact_dedup(ROWS)
    assert collect_by_id(result_df, "text_sha256") == {
        doc_id: hashlib.sha256((text or "").encode()).hexdigest()
        for doc_id, text in ROWS
    }


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: lit(b"0"))
    assert collect_by_id(
        find_exact_duplicates(documents(spark, ROWS)), "keep_id", "group_size", "kept"
    ) == reference_exact_dedup(ROWS)


def test_plan_scans_input_once_without_python_udfs(spark, data_dir):
    result_df = find_exact_duplicates(
        spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    )
    result_df.collect()
    final_plan = get_executed_plan(result_df).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("FileScan") == 1
        and "ReusedExchange" in final_plan
        and "Python" not in final_plan
    )


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs = with_clashing_columns(
        documents(
            spark, [(1, "a"), (2, "A"), (2, "A"), (3, None), (4, ""), (None, "b")]
        )
    )
    assert drop_exact_duplicates(docs).columns == docs.columns
    assert collect_sorted_rows(drop_exact_duplicates(docs), "doc_id", "text") == [
        (1, "a"),
        (2, "A"),
        (4, ""),
    ]
    assert collect_sorted_rows(
        drop_exact_duplicates(docs, lower("text")), "doc_id"
    ) == [(2,), (4,)]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
