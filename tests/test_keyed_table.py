"""Tests for KeyedTable upserts on plain Parquet."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, md5, raise_error

from orecart.errors import MissingSnapshot
from orecart.session import create_local_df
from orecart.sources.keyed import FILE_BYTES, REMOVED, KeyedTable
from orecart.sources.ranged import RangeFilter
from tests.support import files_in, sort_rows, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), ["id"], fold_after=3)


def changes(spark, values_by_key):
    """Build a DataFrame of changes to upsert. A value of None marks the key for deletion."""
    rows = [(key, value, value is None) for key, value in values_by_key.items()]
    return create_local_df(spark, rows, f"id bigint, value string, {REMOVED} boolean")


def test_upserts_match_dict_semantics_across_compactions(spark, table):
    rng, expected = random.Random(1), {}
    for step in range(8):
        batch = {
            key: rng.choice([f"v{step}", f"v{step}", None])
            for key in rng.sample([None, *range(6)], 4)
        }
        expected = {key: value for key, value in {**expected, **batch}.items() if value}
        table.upsert(changes(spark, batch))
        assert collect_sorted_rows(table.read()) == sort_rows(expected.items())
        matched_df = table.rows_for(changes(spark, dict.fromkeys([None, 1, 2, 99])))
        assert collect_sorted_rows(matched_df) == sort_rows(
            item for item in expected.items() if item[0] in (None, 1, 2)
        )
    superseded = table.superseded_folders()
    input_files = table.read().inputFiles()
    assert superseded and not any(
        folder.split(":")[-1] in path for folder in superseded for path in input_files
    )


def test_small_changes_are_compacted_without_rewriting_base_files(spark, table):
    table.upsert(spark.range(5000).withColumn("value", md5(col("id").cast("string"))))
    base_files = set(table.read().inputFiles())
    for batch in ({1: "a", 2: None}, {1: "b", 3: None}, {3: "back"}, {4: None}):
        table.upsert(changes(spark, batch))
    assert len(table.head().changes) == 2
    assert base_files <= set(table.read().inputFiles())
    assert collect_sorted_rows(table.read().filter("id BETWEEN 1 AND 4")) == [
        (1, "b"),
        (3, "back"),
    ]
    assert table.read().count() == 4998


@pytest.fixture
def large_table(spark, tmp_path):
    """Create a 20,000-row table in about 20 files, with IDs increasing by date at 100 per day."""
    session = spark.newSession()
    session.conf.set(FILE_BYTES, "40000")
    table = KeyedTable(
        session, str(tmp_path / "large"), ["id"], ordered_by=["id", "day"]
    )
    columns = (
        "nullif(id, 0) AS id",
        "date_add(DATE '2026-01-01', int(id / 100)) AS day",
        "md5(string(id)) AS value",
    )
    table.upsert(session.range(20_000).repartition(3).selectExpr(*columns))
    assert len(table.read().inputFiles()) >= 15 and table.superseded_folders() == []
    return table


def test_key_lookup_reads_only_files_with_matching_key_ranges(large_table):
    def look_up_keys(*keys):
        matched_df = large_table.rows_for(
            create_local_df(large_table.spark, [(key,) for key in keys], "id bigint")
        )
        return [key for (key,) in collect_sorted_rows(matched_df, "id")], len(
            matched_df.inputFiles()
        )

    assert look_up_keys(7, 19_990, 19_991, 50_000) == ([7, 19_990, 19_991], 2)
    assert look_up_keys(None) == ([None], 1)
    assert look_up_keys(-5, 2**62) == look_up_keys() == ([], 0)
    assert look_up_keys(*range(1, 20_000))[0] == list(range(1, 20_000))


def test_file_pruning_by_date_handles_rows_with_updated_dates(large_table):
    spark, day = large_table.spark, date(2026, 1, 2)
    updated_rows = [(15_000, day, "came"), (100, date(2030, 1, 1), "left")]
    large_table.upsert(
        create_local_df(spark, updated_rows, "id bigint, day date, value string")
    )
    pruned_df = large_table.read(
        near=RangeFilter(create_local_df(spark, [(day,)], "wanted date"), "day")
    )
    assert collect_sorted_rows(pruned_df.filter(col("day") == day), "id") == [
        (n,) for n in [*range(101, 200), 15_000]
    ]
    assert len([path for path in pruned_df.inputFiles() if "-ranged" in path]) == 1


def test_upsert_does_not_affect_existing_files_or_open_readers(spark, table):
    table.upsert(changes(spark, {1: "old", 2: "old"}))
    files_before = files_in(table.path)
    snapshot_df = table.read()
    table.upsert(changes(spark, {2: "new"}))
    assert files_before.items() <= files_in(table.path).items()
    assert collect_sorted_rows(snapshot_df) == [(1, "old"), (2, "old")]


def test_failed_upsert_preserves_previous_version(spark, table):
    table.upsert(changes(spark, {1: "old"}))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(spark.range(3).withColumn("value", raise_error("stopped")))
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.upsert(changes(spark, {1: "new"}))
    assert collect_sorted_rows(table.read()) == [(1, "new")]


def test_replayed_batch_is_skipped(spark, table):
    for batch_id, value in [(0, "first"), (1, "second"), (1, "repeat"), (0, "repeat")]:
        table.upsert(changes(spark, {1: value}), batch_id)
    assert collect_sorted_rows(table.read()) == [(1, "second")]


def test_reading_unwritten_table_requires_schema(table):
    assert table.read("id bigint").count() == 0
    with pytest.raises(MissingSnapshot):
        table.read()
