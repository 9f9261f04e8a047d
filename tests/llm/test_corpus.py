from importlib.resources import files
from itertools import accumulate

import duckdb
import pytest
from pyspark.sql.functions import col

from orecart.llm import queries
from orecart.llm.corpus import deduplicate_by_id
from orecart.llm.prefix_sums import add_prefix_sums
from orecart.llm.runtime import SHUFFLE_CLEANUP_CONF, settle
from orecart.session import create_local_df
from tests.llm.support import CONFLICTING_COLUMN_NAMES, documents, with_clashing_columns
from tests.support import assert_tables_equal, collect_sorted_rows


def test_deduplicate_by_id_keeps_one_row_per_id_and_drops_null_ids(spark):
    docs = with_clashing_columns(
        documents(
            spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
        )
    )
    deduplicated = deduplicate_by_id(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(
        deduplicated, "doc_id", "text", CONFLICTING_COLUMN_NAMES[0]
    ) == [(1, "b", "mine"), (2, None, "mine")]


def test_prefix_sums_accumulate_across_partitions_of_a_large_group(strained_spark):
    groups = {
        "large": range(300),
        None: range(7),
        **{f"small{n}": range(2) for n in range(20)},
    }
    df = create_local_df(
        strained_spark,
        [(name, n) for name in groups for n in groups[name]],
        "name string, n long",
    )
    summed = add_prefix_sums(df, ["name"], ["n"], {"so_far": col("n")})
    assert set(collect_sorted_rows(summed)) == {
        (name, *pair)
        for name, values in groups.items()
        for pair in zip(values, accumulate(values))
    }


def test_settle_writes_to_checkpoint_dir_and_preserves_session_config(spark):
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    materialized = settle(
        spark.range(100).groupBy(col("id") % 3).count().toDF("rest", "count")
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )
    assert (
        materialized.count() == 3
        and spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_conf
    )


@pytest.mark.parametrize("query", [queries.exact_dedup, queries.top_k_search])
def test_query_matches_reference_sql(spark, data_dir, query):
    sample_dir = data_dir / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            files("orecart.llm").joinpath(f"sql/{query.__name__}.sql").read_text()
        )
        assert_tables_equal(
            query(spark, str(sample_dir)).toArrow(), expected.to_arrow_table()
        )
