"""Tests for the gold catalog and the analyst SQL session."""

from pathlib import Path
from uuid import uuid4

import pytest

from orecart.errors import QueryRejected
from orecart.plans.backfill import backfill
from orecart.plans.ingest import ingest_tables
from orecart.quality.verdicts import GateResults
from orecart.serving.analyst import AnalystSession, discreet_errors
from orecart.serving.catalog import GoldCatalog
from orecart.serving.dashboards import DASHBOARDS
from orecart.sources.lake import Lake
from tests.support import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    make_order,
    collect_sorted_rows,
    make_shop_source,
    user,
)

LATEST_SALES_QUERY = "SELECT snapshot_date, total_revenue FROM fct_daily_sales"


def build(lake, day, amount):
    ingest_tables(
        lake,
        make_shop_source(lake.spark, [user(1)], [make_order(1, amount=amount)]),
        day,
    )
    backfill(lake, day, day, test=False)


def published(lake):
    catalog = GoldCatalog(lake, f"gold_{uuid4().hex}")
    catalog.publish()
    return catalog


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("served")))
    build(lake, MONDAY, "1.00")
    return published(lake)


def test_views_expose_complete_partitions_without_copying_data(lake):
    catalog = published(lake)
    analyst = AnalystSession(catalog)
    fact_table = lake.gold("fct_daily_sales")
    assert collect_sorted_rows(analyst.query(LATEST_SALES_QUERY)) == []

    build(lake, MONDAY, "1.00")
    build(lake, WEDNESDAY, "3.00")
    fact_table.write_unmarked(THURSDAY, fact_table.read(MONDAY))
    catalog.publish()
    assert collect_sorted_rows(analyst.query(LATEST_SALES_QUERY)) == [(WEDNESDAY, 3.0)]
    assert collect_sorted_rows(analyst.query(f"{LATEST_SALES_QUERY}_history")) == [
        (MONDAY, 1.0),
        (WEDNESDAY, 3.0),
    ]
    assert (
        catalog.publish_as_of("fct_daily_sales", TUESDAY)
        == "fct_daily_sales_as_of_20260804"
    )
    as_of_df = analyst.query(f"{LATEST_SALES_QUERY}_as_of_20260804")
    assert collect_sorted_rows(as_of_df) == [(MONDAY, 1.0)]
    assert as_of_df.inputFiles() == fact_table.read(MONDAY).inputFiles()

    build(lake, WEDNESDAY, "4.00")
    assert collect_sorted_rows(analyst.query(LATEST_SALES_QUERY)) == [(WEDNESDAY, 4.0)]

    fact_table.write_unmarked(WEDNESDAY, fact_table.read(MONDAY))
    catalog.publish()
    assert collect_sorted_rows(analyst.query(LATEST_SALES_QUERY)) == [(MONDAY, 1.0)]
    assert WEDNESDAY in fact_table.folder_dates()


def test_analyst_session_supports_joins_subqueries_and_parameters(catalog):
    sql = """
        WITH spenders AS (SELECT * FROM dim_users WHERE lifetime_spend >= :least)
        SELECT user_id, total_revenue FROM spenders JOIN fct_daily_sales USING (snapshot_date) ORDER BY 1;
    """
    assert collect_sorted_rows(AnalystSession(catalog).query(sql, least=1)) == [
        (1, 1.0)
    ]


@pytest.mark.parametrize("name", DASHBOARDS)
def test_dashboards_run(catalog, name):
    assert AnalystSession(catalog).query(DASHBOARDS[name]).count() == 1


@pytest.mark.parametrize(
    "sql",
    [
        "DROP TABLE dim_users_history",
        "DESCRIBE EXTENDED dim_users_history",
        "SET spark.sql.runSQLOnFiles=true",
        "SET",
        "SELECT 1; SELECT 2",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{root}/copy' USING csv SELECT * FROM one",
        "SELECT * FROM parquet.`{root}`",
        "SELECT input_file_name() FROM dim_users",
        "SELECT user_id FROM dim_users_history WITH ('parquet.read.allocation.size' = 'x')",
        "SELECT 1 WHERE EXISTS (SELECT 1 FROM IDENTIFIER('dim_users_history') WITH ('mergeSchema' = 'true'))",
        "SELECT _metadata.file_path FROM dim_users_history",
        "SELECT (SELECT max(_METADATA.file_path) FROM dim_users_history)",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')",
        "SELECT IDENTIFIER('java_' || 'method')('java.lang.System', 'getProperty', 'user.dir')",
        "SELECT "
        + "1, " * 200
        + "TRY_REFLECT('java.lang.System', 'getProperty', 'user.dir') AS hidden",
        "SELECT TRANSFORM(user_id) USING 'cat' AS line FROM dim_users",
    ],
)
def test_rejects_sql_other_than_table_reads(catalog, sql):
    with pytest.raises(QueryRejected):
        AnalystSession(catalog).query(
            sql.format(root=catalog.lake.gold("dim_users").root)
        )


def test_tables_outside_gold_cannot_be_read(spark, catalog):
    table_name = f"default.raw_{uuid4().hex}"
    bronze_path = catalog.lake.bronze("users").path(MONDAY)
    spark.sql(f"CREATE TABLE {table_name} USING parquet LOCATION '{bronze_path}'")
    for sql in (
        f"SELECT * FROM {table_name}",
        f"SELECT * FROM dim_users WHERE email IN (SELECT email FROM {table_name})",
    ):
        with pytest.raises(QueryRejected, match="only the gold tables"):
            AnalystSession(catalog).query(sql)


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT user_id FROM dim_users WHERE full_name <> 'reflect('",
        "SELECT DISTINCT rank() OVER (ORDER BY user_id) FROM dim_users UNION VALUES (1) LIMIT 5",
        "SELECT sum(n) FROM dim_users LATERAL VIEW explode(array(1)) AS n GROUP BY ROLLUP (email) HAVING email IS NULL",
        "SELECT Active FROM dim_users PIVOT (count(*) FOR customer_segment IN ('Active'))",
    ],
)
def test_safe_queries_are_not_rejected(catalog, sql):
    assert collect_sorted_rows(AnalystSession(catalog).query(sql)) == [(1,)]


def test_unreadable_file_error_redacts_path(lake):
    build(lake, MONDAY, "1.00")
    # Write an intentionally corrupt Parquet file.
    Path(lake.gold("dim_users").path(MONDAY), "torn.parquet").write_text("no Parquet")
    with pytest.raises(QueryRejected) as exc_info, discreet_errors():
        AnalystSession(published(lake)).query("SELECT * FROM dim_users").collect()
    assert "withheld" in str(exc_info.value) and lake.root not in str(exc_info.value)


def test_both_views_serve_latest_complete_date_not_rejected_by_gate(lake):
    build(lake, MONDAY, "1.00")
    build(lake, TUESDAY, "2.00")
    GateResults(lake).record(TUESDAY, ["order_id_unique"])
    lake.gold("dim_users").write(WEDNESDAY, lake.gold("dim_users").read(MONDAY))
    sql = "SELECT snapshot_date FROM dim_users UNION ALL SELECT snapshot_date FROM fct_daily_sales"
    assert collect_sorted_rows(AnalystSession(published(lake)).query(sql)) == [
        (MONDAY,),
        (MONDAY,),
    ]


def test_unresolved_column_error_includes_column_name(catalog):
    with pytest.raises(QueryRejected, match="`segment` cannot be resolved"):
        AnalystSession(catalog).query("SELECT segment FROM dim_users")


def test_config_and_environment_variables_are_not_substituted(catalog):
    text = "${env:PATH} ${spark.checkpoint.dir}"
    assert collect_sorted_rows(AnalystSession(catalog).query(f"SELECT '{text}'")) == [
        (text,)
    ]
