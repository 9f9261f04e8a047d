"""Tests that marts built from the silver layer match the same reports computed on the exports."""

from datetime import date
from pathlib import Path

import pytest

import orecart
from orecart.errors import ConfigError, MissingSnapshot
from orecart.marts import MARTS, build_marts, select_marts
from orecart.models.catalog import get_layer_models
from orecart.plans.backfill import backfill
from orecart.plans.ingest import ingest_tables
from orecart.shop import RUN_DATE, ShopExport
from tests.support import MONDAY, assert_tables_equal, collect_sorted_rows, run_sql

SQL_PATHS_BY_NAME = {
    path.stem: path for path in Path(orecart.__file__).parent.glob("*/sql/*.sql")
}
CURRENT_STATE_MARTS = [
    name
    for name in MARTS
    if name in SQL_PATHS_BY_NAME
    and "snapshots" not in SQL_PATHS_BY_NAME[name].read_text()
]
RECENT_SNAPSHOT_MARTS = [
    "status_transitions",
    "sales_restatements",
    "segment_migration",
    "pending_order_aging",
]


@pytest.fixture(scope="module")
def staged(spark, awkward_export):
    """Build a lake with silver tables for earlier snapshots and the run date, plus all marts for the run date."""
    shop = ShopExport(spark, awkward_export)
    lake = shop.snapshot_lake()
    ingest_tables(lake, shop.source, RUN_DATE)
    backfill(lake, models=get_layer_models("silver")).raise_on_failure()
    build_marts(lake, RUN_DATE, MARTS)
    build_marts(lake, MONDAY, select_marts(RECENT_SNAPSHOT_MARTS))
    return lake


@pytest.mark.parametrize("name", MARTS)
def test_every_mart_has_rows(staged, name):
    assert not staged.gold(name).read(RUN_DATE).isEmpty()


@pytest.mark.parametrize("name", CURRENT_STATE_MARTS)
def test_current_state_mart_matches_reference_sql(staged, awkward_export, name):
    expected = run_sql(awkward_export, SQL_PATHS_BY_NAME[name].read_text())
    assert_tables_equal(staged.gold(name).read(RUN_DATE).toArrow(), expected)


@pytest.mark.parametrize("name", RECENT_SNAPSHOT_MARTS)
def test_snapshot_comparison_mart_matches_full_history_sql_for_its_date(
    staged, awkward_export, name
):
    statement = f"SELECT * EXCLUDE snapshot_date FROM ({SQL_PATHS_BY_NAME[name].read_text()}) WHERE snapshot_date = '{MONDAY}'"
    assert_tables_equal(
        staged.gold(name).read(MONDAY).toArrow(), run_sql(awkward_export, statement)
    )


def test_failing_sql_mart_does_not_block_valid_mart(staged):
    statements = {
        "broken": "SELECT colour FROM {stg_users}",
        "sound": "SELECT count(*) AS n FROM {stg_users}",
    }
    with pytest.raises(Exception, match="colour"):
        build_marts(staged, RUN_DATE, select_marts(list(statements), statements))
    assert collect_sorted_rows(staged.gold("sound").read(RUN_DATE)) == [(95,)]
    assert staged.gold("broken").dates() == []


def test_mart_requires_silver_partition_for_its_date(staged):
    with pytest.raises(MissingSnapshot):
        build_marts(staged, date(2026, 8, 1), select_marts(["segment_migration"]))


@pytest.mark.parametrize(
    ("names", "statements"), [(["nonsense"], {}), ([], {"dim_users": "SELECT 1"})]
)
def test_unknown_and_reserved_names_are_rejected(names, statements):
    with pytest.raises(ConfigError):
        select_marts(names, statements)
