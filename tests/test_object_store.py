"""Tests for overwriting date partitions on storage without directory renames."""

import shutil
from pathlib import Path
from uuid import uuid4

import pytest

from orecart.plans.daily import run_day
from orecart.plans.ingest import adopt_folders, ingest_tables
from orecart.plans.retention import leftovers
from orecart.serving.analyst import AnalystSession
from orecart.serving.catalog import GoldCatalog
from orecart.sources.archive import with_earlier_loads
from orecart.sources.lake import MANIFEST_FILE
from orecart.sources.object_store import ObjectStoreLake
from tests.support import (
    MONDAY,
    TUESDAY,
    files_in,
    loaded,
    make_order,
    make_orders_df,
    collect_sorted_rows,
    make_shop_source,
    user,
)


@pytest.fixture
def store(spark, tmp_path):
    return ObjectStoreLake(spark, str(tmp_path / "store"))


def list_partition_writes(table, day):
    return sorted(Path(table.path(day), "_writes").iterdir())


def test_readers_see_old_data_until_new_manifest_is_complete(spark, store):
    table = store.bronze("orders")
    table.write_dates(
        [MONDAY, TUESDAY],
        make_orders_df(
            spark, loaded(MONDAY, make_order(1)) + loaded(TUESDAY, make_order(2))
        ),
    )
    monday_files = files_in(table.path(MONDAY))
    table.write_unmarked(TUESDAY, make_orders_df(spark, [make_order(3)]))
    # Write a truncated manifest to simulate a writer killed mid-commit.
    (list_partition_writes(table, TUESDAY)[-1] / MANIFEST_FILE).write_text(
        '{"write_id": '
    )
    assert collect_sorted_rows(
        table.read_dates(table.dates()), "order_id", "snapshot_date"
    ) == [(1, MONDAY), (2, TUESDAY)]

    table.write(TUESDAY, make_orders_df(spark, [make_order(4), make_order(5)]))
    assert (
        collect_sorted_rows(table.read(TUESDAY), "order_id") == [(4,), (5,)]
        and table.require(TUESDAY).rows == 2
    )
    assert (
        len(list_partition_writes(table, TUESDAY)) == 1
        and files_in(table.path(MONDAY)) == monday_files
    )


def test_superseded_files_from_other_runs_are_listed_but_not_deleted(
    spark, store, tmp_path
):
    make_orders_df(spark, [make_order(1)]).coalesce(1).write.parquet(
        store.bronze("orders").path(MONDAY)
    )
    adopt_folders(store.bronze("orders"))
    store.bronze("orders").write_unmarked(
        MONDAY, make_orders_df(spark, [make_order(2)])
    )
    copied_lake = ObjectStoreLake(
        spark, shutil.copytree(store.root, str(tmp_path / "inherited"))
    )
    table = copied_lake.bronze("orders")
    files_before = files_in(copied_lake.root)
    assert (
        collect_sorted_rows(table.read(MONDAY)) == [make_order(1)]
        and leftovers(copied_lake) == []
    )

    assert ingest_tables(copied_lake, make_shop_source(spark), MONDAY).rows == {
        "users": 0,
        "orders": 0,
    }
    assert (
        table.read(MONDAY).isEmpty()
        and files_before.items() <= files_in(copied_lake.root).items()
    )
    assert [
        Path(path).suffix or Path(path).name for path in leftovers(copied_lake)
    ] == [".parquet", "00000001"]


def test_catalog_serves_new_data_after_rerun(spark, store):
    catalog = GoldCatalog(store, f"gold_{uuid4().hex}")
    for amount in (1, 2):
        run_day(
            store,
            make_shop_source(spark, [user(1)], [make_order(1, amount=amount)]),
            MONDAY,
        )
        catalog.publish()
        assert collect_sorted_rows(
            AnalystSession(catalog).query("SELECT total_revenue FROM fct_daily_sales")
        ) == [(amount,)]


def test_archived_partition_is_visible_until_replacement_is_complete(spark, store):
    table = with_earlier_loads(
        store, {"orders": make_orders_df(spark, loaded(MONDAY, make_order(1)))}
    ).bronze("orders")
    written = table.write_unmarked(MONDAY, make_orders_df(spark, [make_order(2)]))
    assert collect_sorted_rows(table.read(MONDAY)) == [make_order(1)]
    table.mark_complete(MONDAY, written.schema)
    assert collect_sorted_rows(table.read(MONDAY)) == [make_order(2)]
