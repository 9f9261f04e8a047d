"""Tests for SCD Type 2 version history, the change feed and erasure of deleted accounts."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from orecart.errors import ConfigError
from orecart.history.changes import build_change_feed
from orecart.history.erasure import erase_deleted_accounts
from orecart.history.recording import (
    changes_table,
    record_changes,
    record_user_versions,
)
from orecart.history.versions import VersionHistory, build_versions
from orecart.models.catalog import DIM_USERS_MODEL, with_inline_staging
from orecart.operators.latest import get_latest_versions_per_date
from orecart.plans.backfill import backfill, rebuild_stale
from orecart.plans.ingest import ingest_history
from orecart.schemas import ORDERS
from orecart.shop import ShopExport
from orecart.sources.lake import DatedTable, run_dates
from orecart.tables import ORDERS_TABLE, USERS_TABLE
from tests.support import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    files_in,
    sort_rows,
    loaded,
    make_order,
    make_orders_df,
    collect_sorted_rows,
    user,
    make_users_df,
)


def test_incremental_merge_is_idempotent_and_matches_full_build(spark, lake):
    days = [MONDAY, TUESDAY, WEDNESDAY, THURSDAY]
    snapshots_df = make_users_df(
        spark,
        loaded(MONDAY, user(1), user(2), user(3, None, None, None))
        + loaded(TUESDAY, user(1, "Anna"), user(3, None, None, None))
        + loaded(WEDNESDAY, user(1), user(3, None, None, None))
        + loaded(THURSDAY, user(1), user(2)),
    )
    history = VersionHistory(lake, USERS_TABLE)
    for day in sorted(days * 2):
        history.merge(snapshots_df, day)
    assert collect_sorted_rows(history.read()) == collect_sorted_rows(
        build_versions(snapshots_df, USERS_TABLE, days)
    )
    assert collect_sorted_rows(
        history.read(), "user_id", "version_no", "valid_from", "valid_to"
    ) == [
        (1, 1, MONDAY, TUESDAY),
        (1, 2, TUESDAY, WEDNESDAY),
        (1, 3, WEDNESDAY, None),
        (2, 1, MONDAY, TUESDAY),
        (2, 2, THURSDAY, None),
        (3, 1, MONDAY, THURSDAY),
    ]


def test_replaying_change_feed_reconstructs_every_snapshot(spark, awkward_export):
    snapshots_df = ShopExport(spark, awkward_export).order_snapshots
    days, state = run_dates(snapshots_df), {}
    feed = build_change_feed(snapshots_df, ORDERS_TABLE, days).collect()
    latest_rows = get_latest_versions_per_date(snapshots_df, ORDERS_TABLE).collect()
    for day in days:
        for change in (row for row in feed if row.snapshot_date == day):
            assert (change.change_type == "insert") == (
                state.pop(change.order_id, None) is None
            )
            if change.change_type != "delete":
                state[change.order_id] = [change[name] for name in ORDERS.names]
        assert sort_rows(state.values()) == sort_rows(
            row[:-1] for row in latest_rows if row.snapshot_date == day
        )


def test_change_feed_writes_only_dates_affected_by_new_snapshots(spark, lake):
    def write_snapshot(day, *rows):
        lake.bronze("orders").write(day, make_orders_df(spark, rows))

    write_snapshot(MONDAY, make_order(1))
    write_snapshot(WEDNESDAY, make_order(1, status="cancelled"))
    write_snapshot(THURSDAY)
    assert record_changes(lake, ORDERS_TABLE) == [MONDAY, WEDNESDAY, THURSDAY]
    assert record_changes(lake, ORDERS_TABLE) == []
    write_snapshot(TUESDAY, make_order(1, status="cancelled"))
    assert record_changes(lake, ORDERS_TABLE) == [TUESDAY, WEDNESDAY]

    feed = changes_table(lake, ORDERS_TABLE)
    changes = collect_sorted_rows(
        feed.read_dates(feed.dates()), "snapshot_date", "change_type"
    )
    assert changes == [(MONDAY, "insert"), (TUESDAY, "update"), (THURSDAY, "delete")]
    with pytest.raises(ConfigError):
        record_changes(lake, replace(ORDERS_TABLE, incremental=True))


def test_version_history_updates_incrementally_from_bronze(spark, lake):
    assert record_user_versions(lake) == []
    users = (
        loaded(MONDAY, user(1))
        + loaded(TUESDAY, user(1, email="ANN@shop.example"))
        + loaded(THURSDAY, user(2))
    )
    ingest_history(lake, {"users": make_users_df(spark, users)})
    assert record_user_versions(lake, end=MONDAY) == [MONDAY]
    assert record_user_versions(lake) == [TUESDAY, THURSDAY]
    assert record_user_versions(lake) == []
    periods = collect_sorted_rows(
        VersionHistory(lake, USERS_TABLE).read(), "user_id", "valid_from", "valid_to"
    )
    assert periods == [(1, MONDAY, THURSDAY), (2, THURSDAY, None)]


def test_version_history_handles_reingested_and_late_arriving_snapshots(spark, lake):
    def ingest_and_record_versions(*rows):
        ingest_history(lake, {"users": make_users_df(spark, rows)})
        days = record_user_versions(lake)
        return days, collect_sorted_rows(
            VersionHistory(lake, USERS_TABLE).read(),
            "version_no",
            "full_name",
            "valid_to",
        )

    ingest_and_record_versions(
        *loaded(MONDAY, user(1)), *loaded(THURSDAY, user(1, "Wrong"), user(2))
    )
    assert ingest_and_record_versions(*loaded(THURSDAY, user(1))) == (
        [THURSDAY],
        [(1, "Ann", None)],
    )
    late_result = ingest_and_record_versions(*loaded(TUESDAY, user(1, "Anna")))
    assert late_result == (
        [TUESDAY, THURSDAY],
        [(1, "Ann", TUESDAY), (2, "Anna", THURSDAY), (3, "Ann", None)],
    )


@pytest.fixture
def lake_with_deleted_user(spark, lake):
    users = (
        loaded(MONDAY, user(1))
        + loaded(TUESDAY, user(1), user(2), user(None))
        + loaded(WEDNESDAY, user(2))
    )
    orders = loaded(MONDAY, make_order(1)) + loaded(
        TUESDAY, make_order(1), make_order(2, 2)
    )
    orders += loaded(WEDNESDAY, make_order(2, 2), make_order(3, 9))
    ingest_history(
        lake,
        {"users": make_users_df(spark, users), "orders": make_orders_df(spark, orders)},
    )
    return lake


def assert_erased(lake):
    days = [MONDAY, TUESDAY, WEDNESDAY]
    users = collect_sorted_rows(
        lake.bronze("users").read_dates(days), "snapshot_date", "user_id"
    )
    orders = collect_sorted_rows(
        lake.bronze("orders").read_dates(days), "snapshot_date", "user_id"
    )
    assert users == [(MONDAY, 1), (TUESDAY, None), (TUESDAY, 1)]
    assert orders == [
        (MONDAY, 1),
        (TUESDAY, None),
        (TUESDAY, 1),
        (WEDNESDAY, None),
        (WEDNESDAY, 9),
    ]


def test_erasure_rewrites_only_affected_partitions_and_backfill_rebuilds_them(
    spark, lake_with_deleted_user
):
    lake = lake_with_deleted_user
    backfill(lake)
    unaffected_files = [
        files_in(lake.bronze(name).path(MONDAY)) for name in ("users", "orders")
    ]
    erase_deleted_accounts(lake, make_users_df(spark, [user(1)]))
    assert_erased(lake)
    assert [
        files_in(lake.bronze(name).path(MONDAY)) for name in ("users", "orders")
    ] == unaffected_files
    assert backfill(lake).built == [TUESDAY, WEDNESDAY]
    assert collect_sorted_rows(
        lake.gold("fct_daily_sales").read(TUESDAY), "total_revenue"
    ) == [(20.0,)]


def test_erasure_preserves_partition_schemas_and_other_values(
    spark, lake_with_deleted_user
):
    lake = lake_with_deleted_user
    amount = "1234567890123456.78"
    table = lake.bronze("orders")
    orders_df = make_orders_df(
        spark, [make_order(1, 1, amount=amount), make_order(2, 2, amount=amount)]
    )
    retyped_columns = {
        "order_amount": col("order_amount").cast("string"),
        "user_id": col("user_id") * -0.5 + 3,
    }
    table.write(TUESDAY, orders_df.withColumns(retyped_columns))
    table.write(WEDNESDAY, orders_df.withColumn("channel", lit("web")))
    before = {
        day: (
            table.file_schema(day),
            collect_sorted_rows(table.read(day).drop("user_id")),
        )
        for day in table.dates()
    }

    erase_deleted_accounts(lake, make_users_df(spark, [user(1)]))
    assert {
        day: (
            table.file_schema(day),
            collect_sorted_rows(table.read(day).drop("user_id")),
        )
        for day in before
    } == before
    assert collect_sorted_rows(table.read(TUESDAY), "user_id") == [(None,), (2.5,)]
    assert not list(Path(lake.control_path("bronze", "erasure")).rglob("*.parquet"))


def test_erasure_dry_run_counts_affected_rows_without_writing(
    spark, lake_with_deleted_user
):
    files_before = files_in(lake_with_deleted_user.root)
    impacts = erase_deleted_accounts(
        lake_with_deleted_user, make_users_df(spark, [user(1)]), dry_run=True
    )
    assert sum(impact.rows_affected for impact in impacts) == 4
    assert files_in(lake_with_deleted_user.root) == files_before


def test_rebuild_after_erasure_does_not_publish_new_partitions(
    spark, lake_with_deleted_user
):
    lake = lake_with_deleted_user
    backfill(lake, TUESDAY, TUESDAY, [with_inline_staging(DIM_USERS_MODEL)])
    erase_deleted_accounts(lake, make_users_df(spark, [user(1)]))
    rebuild_stale(lake)
    assert lake.gold("dim_users").dates() == [TUESDAY]
    assert collect_sorted_rows(lake.gold("dim_users").read(TUESDAY), "user_id") == [
        (None,),
        (1,),
    ]


@pytest.mark.parametrize("stops_in", ["orders", "users"])
def test_erasure_recovers_from_interrupted_overwrite_without_data_loss(
    spark, lake_with_deleted_user, monkeypatch, stops_in
):
    lake = lake_with_deleted_user
    original_write_dates = DatedTable.write_dates

    def fail_mid_write(table, days, df, notes=None):
        if table.name != stops_in:
            return original_write_dates(table, days, df, notes)
        table.write_unmarked(days[0], df.drop("snapshot_date").limit(0))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DatedTable, "write_dates", fail_mid_write)
        erase_deleted_accounts(lake, make_users_df(spark, [user(1)]))
    erase_deleted_accounts(lake, make_users_df(spark, [user(1)]))
    assert_erased(lake)
