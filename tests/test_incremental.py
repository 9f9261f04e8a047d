"""Tests for watermarks, compaction, upserts and incremental refresh of the gold layer."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from orecart.errors import ChecksFailed
from orecart.incremental import compaction
from orecart.incremental.compaction import compact_loads, read_loads
from orecart.incremental.extract import catch_up, ingest_increment, get_watermarks
from orecart.incremental.live import IncrementalCustomers, IncrementalDailySales
from orecart.incremental.merge import CurrentTable, Merge
from orecart.incremental.refresh import refresh_from_bronze, sync_from_source
from orecart.models.gold import customer_dimension, daily_sales_fact
from orecart.models.silver import stage_orders, stage_users
from orecart.operators.latest import get_current_rows, fold_loads
from orecart.plans.backfill import backfill
from orecart.plans.daily import run_day
from orecart.plans.ingest import ingest_tables, ingest_history
from orecart.plans.totals import sales_totals
from orecart.tables import ORDERS_TABLE, SHOP_TABLES, USERS_TABLE
from tests.support import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    at,
    files_in,
    sort_rows,
    loaded,
    make_order,
    make_orders_df,
    recorded_scans,
    collect_sorted_rows,
    make_shop_source,
    user,
    make_users_df,
)

LOADS = (
    loaded(MONDAY, make_order(1, status="pending"), make_order(2), make_order(None))
    + loaded(TUESDAY, make_order(1), make_order(None), make_order(3), make_order(3))
    + loaded(WEDNESDAY, make_order(2, amount=None))
    + loaded(THURSDAY, make_order(4))
)


def read_bronze_order_ids(lake, day):
    return [
        order_id
        for (order_id,) in collect_sorted_rows(
            lake.bronze("orders").read(day), "order_id"
        )
    ]


def test_incremental_load_uses_exclusive_lookback_and_end_of_day_bounds(spark, lake):
    timestamps = [
        "2026-08-03 10:00",
        "2026-08-03 10:00:00.000001",
        "2026-08-03 12:00",
        "2026-08-04 23:59:59.999999",
    ]
    rows = [
        make_order(n, created=timestamp)
        for n, timestamp in enumerate([None, *timestamps, "2026-08-05 00:00"])
    ]
    source = make_shop_source(spark, orders=rows)
    table = replace(ORDERS_TABLE, lookback=timedelta(hours=2))
    for day in (MONDAY, TUESDAY, TUESDAY):
        ingest_increment(lake, source, table, day)
    assert (
        read_bronze_order_ids(lake, MONDAY),
        read_bronze_order_ids(lake, TUESDAY),
    ) == ([0, 1, 2, 3], [2, 3, 4])
    assert get_watermarks(lake.bronze("orders"), [MONDAY, TUESDAY]) == {
        MONDAY: None,
        TUESDAY: at("2026-08-03 12:00"),
    }


def test_future_watermark_is_logged(spark, lake, caplog):
    lake.bronze("orders").write(
        MONDAY, make_orders_df(spark, [make_order(1, created="2026-08-30 12:00")])
    )
    ingest_increment(
        lake, make_shop_source(spark, orders=[make_order(2)]), ORDERS_TABLE, TUESDAY
    )
    assert read_bronze_order_ids(lake, TUESDAY) == []
    assert "2026-08-30" in caplog.text


def test_catch_up_skips_weekends_and_resumes_from_first_missing_date(spark, lake):
    source = make_shop_source(spark, orders=[make_order(1, created="2026-08-04 08:00")])
    friday = date(2026, 7, 31)
    assert catch_up(lake, source, ORDERS_TABLE, friday, MONDAY) == [friday, MONDAY]
    lake.bronze("orders").write_unmarked(
        TUESDAY, make_orders_df(spark, [make_order(9, created="2030-01-01")])
    )
    assert catch_up(lake, source, ORDERS_TABLE, friday, WEDNESDAY) == [
        TUESDAY,
        WEDNESDAY,
    ]
    assert [
        read_bronze_order_ids(lake, day) for day in (friday, MONDAY, TUESDAY, WEDNESDAY)
    ] == [[], [], [1], [1]]


def test_incremental_build_uses_all_loads_and_is_stale_when_any_load_changes(
    spark, lake
):
    tables = [replace(table, incremental=True) for table in SHOP_TABLES]
    old_order = make_order(1, created="2026-07-01 09:00")
    ingest_tables(
        lake,
        make_shop_source(
            spark, [user(1)], [old_order, make_order(2, status="pending")]
        ),
        MONDAY,
        tables,
    )
    for _ in range(2):
        run_day(
            lake,
            make_shop_source(spark, [user(1)], [old_order, make_order(2)]),
            TUESDAY,
            tables,
            enforce_checks=True,
        )
        assert collect_sorted_rows(sales_totals(lake, [TUESDAY])) == [
            (TUESDAY, 1, 2, 2, 20.0)
        ]

    assert backfill(lake, TUESDAY, tables=tables).up_to_date == [TUESDAY]
    lake.bronze("orders").write(MONDAY, make_orders_df(spark, []))
    assert backfill(lake, tables=tables).built == [MONDAY, TUESDAY]
    assert collect_sorted_rows(sales_totals(lake, [TUESDAY])) == [
        (TUESDAY, 1, 1, 1, 10.0)
    ]


def read_current_orders(lake, as_of=None):
    return collect_sorted_rows(
        get_current_rows(read_loads(lake, ORDERS_TABLE, as_of), ORDERS_TABLE).drop(
            "first_loaded"
        )
    )


def test_compaction_reduces_input_files_without_changing_bronze_or_results(spark, lake):
    ingest_history(lake, {"orders": make_orders_df(spark, LOADS)})
    days = [MONDAY, TUESDAY, WEDNESDAY, THURSDAY]
    expected = [read_current_orders(lake, day) for day in days]
    bronze_files = files_in(lake.bronze("orders").root)

    assert [
        compact_loads(lake, ORDERS_TABLE, day) for day in (TUESDAY, TUESDAY, WEDNESDAY)
    ] == [True, False, True]
    assert [read_current_orders(lake, day) for day in days] == expected
    assert files_in(lake.bronze("orders").root) == bronze_files
    input_files = map(Path, read_loads(lake, ORDERS_TABLE).inputFiles())
    scanned_partitions = {
        (file.parents[3].name, file.parent.name) for file in input_files
    }
    assert scanned_partitions == {("orders_compacted", "day=05"), ("orders", "day=06")}


def test_compacted_base_is_ignored_after_one_of_its_loads_is_overwritten(spark, lake):
    ingest_history(lake, {"orders": make_orders_df(spark, LOADS)})
    compact_loads(lake, ORDERS_TABLE, TUESDAY)
    lake.bronze("orders").write(MONDAY, make_orders_df(spark, [make_order(7)]))
    assert (*make_order(7), MONDAY) in read_current_orders(lake)


def test_compacted_base_with_missing_order_is_not_published(spark, lake, monkeypatch):
    ingest_history(lake, {"orders": make_orders_df(spark, LOADS)})
    expected = read_current_orders(lake)
    original_fold_loads = compaction.fold_loads
    monkeypatch.setattr(
        compaction,
        "fold_loads",
        lambda *args: original_fold_loads(*args).filter("order_id <> 3"),
    )
    with pytest.raises(ChecksFailed):
        compact_loads(lake, ORDERS_TABLE, TUESDAY)
    assert read_current_orders(lake) == expected


def test_replayed_or_out_of_order_merge_leaves_orders_unchanged(spark, lake):
    current_table = CurrentTable(lake, ORDERS_TABLE)

    def merge_load(day):
        load_df = make_orders_df(spark, [row for row in LOADS if row[-1] == day])
        return collect_sorted_rows(
            current_table.outcome(
                current_table.merge_of_loads(load_df, day).commit(), "untouched"
            )
        )

    merge_load(MONDAY)
    merged_rows = merge_load(TUESDAY)
    assert [row[-1] for row in merged_rows] == ["updated", "untouched", "inserted"]
    assert (
        merge_load(TUESDAY)
        == merge_load(MONDAY)
        == [(*row[:-1], "untouched") for row in merged_rows]
    )
    rejected_df = current_table.rejects.read_dates([MONDAY, TUESDAY])
    assert collect_sorted_rows(rejected_df, "order_id", "loaded_on") == [
        (None, MONDAY),
        (None, TUESDAY),
    ]


def test_full_extract_soft_deletes_users_and_allows_reinsertion(spark, lake):
    current_table = CurrentTable(lake, USERS_TABLE)

    def sync(day, *rows):
        merge_id = current_table.merge_of_extract(
            make_users_df(spark, rows), day
        ).commit()
        return dict(
            collect_sorted_rows(
                current_table.outcome(merge_id, "unchanged"), "user_id", "action"
            )
        )

    sync(MONDAY, user(1), user(2), user(3), user(None))
    latest_users = user(1), user(2, email="Ann@shop.example"), user(4), user(None)
    assert sync(TUESDAY, *latest_users) == {
        1: "unchanged",
        2: "updated",
        3: "deleted",
        4: "inserted",
    }
    assert set(sync(TUESDAY, *latest_users).values()) == {"unchanged"}
    assert collect_sorted_rows(current_table.source_rows()) == collect_sorted_rows(
        make_users_df(spark, latest_users)
    )
    assert sync(WEDNESDAY, *latest_users, user(3))[3] == "inserted"


def read_revenue_by_day(lake):
    return collect_sorted_rows(
        IncrementalDailySales(lake).read(), "order_day", "total_revenue", "refreshed_on"
    )


def read_spend_by_user(lake):
    return collect_sorted_rows(
        IncrementalCustomers(lake).read(), "user_id", "lifetime_spend", "refreshed_on"
    )


@pytest.fixture
def refreshed_lake(spark, lake):
    orders = [
        make_order(n, n, amount=f"{n}.00", created=f"2026-07-0{n} 09:00")
        for n in (1, 2, 3, 4)
    ]
    orders.append(make_order(None, 4, created=None))
    ingest_tables(
        lake, make_shop_source(spark, [user(1), user(2), user(4)], orders), MONDAY
    )
    assert refresh_from_bronze(lake, THURSDAY) == [MONDAY]
    return lake


def test_refresh_handles_moved_orders_and_late_arriving_users_after_failed_commit(
    spark, refreshed_lake, monkeypatch
):
    lake = refreshed_lake
    moved_order = make_order(1, 2, amount="1.00", created="2026-07-02 10:00")
    ingest_tables(lake, make_shop_source(spark, [user(3)], [moved_order]), TUESDAY)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Merge, "commit", lambda merge: 1 / 0)
        refresh_from_bronze(lake, TUESDAY)

    assert refresh_from_bronze(lake, TUESDAY) == [TUESDAY]
    assert refresh_from_bronze(lake, TUESDAY) == []
    for _ in range(2):
        assert read_revenue_by_day(lake) == [
            (None, 10.0, MONDAY),
            (2, 3.0, TUESDAY),
            (3, 3.0, MONDAY),
            (4, 4.0, MONDAY),
        ]
        assert read_spend_by_user(lake) == [
            (1, 0.0, TUESDAY),
            (2, 3.0, TUESDAY),
            (3, 3.0, TUESDAY),
            (4, 14.0, MONDAY),
        ]
        ingest_tables(lake, make_shop_source(spark, [user(3)], [moved_order]), TUESDAY)
        assert refresh_from_bronze(lake, TUESDAY) == [TUESDAY]


def assert_matches_full_rebuild(lake, users_df, orders_df):
    for table, expected_df in zip(SHOP_TABLES, (users_df, orders_df)):
        assert collect_sorted_rows(
            CurrentTable(lake, table).source_rows()
        ) == collect_sorted_rows(expected_df)
    fact_rows, dimension_rows = (
        collect_sorted_rows(model_cls(lake).read().drop("refreshed_on"))
        for model_cls in (IncrementalDailySales, IncrementalCustomers)
    )
    assert fact_rows == collect_sorted_rows(daily_sales_fact(stage_orders(orders_df)))
    assert dimension_rows == collect_sorted_rows(
        customer_dimension(stage_users(users_df), stage_orders(orders_df))
    )


@pytest.mark.parametrize("stops", [False, True])
def test_reingested_load_fully_replaces_its_previous_rows(
    spark, refreshed_lake, monkeypatch, stops
):
    lake = refreshed_lake
    bad_orders = [
        make_order(n, 1, amount="500.00", created="2026-06-01")
        for n in (None, 1, 2, 3, 9)
    ]
    ingest_tables(
        lake, make_shop_source(spark, [user(1, "Wrong"), user(9)], bad_orders), TUESDAY
    )
    ingest_tables(
        lake, make_shop_source(spark, [], [make_order(3, 2, amount="7.00")]), WEDNESDAY
    )
    assert refresh_from_bronze(lake, THURSDAY) == [TUESDAY, WEDNESDAY]

    ingest_tables(
        lake,
        make_shop_source(
            spark,
            [],
            [make_order(2, 1, amount="5.00"), make_order(3, 4), make_order(8, 4)],
        ),
        TUESDAY,
    )
    if stops:
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(IncrementalCustomers, "refresh", lambda *args: 1 / 0)
            refresh_from_bronze(lake, THURSDAY)
    assert refresh_from_bronze(lake, THURSDAY) == [TUESDAY]
    merged_dfs = (
        fold_loads(read_loads(lake, table), table).drop("snapshot_date")
        for table in SHOP_TABLES
    )
    assert_matches_full_rebuild(lake, *merged_dfs)


def test_merge_emits_nonzero_deltas_only_for_changed_orders(spark, lake):
    current_table = CurrentTable(lake, ORDERS_TABLE)
    order_with_nulls = make_order(2, None, None, None, None)
    existing_orders = [make_order(1), order_with_nulls, make_order(3, status="pending")]
    incoming_orders = [
        make_order(1),
        make_order(1),
        order_with_nulls,
        make_order(3),
        make_order(4),
        make_order(None),
        make_order(None),
    ]
    ingest_history(
        lake,
        {
            "orders": make_orders_df(
                spark,
                loaded(MONDAY, *existing_orders) + loaded(TUESDAY, *incoming_orders),
            )
        },
    )
    current_table.merge_of_bronze([MONDAY], []).commit()
    rows_by_delta = {
        -1: [make_order(3, status="pending")],
        0: incoming_orders,
        1: [make_order(3), make_order(4), make_order(None), make_order(None)],
    }
    expected = sort_rows(
        (*row, delta) for delta, rows in rows_by_delta.items() for row in rows
    )
    assert (
        collect_sorted_rows(
            current_table.merge_of_bronze([TUESDAY], [MONDAY]).movements()
        )
        == expected
    )


def test_resent_row_marks_its_date_and_user_as_refreshed(spark, refreshed_lake):
    lake = refreshed_lake
    resent_order = make_order(1, 1, amount="1.00", created="2026-07-01 09:00")
    ingest_tables(lake, make_shop_source(spark, [user(2)], [resent_order]), TUESDAY)
    refresh_from_bronze(lake, TUESDAY)
    assert [row for row in read_revenue_by_day(lake) if TUESDAY in row] == [
        (1, 1.0, TUESDAY)
    ]
    assert read_spend_by_user(lake) == [
        (1, 1.0, TUESDAY),
        (2, 2.0, TUESDAY),
        (4, 14.0, MONDAY),
    ]


def test_reingested_load_is_scanned_once_each_for_non_null_and_null_keys(spark, lake):
    current_table = CurrentTable(lake, ORDERS_TABLE)
    bronze_table = lake.bronze("orders")
    bronze_table.write(
        MONDAY, make_orders_df(spark, [make_order(1), make_order(2), make_order(None)])
    )
    current_table.merge_of_bronze([MONDAY], []).commit()
    corrected_orders = [
        make_order(2, amount="1.00"),
        make_order(3),
        make_order(None, 2),
    ]
    bronze_table.write(MONDAY, make_orders_df(spark, corrected_orders))
    with recorded_scans(spark) as scans:
        merge = current_table.merge_of_bronze([MONDAY], [MONDAY])
        merge.movements()
        merge.commit()
    assert sum(bronze_table.path(MONDAY) in scan for scan in scans) == 2
    assert collect_sorted_rows(current_table.source_rows()) == sort_rows(
        corrected_orders
    )


def test_emptied_load_restores_previous_versions_with_null_or_identical_values(
    spark, lake
):
    users = [user(1), user(2, None, None, None)]
    orders = [
        make_order(1, created="2026-07-01 09:00"),
        make_order(2, None, None, None, None),
    ]
    bad_orders = [
        orders[0],
        make_order(2, 2),
        make_order(2, 2),
        make_order(3, 2),
        make_order(None, 2),
    ]
    ingest_tables(lake, make_shop_source(spark, users, orders), MONDAY)
    ingest_tables(
        lake,
        make_shop_source(spark, [user(2), user(3), user(None)], bad_orders),
        TUESDAY,
    )
    ingest_tables(lake, make_shop_source(spark), WEDNESDAY)
    refresh_from_bronze(lake, THURSDAY)

    ingest_tables(lake, make_shop_source(spark), TUESDAY)
    assert refresh_from_bronze(lake, THURSDAY) == [TUESDAY]
    assert_matches_full_rebuild(
        lake, make_users_df(spark, users), make_orders_df(spark, orders)
    )
    assert read_revenue_by_day(lake) == [(None, 0.0, TUESDAY), (1, 10.0, TUESDAY)]
    assert read_spend_by_user(lake) == [(1, 10.0, TUESDAY), (2, 0.0, TUESDAY)]


def test_sync_corrects_all_columns_and_is_idempotent(spark, refreshed_lake):
    orders = [
        make_order(1, 2, created="2026-07-03 08:00"),
        make_order(4, 4, "cancelled"),
        make_order(5, 1),
        make_order(None, 2),
    ]
    source = make_shop_source(spark, [user(1), user(2), user(3)], orders)
    for expected_corrections in (7, 0):
        changes_df = sync_from_source(refreshed_lake, source, TUESDAY).filter(
            "model = 'fct_daily_sales'"
        )
        assert (
            sum(
                count
                for (count,) in collect_sorted_rows(changes_df, "corrected_orders")
            )
            == expected_corrections
        )
        assert_matches_full_rebuild(refreshed_lake, *source.tables.values())


def test_sync_propagates_deletes_to_gold(spark, refreshed_lake):
    remaining_orders = [
        make_order(n, n, amount=f"{n}.00", created=f"2026-07-0{n} 09:00")
        for n in (1, 2)
    ]
    sync_from_source(
        refreshed_lake,
        make_shop_source(spark, [user(1), user(4)], remaining_orders),
        TUESDAY,
    )
    assert read_revenue_by_day(refreshed_lake) == [(1, 1.0, MONDAY), (2, 2.0, MONDAY)]
    assert read_spend_by_user(refreshed_lake) == [(1, 1.0, MONDAY), (4, 0.0, TUESDAY)]
