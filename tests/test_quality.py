"""Tests for data quality checks, the publishing gate, quarantine and column profiling."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from orecart.errors import ChecksFailed
from orecart.models.catalog import get_layer_checks
from orecart.models.legacy import cast_orders
from orecart.models.silver import stage_orders
from orecart.plans.backfill import backfill
from orecart.plans.daily import build_day
from orecart.plans.ingest import ingest_tables, ingest_history
from orecart.plans.layers import CHECK_RESULTS, run_layer
from orecart.plans.screening import stage_legacy_orders, stage_legacy_users
from orecart.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    run_checks,
)
from orecart.quality.gate import gate_report, publish_passing_dates
from orecart.quality.quarantine import split_orders
from orecart.quality.queries import column_profile
from orecart.schemas import ORDERS, STG_ORDERS, STG_USERS
from orecart.shop import ShopExport
from tests.support import (
    EXPORT_KINDS,
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    at,
    files_in,
    sort_rows,
    loaded,
    make_order,
    make_orders_df,
    collect_sorted_rows,
    make_shop_source,
    user,
    make_users_df,
)


def test_nulls_fail_only_not_null_and_checks_run_per_date(spark):
    user_ids = [None, None, 1, 1, 1, 2, 9, 9]
    tables = {
        "orders": make_orders_df(
            spark,
            loaded(MONDAY, *(make_order(0, user_id) for user_id in user_ids))
            + loaded(TUESDAY, make_order(0, 2)),
        ),
        "users": make_users_df(
            spark, loaded(MONDAY, user(1), user(1), user(2), user(None))
        ),
    }
    column_ref = "silver", "orders", "user_id"
    checks = [
        NotNull(*column_ref),
        Unique(*column_ref),
        AcceptedValues(*column_ref, (2, 9)),
        Relationship(*column_ref, "users", "user_id"),
    ]
    results_df = run_checks(checks, tables, [MONDAY, TUESDAY, WEDNESDAY])
    results = collect_sorted_rows(results_df, "snapshot_date", "check_name", "failures")
    assert len(results) == 12
    assert [row for row in results if row[-1]] == [
        (MONDAY, "accepted_values", 3),
        (MONDAY, "not_null", 2),
        (MONDAY, "relationships", 2),
        (MONDAY, "unique", 2),
        (TUESDAY, "relationships", 1),
    ]


def test_checks_sharing_a_scan_count_failures_independently(spark):
    monday_orders = [
        make_order(1, 1, "lost"),
        make_order(1, 1, "lost"),
        make_order(None, None, ""),
        make_order(2, 9, None),
        make_order(3, 9),
    ]
    orders = loaded(MONDAY, *monday_orders) + loaded(
        TUESDAY, make_order(None, None, None), make_order(1, 2)
    )
    users = loaded(MONDAY, *map(user, (1, 2, 2, None, None))) + loaded(
        WEDNESDAY, user(9), user(9)
    )
    tables = {
        "stg_orders": stage_orders(make_orders_df(spark, orders)),
        "stg_users": make_users_df(spark, users),
    }
    results_df = run_checks(
        get_layer_checks("silver"), tables, [MONDAY, TUESDAY, WEDNESDAY]
    )
    results = collect_sorted_rows(
        results_df, "snapshot_date", "table_name", "check_name", "failures"
    )
    assert len(results) == 18
    assert [row for row in results if row[-1] != 0] == [
        (MONDAY, "stg_orders", "accepted_values", 3),
        (MONDAY, "stg_orders", "not_null", 1),
        (MONDAY, "stg_orders", "relationships", 2),
        (MONDAY, "stg_orders", "unique", 1),
        (MONDAY, "stg_users", "not_null", 2),
        (MONDAY, "stg_users", "unique", 1),
        (TUESDAY, "stg_orders", "not_null", 1),
        (TUESDAY, "stg_orders", "relationships", 1),
        (WEDNESDAY, "stg_users", "unique", 1),
    ]


def test_float_foreign_key_does_not_cause_false_duplicates_in_large_ids(spark):
    orders_df = make_orders_df(spark, loaded(MONDAY, make_order(1, 7))).withColumn(
        "user_id", col("user_id").cast("double")
    )
    tables = {
        "orders": orders_df,
        "users": make_users_df(spark, loaded(MONDAY, user(2**53), user(2**53 + 1))),
    }
    checks = [
        Relationship("silver", "orders", "user_id", "users", "user_id"),
        Unique("silver", "users", "user_id"),
    ]
    results = collect_sorted_rows(
        run_checks(checks, tables, [MONDAY]), "check_name", "failures"
    )
    assert results == [("relationships", 1), ("unique", 0)]


def test_last_passing_date_is_served_when_checks_fail(spark, lake):
    def ingest(day, *orders):
        users_df = make_users_df(spark, loaded(day, user(1)))
        ingest_history(
            lake,
            {"users": users_df, "orders": make_orders_df(spark, loaded(day, *orders))},
        )

    ingest(MONDAY, make_order(None, status="lost"))
    ingest(TUESDAY, make_order(1))
    assert publish_passing_dates(lake) == [TUESDAY]
    gold_files = files_in(lake.layer_root("gold"))

    ingest(WEDNESDAY, make_order(1, 2))
    assert publish_passing_dates(lake) == [TUESDAY]
    assert files_in(lake.layer_root("gold")) == gold_files
    assert lake.silver(CHECK_RESULTS).dates() == [MONDAY, TUESDAY, WEDNESDAY]
    assert collect_sorted_rows(gate_report(lake)) == [
        (MONDAY, "order_id_not_null,status_accepted", False, None),
        (TUESDAY, "", True, TUESDAY),
        (WEDNESDAY, "user_exists", False, TUESDAY),
    ]


def test_reingested_invalid_date_is_rejected_by_all_jobs_until_fixed(spark, lake):
    def ingest(*orders):
        ingest_tables(lake, make_shop_source(spark, [user(1)], orders), MONDAY)

    ingest(make_order(1))
    publish_passing_dates(lake)
    gold_files = files_in(lake.layer_root("gold"))
    ingest(make_order(1), make_order(1))
    assert backfill(lake).refused == [MONDAY]
    assert collect_sorted_rows(gate_report(lake)) == [
        (MONDAY, "order_id_unique", False, None)
    ]
    with pytest.raises(ChecksFailed, match="gate"):
        run_layer(lake, "gold", MONDAY)
    with pytest.raises(ChecksFailed, match="gate"):
        build_day(lake, MONDAY, resume=True)
    assert files_in(lake.layer_root("gold")) == gold_files

    ingest(make_order(2))
    assert backfill(lake).built == [MONDAY]
    assert collect_sorted_rows(gate_report(lake)) == [(MONDAY, "", True, MONDAY)]


def test_silver_and_quarantine_preserve_all_rows_and_rerun_overwrites_both(
    spark, lake, awkward_export
):
    shop = ShopExport(spark, awkward_export)
    for orders_df in (
        shop.orders,
        make_orders_df(spark, [make_order(1, None, None, None, None)]),
    ):
        split_orders(lake, orders_df, shop.users, MONDAY)
        valid_df = lake.silver("stg_orders").read(MONDAY)
        quarantined_df = lake.quarantine("stg_orders").read(MONDAY)
        assert valid_df.columns == STG_ORDERS.names and valid_df.count()
        assert sort_rows(
            collect_sorted_rows(valid_df, *ORDERS.names)
            + collect_sorted_rows(quarantined_df, *ORDERS.names)
        ) == collect_sorted_rows(orders_df)


def test_invalid_legacy_orders_are_quarantined_with_raw_values(
    spark, lake, awkward_export
):
    raw_df = ShopExport(spark, awkward_export).legacy("orders")
    stage_legacy_orders(lake, raw_df, MONDAY)
    valid_df = lake.silver("stg_orders").read(MONDAY)
    quarantined_df = lake.quarantine("stg_orders").read(MONDAY)
    assert valid_df.schema == STG_ORDERS
    assert valid_df.count() + quarantined_df.count() == raw_df.count()
    assert collect_sorted_rows(
        quarantined_df.filter("user_id = 7.5 AND order_amount = 1e16"), "faults"
    ) == [("user_id,order_amount",)]


def test_cast_orders_handles_nanosecond_timestamps_and_float_amounts(spark, tmp_path):
    amounts = [
        sign * (n * 7919 % 100_000 + 0.5) / 100 for n in range(500) for sign in (1, -1)
    ]
    columns = {
        "order_id": range(len(amounts)),
        "user_id": [1.0] * len(amounts),
        "order_status": ["completed"] * len(amounts),
        "order_amount": amounts,
        "created_at": pa.array(
            [1725148799999999999] * len(amounts), pa.timestamp("ns")
        ),
    }
    pq.write_table(pa.table(columns), tmp_path / "orders.parquet")
    typed_df = cast_orders(spark.read.parquet(str(tmp_path / "orders.parquet")))
    assert collect_sorted_rows(typed_df, "order_id", "order_amount", "created_at") == [
        (
            n,
            Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP),
            at("2024-08-31 23:59:59.999999"),
        )
        for n, amount in enumerate(amounts)
    ]


def test_malformed_signups_are_quarantined_or_fail_a_strict_run(
    spark, lake, awkward_export
):
    raw_df = ShopExport(spark, awkward_export).legacy("users")
    with pytest.raises(ChecksFailed, match="malformed"):
        stage_legacy_users(lake, raw_df, MONDAY, strict=True)
    assert not Path(lake.root).exists()

    stage_legacy_users(lake, raw_df, MONDAY)
    valid_df = lake.silver("stg_users").read(MONDAY)
    quarantined_df = lake.quarantine("stg_users").read(MONDAY)
    assert valid_df.schema == STG_USERS
    assert (valid_df.count(), quarantined_df.count()) == (10, 14)
    assert ("01/03/2025",) in collect_sorted_rows(quarantined_df, "signup_date")


@pytest.mark.parametrize("kind", EXPORT_KINDS)
def test_column_profile_matches_python_reference(exports, kind):
    spark, export_dir = exports[kind]
    expected = []
    for table_name, file_stem in (
        ("users", "user_snapshots"),
        ("orders", "order_snapshots"),
    ):
        table = pq.read_table(f"{export_dir}/{file_stem}.parquet")
        days = table["snapshot_date"].to_pylist()
        for column in table.drop(["snapshot_date"]).schema:
            values = table[column.name].to_pylist()
            for day in set(days):
                counts = Counter(
                    value
                    for value, snapshot_date in zip(values, days)
                    if snapshot_date == day
                )
                count_stats = (
                    counts.total(),
                    counts.pop(None, 0),
                    len(counts),
                    max(counts.values(), default=0),
                )
                string_stats = None, None
                if column.type == pa.string():
                    blank_count = sum(
                        n for value, n in counts.items() if not value.strip(" ")
                    )
                    string_stats = blank_count, max(map(len, counts), default=None)
                expected.append(
                    (table_name, day, column.name, *count_stats, *string_stats)
                )
    assert collect_sorted_rows(column_profile(spark, export_dir)) == sort_rows(expected)
