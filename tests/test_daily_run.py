"""Tests for ingestion, layer runs, daily runs and backfills: outputs, idempotency and failure handling."""

from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from orecart.errors import (
    BuildFailed,
    ChecksFailed,
    ConfigError,
    IngestFailed,
    MissingColumn,
    MissingSnapshot,
)
from orecart.models.catalog import DAILY_TABLES, STG_USERS_MODEL
from orecart.models.silver import stage_orders
from orecart.plans.adoption import adopt_and_backfill
from orecart.plans.backfill import backfill, summarize_checks, get_build_failures
from orecart.plans.daily import run_day
from orecart.plans.ingest import adopt_folders, ingest_tables
from orecart.plans.layers import build_models, is_ready, run_layer, run_model
from orecart.plans.status import lake_status
from orecart.plans.totals import day_totals, sales_totals, quarantine_totals
from orecart.sources.lake import Lake
from orecart.tables import ORDERS_TABLE, SHOP_TABLES, USERS_TABLE, TableSpec
from tests.support import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    at,
    files_in,
    make_order,
    make_orders_df,
    recorded_scans,
    collect_sorted_rows,
    make_shop_source,
    user,
)


@pytest.fixture
def sound(spark):
    return make_shop_source(
        spark, [user(1), user(2)], [make_order(1), make_order(2, 2, amount="5.00")]
    )


@pytest.fixture
def doubled(spark):
    return make_shop_source(spark, [user(1)], [make_order(1), make_order(1)])


def test_ingesting_additional_table_requires_only_a_name(spark, lake, sound):
    sound.tables["coupons"] = spark.range(3)
    report = ingest_tables(lake, sound, MONDAY, [*SHOP_TABLES, TableSpec("coupons")])
    assert report.rows == {"users": 2, "orders": 2, "coupons": 3}
    assert lake.bronze("coupons").read(MONDAY).count() == 3


def test_ingest_failure_aborts_run_after_loading_other_tables(lake, sound):
    del sound.tables["users"]
    with pytest.raises(IngestFailed, match="users"):
        run_day(lake, sound, MONDAY)
    assert lake.bronze("orders").dates() == [MONDAY]
    assert not Path(lake.layer_root("silver")).exists()


def test_layer_requires_all_upstream_tables(lake, sound):
    ingest_tables(lake, sound, MONDAY)
    ingest_tables(lake, sound, TUESDAY, [USERS_TABLE])
    for layer, day in (("silver", TUESDAY), ("gold", MONDAY)):
        with pytest.raises(MissingSnapshot):
            run_layer(lake, layer, day)
        assert not Path(lake.layer_root(layer)).exists()


@pytest.mark.parametrize(
    ("layer", "commands"),
    [("bronze", ["run"]), ("tin", ["run"]), ("silver", ["run", "deploy"])],
)
def test_rejects_unknown_layers_and_commands(lake, layer, commands):
    with pytest.raises(ConfigError):
        run_layer(lake, layer, MONDAY, commands)


def test_model_failure_leaves_layer_not_ready_and_blocks_downstream(lake, sound):
    sound.tables["orders"] = sound.tables["orders"].drop("order_amount")
    with pytest.raises(MissingColumn):
        run_day(lake, sound, MONDAY)
    assert lake.silver("stg_users").dates() == [MONDAY]
    assert not is_ready(lake, "silver", MONDAY)
    assert not Path(lake.layer_root("gold")).exists()


def test_failed_checks_are_reported_and_abort_run_only_when_enforced(lake, doubled):
    report = run_day(lake, doubled, MONDAY)
    failures = [
        (row.column_name, row.check_name, row.failures) for row in report.failed_checks
    ]
    assert failures == [("order_id", "unique", 1)]
    assert sorted(report.written) == sorted(DAILY_TABLES)
    with pytest.raises(ChecksFailed, match="order_id unique"):
        run_day(lake, doubled, TUESDAY, enforce_checks=True)
    assert lake.gold("dim_users").dates() == [MONDAY]


def test_deduplicate_option_removes_duplicates_in_silver(lake, doubled):
    run_day(
        lake,
        doubled,
        MONDAY,
        [USERS_TABLE, replace(ORDERS_TABLE, deduplicate=True)],
        enforce_checks=True,
    )
    assert collect_sorted_rows(sales_totals(lake, [MONDAY])) == [
        (MONDAY, 2, 1, 1, 10.0)
    ]


def test_rerun_overwrites_only_target_partition_in_every_layer(spark, lake, sound):
    for day in (MONDAY, TUESDAY):
        run_day(lake, sound, day)
    partition_paths = [
        lake.table(layer, name).path(MONDAY) for name, layer in DAILY_TABLES.items()
    ]
    files_before = list(map(files_in, partition_paths))
    run_day(lake, make_shop_source(spark), TUESDAY)
    assert collect_sorted_rows(sales_totals(lake, [MONDAY, TUESDAY])) == [
        (MONDAY, 2, 2, 1, 15.0),
        (TUESDAY, 0, 0, 0, 0.0),
    ]
    assert list(map(files_in, partition_paths)) == files_before


def test_resume_finishes_interrupted_run_and_skips_complete_tables(spark, lake, sound):
    ingest_tables(lake, sound, MONDAY)
    build_models(lake, [STG_USERS_MODEL], [MONDAY])
    committed_files = files_in(lake.root)
    lake.silver("stg_orders").write_unmarked(
        MONDAY, stage_orders(make_orders_df(spark, [make_order(1)]))
    )

    sound.tables.clear()
    run_day(Lake(spark, lake.root, attempt=2), sound, MONDAY, resume=True)
    assert collect_sorted_rows(
        day_totals(lake, MONDAY), "written_by", "table_name", "revenue"
    ) == [
        (1, "orders", 15.0),
        (1, "stg_users", None),
        (1, "users", None),
        (2, "dim_users", 15.0),
        (2, "fct_daily_sales", 15.0),
        (2, "stg_orders", 15.0),
    ]
    files_after_resume = files_in(lake.root)
    assert committed_files.items() <= files_after_resume.items()
    assert is_ready(lake, "silver", MONDAY) and is_ready(lake, "gold", MONDAY)

    assert (
        run_day(Lake(spark, lake.root, attempt=3), sound, MONDAY, resume=True).written
        == []
    )
    assert files_in(lake.root) == files_after_resume


def test_backfill_skips_incomplete_dates_isolates_failures_and_resumes(
    spark, lake, sound
):
    for day in (MONDAY, TUESDAY, WEDNESDAY):
        ingest_tables(lake, sound, day)
    ingest_tables(lake, sound, THURSDAY, [ORDERS_TABLE])
    # Deliberately corrupt the timestamps so that staging fails for this date.
    lake.bronze("orders").write(
        TUESDAY, sound.tables["orders"].withColumn("created_at", lit("never"))
    )

    first_run = backfill(lake)
    assert (first_run.built, list(first_run.failed), first_run.waiting) == (
        [MONDAY, WEDNESDAY],
        [TUESDAY],
        {THURSDAY: ["users"]},
    )
    assert lake.gold("dim_users").dates() == [MONDAY, WEDNESDAY]
    assert list(get_build_failures(lake).all()) == [TUESDAY]
    with pytest.raises(BuildFailed):
        first_run.raise_on_failure()

    gold_files = files_in(lake.layer_root("gold"))
    ingest_tables(lake, sound, TUESDAY, [ORDERS_TABLE])
    second_run = backfill(lake)
    assert (second_run.built, second_run.up_to_date) == ([TUESDAY], [MONDAY, WEDNESDAY])
    assert get_build_failures(lake).all() == {}
    assert gold_files.items() <= files_in(lake.layer_root("gold")).items()
    assert backfill(lake, TUESDAY, WEDNESDAY, force=True).built == [TUESDAY, WEDNESDAY]


def test_backfill_isolates_date_with_missing_column_and_scans_others_once(
    spark, lake, sound, doubled
):
    all_null_source = make_shop_source(
        spark, [], [make_order(None, None, None, None, None)]
    )
    for day, source in {
        MONDAY: sound,
        TUESDAY: sound,
        WEDNESDAY: doubled,
        THURSDAY: all_null_source,
    }.items():
        ingest_tables(lake, source, day)
    lake.bronze("orders").write(TUESDAY, sound.tables["orders"].drop("user_id"))

    with recorded_scans(spark) as scans:
        report = backfill(lake)
    assert (report.built, list(report.failed)) == (
        [MONDAY, WEDNESDAY, THURSDAY],
        [TUESDAY],
    )
    assert (
        get_build_failures(lake)
        .get(TUESDAY)
        .startswith("MissingColumn: missing column(s) user_id")
    )
    failures = [
        (row.snapshot_date, row.check_name, row.failures)
        for row in report.failed_checks
    ]
    assert sorted(failures) == [(WEDNESDAY, "unique", 1), (THURSDAY, "not_null", 1)]
    assert sum(lake.bronze("orders").root in scan for scan in scans) == 1


def test_backfill_reports_mixed_failures_in_date_order(lake, sound):
    orders_df = sound.tables["orders"]
    # Deliberately corrupt three partitions: one with invalid timestamps, two with a missing column.
    corrupt_dfs = {
        MONDAY: orders_df.withColumn("created_at", lit("never")),
        TUESDAY: orders_df.drop("user_id"),
    }
    for day, df in (corrupt_dfs | {WEDNESDAY: orders_df.drop("order_id")}).items():
        lake.bronze("users").write(day, sound.tables["users"])
        lake.bronze("orders").write(day, df)
    assert list(backfill(lake).failed) == [MONDAY, TUESDAY, WEDNESDAY]
    assert list(backfill(lake, TUESDAY).failed) == [TUESDAY, WEDNESDAY]


def test_backfill_with_float_partition_preserves_precision_of_other_partitions(
    spark, lake
):
    high_precision_orders = [
        make_order(2**53, amount="1234567890123456.78"),
        make_order(2**53 + 1, amount="0.01"),
    ]
    for day in (MONDAY, TUESDAY):
        ingest_tables(
            lake, make_shop_source(spark, [user(1)], high_precision_orders), day
        )
    double_casts = {
        name: col(name).cast("double") for name in ("order_id", "order_amount")
    }
    lake.bronze("orders").write(
        MONDAY, make_orders_df(spark, [make_order(1)]).withColumns(double_casts)
    )
    assert backfill(lake, test=False).built == [MONDAY, TUESDAY]
    assert [
        row[:5] for row in collect_sorted_rows(lake.silver("stg_orders").read(TUESDAY))
    ] == high_precision_orders
    assert collect_sorted_rows(
        lake.gold("fct_daily_sales").read(TUESDAY), "total_orders"
    ) == [(2,)]


def test_backfill_stores_check_results_for_dates_built_without_checks(lake, doubled):
    ingest_tables(lake, doubled, MONDAY)
    backfill(lake, test=False)
    assert set(collect_sorted_rows(summarize_checks(lake), "state")) == {("not_built",)}
    assert [row.check_name for row in backfill(lake).failed_checks] == ["unique"]
    assert collect_sorted_rows(summarize_checks(lake), "state", "failures") == [
        ("failed", 1),
        *[("passed", 0)] * 7,
    ]


def test_run_model_builds_and_tests_only_selected_model(lake, sound, doubled):
    with pytest.raises(MissingSnapshot):
        run_model(lake, "dim_users", MONDAY)
    run_day(lake, sound, MONDAY)
    ingest_tables(lake, doubled, MONDAY)
    files_before = files_in(lake.root)
    assert run_model(lake, "stg_orders", MONDAY, ["test"]).failed_checks == []
    assert files_in(lake.root) == files_before

    report = run_model(lake, "stg_orders", MONDAY)
    assert (report.written, [row.check_name for row in report.failed_checks]) == (
        ["stg_orders"],
        ["unique"],
    )
    changed_paths = [
        path for path, _ in files_in(lake.root).items() ^ files_before.items()
    ]
    assert all(
        "stg_orders" in path.parts or "control" in path.parts for path in changed_paths
    )


def test_adoption_quarantines_uncastable_rows_and_preserves_existing_files(lake, sound):
    orders_df = sound.tables["orders"].withColumn("user_id", col("user_id") / 2)
    orders_df.write.parquet(lake.bronze("orders").path(MONDAY))
    for day in (MONDAY, TUESDAY):
        sound.tables["users"].write.parquet(lake.bronze("users").path(day))
    adopted_files = files_in(lake.root)

    report = adopt_and_backfill(lake)
    assert (report.built, report.waiting) == ([MONDAY], {TUESDAY: ["orders"]})
    assert collect_sorted_rows(quarantine_totals(lake, [MONDAY])) == [
        (MONDAY, 1, 2, 1, 5.0)
    ]
    assert collect_sorted_rows(
        lake.quarantine("stg_orders").read(MONDAY), "user_id", "faults"
    ) == [(0.5, "user_id")]
    files_after_build = files_in(lake.root)
    assert adopted_files.items() <= files_after_build.items()
    assert (
        adopt_and_backfill(lake).up_to_date == [MONDAY]
        and files_in(lake.root) == files_after_build
    )


def test_adopts_and_backfills_bronze_written_by_pandas(lake):
    data_by_table = {
        "users": {
            "user_id": [1],
            "full_name": ["Ann"],
            "email": ["A@shop.example"],
            "signup_date": ["2026-08-01"],
        },
        "orders": {
            "order_id": [1, 2],
            "user_id": [1, None],
            "order_status": ["completed"] * 2,
            "order_amount": [0.1 + 0.2, None],
            "created_at": pd.Series(
                ["2026-08-03 23:59:59.999999999", None], dtype="datetime64[ns]"
            ),
        },
    }
    for name, columns in data_by_table.items():
        partition_path = Path(lake.bronze(name).path(MONDAY))
        partition_path.mkdir(parents=True)
        pd.DataFrame(columns).to_parquet(
            partition_path / f"{name}.parquet", index=False
        )
        adopt_folders(lake.bronze(name))
    backfill(lake).raise_on_failure()
    dim_users_rows = collect_sorted_rows(
        lake.gold("dim_users").read(MONDAY),
        "email",
        "lifetime_spend",
        "first_order_date",
    )
    assert dim_users_rows == [("a@shop.example", 0.3, at("2026-08-03 23:59:59.999999"))]


def test_status_distinguishes_missing_partial_and_stale_tables(lake, sound):
    run_day(lake, sound, MONDAY)
    ingest_tables(lake, sound, MONDAY, [USERS_TABLE])
    lake.bronze("orders").write_unmarked(TUESDAY, sound.tables["orders"])
    assert lake_status(lake) == {
        MONDAY: dict.fromkeys(DAILY_TABLES, "complete")
        | {"stg_users": "stale", "dim_users": "stale"},
        TUESDAY: dict.fromkeys(DAILY_TABLES, "missing") | {"orders": "partial"},
    }
