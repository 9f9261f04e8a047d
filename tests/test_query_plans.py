"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql.functions import col, greatest, lit

from orecart.analytics import queries as analytics
from orecart.history.changes import build_change_feed
from orecart.incremental.audits import load_calendar
from orecart.incremental.queries import current_orders_as_of
from orecart.models.catalog import get_layer_checks
from orecart.models.gold import customer_dimension, customer_spend, daily_sales_fact
from orecart.models.silver import stage_orders, stage_users
from orecart.operators.compare import unmatched_values
from orecart.operators.latest import get_latest_versions
from orecart.operators.skew import salted_join
from orecart.quality.checks import run_checks
from orecart.shop import ShopExport
from orecart.sources.lake import run_dates
from orecart.tables import ORDERS_TABLE
from tests.support import MONDAY


@pytest.fixture(scope="module")
def shop(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return ShopExport(session, str(data_dir / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def get_scanned_columns(plan):
    return sorted(
        re.findall(r"(\w+):", scan)
        for scan in re.findall(r"ReadSchema: struct<(.*)>", plan)
    )


def test_staging_does_not_shuffle(shop, plan_of):
    assert (
        count_shuffles(plan_of(shop.staged_orders))
        == count_shuffles(plan_of(shop.staged_users))
        == 0
    )


def test_customer_dimension_shuffles_each_input_once(shop, plan_of):
    assert (
        count_shuffles(
            plan_of(customer_dimension(shop.staged_users, shop.staged_orders))
        )
        == 2
    )


def test_daily_sales_fact_prunes_columns_in_each_scan(shop, plan_of):
    plan = plan_of(daily_sales_fact(shop.staged_orders))
    assert get_scanned_columns(plan) == [
        ["order_id", "order_status", "order_amount", "created_at"],
        ["user_id", "created_at"],
    ]
    assert "Expand" not in plan


def test_customer_spend_uses_one_shuffle_and_no_join(shop, plan_of):
    plan = plan_of(customer_spend(shop.staged_users, shop.staged_orders))
    assert count_shuffles(plan) == 1 and "Join" not in plan


def test_unmatched_values_uses_one_shuffle_and_no_join(shop, plan_of):
    plan = plan_of(unmatched_values(shop.orders, shop.users, "user_id"))
    assert count_shuffles(plan) == 1 and "Join" not in plan


def test_silver_checks_scan_orders_twice_and_users_once_without_join(shop, plan_of):
    tables = {
        "stg_orders": stage_orders(shop.order_snapshots),
        "stg_users": stage_users(shop.user_snapshots),
    }
    plan = plan_of(
        run_checks(get_layer_checks("silver"), tables, run_dates(shop.order_snapshots))
    )
    columns = [
        [name for name in scan if name != "snapshot_date"]
        for scan in get_scanned_columns(plan)
    ]
    assert columns == [["order_id"], ["user_id", "order_status"], ["user_id"]]
    assert count_shuffles(plan) == 3 and "Join" not in plan


def test_salted_join_still_broadcasts_small_table(spark, plan_of):
    skewed_df = spark.range(3_000_000).select(
        greatest("id", lit(1_000_000)).alias("id")
    )
    plan = plan_of(salted_join(skewed_df, spark.range(200_000), ["id"]))
    assert "_salt" in plan and count_shuffles(plan) == 0


def test_latest_versions_partially_deduplicates_before_shuffle(shop, plan_of):
    pre_shuffle_plan = plan_of(
        get_latest_versions(shop.order_increments, ORDERS_TABLE)
    ).partition("Exchange ")[2]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_change_feed_uses_one_scan_and_one_shuffle(shop, plan_of):
    plan = plan_of(
        build_change_feed(
            shop.order_snapshots, ORDERS_TABLE, run_dates(shop.order_snapshots)
        )
    )
    assert count_shuffles(plan) == len(get_scanned_columns(plan)) == 1


@pytest.mark.parametrize("size", [5_000_000, 20_000_000])
def test_load_audit_partition_count_scales_with_input_size(spark, plan_of, size):
    loads_df = spark.range(size).select(
        col("id").alias("order_id"), lit(MONDAY).alias("snapshot_date")
    )
    plan = plan_of(load_calendar({ORDERS_TABLE: loads_df}))
    order_id_shuffles = re.findall(
        r"Exchange hashpartitioning\(.*order_id.*, (\d+)\), (\w+)", plan
    )
    # Adaptive query execution would coalesce the partitions of any other kind of shuffle.
    assert {origin for _, origin in order_id_shuffles} == {"REPARTITION_BY_NUM"}
    assert all(
        size / int(num_partitions) <= 250_000 for num_partitions, _ in order_id_shuffles
    )


def test_as_of_date_filter_is_pushed_down(shop, plan_of):
    filters = re.findall(
        r"PushedFilters: \[(.*?)\],",
        plan_of(current_orders_as_of(shop.spark, shop.folder)),
    )
    assert filters and all(
        "LessThanOrEqual(snapshot_date,2026-08-02)" in pushed for pushed in filters
    )


def test_top_customers_applies_partial_window_group_limit(shop, plan_of):
    plan = plan_of(analytics.top_customers_by_month(shop.spark, shop.folder))
    assert re.search("WindowGroupLimit .* 10, Partial", plan)
