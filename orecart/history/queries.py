"""Queries over the full snapshots in a shop export folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orecart.history import changes
from orecart.history.erasure import erase_deleted_accounts, erasure_report
from orecart.history.recording import changes_table, record_changes, user_states
from orecart.history.snapshots import pending_aging, snapshot_sizes, with_segment_as_of
from orecart.history.versions import VersionHistory
from orecart.models.gold import customer_spend
from orecart.models.silver import stage_orders
from orecart.plans.ingest import ingest_history
from orecart.schemas import ORDER_LOADS, SNAPSHOT_DATE
from orecart.session import create_local_df
from orecart.shop import ShopExport, scratch_lake
from orecart.sources.lake import run_dates
from orecart.tables import ORDERS_TABLE, USERS_TABLE, TableSpec

HISTORY_START = date(2025, 6, 30)
HISTORY_END = date(2026, 8, 3)


def read_order_history(
    spark: SparkSession,
    folder: str,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
) -> DataFrame:
    """Ingest all order snapshots into date partitions and return statistics for each partition in the range."""
    lake = scratch_lake(spark)
    ingest_history(lake, {"orders": ShopExport(spark, folder).order_snapshots})
    bronze = lake.bronze("orders")
    days = bronze.dates(start, end)
    return snapshot_sizes(
        bronze.read_dates(days) if days else create_local_df(spark, [], ORDER_LOADS)
    )


def _materialize_change_feed(shop: ShopExport, table: TableSpec) -> DataFrame:
    lake = shop.snapshot_lake(table.name)
    days = record_changes(lake, table)
    if not days:
        return changes.build_change_feed(shop.snapshots[table.name], table, days)
    feed = changes_table(lake, table).read_dates(days)
    return feed.select(SNAPSHOT_DATE, *feed.drop(SNAPSHOT_DATE).columns)


def order_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the inserts, updates and deletes between consecutive order snapshots."""
    return _materialize_change_feed(ShopExport(spark, folder), ORDERS_TABLE)


def user_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the inserts, updates and deletes between consecutive user snapshots."""
    return _materialize_change_feed(ShopExport(spark, folder), USERS_TABLE)


def user_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 user history after merging the latest snapshot into the stored versions."""
    snapshots = ShopExport(spark, folder).user_snapshots
    states = user_states(snapshots)
    days = run_dates(snapshots)
    history = VersionHistory(scratch_lake(spark), USERS_TABLE)
    history.extend(states, days[:-1])
    history.extend(states, days[-1:])
    return history.read()


def orders_with_segment_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each order with its buyer's spend and segment from the last dimension snapshot before the order date."""
    shop = ShopExport(spark, folder)
    spend = customer_spend(shop.user_snapshots, stage_orders(shop.order_snapshots))
    return with_segment_as_of(shop.orders, spend, shop.shared_dates())


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return order status transitions between consecutive snapshots."""
    snapshots = ShopExport(spark, folder).order_snapshots
    return changes.status_transitions(snapshots, run_dates(snapshots))


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer segment transitions between consecutive run dates."""
    shop = ShopExport(spark, folder)
    return changes.segment_migration(
        shop.user_snapshots, stage_orders(shop.order_snapshots), shop.shared_dates()
    )


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Return past dates whose reported orders or revenue changed between consecutive runs."""
    snapshots = ShopExport(spark, folder).order_snapshots
    return changes.sales_restatements(stage_orders(snapshots), run_dates(snapshots))


def pending_order_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and value of pending orders by run date and age bucket."""
    return pending_aging(stage_orders(ShopExport(spark, folder).order_snapshots))


def erase_deleted_users(spark: SparkSession, folder: str) -> DataFrame:
    """Erase deleted accounts from a stored copy of all snapshots and return a before/after report per date."""
    shop = ShopExport(spark, folder)
    lake = scratch_lake(spark)
    ingest_history(lake, shop.snapshots)
    return erasure_report(lake, erase_deleted_accounts(lake, shop.users))
