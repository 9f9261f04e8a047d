"""Data quality checks and diagnostics for a folder of shop exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orecart.plans.daily import build_day
from orecart.plans.layers import CHECK_RESULTS
from orecart.quality import diagnostics
from orecart.quality.accounts import resolve_identities, find_similar_accounts
from orecart.quality.gate import gate_report, publish_passing_dates
from orecart.quality.quarantine import split_orders
from orecart.shop import RUN_DATE, ShopExport, scratch_lake


def _union_users_and_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    def with_table_name(name: str, report: DataFrame) -> DataFrame:
        return report.select(lit(name).alias("table_name"), "*")

    return with_table_name("users", users).unionByName(
        with_table_name("orders", orders)
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the run date and report failures for every default silver and gold check."""
    lake = ShopExport(spark, folder).todays_lake()
    build_day(lake, RUN_DATE)
    return (
        lake.silver(CHECK_RESULTS)
        .read(RUN_DATE)
        .unionByName(lake.gold(CHECK_RESULTS).read(RUN_DATE))
    )


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every stored run date, publish gold for those that pass, and report what is served."""
    lake = ShopExport(spark, folder).snapshot_lake()
    publish_passing_dates(lake)
    return gate_report(lake)


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Split orders into silver and quarantine, and return the quarantined rows with their rejection reasons."""
    shop = ShopExport(spark, folder)
    lake = scratch_lake(spark)
    split_orders(lake, shop.orders, shop.users, RUN_DATE)
    return lake.quarantine("stg_orders").read(RUN_DATE)


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate user and order IDs, classified as exact duplicates or conflicting versions."""
    shop = ShopExport(spark, folder)
    return _union_users_and_orders(
        diagnostics.repeated_keys(shop.users, "user_id"),
        diagnostics.repeated_keys(shop.orders, "order_id"),
    )


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return order metrics for buyers missing from the customer dimension, with the reason for each."""
    shop = ShopExport(spark, folder)
    return diagnostics.orphan_orders(
        shop.staged_orders, shop.users, shop.user_snapshots
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of every full snapshot so that loads can be compared."""
    shop = ShopExport(spark, folder)
    return _union_users_and_orders(
        diagnostics.profile_columns(shop.user_snapshots),
        diagnostics.profile_columns(shop.order_snapshots),
    )


def reconcile_gold_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile revenue in the sales fact table with spend in the customer dimension, by month."""
    shop = ShopExport(spark, folder)
    return diagnostics.revenue_bridge(shop.staged_orders, shop.users)


def similar_user_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find account pairs with the same name and an exact or fuzzy email match."""
    return find_similar_accounts(ShopExport(spark, folder).users)


def user_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve accounts to identities using shared current and historical email addresses."""
    shop = ShopExport(spark, folder)
    return resolve_identities(
        shop.users.unionByName(shop.user_snapshots, allowMissingColumns=True)
    )
