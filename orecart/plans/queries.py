"""Run the daily pipeline on a folder of shop exports and read the results back from the lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull, lit

from orecart.functions.sales import zero_if_null
from orecart.models.catalog import MODELS, get_model, with_upstream
from orecart.models.legacy import cast_orders, cast_users
from orecart.plans import daily, totals
from orecart.plans.backfill import backfill, find_buildable_dates
from orecart.plans.ingest import ingest_tables, ingest_history, ingest_table
from orecart.plans.layers import build_models, read_model, run_layer, run_model
from orecart.plans.retention import expire_dates
from orecart.plans.sampling import sample_environment
from orecart.plans.screening import stage_legacy_orders, stage_legacy_users
from orecart.schemas import SNAPSHOT_DATE
from orecart.session import create_local_df
from orecart.shop import RUN_DATE, ShopExport, scratch_lake
from orecart.sources.lake import GOLD, SILVER
from orecart.sources.scratch import materialize
from orecart.tables import ORDERS_TABLE, SHOP_TABLES, USERS_TABLE, TableSpec

EXPIRY_DATE = date(2026, 8, 30)
RETENTION_DAYS = {SILVER: 7, GOLD: 30}


def _ingest_and_read(spark: SparkSession, folder: str, table: TableSpec) -> DataFrame:
    lake = scratch_lake(spark)
    ingest_table(lake, ShopExport(spark, folder).source, table, RUN_DATE)
    bronze = lake.bronze(table.name)
    return bronze.read_dates([RUN_DATE]).withColumn(
        "folder", lit(bronze.folder(RUN_DATE))
    )


def ingest_orders_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all orders as the run date's bronze snapshot and return the rows with their date and folder."""
    return _ingest_and_read(spark, folder, ORDERS_TABLE)


def ingest_users_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all users as the run date's bronze snapshot and return the rows with their date and folder."""
    return _ingest_and_read(spark, folder, USERS_TABLE)


def ingest_configured_tables(
    spark: SparkSession, folder: str, environment: str = " Prod "
) -> DataFrame:
    """Ingest every configured table and return a summary. ``environment`` accepts unnormalized operator input."""
    lake = scratch_lake(spark, environment)
    report = ingest_tables(
        lake, ShopExport(spark, folder).source, RUN_DATE, SHOP_TABLES
    )
    report.raise_on_failure()
    return totals.bronze_summary(lake, report.landed, RUN_DATE)


def _stage_and_read(spark: SparkSession, folder: str, table: TableSpec) -> DataFrame:
    lake = ShopExport(spark, folder).todays_lake()
    model = get_model(f"stg_{table.name}")
    build_models(lake, [model], [RUN_DATE])
    return lake.silver(model.name).read(RUN_DATE)


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return all silver orders for the run date, with an uppercased status and the order date."""
    return _stage_and_read(spark, folder, ORDERS_TABLE)


def stg_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return all silver users for the run date, with a lowercased email and the sign-up date."""
    return _stage_and_read(spark, folder, USERS_TABLE)


def _gold(spark: SparkSession, folder: str, model_name: str) -> DataFrame:
    lake = ShopExport(spark, folder).todays_lake()
    build_models(lake, with_upstream([model_name]), [RUN_DATE])
    return lake.gold(model_name).read(RUN_DATE)


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Build upstream silver, then build and return the gold customer dimension for the run date."""
    return _gold(spark, folder, "dim_users")


def fct_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build upstream silver, then build and return the gold daily sales fact for the run date."""
    return _gold(spark, folder, "fct_daily_sales")


def run_silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test silver for the latest date present in both tables, and summarize each model."""
    lake = ShopExport(spark, folder).snapshot_lake()
    run_date = max(find_buildable_dates(lake), default=None)
    if run_date is None:
        return create_local_df(spark, [], totals.SILVER_SUMMARY)
    run_layer(lake, SILVER, run_date)
    return totals.silver_summary(lake, run_date)


def run_gold_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test gold for the latest date present in both tables, and summarize each model."""
    lake = ShopExport(spark, folder).snapshot_lake()
    run_date = max(find_buildable_dates(lake), default=None)
    if run_date is None:
        return create_local_df(spark, [], totals.GOLD_SUMMARY)
    run_layer(lake, SILVER, run_date, commands=["run"])
    run_layer(lake, GOLD, run_date)
    return totals.gold_summary(lake, run_date)


def run_selected_model(spark: SparkSession, folder: str) -> DataFrame:
    """Re-ingest the latest built date, run and test only stg_orders and dim_users, and summarize all models."""
    shop = ShopExport(spark, folder)
    lake = shop.snapshot_lake()
    run_date = max(find_buildable_dates(lake), default=None)
    if run_date is None:
        return create_local_df(spark, [], totals.MODEL_TOTALS)
    build_models(lake, MODELS, [run_date])
    ingest_tables(lake, shop.source, run_date).raise_on_failure()
    reports = {
        name: run_model(lake, name, run_date) for name in ("stg_orders", "dim_users")
    }
    failures = {
        name: sum(row.failures for row in report.failed_checks)
        for name, report in reports.items()
    }
    return totals.model_totals(lake, run_date, failures)


def run_day(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full daily pipeline and return the row count and revenue of all six tables."""
    lake = scratch_lake(spark)
    daily.run_day(lake, ShopExport(spark, folder).source, RUN_DATE)
    return totals.day_totals(lake, RUN_DATE).drop("written_by")


def _backfill_and_read(spark: SparkSession, folder: str, model_name: str) -> DataFrame:
    lake = ShopExport(spark, folder).snapshot_lake()
    backfill(lake, models=with_upstream([model_name]), test=False).raise_on_failure()
    return read_model(lake, get_model(model_name))


def backfill_dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the customer dimension for every run date with a snapshot of both tables."""
    return _backfill_and_read(spark, folder, "dim_users")


def backfill_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill and return the daily sales fact for every run date with a snapshot of both tables."""
    return _backfill_and_read(spark, folder, "fct_daily_sales")


def expire_run_dates(
    spark: SparkSession, folder: str, as_of: date = EXPIRY_DATE
) -> DataFrame:
    """Ingest and build all run dates, apply silver and gold retention, and count each date's rows before and after."""
    lake = scratch_lake(spark)
    ingest_history(lake, ShopExport(spark, folder).snapshots)
    backfill(lake, test=False).raise_on_failure()
    before_df = materialize(
        totals.stored_sizes(lake).withColumnRenamed("row_count", "rows_before")
    )
    expire_dates(lake, as_of, RETENTION_DAYS)
    join_keys = ["layer", "table_name", SNAPSHOT_DATE]
    return before_df.join(totals.stored_sizes(lake), join_keys, "left").select(
        *join_keys,
        isnull("row_count").alias("expired"),
        "rows_before",
        zero_if_null("row_count").alias("rows_after"),
    )


def type_legacy_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stage a legacy orders load and return the typed silver and quarantined rows with their validation errors."""
    lake = scratch_lake(spark)
    stage_legacy_orders(lake, ShopExport(spark, folder).legacy("orders"), RUN_DATE)
    quarantined_df = cast_orders(lake.quarantine("stg_orders").read(RUN_DATE)).drop(
        "raw"
    )
    return (
        lake.silver("stg_orders")
        .read(RUN_DATE)
        .unionByName(quarantined_df, allowMissingColumns=True)
    )


def type_legacy_users(spark: SparkSession, folder: str) -> DataFrame:
    """Stage a legacy users load and return all rows typed, with the raw sign-up string and its parse state."""
    raw_df = ShopExport(spark, folder).legacy("users")
    stage_legacy_users(scratch_lake(spark), raw_df, RUN_DATE)
    return cast_users(raw_df)


def sample_dev_environment(spark: SparkSession, folder: str) -> DataFrame:
    """Copy a 10% sample of users and their orders to the dev environment and return row counts per user."""
    dev_lake = scratch_lake(spark, "dev")
    sample_environment(dev_lake, ShopExport(spark, folder).source, RUN_DATE)
    user_counts, order_counts = (
        dev_lake.bronze(name)
        .read(RUN_DATE)
        .groupBy("user_id")
        .agg(count("*").alias(count_column))
        for name, count_column in (("users", "user_rows"), ("orders", "order_rows"))
    )
    return user_counts.join(order_counts, "user_id", "left").withColumn(
        "order_rows", zero_if_null("order_rows")
    )
