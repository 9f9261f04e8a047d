"""Entry points that run incremental loading on a folder of shop exports."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from orecart.functions.times import timestamp_literal
from orecart.incremental.audits import drift, find_late_arrivals, load_calendar
from orecart.incremental.compaction import LOADED_ON, compact_loads, read_compacted
from orecart.incremental.extract import (
    ONE_DAY,
    catch_up,
    ingest_increment,
    get_watermarks,
)
from orecart.incremental.live import (
    IncrementalCustomers,
    IncrementalDailySales,
    IncrementalModel,
)
from orecart.incremental.merge import UNCHANGED, CurrentTable
from orecart.incremental.refresh import refresh_from_bronze, sync_from_source
from orecart.models.silver import standardise_orders, standardise_users
from orecart.operators.latest import get_current_rows, deduplicate
from orecart.plans.daily import run_day
from orecart.schemas import (
    ORDER_LOADS,
    SNAPSHOT_DATE,
    STG_ORDERS,
    STG_USERS,
    USER_LOADS,
)
from orecart.session import create_local_df
from orecart.shop import RUN_DATE, ShopExport, scratch_lake
from orecart.sources.lake import Lake
from orecart.tables import DEFAULT_LOOKBACK, ORDERS_TABLE, SHOP_TABLES, USERS_TABLE

CATCH_UP_START = date(2026, 7, 30)
AS_OF = date(2026, 8, 2)
COMPACTION_CUTOFF = date(2026, 7, 24)


def _latest_date(loads: DataFrame) -> date:
    return loads.agg(F.max(SNAPSHOT_DATE)).first()[0] or RUN_DATE


def _loads_before(loads: DataFrame, day: date) -> DataFrame:
    return loads.filter(col(SNAPSHOT_DATE) < day)


def _loads_on(loads: DataFrame, day: date) -> DataFrame:
    return loads.filter(col(SNAPSHOT_DATE) == day)


def _loads_through(loads: DataFrame, day: date) -> DataFrame:
    return loads.filter(col(SNAPSHOT_DATE) <= day)


def extract_order_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the run date's order increment on top of the earlier loads and return it with its watermark."""
    shop = ShopExport(spark, folder)
    lake = shop.increment_lake("orders")
    ingest_increment(lake, shop.source, ORDERS_TABLE, RUN_DATE)
    bronze = lake.bronze("orders")
    return bronze.read_dates([RUN_DATE]).withColumn(
        "watermark", timestamp_literal(get_watermarks(bronze, [RUN_DATE])[RUN_DATE])
    )


def catch_up_user_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill five weekdays of user increments into an empty lake and return all loads with their watermarks."""
    lake = scratch_lake(spark)
    load_dates = catch_up(
        lake, ShopExport(spark, folder).source, USERS_TABLE, CATCH_UP_START, RUN_DATE
    )
    bronze = lake.bronze("users")
    # One row per load, so this is small enough to broadcast.
    watermarks = create_local_df(
        spark,
        get_watermarks(bronze, load_dates).items(),
        f"{SNAPSHOT_DATE} date, watermark timestamp_ntz",
    )
    return (
        bronze.read_dates(load_dates)
        .join(broadcast(watermarks), SNAPSHOT_DATE)
        .select(*USER_LOADS.names, "watermark")
    )


def _materialize_silver(name: str, df: DataFrame) -> DataFrame:
    silver = scratch_lake(df.sparkSession).silver(name)
    silver.write(RUN_DATE, df)
    return silver.read(RUN_DATE)


def dedup_stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver orders deduplicated by order id, with the source row count for each."""
    deduped_df = standardise_orders(
        deduplicate(ShopExport(spark, folder).orders, ORDERS_TABLE)
    )
    return _materialize_silver(
        "stg_orders", deduped_df.select(*STG_ORDERS.names, "source_rows")
    )


def dedup_stg_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver users deduplicated by user id, with the source row count for each."""
    deduped_df = standardise_users(
        deduplicate(ShopExport(spark, folder).users, USERS_TABLE)
    )
    return _materialize_silver(
        "stg_users", deduped_df.select(*STG_USERS.names, "source_rows")
    )


def current_orders_as_of(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconstruct the full orders table from its incremental loads through ``as_of``."""
    return get_current_rows(
        _loads_through(ShopExport(spark, folder).order_increments, as_of), ORDERS_TABLE
    )


def merge_order_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest load into the current orders table and return all rows with their merge action."""
    loads = ShopExport(spark, folder).order_increments
    latest_date = _latest_date(loads)
    target = CurrentTable(scratch_lake(spark), ORDERS_TABLE)
    target.merge_of_loads(
        _loads_before(loads, latest_date), latest_date - ONE_DAY
    ).commit()
    merge_no = target.merge_of_loads(
        _loads_on(loads, latest_date), latest_date
    ).commit()
    return target.outcome(merge_no, otherwise="untouched")


def sync_users_from_source(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile incrementally loaded users with a full extract and return all rows with their merge action."""
    shop = ShopExport(spark, folder)
    target = CurrentTable(scratch_lake(spark), USERS_TABLE)
    target.merge_of_loads(shop.user_increments, RUN_DATE - ONE_DAY).commit()
    merge_no = target.merge_of_extract(shop.users, RUN_DATE).commit()
    return target.outcome(merge_no, otherwise=UNCHANGED).drop(SNAPSHOT_DATE)


def run_day_incremental(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Run the daily pipeline with incremental extraction on top of earlier loads and return the daily sales fact."""
    shop = ShopExport(spark, folder)
    lake = shop.increment_lake()
    tables = [
        replace(table, incremental=True, lookback=lookback) for table in SHOP_TABLES
    ]
    run_day(lake, shop.source, run_date, tables)
    return lake.gold("fct_daily_sales").read(run_date)


def _refresh_and_read_model(lake: Lake, model_cls: type[IncrementalModel]) -> DataFrame:
    latest_date = max(
        (day for table in SHOP_TABLES for day in lake.bronze(table.name).dates()),
        default=RUN_DATE,
    )
    model = model_cls(lake)
    refresh_from_bronze(lake, latest_date - ONE_DAY, [model])
    refresh_from_bronze(lake, latest_date, [model])
    return (
        model.read()
        .withColumn("refreshed", col("refreshed_on") == latest_date)
        .drop("refreshed_on")
    )


def refresh_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest load to a stored sales fact and return the fact with the recomputed dates flagged."""
    return _refresh_and_read_model(
        ShopExport(spark, folder).increment_lake("orders"), IncrementalDailySales
    )


def refresh_dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the latest load to a stored customer dimension and return the dimension."""
    return _refresh_and_read_model(
        ShopExport(spark, folder).increment_lake(), IncrementalCustomers
    ).drop("refreshed")


def sync_orders_from_source(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile incrementally loaded orders and both gold tables with a full extract; return gold before and after."""
    shop = ShopExport(spark, folder)
    lake = shop.increment_lake()
    refresh_from_bronze(lake, date.max)
    return sync_from_source(
        lake,
        shop.source,
        max([RUN_DATE, *lake.bronze("orders").dates()]),
        [ORDERS_TABLE],
    )


def increment_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that incremental loading missed, left stale or failed to delete, per the latest full snapshot."""
    shop = ShopExport(spark, folder)
    as_of = _latest_date(shop.order_snapshots)
    drift_df = drift(
        _loads_on(shop.order_snapshots, as_of),
        _loads_through(shop.order_increments, as_of),
        ORDERS_TABLE,
    )
    status_cols = {
        f"{side}_status": col(side)["order_status"] for side in ("full", "incremental")
    }
    return drift_df.withColumns(status_cols).drop("full", "incremental")


def late_arriving_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that first arrived behind the watermark, with the lookback needed to capture each."""
    return find_late_arrivals(ShopExport(spark, folder).order_increments, ORDERS_TABLE)


def load_calendar_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit both tables against the weekday schedule for missed, unscheduled and duplicate loads."""
    shop = ShopExport(spark, folder)
    return load_calendar(
        {USERS_TABLE: shop.user_increments, ORDERS_TABLE: shop.order_increments}
    )


def compact_order_increments(
    spark: SparkSession, folder: str, cutoff: date = COMPACTION_CUTOFF
) -> DataFrame:
    """Compact the order loads through ``cutoff`` into one base load and return it with the later loads."""
    shop = ShopExport(spark, folder)
    lake = shop.increment_lake("orders")
    if not lake.bronze("orders").folder_dates():
        return shop.order_increments.withColumn(LOADED_ON, col(SNAPSHOT_DATE))
    compact_loads(lake, ORDERS_TABLE, cutoff)
    return read_compacted(lake, ORDERS_TABLE).select(*ORDER_LOADS.names, LOADED_ON)
