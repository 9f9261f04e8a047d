"""Queries that replay a shop export through the streaming jobs in three batches, with a restart before the last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orecart.shop import ShopExport, scratch_lake
from orecart.sources.lake import BRONZE
from orecart.streaming.gold import (
    CustomerSegments,
    DailySales,
    FirstDayOrders,
    OrderSessions,
    OrderWindows,
)
from orecart.streaming.job import StreamJob
from orecart.streaming.replay import replay
from orecart.streaming.silver import CurrentUsers, NewOrderVersions, StagedOrders


def _replay_and_read(
    spark: SparkSession, job_class: type[StreamJob], **tables: DataFrame
) -> DataFrame:
    lake = scratch_lake(spark)
    job = job_class(
        lake, {name: lake.table_path(BRONZE, f"{name}_inbox") for name in tables}
    )
    replay(job, tables)
    return job.read()


def stream_stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming order loads into silver with exactly-once semantics."""
    return _replay_and_read(
        spark, StagedOrders, orders=ShopExport(spark, data_dir).order_increments
    )


def stream_drop_resent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order versions across overlapping and retried loads."""
    return _replay_and_read(
        spark, NewOrderVersions, orders=ShopExport(spark, data_dir).order_increments
    )


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each user into silver as user loads arrive."""
    return _replay_and_read(
        spark, CurrentUsers, users=ShopExport(spark, data_dir).user_increments
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily sales fact table, including late-arriving orders."""
    return _replay_and_read(
        spark, DailySales, orders=ShopExport(spark, data_dir).orders
    )


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's spend and segment as orders are re-sent, cancelled and reassigned."""
    return _replay_and_read(
        spark, CustomerSegments, orders=ShopExport(spark, data_dir).order_increments
    )


def stream_order_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, cancellations and revenue over a one-hour sliding window."""
    return _replay_and_read(
        spark, OrderWindows, orders=ShopExport(spark, data_dir).orders
    )


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's incoming orders into shopping sessions."""
    return _replay_and_read(
        spark, OrderSessions, orders=ShopExport(spark, data_dir).orders
    )


def stream_signup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the user and order streams to find orders placed in the 24 hours after sign-up."""
    shop = ShopExport(spark, data_dir)
    return _replay_and_read(spark, FirstDayOrders, users=shop.users, orders=shop.orders)
