"""Deduplicate records, keeping the latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, lit, row_number, struct

from orecart.operators.compare import fields, join_old_and_new
from orecart.schemas import SNAPSHOT_DATE, run_date_columns
from orecart.tables import TableSpec


def latest_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the highest-ranked row per key by ``precedence``, with ``extra_aggs`` appended.

    Nulls rank lowest and strings are ordered by code point. For both a rank filter and an aggregation,
    Spark reduces duplicates to one row per key in each task before the shuffle. The rank filter is
    faster, but it supports neither streaming nor additional aggregates.
    """
    order_cols = [
        name for name in dict.fromkeys([*precedence, *df.columns]) if name not in keys
    ]
    if not extra_aggs and not df.isStreaming:
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_cols))
        )
        return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")

    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_cols)).alias("_winner"), *extra_aggs
    )
    columns = [name if name in keys else f"_winner.{name}" for name in df.columns]
    return latest_df.select(*columns, *latest_df.columns[len(keys) + 1 :])


def filter_null_key_rows(df: DataFrame, table: TableSpec) -> DataFrame:
    """Return the rows with a null key, which cannot be deduplicated."""
    return df.filter(col(table.key).isNull())


def get_latest_versions(
    df: DataFrame, table: TableSpec, *extra_aggs: Column
) -> DataFrame:
    """Return the latest version of each non-null key across all loads in ``df``."""
    keyed_df = df.filter(col(table.key).isNotNull())
    return latest_per_key(
        keyed_df, [table.key], table.precedence(df.columns), *extra_aggs
    )


def get_latest_versions_per_date(
    df: DataFrame, table: TableSpec, *extra_aggs: Column
) -> DataFrame:
    """Return the latest version of each non-null key for each run date in ``df``."""
    keyed_df = df.filter(col(table.key).isNotNull())
    return latest_per_key(
        keyed_df,
        [*run_date_columns(df), table.key],
        table.precedence(df.columns),
        *extra_aggs,
    )


def deduplicate(snapshot: DataFrame, table: TableSpec) -> DataFrame:
    """Return one row per key and run date, with the original row count in ``source_rows``.

    All rows with a null key are retained.
    """
    latest_df = get_latest_versions_per_date(
        snapshot, table, count("*").alias("source_rows")
    )
    return latest_df.unionByName(
        filter_null_key_rows(snapshot, table).withColumn(
            "source_rows", lit(1).cast("long")
        )
    )


def fold_loads(loads: DataFrame, table: TableSpec) -> DataFrame:
    """Merge incremental ``loads`` into the current table state. All rows with a null key are retained."""
    return get_latest_versions(loads, table).unionByName(
        filter_null_key_rows(loads, table)
    )


def get_current_rows(loads: DataFrame, table: TableSpec) -> DataFrame:
    """Return the same rows as :func:`fold_loads`, with each key's earliest load date in ``first_loaded``."""
    latest_df = get_latest_versions(
        loads, table, F.min(SNAPSHOT_DATE).alias("first_loaded")
    )
    return latest_df.unionByName(
        filter_null_key_rows(loads, table).withColumn(
            "first_loaded", col(SNAPSHOT_DATE)
        )
    )


def find_newer_versions(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    table: TableSpec,
    withdrawn: Column | bool = False,
) -> DataFrame:
    """Return the keys whose incoming version supersedes the existing one, with the ``old`` (if any) and ``new`` rows.

    This makes upserts idempotent and independent of load order. Each side must have one row per key.

    Args:
        withdrawn: Whether to replace the ``old`` row regardless of the incoming version's precedence.
    """
    joined = join_old_and_new(existing_df, incoming_df, table.key, "right")
    precedence = table.precedence(incoming_df.columns)
    return joined.filter(
        col("old").isNull()
        | withdrawn
        | (fields("new", precedence) > fields("old", precedence))
    )
