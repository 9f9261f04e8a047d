"""Build gold from the snapshots in a folder of shop exports and query it through an analyst session."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orecart.models.catalog import get_model, with_inline_staging
from orecart.plans.backfill import find_buildable_dates
from orecart.plans.layers import build_models
from orecart.serving.analyst import AnalystSession
from orecart.serving.catalog import GoldCatalog
from orecart.serving.dashboards import (
    MONTHLY_OVERVIEW,
    SEGMENTS_BY_SIGNUP_MONTH,
    SEGMENTS_OVER_TIME,
)
from orecart.shop import ShopExport

AS_OF = date(2026, 8, 2)


def _empty_catalog(spark: SparkSession, folder: str, *table_names: str) -> GoldCatalog:
    return GoldCatalog(
        ShopExport(spark, folder).snapshot_lake(),
        f"scratch_gold_{uuid4().hex}",
        table_names,
    )


def _build_and_publish(catalog: GoldCatalog, days: list[date]) -> None:
    build_models(
        catalog.lake,
        [with_inline_staging(get_model(name)) for name in catalog.tables],
        days,
    )
    catalog.publish()


def _published_catalog(
    spark: SparkSession, folder: str, *table_names: str
) -> GoldCatalog:
    catalog = _empty_catalog(spark, folder, *table_names)
    _build_and_publish(catalog, find_buildable_dates(catalog.lake))
    return catalog


def serve_latest_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer counts and spend by segment and sign-up month from the latest customer dimension view."""
    return AnalystSession(_published_catalog(spark, folder, "dim_users")).query(
        SEGMENTS_BY_SIGNUP_MONTH
    )


def serve_daily_sales_as_of(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the daily sales fact table as of the given date."""
    catalog = _published_catalog(spark, folder, "fct_daily_sales")
    view = catalog.publish_as_of("fct_daily_sales", as_of)
    return AnalystSession(catalog).query(f"SELECT * FROM {view}")


def serve_segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return segment sizes per run date from a history table first published before its latest partition was built."""
    catalog = _empty_catalog(spark, folder, "dim_users")
    days = find_buildable_dates(catalog.lake)
    _build_and_publish(catalog, days[:-1])
    _build_and_publish(catalog, days[-1:])
    return AnalystSession(catalog).query(SEGMENTS_OVER_TIME)


def serve_adhoc_sql(
    spark: SparkSession, folder: str, sql: str = MONTHLY_OVERVIEW
) -> DataFrame:
    """Run ad hoc ``sql`` against gold. The default query returns sales and sign-ups by month."""
    return AnalystSession(
        _published_catalog(spark, folder, "dim_users", "fct_daily_sales")
    ).query(sql)
