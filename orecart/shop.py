"""Access to the shop's Parquet exports, the input to each package's built-in queries.

Each query takes a session and an export folder. Queries that write use a new lake on shared
scratch storage, so they can run at any time without affecting a real lake.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orecart.models.silver import stage_orders, stage_users
from orecart.schemas import ORDER_LOADS, ORDERS, USER_LOADS, USERS
from orecart.session import map_concurrently
from orecart.sources.archive import Archive, ArchivedLake, with_earlier_loads
from orecart.sources.exports import ParquetSource
from orecart.sources.lake import DEFAULT_ENVIRONMENT, Lake, run_dates
from orecart.sources.scratch import scratch_folder
from orecart.tables import TableSpec

# The date the exports were taken.
RUN_DATE = date(2026, 8, 5)


@dataclass(frozen=True)
class ShopExport:
    """The current source tables and their historical loads, identified by ``snapshot_date``."""

    spark: SparkSession
    folder: str

    @property
    def source(self) -> ParquetSource:
        """The current tables as the source for a daily run."""
        return ParquetSource(
            self.spark, self.folder, {"users": "shop_users", "orders": "shop_orders"}
        )

    @property
    def users(self) -> DataFrame:
        return self._read("shop_users", USERS)

    @property
    def orders(self) -> DataFrame:
        return self._read("shop_orders", ORDERS)

    @property
    def staged_users(self) -> DataFrame:
        return stage_users(self.users)

    @property
    def staged_orders(self) -> DataFrame:
        return stage_orders(self.orders)

    @property
    def user_snapshots(self) -> DataFrame:
        return self._read("user_snapshots", USER_LOADS)

    @property
    def order_snapshots(self) -> DataFrame:
        return self._read("order_snapshots", ORDER_LOADS)

    @property
    def user_increments(self) -> DataFrame:
        return self._read("user_increments", USER_LOADS)

    @property
    def order_increments(self) -> DataFrame:
        return self._read("order_increments", ORDER_LOADS)

    @property
    def snapshots(self) -> dict[str, DataFrame]:
        """The full loads, keyed by bronze table name."""
        return {"users": self.user_snapshots, "orders": self.order_snapshots}

    def legacy(self, table: str) -> DataFrame:
        """Read a legacy load of ``users`` or ``orders`` using the schema stored in its files."""
        return self.source.read(TableSpec(f"legacy_{table}"))

    def todays_lake(self) -> Lake:
        """Create a scratch lake with the current tables as the bronze snapshots for the run date."""
        tables = {"users": self.users, "orders": self.orders}
        archives = {
            name: Archive.of_snapshot(df, RUN_DATE) for name, df in tables.items()
        }
        return ArchivedLake(scratch_lake(self.spark), archives)

    def snapshot_lake(self, *tables: str) -> Lake:
        """Create a scratch lake with bronze backed by the full loads of ``tables`` (default: both)."""
        return self._lake_over(self.snapshots, tables)

    def increment_lake(self, *tables: str) -> Lake:
        """Create a scratch lake with bronze backed by the incremental loads of ``tables`` (default: both)."""
        return self._lake_over(
            {"users": self.user_increments, "orders": self.order_increments}, tables
        )

    def shared_dates(self) -> list[date]:
        """Return the run dates for which both tables have a full load, oldest first."""
        user_dates, order_dates = map_concurrently(
            self.spark, run_dates, self.snapshots.values()
        )
        return sorted(set(user_dates) & set(order_dates))

    def _lake_over(self, loads: Mapping[str, DataFrame], tables: Sequence[str]) -> Lake:
        return with_earlier_loads(
            scratch_lake(self.spark), {name: loads[name] for name in tables or loads}
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


def scratch_lake(spark: SparkSession, environment: str = DEFAULT_ENVIRONMENT) -> Lake:
    """Create an empty, isolated lake on scratch storage."""
    return Lake(spark, scratch_folder(spark, "lake"), environment)
