"""Gold models without run date partitions, maintained row by row from the current users and orders."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, lit, when
from pyspark.sql.types import DateType, StructType

from orecart.functions.sales import (
    COMPLETED,
    completed_amount,
    has_status,
    money_sum,
    zero_if_null,
)
from orecart.incremental.merge import CurrentTable
from orecart.models.gold import daily_sales_fact, order_stats_per_user, with_order_stats
from orecart.models.silver import stage_orders, stage_users, standardise_orders
from orecart.operators.compare import semi_join, anti_join
from orecart.operators.skew import salted_join
from orecart.schemas import DAILY_SALES, DIM_USERS, extend_schema
from orecart.session import union_by_name
from orecart.sources.keyed import REMOVED, KeyedTable
from orecart.sources.lake import GOLD, Lake
from orecart.sources.ranged import RangeFilter
from orecart.sources.scratch import materialize
from orecart.tables import ORDERS_TABLE, USERS_TABLE


class IncrementalModel(ABC):
    """A gold table in which ``refreshed_on`` records the date of the load that last refreshed each row."""

    name: str
    key: str
    schema: StructType

    def __init__(self, lake: Lake):
        self.stored = KeyedTable(
            lake.spark, lake.table_path(GOLD, self.name), [self.key]
        )
        self.users = CurrentTable(lake, USERS_TABLE)
        self.orders = CurrentTable(lake, ORDERS_TABLE)

    def read(self) -> DataFrame:
        """Return the model as of its last refresh, or an empty DataFrame if it has never been refreshed."""
        return self.stored.read(extend_schema(self.schema, refreshed_on=DateType()))

    def rebuild(self, day: date) -> None:
        """Recompute the full model from the current tables, upserting changed rows and deleting obsolete ones."""
        df = self._all_rows()
        if self.stored.head():
            df, existing = materialize(df), self.read().select(*df.columns)
            tombstones = anti_join(existing, df, [self.key]).withColumn(
                REMOVED, lit(True)
            )
            df = union_by_name([df.exceptAll(existing), tombstones])
        self._store(df, day)

    @abstractmethod
    def refresh(self, changes: Mapping[str, DataFrame], day: date) -> None:
        """Apply the ``changes``, keyed by table name, from the merges that were just committed."""

    @abstractmethod
    def _all_rows(self) -> DataFrame:
        """Compute all rows of the model from the current tables."""

    def _store(self, df: DataFrame, day: date) -> None:
        self.stored.upsert(df.withColumn("refreshed_on", lit(day)))

    def _replace(self, keys: DataFrame, df: DataFrame, day: date) -> None:
        """Upsert the rows of ``df`` for the given ``keys``, and delete the keys with no matching row."""
        updates = df.withColumnRenamed(self.key, "_found")
        joined = keys.join(updates, col(self.key).eqNullSafe(col("_found")), "left")
        self._store(
            joined.withColumn(REMOVED, isnull("total_orders")).drop("_found"), day
        )


class IncrementalDailySales(IncrementalModel):
    """Incremental ``fct_daily_sales``. Distinct counts are not additive, so each affected date is recomputed.

    Only the current orders files whose range overlaps an affected date are read.
    """

    name, key, schema = "current_fct_daily_sales", "order_date", DAILY_SALES

    def refresh(self, changes: Mapping[str, DataFrame], day: date) -> None:
        if "orders" in changes:
            # Safe to broadcast: at most one row per calendar day.
            dates = materialize(
                stage_orders(changes["orders"]).select("order_date").distinct()
            )
            orders = stage_orders(
                self.orders.source_rows(RangeFilter(dates, "created_at"))
            )
            self._replace(
                dates,
                daily_sales_fact(semi_join(orders, broadcast(dates), ["order_date"])),
                day,
            )

    def _all_rows(self) -> DataFrame:
        return daily_sales_fact(stage_orders(self.orders.source_rows()))


class IncrementalCustomers(IncrementalModel):
    """Incremental ``dim_users``, with one row per user id. Reassigning an order also refreshes its previous buyer.

    A state table holds exact aggregates for every buyer, known or not, and is updated from order additions and
    retractions. A buyer's other orders are read only if their first or last order is retracted.
    """

    name, key, schema = "current_dim_users", "user_id", DIM_USERS

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._buyers = KeyedTable(
            lake.spark, lake.control_path(GOLD, f"state/{self.name}"), [self.key]
        )

    def refresh(self, changes: Mapping[str, DataFrame], day: date) -> None:
        if "orders" in changes:
            self._buyers.upsert(
                self._patched_buyers(
                    standardise_orders(changes["orders"].dropna(subset="user_id"))
                )
            )
        affected_ids = materialize(
            union_by_name(df.select("user_id") for df in changes.values())
            .dropna()
            .distinct()
        )
        users = self.users.source_rows(RangeFilter(affected_ids, "user_id")).join(
            affected_ids, "user_id", "left_semi"
        )
        self._replace(
            affected_ids,
            self._dimension(users, self._buyers.rows_for(affected_ids)),
            day,
        )

    def _all_rows(self) -> DataFrame:
        self._buyers.replace(
            order_stats_per_user(
                stage_orders(self.orders.source_rows().dropna(subset="user_id"))
            )
        )
        return self._dimension(self.users.source_rows(), self._buyers.read())

    @staticmethod
    def _dimension(users: DataFrame, order_stats: DataFrame) -> DataFrame:
        return with_order_stats(
            stage_users(users.dropna(subset="user_id")), order_stats, unique_users=True
        )

    def _patched_buyers(self, changes: DataFrame) -> DataFrame:
        effect = col("effect")

        def get_order_time(sign: int) -> Column:
            return when(effect == sign, col("created_at"))

        deltas = changes.filter(effect != 0).select(
            "user_id",
            when(isnotnull("order_id"), effect).alias("total_orders"),
            when(has_status(COMPLETED), effect).alias("completed_orders"),
            (completed_amount() * effect).alias("lifetime_spend"),
            get_order_time(1).alias("first_order_date"),
            get_order_time(1).alias("most_recent_order_date"),
            get_order_time(1).alias("came"),
            get_order_time(-1).alias("left"),
        )
        existing_stats = self._buyers.rows_for(deltas.select("user_id").distinct())
        bound_aggs = {"first_order_date": F.min, "most_recent_order_date": F.max}
        first_retracted, last_retracted = (
            (agg("left") == agg(name)) & ~agg("came").eqNullSafe(agg(name))
            for name, agg in bound_aggs.items()
        )
        updated_stats = materialize(
            union_by_name([existing_stats, deltas])
            .groupBy("user_id")
            .agg(
                *(
                    zero_if_null(F.sum(name)).alias(name)
                    for name in ("total_orders", "completed_orders")
                ),
                money_sum("lifetime_spend").alias("lifetime_spend"),
                *(agg(name).alias(name) for name, agg in bound_aggs.items()),
                (first_retracted | last_retracted)
                .eqNullSafe(True)
                .alias("lost_an_end"),
            )
        )
        stale_stats = updated_stats.filter("lost_an_end")
        if stale_stats.isEmpty():
            return updated_stats
        buyers = stale_stats.select("user_id")
        orders = salted_join(
            self.orders.source_rows(RangeFilter(buyers, "user_id")),
            buyers,
            ["user_id"],
            "left_semi",
        )
        bounds = orders.groupBy("user_id").agg(
            *(agg("created_at").alias(name) for name, agg in bound_aggs.items())
        )
        return updated_stats.filter(~col("lost_an_end")).unionByName(
            stale_stats.drop(*bound_aggs).join(bounds, "user_id", "left")
        )


INCREMENTAL_MODELS = (IncrementalDailySales, IncrementalCustomers)
