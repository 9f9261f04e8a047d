"""Streaming jobs for the gold layer. Results are independent of batching, arrival order and restarts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import partial
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    pmod,
    sequence,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType

from orecart.errors import ConfigError
from orecart.functions.sales import (
    CANCELLED,
    COMPLETED,
    as_double,
    completed_amount,
    has_status,
    money_sum,
    zero_if_null,
    revenue,
    customer_segment,
)
from orecart.functions.times import MICROS_PER_SECOND, to_micros, micros_between
from orecart.models.gold import (
    ADDITIVE_MEASURES,
    DISTINCT_COUNTS,
    additive_measures,
    fact_columns,
)
from orecart.models.silver import stage_orders
from orecart.operators.distinct import build_id_bitmaps
from orecart.operators.latest import get_latest_versions, find_newer_versions
from orecart.operators.sessions import sessionize_spans
from orecart.schemas import (
    DAILY_SALES,
    MONEY_TOTAL,
    ORDER_LOADS,
    ORDERS,
    USERS,
    extend_schema,
)
from orecart.session import shuffle_partitions, union_by_name
from orecart.sources.keyed import REMOVED, KeyedTable
from orecart.sources.lake import GOLD, Lake
from orecart.sources.ranged import RangeFilter
from orecart.sources.scratch import temporary
from orecart.streaming.job import StreamJob, UpsertJob
from orecart.tables import ORDERS_TABLE


class DailySales(UpsertJob):
    """Maintains ``fct_daily_sales`` with exact distinct counts.

    Structured Streaming does not support distinct aggregations, so the job tracks each date's order and user IDs in
    bitmaps of 64 IDs per word. Bits newly set by a batch increment the stored counts. All other measures are
    additive and are summed per date.
    """

    layer, name = GOLD, "streamed_fct_daily_sales"
    keys = ("order_date",)
    schema = extend_schema(
        DAILY_SALES, exact_revenue=MONEY_TOTAL, priced_orders=LongType()
    )

    def writers(self) -> dict[str, DataStreamWriter]:
        process_batch = partial(
            self._apply, self.state("order_date", "counted", "word")
        )
        return {
            "days": stage_orders(
                self.arriving("orders", ORDERS)
            ).writeStream.foreachBatch(process_batch)
        }

    def read(self) -> DataFrame:
        return super().read().select(*DAILY_SALES.names)

    def _apply(
        self, bitmap_state: KeyedTable, orders: DataFrame, batch_id: int
    ) -> None:
        if bitmap_state.has_batch(batch_id):
            return
        with temporary(self._grown_words(bitmap_state, orders)) as updated_bitmaps:
            # Write the fact table first: until the bitmaps are committed, a retried batch finds the same new bits.
            self.stored.upsert(self._changed_days(orders, updated_bitmaps), batch_id)
            bitmap_state.upsert(updated_bitmaps.drop("added"), batch_id)

    @staticmethod
    def _grown_words(bitmap_state: KeyedTable, orders: DataFrame) -> DataFrame:
        """Return the bitmap words changed by ``orders``, with their merged ``bits`` and the count of bits ``added``."""
        batch_bitmaps = union_by_name(
            build_id_bitmaps(
                orders.dropna(subset=column), ["order_date"], column
            ).withColumn("counted", lit(name))
            for name, column in DISTINCT_COUNTS.items()
        )
        stored_bitmaps = bitmap_state.read(
            batch_bitmaps.schema, RangeFilter(orders.select("order_date"), "order_date")
        )
        bits = col("bits")
        stored_bits = zero_if_null("before")
        combined = union_by_name(
            [batch_bitmaps, stored_bitmaps.withColumnRenamed("bits", "before")]
        )
        merged = combined.groupBy(*bitmap_state.keys).agg(
            *(bit_or(name).alias(name) for name in ("bits", "before"))
        )
        added_count = bit_count(bits.bitwiseAND(bitwise_not(stored_bits))).alias(
            "added"
        )
        return merged.select(
            *bitmap_state.keys, bits.bitwiseOR(stored_bits).alias("bits"), added_count
        ).filter("added > 0")

    def _changed_days(self, orders: DataFrame, updated_bitmaps: DataFrame) -> DataFrame:
        counts = (
            when(col("counted") == name, col("added")).alias(name)
            for name in DISTINCT_COUNTS
        )
        partial_aggs = [
            updated_bitmaps.select("order_date", *counts),
            orders.groupBy("order_date").agg(
                *additive_measures(), lit(True).alias("has_news")
            ),
            self.stored.read(self.schema).withColumn(
                "total_revenue", col("exact_revenue")
            ),
        ]
        sums = (
            zero_if_null(F.sum(name)).alias(name)
            for name in (*DISTINCT_COUNTS, *ADDITIVE_MEASURES)
        )
        daily_totals = (
            union_by_name(partial_aggs)
            .groupBy("order_date")
            .agg(*sums, bool_or("has_news").alias("has_news"))
        )
        exact_revenue = col("total_revenue").cast(MONEY_TOTAL).alias("exact_revenue")
        return daily_totals.filter("has_news").select(
            *fact_columns(), exact_revenue, "priced_orders"
        )


class CustomerSegments(UpsertJob):
    """Maintains each customer's order counts, spend and segment from the latest version of each order.

    Each new version is added to its customer's totals, and the superseded version is retracted from the customer it
    belonged to, so the cost of a batch does not depend on how many orders a customer has.
    """

    layer, name = GOLD, "streamed_customer_segments"
    keys = ("user_id",)
    schema = "user_id bigint, total_orders bigint, completed_orders bigint, lifetime_spend decimal(30,2)"

    def writers(self) -> dict[str, DataStreamWriter]:
        process_batch = partial(self._apply, self.state("order_id"))
        return {
            "buyers": self.arriving("orders", ORDER_LOADS).writeStream.foreachBatch(
                process_batch
            )
        }

    def read(self) -> DataFrame:
        spend = col("lifetime_spend")
        return (
            super()
            .read()
            .withColumns(
                {
                    "lifetime_spend": as_double(spend),
                    "customer_segment": customer_segment(spend),
                }
            )
        )

    def _apply(
        self, order_state: KeyedTable, batch_df: DataFrame, batch_id: int
    ) -> None:
        if order_state.has_batch(batch_id):
            return
        existing = order_state.rows_for(
            batch_df.select("order_id").distinct(), ORDER_LOADS
        )
        with temporary(
            find_newer_versions(
                existing, get_latest_versions(batch_df, ORDERS_TABLE), ORDERS_TABLE
            )
        ) as changes:
            added, retracted = (
                changes.dropna(subset=side).select("order_id", f"{side}.*")
                for side in ("new", "old")
            )
            deltas = self._effects(added, 1).unionByName(self._effects(retracted, -1))
            # Write customer totals first: until the order state is committed, a retried batch finds the same changes.
            self.stored.upsert(self._changed_buyers(deltas), batch_id)
            order_state.upsert(added, batch_id)

    def _changed_buyers(self, deltas: DataFrame) -> DataFrame:
        stored_totals = self.stored.rows_for(
            deltas.select("user_id").distinct(), self.schema
        )
        updated_totals = (
            stored_totals.unionByName(deltas)
            .groupBy("user_id")
            .agg(
                F.sum("total_orders").alias("total_orders"),
                F.sum("completed_orders").alias("completed_orders"),
                money_sum("lifetime_spend").alias("lifetime_spend"),
            )
        )
        return updated_totals.withColumn(REMOVED, col("total_orders") == 0)

    @staticmethod
    def _effects(orders: DataFrame, sign: int) -> DataFrame:
        return stage_orders(orders.dropna(subset="user_id")).select(
            "user_id",
            lit(sign).alias("total_orders"),
            when(has_status(COMPLETED), sign).otherwise(0).alias("completed_orders"),
            (completed_amount() * sign).alias("lifetime_spend"),
        )


class OrderWindows(UpsertJob):
    """Aggregates orders, cancellations and revenue over one-hour event-time windows that slide every 15 minutes."""

    layer, name = GOLD, "streamed_order_windows"
    keys = ("window_start",)
    schema = (
        "window_start timestamp_ntz, window_end timestamp_ntz, order_rows bigint, cancelled_orders bigint, "
        "revenue double"
    )
    length, slide = "1 hour", "15 minutes"

    def writers(self) -> dict[str, DataStreamWriter]:
        orders = stage_orders(self.arriving("orders", ORDERS))
        windows = orders.groupBy(window("created_at", self.length, self.slide)).agg(
            count("*").alias("order_rows"),
            count_if(has_status(CANCELLED)).alias("cancelled_orders"),
            as_double(revenue()).alias("revenue"),
        )
        bounds = [
            col("window")[bound].alias(f"window_{bound}") for bound in ("start", "end")
        ]
        return {
            "windows": self.upserting(windows.select(*bounds, *windows.columns[1:]))
        }


class OrderSessions(UpsertJob):
    """Sessionizes each customer's orders. A late-arriving order may merge two sessions.

    Spark's session windows require a watermark, which would drop late orders, so each batch is instead merged with
    the stored sessions within the session gap of its orders.
    """

    layer, name = GOLD, "streamed_order_sessions"
    keys = ("user_id", "session_start")
    schema = (
        "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, order_rows bigint, "
        "revenue decimal(30,2)"
    )
    ordered_by = ("session_start", "session_end")
    gap = timedelta(minutes=30)

    def writers(self) -> dict[str, DataStreamWriter]:
        orders = stage_orders(self.arriving("orders", ORDERS)).dropna(
            subset=["user_id", "created_at"]
        )
        spans = orders.select(
            "user_id",
            col("created_at").alias("session_start"),
            col("created_at").alias("session_end"),
            lit(1).alias("order_rows"),
            completed_amount().alias("revenue"),
        )
        return {"sessions": self.upserting(spans, self._changed_sessions)}

    def read(self) -> DataFrame:
        return super().read().withColumn("revenue", as_double("revenue"))

    def _changed_sessions(self, spans: DataFrame) -> DataFrame:
        aggs = (
            F.sum("order_rows").alias("order_rows"),
            money_sum("revenue").alias("revenue"),
            bool_or("has_news").alias("has_news"),
        )
        merge_candidates = self._stored_near(spans).withColumn(
            "stored_start", col("session_start")
        )
        combined = union_by_name(
            [spans.withColumn("has_news", lit(True)), merge_candidates]
        )
        sessionized = sessionize_spans(
            combined,
            "user_id",
            self.gap,
            *aggs,
            F.max("stored_start").alias("stored_start"),
        )

        # When a stored session merges into one that starts earlier, also emit a tombstone for its old key.
        is_merged = col("stored_start") != col("session_start")
        tombstone_flags = when(is_merged, lit([False, True])).otherwise(lit([False]))
        flagged = sessionized.withColumn(REMOVED, explode(tombstone_flags))
        start = (
            when(col(REMOVED), col("stored_start"))
            .otherwise(col("session_start"))
            .alias("session_start")
        )
        sessions = flagged.groupBy("user_id", start, REMOVED).agg(
            F.max("session_end").alias("session_end"), *aggs
        )
        return sessions.filter(col("has_news") | col(REMOVED)).drop("has_news")

    def _stored_near(self, spans: DataFrame) -> DataFrame:
        user_bounds = spans.groupBy("user_id").agg(
            (F.min("session_start") - lit(self.gap)).alias("earliest"),
            (F.max("session_end") + lit(self.gap)).alias("latest"),
        )
        overlaps_bounds = (col("session_end") >= col("earliest")) & (
            col("session_start") <= col("latest")
        )
        # Any session within the gap of an order overlaps the date of one of these two timestamps.
        timestamps = array(
            col("session_start") - lit(self.gap), col("session_end") + lit(self.gap)
        )
        stored = self.stored.read(
            self.schema,
            RangeFilter(
                spans.select(explode(timestamps)), "session_start", "session_end"
            ),
        )
        return (
            stored.join(user_bounds, "user_id")
            .filter(overlaps_bounds)
            .drop("earliest", "latest")
        )


class FirstDayOrders(StreamJob):
    """Joins each sign-up to the user's orders in the following 24 hours, regardless of which arrives first.

    Args:
        lanes: Number of salt buckets for a customer's orders on one day. Each sign-up is replicated per bucket, so
            the value is fixed when the job first starts. Defaults to the square root of the shuffle partition
            count, with a minimum of 4.
    """

    layer, name = GOLD, "streamed_first_day_orders"
    schema = (
        "user_id bigint, signup_date timestamp_ntz, order_id bigint, order_amount decimal(18,2), "
        "created_at timestamp_ntz, delay_seconds double"
    )

    def __init__(
        self,
        lake: Lake,
        inboxes: Mapping[str, str],
        max_bytes: int | None = None,
        lanes: int | None = None,
    ):
        super().__init__(lake, inboxes, max_bytes)
        self._lanes_path = lake.control_path(
            self.layer, f"progress/{self.name}/lanes.json"
        )
        saved_bucket_count = lake.files(self.layer).read_json(self._lanes_path)
        self.lanes = (
            saved_bucket_count or lanes or max(4, isqrt(shuffle_partitions(self.spark)))
        )
        if self.lanes < 1 or lanes not in (None, self.lanes):
            raise ConfigError(
                f"{self.name} needs at least one lane, and the same number at every start"
            )

    def writers(self) -> dict[str, DataStreamWriter]:
        fs = self.lake.files(self.layer)
        if fs.read_json(self._lanes_path) is None:
            fs.write_json(self._lanes_path, self.lanes)
        # Add the day and a salt to the join key so that a high-volume user's orders do not skew a single task.
        signup_day = col("signup_date").cast("date")
        signups = (
            self.arriving("users", USERS)
            .select("user_id", "signup_date")
            .dropna()
            .withColumn("day", explode(array(signup_day, date_add(signup_day, 1))))
            .withColumn("lane", explode(sequence(lit(0), lit(self.lanes - 1))))
        )
        # Salting by file row index distributes even identical rows and is deterministic across batch retries.
        salt = pmod("_metadata.row_index", self.lanes).cast("int")
        orders = self.arriving("orders", ORDERS).withColumns(
            {"day": col("created_at").cast("date"), "lane": salt}
        )
        delay = micros_between(col("signup_date"), col("created_at"))
        first_day_orders = (
            signups.join(orders, ["user_id", "day", "lane"])
            .filter((delay >= 0) & (delay < to_micros(timedelta(hours=24))))
            .select("user_id", "signup_date", "order_id", "order_amount", "created_at")
            .withColumn("delay_seconds", delay / MICROS_PER_SECOND)
        )
        return {
            "pairs": first_day_orders.writeStream.format("parquet").option(
                "path", self.path
            )
        }

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


GOLD_STREAMS = (
    DailySales,
    CustomerSegments,
    OrderWindows,
    OrderSessions,
    FirstDayOrders,
)
