"""Streaming jobs that ingest incoming loads into the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from orecart.models.silver import stage_orders, stage_users
from orecart.operators.compare import anti_join
from orecart.operators.latest import filter_null_key_rows, get_latest_versions
from orecart.schemas import (
    ORDER_LOADS,
    ORDERS,
    SNAPSHOT_DATE,
    STG_ORDERS,
    STG_USERS,
    USER_LOADS,
    with_run_date,
)
from orecart.session import avoid_write_sorts
from orecart.sources.lake import DATE_PARTS, SILVER, read_dated_folders, with_date_parts
from orecart.sources.scratch import temporary
from orecart.streaming.job import StreamJob, UpsertJob
from orecart.tables import USERS_TABLE


class StagedOrders(StreamJob):
    """Stages every incoming order row, partitioned by run date.

    Spark's file sink logs the files of each committed batch, so retries do not create duplicates.
    """

    layer, name = SILVER, "streamed_stg_orders"

    def writers(self) -> dict[str, DataStreamWriter]:
        avoid_write_sorts(self.spark)
        orders = with_date_parts(stage_orders(self.arriving("orders", ORDER_LOADS)))
        return {
            "rows": orders.writeStream.format("parquet")
            .partitionBy(*DATE_PARTS)
            .option("path", self.path)
        }

    def read(self) -> DataFrame:
        return read_dated_folders(self.spark, self.path, STG_ORDERS)


class NewOrderVersions(UpsertJob):
    """Deduplicates order versions, regardless of how often or how late they are re-sent.

    The output table doubles as the state: each batch appends only the versions not yet stored. Unlike streaming
    ``dropDuplicates``, this deduplicates before the shuffle, so a heavily duplicated row does not skew a single task.
    """

    layer, name = SILVER, "streamed_order_versions"
    keys = tuple(ORDERS.names)
    schema = ORDERS

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "versions": self.arriving("orders", ORDERS).writeStream.foreachBatch(
                self._append
            )
        }

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary(batch_df.distinct()) as versions:
            self.stored.upsert(
                anti_join(versions, self.stored.rows_for(versions, ORDERS), self.keys),
                batch_id,
            )


class CurrentUsers(UpsertJob):
    """Maintains the latest staged version of each user. Rows with a null user ID are quarantined.

    The streaming state holds each user's latest version, so a stale load that arrives late has no effect
    and applying a batch never requires reading the output table.
    """

    layer, name = SILVER, "streamed_current_users"
    keys = ("user_id",)
    schema = with_run_date(STG_USERS)

    @property
    def rejects_path(self) -> str:
        """The quarantine path for rows with a null user ID."""
        return self.lake.quarantine(self.name).root

    def writers(self) -> dict[str, DataStreamWriter]:
        loads = self.arriving("users", USER_LOADS)
        current = stage_users(get_latest_versions(loads, USERS_TABLE)).select(
            *STG_USERS.names, SNAPSHOT_DATE
        )
        rejects = (
            filter_null_key_rows(loads, USERS_TABLE)
            .writeStream.format("parquet")
            .option("path", self.rejects_path)
        )
        return {"users": self.upserting(current), "rejects": rejects}


SILVER_STREAMS = (StagedOrders, NewOrderVersions, CurrentUsers)
