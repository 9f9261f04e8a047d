"""Base classes for streaming jobs: file ingestion, checkpointing and idempotent batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from orecart.errors import ConfigError
from orecart.sources.keyed import KeyedTable
from orecart.sources.lake import Lake

# State grows with history, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition instead of four for stream-stream joins.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_START_LOCK = Lock()


class StreamJob(ABC):
    """Streams Parquet files from inbox directories into a single lake table.

    Checkpoints are stored in the lake, so a new instance in a new process resumes where the previous one stopped.

    Args:
        inboxes: The input directory for each source table the job reads (``users``, ``orders`` or both).
        max_bytes: Maximum input size per micro-batch, for processing a large backlog incrementally.
    """

    layer: str
    name: str

    def __init__(
        self, lake: Lake, inboxes: Mapping[str, str], max_bytes: int | None = None
    ):
        self.lake = lake
        self.spark = lake.spark
        self.inboxes = inboxes
        self.max_bytes = max_bytes
        self.path = lake.table_path(self.layer, self.name)

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the unstarted stream writers by name. Names are part of the checkpoint paths and must never change."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""

    def arriving(self, table: str, schema: StructType) -> DataFrame:
        """Read a table's inbox directory recursively as a streaming DataFrame."""
        if table not in self.inboxes:
            raise ConfigError(f"{self.name} needs an inbox of {table}")
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        if self.max_bytes:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes)
        return reader.parquet(self.inboxes[table])

    @contextmanager
    def running(self, **trigger: object) -> Iterator[list[StreamingQuery]]:
        """Start the job's streaming queries with the given Spark ``trigger`` options and stop them on exit."""
        with ExitStack() as stack:
            queries = []
            with _START_LOCK, _default_settings(self.spark, STATE_SETTINGS):
                for name, writer in self.writers().items():
                    checkpoint_path = self.lake.control_path(
                        self.layer, f"progress/{self.name}/{name}"
                    )
                    writer = writer.trigger(**trigger) if trigger else writer
                    queries.append(
                        writer.option("checkpointLocation", checkpoint_path).start()
                    )
                    stack.callback(queries[-1].stop)
            yield queries

    def drain(self) -> None:
        """Process all available data, then stop."""
        with self.running(availableNow=True) as queries:
            for query in queries:
                query.awaitTermination()

    def run_forever(self, interval: str) -> None:
        """Poll for new files every ``interval``, such as ``1 minute``, until a query fails or is stopped."""
        with self.running(processingTime=interval) as queries:
            while not any(query.awaitTermination(timeout=1) for query in queries):
                pass


class UpsertJob(StreamJob):
    """A streaming job that upserts each micro-batch into a keyed table."""

    keys: tuple[str, ...]
    schema: StructType | str
    ordered_by: tuple[str, ...] = ()

    @cached_property
    def stored(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path, self.keys, ordered_by=self.ordered_by)

    def state(self, *keys: str) -> KeyedTable:
        """Return the job's state table, which is stored separately from its output."""
        return KeyedTable(
            self.spark, self.lake.control_path(self.layer, f"state/{self.name}"), keys
        )

    def read(self) -> DataFrame:
        return self.stored.read(self.schema)

    def upserting(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataStreamWriter:
        """Return an update-mode writer that upserts each batch of ``df``, applying ``transform`` first if given."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.stored.has_batch(batch_id):
                # The batch is already committed, but Spark's state store only advances if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.stored.upsert(
                    transform(batch_df) if transform else batch_df, batch_id
                )

        return df.writeStream.outputMode("update").foreachBatch(upsert_batch)


@contextmanager
def _default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset config keys. Queries copy the session config at startup and keep them."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
