"""SparkSession configuration and utilities."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orecart.schemas import SNAPSHOT_DATE

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Parquet written by pandas has nanosecond timestamps, which Spark otherwise cannot read.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Tasks that write fewer date partitions than this, including all backfill tasks, skip the pre-write sort.
    MAX_FILE_WRITERS_KEY: "64",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("orecart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings`` to the clone, so concurrent jobs are unaffected."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions configured for joins and aggregations."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def avoid_write_sorts(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already sets its own limit.

    By default Spark first sorts each task's rows by output partition, using over ten times their Parquet size.
    The setting is never restored, because that would break a write another thread has planned without a sort.
    """
    if spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None:
        spark.conf.set(MAX_FILE_WRITERS_KEY, SETTINGS[MAX_FILE_WRITERS_KEY])


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small metadata DataFrame (run dates, bounds) as a local relation, so Spark knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_dates_df(spark: SparkSession, days: Iterable[date]) -> DataFrame:
    """Create a DataFrame with a ``snapshot_date`` column and one row per date in ``days``."""
    return create_local_df(spark, [(day,) for day in days], f"{SNAPSHOT_DATE} date")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent ``items`` in a thread pool and return the results in input order.

    Concurrent Spark jobs keep the cluster busy while one job finishes its last tasks. All items are
    attempted before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent ``steps`` concurrently; see :func:`map_concurrently`."""
    return map_concurrently(spark, lambda step: step(), steps)
