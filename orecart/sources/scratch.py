"""Working space on the shared storage that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orecart.sources.files import FileSystem


def _shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a warehouse subfolder, which executors can also access."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        folder.rstrip("/")
        if folder
        else f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"
    )


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch folder.

    Cleanup is left to the storage lifecycle policy, because lazily evaluated results may still read from it.
    """
    return f"{_shared_folder(spark)}/orecart-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, tolerates executor loss, and gives Spark accurate size statistics.
    """
    return _materialize(scratch_folder(rows.sparkSession, "rows"), rows)


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table on exit so streams do not leak one per micro-batch."""
    path = scratch_folder(rows.sparkSession, "rows")
    fs = FileSystem(rows.sparkSession, path)
    fs.claim(path)
    try:
        yield _materialize(path, rows)
    finally:
        fs.remove_own(path)


def _materialize(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
