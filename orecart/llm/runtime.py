"""Helpers for shipping this package to executors and limiting their disk usage in long-running jobs."""

from __future__ import annotations

import io
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from orecart.sources.files import FileSystem
from orecart.sources.scratch import materialize, scratch_folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_to = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable in Python workers, including those on executors added later."""
    sc = spark.sparkContext
    if sc in _shipped_to:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        _add_sources(archive, files("orecart"), "orecart")
    zip_path = f"{scratch_folder(spark, 'code')}.zip"
    fs = FileSystem(spark, zip_path)
    fs.write_bytes(zip_path, zip_buffer.getvalue())
    sc.addPyFile(fs.qualified(zip_path))
    _shipped_to.add(sc)


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for child in directory.iterdir():
        if child.is_dir():
            _add_sources(archive, child, f"{prefix}/{child.name}")
        elif child.name.endswith(".py"):
            archive.writestr(f"{prefix}/{child.name}", child.read_bytes())


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and have Spark clean up its upstream shuffle files.

    Those files are not needed for recovery once the table is written. Without explicit cleanup they remain until the
    application's next garbage collection, so a job would need disk space for all of its stages at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
