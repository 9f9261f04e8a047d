"""Shared fixtures for Spark sessions, test datasets and lakes."""

import os
from pathlib import Path

import pytest

from orecart.operators.skew import HOT_KEY_ROWS
from orecart.session import build_session
from orecart.sources.lake import Lake
from tests.awkward import generate_edge_case_tables
from tests.support import write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    # The Turkish locale has special casing rules for "i", which must not affect any result.
    locale = "-Duser.language=tr -Duser.country=TR"
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{locale} -XX:+UseParallelGC -Xmn512m -Dderby.system.home={base_dir}",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """A session that exercises large-scale code paths on small data: a low hot-key threshold, no automatic
    broadcast joins and no partition coalescing. Its time zone observes daylight saving time.
    """
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def exports(spark, strained_spark, data_dir, awkward_export, empty_export):
    """The Spark session and data directory for each dataset that every query must handle."""
    return {
        "sample": (spark, str(data_dir / "sf0.01")),
        "awkward": (strained_spark, awkward_export),
        "empty": (spark, empty_export),
    }


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
