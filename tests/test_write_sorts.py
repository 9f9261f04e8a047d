"""Write tasks handle multiple run date partitions without an in-memory sort."""

from datetime import timedelta

import pytest

from orecart.plans.backfill import DATES_PER_JOB
from orecart.sources.lake import Lake
from orecart.streaming.silver import StagedOrders
from tests.support import (
    EXPORT_SCHEMAS,
    MONDAY,
    sort_rows,
    make_order,
    collect_sorted_rows,
    write_parquet,
)

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def plain_lake(spark, tmp_path):
    """Return a lake whose session uses Spark's default limit on concurrent file writers."""
    session = spark.newSession()
    session.conf.unset(MAX_WRITERS_CONF)
    return Lake(session, str(tmp_path / "lake"))


def write_interleaved_loads(output_dir, num_dates):
    """Write one Parquet file with ``num_dates`` interleaved run dates; return the dates and sorted rows."""
    run_dates = [MONDAY + timedelta(days=offset) for offset in range(num_dates)]
    rows = [
        (*make_order(order_number), run_date)
        for order_number in range(3)
        for run_date in run_dates
    ]
    output_dir.mkdir()
    write_parquet(output_dir / "loads.parquet", EXPORT_SCHEMAS["order_snapshots"], rows)
    return run_dates, sort_rows(rows)


def get_last_physical_plan(spark):
    """Return the last SQL execution's physical plan from the status store, since writes have no ``explain``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )


def test_backfill_writes_date_partitions_without_sort(plain_lake, tmp_path):
    spark = plain_lake.spark
    table = plain_lake.bronze("orders")
    run_dates, expected_rows = write_interleaved_loads(
        tmp_path / "loads", DATES_PER_JOB
    )
    table.write_dates(run_dates, spark.read.parquet(str(tmp_path / "loads")))
    plan = get_last_physical_plan(spark)
    assert "WriteFiles" in plan and "Sort" not in plan
    assert int(spark.conf.get(MAX_WRITERS_CONF)) > len(run_dates)
    assert collect_sorted_rows(table.read_dates(run_dates)) == expected_rows


def test_preserves_custom_writer_limit_and_writes_all_dates(plain_lake, tmp_path):
    spark = plain_lake.spark
    table = plain_lake.bronze("orders")
    spark.conf.set(MAX_WRITERS_CONF, "2")
    run_dates, expected_rows = write_interleaved_loads(tmp_path / "loads", 5)
    table.write_dates(run_dates, spark.read.parquet(str(tmp_path / "loads")))
    assert spark.conf.get(MAX_WRITERS_CONF) == "2"
    assert collect_sorted_rows(table.read_dates(run_dates)) == expected_rows


def test_stream_stages_multiple_dates_without_sort(plain_lake, tmp_path):
    run_dates, expected_rows = write_interleaved_loads(tmp_path / "inbox", 5)
    job = StagedOrders(plain_lake, {"orders": str(tmp_path / "inbox")})
    job.drain()
    assert int(plain_lake.spark.conf.get(MAX_WRITERS_CONF)) > len(run_dates)
    assert (
        collect_sorted_rows(job.read(), *EXPORT_SCHEMAS["order_snapshots"].names)
        == expected_rows
    )
