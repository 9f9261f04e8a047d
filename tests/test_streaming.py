"""Tests for streaming jobs: per-batch results, batch replay and the bronze arrival watcher."""

import json
from datetime import date
from pathlib import Path
from uuid import uuid4

import pytest

from orecart.errors import ConfigError
from orecart.plans.backfill import summarize_checks
from orecart.plans.ingest import ingest_tables
from orecart.streaming.arrivals import ArrivalWatcher
from orecart.streaming.gold import (
    GOLD_STREAMS,
    CustomerSegments,
    DailySales,
    FirstDayOrders,
    OrderSessions,
    OrderWindows,
)
from orecart.streaming.job import STATE_SETTINGS
from orecart.streaming.silver import SILVER_STREAMS, CurrentUsers, StagedOrders
from orecart.tables import ORDERS_TABLE, USERS_TABLE
from tests.support import (
    EXPORT_SCHEMAS,
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    at,
    files_in,
    loaded,
    make_order,
    make_orders_df,
    collect_sorted_rows,
    make_shop_source,
    user,
    write_parquet,
)


@pytest.fixture
def arrive(lake, tmp_path):
    """Return a helper that writes rows to the input directories and processes them with a new job instance."""
    input_dirs = {name: tmp_path / name for name in ("users", "orders")}

    def run_job(job_cls, users=(), orders=()):
        for name, rows in (("users", users), ("orders", orders)):
            input_dirs[name].mkdir(exist_ok=True)
            if rows:
                write_parquet(
                    input_dirs[name] / f"{uuid4().hex}.parquet",
                    EXPORT_SCHEMAS[f"{name[:-1]}_increments"],
                    rows,
                )
        job = job_cls(lake, {name: str(path) for name, path in input_dirs.items()})
        job.drain()
        return job

    return run_job


def delete_last_checkpoint_commit(lake):
    """Simulate each stream crashing after writing a batch but before committing it to the checkpoint."""
    commit_dirs = list(Path(lake.root).glob("**/progress/*/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_commit = max(commit_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("kind", [*SILVER_STREAMS, *GOLD_STREAMS])
def test_batch_replay_after_failure_is_idempotent(arrive, lake, kind):
    arrive(
        kind,
        loaded(MONDAY, user(1, signup="2026-08-03 08:00")),
        loaded(MONDAY, make_order(1), make_order(2, 2)),
    )
    job = arrive(
        kind,
        loaded(TUESDAY, user(2, signup="2026-08-03 08:00")),
        loaded(TUESDAY, make_order(1, 2), make_order(3)),
    )
    expected = collect_sorted_rows(job.read())
    delete_last_checkpoint_commit(lake)
    assert expected and collect_sorted_rows(arrive(kind).read()) == expected


def test_staged_rows_are_partitioned_by_run_date(arrive):
    job = arrive(StagedOrders, orders=loaded(date(2026, 6, 1), make_order(1)))
    assert all(
        "/year=2026/month=06/day=01/" in path for path in job.read().inputFiles()
    )


def test_stale_load_does_not_overwrite_newer_user_record(spark, arrive):
    arrive(CurrentUsers, users=loaded(TUESDAY, user(1, "New"), user(None, "Nobody")))
    job = arrive(CurrentUsers, users=loaded(MONDAY, user(1, "Old"), user(2, "Old")))
    assert collect_sorted_rows(job.read(), "user_id", "full_name") == [
        (1, "New"),
        (2, "Old"),
    ]
    assert collect_sorted_rows(spark.read.parquet(job.rejects_path), "full_name") == [
        ("Nobody",)
    ]


def test_order_and_buyer_counts_are_deduplicated_across_batches(arrive, lake):
    metric_columns = "total_orders", "unique_buyers", "total_revenue"
    assert collect_sorted_rows(
        arrive(DailySales, orders=loaded(MONDAY, make_order(1))).read(), *metric_columns
    ) == [(1, 1, 10.0)]
    assert collect_sorted_rows(
        arrive(DailySales, orders=loaded(MONDAY, make_order(1), make_order(2))).read(),
        *metric_columns,
    ) == [(2, 1, 30.0)]
    delete_last_checkpoint_commit(lake)
    assert collect_sorted_rows(
        arrive(DailySales, orders=loaded(MONDAY, make_order(2, 2))).read(),
        *metric_columns,
    ) == [(2, 2, 40.0)]


def test_uses_rocksdb_state_store_and_restores_session_config(spark, arrive, lake):
    arrive(OrderWindows, orders=loaded(MONDAY, make_order(1)))
    checkpoint_conf = json.loads(
        next(Path(lake.root).glob("**/offsets/0")).read_text().splitlines()[1]
    )["conf"]
    assert "RocksDB" in checkpoint_conf["spark.sql.streaming.stateStore.providerClass"]
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)


def test_buyer_is_removed_when_only_order_is_reassigned(arrive):
    arrive(CustomerSegments, orders=loaded(TUESDAY, make_order(1, 1, amount="300.00")))
    arrive(CustomerSegments, orders=loaded(WEDNESDAY, make_order(1, 2, "cancelled")))
    job = arrive(CustomerSegments, orders=loaded(MONDAY, make_order(1, 3)))
    assert collect_sorted_rows(job.read()) == [(2, 1, 0, 0.0, "Inactive")]


def test_late_order_merges_two_sessions_without_stale_rows(arrive):
    def sessionize_orders(*times):
        orders = loaded(
            MONDAY, *(make_order(1, created=f"2026-08-03 {time}") for time in times)
        )
        return collect_sorted_rows(
            arrive(OrderSessions, orders=orders).read(), "session_start", "order_rows"
        )

    assert len(sessionize_orders("09:00", "10:00", "10:30:00.000001")) == 3
    assert sessionize_orders("09:30", "08:45") == [
        (at("2026-08-03 08:45"), 4),
        (at("2026-08-03 10:30:00.000001"), 1),
    ]


@pytest.mark.parametrize("arrivals", [("orders", "users"), ("users", "orders")])
def test_orders_join_users_regardless_of_arrival_order(arrive, arrivals):
    times = [
        "2026-08-01 09:59:59",
        "2026-08-01 10:00",
        "2026-08-02 09:59:59.999999",
        "2026-08-02 10:00",
    ]
    rows_by_table = {
        "orders": loaded(
            MONDAY, *(make_order(n, created=time) for n, time in enumerate(times))
        ),
        "users": loaded(MONDAY, user(1, signup="2026-08-01 10:00")),
    }
    for table in arrivals:
        job = arrive(FirstDayOrders, **{table: rows_by_table[table]})
    assert collect_sorted_rows(job.read(), "order_id", "delay_seconds") == [
        (1, 0.0),
        (2, 86399.999999),
    ]


def test_lanes_setting_cannot_change_after_first_start(lake, tmp_path):
    input_dirs = dict.fromkeys(["users", "orders"], str(tmp_path))
    FirstDayOrders(lake, input_dirs, lanes=32).writers()
    assert FirstDayOrders(lake, input_dirs).lanes == 32
    with pytest.raises(ConfigError, match="lane"):
        FirstDayOrders(lake, input_dirs, lanes=64)


def test_failed_date_is_reported_and_does_not_block_later_dates(spark, lake):
    source = make_shop_source(spark, [user(1)], [make_order(1)])
    watcher = ArrivalWatcher(lake)
    ingest_tables(lake, source, MONDAY)
    lake.bronze("orders").write(MONDAY, source.tables["orders"].drop("user_id"))
    watcher.drain()
    ingest_tables(lake, source, TUESDAY)
    watcher.drain()
    assert collect_sorted_rows(watcher.read(), "snapshot_date", "state") == [
        (MONDAY, "failed"),
        (TUESDAY, "built"),
    ]
    assert set(
        collect_sorted_rows(summarize_checks(lake), "snapshot_date", "state")
    ) == {(MONDAY, "not_built"), (TUESDAY, "passed")}
    assert "missing column(s) user_id" in watcher.failures()[MONDAY]

    ingest_tables(lake, source, MONDAY)
    watcher.drain()
    assert watcher.failures() == {} and set(
        collect_sorted_rows(summarize_checks(lake), "state")
    ) == {("passed",)}


def test_watcher_waits_for_both_inputs_and_rebuilds_reingested_dates(spark, lake):
    def run_watcher():
        watcher = ArrivalWatcher(lake)
        watcher.drain()
        return collect_sorted_rows(watcher.read())

    source = make_shop_source(spark, [user(1)], [make_order(1)])
    assert run_watcher() == []
    ingest_tables(lake, source, MONDAY, [USERS_TABLE])
    ingest_tables(lake, source, TUESDAY, [ORDERS_TABLE])
    lake.bronze("orders").write_unmarked(MONDAY, make_orders_df(spark, [make_order(1)]))
    waiting_row = (TUESDAY, "waiting_users", None, None, None)
    assert run_watcher() == [(MONDAY, "waiting_orders", None, None, None), waiting_row]

    ingest_tables(lake, source, MONDAY, [ORDERS_TABLE])
    assert run_watcher() == [(MONDAY, "built", 1, 1, 10.0), waiting_row]
    files_before = files_in(lake.root)
    run_watcher()
    assert files_in(lake.root) == files_before

    ingest_tables(lake, make_shop_source(spark), MONDAY, [ORDERS_TABLE])
    assert run_watcher() == [(MONDAY, "built", 1, 0, 0.0), waiting_row]
