"""Tests for reading archived loads in place as bronze tables."""

from pathlib import Path

import pytest

from orecart.errors import ConfigError, MissingSnapshot
from orecart.history.erasure import erase_deleted_accounts
from orecart.plans.backfill import backfill
from orecart.plans.totals import sales_totals
from orecart.sources.archive import with_earlier_loads
from tests.support import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    loaded,
    make_order,
    make_orders_df,
    collect_sorted_rows,
    user,
    make_users_df,
)


@pytest.fixture
def archived(spark, lake):
    users = loaded(MONDAY, user(1)) + loaded(TUESDAY, user(1))
    orders = (
        loaded(MONDAY, make_order(1))
        + loaded(TUESDAY, make_order(1), make_order(2))
        + loaded(WEDNESDAY, make_order(3))
    )
    return with_earlier_loads(
        lake,
        {"users": make_users_df(spark, users), "orders": make_orders_df(spark, orders)},
    )


def test_backfill_reads_archive_without_copying(archived):
    report = backfill(archived)
    assert (report.built, report.waiting) == ([MONDAY, TUESDAY], {WEDNESDAY: ["users"]})
    assert collect_sorted_rows(sales_totals(archived, report.built)) == [
        (MONDAY, 1, 1, 1, 10.0),
        (TUESDAY, 2, 2, 1, 20.0),
    ]
    assert not Path(archived.layer_root("bronze")).exists()

    archived.bronze("orders").write(
        TUESDAY, make_orders_df(archived.spark, [make_order(7)])
    )
    assert backfill(archived).built == [TUESDAY]


def test_ingested_partitions_override_archived_partitions(spark, archived):
    table = archived.bronze("orders")
    table.write(TUESDAY, make_orders_df(spark, []))
    table.write(THURSDAY, make_orders_df(spark, [make_order(4)]))
    table.write_unmarked(WEDNESDAY, make_orders_df(spark, [make_order(9)]))
    assert table.dates() == [MONDAY, TUESDAY, THURSDAY]
    assert collect_sorted_rows(
        table.read_dates(table.dates()), "order_id", "snapshot_date"
    ) == [(1, MONDAY), (4, THURSDAY)]
    assert collect_sorted_rows(table.read(MONDAY)) == [make_order(1)]
    with pytest.raises(MissingSnapshot):
        table.read(WEDNESDAY)


def test_erasure_rejects_lake_with_archives(spark, archived):
    with pytest.raises(ConfigError, match="archives"):
        erase_deleted_accounts(archived, make_users_df(spark, []))
