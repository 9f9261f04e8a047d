"""Tests for expiring date partitions past their retention period."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from orecart.errors import ConfigError
from orecart.plans.backfill import backfill
from orecart.plans.ingest import ingest_history
from orecart.plans.retention import expire_dates, leftovers
from orecart.plans.status import lake_status
from orecart.quality.verdicts import GateResults
from orecart.sources.files import FileSystem
from orecart.sources.lake import Lake
from orecart.sources.object_store import ObjectStoreLake
from tests.support import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    files_in,
    make_order,
    make_orders_df,
    user,
    make_users_df,
)

DAYS = [MONDAY, TUESDAY, WEDNESDAY]


@pytest.fixture(params=[Lake, ObjectStoreLake])
def built(request, spark, tmp_path):
    lake = request.param(spark, str(tmp_path / "lake"))
    users, orders = ([(*row, day) for day in DAYS] for row in (user(1), make_order(1)))
    ingest_history(
        lake,
        {"users": make_users_df(spark, users), "orders": make_orders_df(spark, orders)},
    )
    backfill(lake, test=False)
    return lake


def test_retention_applies_per_layer_and_resumes_after_failure(built, monkeypatch):
    retention = {"silver": 1, "gold": 2}
    files_before = files_in(built.root)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "remove_own", lambda *args: 1 / 0)
        expire_dates(built, THURSDAY, retention)

    assert len(expire_dates(built, THURSDAY, retention)) == 6
    assert expire_dates(built, THURSDAY, retention) == leftovers(built) == []
    tables = built.bronze("users"), built.silver("stg_users"), built.gold("dim_users")
    assert [table.folder_dates() for table in tables] == [DAYS, DAYS[2:], DAYS[1:]]
    assert files_in(built.root).items() <= files_before.items()


def test_served_date_is_retained_and_files_from_other_runs_are_only_listed(
    spark, built, tmp_path
):
    lake = type(built)(spark, shutil.copytree(built.root, str(tmp_path / "inherited")))
    GateResults(lake).record(WEDNESDAY, ["user_exists"])
    data_files = set(Path(lake.root).rglob("*.parquet"))

    assert expire_dates(lake, date(2030, 1, 1), {"gold": 0}) == [
        ("dim_users", MONDAY),
        ("fct_daily_sales", MONDAY),
    ]
    assert expire_dates(lake, date(2030, 1, 1), {"gold": 0}) == []
    assert (
        lake.gold("dim_users").dates() == DAYS[1:]
        and lake_status(lake)[MONDAY]["dim_users"] == "expired"
    )
    assert leftovers(lake) == [
        lake.gold(name).path(MONDAY) for name in ("dim_users", "fct_daily_sales")
    ]
    assert set(Path(lake.root).rglob("*.parquet")) == data_files


@pytest.mark.parametrize("retention", [{"bronze": 30}, {"silver": -1}])
def test_rejects_bronze_or_negative_retention(lake, retention):
    with pytest.raises(ConfigError):
        expire_dates(lake, THURSDAY, retention)
