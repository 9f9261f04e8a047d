"""Slowly changing dimension (SCD Type 2): every version of a row with its validity period.

A version lasts while the key is present with equal values on consecutive run dates. ``valid_to`` is
exclusive, and null for the current version. The input always has one row per key and run date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from orecart.operators.compare import any_field_changed, join_old_and_new
from orecart.operators.latest import latest_per_key
from orecart.schemas import SNAPSHOT_DATE
from orecart.session import create_local_df
from orecart.sources.keyed import KeyedTable
from orecart.sources.lake import SILVER, Lake
from orecart.tables import TableSpec


def build_versions(
    snapshots: DataFrame, table: TableSpec, days: Sequence[date]
) -> DataFrame:
    """Build SCD Type 2 versions from ``snapshots`` for the sorted ``days``. Each key's window has one row per date."""
    value_cols = table.value_columns(snapshots.columns)
    next_dates = create_local_df(
        snapshots.sparkSession,
        zip(days, [*days[1:], None]),
        f"{SNAPSHOT_DATE} date, _next date",
    )
    # Safe to broadcast: one row per run date.
    with_next_date = snapshots.join(broadcast(next_dates), SNAPSHOT_DATE)

    key_window = Window.partitionBy(table.key).orderBy(SNAPSHOT_DATE)
    expected = lag(struct(col("_next").alias(SNAPSHOT_DATE), *value_cols)).over(
        key_window
    )
    with_start_flag = with_next_date.withColumn(
        "_starts", ~expected.eqNullSafe(struct(SNAPSHOT_DATE, *value_cols))
    )
    versioned = with_start_flag.withColumn(
        "version_no", count_if("_starts").over(key_window)
    )
    periods = versioned.groupBy(table.key, "version_no", *value_cols).agg(
        F.min(SNAPSHOT_DATE).alias("valid_from"),
        max_by("_next", SNAPSHOT_DATE).alias("valid_to"),
    )
    is_current = isnull("valid_to").alias("is_current")
    return periods.select(
        table.key, *value_cols, "valid_from", "valid_to", is_current, "version_no"
    )


class VersionHistory:
    """The stored SCD Type 2 history of a table, extended one run date at a time in chronological order."""

    def __init__(self, lake: Lake, table: TableSpec):
        self.table = table
        path = lake.table_path(SILVER, f"{table.name}_versions")
        self.stored = KeyedTable(lake.spark, path, [table.key, "valid_from"])

    def read(self) -> DataFrame:
        """Return all stored versions, with ``valid_from``, ``valid_to``, ``is_current`` and ``version_no``."""
        return self.stored.read()

    def uncovered(self, days: Sequence[date]) -> list[date]:
        """Return the dates in ``days`` that are after the last merged date."""
        head = self.stored.head()
        return [day for day in days if head is None or day.toordinal() > head.batch]

    def forget_from(self, day: date) -> None:
        """Roll back the history to its state before ``day`` was merged."""
        if self.uncovered([day]):
            return
        valid_to = when(col("valid_to") < day, col("valid_to"))
        prior_versions = self.read().filter(col("valid_from") < day)
        reopened = prior_versions.withColumns(
            {"valid_to": valid_to, "is_current": valid_to.isNull()}
        )
        self.stored.replace(reopened, day.toordinal() - 1)

    def extend(self, snapshots: DataFrame, days: Sequence[date]) -> None:
        """Add the sorted ``days``: in a single job on the initial load, otherwise with one merge per date."""
        if self.stored.head() is None:
            self.stored.upsert(
                build_versions(snapshots, self.table, days),
                days[-1].toordinal() if days else None,
            )
        for day in self.uncovered(days):
            self.merge(snapshots, day)

    def merge(self, snapshots: DataFrame, day: date) -> None:
        """Close the versions that end on ``day`` and insert those that begin. The merge is idempotent."""
        if self.stored.head() is None:
            self.extend(snapshots, [day])
            return
        key = self.table.key
        value_cols = self.table.value_columns(snapshots.columns)
        snapshot = snapshots.filter(col(SNAPSHOT_DATE) == day).select(key, *value_cols)
        joined = join_old_and_new(
            latest_per_key(self.read(), [key], ["valid_from"]), snapshot, key
        )

        is_current = coalesce("old.is_current", lit(False))
        in_snapshot = isnotnull("new")
        closed_version = (
            col("old")
            .withField("valid_to", lit(day))
            .withField("is_current", lit(False))
        )
        new_version = (
            col("new")
            .withField("valid_from", lit(day))
            .withField("valid_to", lit(None).cast("date"))
            .withField("is_current", lit(True))
            .withField("version_no", coalesce("old.version_no", lit(0)) + 1)
        )
        changed = joined.filter(
            ~(is_current & in_snapshot) | any_field_changed(value_cols)
        )
        versions = array_compact(array(when(is_current, closed_version), new_version))
        self.stored.upsert(changed.select(key, inline(versions)), day.toordinal())
