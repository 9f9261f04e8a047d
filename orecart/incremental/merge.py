"""Silver current-state tables, maintained by upserting the latest version of each source row.

A merge diffs the incoming rows against the stored rows and commits the changes. Before the commit, a gold table can
read the pending row-level deltas in order to recompute only the affected rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, stack, when
from pyspark.sql.types import LongType, StringType

from orecart.operators.compare import any_field_changed, fields, join_old_and_new
from orecart.operators.latest import (
    filter_null_key_rows,
    get_latest_versions,
    find_newer_versions,
)
from orecart.operators.skew import salted_join
from orecart.schemas import SNAPSHOT_DATE, SOURCE_SCHEMAS, extend_schema, with_run_date
from orecart.session import union_by_name, run_concurrently
from orecart.sources.keyed import REMOVED, KeyedTable
from orecart.sources.lake import SILVER, Lake, run_dates
from orecart.sources.ranged import RangeFilter
from orecart.sources.scratch import materialize
from orecart.tables import TableSpec

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"


class CurrentTable:
    """A table with one row per key: the source columns, ``snapshot_date``, and the last merge's number and ``action``.

    Rows removed from the source are soft-deleted: they get the action ``deleted`` and retain their last values.
    Rows with a null key cannot be merged and are quarantined by date.
    """

    def __init__(self, lake: Lake, table: TableSpec):
        name = f"current_{table.name}"
        self.lake = lake
        self.table = table
        self.schema = SOURCE_SCHEMAS[table.name]
        sort_cols = [table.key, table.time_column, "user_id"]
        self.stored = KeyedTable(
            lake.spark, lake.table_path(SILVER, name), [table.key], ordered_by=sort_cols
        )
        self.rejects = lake.quarantine(name)

    def merge_of_loads(self, loads: DataFrame, load_date: date) -> Merge:
        """Build an upsert of rows loaded through ``load_date``. The rows must include ``snapshot_date``."""
        return IncrementalMerge(self, loads, load_date)

    def merge_of_bronze(
        self, load_dates: Sequence[date], applied_dates: Sequence[date]
    ) -> Merge:
        """Build a merge of the bronze loads for ``load_dates``, first retracting any also in ``applied_dates``."""
        return BronzeMerge(
            self, self.loads_of(load_dates), max(load_dates), load_dates, applied_dates
        )

    def merge_of_extract(self, extract: DataFrame, run_date: date) -> Merge:
        """Build a merge that reconciles the table with a full ``extract``."""
        return FullExtractMerge(
            self, extract.withColumn(SNAPSHOT_DATE, lit(run_date)), run_date
        )

    def loads_of(self, load_dates: Sequence[date]) -> DataFrame:
        """Read the bronze partitions for ``load_dates``."""
        return self.lake.bronze(self.table.name).read_dates(
            load_dates, self.schema.names, self.schema
        )

    def outcome(self, merge_no: int, otherwise: str) -> DataFrame:
        """Return all rows with the ``action`` from merge ``merge_no``, or ``otherwise`` if not last written by it."""
        action = when(col("merge_no") == merge_no, col("action")).otherwise(otherwise)
        return self.stored.read().withColumn("action", action).drop("merge_no")

    def source_rows(self, range_filter: RangeFilter | None = None) -> DataFrame:
        """Return the known state of the source table: non-deleted rows plus quarantined null-key rows.

        Args:
            range_filter: Pruning hint. Rows outside the range may be omitted.
        """
        schema = extend_schema(
            with_run_date(self.schema), action=StringType(), merge_no=LongType()
        )
        active_df = (
            self.stored.read(schema, range_filter)
            .filter(col("action") != DELETED)
            .select(*self.schema.names)
        )
        return self.with_rejects(
            active_df, self.rejects.dates(start=self.last_extract())
        )

    def last_extract(self) -> date:
        """Return the date of the last full extract, whose null-key rows supersede all those quarantined earlier."""
        receipts = self.rejects.receipts()
        return max(
            (day for day, receipt in receipts.items() if receipt.notes.get("is_full")),
            default=date.min,
        )

    def with_rejects(self, df: DataFrame, dates: Sequence[date]) -> DataFrame:
        """Union ``df`` with the null-key rows quarantined on ``dates``."""
        return (
            df.unionByName(self.rejects.read_dates(dates).select(*df.columns))
            if dates
            else df
        )


@dataclass
class Merge(ABC):
    """A pending merge of ``incoming`` rows into ``target`` on ``day``."""

    target: CurrentTable
    incoming: DataFrame
    day: date

    @abstractmethod
    def compare(self, stored: KeyedTable) -> DataFrame:
        """Return the ``old`` and ``new`` structs and the ``action`` for each key that must be written."""

    def commit(self) -> int:
        """Write the changed keys atomically and return the merge number. Committing again changes no rows."""
        stored = self.target.stored
        head = stored.head()
        merge_no = head.version + 1 if head else 0
        changes = self._changes().withColumn("merge_no", lit(merge_no).cast("long"))
        run_concurrently(
            self.incoming.sparkSession,
            lambda: stored.upsert(changes),
            self._write_rejects,
        )
        return merge_no

    def movements(self) -> DataFrame:
        """Return row-level deltas: source rows with ``effect`` 1 if the commit adds them and -1 if it removes them.

        The deltas are materialized and must be requested before the commit.
        """
        target = self.target
        rejected = self._rejected.select(*self.target.schema.names)
        replaced_dates = [
            day
            for day in target.rejects.dates(start=self._last_extract)
            if self._replaces(day)
        ]
        replaced = target.with_rejects(rejected.limit(0), replaced_dates)
        deltas = union_by_name(
            [
                self._moving(),
                self._with_effect(rejected, 1),
                self._with_effect(replaced, -1),
            ]
        )
        return self._with_confirmed(materialize(deltas))

    def _with_confirmed(self, deltas: DataFrame) -> DataFrame:
        """Append any rows with ``effect`` 0. The commit does not affect them, so they need not be materialized."""
        return deltas

    def _moving(self) -> DataFrame:
        """Return the deltas for rows with a non-null key."""
        if self.target.stored.head() is None:
            return self._with_effect(self._changes(), 1)
        table = self.target.table
        columns = self.target.schema.names
        value_cols = table.value_columns(columns)
        added_row = when(col("action") != DELETED, fields("new", value_cols))
        removed_row = when(~_was_absent(), fields("old", value_cols))
        stacked = stack(lit(2), lit(1), added_row, lit(-1), removed_row).alias(
            "effect", "row"
        )
        deltas = (
            self._pairs.filter(~self._is_resent())
            .select(table.key, stacked)
            .filter(isnotnull("row"))
        )
        return deltas.select(table.key, "row.*", "effect").select(*columns, "effect")

    def _is_resent(self) -> Column:
        """Return whether a pair's ``new`` row is an incoming duplicate of the stored values."""
        return col("action") == UNCHANGED

    def _with_effect(self, df: DataFrame, effect: int) -> DataFrame:
        return df.select(*self.target.schema.names, lit(effect).alias("effect"))

    @cached_property
    def _pairs(self) -> DataFrame:
        return materialize(self.compare(self.target.stored))

    @cached_property
    def _last_extract(self) -> date:
        return self.target.last_extract()

    def _changes(self) -> DataFrame:
        table = self.target.table
        if self.target.stored.head() is None:
            return get_latest_versions(self.incoming, table).withColumn(
                "action", lit(INSERTED)
            )
        return self._pairs.select(
            table.key, "new.*", "action", isnull("new").alias(REMOVED)
        )

    def _replaces(self, day: date) -> bool:
        """Return whether this merge supersedes the null-key rows quarantined on ``day``."""
        return self.day == day > self._last_extract

    @cached_property
    def _rejected(self) -> DataFrame:
        rejected = filter_null_key_rows(
            self.incoming, self.target.table
        ).withColumnRenamed(SNAPSHOT_DATE, "loaded_on")
        return rejected.filter(lit(self._replaces(self.day)))

    def _write_rejects(self) -> None:
        if self._replaces(self.day):
            self.target.rejects.write(
                self.day,
                self._rejected,
                {"is_full": isinstance(self, FullExtractMerge)},
            )


class IncrementalMerge(Merge):
    """A merge of incremental loads: newer versions replace stored rows, and missing keys are not treated as deletes."""

    def compare(self, stored: KeyedTable) -> DataFrame:
        # Materialize so that Spark knows the batch size and can avoid shuffling the target table for a small batch.
        latest_df = materialize(get_latest_versions(self.incoming, self.target.table))
        return self._with_action(
            find_newer_versions(
                stored.rows_for(latest_df), latest_df, self.target.table
            )
        )

    def _with_action(self, pairs: DataFrame) -> DataFrame:
        is_changed = any_field_changed(
            self.target.table.value_columns(self.incoming.columns)
        )
        action = (
            when(isnull("new"), DELETED)
            .when(_was_absent(), INSERTED)
            .when(is_changed, UPDATED)
        )
        return pairs.withColumn("action", action.otherwise(UNCHANGED))

    def _with_confirmed(self, deltas: DataFrame) -> DataFrame:
        # An unchanged row still confirms that its date and its buyer are up to date.
        return deltas.unionByName(self._with_effect(self.incoming, 0))


@dataclass
class BronzeMerge(IncrementalMerge):
    """A merge of several bronze partitions, some of which may replace previously applied loads.

    A stored row from a replaced load is overwritten by the latest version now in bronze, or removed if there is none.
    """

    days: Sequence[date]
    applied: Sequence[date]

    def compare(self, stored: KeyedTable) -> DataFrame:
        table = self.target.table
        replaced_dates = [day for day in self.days if day in self.applied]
        if not replaced_dates:
            return super().compare(stored)

        def is_retracted(prefix: str = "") -> Column:
            is_active = col(f"{prefix}action") != DELETED
            return (
                col(f"{prefix}{SNAPSHOT_DATE}").isin(replaced_dates) & is_active
            ).eqNullSafe(True)

        retracted_keys = materialize(
            stored.read().filter(is_retracted()).select(table.key)
        )
        # A key-only row has a null date and ranks last, so it is selected only if bronze has no version of that key.
        versions = [self.incoming, retracted_keys]
        if other_dates := sorted(set(self.applied) - set(self.days)):
            versions.append(
                salted_join(
                    self.target.loads_of(other_dates),
                    retracted_keys,
                    [table.key],
                    "left_semi",
                )
            )
        latest_df = materialize(get_latest_versions(union_by_name(versions), table))
        pairs = find_newer_versions(
            stored.rows_for(latest_df), latest_df, table, withdrawn=is_retracted("old.")
        )
        return self._with_action(
            pairs.withColumn("new", when(isnotnull(f"new.{SNAPSHOT_DATE}"), col("new")))
        )

    def _is_resent(self) -> Column:
        return super()._is_resent() & col(f"new.{SNAPSHOT_DATE}").isin(*self.days)

    def _replaces(self, day: date) -> bool:
        return day in self.days and day > self._last_extract

    @cached_property
    def _rejected(self) -> DataFrame:
        # Materialize because finding these rows requires a scan of the loads and they are read up to three times.
        rejected = filter_null_key_rows(self.incoming, self.target.table).withColumn(
            "loaded_on", col(SNAPSHOT_DATE)
        )
        return materialize(
            rejected.filter(col(SNAPSHOT_DATE).isin(*filter(self._replaces, self.days)))
        )

    def _write_rejects(self) -> None:
        quarantine = self.target.rejects
        rejected = self._rejected
        quarantine.write_dates(
            sorted(
                {
                    *run_dates(rejected),
                    *filter(self._replaces, quarantine.folder_dates()),
                }
            ),
            rejected,
        )


class FullExtractMerge(Merge):
    """A merge of a full extract, which detects the deletes and updates to old rows that incremental loads miss."""

    def compare(self, stored: KeyedTable) -> DataFrame:
        table = self.target.table
        columns = self.incoming.drop(table.key).columns
        is_changed = any_field_changed(table.value_columns(columns))
        is_absent = isnull("new")
        action = (
            when(is_absent, when(~_was_absent(), DELETED))
            .when(_was_absent(), INSERTED)
            .when(is_changed, UPDATED)
        )
        last_values = fields("old", columns).withField(SNAPSHOT_DATE, lit(self.day))
        pairs = join_old_and_new(
            stored.read(), get_latest_versions(self.incoming, table), table.key
        )
        return pairs.withColumns(
            {"action": action, "new": coalesce("new", last_values)}
        ).dropna(subset="action")

    def _replaces(self, day: date) -> bool:
        return self._last_extract <= day <= self.day


def _was_absent() -> Column:
    return isnull("old") | (col("old.action") == DELETED)
