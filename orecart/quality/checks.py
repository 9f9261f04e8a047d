"""Declarative data quality checks, with all failures counted in a single query plan.

Nulls fail only ``not_null``, so each bad value is reported once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from orecart.functions.sales import zero_if_null
from orecart.schemas import SNAPSHOT_DATE
from orecart.session import create_dates_df, union_by_name


@dataclass(frozen=True)
class Check(ABC):
    """A check on a single column. Subclasses define the failure count for each distinct value."""

    layer: str
    table: str
    column: str

    name = "check"
    # Whether the check compares across rows, which requires grouping the column by value first.
    compares_rows = False

    @property
    def tables(self) -> set[str]:
        """The tables that the check reads."""
        return {self.table}

    @property
    def tested(self) -> tuple[str, str]:
        """The table and the column under test."""
        return self.table, self.column

    @property
    def counted(self) -> dict[tuple[str, str], str]:
        """The name of the per-value row count column for each (table, column) that the check reads."""
        return {self.tested: "count"}

    @abstractmethod
    def failures(self, value: Column, row_count: Column) -> Column:
        """Return the failure count for a ``value`` that occurs in ``row_count`` rows, or null if it passes."""

    def prepare(
        self, values_df: DataFrame, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Add any data that :meth:`failures` needs from other tables to ``values_df`` before aggregation."""
        return values_df


class NotNull(Check):
    """Counts the rows with a null value."""

    name = "not_null"

    def failures(self, value: Column, row_count: Column) -> Column:
        return when(value.isNull(), row_count)


class Unique(Check):
    """Counts the values that occur more than once."""

    name = "unique"
    compares_rows = True

    def failures(self, value: Column, row_count: Column) -> Column:
        return when(value.isNotNull() & (row_count > 1), 1)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts the rows whose value is not in ``accepted``."""

    accepted: tuple

    name = "accepted_values"

    def failures(self, value: Column, row_count: Column) -> Column:
        return when(~value.isin(*self.accepted), row_count)


@dataclass(frozen=True)
class Relationship(Check):
    """Counts the rows whose foreign key has no match in the parent table on the same run date."""

    parent_table: str
    parent_column: str

    name = "relationships"
    compares_rows = True

    @property
    def tables(self) -> set[str]:
        return {self.table, self.parent_table}

    @property
    def _found(self) -> str:
        return f"in_{self.parent_table}_{self.parent_column}"

    @property
    def counted(self) -> dict[tuple[str, str], str]:
        return super().counted | {(self.parent_table, self.parent_column): self._found}

    def prepare(
        self, values_df: DataFrame, tables: Mapping[str, DataFrame]
    ) -> DataFrame:
        parent_keys = tables[self.parent_table].select(
            SNAPSHOT_DATE, col(self.parent_column).alias("value")
        )
        return union_by_name([values_df, parent_keys.withColumn(self._found, lit(1))])

    def failures(self, value: Column, row_count: Column) -> Column:
        return when(value.isNotNull() & col(self._found).isNull(), row_count)


def run_checks(
    checks: Sequence[Check], tables: Mapping[str, DataFrame], days: Sequence[date]
) -> DataFrame:
    """Return one row per run date and check, with its number of ``failures`` and whether it ``passed``.

    Checks on the same column share one scan, and a relationship check shares its scan with the checks on both its
    columns. Cross-row checks aggregate by value, so even a heavily skewed value shuffles only one row per task.

    Args:
        tables: The tables under test and their parents, keyed by name. Each must have ``snapshot_date``.
        days: The run dates to report. A date without rows passes every check.
    """
    checks_by_alias = {f"failures_{index}": check for index, check in enumerate(checks)}
    scan_groups = defaultdict(dict)
    for alias, check in checks_by_alias.items():
        scan_groups[_find_primary_check(check, checks, tables)][alias] = check
    failure_dfs = [
        _count_column_failures(tables, primary_check, group)
        for primary_check, group in scan_groups.items()
    ]

    totals = (
        union_by_name(
            [create_dates_df(failure_dfs[0].sparkSession, days), *failure_dfs]
        )
        .filter(col(SNAPSHOT_DATE).isin(*days))
        .groupBy(SNAPSHOT_DATE)
        .agg(*(zero_if_null(F.sum(alias)).alias(alias) for alias in checks_by_alias))
    )
    results = array(
        *(_result_struct(check, col(alias)) for alias, check in checks_by_alias.items())
    )
    return totals.select(SNAPSHOT_DATE, inline(results)).withColumn(
        "passed", col("failures") == 0
    )


def _find_primary_check(
    check: Check, checks: Sequence[Check], tables: Mapping[str, DataFrame]
) -> Check:
    """Return the check in ``checks`` whose scan is used to evaluate ``check``.

    A column that needs no grouping shares the scan of a relationship check on its table, whose values repeat. It
    never shares the scan of a unique column, where an extra aggregate would cost memory for every row.
    """
    if isinstance(check, Relationship):
        return check
    column_checks = [
        other
        for other in checks
        if other.tested == check.tested and not isinstance(other, Relationship)
    ]
    needs_grouping = any(other.compares_rows for other in column_checks)
    for relationship in (other for other in checks if isinstance(other, Relationship)):
        # Columns of different types are coerced to a common type, which can make distinct values equal.
        types_match = (
            len(
                {
                    tables[table].select(column).dtypes[0][1]
                    for table, column in relationship.counted
                }
            )
            == 1
        )
        if types_match and (
            check.tested in relationship.counted
            or (check.table == relationship.table and not needs_grouping)
        ):
            return relationship
    return column_checks[0]


def _count_column_failures(
    tables: Mapping[str, DataFrame], primary_check: Check, checks: dict[str, Check]
) -> DataFrame:
    """Return partial failure counts from the scan of ``primary_check``, with one column to sum per check."""
    value_checks = {
        alias: check
        for alias, check in checks.items()
        if check.tested in primary_check.counted
    }
    row_checks = {
        alias: check for alias, check in checks.items() if alias not in value_checks
    }
    values_df = tables[primary_check.table].select(
        SNAPSHOT_DATE,
        col(primary_check.column).alias("value"),
        lit(1).alias("count"),
        *(
            check.failures(col(check.column), lit(1)).alias(alias)
            for alias, check in row_checks.items()
        ),
    )
    for check in checks.values():
        values_df = check.prepare(values_df, tables)
    if any(check.compares_rows for check in checks.values()):
        values_df = values_df.groupBy(SNAPSHOT_DATE, "value").agg(
            *(F.sum(name).alias(name) for name in values_df.columns[2:])
        )

    def count_failures(check: Check) -> Column:
        row_count = col(primary_check.counted[check.tested])
        return when(row_count.isNotNull(), check.failures(col("value"), row_count))

    failure_counts = (
        count_failures(check).alias(alias) for alias, check in value_checks.items()
    )
    return values_df.select(SNAPSHOT_DATE, *failure_counts, *row_checks).dropna(
        how="all", subset=list(checks)
    )


def _result_struct(check: Check, failures: Column) -> Column:
    labels = {
        "layer": check.layer,
        "table_name": check.table,
        "column_name": check.column,
        "check_name": check.name,
    }
    return struct(
        *(lit(value).alias(name) for name, value in labels.items()),
        failures.alias("failures"),
    )
