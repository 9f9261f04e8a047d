"""Read the history of a table with schema drift.

Spark's schema merging fails when a column changes type, so date partitions are grouped by
file schema and each group is cast separately.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from orecart.functions.conversion import cast_lossless, raise_on_failed_cast
from orecart.schemas import SNAPSHOT_DATE, with_run_date
from orecart.session import map_concurrently, create_local_df, union_by_name
from orecart.sources.lake import DatedTable

log = logging.getLogger(__name__)


class ColumnChange(NamedTuple):
    """How a column in one date partition differs from the target schema: missing, added or retyped."""

    snapshot_date: date
    column_name: str
    change: str
    stored_type: str | None


class ConformedHistory(NamedTuple):
    """Rows from multiple dates conformed to one schema, with the schema differences that were found."""

    rows: DataFrame
    changes: list[ColumnChange]


def read_conformed(
    table: DatedTable, target_schema: StructType, days: Sequence[date] | None = None
) -> ConformedHistory:
    """Read ``days`` (default: all) as ``target_schema`` plus ``snapshot_date``, and report the schema differences.

    Columns are matched by name. Missing columns are filled with nulls and extra columns are dropped.
    The read fails if a value cannot be cast losslessly to its target type.
    """
    days = table.dates() if days is None else days
    for day in days:
        table.require(day)
    file_schemas = dict(
        zip(days, map_concurrently(table.spark, table.file_schema, days))
    )
    changes = [
        change
        for day, schema in file_schemas.items()
        for change in _changes(day, schema, target_schema)
    ]
    for change in changes:
        log.info(
            "%s on %s: column %s is %s",
            table.name,
            change.snapshot_date,
            change.column_name,
            change.change,
        )

    conformed_dfs = [
        scan.select(
            *(_conform_column(scan, column) for column in target_schema), SNAPSHOT_DATE
        )
        for scan in table.scans(file_schemas)
    ]
    empty_df = create_local_df(table.spark, [], with_run_date(target_schema))
    return ConformedHistory(union_by_name([empty_df, *conformed_dfs]), changes)


def _changes(
    day: date, file_schema: StructType, target_schema: StructType
) -> list[ColumnChange]:
    stored_types = {
        column.name: column.dataType.simpleString() for column in file_schema
    }
    changes = [
        ColumnChange(
            day,
            column.name,
            "retyped" if column.name in stored_types else "missing",
            stored_types.get(column.name),
        )
        for column in target_schema
        if stored_types.get(column.name) != column.dataType.simpleString()
    ]
    added_columns = [name for name in stored_types if name not in target_schema.names]
    return changes + [
        ColumnChange(day, name, "added", stored_types[name]) for name in added_columns
    ]


def _conform_column(df: DataFrame, target_field: StructField) -> Column:
    if target_field.name not in df.columns:
        return lit(None).cast(target_field.dataType).alias(target_field.name)
    if df.schema[target_field.name].dataType == target_field.dataType:
        return col(target_field.name)
    return raise_on_failed_cast(
        col(target_field.name), cast_lossless(df, target_field), target_field
    ).alias(target_field.name)
