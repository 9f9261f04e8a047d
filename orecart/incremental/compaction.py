"""Compact old incremental loads into one base load, so that rebuilding the current table scans less data.

The base is stored in a separate table; the original bronze table is never modified. Readers use the base
only while it is complete and its input loads have not been overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from orecart.errors import ChecksFailed
from orecart.operators.latest import fold_loads, filter_null_key_rows
from orecart.schemas import SNAPSHOT_DATE, SOURCE_SCHEMAS
from orecart.session import map_concurrently
from orecart.sources.lake import DatedTable, Lake
from orecart.tables import TableSpec

LOADED_ON = "loaded_on"


def compact_loads(lake: Lake, table: TableSpec, cutoff: date) -> bool:
    """Compact the loads through ``cutoff`` into the latest version of each key plus all null-key rows.

    Reuses an earlier base if available. The new base is published only after validating that it has every key.

    Returns:
        True if a new base was written, False if there was nothing to compact.
    """
    input_ids = _load_ids(lake, table, cutoff)
    if not input_ids or _find_latest_valid_base(lake, table, cutoff) == cutoff:
        return False
    loads = read_loads(lake, table, cutoff)
    base_table = _compacted_table(lake, table)
    written = base_table.write_unmarked(
        cutoff, fold_loads(loads, table).withColumnRenamed(SNAPSHOT_DATE, LOADED_ON)
    )

    keys = loads.select(table.key)
    expected_keys = (
        keys.dropna().distinct().unionByName(filter_null_key_rows(keys, table))
    )
    before, after = map_concurrently(
        lake.spark, lambda rows: _fingerprint(rows, table), [expected_keys, written]
    )
    if before != after:
        raise ChecksFailed(
            f"compacting {table.name} through {cutoff} changed its keys: {before} became {after}"
        )
    base_table.mark_complete(cutoff, written.schema, {"inputs": input_ids})
    return True


def read_compacted(
    lake: Lake,
    table: TableSpec,
    as_of: date | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the latest valid base and all subsequent loads through ``as_of``.

    ``snapshot_date`` is the row's partition date and ``loaded_on`` is the date this version was first loaded.
    """
    bronze = lake.bronze(table.name)
    cutoff = _find_latest_valid_base(lake, table, as_of)
    uncompacted_dates = [
        day for day in bronze.dates(end=as_of) if cutoff is None or day > cutoff
    ]
    schema = SOURCE_SCHEMAS.get(table.name)

    def read_uncompacted() -> DataFrame:
        return bronze.read_dates(uncompacted_dates, columns, schema).withColumn(
            LOADED_ON, col(SNAPSHOT_DATE)
        )

    if cutoff is None:
        return read_uncompacted()
    base = _compacted_table(lake, table).read_dates(
        [cutoff], None if columns is None else [*columns, LOADED_ON], schema
    )
    return (
        base.unionByName(read_uncompacted(), allowMissingColumns=True)
        if uncompacted_dates
        else base
    )


def read_loads(
    lake: Lake,
    table: TableSpec,
    as_of: date | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the minimal stored rows needed to rebuild the current table as of ``as_of``, each with its load date."""
    rows = read_compacted(lake, table, as_of, columns)
    return rows.drop(SNAPSHOT_DATE).withColumnRenamed(LOADED_ON, SNAPSHOT_DATE)


def _compacted_table(lake: Lake, table: TableSpec) -> DatedTable:
    return lake.bronze(f"{table.name}_compacted")


def _load_ids(lake: Lake, table: TableSpec, cutoff: date) -> list[str]:
    return [
        receipt.write_id
        for receipt in lake.bronze(table.name).receipts(end=cutoff).values()
    ]


def _find_latest_valid_base(
    lake: Lake, table: TableSpec, as_of: date | None
) -> date | None:
    for cutoff, receipt in reversed(
        _compacted_table(lake, table).receipts(end=as_of).items()
    ):
        if receipt.notes.get("inputs") == _load_ids(lake, table, cutoff):
            return cutoff
    return None


def _fingerprint(rows: DataFrame, table: TableSpec) -> Row:
    checksum = bit_xor(xxhash64(table.key)).alias("checksum")
    return rows.agg(
        count("*").alias("rows"), count(table.key).alias("keys"), checksum
    ).first()
