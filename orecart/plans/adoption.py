"""Adopt a bronze layer written by another tool in place, and build the downstream layers from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import product

from orecart.models.legacy import is_loosely_typed
from orecart.plans.backfill import BackfillReport, backfill, find_buildable_dates
from orecart.plans.ingest import adopt_folders
from orecart.plans.screening import stage_legacy_load
from orecart.schemas import SOURCE_SCHEMAS
from orecart.session import map_concurrently
from orecart.sources.lake import Lake, lineage_metadata
from orecart.tables import SHOP_TABLES, TableSpec


def adopt_and_backfill(
    lake: Lake,
    start: date | None = None,
    end: date | None = None,
    tables: Sequence[TableSpec] = SHOP_TABLES,
) -> BackfillReport:
    """Adopt the date partitions in the range, then build and test every date that has both tables.

    Each date is read with the schema of its own files. For a loosely typed full snapshot, rows that cannot
    be cast are quarantined. Adopted files are never modified, and the operation is idempotent.
    """
    map_concurrently(
        lake.spark,
        lambda table: adopt_folders(lake.bronze(table.name), start, end),
        tables,
    )
    stage_legacy_loads(lake, find_buildable_dates(lake, start, end), tables)
    return backfill(lake, start, end, tables=tables)


def stage_legacy_loads(
    lake: Lake, days: Sequence[date], tables: Sequence[TableSpec] = SHOP_TABLES
) -> None:
    """Stage the loosely typed snapshots of ``days`` whose silver is missing or stale, quarantining invalid rows."""

    def stage_if_needed(load: tuple[str, date]) -> None:
        name, day = load
        bronze = lake.bronze(name)
        silver = lake.silver(f"stg_{name}")
        if is_loosely_typed(name, bronze.read(day)) and not silver.has_notes(
            day, lineage_metadata(day, bronze)
        ):
            stage_legacy_load(lake, name, day)

    passthrough_tables = {
        table.name for table in tables if not (table.incremental or table.deduplicate)
    }
    map_concurrently(
        lake.spark,
        stage_if_needed,
        product(passthrough_tables & set(SOURCE_SCHEMAS), days),
    )
