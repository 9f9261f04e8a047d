"""Keep the change feeds and the user version history in sync with the full snapshots in bronze."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from orecart.errors import ConfigError
from orecart.functions.text import lower_case
from orecart.history.changes import build_change_feed
from orecart.history.versions import VersionHistory
from orecart.operators.latest import get_latest_versions_per_date
from orecart.schemas import SOURCE_SCHEMAS, USERS
from orecart.sources.lake import SILVER, DatedTable, Lake
from orecart.sources.notes import DatedMetadataStore
from orecart.tables import USERS_TABLE, TableSpec


def changes_table(lake: Lake, table: TableSpec) -> DatedTable:
    """Return the silver table that stores the change feed of ``table``."""
    return lake.silver(f"{table.name}_changes")


def record_changes(lake: Lake, table: TableSpec, end: date | None = None) -> list[date]:
    """Write missing or stale change feed partitions through ``end`` and return their dates.

    A partition is stale if its snapshot or the preceding one has changed since they were compared.
    A daily run therefore reads only two snapshots, regardless of the length of the history.
    """
    _require_full_snapshots(table)
    bronze = lake.bronze(table.name)
    feed = changes_table(lake, table)
    receipts = bronze.receipts(end=end)
    days = list(receipts)
    input_dates = {
        day: days[max(index - 1, 0) : index + 1] for index, day in enumerate(days)
    }
    metadata = {
        day: {"inputs": [receipts[d].write_id for d in pair]}
        for day, pair in input_dates.items()
    }

    pending_dates = [day for day in days if not feed.has_notes(day, metadata[day])]
    if pending_dates:
        required_dates = sorted({d for day in pending_dates for d in input_dates[day]})
        snapshots = bronze.read_dates(
            required_dates, types=SOURCE_SCHEMAS.get(table.name)
        )
        feed.write_dates(
            pending_dates, build_change_feed(snapshots, table, required_dates), metadata
        )
    return pending_dates


def user_states(snapshots: DataFrame) -> DataFrame:
    """Deduplicate by user and run date, and lowercase emails so that a case change creates no new version."""
    return get_latest_versions_per_date(snapshots, USERS_TABLE).withColumn(
        "email", lower_case("email")
    )


def record_user_versions(
    lake: Lake, table: TableSpec = USERS_TABLE, end: date | None = None
) -> list[date]:
    """Merge unprocessed snapshots through ``end`` into the user history and return their dates.

    If a snapshot is reloaded or arrives out of order, the history is rebuilt from that date onward.
    """
    _require_full_snapshots(table)
    bronze = lake.bronze(table.name)
    history = VersionHistory(lake, USERS_TABLE)
    progress = DatedMetadataStore(lake, SILVER, "progress/user_versions")
    write_ids = {
        day: receipt.write_id for day, receipt in bronze.receipts(end=end).items()
    }
    changed_dates = [day for day in write_ids if progress.get(day) != write_ids[day]]
    if changed_dates:
        history.forget_from(changed_dates[0])
    for day in changed_dates:
        progress.set(day, write_ids[day])

    pending_dates = history.uncovered(list(write_ids))
    if pending_dates:
        history.extend(
            user_states(bronze.read_dates(pending_dates, USERS.names, USERS)),
            pending_dates,
        )
    return pending_dates


def _require_full_snapshots(table: TableSpec) -> None:
    if table.incremental or table.key is None:
        raise ConfigError(f"the history of {table.name} needs a key and full snapshots")
