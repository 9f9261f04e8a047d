"""Source table specifications for the pipeline."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from orecart.errors import ConfigError
from orecart.schemas import SNAPSHOT_DATE

DEFAULT_LOOKBACK = timedelta(hours=24)


def validate_folder_name(kind: str, name: Any) -> str:
    """Return ``name`` if it is safe to use as a single path segment, otherwise raise :class:`ConfigError`."""
    if not isinstance(name, str) or not re.fullmatch(
        r"[A-Za-z0-9][A-Za-z0-9_.-]*", name
    ):
        raise ConfigError(
            f"{kind} needs a name made of letters, digits, '_', '.' or '-'; got {name!r}"
        )
    return name


@dataclass(frozen=True)
class TableSpec:
    """Ingestion settings for a source table. With only a name, the table gets a full load on every run date.

    Attributes:
        name: The table name in the source system and in bronze.
        key: The primary key column, also used to partition database reads.
        time_column: The row creation timestamp column, used for watermarks and to rank row versions.
        incremental: Ingest only new rows, and build silver from all loads to date.
        deduplicate: Keep one row per key in silver. Incremental tables are always deduplicated.
        lookback: How far behind the watermark an incremental load starts, to catch late commits.
    """

    name: str
    key: str | None = None
    time_column: str | None = None
    incremental: bool = False
    deduplicate: bool = False
    lookback: timedelta = DEFAULT_LOOKBACK

    def __post_init__(self) -> None:
        validate_folder_name("a table entry", self.name)
        if (self.incremental or self.deduplicate) and not (
            self.key and self.time_column
        ):
            raise ConfigError(
                f"table {self.name} needs a key and a time_column to be incremental or deduplicated"
            )
        if self.lookback < timedelta(0):
            raise ConfigError(f"table {self.name} has a negative lookback")

    @classmethod
    def from_mapping(cls, entry: Mapping[str, Any]) -> TableSpec:
        """Build a spec from a config file entry, which specifies the lookback as ``lookback_hours``."""
        settings = {"name": None, **entry}
        if "lookback_hours" in settings:
            settings["lookback"] = timedelta(hours=settings.pop("lookback_hours"))
        try:
            return cls(**settings)
        except TypeError as error:
            raise ConfigError(f"bad table entry {dict(entry)}: {error}") from error

    def value_columns(self, columns: Iterable[str]) -> list[str]:
        """Return the data columns that can change between row versions, excluding the key and snapshot date."""
        return [name for name in columns if name not in (self.key, SNAPSHOT_DATE)]

    def precedence(self, columns: Iterable[str]) -> list[str]:
        """Return the columns used to rank row versions, highest priority first.

        Versions are ranked by latest load, then latest timestamp. The remaining columns break ties, so the
        result is deterministic regardless of read order.
        """
        columns = list(columns)
        leading = [
            name for name in (SNAPSHOT_DATE, self.time_column) if name in columns
        ]
        return leading + [
            name for name in self.value_columns(columns) if name not in leading
        ]


USERS_TABLE = TableSpec("users", key="user_id", time_column="signup_date")
ORDERS_TABLE = TableSpec("orders", key="order_id", time_column="created_at")
SHOP_TABLES = (USERS_TABLE, ORDERS_TABLE)
