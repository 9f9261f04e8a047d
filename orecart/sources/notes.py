"""Job metadata for each run date, stored outside the tables: validation results, failures and progress."""

from __future__ import annotations

import posixpath
from datetime import date
from typing import Any

from orecart.sources.lake import Lake


class DatedMetadataStore:
    """Stores one small JSON value per run date in a layer's control path. Different dates can be written concurrently."""

    def __init__(self, lake: Lake, layer: str, name: str):
        self._folder = lake.control_path(layer, name)
        self._files = lake.files(layer)

    def get(self, day: date) -> Any:
        """Return the value for ``day``, or None if it is unset."""
        return self._files.read_json(f"{self._folder}/{day}.json")

    def set(self, day: date, value: Any) -> None:
        """Set the value for ``day``, or clear it with None. Skips the write if the value is unchanged."""
        if value != self.get(day):
            self._files.write_json(f"{self._folder}/{day}.json", value)

    def all(self) -> dict[date, Any]:
        """Return all stored values by date, oldest first."""
        names = (
            posixpath.basename(path).removesuffix(".json")
            for path in self._files.glob(f"{self._folder}/*.json")
        )
        values_by_date = {day: self.get(day) for day in map(date.fromisoformat, names)}
        return {
            day: value for day, value in values_by_date.items() if value is not None
        }
