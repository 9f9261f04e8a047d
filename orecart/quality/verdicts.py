"""Stored quality gate results, checked by every job that builds or serves gold."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from orecart.models.catalog import get_layer_models
from orecart.sources.lake import SILVER, Lake, Metadata, lineage_metadata
from orecart.sources.notes import DatedMetadataStore


class GateResults:
    """Quality gate results per run date: the failed checks and the lineage of the silver data that was evaluated."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self._notes = DatedMetadataStore(lake, SILVER, "verdicts")

    def record(self, day: date, failed_checks: Sequence[str]) -> None:
        """Record the gate result for the current version of the date's silver data."""
        self._notes.set(
            day, {"judged": self._silver(day), "failed_checks": list(failed_checks)}
        )

    def failed_checks(self) -> dict[date, list[str]]:
        """Return the failed checks for each evaluated date."""
        return {
            day: result["failed_checks"] for day, result in self._notes.all().items()
        }

    def refused(self) -> set[date]:
        """Return the dates that failed the gate and must not be served."""
        return {day for day, failed in self.failed_checks().items() if failed}

    def judged(self, days: Sequence[date]) -> list[date]:
        """Return the ``days`` that have a gate result. These must pass the gate again whenever they are reloaded."""
        return [day for day in days if self._notes.get(day)]

    def holds_back(self, day: date) -> bool:
        """Return whether the date failed the gate or its silver data has changed since it passed."""
        result = self._notes.get(day)
        return result is not None and bool(
            result["failed_checks"] or result["judged"] != self._silver(day)
        )

    def _silver(self, day: date) -> Metadata:
        return lineage_metadata(
            day, *(self._lake.silver(model.name) for model in get_layer_models(SILVER))
        )
