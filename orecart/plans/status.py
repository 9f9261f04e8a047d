"""Report the status of the lake from commit metadata alone, without reading any table data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from orecart.models.catalog import (
    DAILY_TABLES,
    Model,
    get_model,
    with_inline_staging,
    with_upstream,
)
from orecart.plans.backfill import find_buildable_dates
from orecart.plans.layers import find_stale_dates
from orecart.sources.lake import BRONZE, GOLD, Lake
from orecart.tables import SHOP_TABLES, TableSpec


def lake_status(
    lake: Lake,
    start: date | None = None,
    end: date | None = None,
    tables: Sequence[TableSpec] = SHOP_TABLES,
) -> dict[date, dict[str, str]]:
    """Return the status of the six daily tables for each date in the range that has any partition folder.

    A table is ``missing``, ``partial`` (a write is in progress or was interrupted), ``stale`` (older than
    its upstream inputs), ``expired`` or ``complete``.
    """
    buildable_dates = find_buildable_dates(lake, start, end)
    statuses = {}
    for name, layer in DAILY_TABLES.items():
        table = lake.table(layer, name)
        stale_dates = (
            []
            if layer == BRONZE
            else _find_stale_gold_dates(lake, get_model(name), buildable_dates, tables)
        )
        statuses[name] = dict.fromkeys(table.folder_dates(start, end), "partial")
        statuses[name].update(
            {day: "expired" for day in table.expired_dates() if day in statuses[name]}
        )
        statuses[name].update(
            {
                day: "stale" if day in stale_dates else "complete"
                for day in table.dates(start, end)
            }
        )
    days = sorted(set().union(*statuses.values()))
    return {
        day: {name: statuses[name].get(day, "missing") for name in DAILY_TABLES}
        for day in days
    }


def _find_stale_gold_dates(
    lake: Lake, model: Model, days: Sequence[date], tables: Sequence[TableSpec]
) -> list[date]:
    """Return the model's stale dates. Gold is current if it matches either its silver or its direct bronze lineage.

    Once the silver it was built from has expired, gold can no longer be verified as current.
    """
    stale_dates = find_stale_dates(lake, with_upstream([model.name]), days, tables)
    return (
        find_stale_dates(lake, [with_inline_staging(model)], stale_dates, tables)
        if model.layer == GOLD
        else stale_dates
    )
