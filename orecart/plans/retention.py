"""Expire old silver and gold partitions. Bronze never expires, since everything else is rebuilt from it."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from orecart.errors import ConfigError
from orecart.models.catalog import get_layer_models
from orecart.plans.backfill import find_buildable_dates
from orecart.quality.verdicts import GateResults
from orecart.sources.keyed import KeyedTable
from orecart.sources.lake import GOLD, LAYERS, DatedTable, Lake, normalize_layer_name


def expire_dates(
    lake: Lake,
    as_of: date,
    retention_days: Mapping[str, int],
    marts: Sequence[str] = (),
) -> list[tuple[str, date]]:
    """Expire partitions older than their layer's retention period at ``as_of``, hiding them from readers.

    The latest bronze date and the currently served date are kept regardless of age. Rerunning completes an
    interrupted expiry. Only files written by this run are deleted; the rest are listed by :func:`leftovers`.

    Args:
        retention_days: Retention period per layer. Omitted layers are retained indefinitely.
        marts: Additional gold tables to expire along with the models.

    Returns:
        The (table name, date) pairs expired by this call.
    """
    if any(days < 0 for days in retention_days.values()):
        raise ConfigError("a retention cannot be negative")
    protected_dates = {*find_buildable_dates(lake)[-1:], *_servable_dates(lake)[-1:]}
    to_expire = [
        (table, day)
        for layer, days in retention_days.items()
        for table in _expiring_tables(lake, normalize_layer_name(layer), marts)
        for day in sorted(
            set(table.folder_dates(end=as_of - timedelta(days + 1)))
            - protected_dates
            - set(table.expired_dates())
        )
    ]
    for table, day in to_expire:
        table.expire(day)
    return [(table.name, day) for table, day in to_expire]


def leftovers(lake: Lake) -> list[str]:
    """List the paths no new reader will open: expired partitions, superseded writes and compacted upserts."""
    paths = []
    for layer in LAYERS:
        fs = lake.files(layer)
        state_root = lake.control_path(layer, "state")
        table_folders = fs.glob(f"{lake.layer_root(layer)}/{lake.domain}/[A-Za-z0-9]*")
        for folder in table_folders:
            paths += lake.table(layer, posixpath.basename(folder)).leftovers()
        for folder in [*table_folders, *fs.glob(f"{state_root}/*")]:
            paths += KeyedTable(lake.spark, folder, keys=()).superseded_folders()
    return paths


def _expiring_tables(lake: Lake, layer: str, marts: Sequence[str]) -> list[DatedTable]:
    model_names = [model.name for model in get_layer_models(layer)]
    related_tables = (
        map(lake.gold, marts) if layer == GOLD else map(lake.quarantine, model_names)
    )
    return [*(lake.table(layer, name) for name in model_names), *related_tables]


def _servable_dates(lake: Lake) -> list[date]:
    complete_dates = set.intersection(
        *(set(lake.gold(model.name).dates()) for model in get_layer_models(GOLD))
    )
    return sorted(complete_dates - GateResults(lake).refused())
