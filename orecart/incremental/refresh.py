"""Refresh the current-state tables and their gold models, updating only the rows affected by a load or extract."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from orecart.functions.conversion import cast_columns
from orecart.functions.sales import zero_if_null
from orecart.incremental.live import (
    INCREMENTAL_MODELS,
    IncrementalCustomers,
    IncrementalDailySales,
    IncrementalModel,
)
from orecart.incremental.merge import CurrentTable, Merge
from orecart.models.silver import stage_orders
from orecart.schemas import SOURCE_SCHEMAS
from orecart.session import map_concurrently, union_by_name
from orecart.sources.exports import Source
from orecart.sources.lake import GOLD, Lake
from orecart.tables import SHOP_TABLES, TableSpec

# Sentinel written to the checkpoint in place of a write id when a load may have been partially applied.
STARTED = "begun"


def apply_merges(
    merges: Sequence[Merge], models: Sequence[IncrementalModel]
) -> dict[str, DataFrame]:
    """Commit ``merges``, at most one per table, and refresh ``models``. Pass the same models on every call.

    A model that does not exist yet is built in full. After an interrupted job all models are rebuilt, because they
    may have missed changes to the current-state tables that no later merge would report.

    Returns:
        Each merge's row-level deltas keyed by table name, or an empty dict if no model existed yet.
    """
    lake = merges[0].target.lake
    run_date = max(merge.day for merge in merges)
    files = lake.files(GOLD)
    in_progress_path = lake.control_path(GOLD, "progress/merging.json")
    existing_models = [model for model in models if model.stored.head()]
    in_sync_models = [] if files.read_json(in_progress_path) else existing_models
    deltas = map_concurrently(
        lake.spark, Merge.movements, merges if existing_models else []
    )
    deltas_by_table = {merge.target.table.name: df for merge, df in zip(merges, deltas)}

    def update_model(model: IncrementalModel) -> None:
        if model in in_sync_models:
            model.refresh(deltas_by_table, run_date)
        else:
            model.rebuild(run_date)

    files.write_json(in_progress_path, True)
    map_concurrently(lake.spark, Merge.commit, merges)
    map_concurrently(lake.spark, update_model, models)
    files.write_json(in_progress_path, False)
    return deltas_by_table


def refresh_from_bronze(
    lake: Lake, run_date: date, models: Sequence[IncrementalModel] | None = None
) -> list[date]:
    """Apply all new or rewritten bronze partitions through ``run_date`` in one batch and return their dates.

    Replaced loads are fully retracted, so the tables match a rebuild from the current bronze data.
    """
    models = models or [model_cls(lake) for model_cls in INCREMENTAL_MODELS]
    files = lake.files(GOLD)
    checkpoint_path = lake.control_path(GOLD, "progress/refresh.json")
    checkpoint = files.read_json(checkpoint_path) or {}
    # A truncated checkpoint could have listed any load, so treat them all as partially applied.
    default_id = STARTED if files.exists(checkpoint_path) and not checkpoint else None
    pending_loads = {}
    refreshed_dates = set()
    merges = []
    for table in SHOP_TABLES:
        write_ids = {
            day: receipt.write_id
            for day, receipt in lake.bronze(table.name).receipts().items()
        }
        applied_ids = {
            day: checkpoint.get(f"{table.name} {day}", default_id) for day in write_ids
        }
        changed_dates = [
            day
            for day in write_ids
            if day <= run_date and applied_ids[day] != write_ids[day]
        ]
        if changed_dates:
            merges.append(
                CurrentTable(lake, table).merge_of_bronze(
                    changed_dates, [day for day in write_ids if applied_ids[day]]
                )
            )
        pending_loads |= {
            f"{table.name} {day}": write_ids[day] for day in changed_dates
        }
        refreshed_dates.update(changed_dates)

    if merges:
        files.write_json(
            checkpoint_path, checkpoint | dict.fromkeys(pending_loads, STARTED)
        )
        apply_merges(merges, models)
        files.write_json(checkpoint_path, checkpoint | pending_loads)
    return sorted(refreshed_dates)


def sync_from_source(
    lake: Lake,
    source: Source,
    run_date: date,
    tables: Sequence[TableSpec] = SHOP_TABLES,
) -> DataFrame:
    """Reconcile the current-state ``tables`` and both models with a full extract, and report the impact on gold.

    Returns:
        One row per ``order_date`` in the sales fact and per ``user_id`` in the dimension, with the ``model`` name,
        the old and new order counts and revenue, and the number of orders inserted, updated or deleted.
    """
    fact, dimension = models = IncrementalDailySales(lake), IncrementalCustomers(lake)
    old_dfs = [model.read() for model in models]
    merges = []
    for table in tables:
        schema = SOURCE_SCHEMAS[table.name]
        extract = cast_columns(source.read(table).select(*schema.names), schema)
        merges.append(CurrentTable(lake, table).merge_of_extract(extract, run_date))
    deltas = apply_merges(merges, models).get(
        "orders", fact.orders.source_rows().limit(0)
    )

    def compare_model(
        model: IncrementalModel, old_df: DataFrame, revenue_col: str
    ) -> DataFrame:
        snapshots = [
            df.select(
                model.key,
                col("total_orders").alias(f"{side}_orders"),
                col(revenue_col).alias(f"{side}_revenue"),
            )
            for side, df in (("old", old_df), ("new", model.read()))
        ]
        counts = (
            stage_orders(deltas)
            .groupBy(model.key)
            .agg(count_distinct("order_id").alias("corrected_orders"))
        )
        metrics = (
            "old_orders",
            "new_orders",
            "old_revenue",
            "new_revenue",
            "corrected_orders",
        )
        comparison_df = (
            union_by_name([*snapshots, counts])
            .groupBy(model.key)
            .agg(*(F.max(name).alias(name) for name in metrics))
        )
        gold_df = comparison_df.dropna(how="all", subset=["old_orders", "new_orders"])
        name = lit(model.name.removeprefix("current_")).alias("model")
        return gold_df.select(
            name, model.key, *(zero_if_null(metric).alias(metric) for metric in metrics)
        )

    report_df = union_by_name(
        map(compare_model, models, old_dfs, ("total_revenue", "lifetime_spend"))
    )
    return report_df.select("model", fact.key, dimension.key, *report_df.columns[2:-1])
