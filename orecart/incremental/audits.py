"""Audit incremental loads for drift, late-arriving data and schedule adherence."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    explode,
    isnotnull,
    lit,
    struct,
    weekday,
    when,
)

from orecart.functions.sales import zero_if_null
from orecart.functions.times import DAY, floor_div, micros_between
from orecart.incremental.extract import SCHEDULED_WEEKDAYS
from orecart.operators.compare import (
    differing_columns,
    any_field_changed,
    join_old_and_new,
)
from orecart.operators.latest import get_latest_versions
from orecart.operators.skew import aggregate_evenly
from orecart.operators.timeline import build_date_spine
from orecart.schemas import SNAPSHOT_DATE
from orecart.session import create_local_df, union_by_name
from orecart.tables import TableSpec

LOAD_METRICS = ("row_count", "repeated_rows", "new_keys")


def drift(snapshot: DataFrame, loads: DataFrame, table: TableSpec) -> DataFrame:
    """Return the keys whose rows differ between incremental ``loads`` and a full ``snapshot`` as of the same time.

    ``drift`` is ``missed`` (never loaded), ``deleted`` (removed at the source) or ``stale``, in which case
    ``differing_columns`` lists the mismatches. The structs ``incremental`` and ``full`` hold each side's row.
    """
    value_cols = table.value_columns(snapshot.columns)
    joined = join_old_and_new(
        get_latest_versions(loads, table),
        get_latest_versions(snapshot, table),
        table.key,
    )
    drift_type = (
        when(col("old").isNull(), "missed")
        .when(col("new").isNull(), "deleted")
        .when(any_field_changed(value_cols), "stale")
    )
    return joined.select(
        table.key,
        drift_type.alias("drift"),
        differing_columns(value_cols).alias("differing_columns"),
        col("new").alias("full"),
        col("old").alias("incremental"),
    ).dropna(subset="drift")


def find_late_arrivals(loads: DataFrame, table: TableSpec) -> DataFrame:
    """Return the keys whose event time was at or before the watermark when they were first loaded.

    ``lookback_days`` is the minimum lookback that would have captured the row, so its distribution shows
    what the table's lookback should be. ``days_late`` counts from the event date to the load date.
    """
    event_time = col(table.time_column)
    arrival = struct(
        col(SNAPSHOT_DATE).alias("first_loaded"),
        event_time.isNull().alias("undated"),
        event_time,
    )
    first_seen = (
        loads.dropna(subset=table.key)
        .groupBy(table.key)
        .agg(F.min(arrival).alias("arrival"))
    )
    # Safe to broadcast: one row per load.
    watermarks = broadcast(_watermarks_by_load(loads, table))
    late_rows = (
        first_seen.select(table.key, "arrival.*")
        .join(watermarks, "first_loaded")
        .filter(event_time <= col("watermark"))
    )
    return late_rows.select(
        table.key,
        "first_loaded",
        event_time,
        "watermark",
        (floor_div(micros_between(event_time, col("watermark")), DAY) + 1).alias(
            "lookback_days"
        ),
        datediff("first_loaded", event_time.cast("date"))
        .cast("long")
        .alias("days_late"),
    )


def _watermarks_by_load(loads: DataFrame, table: TableSpec) -> DataFrame:
    watermarks, high_watermark = [], None
    for day, max_event_time in sorted(
        loads.groupBy(SNAPSHOT_DATE).agg(F.max(table.time_column)).collect()
    ):
        watermarks.append((day, high_watermark))
        high_watermark = max(
            filter(None, (high_watermark, max_event_time)), default=None
        )
    return create_local_df(
        loads.sparkSession, watermarks, "first_loaded date, watermark timestamp_ntz"
    )


def load_calendar(loads: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return every scheduled or actual load of each table, over the tables' combined date range.

    ``state`` is ``loaded``, ``missing`` or ``off_schedule``. A high ``repeated_rows`` count indicates a
    retried load, and ``new_keys`` counts the keys not seen in any earlier load.
    """
    counts = union_by_name(
        _load_counts(df, table) for table, df in loads.items()
    ).filter(isnotnull(SNAPSHOT_DATE))
    metrics = counts.groupBy("table_name", SNAPSHOT_DATE).agg(
        *(F.sum(name).alias(name) for name in LOAD_METRICS)
    )
    table_names = explode(lit([table.name for table in loads]))
    date_spine = build_date_spine(metrics, SNAPSHOT_DATE).withColumn(
        "table_name", table_names
    )

    is_scheduled = weekday(SNAPSHOT_DATE).isin(*SCHEDULED_WEEKDAYS)
    is_loaded = col("row_count").isNotNull()
    state = (
        when(~is_scheduled, "off_schedule")
        .when(is_loaded, "loaded")
        .otherwise("missing")
    )
    audited = date_spine.join(metrics, ["table_name", SNAPSHOT_DATE], "left").filter(
        is_scheduled | is_loaded
    )
    return audited.select(
        "table_name",
        SNAPSHOT_DATE,
        state.alias("state"),
        *(zero_if_null(name).alias(name) for name in LOAD_METRICS),
    )


def _load_counts(loads: DataFrame, table: TableSpec) -> DataFrame:
    """Return partial counts, one per distinct row and one per key, that sum to each load's metrics."""
    occurrences = aggregate_evenly(loads, loads.columns, count("*").alias("row_count"))
    row_counts = occurrences.select(
        SNAPSHOT_DATE, "row_count", (col("row_count") - 1).alias("repeated_rows")
    )
    keyed_rows = loads.filter(isnotnull(table.key))
    first_seen = aggregate_evenly(
        keyed_rows, [table.key], F.min(SNAPSHOT_DATE).alias(SNAPSHOT_DATE)
    )
    new_keys = first_seen.select(SNAPSHOT_DATE, lit(1).alias("new_keys"))
    return union_by_name([row_counts, new_keys]).withColumn(
        "table_name", lit(table.name)
    )
