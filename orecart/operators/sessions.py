"""Merge time spans into sessions without sorting all events of a skewed key in one task."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from orecart.functions.times import epoch_micros, floor_div, to_micros, micros_between


def sessionize_spans(
    spans_df: DataFrame, entity_col: str, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Assign each entity's spans (``session_start``, ``session_end``) at most ``gap`` apart to the same session.

    A span may be a single event or an existing session. Spans that start in the same time bucket of length
    ``gap`` must share a session, so they are pre-aggregated. Even for the most active entity, the window
    partition then holds one row per bucket instead of one per event.

    Returns:
        One row per entity and bucket, with its ``aggregates`` and its own ``session_end``. Its
        ``session_start`` is that of the whole session, so grouping by it gives the sessions.
    """
    start = col("session_start")
    bucket = floor_div(epoch_micros(start), to_micros(gap)).alias("_slot")
    bounds = F.min(start).alias("session_start"), F.max("session_end").alias(
        "session_end"
    )
    buckets_df = spans_df.groupBy(entity_col, bucket).agg(*bounds, *aggregates)

    window = Window.partitionBy(entity_col).orderBy("_slot")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_start = when(
        micros_between(prev_max_end, start) <= to_micros(gap), None
    ).otherwise(start)
    last_start = F.max("_opening").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        buckets_df.withColumn("_opening", new_start)
        .withColumn("session_start", last_start)
        .drop("_slot", "_opening")
    )
