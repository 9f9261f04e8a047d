"""Compare two snapshots of a table using null-safe equality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from orecart.functions.text import concat_matching_names
from orecart.schemas import SNAPSHOT_DATE
from orecart.session import union_by_name

# Number of run dates compared per aggregation. Each additional date widens the shuffled rows.
DATES_PER_PASS = 12


def _null_safe_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other_df.select(*(col(key).alias(f"_other_{key}") for key in keys))
    return df.join(
        other_keys, [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys], how
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key has a match in ``other_df``."""
    return _null_safe_join(df, other_df, keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose join key has no match in ``other_df``."""
    return _null_safe_join(df, other_df, keys, "left_anti")


def unmatched_values(df: DataFrame, other_df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of ``column`` that occur in ``df`` but not in ``other_df``.

    Uses a single aggregation because Spark may push an anti join below the deduplication step,
    which would shuffle all rows of a hot key to one task.
    """
    combined = union_by_name(
        [df.select(column), other_df.select(column, lit(1).alias("_other"))]
    ).filter(isnotnull(column))
    return (
        combined.groupBy(column)
        .agg(F.max("_other").alias("_other"))
        .filter(isnull("_other"))
        .select(column)
    )


def join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, key: str, how: str = "full"
) -> DataFrame:
    """Join on ``key``, packing each side's row into an ``old`` or ``new`` struct that is null if unmatched.

    Each side must have one row per key.
    """
    left = old_df.select(key, struct(*old_df.drop(key).columns).alias("old"))
    right = new_df.select(key, struct(*new_df.drop(key).columns).alias("new"))
    return left.join(right, key, how)


def fields(struct_col: str, names: Sequence[str]) -> Column:
    """Select the named fields of ``struct_col`` into a struct for comparison and ordering."""
    return struct(*(col(struct_col)[name].alias(name) for name in names))


def any_field_changed(names: Sequence[str]) -> Column:
    """Return whether ``old`` and ``new`` differ in any of the named fields."""
    return fields("old", names) != fields("new", names)


def differing_columns(names: Sequence[str]) -> Column:
    """Return the comma-separated ``names`` that differ between ``old`` and ``new``, or null if either is null."""
    changed = concat_matching_names(
        {name: ~col("old")[name].eqNullSafe(col("new")[name]) for name in names}
    )
    return when(col("old").isNotNull() & col("new").isNotNull(), changed)


def consecutive_states(
    df: DataFrame,
    keys: Sequence[str],
    state: Column,
    run_dates: Sequence[date],
    dates_per_pass: int = DATES_PER_PASS,
) -> DataFrame:
    """Pair each key's ``state`` on each of the sorted ``run_dates`` (``new``) with its state on ``previous_date`` (``old``).

    A side is null where the key is absent, so ``old`` is always null on the first date. Duplicates within
    a date resolve to the maximum state. Partial aggregation collapses a key's dates and duplicates into
    one row before the shuffle, so a date is shuffled once even though it is used in two comparisons.
    """
    date_pairs = list(zip([None, *run_dates], run_dates)) or [(None, None)]
    state_df = df.select(*keys, SNAPSHOT_DATE, state.alias("_state"))
    batch_starts = range(0, len(date_pairs), dates_per_pass)
    return union_by_name(
        _pair_states(state_df, keys, date_pairs[start : start + dates_per_pass])
        for start in batch_starts
    )


def _pair_states(
    state_df: DataFrame, keys: Sequence[str], date_pairs: Sequence[tuple]
) -> DataFrame:
    run_dates = [date_pairs[0][0], *(run_date for _, run_date in date_pairs)]
    date_literals = [lit(run_date).cast("date") for run_date in run_dates]
    snapshot_date = col(SNAPSHOT_DATE)
    state = col("_state")
    states = array(
        *(F.max(when(snapshot_date == run_date, state)) for run_date in date_literals)
    )
    state_history = (
        state_df.filter(snapshot_date.isin(date_literals))
        .groupBy(*keys)
        .agg(states.alias("_states"))
    )

    date_array = array(*date_literals)
    index = col("_step")
    state_pairs = state_history.withColumn(
        "_step", explode(sequence(lit(1), lit(len(date_pairs))))
    ).select(
        *keys,
        date_array[index].alias(SNAPSHOT_DATE),
        date_array[index - 1].alias("previous_date"),
        col("_states")[index - 1].alias("old"),
        col("_states")[index].alias("new"),
    )
    return state_pairs.filter(isnotnull("old") | isnotnull("new"))
