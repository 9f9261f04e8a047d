"""Exact distinct counts of integer ids using 64-bit bitmaps.

Ids that differ only in their low six bits share a bitmap *word*, with one bit per id. Order ids are
sequential, so a day's orders fit in few words and up to 64 times fewer rows are shuffled than with
``count_distinct``. Sparse ids still cost one row each. Words are distributed evenly across tasks
regardless of group size, and bitmaps for short periods can be merged into longer ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
)

from orecart.session import union_by_name

WORD_BITS = 6


def build_id_bitmaps(
    df: DataFrame, group_cols: Sequence[str], id_column: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and ``word``, with the id bitmap in ``bits`` followed by ``extra_aggs``.

    Rows with a null id are grouped into a separate word with a null bitmap.
    """
    bit_offset = col(id_column).bitwiseAND(2**WORD_BITS - 1).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    word_index = shiftright(id_column, WORD_BITS).alias("word")
    return df.groupBy(*group_cols, word_index).agg(
        bit_or(bit_mask).alias("bits"), *extra_aggs
    )


def count_bitmap_ids(bitmap_col: str = "bits") -> Column:
    """Return an aggregate that counts distinct non-null ids in the output of :func:`build_id_bitmaps`."""
    return coalesce(F.sum(bit_count(bitmap_col)), lit(0))


def count_and_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    distinct_cols: Mapping[str, str],
    *additive_aggs: Column,
) -> DataFrame:
    """Compute distinct counts followed by ``additive_aggs`` for each group.

    Args:
        distinct_cols: Maps each output column to the id column whose distinct values it counts. ``df`` is
            scanned once per entry, reading only the required columns.
        additive_aggs: Aliased aggregates, such as counts and sums, whose partial results can be summed.
    """
    bitmaps = union_by_name(
        build_id_bitmaps(
            df, group_cols, id_column, *(additive_aggs if index == 0 else ())
        ).withColumnRenamed("bits", name)
        for index, (name, id_column) in enumerate(distinct_cols.items())
    )
    additive_schema = bitmaps.drop(*group_cols, "word", *distinct_cols).schema
    return bitmaps.groupBy(*group_cols).agg(
        *(count_bitmap_ids(name).alias(name) for name in distinct_cols),
        *(
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in additive_schema
        ),
    )
