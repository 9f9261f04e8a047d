"""Range-partitioned Parquet folders with a min/max index, so lookups can skip most files."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from math import inf
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnull,
    lit,
    struct,
    unix_date,
    zeroifnull,
)
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType

from orecart.sources.files import FileSystem

INDEX_FILE = "_RANGES.json"


class RangeFilter(NamedTuple):
    """Matches rows where any of ``values`` is between columns ``first`` and ``last``, inclusive.

    ``last`` defaults to ``first``. ``values`` must have a single column. Timestamps are compared by date.
    """

    values: DataFrame
    first: str
    last: str | None = None


def write_with_range_index(
    df: DataFrame, folder: str, columns: Sequence[str], num_files: int
) -> None:
    """Write ``df`` range-partitioned and sorted by ``columns``, and index each column's min and max per file."""
    spark = df.sparkSession
    sorted_df = df.repartitionByRange(num_files, *columns).sortWithinPartitions(
        *columns
    )
    sorted_df.write.parquet(folder, mode="overwrite", compression="snappy")
    ordinals = [_to_ordinal(df, name) for name in columns]
    agg_exprs = [
        struct(F.min(ordinal), F.max(ordinal), bool_or(ordinal.isNull()))
        for ordinal in ordinals
    ]
    file_stats = (
        spark.read.schema(df.schema)
        .parquet(folder)
        .groupBy("_metadata.file_name")
        .agg(*agg_exprs)
        .collect()
    )
    FileSystem(spark, folder).write_json(
        f"{folder}/{INDEX_FILE}",
        {row[0]: dict(zip(columns, row[1:])) for row in file_stats},
    )


def prune_files(
    folders: Sequence[str], predicate: RangeFilter
) -> Mapping[str, list[str]]:
    """Return the files in each folder that may contain rows matching ``predicate``."""
    fs = FileSystem(predicate.values.sparkSession, folders[0])
    file_ranges = {
        (folder, name): (
            stats[predicate.first][0],
            stats[predicate.last or predicate.first][1],
            stats[predicate.first][2],
        )
        for folder in folders
        for name, stats in fs.read_json(f"{folder}/{INDEX_FILE}").items()
    }
    # Values between adjacent file boundaries match the same files, so collect only the min and max of each bucket.
    boundaries = {
        float(bound)
        for low, high, _ in file_ranges.values()
        if low is not None
        for bound in (low, high + 1)
    }
    bucketizer = Bucketizer(
        splits=sorted({-inf, 0.0, inf, *boundaries}),
        inputCol="rough",
        outputCol="stretch",
    )
    ordinal = _to_ordinal(predicate.values, predicate.values.columns[0])
    bucketed_df = bucketizer.transform(
        predicate.values.select(ordinal.alias("at"), zeroifnull(ordinal).alias("rough"))
    )
    bucket_stats = (
        bucketed_df.groupBy("stretch", isnull("at"))
        .agg(F.min("at"), F.max("at"))
        .collect()
    )
    lookup_has_null = any(is_null for _, is_null, _, _ in bucket_stats)
    lookup_ranges = sorted(
        (high, low) for _, is_null, low, high in bucket_stats if not is_null
    )

    def may_match(low: int | None, high: int | None, has_null: bool) -> bool:
        index = (
            len(lookup_ranges)
            if low is None
            else bisect_left(lookup_ranges, (low, -inf))
        )
        return (
            has_null
            and lookup_has_null
            or index < len(lookup_ranges)
            and lookup_ranges[index][1] <= high
        )

    matching_files = {folder: [] for folder in folders}
    for (folder, name), file_range in file_ranges.items():
        if may_match(*file_range):
            matching_files[folder].append(f"{folder}/{name}")
    return matching_files


def _to_ordinal(df: DataFrame, column: str) -> Column:
    """Map a column monotonically to integers. Unsupported types map to 0 and do not benefit from pruning."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, DateType | TimestampNTZType):
        return unix_date(col(column).cast("date"))
    return col(column) if isinstance(dtype, IntegralType) else lit(0)
