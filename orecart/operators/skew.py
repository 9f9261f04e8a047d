"""Skew-resistant joins and aggregations for tables dominated by one key, such as the guest checkout.

Adaptive query execution cannot split a skewed join whose other side comes directly from an aggregation,
which is true of nearly every join here. Hot keys are therefore detected up front and salted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import AtomicType

from orecart.session import shuffle_partitions, union_by_name

# Session config key for the row count at which a key is worth spreading over several tasks.
HOT_KEY_ROWS = "orecart.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Expected number of sampled rows for a key right at the hot key threshold.
SAMPLES_PER_HOT_KEY = 200
# Salt buckets (slices) are hashed to tasks, so each task needs several for the load to be balanced.
SLICES_PER_TASK = 4
# Target rows per task when every row may have to be held as a separate group.
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys that need more than one task. Falsy if there are none.

    Attributes:
        fingerprint: SQL expression that hashes the key. A collision only causes the other key to be salted too.
        slices: Number of salt buckets for each hot key, by fingerprint. Holds at most two keys per
            shuffle partition, regardless of data size.
    """

    keys: list[str]
    fingerprint: str
    slices: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.slices)

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        return df.filter(self._is_among(self.slices)) if self else df.limit(0)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not have a hot key."""
        return df.filter(~self._is_among(self.slices)) if self else df

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str = "left") -> DataFrame:
        """Like :func:`salted_join`, with hot keys that are already known or were detected on a cheaper DataFrame."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join cannot be salted")
        if self:
            num_buckets = self._slices_of_key()
            salted_df = df.withColumn("_salt", _salt(df.columns, num_buckets))
            replicated_df = lookup_df.withColumn(
                "_salt", explode(sequence(lit(0), num_buckets - 1))
            )
            joined_df = salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop(
                "_salt"
            )
        else:
            joined_df = df.join(lookup_df, self.keys, how)
        return joined_df.select(*dict.fromkeys([*df.columns, *joined_df.columns]))

    def _is_among(self, fingerprints: Iterable[int]) -> Column:
        return expr(
            f"{self.fingerprint} IN ({', '.join(f'{value}L' for value in fingerprints)})"
        )

    def _slices_of_key(self) -> Column:
        # Use an expression because a join would distort Spark's size estimates for both sides.
        keys_by_bucket_count = defaultdict(list)
        for fingerprint, num_buckets in self.slices.items():
            keys_by_bucket_count[num_buckets].append(fingerprint)
        return coalesce(
            *(
                when(self._is_among(keys), num_buckets)
                for num_buckets, keys in keys_by_bucket_count.items()
            ),
            lit(1),
        )


def _salt(columns: Sequence[str], num_buckets: Column) -> Column:
    """Return a deterministic salt below ``num_buckets``. Unlike a random salt, it is stable across task retries.

    The partition ID is included so that duplicate rows stay as widely distributed as when they were read.
    """
    return pmod(F.hash(*columns).cast("long") + spark_partition_id(), num_buckets).cast(
        "int"
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot in this session."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_rows: int | None = None
) -> HotKeys:
    """Sample the key columns of ``df`` to find the most frequent keys, including null.

    This only affects how work is partitioned and never changes a query result. An unlisted key
    is either small or holds less than half the rows of an average shuffle partition.

    Args:
        hot_rows: Row count at which a key is considered hot. Overrides the session setting.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    hot_rows = hot_rows or get_hot_key_threshold(df.sparkSession)
    min_samples = min(SAMPLES_PER_HOT_KEY, hot_rows)
    typed_keys = (
        f"TRY_CAST(`{key}` AS {df.schema[key].dataType.simpleString()})" for key in keys
    )
    fingerprint = f"xxhash64({', '.join(typed_keys)})"

    counts_df = (
        df.select(*keys)
        .sample(min_samples / hot_rows, seed=0)
        .groupBy(expr(fingerprint))
        .count()
    )
    top_counts = dict(
        counts_df.filter(col("count") >= min_samples)
        .orderBy(desc("count"))
        .take(2 * num_partitions)
    )

    # Allocate tasks in proportion to each key's size, capped at its share of the shuffle partitions.
    tasks_per_sample = min(
        1 / min_samples, num_partitions / max(sum(top_counts.values()), 1)
    )
    bucket_counts = {
        key: _next_power_of_two(SLICES_PER_TASK * tasks_per_sample * count)
        for key, count in top_counts.items()
    }
    return HotKeys(list(keys), fingerprint, bucket_counts)


def _next_power_of_two(value: float) -> int:
    """Round up to a power of two. Fewer distinct bucket counts mean fewer conditions to evaluate per row."""
    return 1 << (ceil(value) - 1).bit_length()


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Compute ``df.join(lookup_df, keys, how)`` with hot keys salted, for a ``lookup_df`` with few rows per key.

    Rows of a hot key are distributed over many tasks, and that key's ``lookup_df`` rows are replicated to each.
    The columns of ``df`` come first and keep their order.
    """
    return find_hot_keys(df, keys).join(df, lookup_df, how)


def aggregate_evenly(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*aggregates)`` for high-cardinality keys, where most rows are their own group.

    Spark sizes tasks by compressed bytes, which leaves millions of such groups in each task's memory. Here
    the task count scales with the row count. Only the few hot keys are partially aggregated before the shuffle.
    """
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(df.count() / ROWS_PER_TASK),
    )
    # A nested column may contain a map, which cannot be hashed. The other keys are enough to co-locate a group.
    keys_df = df.select(*keys)
    hot_keys = find_hot_keys(
        keys_df,
        [key.name for key in keys_df.schema if isinstance(key.dataType, AtomicType)]
        or keys,
    )
    # Repartitioning by the keys themselves would cause a second shuffle if one of them is a constant.
    key_hash = expr(hot_keys.fingerprint)
    parts = hot_keys.others(df).repartition(num_tasks, key_hash), hot_keys.only(df)
    return union_by_name(
        part.groupBy(key_hash.alias("_mark"), *keys).agg(*aggregates).drop("_mark")
        for part in parts
    )
