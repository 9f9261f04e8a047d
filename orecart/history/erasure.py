"""Remove accounts that were deleted at the source from every bronze snapshot.

Their orders are retained with a null ``user_id``, so sales metrics do not change. Rewritten partitions get new
commit metadata, so the next backfill rebuilds exactly the silver and gold partitions that still reference the accounts.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from orecart.errors import ChecksFailed, ConfigError
from orecart.functions.conversion import cast_lossless
from orecart.functions.sales import zero_if_null
from orecart.operators.compare import unmatched_values
from orecart.operators.skew import salted_join
from orecart.schemas import SNAPSHOT_DATE, USERS
from orecart.session import map_concurrently, create_local_df, union_by_name
from orecart.sources.archive import ArchivedLake
from orecart.sources.lake import BRONZE, DatedTable, Lake, group_dates_by_schema
from orecart.sources.scratch import materialize

log = logging.getLogger(__name__)


class ErasureStats(NamedTuple):
    """Row counts for one table partition: the total before erasure and the rows referencing an erased account."""

    table_name: str
    snapshot_date: date
    rows_before: int
    rows_affected: int


def erase_deleted_accounts(
    lake: Lake, current_users: DataFrame, dry_run: bool = False
) -> list[ErasureStats]:
    """Erase every user id present in bronze but missing from ``current_users``, rewriting only affected partitions.

    The job can be restarted at any point. Orders are processed first because the ids to erase are
    derived from the user rows. Each partition keeps its own schema.

    Args:
        dry_run: Only count the affected rows. Erasure is irreversible, and an accidentally incomplete
            extract is indistinguishable from a bulk account deletion.
    """
    if isinstance(lake, ArchivedLake):
        raise ConfigError(
            "archives are never changed; land their loads in the lake before erasing accounts"
        )
    users, orders = tables = lake.bronze("users"), lake.bronze("orders")
    if not dry_run:
        for table in tables:
            _finish_rewrite(table)
    current_ids = current_users.select(_account(current_users))
    erased = materialize(
        unmatched_values(_user_ids(users, users.dates()), current_ids, "_account")
    )
    user_stats, order_stats = map_concurrently(
        lake.spark,
        lambda table: _collect_erasure_stats(table, table.dates(), erased),
        tables,
    )

    if not dry_run:
        _rewrite_partitions(
            orders,
            {day: total for _, day, total, affected in order_stats if affected},
            erased,
            _nullify_erased_user_ids,
        )
        _rewrite_partitions(
            users,
            {
                day: total - affected
                for _, day, total, affected in user_stats
                if affected
            },
            erased,
            _drop_erased_users,
        )
    return user_stats + order_stats


def erasure_report(lake: Lake, erasure_stats: Sequence[ErasureStats]) -> DataFrame:
    """Compare pre-erasure and current row counts for each partition of the users and orders tables."""
    join_keys = ["table_name", SNAPSHOT_DATE]
    user_ids = union_by_name(
        _user_ids(table, table.dates()).withColumn("table_name", lit(table.name))
        for table in map(lake.bronze, ("users", "orders"))
    )
    counts_after = user_ids.groupBy(*join_keys).agg(
        count("*").alias("rows"), count_if("is_null").alias("nulls")
    )
    schema = f"table_name string, {SNAPSHOT_DATE} date, rows_before bigint, rows_affected bigint"
    counts_before = create_local_df(lake.spark, erasure_stats, schema)
    return counts_before.join(counts_after, join_keys, "left").select(
        *counts_before.columns,
        zero_if_null("rows").alias("rows_after"),
        zero_if_null("nulls").alias("null_user_rows"),
        (col("rows_affected") > 0).alias("rewritten"),
    )


def _account(df: DataFrame) -> Column:
    """Cast ``user_id`` from any source type to the account join key, or null if it is not a valid id."""
    return cast_lossless(df, USERS["user_id"]).alias("_account")


def _nullify_erased_user_ids(orders: DataFrame, erased: DataFrame) -> DataFrame:
    flagged = salted_join(
        orders.select("*", _account(orders)),
        erased.withColumn("_erased", lit(True)),
        ["_account"],
    )
    return flagged.withColumn("user_id", when(isnull("_erased"), col("user_id"))).drop(
        "_account", "_erased"
    )


def _drop_erased_users(users: DataFrame, erased: DataFrame) -> DataFrame:
    return salted_join(
        users.select("*", _account(users)), erased, ["_account"], "left_anti"
    ).drop("_account")


def _user_ids(table: DatedTable, dates: Sequence[date]) -> DataFrame:
    scans = table.scans(table.schemas(dates))
    empty_df = create_local_df(
        table.spark, [], f"_account bigint, is_null boolean, {SNAPSHOT_DATE} date"
    )
    id_dfs = [
        scan.select(_account(scan), isnull("user_id").alias("is_null"), SNAPSHOT_DATE)
        for scan in scans
    ]
    return union_by_name([empty_df, *id_dfs])


def _collect_erasure_stats(
    table: DatedTable, dates: Sequence[date], erased: DataFrame
) -> list[ErasureStats]:
    counts_by_user = _user_ids(table, dates).groupBy(SNAPSHOT_DATE, "_account").count()
    flagged = counts_by_user.join(
        erased.withColumn("_erased", lit(True)), "_account", "left"
    )
    affected_count = zero_if_null(F.sum(when(col("_erased"), col("count"))))
    counts_by_date = flagged.groupBy(SNAPSHOT_DATE).agg(F.sum("count"), affected_count)
    return sorted(ErasureStats(table.name, *row) for row in counts_by_date.collect())


def _rewrite_partitions(
    table: DatedTable,
    expected_counts: Mapping[date, int],
    erased: DataFrame,
    erase_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Rewrite the partitions in ``expected_counts``, batched by schema, and validate their resulting row counts."""
    files = table.lake.files(BRONZE)
    for dates in group_dates_by_schema(table.schemas(expected_counts)):
        # Bronze cannot be rebuilt, so write and validate a staging copy before overwriting any partition.
        df = table.read_dates(dates)
        staging_path = table.lake.control_path(BRONZE, f"erasure/{uuid4().hex}")
        files.claim(staging_path)
        erase_fn(df, erased).write.parquet(staging_path)
        staged_df = table.spark.read.parquet(staging_path)
        actual_counts = dict(staged_df.groupBy(SNAPSHOT_DATE).count().collect())
        if staged_df.dtypes != df.dtypes or any(
            actual_counts.get(day, 0) != expected_counts[day] for day in dates
        ):
            files.remove_own(staging_path)
            raise ChecksFailed(
                f"the clean copy of {table.name} has other columns or rows than it should"
            )
        metadata_by_date = {day.isoformat(): table.require(day).notes for day in dates}
        files.write_json(
            _journal_path(table), {"copy": staging_path, "notes": metadata_by_date}
        )
        _finish_rewrite(table)
    if expected_counts and any(
        stats.rows_affected
        for stats in _collect_erasure_stats(table, list(expected_counts), erased)
    ):
        raise ChecksFailed(f"erased accounts remain in {table.name}")


def _finish_rewrite(table: DatedTable) -> None:
    files = table.lake.files(BRONZE)
    pending = files.read_json(_journal_path(table))
    if pending:
        metadata_by_date = {
            date.fromisoformat(day): metadata
            for day, metadata in pending["notes"].items()
        }
        table.write_dates(
            list(metadata_by_date),
            table.spark.read.parquet(pending["copy"]),
            metadata_by_date,
        )
        files.write_json(_journal_path(table), None)
        if not files.remove_own(pending["copy"]):
            log.warning(
                "the copy %s, which an earlier run made, is no longer needed",
                pending["copy"],
            )


def _journal_path(table: DatedTable) -> str:
    return table.lake.control_path(BRONZE, f"erasure/{table.name}.json")
