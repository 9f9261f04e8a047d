"""Populate a development environment with a sample of users and all their related records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, xxhash64

from orecart.errors import ConfigError
from orecart.operators.skew import salted_join
from orecart.session import run_concurrently
from orecart.sources.exports import Source
from orecart.sources.lake import Lake
from orecart.tables import ORDERS_TABLE, USERS_TABLE

SAMPLE_BUCKETS = 1_000_000


def is_sampled(user_id: Column, fraction: float) -> Column:
    """Return whether a user is sampled, based only on the id's hash. Larger samples are supersets of smaller ones."""
    return user_id.isNotNull() & (
        pmod(xxhash64(user_id.cast("long")), lit(SAMPLE_BUCKETS))
        < round(fraction * SAMPLE_BUCKETS)
    )


def sample_environment(
    target: Lake,
    source: Source,
    run_date: date,
    fraction: float = 0.1,
    replace: bool = False,
) -> None:
    """Ingest all user and order rows for about ``fraction`` of the users into the bronze layer of ``target``.

    Sampling by user instead of by row keeps per-user metrics accurate.

    Args:
        replace: Allow overwriting an existing load that is not a sample. Bronze cannot be rebuilt.
    """
    if not 0 < fraction <= 1:
        raise ConfigError(
            f"the share of users must lie above 0 and at most 1; got {fraction}"
        )
    for table in (USERS_TABLE, ORDERS_TABLE):
        bronze = target.bronze(table.name)
        commit = bronze.receipt(run_date)
        if bronze.folder_dates(run_date, run_date) and not (
            replace or commit and "sample" in commit.notes
        ):
            raise ConfigError(
                f"{table.name} of {run_date} in {target.environment} is no sample; ask to replace it"
            )
    sample_filter = is_sampled(col("user_id"), fraction)
    users = source.read(USERS_TABLE).filter(sample_filter)
    user_ids = users.select("user_id").distinct()
    orders = salted_join(
        source.read(ORDERS_TABLE).filter(sample_filter),
        user_ids,
        ["user_id"],
        "left_semi",
    )
    run_concurrently(
        target.spark,
        lambda: target.bronze(USERS_TABLE.name).write(
            run_date, users, {"sample": fraction}
        ),
        lambda: target.bronze(ORDERS_TABLE.name).write(
            run_date, orders, {"sample": fraction}
        ),
    )
