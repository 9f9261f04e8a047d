"""Stage a run date with validation: valid rows go to silver, invalid rows are quarantined with their raw values.

Silver staged this way from bronze is considered up to date, so a backfill builds gold from it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orecart.errors import ChecksFailed, ConfigError
from orecart.models.legacy import cast_orders, cast_users
from orecart.quality.quarantine import split_orders, write_with_quarantine
from orecart.schemas import STG_ORDERS, STG_USERS, USERS
from orecart.sources.lake import Lake, Metadata, lineage_metadata


def validate_and_stage_orders(lake: Lake, run_date: date) -> None:
    """Stage the bronze orders for ``run_date``, quarantining those that would fail the default tests."""
    users = lake.bronze("users")
    orders = lake.bronze("orders")
    split_orders(
        lake,
        orders.read(run_date),
        users.read(run_date),
        run_date,
        lineage_metadata(run_date, orders),
    )


def stage_legacy_load(
    lake: Lake, table_name: str, run_date: date, strict: bool = False
) -> None:
    """Stage a loosely typed legacy bronze load of ``users`` or ``orders``."""
    stage_fns = {"users": stage_legacy_users, "orders": stage_legacy_orders}
    if table_name not in stage_fns:
        raise ConfigError(
            f"only {' and '.join(stage_fns)} have legacy loads; got {table_name}"
        )
    bronze = lake.bronze(table_name)
    stage_fns[table_name](
        lake,
        bronze.read(run_date),
        run_date,
        strict,
        lineage_metadata(run_date, bronze),
    )


def stage_legacy_orders(
    lake: Lake,
    raw: DataFrame,
    run_date: date,
    strict: bool = False,
    notes: Metadata | None = None,
) -> None:
    """Write ``raw`` to ``stg_orders`` for the run date, quarantining rows with an invalid user id or amount.

    Args:
        strict: Raise :class:`ChecksFailed` before writing anything if any row is invalid.
    """
    typed_df = cast_orders(raw)
    is_invalid = col("faults").isNotNull()
    rejected_df = typed_df.filter(is_invalid).select("raw.*", "faults")
    if strict and (example := rejected_df.first()):
        raise ChecksFailed(f"unusable {example.faults} in order {example.order_id}")
    write_with_quarantine(
        lake,
        "stg_orders",
        run_date,
        typed_df.filter(~is_invalid).select(*STG_ORDERS.names),
        rejected_df,
        notes,
    )


def stage_legacy_users(
    lake: Lake,
    raw: DataFrame,
    run_date: date,
    strict: bool = False,
    notes: Metadata | None = None,
) -> None:
    """Write ``raw`` to ``stg_users`` for the run date, quarantining rows with a malformed sign-up timestamp.

    Args:
        strict: Raise :class:`ChecksFailed` before writing anything if any row is malformed.
    """
    typed_df = cast_users(raw)
    is_malformed = col("parse_state") == "malformed"
    rejected_df = (
        typed_df.filter(is_malformed)
        .withColumn("signup_date", col("raw_signup"))
        .select(*USERS.names)
    )
    if strict and (example := rejected_df.first()):
        raise ChecksFailed(
            f"malformed signup_date {example.signup_date!r} of user {example.user_id}"
        )
    write_with_quarantine(
        lake,
        "stg_users",
        run_date,
        typed_df.filter(~is_malformed).select(*STG_USERS.names),
        rejected_df,
        notes,
    )
