"""Cast legacy, loosely typed bronze loads to the silver schemas.

Loads processed with pandas store ids and amounts as floats, timestamps as nanoseconds or strings, and
missing values as NaN. Invalid values are flagged instead of being silently rounded or dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, struct, trim, when
from pyspark.sql.types import StringType

from orecart.functions.conversion import (
    nan_to_null,
    is_float,
    cast_with_rounding,
    cast_columns,
)
from orecart.functions.text import concat_matching_names
from orecart.models.silver import standardise_orders, standardise_users
from orecart.schemas import ORDERS, STG_ORDERS, STG_USERS, USERS, require_columns

VALIDATED_NUMERIC_COLUMNS = ("order_id", "user_id", "order_amount")

# An ISO date from year 0001 onwards, with an optional time and up to six fractional-second digits.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?\z"
)


def is_loosely_typed(table: str, raw_df: DataFrame) -> bool:
    """Return whether a ``users`` load has string timestamps, or an ``orders`` load has float ids or amounts."""
    if table == "users":
        return "signup_date" in raw_df.columns and isinstance(
            raw_df.schema["signup_date"].dataType, StringType
        )
    return any(
        is_float(raw_df, name)
        for name in VALIDATED_NUMERIC_COLUMNS
        if name in raw_df.columns
    )


def cast_orders(raw_df: DataFrame) -> DataFrame:
    """Cast orders to the ``stg_orders`` schema, appending ``faults`` and the original row as a ``raw`` struct.

    Fractional or out-of-range ids and infinite or out-of-range amounts become null, and their columns are
    listed in ``faults``, which is null for valid rows. Amounts are rounded to cents, half away from zero.
    """
    require_columns(raw_df, ORDERS.names)
    numeric_cols = {
        name: cast_with_rounding(raw_df, ORDERS[name])
        for name in VALIDATED_NUMERIC_COLUMNS
    }
    cast_errors = concat_matching_names(
        {
            name: nan_to_null(raw_df, name).isNotNull() & value.isNull()
            for name, value in numeric_cols.items()
        }
    )
    typed_df = raw_df.withColumns(
        {
            **numeric_cols,
            "faults": nullif(cast_errors, lit("")),
            "raw": struct(*raw_df.columns),
        }
    )
    return standardise_orders(cast_columns(typed_df, ORDERS)).select(
        *STG_ORDERS.names, "faults", "raw"
    )


def cast_users(raw_df: DataFrame) -> DataFrame:
    """Cast users to the ``stg_users`` schema, appending ``raw_signup`` and its ``parse_state``.

    The state is ``missing`` for null or blank strings, ``ok`` for a valid ISO date or timestamp, and
    ``malformed`` otherwise. Day-first date formats are not inferred.
    """
    require_columns(raw_df, USERS.names)
    signup_str = trim("signup_date")
    parsed = when(signup_str.rlike(ISO_TIMESTAMP_PATTERN), signup_str).try_cast(
        "timestamp_ntz"
    )
    state = (
        when(signup_str.isNull() | (signup_str == ""), "missing")
        .when(parsed.isNotNull(), "ok")
        .otherwise("malformed")
    )
    typed_df = raw_df.withColumns(
        {"signup_date": parsed, "raw_signup": col("signup_date"), "parse_state": state}
    )
    return standardise_users(cast_columns(typed_df, USERS)).select(
        *STG_USERS.names, "raw_signup", "parse_state"
    )
