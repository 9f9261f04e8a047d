"""String column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import collate, concat_ws, lower, trim, upper, when

# Plain upper() and lower() use each executor's locale for non-ASCII text; this collation is locale-independent.
ROOT_LOCALE = "UNICODE"


def upper_case(text: Column | str) -> Column:
    """Convert to upper case using locale-independent full Unicode case mapping."""
    return upper(collate(text, ROOT_LOCALE)).cast("string")


def lower_case(text: Column | str) -> Column:
    """Convert to lower case using locale-independent full Unicode case mapping."""
    return lower(collate(text, ROOT_LOCALE)).cast("string")


def normalize_text(text: Column | str) -> Column:
    """Convert to lower case and trim spaces, for matching across accounts."""
    return trim(lower_case(text))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
