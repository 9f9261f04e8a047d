"""Cast columns to the types the models expect without silently changing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, isnan, lit, raise_error, when
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orecart.functions.times import as_timestamp

# At or above these magnitudes, floating-point types cannot distinguish consecutive integers.
MAX_EXACT_INTEGERS = {FloatType(): float(2**24), DoubleType(): float(2**53)}


def is_float(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType in MAX_EXACT_INTEGERS


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN, which pandas writes for missing numbers, with null."""
    return when(~isnan(name), col(name)) if is_float(df, name) else col(name)


def cast_lossless(df: DataFrame, target: StructField) -> Column:
    """Cast a column to the ``target`` type, returning null where the cast would fail or change the value."""
    value = col(target.name)
    source_type = df.schema[target.name].dataType
    converted = value.try_cast(target.dataType)
    if source_type == target.dataType:
        return value
    if isinstance(source_type, StringType):
        if not isinstance(target.dataType, DecimalType):
            return converted
        max_scale_type = DecimalType(
            38, 38 - target.dataType.precision + target.dataType.scale
        )
        return when(converted == value.try_cast(max_scale_type), converted)
    is_lossless = converted.try_cast(source_type) == value
    if source_type in MAX_EXACT_INTEGERS and isinstance(target.dataType, IntegralType):
        is_lossless &= F.abs(value) < MAX_EXACT_INTEGERS[source_type]
    return when(is_lossless, converted)


def cast_with_rounding(df: DataFrame, target: StructField) -> Column:
    """Cast like :func:`cast_lossless`, but round decimals to the target scale, half away from zero."""
    if isinstance(target.dataType, DecimalType):
        return col(target.name).try_cast(target.dataType)
    return cast_lossless(df, target)


def raise_on_failed_cast(
    value: Column, converted: Column, target: StructField
) -> Column:
    """Return ``converted``, failing the job if a non-null ``value`` was cast to null."""
    message = concat(
        lit(f"{target.name} does not fit {target.dataType.simpleString()}: "),
        value.cast("string"),
    )
    return when(value.isNotNull(), coalesce(converted, raise_error(message)))


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns of ``df`` that appear in ``schema``. Invalid values, such as an id of 1.5, fail the job."""

    def cast_column(target: StructField) -> Column:
        if isinstance(target.dataType, TimestampNTZType):
            return as_timestamp(df, target.name)
        return raise_on_failed_cast(
            nan_to_null(df, target.name), cast_with_rounding(df, target), target
        )

    source_types = {field.name: field.dataType for field in df.schema}
    fields_to_cast = [
        target
        for target in schema
        if source_types.get(target.name, target.dataType) != target.dataType
    ]
    return (
        df.withColumns({target.name: cast_column(target) for target in fields_to_cast})
        if fields_to_cast
        else df
    )
