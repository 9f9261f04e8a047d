"""Shared helpers for reading and normalizing the document tables used by corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    make_valid_utf8,
    md5,
    row_number,
    struct,
    to_json,
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def empty_if_null(column: str | Column) -> Column:
    """Replace nulls in ``column`` with the empty string."""
    return coalesce(column, lit(""))


def sanitize_utf8(column: str | Column) -> Column:
    """Apply :func:`empty_if_null` and replace invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(empty_if_null(column))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per id, for operators that reference documents by id.

    Rows with a null id cannot be referenced and are dropped. Among rows that share an id, the one with the greatest
    ``content_col`` value is kept. The check for duplicates shuffles only the ids.
    """
    with_id = df.filter(col(id_col).isNotNull())
    if with_id.groupBy(id_col).count().agg(count_if(col("count") > 1)).first()[0] == 0:
        return with_id
    window = Window.partitionBy(col("row")[id_col]).orderBy(
        col("row")[content_col].desc(), md5(to_json("row"))
    )
    ranked = with_id.select(struct("*").alias("row")).withColumn(
        "place", row_number().over(window)
    )
    return ranked.filter(col("place") == 1).select("row.*")


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``, preserving the schema."""
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_semi")
