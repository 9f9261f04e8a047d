"""Control totals read back from the lake so that operators can verify a run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from orecart.functions.sales import as_double, money_sum, zero_if_null, revenue
from orecart.models.catalog import DAILY_TABLES, MODELS
from orecart.models.silver import stage_orders
from orecart.schemas import MONEY_TOTAL, SNAPSHOT_DATE
from orecart.session import create_dates_df, union_by_name
from orecart.sources.lake import BRONZE, DatedTable, Lake

GOLD_REVENUE = {"dim_users": "lifetime_spend", "fct_daily_sales": "total_revenue"}

_MODEL_SUMMARY_FIELDS = (
    f"model string, {SNAPSHOT_DATE} date, folder string, row_count bigint"
)
SILVER_SUMMARY = f"{_MODEL_SUMMARY_FIELDS}, recased_rows bigint, first_day date, last_day date, null_keys bigint, repeated_keys bigint"
GOLD_SUMMARY = f"{_MODEL_SUMMARY_FIELDS}, total_orders bigint, completed_orders bigint, revenue double"
MODEL_TOTALS = f"model string, {SNAPSHOT_DATE} date, row_count bigint, revenue double, failures bigint"


def _sum_money(column: str) -> Column:
    """Sum a monetary column that gold stores as a double, using decimal arithmetic to keep cents exact."""
    return as_double(money_sum(col(column).cast(MONEY_TOTAL)))


def totals_by_date(
    lake: Lake, days: Sequence[date], count_columns: Mapping[str, str]
) -> DataFrame:
    """Return table row counts and the sales fact's ``total_revenue`` for each of ``days``, including empty ones.

    Args:
        count_columns: Maps each output column to the table whose rows it counts.
    """
    null_columns = {
        "counted_as": lit(None).cast("string"),
        "total_revenue": lit(None).cast("double"),
    }
    dfs = [create_dates_df(lake.spark, days).withColumns(null_columns)]
    if days:
        dfs.append(lake.gold("fct_daily_sales").read_dates(days, ["total_revenue"]))
        for column, table_name in count_columns.items():
            df = lake.table(DAILY_TABLES[table_name], table_name).read_dates(
                days, columns=[]
            )
            dfs.append(df.withColumn("counted_as", lit(column)))
    row_counts = [
        count_if(col("counted_as") == column).alias(column) for column in count_columns
    ]
    return (
        union_by_name(dfs)
        .groupBy(SNAPSHOT_DATE)
        .agg(*row_counts, _sum_money("total_revenue").alias("total_revenue"))
    )


def sales_totals(lake: Lake, days: Sequence[date]) -> DataFrame:
    """Return the row count of the order data in each layer and the gold revenue for each of ``days``."""
    count_columns = {
        "bronze_rows": "orders",
        "silver_rows": "stg_orders",
        "gold_rows": "fct_daily_sales",
    }
    return totals_by_date(lake, days, count_columns)


def day_totals(lake: Lake, day: date) -> DataFrame:
    """Return the row count, completed revenue and write attempt (``written_by``) of all six tables for a run date.

    Revenue is null for tables without a monetary column. The customer dimension's revenue may differ from
    the others, because it excludes unknown users and double-counts duplicate ones.
    """
    return union_by_name(
        table_totals(lake.table(layer, name), day)
        for name, layer in DAILY_TABLES.items()
    )


def model_totals(lake: Lake, day: date, failures: Mapping[str, int]) -> DataFrame:
    """Return each model's row count and revenue for a run date, plus its test failure count if in ``failures``."""
    return union_by_name(
        table_totals(lake.table(model.layer, model.name), day).select(
            col("table_name").alias("model"),
            lit(day).alias(SNAPSHOT_DATE),
            "row_count",
            "revenue",
            lit(failures.get(model.name)).cast("long").alias("failures"),
        )
        for model in MODELS
    )


def stored_sizes(lake: Lake) -> DataFrame:
    """Return the ``row_count`` of every complete partition of the six daily tables, including empty ones."""
    dfs = []
    for name, layer in DAILY_TABLES.items():
        table = lake.table(layer, name)
        labels = {"layer": lit(layer), "table_name": lit(name)}
        days = table.dates()
        dfs.append(
            create_dates_df(lake.spark, days).withColumns(
                {**labels, "is_row": lit(False)}
            )
        )
        if days:
            dfs.append(
                table.read_dates(days, columns=[]).withColumns(
                    {**labels, "is_row": lit(True)}
                )
            )
    return (
        union_by_name(dfs)
        .groupBy("layer", "table_name", SNAPSHOT_DATE)
        .agg(count_if("is_row").alias("row_count"))
    )


def quarantine_totals(lake: Lake, days: Sequence[date]) -> DataFrame:
    """Return the number of quarantined users and orders, and gold row counts and revenue, for each of ``days``."""
    rejected_dfs = [create_dates_df(lake.spark, [])]
    for table in map(lake.quarantine, ("stg_users", "stg_orders")):
        if quarantine_dates := [day for day in table.dates() if day in days]:
            rejected_dfs.append(table.read_dates(quarantine_dates, columns=[]))
    gold_totals = totals_by_date(
        lake, days, {"dim_rows": "dim_users", "fact_rows": "fct_daily_sales"}
    )
    joined_df = gold_totals.join(
        union_by_name(rejected_dfs).groupBy(SNAPSHOT_DATE).count(),
        SNAPSHOT_DATE,
        "left",
    )
    return joined_df.select(
        SNAPSHOT_DATE,
        zero_if_null("count").alias("rejected_rows"),
        *gold_totals.columns[1:],
    )


def table_totals(table: DatedTable, day: date) -> DataFrame:
    """Return the :func:`day_totals` row for a single table."""
    df, revenue_expr = table.read(day), lit(None)
    if table.name in GOLD_REVENUE:
        revenue_expr = _sum_money(GOLD_REVENUE[table.name])
    elif "order_amount" in df.columns:
        df = stage_orders(df) if table.layer == BRONZE else df
        revenue_expr = revenue()
    return df.select(
        lit(table.layer).alias("layer"),
        lit(table.name).alias("table_name"),
        lit(table.folder(day)).alias("folder"),
        lit(table.require(day).attempt).cast("long").alias("written_by"),
        count("*").alias("row_count"),
        as_double(revenue_expr).alias("revenue"),
    )


def bronze_summary(lake: Lake, table_names: Sequence[str], day: date) -> DataFrame:
    """Return the location, columns, row count and null count of each given bronze table."""

    def summarize(table: DatedTable) -> DataFrame:
        df = table.read(day)
        renamed_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
        return renamed_df.select(
            lit(table.name).alias("table_name"),
            lit(lake.environment).alias("environment"),
            lit(table.folder(day)).alias("folder"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
            sum(count_if(col(name).isNull()) for name in renamed_df.columns).alias(
                "null_cells"
            ),
        )

    return union_by_name(summarize(lake.bronze(name)) for name in table_names)


def _model_metadata_columns(table: DatedTable, day: date) -> list[Column]:
    return [
        lit(table.name).alias("model"),
        lit(day).alias(SNAPSHOT_DATE),
        lit(table.folder(day)).alias("folder"),
    ]


def silver_summary(lake: Lake, day: date) -> DataFrame:
    """Return each staging model's total and normalized row counts, date range, and null and duplicate key counts."""

    def summarize(
        model_name: str, key: str, raw_column: str, clean_column: str, date_column: str
    ) -> DataFrame:
        table = lake.silver(model_name)
        key_stats = (
            table.read(day)
            .groupBy(key)
            .agg(
                count("*").alias("rows"),
                count_if(col(raw_column) != col(clean_column)).alias("recased"),
                F.min(date_column).alias("first_day"),
                F.max(date_column).alias("last_day"),
            )
        )
        return key_stats.select(
            *_model_metadata_columns(table, day),
            zero_if_null(F.sum("rows")).alias("row_count"),
            zero_if_null(F.sum("recased")).alias("recased_rows"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            zero_if_null(F.sum(when(col(key).isNull(), col("rows")))).alias(
                "null_keys"
            ),
            count_if(col(key).isNotNull() & (col("rows") > 1)).alias("repeated_keys"),
        )

    orders_summary = summarize(
        "stg_orders", "order_id", "order_status", "clean_order_status", "order_date"
    )
    return orders_summary.unionByName(
        summarize("stg_users", "user_id", "email", "clean_email", "signup_day")
    )


def gold_summary(lake: Lake, day: date) -> DataFrame:
    """Return the row count, order counts and revenue of each gold model."""
    return union_by_name(
        table.read(day).select(
            *_model_metadata_columns(table, day),
            count("*").alias("row_count"),
            *(
                zero_if_null(F.sum(name)).alias(name)
                for name in ("total_orders", "completed_orders")
            ),
            _sum_money(GOLD_REVENUE[table.name]).alias("revenue"),
        )
        for table in map(lake.gold, GOLD_REVENUE)
    )
