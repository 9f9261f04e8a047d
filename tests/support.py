"""Shared test data builders and assertion helpers."""

import math
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orecart.schemas import ORDER_LOADS, ORDERS, USER_LOADS, USERS
from orecart.session import create_local_df

EXPORT_KINDS = ("sample", "awkward", "empty")
MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2026, 8, day) for day in (3, 4, 5, 6))

EXPORT_SCHEMAS = {
    "shop_users": to_arrow_schema(USERS),
    "shop_orders": to_arrow_schema(ORDERS),
    "user_snapshots": to_arrow_schema(USER_LOADS),
    "order_snapshots": to_arrow_schema(ORDER_LOADS),
    "user_increments": to_arrow_schema(USER_LOADS),
    "order_increments": to_arrow_schema(ORDER_LOADS),
    "legacy_users": pa.schema(
        {
            "user_id": "int64",
            "full_name": "string",
            "email": "string",
            "signup_date": "string",
        }
    ),
    "legacy_orders": pa.schema(
        {
            "order_id": "int64",
            "user_id": "double",
            "order_status": "string",
            "order_amount": "double",
            "created_at": "int64",
            "order_note": "string",
        }
    ),
}


def at(text):
    return None if text is None else datetime.fromisoformat(text)


def make_order(
    order_id, user_id=1, status="completed", amount="10.00", created="2026-08-03 09:00"
):
    return (
        order_id,
        user_id,
        status,
        None if amount is None else Decimal(amount),
        at(created),
    )


def user(user_id, name="Ann", email="ann@shop.example", signup="2026-08-01 10:00"):
    return user_id, name, email, at(signup)


def loaded(day, *rows):
    return [(*row, day) for row in rows]


def make_orders_df(spark, rows):
    return create_local_df(
        spark, rows, ORDER_LOADS if rows and len(rows[0]) > len(ORDERS) else ORDERS
    )


def make_users_df(spark, rows):
    return create_local_df(
        spark, rows, USER_LOADS if rows and len(rows[0]) > len(USERS) else USERS
    )


@dataclass
class DataFrameSource:
    """A test source backed by a mapping of table names to DataFrames."""

    tables: dict

    def read(self, table, since=None):
        return self.tables[table.name]


def make_shop_source(spark, users=(), orders=()):
    return DataFrameSource(
        {"users": make_users_df(spark, users), "orders": make_orders_df(spark, orders)}
    )


def write_parquet(path, schema, rows):
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_export(folder, **tables):
    """Write each export table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in EXPORT_SCHEMAS.items():
        write_parquet(Path(folder, f"{name}.parquet"), schema, tables.get(name, []))
    return str(folder)


def run_sql(folder, sql):
    """Run ``sql`` in DuckDB against the exports in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in EXPORT_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def sort_rows(rows):
    def sort_key(value):
        return value is not None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(
        (tuple(row) for row in rows), key=lambda row: [sort_key(value) for value in row]
    )


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, comparing doubles to 12 digits."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        sort_rows(row.values() for row in table.to_pylist())
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_values_equal, left, right)), f"{left} is not {right}"


def _values_equal(left, right):
    both_doubles = isinstance(left, float) and isinstance(right, float)
    return math.isclose(left, right, rel_tol=1e-12) if both_doubles else left == right


@contextmanager
def recorded_scans(spark):
    """Yield a list that is populated on exit with a description of each Parquet scan run in the ``with`` block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    max_length_key = "spark.sql.maxMetadataStringLength"
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_list(status_store.executionsList())
        }

    scans = []
    prior_ids = get_execution_ids()
    original_max_length = spark.conf.get(max_length_key)
    spark.conf.set(max_length_key, "1000")
    try:
        yield scans
    finally:
        spark.conf.set(max_length_key, original_max_length)
    nodes = (
        node
        for exec_id in get_execution_ids() - prior_ids
        for node in as_list(status_store.planGraph(exec_id).allNodes())
    )
    scans += [node.desc() for node in nodes if "Scan parquet" in node.name()]


def files_in(folder):
    """Map each file under ``folder`` to its modification time, so tests can verify that files are unchanged."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
