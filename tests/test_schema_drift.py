"""Tests for reading historical partitions with schema drift."""

import pytest
from pyspark.sql.functions import col, lit

from orecart.schemas import ORDERS
from orecart.sources.drift import read_conformed
from tests.support import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_order,
    make_orders_df,
    collect_sorted_rows,
)


def test_conforms_missing_added_retyped_and_reordered_columns(spark, lake):
    table = lake.bronze("orders")
    table.write(MONDAY, make_orders_df(spark, [make_order(1)]).drop("order_status"))
    casts = {
        "order_amount": col("order_amount").cast("string"),
        "user_id": col("user_id").cast("double"),
    }
    table.write(
        TUESDAY,
        make_orders_df(
            spark, [make_order(2), make_order(3, None, amount=None)]
        ).withColumns(casts),
    )
    table.write(
        WEDNESDAY,
        make_orders_df(spark, [make_order(4)]).select(
            *reversed(ORDERS.names), lit(1).alias("shelf")
        ),
    )

    history = read_conformed(table, ORDERS)
    assert collect_sorted_rows(history.rows) == [
        (*make_order(1, status=None), MONDAY),
        (*make_order(2), TUESDAY),
        (*make_order(3, None, amount=None), TUESDAY),
        (*make_order(4), WEDNESDAY),
    ]
    assert history.changes == [
        (MONDAY, "order_status", "missing", None),
        (TUESDAY, "user_id", "retyped", "double"),
        (TUESDAY, "order_amount", "retyped", "string"),
        (WEDNESDAY, "shelf", "added", "int"),
    ]


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("order_amount", "twelve"),
        ("order_amount", "12.345"),
        ("order_amount", "1" * 17),
        ("order_amount", 0.125),
        ("user_id", 7.5),
        ("user_id", "7.5"),
        ("created_at", "soon"),
    ],
)
def test_read_fails_on_invalid_or_lossy_cast(spark, lake, column, value):
    table = lake.bronze("orders")
    table.write(
        MONDAY, make_orders_df(spark, [make_order(1)]).withColumn(column, lit(value))
    )
    with pytest.raises(Exception, match=f"{column} does not fit"):
        read_conformed(table, ORDERS).rows.collect()
