"""Tests for the four silver and gold models against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from orecart.errors import ConfigError, MissingColumn
from orecart.models.catalog import MODELS, with_upstream
from orecart.models.gold import customer_dimension, daily_sales_fact
from orecart.models.silver import stage_orders, stage_users
from tests.support import (
    at,
    make_order,
    make_orders_df,
    collect_sorted_rows,
    user,
    make_users_df,
)

USERS = [
    user(1, "Ann", "Ann@X.example"),
    user(2, "Bo", None, "2026-08-01 23:59:59"),
    user(3, "Cy", "cy@x.example", None),
    user(4, "Di", "di@x.example"),
    user(4, "Di", "di@x.example"),
]
ORDERS = [
    make_order(10, 1, "completed", "150.00", "2026-08-03 09:00"),
    make_order(11, 1, "COMPLETED", "50.00", "2026-08-04 09:00"),
    make_order(12, 2, "Pending", "20.00", "2026-08-04 10:00"),
    make_order(12, 2, "Pending", "20.00", "2026-08-04 10:00"),
    make_order(13, 4, "completed", None, "2026-08-05 10:00"),
    make_order(14, None, "completed", "5.00", "2026-08-05 11:00"),
    make_order(15, 99, "cancelled", "7.00", "2026-08-06 12:00"),
    make_order(16, 4, " completed", "9.00", None),
]


def build_customer_dimension(spark, users, orders):
    return customer_dimension(
        stage_users(make_users_df(spark, users)),
        stage_orders(make_orders_df(spark, orders)),
    )


def test_dimension_keeps_every_user_row_and_counts_duplicate_orders(spark):
    columns = (
        "total_orders",
        "completed_orders",
        "lifetime_spend",
        "first_order_date",
        "most_recent_order_date",
    )
    assert collect_sorted_rows(
        build_customer_dimension(spark, USERS, ORDERS),
        "user_id",
        "email",
        *columns,
        "customer_segment",
    ) == [
        (
            1,
            "ann@x.example",
            2,
            2,
            200.0,
            at("2026-08-03 09:00"),
            at("2026-08-04 09:00"),
            "VIP",
        ),
        (
            2,
            None,
            2,
            0,
            0.0,
            at("2026-08-04 10:00"),
            at("2026-08-04 10:00"),
            "Inactive",
        ),
        (3, "cy@x.example", 0, 0, 0.0, None, None, "Inactive"),
        *[
            (
                4,
                "di@x.example",
                2,
                1,
                0.0,
                at("2026-08-05 10:00"),
                at("2026-08-05 10:00"),
                "Inactive",
            )
        ]
        * 2,
    ]


def test_fact_deduplicates_order_count_but_not_status_counts(spark):
    fact_df = daily_sales_fact(stage_orders(make_orders_df(spark, ORDERS)))
    assert collect_sorted_rows(fact_df) == [
        (None, None, None, None, 1, 1, 0, 0, 0, 0.0, 0.0),
        (date(2026, 8, 3), 2026, 8, 3, 1, 1, 1, 0, 0, 150.0, 150.0),
        (date(2026, 8, 4), 2026, 8, 4, 2, 2, 1, 0, 2, 50.0, 50.0),
        (date(2026, 8, 5), 2026, 8, 5, 2, 1, 2, 0, 0, 5.0, 5.0),
        (date(2026, 8, 6), 2026, 8, 6, 1, 1, 0, 1, 0, 0.0, 0.0),
    ]


def test_segments_change_exactly_at_spend_thresholds(spark):
    spends = ["-0.01", "0.00", "0.01", "199.99", "200.00"]
    orders = [make_order(n, n, amount=spend) for n, spend in enumerate(spends)]
    # Summed as doubles, 2,000 amounts of 0.10 would fall just below the 200 threshold.
    orders += [make_order(100 + n, 5, amount="0.10") for n in range(2000)]
    segments = collect_sorted_rows(
        build_customer_dimension(spark, [user(n) for n in range(6)], orders),
        "user_id",
        "customer_segment",
    )
    assert [segment for _, segment in segments] == [
        "Inactive",
        "Inactive",
        "Active",
        "Active",
        "VIP",
        "VIP",
    ]


def test_case_conversion_uses_locale_independent_full_unicode_mapping(spark):
    texts = ["straße", "pendingé", "İSTANBUL", "IÉ", "ΟΔΟΣ", "ﬁn", " Padded\t", ""]
    staged_orders_df = stage_orders(
        make_orders_df(
            spark, [make_order(n, status=text) for n, text in enumerate(texts)]
        )
    )
    staged_users_df = stage_users(
        make_users_df(spark, [user(n, email=text) for n, text in enumerate(texts)])
    )
    assert collect_sorted_rows(
        staged_orders_df, "order_id", "clean_order_status"
    ) == list(enumerate(map(str.upper, texts)))
    assert collect_sorted_rows(staged_users_df, "user_id", "clean_email") == list(
        enumerate(map(str.lower, texts))
    )


def test_staging_drops_unknown_columns_and_fails_on_missing_ones(spark):
    orders_df = make_orders_df(spark, ORDERS)
    assert "note" not in stage_orders(orders_df.withColumn("note", lit("x"))).columns
    with pytest.raises(MissingColumn, match="order_status"):
        stage_orders(orders_df.drop("order_status"))


def test_staging_fails_on_invalid_timestamp(spark):
    users_df = make_users_df(spark, USERS).withColumn("signup_date", col("full_name"))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        stage_users(users_df).collect()


@pytest.mark.parametrize(
    ("column", "value"),
    [("user_id", 1.5), ("user_id", 2.0**53), ("order_amount", float("inf"))],
)
def test_staging_fails_on_unsafe_float_cast_to_id_or_amount(spark, column, value):
    with pytest.raises(Exception, match=f"{column} does not fit"):
        stage_orders(
            make_orders_df(spark, ORDERS).withColumn(column, lit(value))
        ).collect()


def test_models_match_declared_schemas(spark):
    tables = {
        "users": make_users_df(spark, USERS),
        "orders": make_orders_df(spark, ORDERS),
    }
    for model in MODELS:
        tables[model.name] = model.build(*(tables[name] for name in model.inputs))
        assert tables[model.name].schema.simpleString() == model.schema.simpleString()


def test_model_selection_includes_upstream_dependencies():
    assert [model.name for model in with_upstream(["fct_daily_sales"])] == [
        "stg_orders",
        "fct_daily_sales",
    ]
    with pytest.raises(ConfigError, match="fct_nothing"):
        with_upstream(["fct_nothing"])
