"""Catalog of each layer's models, their inputs and their data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from orecart.errors import ConfigError
from orecart.functions.sales import SEGMENTS, STATUSES
from orecart.models.gold import customer_dimension, daily_sales_fact
from orecart.models.silver import stage_orders, stage_users
from orecart.quality.checks import AcceptedValues, Check, NotNull, Relationship, Unique
from orecart.schemas import DAILY_SALES, DIM_USERS, ORDERS, STG_ORDERS, STG_USERS, USERS
from orecart.sources.lake import BRONZE, GOLD, SILVER, normalize_layer_name


@dataclass(frozen=True)
class Model:
    """A table derived from tables in an upstream layer.

    Attributes:
        schema: The output schema that downstream consumers can rely on.
        inputs: Required columns for each ``input_layer`` table, in the order ``build`` takes the tables.
        build: The transformation. It must process each ``snapshot_date`` independently.
    """

    layer: str
    name: str
    schema: StructType
    input_layer: str
    inputs: Mapping[str, Sequence[str]]
    build: Callable[..., DataFrame]


STG_USERS_MODEL = Model(
    layer=SILVER,
    name="stg_users",
    schema=STG_USERS,
    input_layer=BRONZE,
    inputs={"users": USERS.names},
    build=stage_users,
)
STG_ORDERS_MODEL = Model(
    layer=SILVER,
    name="stg_orders",
    schema=STG_ORDERS,
    input_layer=BRONZE,
    inputs={"orders": ORDERS.names},
    build=stage_orders,
)
DIM_USERS_MODEL = Model(
    layer=GOLD,
    name="dim_users",
    schema=DIM_USERS,
    input_layer=SILVER,
    inputs={"stg_users": STG_USERS.names, "stg_orders": STG_ORDERS.names},
    build=customer_dimension,
)
DAILY_SALES_MODEL = Model(
    layer=GOLD,
    name="fct_daily_sales",
    schema=DAILY_SALES,
    input_layer=SILVER,
    inputs={"stg_orders": STG_ORDERS.names},
    build=daily_sales_fact,
)
MODELS = (STG_USERS_MODEL, STG_ORDERS_MODEL, DIM_USERS_MODEL, DAILY_SALES_MODEL)

# Maps each input and output table of a daily run to its layer.
DAILY_TABLES = {
    **{name: model.input_layer for model in MODELS for name in model.inputs},
    **{model.name: model.layer for model in MODELS},
}

# Default data quality checks, keyed by the short names that the pre-publish quality gate reports.
CHECKS: dict[str, Check] = {
    "order_id_not_null": NotNull(SILVER, "stg_orders", "order_id"),
    "order_id_unique": Unique(SILVER, "stg_orders", "order_id"),
    "user_id_not_null": NotNull(SILVER, "stg_users", "user_id"),
    "user_id_unique": Unique(SILVER, "stg_users", "user_id"),
    "status_accepted": AcceptedValues(
        SILVER, "stg_orders", "clean_order_status", STATUSES
    ),
    "user_exists": Relationship(
        SILVER, "stg_orders", "user_id", "stg_users", "user_id"
    ),
    "segment_accepted": AcceptedValues(GOLD, "dim_users", "customer_segment", SEGMENTS),
    "order_date_unique": Unique(GOLD, "fct_daily_sales", "order_date"),
}


def get_layer_models(layer: str) -> list[Model]:
    """Return the models in the silver or gold layer."""
    models = [model for model in MODELS if model.layer == normalize_layer_name(layer)]
    if not models:
        raise ConfigError(f"the {normalize_layer_name(layer)} layer has no models")
    return models


def get_layer_checks(layer: str) -> list[Check]:
    """Return the data quality checks for the silver or gold layer."""
    return [
        check for check in CHECKS.values() if check.layer == normalize_layer_name(layer)
    ]


def get_model(name: str) -> Model:
    """Look up a model by name, raising :class:`ConfigError` if it does not exist."""
    for model in MODELS:
        if model.name == name:
            return model
    raise ConfigError(
        f"unknown model {name}; the models are {', '.join(model.name for model in MODELS)}"
    )


def with_upstream(names: Sequence[str]) -> list[Model]:
    """Return the named models and their upstream dependencies in topological order."""
    selected_names = {get_model(name).name for name in names}
    for model in reversed(MODELS):
        if model.name in selected_names:
            selected_names.update(model.inputs)
    return [model for model in MODELS if model.name in selected_names]


def with_inline_staging(model: Model) -> Model:
    """Return a copy of a gold model that reads from bronze and stages its inputs inline.

    This avoids writing silver, which is as large as bronze, when a backfill only needs gold.
    """
    staging_models = [get_model(name) for name in model.inputs]

    def build(*raw_dfs: DataFrame) -> DataFrame:
        return model.build(
            *(
                stg_model.build(df)
                for stg_model, df in zip(staging_models, raw_dfs, strict=True)
            )
        )

    inputs = {
        name: columns
        for stg_model in staging_models
        for name, columns in stg_model.inputs.items()
    }
    return replace(model, input_layer=BRONZE, inputs=inputs, build=build)
