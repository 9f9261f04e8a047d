"""Fit a generalised linear model and return its prediction as a column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit

from orecart.sources.scratch import materialize

RIDGE_PENALTY = 1e-3


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability that ``label`` is true."""
    return _fit(train_df, features, label.cast("int"), "binomial")


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear regression and return the predicted value of ``label``."""
    return _fit(train_df, features, label, "gaussian")


def _fit(
    train_df: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column:
    """Fit a GLM, falling back to a constant only if the training set is empty or has a single distinct label.

    Features must be non-null. Coefficients are rounded so that the model is reproducible regardless of partitioning.
    """
    feature_cols = [
        feature.cast("double").alias(f"x{index}")
        for index, feature in enumerate(features)
    ]
    labelled_df = materialize(
        train_df.select(*feature_cols, label.cast("double").alias("label"))
    )
    min_label, max_label = labelled_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(min_label or 0.0)

    assembled_df = VectorAssembler(
        inputCols=labelled_df.columns[:-1], outputCol="features"
    ).transform(labelled_df)
    model = GeneralizedLinearRegression(family=family, regParam=RIDGE_PENALTY).fit(
        assembled_df
    )
    terms = (
        feature.cast("double") * round(float(weight), 6)
        for feature, weight in zip(features, model.coefficients)
    )
    score = sum(terms, lit(round(model.intercept, 6)))
    return 1 / (1 + exp(-score)) if family == "binomial" else score
