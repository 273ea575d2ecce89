"""Linear models over a small number of numeric feature columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit


def linear_score(
    feature_cols: Sequence[str], weights: Iterable[float], intercept: float = 0
) -> Column:
    """Build a column expression that evaluates a fitted linear model.

    Weights are rounded because their least significant digits depend on task completion order.
    """
    terms = (
        col(name) * round(float(weight), 6)
        for name, weight in zip(feature_cols, weights)
    )
    return sum(terms, lit(round(float(intercept), 6)))


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression on the boolean ``label_col`` and return a probability expression.

    Iteratively reweighted least squares needs a few passes over the data, while gradient methods
    need dozens. If either class is missing, the smoothed base rate is returned instead.
    """
    train_df = examples.select(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).persist()
    try:
        total, num_positives = train_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if num_positives in (0, total):
            return lit((num_positives + 1) / (total + 2))
        features_df = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(train_df)
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, maxIter=8, tol=0.01
        )
        model = estimator.fit(features_df)
    finally:
        train_df.unpersist()
    return 1 / (
        1 + exp(-linear_score(feature_cols, model.coefficients, model.intercept))
    )
