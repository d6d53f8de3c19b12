"""Fit and evaluate linear models. A fitted model is returned as a column expression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.functions.logic import sum_columns

# A small ridge penalty keeps coefficients finite when features are collinear or perfectly separate the labels.
L2_PENALTY = 1e-4


@dataclass(frozen=True)
class PredictionResult:
    """A model's predictions and its evaluation metrics on held-out rows (None if there are no such rows)."""

    rows: DataFrame
    quality: dict[str, float | None]


def fit_huber_regression(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    delta: float,
    num_iterations: int = 3,
) -> Column:
    """Estimate `label` under the Huber loss, using iteratively reweighted least squares on non-null numeric features.

    All rows are used, but those with an absolute residual above `delta` are downweighted to cap their influence.
    """
    estimate = _fit_glm(train_df, features, label, "gaussian")
    for _ in range(num_iterations):
        weight = delta / F.greatest(F.abs(F.col(label) - estimate), F.lit(delta))
        estimate = _fit_glm(train_df, features, label, "gaussian", weight)
    return estimate


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression and return the probability that the boolean `label` is true."""
    return 1 / (1 + F.exp(-_fit_glm(train_df, features, label, "binomial")))


def _fit_glm(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    family: str,
    weight: Column | float = 1.0,
) -> Column:
    """Return the linear predictor, or a constant if the data is empty or lacks variance. Scans the data a few times."""
    columns = [label, *features]
    df = train_df.select(
        *(F.col(name).cast("double") for name in columns), F.lit(weight).alias("weight")
    )
    variance_checks = [F.min(name) < F.max(name) for name in columns]
    count, label_sum, label_varies, *feature_varies = df.agg(
        F.count("*"), F.sum(label), *variance_checks
    ).first()
    varying_features = [
        name for name, varies in zip(features, feature_varies) if varies
    ]
    if not count:
        return F.lit(0.0)
    if not (label_varies and varying_features):
        return F.lit(
            label_sum / count
            if family == "gaussian"
            else math.log((label_sum + 1) / (count - label_sum + 1))
        )
    vectors = VectorAssembler(
        inputCols=varying_features, outputCol="features"
    ).transform(df)
    regression = GeneralizedLinearRegression(
        family=family, labelCol=label, regParam=L2_PENALTY, tol=1e-4
    )
    model = regression.setWeightCol("weight").fit(vectors)
    return model.intercept + sum_columns(
        F.col(name).cast("double") * float(coef)
        for name, coef in zip(varying_features, model.coefficients)
    )


def area_under_roc(df: DataFrame, label: str, score: str) -> float | None:
    """Compute ROC AUC over the labelled rows. Return None unless both classes are present."""
    labelled = df.where(F.isnotnull(label)).select(F.col(label).cast("double"), score)
    if not labelled.agg(F.min(label) < F.max(label)).first()[0]:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label
    ).evaluate(labelled)
