"""Linear models fitted with Spark ML and scored as native column expressions.

Features are SQL expressions, with nulls imputed as 0. A fitted model is returned as a Column, so
scoring requires neither ML vectors nor a UDF.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty keeps the fit stable when features are constant or collinear.
_REG_PARAM = 1e-4


def fit_linear(examples: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a single-pass least-squares model and return the prediction column for ``label``.

    The prediction is 0 if ``examples`` is empty.
    """
    training = _build_training_set(examples, features, label)
    if (constant := _get_constant_label(training)) is not None:
        return F.lit(constant)
    model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(training)
    return F.expr(_linear_predictor_sql(model, features))


def fit_logistic(examples: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a logistic regression and return the probability that the boolean ``label`` is true.

    The probability is 0 if ``examples`` is empty.
    """
    training = _build_training_set(examples, features, label)
    if (constant := _get_constant_label(training)) is not None:
        return F.lit(constant)
    model = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(training)
    return F.expr(f"1 / (1 + exp(-({_linear_predictor_sql(model, features)})))")


def clip_sql(expr: str, low: float, high: float) -> str:
    """Return SQL that clips ``expr`` to a range, limiting the influence of outliers on a fit."""
    return f"if({expr} IS NULL, NULL, least(greatest({expr}, {low}), {high}))"


def _build_training_set(
    examples: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    vector = array_to_vector(
        F.expr(f"array({', '.join(map(_to_double_sql, features))})")
    )
    return examples.select(
        vector.alias("features"), F.expr(f"double({label}) AS label")
    )


def _get_constant_label(training: DataFrame) -> float | None:
    """Return the label if it is constant, 0.0 if there are no labels, and None otherwise."""
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    return (min_label or 0.0) if min_label == max_label else None


def _linear_predictor_sql(model, features: Sequence[str]) -> str:
    weights = model.coefficients.toArray().tolist()
    terms = [
        f"{weight!r}D * {_to_double_sql(feature)}"
        for weight, feature in zip(weights, features)
    ]
    return " + ".join([f"{model.intercept!r}D", *terms])


def _to_double_sql(feature: str) -> str:
    return f"coalesce(double({feature}), 0D)"
