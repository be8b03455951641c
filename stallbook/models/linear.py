"""Linear models over the columns of a DataFrame whose names start with `x_`."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame

_HASH_BUCKETS = 2**13
# A value of up to this many times its column's typical size leaves a row its full weight.
_OUTLIER_FACTOR = 10
# Fits stop on their tolerance long before this, and fail if they do not.
_MAX_ITERATIONS = 2000


def features(examples: DataFrame) -> list[str]:
    return [name for name in examples.columns if name.startswith("x_")]


def fit_robust_regression(examples: DataFrame, label: str) -> PipelineModel:
    """Robust least squares on numeric features. The model adds `prediction`, 0 without examples.

    A row with a value far beyond its column's typical size, the geometric mean, is weighed down:
    the further out it lies, the less it pulls. No value is clipped, and units play no part.

    One aggregation gives the sums of products that the solution needs, and the model is a plain
    formula. Both run as generated code, several times faster than building a vector for each row.
    """
    terms = ["1D", *features(examples)]
    columns = [*terms, "label"]
    labelled = examples.selectExpr(*terms[1:], f"double({label}) AS label")
    typical = labelled.selectExpr(
        *(f"nvl(exp(avg(ln(abs({c})))), 1)" for c in columns)
    ).first()
    excess = [
        f"abs({c}) / {_OUTLIER_FACTOR * size!r}D" for c, size in zip(columns, typical)
    ]
    weighed = labelled.selectExpr(
        "*", f"pow(greatest(1, {', '.join(excess)}), -3) AS weight"
    )
    upper = np.triu_indices(len(columns))
    sums = [
        f"nvl(sum(weight * {columns[i]} * {columns[j]}), 0)" for i, j in zip(*upper)
    ]
    totals = weighed.selectExpr(*sums).first()
    products = np.empty((len(columns), len(columns)))
    products[upper] = products.T[upper] = totals

    # On a common scale, features that are constant or coincide can be told from merely small ones.
    scale = np.sqrt(products.diagonal()[:-1])
    scale[scale == 0] = 1
    equations = products[:-1, :-1] / np.outer(scale, scale)
    weights = (
        np.linalg.lstsq(equations, products[:-1, -1] / scale, rcond=1e-9)[0] / scale
    )
    formula = " + ".join(
        f"{weight!r}D * {term}" for weight, term in zip(weights.tolist(), terms)
    )
    statement = f"SELECT *, {formula} AS prediction FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])


def fit_logistic_regression(
    examples: DataFrame,
    label: str,
    penalty: float,
    encoders: Sequence[Transformer] = (),
) -> PipelineModel:
    """Logistic regression for a boolean `label`, on hashed features unless `encoders` are given.

    Hashing needs no pass over the data and no vocabulary, and a state or category that first
    appears at scoring time simply has no effect.
    """
    names = features(examples)
    encoders = list(encoders) or [
        FeatureHasher(inputCols=names, outputCol="features", numFeatures=_HASH_BUCKETS)
    ]
    observed = examples.selectExpr(*names, f"double({label}) AS label")
    # With a featureless example of each outcome, a model exists however few the real ones are.
    blank = ["''" if kind == "string" else "0" for _, kind in observed.dtypes[:-1]]
    prior = examples.sparkSession.sql(
        f"SELECT {', '.join(blank)}, explode(array(0, 1))"
    )
    training = PipelineModel(encoders).transform(observed.union(prior))
    fitted = LogisticRegression(
        regParam=penalty, maxIter=_MAX_ITERATIONS, tol=1e-4
    ).fit(training)
    if fitted.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(f"The model of {label} did not converge")
    return PipelineModel([*encoders, fitted])


def positive_probability() -> Column:
    """The probability that a model of `fit_chance` gives to a true label."""
    return vector_to_array("probability")[1]
