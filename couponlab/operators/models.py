"""Logistic regression on compressed training rows.

Training data is a DataFrame of ``features`` (array<double>) and ``label``
(0/1).  Identical rows become one weighted row before a fit.  Indicator layouts
have few distinct vectors, so the fit runs on a table whose size does not grow
with the data, and the weighted objective is exactly that of the single rows.

The model minimises ``sum of log-loss + 0.5 * ||w||^2`` with an unpenalised
intercept.  Spark divides its objective by the row count, hence
``regParam = 1 / n`` without standardisation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponlab.functions.indicators import linear_logit, sigmoid
from couponlab.operators.features import to_vector
from couponlab.session import materialise


def compress(train: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """One row per distinct ``(features, label)`` with ``weight`` = number of rows."""
    return (train.groupBy(F.col(features).alias("features"), F.col(label).cast("double").alias("label"))
                 .agg(F.count(F.lit(1)).cast("double").alias("weight")))


@dataclass(frozen=True)
class FixedLogistic:
    """A logistic model given by its parameters, scored with a JVM-side expression."""

    intercept: float
    weights: tuple[float, ...]
    n_train: int = 0

    def logit(self, features: str = "features") -> Column:
        return linear_logit(features, list(self.weights), self.intercept)

    def probability(self, features: str = "features") -> Column:
        return sigmoid(self.logit(features))

    def score(self, df: DataFrame, keep=("row_id",), out: str = "probability") -> DataFrame:
        return df.select(*keep, self.probability().alias(out))


def fit_logistic(train: DataFrame, tol: float = 1e-12, max_iter: int = 500) -> FixedLogistic:
    """L2 logistic regression: ``sum of log-loss + 0.5 * ||w||^2``, intercept unpenalised."""
    return fit_compressed(compress(train), tol, max_iter)


def fit_compressed(rows: DataFrame, tol: float = 1e-12, max_iter: int = 500) -> FixedLogistic:
    """The same fit from weighted rows ``features, label, weight``."""
    data = materialise(rows)
    n = data.agg(F.sum("weight")).first()[0]
    if not n:
        raise ValueError("cannot fit a model on an empty training set")
    fitted = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                regParam=1.0 / n, elasticNetParam=0.0, standardization=False,
                                fitIntercept=True, tol=tol, maxIter=max_iter).fit(to_vector(data))
    return FixedLogistic(float(fitted.intercept), tuple(fitted.coefficients.toArray().tolist()), int(n))


def logistic_terms(model: FixedLogistic) -> list[tuple[str, float]]:
    """``[('intercept', b), ('f0', w0), ...]`` of a logistic model."""
    return [("intercept", model.intercept)] + [(f"f{i}", w) for i, w in enumerate(model.weights)]


# Stand-in model on the basic layout: intercept -1.5, distance -0.1, each rate
# flag +0.5, each spend-and-save flag +0.3, no-discount flag -0.5.
STAND_IN_LOGISTIC = FixedLogistic(-1.5, tuple([-0.1] + [0.5] * 9 + [0.3] * 36 + [-0.5]))
