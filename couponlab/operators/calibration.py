"""Scores turned into probabilities that match known outcomes, by a rising step function."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calibration:
    """A function of the score that never falls; between known scores it is linear, beyond them constant."""

    model: IsotonicRegressionModel

    def apply(self, scored: DataFrame, score: str = "probability", out: str = "calibrated") -> DataFrame:
        """Add the calibrated probability to every row."""
        return self.model.copy().setFeaturesCol(score).setPredictionCol(out).transform(scored)

    def save(self, path: str) -> None:
        """Write the function for later runs; fails if ``path`` exists."""
        self.model.save(path)


def load_calibration(path: str) -> Calibration:
    return Calibration(IsotonicRegressionModel.load(path))


def fit_calibration(scored: DataFrame, score: str = "probability", label: str = "label") -> Calibration | None:
    """The rising function with the least squared error to the labels; None without rows.

    Rows with equal scores are averaged first, with their number as weight, so
    the fit works on distinct scores.
    """
    rows = scored.groupBy(F.col(score).alias("score")).agg(
        F.avg(F.col(label).cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("weight"))
    if rows.isEmpty():
        return None
    return Calibration(IsotonicRegression(featuresCol="score", labelCol="share", weightCol="weight").fit(rows))
