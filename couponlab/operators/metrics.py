"""Evaluation metrics over scored, labelled rows.

* ``roc_auc``: the exact global ROC AUC (ties earn half credit), from Spark ML's
  binary evaluator without down-sampling: a distributed sort of the distinct
  scores with per-partition cumulative counts.
* ``binned_roc_auc``: scores bucketed into a fixed number of equal-width bins by
  one aggregation (at most ``bins`` rows leave it), then the AUC over bins with
  pairs inside a bin counted as ties.  Its error against the exact AUC is at
  most ``sum(pos_b * neg_b) / (2 P N)``, which is returned as ``max_error``.
* ``squared_error``: the sum of ``(p - y)^2`` and the row count.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def label_counts(df: DataFrame, label: str = "label", weight: str | None = None) -> tuple[int, int]:
    """``(n_pos, n_neg)`` of a labelled DataFrame; a row counts ``weight`` times."""
    times = F.col(weight) if weight else F.lit(1)
    row = df.agg(F.sum(F.when(F.col(label) == 1, times)).alias("p"),
                 F.sum(F.when(F.col(label) == 0, times)).alias("n")).first()
    return int(row["p"] or 0), int(row["n"] or 0)


def roc_auc_value(df: DataFrame, score: str = "probability", label: str = "label",
                  counts: tuple[int, int] | None = None, weight: str | None = None) -> float | None:
    """Exact global AUC, or None when one class is absent.

    ``counts`` may pass known class sizes; a row counts ``weight`` times.
    """
    n_pos, n_neg = counts if counts is not None else label_counts(df, label, weight)
    if n_pos == 0 or n_neg == 0:
        return None
    data = df.select(F.col(score).cast("double").alias("raw"), F.col(label).cast("double").alias("y"),
                     (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("times"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="y", weightCol="times",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(data))


def roc_auc(spark: SparkSession, df: DataFrame, score: str = "probability", label: str = "label") -> DataFrame:
    """One row ``(auc, n_pos, n_neg)``; ``auc`` NULL when either class is absent."""
    n_pos, n_neg = label_counts(df, label)
    auc = roc_auc_value(df, score, label, (n_pos, n_neg))
    return spark.createDataFrame([(auc, n_pos, n_neg)], "auc double, n_pos bigint, n_neg bigint")


def binned_roc_auc(df: DataFrame, score: str = "probability", label: str = "label",
                   bins: int = 10000, low: float = 0.0, high: float = 1.0) -> DataFrame:
    """One row ``(auc, n_pos, n_neg, max_error)`` from scores bucketed into ``bins``.

    Scores outside ``[low, high]`` fall into the end bins.
    """
    width = (high - low) / bins
    bucket = F.least(F.greatest(F.floor((F.col(score) - F.lit(low)) / F.lit(width)), F.lit(0)),
                     F.lit(bins - 1)).cast("int")
    per_bin = df.groupBy(bucket.alias("b")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label) == 0, 1)).alias("neg"))
    # At most ``bins`` rows: a running sum over them is bounded work.
    ordered = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    cum = per_bin.select("b", "pos", "neg", F.coalesce(F.sum("neg").over(ordered), F.lit(0)).alias("below"))
    totals = cum.agg(
        F.sum(F.col("pos") * (F.col("below") + F.col("neg") / 2.0)).alias("num"),
        F.sum(F.col("pos") * F.col("neg") / 2.0).alias("tie"),
        F.sum("pos").cast("bigint").alias("n_pos"), F.sum("neg").cast("bigint").alias("n_neg"))
    pairs = F.col("n_pos") * F.col("n_neg")
    valid = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return totals.select(
        F.when(valid, F.col("num") / pairs).alias("auc"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.when(valid, F.col("tie") / pairs).alias("max_error"))


def squared_error(df: DataFrame, prob: str = "probability", label: str = "label") -> DataFrame:
    """One row ``(sse, n_rows)``: the sum of squared errors; 0 and 0 when empty."""
    return df.agg(
        F.coalesce(F.sum(F.pow(F.col(prob) - F.col(label), 2)), F.lit(0.0)).alias("sse"),
        F.count(F.lit(1)).alias("n_rows"))
