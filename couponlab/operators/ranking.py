"""Ranking quality within groups, and how sure a difference between two models is.

``placements`` tells for every distinct score which share of the other class it
ranks ahead of.  The mean over the positives (or the negatives) is the ROC AUC.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 10_000


def placements(scored: DataFrame, keys: tuple[str, ...], score: str = "probability", label: str = "label") -> DataFrame:
    """Distinct scores of each group: ``keys, score, pos, neg, beaten_by_pos, beaten_by_neg``.

    ``beaten_by_pos`` is the share of the group's negatives below the score, and
    ``beaten_by_neg`` the share of its positives above it; ties count one half.
    Both are null if the group lacks that class.

    Scores lie in [0, 1] and are counted in two steps, within equal ranges of
    scores and over the at most ``BUCKETS`` ranges of a group, so a group with
    most of the rows is not sorted by one task.
    """
    bucket = F.least(F.floor(F.col(score) * BUCKETS), F.lit(BUCKETS - 1)).alias("_bucket")
    distinct = scored.groupBy(*keys, bucket, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    lower = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*keys)
    ranges = (distinct.groupBy(*keys, "_bucket").agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
              .select(*keys, "_bucket", *[F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_lower") for c in ("_pos", "_neg")],
                      *[F.sum(c).over(group).alias(f"{c}_all") for c in ("_pos", "_neg")]))
    earlier = Window.partitionBy(*keys, "_bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)

    def below(name: str) -> Column:
        return F.col(f"_{name}_lower") + F.coalesce(F.sum(name).over(earlier), F.lit(0)) + F.col(name) / 2

    def share(part: Column, whole: str) -> Column:
        return F.when(F.col(whole) > 0, part / F.col(whole))

    return distinct.join(ranges, [*keys, "_bucket"]).select(
        *keys, "score", "pos", "neg", share(below("neg"), "_neg_all").alias("beaten_by_pos"),
        share(F.col("_pos_all") - below("pos"), "_pos_all").alias("beaten_by_neg"))


def group_auc(placed: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``keys, auc`` from ``placements`` with the same keys; null for groups that lack a class."""
    pos = F.sum("pos")
    return placed.groupBy(*keys).agg(F.when(pos > 0, F.sum(F.col("pos") * F.col("beaten_by_pos")) / pos).alias("auc"))


def redrawn_gain(differences: DataFrame, cells: int = 10_000, draws: int = 2000, seed: int = 17) -> tuple[float, float]:
    """2.5% and 97.5% points of the mean gain when rows are redrawn with replacement.

    ``differences`` has ``row_id, label, gain``: how much better the second model
    places the row than the first, so both models see the same rows in every
    draw.  The gain in AUC is the mean over the positives, and over the negatives.

    Rows are dealt into at most ``cells`` cells per label, which are then redrawn
    instead of single rows.  Cells are random, so their sums vary as redrawn
    rows do, and the work per draw does not grow with the data.
    """
    sums = (differences.groupBy("label", F.pmod(F.xxhash64("row_id"), F.lit(cells)).alias("cell"))
            .agg(F.count("*").alias("n"), F.sum("gain").alias("gain")).orderBy("label", "cell").toPandas())
    rng, shift = np.random.default_rng(seed), np.zeros(draws)
    gain = 0.0
    for _, part in sums.groupby("label"):
        rows, total = part["n"].to_numpy(float), part["gain"].to_numpy(float)
        gain = total.sum() / rows.sum()
        for at in range(0, draws, 100):
            times = rng.multinomial(len(rows), np.full(len(rows), 1 / len(rows)), size=min(100, draws - at))
            shift[at:at + 100] += times @ total / (times @ rows) - gain
    low, high = np.quantile(gain + shift, [0.025, 0.975])
    return float(low), float(high)
