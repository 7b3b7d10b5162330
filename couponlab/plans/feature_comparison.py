"""Whether richer features rank the hold-out better, or whether the gain may be chance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlab.operators import features, history, metrics, models, ranking, splits
from couponlab.plans.history_queries import HISTORY_COLUMNS
from couponlab.plans.jobs import run_parallel
from couponlab.session import materialise
from couponlab.sources import tables

COMPARED = ("basic", "extended", "history")
COMPARISON_FIELDS = ("feature_set string, n_holdout bigint, auc double, coupon_auc double, gain double, lower double, upper double")


def with_history(rows: DataFrame, offline: DataFrame, online: DataFrame) -> DataFrame:
    """Basic features, followed by ln(1 + x) of what was known of the user and merchant before the receipt."""
    known = history.features_at_receipt(offline, online, rows)
    past = F.array(*[F.log1p(F.col(c).cast("double")) for c in HISTORY_COLUMNS])
    basic = features.basic_features(known.withColumn("past", past), extra=("coupon_id", "past"))
    return basic.withColumn("features", F.concat("features", "past")).drop("past")


def compare(offline: DataFrame, online: DataFrame) -> DataFrame:
    """One row per feature set: ``feature_set, n_holdout, auc, coupon_auc, gain, lower, upper``.

    Each set trains a logistic model on January to May and ranks the same June
    receipts.  ``coupon_auc`` is the mean AUC within coupons, which no difference
    between coupons can raise.  ``gain`` is the AUC above that of the basic
    features, with the range that holds 95% of the gains when June is redrawn.
    All measures are null unless training and hold-out rows hold both labels.
    """
    spark = offline.sparkSession
    train, holdout = materialise(splits.train_window(offline)), materialise(splits.holdout_window(offline))
    n_holdout = holdout.count()

    def rows(part: DataFrame, name: str) -> DataFrame:
        if name == "history":
            return with_history(part, offline, online)
        return features.build_features(part, name, extra=("coupon_id",))

    def score(name: str) -> DataFrame:
        model = models.fit_logistic(rows(train, name))
        return model.score(rows(holdout, name), keep=("row_id", "coupon_id", "label")).withColumn("feature_set", F.lit(name))

    if not all(metrics.label_counts(features.basic_features(train)) + metrics.label_counts(features.basic_features(holdout))):
        return spark.createDataFrame([(name, n_holdout) + (None,) * 5 for name in COMPARED], COMPARISON_FIELDS)
    scored = materialise(reduce(DataFrame.unionByName, run_parallel([lambda n=n: score(n) for n in COMPARED])))
    placed = materialise(ranking.placements(scored, ("feature_set",)))
    auc = dict(ranking.group_auc(placed, ("feature_set",)).collect())
    within = ranking.group_auc(ranking.placements(scored, ("feature_set", "coupon_id")), ("feature_set", "coupon_id"))
    coupon_auc = dict(within.groupBy("feature_set").agg(F.avg("auc")).collect())

    place = F.when(F.col("label") == 1, F.col("beaten_by_pos")).otherwise(F.col("beaten_by_neg"))
    per_row = (scored.withColumnRenamed("probability", "score").join(placed, ["feature_set", "score"])
               .groupBy("row_id", "label").agg(*[F.max(F.when(F.col("feature_set") == n, place)).alias(n) for n in COMPARED]))
    per_row = materialise(per_row)
    found = [("basic", n_holdout, auc["basic"], coupon_auc["basic"], 0.0, 0.0, 0.0)]
    for name in COMPARED[1:]:
        gain = auc[name] - auc["basic"]
        low, high = ranking.redrawn_gain(per_row.select("row_id", "label", (F.col(name) - F.col("basic")).alias("gain")))
        found.append((name, n_holdout, auc[name], coupon_auc[name], gain, low, high))
    return spark.createDataFrame(found, COMPARISON_FIELDS)


def compare_feature_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic, extended and history features compared on the June receipts."""
    return compare(tables.load_typed_offline(spark, tables_dir), tables.load_typed_online(spark, tables_dir))
