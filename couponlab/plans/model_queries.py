"""Queries over fitted or given models: training-row scores, coefficients, metrics.

Each takes ``(spark, tables_dir)``.  Training features are materialised once
with ``checkpoint()`` (in the session's shared folder) so the fit and the
scoring pass read the same rows without recomputing the feature plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlab.functions.labels import redemption_label
from couponlab.functions.vocab import HOLDOUT_START, SCORING_START
from couponlab.operators import boosting, features, metrics, models, splits
from couponlab.sources import tables


def training_features(spark: SparkSession, tables_dir: str, feature_set: str,
                      start: str = "2016-01-01", end: str | None = "2016-06-01") -> DataFrame:
    """Labelled features of the receipts in ``[start, end)``, materialised."""
    batch = splits.train_window(tables.load_typed_offline(spark, tables_dir, start, end), start, end)
    return features.stored_features(batch, feature_set)


# ---- given stand-in model ---------------------------------------------------

def fixed_logistic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """July scoring receipts scored by the stand-in logistic model on basic features."""
    sco = splits.scoring_window(tables.load_typed_scoring(spark, tables_dir, SCORING_START))
    return models.STAND_IN_LOGISTIC.score(features.basic_features(sco, label=False))


def _scored_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    hold = splits.holdout_consistent(tables.load_typed_offline(spark, tables_dir, HOLDOUT_START))
    feats = features.basic_features(hold)
    return feats.select("row_id", "label", models.STAND_IN_LOGISTIC.probability().alias("probability"))


def fixed_logistic_binned_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned ROC AUC of the stand-in model on the consistent hold-out."""
    return metrics.binned_roc_auc(_scored_holdout(spark, tables_dir)).select("auc", "n_pos", "n_neg")


def fixed_logistic_squared_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of squared errors of the stand-in model on the consistent hold-out."""
    return metrics.squared_error(_scored_holdout(spark, tables_dir))


def distance_score_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact hold-out AUC of the score ``-distance`` (missing distance scores 1)."""
    hold = splits.holdout_consistent(tables.load_typed_offline(spark, tables_dir, HOLDOUT_START))
    scored = hold.select((-F.coalesce(F.col("distance"), F.lit(-1))).cast("double").alias("score"),
                         redemption_label().alias("label"))
    return metrics.roc_auc(spark, scored, score="score")


# ---- fitted models on the January-May training window ----------------------

def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and 47 coefficients of L2 logistic regression on basic features."""
    fitted = models.fit_logistic(training_features(spark, tables_dir, "basic"))
    return spark.createDataFrame(models.logistic_terms(fitted), "term string, coefficient double")


def _training_scores(spark, tables_dir, feature_set, fit, out="probability") -> DataFrame:
    train = training_features(spark, tables_dir, feature_set)
    fitted = fit(train)
    return fitted.score(train, keep=("row_id", "label"), out=out)


def deviance_boost_training_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-row probabilities of logistic-loss boosted trees on extended features."""
    return _training_scores(spark, tables_dir, "extended",
                            lambda t: boosting.fit_boosted(t, boosting.DEVIANCE))


def subsampled_boost_training_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-row probabilities of boosted trees fitted on seeded 80% row samples."""
    return _training_scores(spark, tables_dir, "extended",
                            lambda t: boosting.fit_boosted(t, boosting.DEVIANCE, subsample=0.8))


def exponential_boost_training_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-row probabilities of exponential-loss boosting on basic features."""
    return _training_scores(spark, tables_dir, "basic",
                            lambda t: boosting.fit_boosted(t, boosting.EXPONENTIAL))


def newton_boost_training_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-row probabilities of Newton boosting (lambda 1) on extended features."""
    return _training_scores(spark, tables_dir, "extended",
                            lambda t: boosting.fit_boosted(t, boosting.NEWTON))


def squared_boost_training_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw training-row predictions of squared-error boosted regression trees on basic features."""
    return _training_scores(spark, tables_dir, "basic",
                            lambda t: boosting.fit_boosted(t, boosting.SQUARED), out="prediction")
