"""Registered model queries on the sf0.001 tables: held-out accuracy and the laws of each score."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from couponlab.operators import metrics
from couponlab.plans import jobs
from couponlab.plans import model_queries as mq
from couponlab.plans import tables_queries as q


def _laws(df, prob="probability"):
    rows = df.collect()
    assert rows, "no rows"
    assert len({r["row_id"] for r in rows}) == len(rows)
    if prob == "probability":
        assert all(0.0 < r[prob] < 1.0 for r in rows)
    return rows


def _same_features_same_score(spark, scores, feats, prob="probability"):
    joined = scores.join(feats.select("row_id", "features"), "row_id")
    spread = joined.groupBy("features").agg((F.max(prob) - F.min(prob)).alias("d"))
    assert spread.agg(F.max("d")).first()[0] == pytest.approx(0.0, abs=1e-12)


def _log_loss(rows):
    n = len(rows)
    pos = sum(r["label"] for r in rows) / n
    model = -sum(math.log(r["probability"]) if r["label"] else math.log(1 - r["probability"]) for r in rows) / n
    base = -(pos * math.log(pos) + (1 - pos) * math.log(1 - pos))
    return model, base


def test_holdout_logistic_basic(spark, tiny_dir):
    scores = jobs.holdout_logistic_basic_job(spark, tiny_dir)
    rows = _laws(scores)
    labels = {r["row_id"]: r["label"] for r in q.holdout_window_rows(spark, tiny_dir)
              .select("row_id", F.when(F.col("date_used").isNotNull()
                                       & (F.col("date_used") <= F.date_add("date_received", 15)), 1)
                      .otherwise(0).alias("label")).collect()}
    assert {r["row_id"]: r["label"] for r in rows} == labels
    assert metrics.roc_auc_value(scores) > 0.55


def test_score_logistic_basic_scores_every_july_receipt(spark, tiny_dir):
    scores = jobs.score_logistic_basic_job(spark, tiny_dir)
    _laws(scores)
    assert scores.count() == q.scoring_window_rows(spark, tiny_dir).count()
    _same_features_same_score(spark, scores, q.scoring_basic_features(spark, tiny_dir))


def test_deviance_boost_training_scores(spark, tiny_dir):
    scores = mq.deviance_boost_training_scores(spark, tiny_dir)
    rows = _laws(scores)
    model, base = _log_loss(rows)
    assert model < base
    assert metrics.roc_auc_value(scores) > 0.6
    _same_features_same_score(spark, scores, q.training_extended_features(spark, tiny_dir))


def test_exponential_boost_training_scores(spark, tiny_dir):
    scores = mq.exponential_boost_training_scores(spark, tiny_dir)
    rows = _laws(scores)
    model, base = _log_loss(rows)
    assert model < base
    assert metrics.roc_auc_value(scores) > 0.6
    _same_features_same_score(spark, scores, q.training_basic_features(spark, tiny_dir))


def test_squared_boost_training_predictions(spark, tiny_dir):
    preds = mq.squared_boost_training_predictions(spark, tiny_dir)
    rows = _laws(preds, prob="prediction")
    n = len(rows)
    mean = sum(r["label"] for r in rows) / n
    mse = sum((r["prediction"] - r["label"]) ** 2 for r in rows) / n
    var = sum((r["label"] - mean) ** 2 for r in rows) / n
    assert mse < var
    assert metrics.roc_auc_value(preds, score="prediction") > 0.6
