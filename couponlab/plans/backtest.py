"""How well a model would have ranked each month's receipts, had it been trained just before.

A receipt's outcome is known once its redemption horizon is over.  Receipts are
summed up once, by features, label, month of receipt and the first month that
could train on them.  Each month's training table is then the sum of those of
the months before plus what has become known since, and no month reads the
receipts again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlab import schemas
from couponlab.functions.vocab import REDEMPTION_HORIZON_DAYS, TRAIN_START
from couponlab.operators import features, metrics, models, splits
from couponlab.plans.jobs import run_parallel
from couponlab.session import materialise, work_dir
from couponlab.sources import sinks, tables

MONTHS = ("2016-02", "2016-03", "2016-04", "2016-05", "2016-06")
BACKTEST_FIELDS = "month string, n_train bigint, n_holdout bigint, auc double"


def monthly_counts(offline: DataFrame, start: str | dt.date = TRAIN_START) -> DataFrame:
    """Receipts from ``start`` on, as weighted rows ``features, label, month, known_month, weight``.

    ``known_month`` is the first month all of whose days come after the receipt's
    horizon, so its outcome may train a model for that month.
    """
    rows = features.basic_features(splits.train_since(offline, start), keys=(), extra=("date_received",))
    last_day = F.date_add("date_received", REDEMPTION_HORIZON_DAYS)
    return (rows.groupBy("features", F.col("label").cast("double").alias("label"), F.date_format("date_received", "yyyy-MM").alias("month"),
                         F.date_format(F.add_months(F.trunc(last_day, "month"), 1), "yyyy-MM").alias("known_month"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def backtest(spark: SparkSession, history_path: str, metrics_path: str, months: Iterable[str] = MONTHS,
             start: str = TRAIN_START) -> DataFrame:
    """Append ``month, n_train, n_holdout, auc`` of each month to ``metrics_path`` and return the table.

    ``auc`` is null unless training and hold-out rows hold both labels.  Months
    already in the table are kept, so an interrupted run goes on where it
    stopped.  A month that does not come after ``start`` is refused, since its
    training window would overlap it.
    """
    months = list(months)
    if early := [m for m in months if dt.date.fromisoformat(f"{m}-01") <= dt.date.fromisoformat(str(start))]:
        raise ValueError(f"training from {start} on overlaps the hold-out months {early}")
    done = set()
    if sinks.path_exists(spark, metrics_path):
        done = {r["month"] for r in spark.read.schema(BACKTEST_FIELDS).parquet(metrics_path).select("month").collect()}
    left = [m for m in months if m not in done]
    if left:
        counts = materialise(monthly_counts(tables.typed_offline_history(spark.read.parquet(history_path), start), start))

        def measure(month: str) -> tuple:
            train = counts.where(F.col("known_month") <= month).groupBy("features", "label").agg(F.sum("weight").alias("weight"))
            holdout = counts.where(F.col("month") == month)
            known, asked = metrics.label_counts(train, weight="weight"), metrics.label_counts(holdout, weight="weight")
            auc = None
            if all(known) and all(asked):
                scored = models.fit_compressed(train).score(holdout, keep=("label", "weight"))
                auc = metrics.roc_auc_value(scored, counts=asked, weight="weight")
            return month, sum(known), sum(asked), auc

        for row in run_parallel([lambda m=m: measure(m) for m in left]):
            sinks.append_metrics(spark.createDataFrame([row], BACKTEST_FIELDS), metrics_path)
    return spark.read.schema(BACKTEST_FIELDS).parquet(metrics_path)


def monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking quality for February to June, each month with a model of outcomes known before it."""
    return backtest(spark, tables.table_path(tables_dir, schemas.OFFLINE_TABLE), f"{work_dir(spark, 'backtest')}/metrics")
