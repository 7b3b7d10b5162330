"""Choose the size of boosted trees on a month of its own, then measure the choice once on the hold-out."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from couponlab import schemas
from couponlab.functions.vocab import HOLDOUT_START, TRAIN_START
from couponlab.operators import boosting, metrics
from couponlab.operators.saved_models import load_model, save_model
from couponlab.plans import datasets
from couponlab.plans.jobs import distinct_rows, run_parallel
from couponlab.session import work_dir
from couponlab.sources import tables

DEPTHS = (2, 3, 4)
TREES = (50, 100)
SUBSAMPLE = 0.8
VALIDATION_START = "2016-05-01"
TUNING_FIELDS = ("depth int, trees int, n_train bigint, n_validation bigint, auc_validation double, chosen boolean, auc_holdout double")


def tune(spark: SparkSession, history_path: str, model_path: str, depths: Iterable[int] = DEPTHS, sizes: Iterable[int] = TREES,
         start: str = TRAIN_START, validation_start: str = VALIDATION_START, holdout_start: str = HOLDOUT_START) -> DataFrame:
    """One row per depth and number of trees, with the AUC on the validation month.

    The best pair (then the smaller depth, then fewer trees) is trained anew on
    all receipts before ``holdout_start``, saved at ``model_path``, loaded from there
    and measured on the hold-out.  Trees are added one after the other,
    so a smaller model is the beginning of the larger one, and each depth is
    fitted once.  An AUC is null if its training or measured rows lack a label;
    without training rows no model is saved.
    """
    sizes = sorted(sizes)
    raw = spark.read.parquet(history_path)
    train, validation = (datasets.training_set(raw, *days, "extended") for days in ((start, validation_start), (validation_start, holdout_start)))
    known, asked = metrics.label_counts(train), metrics.label_counts(validation)

    measured = all(known + asked)
    if measured:
        train, validation = boosting.bin_rows(train), distinct_rows(validation)

    def fit(rows: DataFrame | boosting.BinnedRows, depth: int, trees: int) -> boosting.BoostedTrees:
        return boosting.fit_boosted(rows, boosting.DEVIANCE, trees=trees, depth=depth, subsample=SUBSAMPLE)

    def measure(depth: int) -> list[tuple]:
        if not measured:
            return [(depth, n, None) for n in sizes]
        model = fit(train, depth, sizes[-1])
        scored = [replace(model, trees=model.trees[:n]).score(validation, keep=("label", "weight")) for n in sizes]
        return [(depth, n, metrics.roc_auc_value(s, counts=asked, weight="weight")) for n, s in zip(sizes, scored)]

    found = [row for rows in run_parallel([lambda d=d: measure(d) for d in depths]) for row in rows]
    best = min(found, key=lambda r: (r[2] is None, -(r[2] or 0.0), r[0], r[1]))
    whole = datasets.training_set(raw, start, holdout_start, "extended")
    auc, learnt = None, metrics.label_counts(whole)
    if any(learnt):
        save_model(spark, fit(whole, best[0], best[1]), model_path)
        if all(learnt):
            holdout = distinct_rows(datasets.holdout_set(raw, holdout_start, "extended"))
            auc = metrics.roc_auc_value(load_model(spark, model_path).score(holdout, keep=("label", "weight")), weight="weight")
    return spark.createDataFrame(
        [(d, n, sum(known), sum(asked), a, (d, n, a) == best, auc if (d, n, a) == best else None) for d, n, a in found], TUNING_FIELDS)


def tune_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth 2 to 4 and 50 or 100 trees, chosen on May receipts and measured on June."""
    return tune(spark, tables.table_path(tables_dir, schemas.OFFLINE_TABLE), f"{work_dir(spark, 'tuning')}/model")
