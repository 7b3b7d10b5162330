"""Monthly backtest and calibration: windows, known outcomes, later rows, and the best rising function."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from couponlab.operators import calibration, metrics, models, splits
from couponlab.operators.features import basic_features
from couponlab.plans import backtest, calibrated_scores
from couponlab.sources import tables


def test_each_month_trains_on_known_outcomes_only(spark, small_dir):
    rows = {r["month"]: r for r in backtest.monthly_backtest(spark, small_dir).collect()}
    assert sorted(rows) == list(backtest.MONTHS)
    offline = tables.load_typed_offline(spark, small_dir)
    for month in ("2016-02", "2016-06"):
        first = F.lit(f"{month}-01").cast("date")
        train = splits.coupon_receipts(offline).where((F.date_add("date_received", 15) < first) & (F.col("date_received") >= "2016-01-01"))
        holdout = splits.coupon_receipts(offline).where(F.date_format("date_received", "yyyy-MM") == month)
        assert (rows[month]["n_train"], rows[month]["n_holdout"]) == (train.count(), holdout.count())
        scored = models.fit_logistic(basic_features(train)).score(basic_features(holdout), keep=("label",))
        assert rows[month]["auc"] == pytest.approx(metrics.roc_auc_value(scored), abs=1e-4)


def test_later_rows_change_no_earlier_month(spark, tiny_dir, tmp_path):
    raw = tables.read_table(spark, tiny_dir, "offline_history")
    raw.where("date_received < '20160401' or date_received = 'null'").write.parquet(str(tmp_path / "early"))
    early = {tuple(r) for r in backtest.backtest(spark, str(tmp_path / "early"), str(tmp_path / "a")).collect()}
    whole = backtest.backtest(spark, tables.table_path(tiny_dir, "offline_history"), str(tmp_path / "b"), backtest.MONTHS[:2])
    assert {tuple(r) for r in whole.collect()} <= early
    assert {r[3] for r in early if r[0] > "2016-04"} == {None}
    resumed = backtest.backtest(spark, tables.table_path(tiny_dir, "offline_history"), str(tmp_path / "b"))
    assert resumed.count() == 5
    with pytest.raises(ValueError):
        backtest.backtest(spark, "unused", str(tmp_path / "c"), ["2016-01"])


def best_rising(scores, labels):
    """Pool neighbours that fall, one at a time."""
    groups = [[s, float(labels[scores == s].sum()), int((scores == s).sum())] for s in np.unique(scores)]
    pools = []
    for s, total, n in groups:
        pools.append([[s], total, n])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [pools[-1][0] + last[0], pools[-1][1] + last[1], pools[-1][2] + last[2]]
    return {s: total / n for own, total, n in pools for s in own}


def test_calibration_is_the_best_rising_function(spark, tiny_dir):
    rows = calibrated_scores.calibrated_july_scores(spark, tiny_dir).collect()
    june, july = ([r for r in rows if (r["label"] is None) == later] for later in (False, True))
    assert june and july
    want = best_rising(np.array([r["probability"] for r in june]), np.array([r["label"] for r in june]))
    assert all(r["calibrated"] == pytest.approx(want[r["probability"]], abs=1e-9) for r in june)
    assert np.mean([r["calibrated"] for r in june]) == pytest.approx(np.mean([r["label"] for r in june]))
    ordered = sorted((r["probability"], r["calibrated"]) for r in rows)
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(ordered, ordered[1:]))


def test_no_outcomes_give_no_calibration(spark):
    assert calibration.fit_calibration(spark.createDataFrame([], "probability double, label int")) is None
