"""Comparison of feature sets and tuning of boosted trees: exact ranks, redrawn rows, and untouched hold-out."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from couponlab.operators import metrics, models, ranking, splits
from couponlab.operators.features import basic_features
from couponlab.plans import feature_comparison, tuning
from couponlab.sources import tables


def auc(scores, labels):
    pos, neg = scores[labels == 1], scores[labels == 0]
    return ((pos[:, None] > neg).mean() + (pos[:, None] == neg).mean() / 2) if len(pos) and len(neg) else None


def test_group_auc_equals_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = [(int(g), float(np.round(rng.uniform(), d)), int(rng.uniform() < 0.3)) for g, d in zip(rng.integers(0, 4, 900), rng.integers(1, 7, 900))]
    rows += [(9, 0.5, 1), (9, 1.0, 1), (10, 0.0, 0)]
    placed = ranking.placements(spark.createDataFrame(rows, "g int, probability double, label int"), ("g",))
    found = dict(ranking.group_auc(placed, ("g",)).collect())
    data = np.array(rows)
    for g in found:
        own = data[data[:, 0] == g]
        assert found[g] == (pytest.approx(auc(own[:, 1], own[:, 2])) if g < 9 else None)


def test_redrawn_gain_equals_a_plain_bootstrap(spark):
    """The second score is the first with less noise, made up for the test."""
    rng = np.random.default_rng(5)
    label = (rng.uniform(size=1200) < 0.2).astype(int)
    signal = 0.3 + 0.15 * label
    a, b = (np.clip(signal + rng.normal(0, s, 1200), 0, 1) for s in (0.25, 0.18))
    plain = []
    for _ in range(1500):
        i = rng.integers(0, 1200, 1200)
        plain.append(auc(b[i], label[i]) - auc(a[i], label[i]))
    want = np.quantile(plain, [0.025, 0.975])
    rows = []
    for s in (a, b):
        pos, neg = s[label == 1], s[label == 0]
        rows.append([np.mean(neg < x) + np.mean(neg == x) / 2 if y else np.mean(pos > x) + np.mean(pos == x) / 2 for x, y in zip(s, label)])
    gains = [(i, int(y), float(v)) for i, (y, v) in enumerate(zip(label, np.subtract(rows[1], rows[0])))]
    found = ranking.redrawn_gain(spark.createDataFrame(gains, "row_id long, label int, gain double"))
    assert found == pytest.approx(want, abs=0.05 * (want[1] - want[0]) + 0.002)


def test_feature_sets_share_the_holdout(spark, small_dir):
    rows = {r["feature_set"]: r for r in feature_comparison.compare_feature_sets(spark, small_dir).collect()}
    offline = tables.load_typed_offline(spark, small_dir)
    holdout = splits.holdout_window(offline)
    assert {r["n_holdout"] for r in rows.values()} == {holdout.count()}
    scored = models.fit_logistic(basic_features(splits.train_window(offline))).score(
        basic_features(holdout, extra=("coupon_id",)), keep=("label", "coupon_id")).toPandas()
    assert rows["basic"]["auc"] == pytest.approx(auc(scored["probability"].to_numpy(), scored["label"].to_numpy()), abs=1e-6)
    within = [auc(p["probability"].to_numpy(), p["label"].to_numpy()) for _, p in scored.groupby("coupon_id")]
    assert rows["basic"]["coupon_auc"] == pytest.approx(np.mean([a for a in within if a is not None]), abs=1e-6)
    assert tuple(rows["basic"])[4:] == (0.0, 0.0, 0.0)
    for name in ("extended", "history"):
        assert rows[name]["gain"] == pytest.approx(rows[name]["auc"] - rows["basic"]["auc"])
        assert rows[name]["lower"] < rows[name]["gain"] < rows[name]["upper"]


def test_without_both_labels_nothing_is_compared(spark, tiny_dir):
    offline = tables.load_typed_offline(spark, tiny_dir).where("date_used is null")
    rows = feature_comparison.compare(offline, tables.load_typed_online(spark, tiny_dir)).collect()
    assert len(rows) == 3 and all(tuple(r)[2:] == (None,) * 5 and r["n_holdout"] > 0 for r in rows)


def test_tuning_without_redemptions_chooses_the_smallest(spark, tiny_dir, tmp_path):
    tables.read_table(spark, tiny_dir, "offline_history").where(F.col("date_used") == "null").write.parquet(str(tmp_path / "unused"))
    rows = tuning.tune(spark, str(tmp_path / "unused"), str(tmp_path / "model"), (2, 1), (2, 1)).collect()
    assert [(r["depth"], r["trees"]) for r in rows if r["chosen"]] == [(1, 1)]
    assert {r["auc_validation"] for r in rows} == {r["auc_holdout"] for r in rows} == {None}
