"""Models and metrics checked against exact and brute-force computations on rows built here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from couponlab.operators import boosting, metrics, models


def newton_logistic(x: np.ndarray, y: np.ndarray, iters: int = 50) -> np.ndarray:
    """Exact minimiser of sum(log-loss) + 0.5 * ||w||^2 with a free intercept (last entry)."""
    xa = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(xa.shape[1])
    reg = np.eye(xa.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-xa @ beta))
        grad = xa.T @ (p - y) + reg @ beta
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


def objective(x, y, w, b):
    z = x @ w + b
    return float(np.sum(np.logaddexp(0, z) - y * z) + 0.5 * w @ w)


def _rows(n: int, seed: int):
    rng = np.random.default_rng(seed)
    x = np.zeros((n, 5))
    x[:, 0] = rng.integers(-1, 11, n)
    x[np.arange(n), 1 + rng.integers(0, 4, n)] = 1.0
    logit = -1.0 - 0.15 * x[:, 0] + 1.2 * x[:, 1] - 0.8 * x[:, 3]
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(float)
    return x, y


def _frame(spark, x, y):
    data = [(i, [float(v) for v in row], int(lbl)) for i, (row, lbl) in enumerate(zip(x, y))]
    return spark.createDataFrame(data, "row_id long, features array<double>, label int")


def test_logistic_matches_exact_minimiser(spark):
    x, y = _rows(3000, 1)
    # Repeated rows count once each, as in the logs.
    x = np.vstack([x, x[:50]])
    y = np.concatenate([y, y[:50]])
    fitted = models.fit_logistic(_frame(spark, x, y))
    terms = dict(models.logistic_terms(fitted))
    exact = newton_logistic(x, y)
    got = np.array([terms[f"f{i}"] for i in range(5)] + [terms["intercept"]])
    assert np.allclose(got, exact, atol=1e-4), (got, exact)
    best = objective(x, y, exact[:-1], exact[-1])
    assert objective(x, y, got[:-1], got[-1]) <= best * (1 + 1e-6)
    assert fitted.n_train == len(y)


def test_logistic_scores_are_sigmoid_of_coefficients(spark):
    x, y = _rows(500, 2)
    df = _frame(spark, x, y)
    fitted = models.fit_logistic(df)
    terms = dict(models.logistic_terms(fitted))
    w = np.array([terms[f"f{i}"] for i in range(5)])
    expect = 1 / (1 + np.exp(-(x @ w + terms["intercept"])))
    got = {r["row_id"]: r["probability"] for r in fitted.score(df).collect()}
    assert np.allclose([got[i] for i in range(len(x))], expect, atol=1e-9)


def test_exponential_boost_stump_matches_hand_computation(spark):
    # One binary feature; a depth-1 tree splits on it.  Rows: x=1 -> 3 pos, 1 neg;
    # x=0 -> 1 pos, 3 neg.  Base F0 = 0.5 ln(p/(1-p)) = 0 for p = 1/2; the leaf
    # value is sum(y e) / sum(e) with e = 1, i.e. the mean of y in {-1, +1}.
    rows = [([1.0], 1)] * 3 + [([1.0], 0)] + [([0.0], 1)] + [([0.0], 0)] * 3
    df = spark.createDataFrame([(i, f, y) for i, (f, y) in enumerate(rows)],
                               "row_id long, features array<double>, label int")
    model = boosting.fit_boosted(df, boosting.EXPONENTIAL, trees=1, depth=1, rate=0.1)
    assert model.base == pytest.approx(0.0)
    assert sorted(model.leaf_values[0].values()) == pytest.approx([-0.5, 0.5])
    probs = {r["row_id"]: r["probability"] for r in model.score(df).collect()}
    assert probs[0] == pytest.approx(1 / (1 + math.exp(-2 * 0.05)))
    assert probs[7] == pytest.approx(1 / (1 + math.exp(2 * 0.05)))


def test_newton_boost_stump_matches_hand_computation(spark):
    # Same rows; F0 = 0 so p = 1/2, g = 1/2 - y, h = 1/4.  Leaf x=1:
    # -sum(g) / (sum(h) + 1) = -(-1) / (1 + 1) = 0.5.
    rows = [([1.0], 1)] * 3 + [([1.0], 0)] + [([0.0], 1)] + [([0.0], 0)] * 3
    df = spark.createDataFrame([(i, f, y) for i, (f, y) in enumerate(rows)],
                               "row_id long, features array<double>, label int")
    model = boosting.fit_boosted(df, boosting.NEWTON, trees=1, depth=1, rate=0.1, lam=1.0)
    assert sorted(model.leaf_values[0].values()) == pytest.approx([-0.5, 0.5])


@pytest.mark.parametrize("kind", [boosting.DEVIANCE, boosting.EXPONENTIAL, boosting.NEWTON])
def test_boosting_loss_falls_and_ranks(spark, kind):
    x, y = _rows(2000, 3)
    df = _frame(spark, x, y)
    model = boosting.fit_boosted(df, kind, trees=12, depth=3, rate=0.1, checkpoint_every=5)
    losses = model.train_loss
    assert all(b <= a + 1e-12 for a, b in zip(losses, losses[1:])), losses
    scored = model.score(df, keep=("row_id", "label"))
    probs = [r["probability"] for r in scored.collect()]
    assert all(0.0 < p < 1.0 for p in probs)
    assert metrics.roc_auc_value(scored) > 0.6


def test_identical_features_score_identically(spark):
    x, y = _rows(400, 4)
    df = _frame(spark, x, y)
    model = boosting.fit_boosted(df, boosting.NEWTON, trees=5)
    scored = model.score(df, keep=("row_id",)).join(df, "row_id")
    spread = scored.groupBy("features").agg((F.max("probability") - F.min("probability")).alias("d"))
    assert spread.agg(F.max("d")).first()[0] == pytest.approx(0.0, abs=1e-12)


def test_squared_boost_moves_the_mean_by_the_rate(spark):
    # Mean label 1/2; the residual means are 1/4 and -1/4, and every tree counts a tenth.
    rows = [([1.0], 1)] * 3 + [([1.0], 0)] + [([0.0], 1)] + [([0.0], 0)] * 3
    df = spark.createDataFrame([(i, f, y) for i, (f, y) in enumerate(rows)],
                               "row_id long, features array<double>, label int")
    model = boosting.fit_boosted(df, boosting.SQUARED, trees=1, depth=1, rate=0.1)
    got = {r["row_id"]: r["prediction"] for r in model.score(df, out="prediction").collect()}
    assert (got[0], got[7]) == pytest.approx((0.525, 0.475))


def test_subsampled_boost_ignores_row_order_and_partitions(spark):
    x, y = _rows(600, 6)
    df = _frame(spark, x, y)
    one, other = (boosting.fit_boosted(d, boosting.DEVIANCE, trees=4, subsample=0.8)
                  for d in (df.coalesce(1), df.orderBy(F.desc("row_id")).repartition(7)))
    whole = boosting.fit_boosted(df, boosting.DEVIANCE, trees=4)
    assert np.allclose(one.predict(x), other.predict(x), atol=1e-9)
    assert not np.allclose(one.predict(x), whole.predict(x), atol=1e-9)


def test_rare_middle_value_can_be_split_off(spark):
    # One row in 3,001 has the middle value, and it alone decides the label.
    x = np.array([[0.0]] * 1500 + [[1.0]] + [[2.0]] * 1500)
    y = (x[:, 0] == 1).astype(float)
    data = _frame(spark, x, y)
    cuts = boosting.split_thresholds(data, models.compress(data), 1)
    assert cuts[0].tolist() == [0.0, 1.0]
    model = boosting.fit_boosted(data, boosting.SQUARED, trees=1, depth=2, rate=1.0)
    assert np.allclose(model.predict(x), y)


def test_feature_with_many_values_gets_quantiles_of_all_rows(spark):
    # Half of the rows share one value, so half of the quantiles fall on it.
    x = np.array([[0.0]] * 1000 + [[float(i)] for i in range(1, 1001)])
    data = _frame(spark, x, np.zeros(len(x)))
    cuts = boosting.split_thresholds(data, models.compress(data), 1)[0]
    assert cuts[0] == 0.0
    assert len(cuts) == 16
    assert np.allclose(np.diff(cuts[1:]), 62.5, atol=3)


def test_rows_of_equal_bins_are_fitted_as_one(spark):
    # 3,000 different values share 32 bins, so at most 64 rows are left to fit.
    x = np.arange(3000.0)[:, None]
    data = _frame(spark, x, (x[:, 0] % 3 == 0).astype(float))
    binned = boosting.bin_rows(data)
    weights = np.concatenate([np.frombuffer(r["weight"]) for r in binned.blocks.collect()])
    assert (weights.sum(), binned.n_train) == (3000, 3000)
    assert len(weights) <= 64


def test_flags_that_never_meet_are_stored_and_summed_as_one_column(spark):
    # Twelve flags of which a row sets at most one, and a number that meets all of them.
    kind, number = np.arange(390) % 13, np.arange(390.0) % 5
    x = np.column_stack([*(kind == k for k in range(1, 13)), number]).astype(float)
    binned = boosting.bin_rows(_frame(spark, x, (kind % 2).astype(float)))
    layout = binned.layout
    assert layout.column == [0] * 12 + [1]
    bins = x.astype(np.uint8)
    codes = layout.pack(bins)
    for feature, cut in [(0, 0), (7, 0), (12, 2), (12, boosting.ALL_LEFT)]:
        assert (layout.above(codes, feature, cut) == (bins[:, feature] > cut)).all()
    rows = np.concatenate([np.bincount(c, minlength=w) for c, w in zip(codes, layout.widths)])
    found = layout.by_feature(rows[None, :, None].astype(float))[0, :, :, 0]
    assert (found == [np.bincount(b, minlength=boosting.MAX_BINS) for b in bins.T]).all()


def test_fits_can_share_binned_rows(spark):
    x, y = _rows(500, 9)
    data = _frame(spark, x, y)
    binned = boosting.bin_rows(data)
    for kind in (boosting.DEVIANCE, boosting.NEWTON):
        shared, own = (boosting.fit_boosted(rows, kind, trees=3, checkpoint_every=2) for rows in (binned, data))
        assert np.allclose(shared.predict(x), own.predict(x), atol=1e-12)


def test_hundred_trees_score_without_falling_back_from_generated_code(spark):
    tree = boosting.Tree([0, 1, 2, 0, 1, 2, 0], [0] * 7, [0.5] * 7, [float(i) for i in range(8)])
    model = boosting.BoostedTrees(boosting.NEWTON, 0.0, 0.001, 3, [tree] * 100)
    x, y = _rows(50, 8)
    before = spark.conf.get("spark.sql.codegen.fallback")
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        got = {r["row_id"]: r["probability"] for r in model.score(_frame(spark, x, y)).collect()}
    finally:
        spark.conf.set("spark.sql.codegen.fallback", before)
    assert np.allclose([got[i] for i in range(50)], model.predict(x))


def _scores(spark, pairs):
    return spark.createDataFrame([(float(s), int(y)) for s, y in pairs], "probability double, label int")


def test_auc_and_squared_error_known_values(spark):
    df = _scores(spark, [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)])
    assert metrics.roc_auc_value(df) == pytest.approx(0.875)
    row = metrics.binned_roc_auc(df).first()
    assert row["auc"] == pytest.approx(0.875)
    assert (row["n_pos"], row["n_neg"]) == (2, 2)
    sse = metrics.squared_error(df).first()
    assert sse["sse"] == pytest.approx(0.52)
    assert sse["n_rows"] == 4


def test_auc_constant_one_class_and_monotone_invariance(spark):
    assert metrics.roc_auc_value(_scores(spark, [(0.3, 1), (0.3, 0), (0.3, 1)])) == pytest.approx(0.5)
    assert metrics.roc_auc_value(_scores(spark, [(0.3, 1), (0.4, 1)])) is None
    assert metrics.roc_auc(spark, _scores(spark, [(0.3, 0)])).first()["auc"] is None
    rng = np.random.default_rng(5)
    pairs = [(float(s), int(rng.random() < s)) for s in rng.random(300).round(2)]
    df = _scores(spark, pairs)
    moved = df.select((F.col("probability") * 7 - 3).alias("probability"), "label")
    assert metrics.roc_auc_value(df) == pytest.approx(metrics.roc_auc_value(moved))
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    brute = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert metrics.roc_auc_value(df) == pytest.approx(brute)
    binned = metrics.binned_roc_auc(df).first()
    assert abs(binned["auc"] - brute) <= binned["max_error"] + 1e-12


def test_empty_squared_error(spark):
    empty = spark.createDataFrame([], "probability double, label int")
    row = metrics.squared_error(empty).first()
    assert (row["sse"], row["n_rows"]) == (0.0, 0)


def test_logistic_coefficients_on_training_window_match_exact_minimiser(spark, tiny_dir):
    from couponlab.plans import model_queries, tables_queries

    got = {r["term"]: r["coefficient"] for r in model_queries.logistic_coefficients(spark, tiny_dir).collect()}
    rows = tables_queries.training_basic_features(spark, tiny_dir).collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows], dtype=float)
    exact = newton_logistic(x, y)
    fitted = np.array([got[f"f{i}"] for i in range(47)] + [got["intercept"]])
    tol = np.maximum(0.01 * np.abs(exact), 0.001)
    assert np.all(np.abs(fitted - exact) <= tol), np.max(np.abs(fitted - exact) - tol)
    best = objective(x, y, exact[:-1], exact[-1])
    assert objective(x, y, fitted[:-1], fitted[-1]) <= best * (1 + 1e-6)
