"""Whitening against exact sums and LAPACK's eigenvectors, with odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from couponlab.llm import whitening

COLUMNS = "vec_id bigint, embedding array<float>, x int, triangle string, place int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", 2) for i, v in vectors], COLUMNS)


def assert_decomposed(rows, components):
    """Orthonormal directions whose variance equals the singular values, which agree with LAPACK."""
    diagonal, upper, right = whitening.bidiagonal(whitening.triangle(rows))
    values = whitening.singular_values(diagonal, upper)
    directions = right @ whitening.right_vectors(diagonal, upper, values[:components])
    want = np.linalg.svd(rows, compute_uv=False)
    np.testing.assert_allclose(values[:len(want)], want, atol=1e-14 * want[0] * len(want))
    np.testing.assert_allclose(directions.T @ directions, np.eye(components), atol=1e-11)
    np.testing.assert_allclose(rows.T @ (rows @ directions), directions * values[:components] ** 2, atol=1e-12 * want[0] ** 2)


def test_decomposition_of_hard_matrices():
    rng = np.random.default_rng(5)
    turn, mix = (np.linalg.qr(rng.normal(size=s))[0] for s in ((90, 20), (20, 20)))
    assert_decomposed(rng.normal(size=(200, 24)), 24)
    assert_decomposed(rng.normal(size=(200, 24)) * np.logspace(0, -7, 24), 8)
    assert_decomposed(np.vstack([np.eye(12)] * 3), 12)
    assert_decomposed(turn * np.r_[np.full(5, 3.0), np.full(5, 3 + 1e-9), np.ones(10)] @ mix.T, 20)
    assert_decomposed(np.diag(np.r_[np.ones(5), np.zeros(3), np.full(4, 2.0)]), 8)


def test_small_values_keep_their_digits():
    """A bidiagonal matrix with values over 30 orders of magnitude, against its exact determinant."""
    diagonal, upper = np.logspace(0, -30, 6), np.logspace(0, -30, 6)[1:]
    values = whitening.singular_values(diagonal, upper)
    assert np.prod(values) == pytest.approx(np.prod(diagonal), rel=1e-13)
    assert (values > 0).all()


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10)) + 5
    vectors[:150] = vectors[0]
    odd = [(900, None), (901, [1.0] * 9 + [None]), (902, [1.0] * 9 + [float("nan")]), (903, [float("inf")] * 10), (904, [1.0]), (905, []),
           (906, [1e30] * 10), (None, vectors[1].tolist()), (7, vectors[2].tolist())]
    frame = table(spark, [(i, v.tolist()) for i, v in enumerate(vectors)] + odd).repartition(5)
    rows, fitted = whitening.whiten(frame, 4)
    rows = rows.collect()
    x = np.floor(1024 * np.vstack([vectors, vectors[1:3]]).astype(np.float32).astype(float)).astype(int) + 100_000
    assert fitted.n == len(x) == len(rows) and len({r["vec_id"] for r in rows}) == 301
    assert fitted.sums.tolist() == x.sum(axis=0).tolist()
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(axis=0)) @ directions[:, ::-1][:, :4]) / np.sqrt(values[::-1][:4])
    found = {r["vec_id"]: r for r in rows if r["vec_id"] != 7}
    for i in (0, 3, 299):
        np.testing.assert_allclose(np.abs(found[i]["whitened"]), np.abs(want[i]), atol=1e-8)
        assert found[i]["deviation"] == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(axis=0)))
    assert fitted.variances / fitted.total_variance == pytest.approx(values[::-1][:4] / values.sum())
    assert whitening.identity_error(whitening.whiten(frame, 4)[0], 4) < 1e-9


def test_many_triangles_are_stacked_in_rounds(spark):
    frame = table(spark, [(i, [float(i % 7), float(i % 5), 1.0]) for i in range(140)]).repartition(70)
    _, fitted = whitening.whiten(frame)
    assert len(fitted.variances) == 2
    assert fitted.total_variance == pytest.approx(1024 ** 2 * (4 + 2))


def test_large_deviations_stay_exact():
    fitted = whitening.Whitening(10 ** 7, np.array([3, -5]), np.zeros((2, 0)), np.zeros(0), 0.0)
    assert fitted.deviations(np.array([[10 ** 9, 0]])) == [(10 ** 16 - 3) ** 2 + 25]


def test_no_variance_and_no_rows(spark):
    rows, fitted = whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]))
    assert [tuple(r) for r in rows.orderBy("vec_id").collect()] == [(1, 0, []), (2, 0, [])] and len(fitted.variances) == 0
    rows, fitted = whitening.whiten(table(spark, []))
    assert rows.count() == 0 and fitted is None and whitening.identity_error(rows, 0) is None
