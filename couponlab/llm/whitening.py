"""Whitening of embedding vectors: directions of equal variance without correlation.

The vectors are centred, and the triangular factor R of a QR decomposition is
built block by block: every task reduces its rows to one small triangle, and
triangles are stacked and reduced again until one is left.  R is then made
bidiagonal, the differential qd algorithm gives its singular values to high
relative accuracy, and twisted factorisations give the vectors to them.  The
covariance matrix is never formed, so small variances keep their digits.

Entries are rounded down to multiples of 1/1024 first.  Sums of whole numbers
do not depend on their order, so the centre and the deviations are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponlab.llm.storage import stored

STEPS = 1024
SHIFT = 100_000
STACKED = 32
TINY = np.finfo(float).tiny
EPSILON = np.finfo(float).eps


def triangle(rows: np.ndarray) -> np.ndarray:
    """Square upper triangle R with the same R'R as ``rows``."""
    found = np.linalg.qr(rows, mode="r")
    return np.vstack([found, np.zeros((rows.shape[1] - len(found), rows.shape[1]))])


def bidiagonal(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor V of ``square = U B V'`` by Householder reflections."""
    a, size = square.astype(float).copy(), len(square)
    right = np.eye(size)
    for i in range(size):
        _reflect(a[i:, i:])
        if i < size - 2:
            v = _reflect(a[i:, i + 1:].T)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _reflect(a: np.ndarray) -> np.ndarray:
    """Clear the first column of ``a`` below its first entry, in place; returns the unit vector of the mirror."""
    v = a[:, 0].copy()
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    length = np.linalg.norm(v)
    if length:
        v /= length
        a -= 2 * np.outer(v, v @ a)
    return v


def singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Singular values of a bidiagonal matrix, falling, by the differential qd algorithm with shifts.

    Each step moves the spectrum down by a shift below its least value, so no
    quotient turns negative and small values keep their relative accuracy.  The
    problem is split wherever a coupling has become negligible.
    """
    found, open_parts = [], [(diagonal.astype(float) ** 2, upper.astype(float) ** 2, 0.0)]
    while open_parts:
        q, e, moved = open_parts.pop()
        cuts = np.flatnonzero(e <= EPSILON ** 2 * (moved + np.minimum(q[:-1], q[1:]))) + 1
        if len(q) == 1:
            found.append(moved + q[0])
        elif len(cuts):
            open_parts += [(part, e[start:start + len(part) - 1], moved)
                           for start, part in zip(np.r_[0, cuts], np.split(q, cuts))]
        else:
            shift = _least_of_last_two(q, e)
            q, e, shift = _step_below(q, e, shift)
            open_parts.append((q, e, moved + shift))
    return np.sqrt(np.sort(found)[::-1])


def _least_of_last_two(q: np.ndarray, e: np.ndarray) -> float:
    """The least eigenvalue of the last two rows, which is not below that of all rows."""
    above, last = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1]
    half = (above + last) / 2
    return max(0.0, half - np.hypot((above - last) / 2, np.sqrt(q[-2] * e[-1])))


def _step_below(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float]:
    """A qd step with ``shift``, or with a smaller one if that is above the least eigenvalue."""
    for attempt in range(5):
        new_q, new_e = _qd_step(q, e, shift)
        if new_q.min() >= 0:
            return new_q, new_e, shift
        late = attempt == 0 and new_q[:-1].min() > 0
        shift = max(0.0, shift + new_q[-1]) * (1 - 4 * EPSILON) if late else shift / 4
    return *_qd_step(q, e, 0.0), 0.0


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray]:
    """One differential step; it ends early, with a negative quotient, if the shift is too large."""
    new_q, new_e, d = np.zeros(len(q)), np.zeros(len(e)), q[0] - shift
    for i in range(len(e)):
        new_q[i] = d + e[i]
        if d < 0 or new_q[i] == 0:
            new_q[i] = min(d, -TINY)
            return new_q, new_e
        ratio = q[i + 1] / new_q[i]
        new_e[i], d = e[i] * ratio, d * ratio - shift
    new_q[-1] = d
    return new_q, new_e


def right_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix for the given singular values, as columns.

    B'B - value^2 is factored from the top and from the bottom; the two meet at
    the row where the twisted factor has its smallest pivot, and the vector
    follows by products alone.  Vectors of values that lie close together are
    made orthogonal; if one adds nothing new, the next smallest pivot is used.
    """
    q, e, coupling = diagonal ** 2, upper ** 2, diagonal[:-1] * upper
    out = np.zeros((len(q), len(values)))
    for j, value in enumerate(values):
        lower, higher, pivots = _twisted(q, e, coupling, value ** 2)
        near = [i for i in range(j) if values[i] - value <= 1e-3 * values[i]]
        best, most = out[:, j], -1.0
        for k in np.argsort(np.abs(pivots), kind="stable"):
            z = np.zeros(len(q))
            z[k] = 1.0
            for i in range(k - 1, -1, -1):
                z[i] = -lower[i] * z[i + 1]
            for i in range(k, len(q) - 1):
                z[i + 1] = -higher[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= out[:, near] @ (out[:, near].T @ z)
            if (left := np.linalg.norm(z)) > most:
                best, most = z / max(left, TINY), left
            if most > 0.1:
                break
        out[:, j] = best
    return out


def _twisted(q: np.ndarray, e: np.ndarray, coupling: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers from the top and from the bottom, and the pivot for a twist at each row."""
    size, least = len(q), EPSILON ** 2 * q.max()
    s, p, lower, higher = np.zeros(size), np.zeros(size), np.zeros(size - 1), np.zeros(size - 1)
    s[0], p[-1] = -value, q[-1] - value
    for i in range(size - 1):
        pivot = q[i] + s[i] or least
        lower[i], s[i + 1] = coupling[i] / pivot, e[i] * (s[i] / pivot) - value
    for i in range(size - 2, -1, -1):
        p[i + 1] = p[i + 1] or least
        pivot = e[i] + p[i + 1] or least
        higher[i], p[i] = coupling[i] / pivot, q[i] * (p[i + 1] / pivot) - value
    return lower, higher, s + p + value


@dataclass(frozen=True)
class Whitening:
    """Centre and whitening directions of a set of vectors of whole numbers."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows minus the mean, which is taken off in whole numbers first."""
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """One column per direction, with unit variance over the fitted rows."""
        return self.centred(x) @ self.directions / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sum over each row of ``(n * x - sums) ** 2``."""
        whole, rest = np.divmod(self.sums, self.n)
        apart = x - whole
        largest = self.n * (int(np.abs(apart).max(initial=0)) + 1)
        if x.shape[1] * largest ** 2 >= 1 << 63:
            apart, rest = apart.astype(object), rest.astype(object)
        return ((self.n * apart - rest) ** 2).sum(axis=1).tolist()


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id, x`` of every usable vector: entries in steps of 1/1024, rounded down and moved up by 100,000.

    Vectors that are null, hold null or non-finite entries or entries beyond
    2^40, or differ in length from most others are left out.
    """
    usable = vectors.select(F.col("vec_id"), F.col("embedding").cast("array<double>").alias("v")).where(
        F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0 ** 40)) & (F.size("v") > 0))
    lengths = usable.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return usable.where(F.size("v") == (lengths["length"] if lengths else 0)).select(
        "vec_id", F.transform("v", lambda c: F.floor(c * STEPS) + SHIFT).alias("x"))


def fit_whitening(rows: DataFrame, components: int = 8) -> Whitening | None:
    """The first directions by falling variance over all rows of column ``x``; None for an empty table.

    Directions without variance are left out.  The driver holds one triangle of
    the vectors' length and the last few that are stacked into it.
    """
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = 0, 0
        for batch in batches:
            if len(batch):
                total, n = total + np.stack(batch["x"]).sum(axis=0), n + len(batch)
        if n:
            yield pd.DataFrame({"place": np.arange(-1, len(total)), "total": np.r_[n, total]})

    sums = {r["place"]: r["total"] for r in rows.select("x").mapInPandas(add_up, "place int, total bigint")
            .groupBy("place").agg(F.sum("total").alias("total")).collect()}
    if not sums:
        return None
    size = len(sums) - 1
    centre = Whitening(sums[-1], np.array([sums[i] for i in range(size)]), np.zeros((size, 0)), np.zeros(0), 0.0)

    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((0, size))
        for batch in batches:
            if len(batch):
                found = triangle(np.vstack([found, centre.centred(np.stack(batch["x"]))]))
        if len(found):
            yield pd.DataFrame({"triangle": [found.ravel()]})

    def reduce_triangles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((0, size))
        for batch in batches:
            for one in batch["triangle"]:
                found = triangle(np.vstack([found, one.reshape(size, size)]))
        if len(found):
            yield pd.DataFrame({"triangle": [found.ravel()]})

    parts = stored(rows.select("x").mapInPandas(reduce_rows, "triangle array<double>"), "triangles")
    while (left := parts.count()) > STACKED:
        parts = stored(parts.repartition(-(-left // STACKED)).mapInPandas(reduce_triangles, "triangle array<double>"), "triangles")
    last = triangle(np.vstack([np.reshape(r["triangle"], (size, size)) for r in parts.collect()]))
    diagonal, upper, right = bidiagonal(last)
    values = singular_values(diagonal, upper)
    kept = values[:components][values[:components] > size * EPSILON * values[0]]
    return Whitening(centre.n, centre.sums, right @ right_vectors(diagonal, upper, kept), kept ** 2 / centre.n, (values ** 2).sum() / centre.n)


def whiten(vectors: DataFrame, components: int = 8) -> tuple[DataFrame, Whitening | None]:
    """``vec_id, deviation, whitened`` of every usable vector, and the fitted whitening.

    ``whitened`` is an array with one entry per direction; over all rows the
    entries have mean 0, variance 1 and no correlation.  Which vectors are usable
    is told by ``whole_numbers``.  Repeated rows count each time, null and
    repeated ids stay as they are, and extra columns are ignored.  Vectors that
    are all alike have no directions, so their arrays are empty; an empty table
    gives an empty result.
    """
    rows = whole_numbers(vectors)
    fitted = fit_whitening(rows, components)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"])
                yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": list(map(str, fitted.deviations(x))),
                                    "whitened": list(fitted.whitened(x))})

    found = (rows.withColumn("vec_id", F.col("vec_id").cast("string"))
             .mapInPandas(project, "vec_id string, deviation string, whitened array<double>"))
    return found.select(F.col("vec_id").cast("bigint"), F.col("deviation").cast("decimal(38,0)"), "whitened"), fitted


def identity_error(rows: DataFrame, components: int) -> float | None:
    """Largest absolute entry of the covariance of column ``whitened`` minus the identity; None without rows."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((components + 1, components + 1))
        for batch in batches:
            if len(batch):
                w = np.column_stack([np.ones(len(batch)), np.stack(batch["whitened"])])
                total += w.T @ w
        yield pd.DataFrame({"place": np.arange(total.size), "total": total.ravel()})

    sums = {r["place"]: r["total"] for r in rows.select("whitened").mapInPandas(moments, "place int, total double")
            .groupBy("place").agg(F.sum("total").alias("total")).collect()}
    total = np.array([sums[i] for i in range((components + 1) ** 2)]).reshape(components + 1, -1) if sums else np.zeros((1, 1))
    if not total[0, 0] or not components:
        return None
    mean = total[0, 1:] / total[0, 0]
    return float(np.abs(total[1:, 1:] / total[0, 0] - np.outer(mean, mean) - np.eye(components)).max())
