"""Indicator (one-hot) columns over the discount and distance vocabularies.

Each function returns a list of INT 0/1 Columns in feature order, so a caller
can pack them into an array or a vector without any Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from couponlab.functions.vocab import DISTANCE_BANDS, RATES, THRESHOLD_PAIRS


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def rate_flags(rate0: str = "discount_rate0") -> list[Column]:
    """One flag per rate of ``RATES``; the savings part is not tested."""
    return [_flag(F.col(rate0) == F.lit(float(r))) for r in RATES]


def threshold_flags(rate0: str = "discount_rate0", rate1: str = "discount_rate1") -> list[Column]:
    """One flag per (threshold, savings) pair of ``THRESHOLD_PAIRS``."""
    return [
        _flag((F.col(rate0) == F.lit(float(t))) & (F.col(rate1) == F.lit(s)))
        for t, s in THRESHOLD_PAIRS
    ]


def no_discount_flag(rate0: str = "discount_rate0") -> Column:
    """1 when the receipt carries no discount (rate missing)."""
    return _flag(F.col(rate0).isNull())


def distance_flags(distance: str = "distance") -> list[Column]:
    """Missing-distance flag followed by one flag per band 1..10; band 0 sets none."""
    d = F.col(distance)
    return [_flag(d.isNull())] + [_flag(d == F.lit(b)) for b in DISTANCE_BANDS]


def distance_filled(distance: str = "distance") -> Column:
    """The distance band as a number, -1 where it is missing."""
    return F.coalesce(F.col(distance), F.lit(-1)).cast("int")


def linear_logit(features: Column | str, weights: list[float], intercept: float) -> Column:
    """``intercept + sum(w_i * features[i])`` over an array<double> column, JVM-side."""
    feats = F.col(features) if isinstance(features, str) else features
    terms = [feats[i] * F.lit(float(w)) for i, w in enumerate(weights) if w != 0.0]
    total = F.lit(float(intercept))
    for t in terms:
        total = total + t
    return total


def sigmoid(logit: Column) -> Column:
    """Logistic function of a Column."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))
