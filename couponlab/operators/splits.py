"""Date-window splits of the typed coupon tables.

All bounds are day-grain DATE comparisons on typed columns, so Catalyst can
push them toward the scan (and prune partitions of a table staged by day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponlab.functions.vocab import HOLDOUT_START, SCORING_START, TRAIN_START

Day = str | dt.date


def _day(value: Day) -> Column:
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def is_receipt() -> Column:
    """A coupon receipt: coupon and receipt date both present."""
    return F.col("coupon_id").isNotNull() & F.col("date_received").isNotNull()


def coupon_receipts(typed: DataFrame) -> DataFrame:
    """Rows that record a coupon receipt."""
    return typed.where(is_receipt())


def train_window(typed: DataFrame, start: Day = TRAIN_START, end: Day | None = HOLDOUT_START) -> DataFrame:
    """Receipts with ``start <= date_received < end``; ``end=None`` leaves it open."""
    cond = is_receipt() & (F.col("date_received") >= _day(start))
    if end is not None:
        cond = cond & (F.col("date_received") < _day(end))
    return typed.where(cond)


def train_since(typed: DataFrame, start: Day = TRAIN_START) -> DataFrame:
    """Receipts on or after ``start`` with no upper bound."""
    return train_window(typed, start, None)


def holdout_window(typed: DataFrame, start: Day = HOLDOUT_START) -> DataFrame:
    """Coupon receipts received on or after ``start``."""
    return typed.where(is_receipt() & (F.col("date_received") >= _day(start)))


def holdout_received(typed: DataFrame, start: Day = HOLDOUT_START) -> DataFrame:
    """Rows received on or after ``start``, with or without a coupon."""
    return typed.where(F.col("date_received") >= _day(start))


def holdout_consistent(typed: DataFrame, start: Day = HOLDOUT_START) -> DataFrame:
    """Rows received on or after ``start`` whose use, if any, is not before ``start``."""
    used_ok = F.col("date_used").isNull() | (F.col("date_used") >= _day(start))
    return typed.where((F.col("date_received") >= _day(start)) & used_ok)


def scoring_window(typed_scoring: DataFrame, start: Day = SCORING_START) -> DataFrame:
    """Scoring receipts received on or after ``start`` (NULL dates dropped)."""
    return typed_scoring.where(F.col("date_received") >= _day(start))


HOLDOUT_RULES = {
    "window": holdout_window,
    "received": holdout_received,
    "consistent": holdout_consistent,
}
