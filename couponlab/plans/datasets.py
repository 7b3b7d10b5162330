"""Model-ready datasets: labelled training and hold-out sets, unlabelled scoring sets.

Each takes the raw table (so the receipt-day range reaches the scan), applies
the typed rules and the window, and builds one feature layout over materialised
rows, so a set can be read several times.  Extended layouts count groups within
the returned set itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from couponlab.functions.vocab import HOLDOUT_START, SCORING_START, TRAIN_START
from couponlab.operators import features, splits
from couponlab.sources import tables


def training_set(raw_offline: DataFrame, start=TRAIN_START, end=HOLDOUT_START,
                 feature_set: str = "basic") -> DataFrame:
    """``row_id, features, label`` of the receipts in ``[start, end)``; ``end=None`` is open."""
    typed = tables.typed_offline_history(raw_offline, start, end)
    return features.stored_features(splits.train_window(typed, start, end), feature_set)


def holdout_set(raw_offline: DataFrame, start=HOLDOUT_START, feature_set: str = "basic",
                rule: str = "window") -> DataFrame:
    """``row_id, features, label`` of the hold-out rows from ``start`` under ``rule``."""
    typed = tables.typed_offline_history(raw_offline, start)
    return features.stored_features(splits.HOLDOUT_RULES[rule](typed, start), feature_set)


def scoring_set(raw_scoring: DataFrame, start=SCORING_START, feature_set: str = "basic") -> DataFrame:
    """``row_id, features`` of the scoring receipts from ``start``."""
    typed = tables.typed_scoring_receipts(raw_scoring, start)
    return features.stored_features(splits.scoring_window(typed, start), feature_set, label=False)
