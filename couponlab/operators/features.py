"""The two feature layouts used by the redemption models.

Basic layout (47 positions, zero-based):
  0       distance band as a number, -1 when missing
  1-9     rate flags (``RATES``)
  10-45   spend-and-save flags (``THRESHOLD_PAIRS``)
  46      no-discount flag

Extended layout (62 positions):
  0       distance missing
  1-10    distance band equals 1..10 (band 0 sets none)
  11-19   rate flags
  20-55   spend-and-save flags
  56      no-discount flag
  57-61   group counts scaled by their batch maxima (user-merchant, merchant,
          merchant-coupon, merchant-coupon-distance, merchant-distance)

Offers outside the vocabularies set no flag.  Features are packed into an
``array<double>`` by one projection (JVM-side, whole-stage code generation);
``to_vector`` turns them into an ML vector for training.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponlab.functions import indicators
from couponlab.functions.labels import redemption_label
from couponlab.functions.vocab import DISTANCE_BANDS, RATES, THRESHOLD_PAIRS
from couponlab.llm.storage import stored
from couponlab.operators.counts import SCALED_COLUMNS, attach_counts_scaled_within, attach_scaled_counts
from couponlab.session import materialise

BASIC_SIZE = 47
EXTENDED_SIZE = 62


def _rate_names() -> list[str]:
    return [f"rate_{r}" for r in RATES]


def _pair_names() -> list[str]:
    return [f"offer_{t}_{s}" for t, s in THRESHOLD_PAIRS]


BASIC_NAMES = ["distance"] + _rate_names() + _pair_names() + ["no_discount"]
EXTENDED_NAMES = (["distance_missing"] + [f"distance_{b}" for b in DISTANCE_BANDS]
                  + _rate_names() + _pair_names() + ["no_discount"] + list(SCALED_COLUMNS))


def basic_columns() -> list[Column]:
    """The 47 basic feature Columns, in layout order."""
    cols = ([indicators.distance_filled()] + indicators.rate_flags()
            + indicators.threshold_flags() + [indicators.no_discount_flag()])
    return [c.cast("double") for c in cols]


def extended_columns() -> list[Column]:
    """The 62 extended feature Columns; needs the scaled count columns present."""
    cols = (indicators.distance_flags() + indicators.rate_flags() + indicators.threshold_flags()
            + [indicators.no_discount_flag()] + [F.col(c) for c in SCALED_COLUMNS])
    return [c.cast("double") for c in cols]


def _project(df: DataFrame, cols: list[Column], keys, label: bool, extra=()) -> DataFrame:
    out = [F.col(k) for k in keys] + [F.array(*cols).alias("features")]
    if label:
        out.append(redemption_label().alias("label"))
    out += [F.col(c) for c in extra]
    return df.select(*out)


def basic_features(batch: DataFrame, label: bool = True, keys=("row_id",), extra=()) -> DataFrame:
    """``keys``, 47-long ``features`` and (optionally) the 15-day ``label``."""
    return _project(batch, basic_columns(), keys, label, extra)


def extended_features(batch: DataFrame, label: bool = True, keys=("row_id",), extra=()) -> DataFrame:
    """``keys``, 62-long ``features`` and (optionally) ``label``; counts taken within ``batch``."""
    return _project(attach_scaled_counts(batch), extended_columns(), keys, label, extra)


def daily_extended_features(batch: DataFrame, keys=("row_id",), extra=()) -> DataFrame:
    """``keys`` and 62-long ``features``, with counts taken among the receipts of the same day."""
    return _project(attach_counts_scaled_within(batch, ("date_received",)), extended_columns(), keys, False, extra)


FEATURE_SETS = {"basic": basic_features, "extended": extended_features}
FEATURE_NAMES = {"basic": BASIC_NAMES, "extended": EXTENDED_NAMES}


def build_features(batch: DataFrame, feature_set: str, label: bool = True, keys=("row_id",),
                   extra=()) -> DataFrame:
    """Dispatch on the layout name ``basic`` or ``extended``."""
    if feature_set not in FEATURE_SETS:
        raise ValueError(f"unknown feature set {feature_set!r}; use one of {sorted(FEATURE_SETS)}")
    return FEATURE_SETS[feature_set](batch, label=label, keys=keys, extra=extra)


def stored_features(batch: DataFrame, feature_set: str, label: bool = True) -> DataFrame:
    """``row_id, features`` and (optionally) ``label``, for batches that are read several times.

    The columns behind the features are materialised instead of the long
    arrays, which take less time to build anew than to write and read.  The raw
    rows are parsed once.
    """
    if feature_set != "extended":
        return build_features(materialise(batch), feature_set, label)
    return _project(materialise(attach_scaled_counts(stored(batch, "receipts"))), extended_columns(), ("row_id",), label)


def to_vector(df: DataFrame, col: str = "features", out: str = "features") -> DataFrame:
    """Replace an array<double> feature column with an ML dense vector."""
    return df.withColumn(out, array_to_vector(F.col(col)))
