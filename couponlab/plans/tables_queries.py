"""Deterministic queries over a folder of coupon tables.

Every function takes ``(spark, tables_dir)``, reads the raw Parquet tables of
that folder, and returns a lazy DataFrame.  Malformed raw rows are left out by
the typed readers; the standard windows are the defaults of
``couponlab.functions.vocab``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlab.functions import indicators
from couponlab.functions.labels import days_to_use, redemption_label
from couponlab.functions.vocab import HOLDOUT_START, SCORING_START, TRAIN_START
from couponlab.operators import counts, features, reports, splits
from couponlab.sources import logs, tables


def _train_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = tables.load_typed_offline(spark, tables_dir, TRAIN_START, HOLDOUT_START)
    return splits.train_window(typed, TRAIN_START, HOLDOUT_START)


def _holdout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load_typed_offline(spark, tables_dir, HOLDOUT_START)


def _scoring_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.scoring_window(tables.load_typed_scoring(spark, tables_dir, SCORING_START))


# ---- typed staging -------------------------------------------------------

def typed_offline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline history with typed columns; malformed rows left out."""
    return tables.load_typed_offline(spark, tables_dir)


def typed_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring receipts with typed columns; malformed rows left out."""
    return tables.load_typed_scoring(spark, tables_dir)


def typed_online(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online history with typed columns; coupon and discount stay text."""
    return tables.load_typed_online(spark, tables_dir)


def offline_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline rows that fail validation, with the first failing column and its raw text."""
    return tables.quarantine_offline_history(tables.read_table(spark, tables_dir, "offline_history"))


def discount_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw discount text of the offline and scoring tables, split and validated."""
    off = tables.read_table(spark, tables_dir, "offline_history").select("discount_rate")
    sco = tables.read_table(spark, tables_dir, "scoring_receipts").select("discount_rate")
    return reports.discount_split_table(off.unionByName(sco))


# ---- splits ----------------------------------------------------------------

def receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed offline rows that record a coupon receipt."""
    return splits.coupon_receipts(tables.load_typed_offline(spark, tables_dir)).drop("discount_rate")


def training_window_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts of the January-May training window."""
    return _train_batch(spark, tables_dir).drop("discount_rate")


def training_rows_since_march(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts since 2016-03-01, no upper bound."""
    return splits.train_since(tables.load_typed_offline(spark, tables_dir, "2016-03-01"), "2016-03-01").drop("discount_rate")


def holdout_window_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coupon receipts from the June hold-out start."""
    return splits.holdout_window(_holdout_rows(spark, tables_dir)).drop("discount_rate")


def holdout_received_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out rows by receipt date alone."""
    return splits.holdout_received(_holdout_rows(spark, tables_dir)).drop("discount_rate")


def holdout_consistent_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out rows whose use, if any, is not before the hold-out start."""
    return splits.holdout_consistent(_holdout_rows(spark, tables_dir)).drop("discount_rate")


def scoring_window_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring receipts from July on."""
    return _scoring_rows(spark, tables_dir).drop("discount_rate")


def split_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and positives of the training, hold-out and scoring splits."""
    off = tables.load_typed_offline(spark, tables_dir, TRAIN_START)
    sco = tables.load_typed_scoring(spark, tables_dir, SCORING_START)
    return reports.split_sizes_one_pass(off, sco, TRAIN_START, HOLDOUT_START, SCORING_START)


# ---- labels and single features -------------------------------------------

def receipt_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-day redemption label and days to use of every offline receipt."""
    rec = splits.coupon_receipts(tables.load_typed_offline(spark, tables_dir))
    return rec.select("row_id", redemption_label().alias("label"), days_to_use().alias("days_to_use"))


def filled_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance as a number with -1 for missing, for every typed offline row."""
    return tables.load_typed_offline(spark, tables_dir).select(
        "row_id", indicators.distance_filled().alias("distance_filled"))


def rate_flag_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 9 rate flags of each training receipt."""
    return _train_batch(spark, tables_dir).select("row_id", F.array(*indicators.rate_flags()).alias("flags"))


def threshold_flag_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 36 spend-and-save flags of each training receipt."""
    return _train_batch(spark, tables_dir).select(
        "row_id", F.array(*indicators.threshold_flags()).alias("flags"))


def no_discount_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The no-discount flag of each training receipt."""
    return _train_batch(spark, tables_dir).select(
        "row_id", indicators.no_discount_flag().cast("int").alias("no_discount"))


def distance_flag_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 11 distance flags of each training receipt."""
    return _train_batch(spark, tables_dir).select(
        "row_id", F.array(*indicators.distance_flags()).alias("flags"))


# ---- group counts ----------------------------------------------------------

def _count_query(name: str):
    keys = dict(counts.COUNT_GROUPS)[name]

    def query(spark: SparkSession, tables_dir: str) -> DataFrame:
        return counts.group_count(_train_batch(spark, tables_dir), keys, name)

    query.__name__ = name.replace("_count", "_counts")
    query.__doc__ = f"Training receipts per {', '.join(keys)}."
    return query


user_merchant_counts = _count_query("user_merchant_count")
merchant_counts = _count_query("merchant_count")
merchant_coupon_counts = _count_query("merchant_coupon_count")
merchant_coupon_distance_counts = _count_query("merchant_coupon_distance_count")
merchant_distance_counts = _count_query("merchant_distance_count")


def training_count_maxima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest group of each of the five counts in the training batch."""
    return counts.count_maxima(spark, _train_batch(spark, tables_dir))


def training_counts_per_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five group counts of every training receipt."""
    with_counts = counts.attach_counts(_train_batch(spark, tables_dir))
    return with_counts.select("row_id", *counts.COUNT_COLUMNS)


def training_scaled_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five group counts of every training receipt, scaled by their batch maxima."""
    return counts.attach_scaled_counts(_train_batch(spark, tables_dir)).select(
        "row_id", *counts.SCALED_COLUMNS)


def training_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per observed (user, merchant, coupon, distance) of the training batch."""
    return counts.count_profile(_train_batch(spark, tables_dir)).select(
        *counts.PROFILE_KEYS, "n_rows", *counts.COUNT_COLUMNS)


def user_distance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training receipts per (user, distance band)."""
    return counts.group_count(_train_batch(spark, tables_dir), ("user_id", "distance"), "n_rows")


def coupon_rate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training receipts per (coupon, discount rate)."""
    return counts.group_count(_train_batch(spark, tables_dir), ("coupon_id", "discount_rate0"), "n_rows")


def online_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed online rows per user, exact repeats included."""
    return counts.group_count(tables.load_typed_online(spark, tables_dir), ("user_id",), "n_rows")


# ---- feature sets ----------------------------------------------------------

def training_basic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """47 basic features and label of each January-May receipt."""
    return features.basic_features(_train_batch(spark, tables_dir))


def training_extended_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """62 extended features and label of each January-May receipt."""
    return features.extended_features(_train_batch(spark, tables_dir))


def training_extended_features_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """62 extended features and label of every receipt since January, no upper bound."""
    return features.extended_features(
        splits.train_since(tables.load_typed_offline(spark, tables_dir, TRAIN_START), TRAIN_START))


def holdout_basic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled basic features of the consistent June hold-out rows."""
    return features.basic_features(splits.holdout_consistent(_holdout_rows(spark, tables_dir)))


def holdout_extended_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled extended features of the June hold-out, counts within the hold-out."""
    return features.extended_features(splits.holdout_received(_holdout_rows(spark, tables_dir)))


def scoring_basic_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic features of the July scoring receipts, no label."""
    return features.basic_features(_scoring_rows(spark, tables_dir), label=False)


def scoring_extended_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extended features of the July scoring receipts, counts within the scoring set."""
    return features.extended_features(_scoring_rows(spark, tables_dir), label=False)


# ---- reports ---------------------------------------------------------------

def use_date_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed offline rows with and without a purchase date."""
    return reports.use_date_profile(tables.load_typed_offline(spark, tables_dir))


def missing_receipt_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed offline rows without a receipt date."""
    return reports.missing_receipt_count(tables.load_typed_offline(spark, tables_dir))


def redemption_by_offer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts, 15-day redemptions and rate per discount offer."""
    return reports.redemption_rate(tables.load_typed_offline(spark, tables_dir),
                                   ("discount_rate0", "discount_rate1"))


def redemption_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts, 15-day redemptions and rate per distance band."""
    return reports.redemption_rate(tables.load_typed_offline(spark, tables_dir), ("distance",))


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily receipts, 15-day redemptions and plain purchases."""
    return reports.daily_receipt_trend(tables.load_typed_offline(spark, tables_dir))


def merchant_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-merchant receipts, redemptions, distinct users and coupons, and rate."""
    return reports.merchant_redemption_summary(tables.load_typed_offline(spark, tables_dir))


def monthly_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts and the share redeemed within 15 days per receipt month."""
    return reports.label_balance_by_month(tables.load_typed_offline(spark, tables_dir))


def monthly_flag_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's receipts, of both tables, that set each discount and distance flag."""
    needed = ["coupon_id", "date_received", "distance", "discount_rate0", "discount_rate1"]
    both = tables.load_typed_offline(spark, tables_dir).select(needed).unionByName(
        tables.load_typed_scoring(spark, tables_dir).select(needed))
    return reports.flag_coverage(splits.coupon_receipts(both))


def scoring_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of July scoring receipts whose user, merchant or coupon appears in the history."""
    return reports.scoring_coverage(tables.load_typed_offline(spark, tables_dir),
                                    tables.load_typed_scoring(spark, tables_dir))


def online_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user online clicks, purchases, coupons received, coupon purchases and merchants."""
    return reports.online_user_activity(tables.load_typed_online(spark, tables_dir))


def repeated_offline_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw offline contents that occur under more than one row id."""
    return reports.duplicate_rows(tables.read_table(spark, tables_dir, "offline_history"))


def raw_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, absent and malformed values per text column of the three raw logs."""
    return reports.data_quality(
        tables.read_table(spark, tables_dir, "offline_history"),
        tables.read_table(spark, tables_dir, "scoring_receipts"),
        tables.read_table(spark, tables_dir, "online_history"),
    )



# ---- raw text exports ------------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "log_lines")


def offline_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines of the offline history export as typed rows."""
    return logs.read_log(_lines(spark, tables_dir), "offline_history")


def online_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines of the online history export as typed rows."""
    return logs.read_log(_lines(spark, tables_dir), "online_history")


def scoring_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines of the offline scoring export as typed rows."""
    return logs.read_log(_lines(spark, tables_dir), "offline_scoring")


def log_line_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``staged`` or ``malformed`` for every exported line."""
    return logs.line_status(_lines(spark, tables_dir))


def merchant_receipt_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coupon receipts per merchant over the whole offline history."""
    rec = splits.coupon_receipts(tables.load_typed_offline(spark, tables_dir))
    return counts.group_count(rec, ("merchant_id",), "n_receipts")


def daily_redemptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts and 15-day redemptions per receipt day."""
    return reports.daily_redemptions(tables.load_typed_offline(spark, tables_dir))
