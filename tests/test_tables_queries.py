"""Each deterministic table query equals its independent SQL statement."""

from __future__ import annotations

import pytest

from couponlab.plans import tables_queries as q
from couponlab.plans import tables_queries_sql as sql
from tests.compare import assert_same

PAIRS = [
    (q.typed_offline, sql.TYPED_OFFLINE_SQL),
    (q.typed_scoring, sql.TYPED_SCORING_SQL),
    (q.typed_online, sql.TYPED_ONLINE_SQL),
    (q.offline_quarantine, sql.OFFLINE_QUARANTINE_SQL),
    (q.discount_splits, sql.DISCOUNT_SPLITS_SQL),
    (q.receipts, sql.COUPON_RECEIPTS_SQL),
    (q.training_window_rows, sql.TRAIN_WINDOW_SQL),
    (q.training_rows_since_march, sql.TRAIN_SINCE_MARCH_SQL),
    (q.holdout_window_rows, sql.HOLDOUT_WINDOW_SQL),
    (q.holdout_received_rows, sql.HOLDOUT_RECEIVED_SQL),
    (q.holdout_consistent_rows, sql.HOLDOUT_CONSISTENT_SQL),
    (q.scoring_window_rows, sql.SCORING_WINDOW_SQL),
    (q.split_row_counts, sql.SPLIT_ROW_COUNTS_SQL),
    (q.receipt_labels, sql.RECEIPT_LABELS_SQL),
    (q.filled_distance, sql.FILLED_DISTANCE_SQL),
    (q.rate_flag_rows, sql.RATE_FLAGS_SQL),
    (q.threshold_flag_rows, sql.THRESHOLD_FLAGS_SQL),
    (q.no_discount_rows, sql.NO_DISCOUNT_SQL),
    (q.distance_flag_rows, sql.DISTANCE_FLAGS_SQL),
    (q.user_merchant_counts, sql.USER_MERCHANT_COUNTS_SQL),
    (q.merchant_counts, sql.MERCHANT_COUNTS_SQL),
    (q.merchant_coupon_counts, sql.MERCHANT_COUPON_COUNTS_SQL),
    (q.merchant_coupon_distance_counts, sql.MERCHANT_COUPON_DISTANCE_COUNTS_SQL),
    (q.merchant_distance_counts, sql.MERCHANT_DISTANCE_COUNTS_SQL),
    (q.user_distance_counts, sql.USER_DISTANCE_COUNTS_SQL),
    (q.coupon_rate_counts, sql.COUPON_RATE_COUNTS_SQL),
    (q.online_user_counts, sql.ONLINE_USER_COUNTS_SQL),
    (q.training_count_maxima, sql.TRAINING_COUNT_MAXIMA_SQL),
    (q.training_counts_per_row, sql.TRAINING_COUNTS_PER_ROW_SQL),
    (q.training_scaled_counts, sql.TRAINING_SCALED_COUNTS_SQL),
    (q.training_count_profile, sql.TRAINING_COUNT_PROFILE_SQL),
    (q.training_basic_features, sql.TRAINING_BASIC_FEATURES_SQL),
    (q.training_extended_features, sql.TRAINING_EXTENDED_FEATURES_SQL),
    (q.training_extended_features_since, sql.TRAINING_EXTENDED_FEATURES_SINCE_SQL),
    (q.holdout_basic_features, sql.HOLDOUT_BASIC_FEATURES_SQL),
    (q.holdout_extended_features, sql.HOLDOUT_EXTENDED_FEATURES_SQL),
    (q.scoring_basic_features, sql.SCORING_BASIC_FEATURES_SQL),
    (q.scoring_extended_features, sql.SCORING_EXTENDED_FEATURES_SQL),
    (q.use_date_profile, sql.USE_DATE_PROFILE_SQL),
    (q.missing_receipt_count, sql.MISSING_RECEIPT_COUNT_SQL),
    (q.redemption_by_offer, sql.REDEMPTION_BY_OFFER_SQL),
    (q.redemption_by_distance, sql.REDEMPTION_BY_DISTANCE_SQL),
    (q.daily_trend, sql.DAILY_TREND_SQL),
    (q.merchant_summary, sql.MERCHANT_SUMMARY_SQL),
    (q.monthly_label_balance, sql.MONTHLY_LABEL_BALANCE_SQL),
    (q.monthly_flag_coverage, sql.MONTHLY_FLAG_COVERAGE_SQL),
    (q.scoring_key_coverage, sql.SCORING_KEY_COVERAGE_SQL),
    (q.online_activity, sql.ONLINE_ACTIVITY_SQL),
    (q.repeated_offline_rows, sql.REPEATED_OFFLINE_ROWS_SQL),
    (q.raw_data_quality, sql.RAW_DATA_QUALITY_SQL),
]


@pytest.mark.parametrize("query,statement", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_query_matches_sql(spark, request, folder, query, statement):
    tables_dir = request.getfixturevalue(folder)
    assert_same(query(spark, tables_dir), tables_dir, statement)
