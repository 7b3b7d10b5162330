"""Physical plans keep filters at the scan, stay in the JVM and avoid pair-producing joins."""

from __future__ import annotations

import pytest

from couponlab.operators import counts
from couponlab.plans import model_queries as mq
from couponlab.plans import tables_queries as q

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

QUERIES = [
    q.training_window_rows, q.training_basic_features, q.training_extended_features,
    q.training_counts_per_row, q.training_scaled_counts, q.training_count_profile,
    q.holdout_extended_features, q.scoring_extended_features, q.merchant_summary, q.daily_trend,
    q.scoring_key_coverage, q.online_activity, q.raw_data_quality, q.offline_log_rows,
    q.split_row_counts, mq.fixed_logistic_scores, mq.fixed_logistic_squared_error,
]


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize("query", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_no_python_or_pair_joins(spark, tiny_dir, query):
    plan = _plan(query(spark, tiny_dir))
    for node in FORBIDDEN:
        assert node not in plan, node


@pytest.mark.parametrize("query,low,high", [
    (q.training_window_rows, "20160101", "20160601"),
    (q.training_extended_features, "20160101", "20160601"),
    (q.holdout_extended_features, "20160601", None),
    (q.scoring_extended_features, "20160701", None),
])
def test_receipt_day_range_reaches_the_scan(spark, tiny_dir, query, low, high):
    plan = _plan(query(spark, tiny_dir))
    assert f"GreaterThanOrEqual(date_received,{low})" in plan
    if high:
        assert f"LessThan(date_received,{high})" in plan


@pytest.fixture
def no_small_tables(spark):
    """Every table counts as too large to be broadcast by its size."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
