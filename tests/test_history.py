"""History counts, redemption curves and online activity against plain SQL, and the rule that later rows change nothing."""

from __future__ import annotations

import pytest

from couponlab.operators import history, reach
from couponlab.plans import history_queries as q
from couponlab.plans import history_queries_sql as sql
from couponlab.sources import by_user, tables
from tests.compare import assert_same, duckdb_rows


@pytest.mark.parametrize("query,statement", [
    (q.history_at_receipt, sql.HISTORY_AT_RECEIPT_SQL),
    (q.redemption_time_by_offer, sql.REDEMPTION_TIME_BY_OFFER_SQL),
    (q.redemption_after_online_activity, sql.REDEMPTION_AFTER_ONLINE_ACTIVITY_SQL),
    (q.rows_per_user, sql.ROWS_PER_USER_SQL),
], ids=lambda p: getattr(p, "__name__", ""))
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_query_matches_sql(spark, request, folder, query, statement):
    tables_dir = request.getfixturevalue(folder)
    assert_same(query(spark, tables_dir), tables_dir, statement)


def test_later_rows_change_no_earlier_count(spark, tiny_dir):
    offline, online = tables.load_typed_offline(spark, tiny_dir), tables.load_typed_online(spark, tiny_dir)
    asked = offline.where("coupon_id is not null and date_received < date'2016-03-01'").select("row_id", "user_id", "merchant_id", "date_received")
    known = history.features_at_receipt(
        offline.where("date_received < date'2016-02-29'").selectExpr(
            "* except (date_used)", "if(date_used < date'2016-02-29', date_used, null) as date_used"),
        online.selectExpr("user_id", "action", "if(date_received < date'2016-02-29', date_received, null) as date_received",
                          "if(date_used < date'2016-02-29', date_used, null) as date_used"), asked)
    whole = history.features_at_receipt(offline, online, asked)
    assert known.count() == asked.count()
    assert known.exceptAll(whole.select(known.columns)).count() == 0


def test_counts_follow_both_clocks(spark):
    """A coupon of 1 May used on 5 May is a receipt from 2 May on and a redemption from 6 May on."""
    offline = spark.createDataFrame([(1, 9, 5, "2016-05-01", "2016-05-05"), (1, 9, 5, "2016-05-05", None)],
                                    "user_id bigint, merchant_id bigint, coupon_id bigint, received string, used string").selectExpr(
        "*", "cast(received as date) as date_received", "cast(used as date) as date_used")
    online = spark.createDataFrame([], "user_id bigint, action int, date_received date, date_used date")
    asked = spark.sql("select 1L as user_id, 9L as merchant_id, explode(sequence(date'2016-05-01', date'2016-05-06')) as date_received")
    rows = history.features_at_receipt(offline, online, asked).orderBy("date_received").collect()
    assert [(r["user_receipts"], r["merchant_redeemed"]) for r in rows] == [(0, 0), (1, 0), (1, 0), (1, 0), (1, 0), (2, 1)]


def test_online_activity_counts_repeats_and_missing_values_once(spark):
    """User 1 clicks twice on 1 May and collects a coupon on 3 May; the second user is not known by id."""
    online = spark.sql("""SELECT * FROM VALUES (1L, 0, NULL, date'2016-05-01'), (1L, 0, NULL, date'2016-05-01'), (1L, 2, date'2016-05-03', NULL),
        (1L, 1, date'2016-05-02', NULL), (1L, NULL, NULL, date'2016-05-02'), (NULL, 1, NULL, date'2016-05-01')
        AS t(user_id, action, date_received, date_used)""")
    offline = spark.sql("""SELECT *, 5L AS coupon_id FROM VALUES (1L, date'2016-05-03', date'2016-05-04'), (1L, date'2016-05-03', NULL),
        (1L, date'2016-05-17', NULL), (NULL, date'2016-05-02', date'2016-05-02'), (1L, NULL, date'2016-05-04')
        AS t(user_id, date_received, date_used)""")
    found = history.redemption_after_online_activity(offline, online)
    got = {(r["action"], r["days_before"]): (r["n_receipts"], r["n_redeemed"]) for r in found.where("n_receipts > 0").collect()}
    assert got == {(0, 2): (2, 1), (0, 0): (2, 1), (1, 1): (1, 1), (1, 0): (3, 1), (2, 14): (1, 0), (2, 0): (3, 2)}
    assert found.count() == 48


def test_online_activity_moves_receipts_once_for_all_actions(spark, tiny_dir):
    plan = q.redemption_after_online_activity(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    # Rows move by user and day, then by user; what is left is one count per action and number of days.
    assert plan.count("Exchange hashpartitioning(") == 3


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reach_is_near_the_exact_number_of_users(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    found = {(r["merchant_id"], r["period"]): r for r in q.merchant_reach(spark, tables_dir).collect()}
    _, want = duckdb_rows(tables_dir, sql.MERCHANT_REACH_SQL)
    assert len(found) == len(want)
    for merchant, period, receipts, users in want:
        assert found[merchant, period]["n_receipts"] == receipts
        assert found[merchant, period]["n_users"] == pytest.approx(users, rel=0.03)


def test_summarised_days_are_refused(spark, tiny_dir, tmp_path):
    may = tables.load_typed_offline(spark, tiny_dir).where("date_received between date'2016-05-01' and date'2016-05-31'")
    reach.add_days(spark, may, str(tmp_path / "days"))
    with pytest.raises(ValueError, match="2016-05"):
        reach.add_days(spark, may, str(tmp_path / "days"))


def test_tables_by_user_join_without_a_shuffle(spark, tiny_dir, tmp_path):
    names = by_user.stage_by_user(spark, tiny_dir, str(tmp_path / "users"), "test_by_user", buckets=4)
    joined = by_user.rows_per_user(spark, names)
    assert "Exchange hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()
    for name, load in (("offline_history", tables.load_typed_offline), ("online_history", tables.load_typed_online)):
        written, typed = spark.table(names[name]), load(spark, tiny_dir)
        assert written.exceptAll(typed).isEmpty() and typed.exceptAll(written).isEmpty()
    with pytest.raises(FileExistsError):
        by_user.stage_by_user(spark, tiny_dir, str(tmp_path / "users"), "test_by_user", buckets=4)
    assert by_user.stage_by_user(spark, tiny_dir, str(tmp_path / "users"), "test_by_user", 4, overwrite=True) != names
