"""Field rules, labels, vocabularies, splits and counts on rows built here.

The raw rows below are made up for the tests, including deliberately malformed
values of the kinds the exports contain.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from couponlab.functions.labels import days_to_use, redemption_label
from couponlab.operators import counts, features, splits
from couponlab.sources import tables

RAW = ("row_id long, user_id long, merchant_id long, coupon_id string, discount_rate string, "
       "distance string, date_received string, date_used string")


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def _ok(row_id, **kw):
    base = dict(user_id=1, merchant_id=10, coupon_id="100", discount_rate="30:5", distance="1",
                date_received="20160501", date_used="null")
    base.update(kw)
    return (row_id, base["user_id"], base["merchant_id"], base["coupon_id"], base["discount_rate"],
            base["distance"], base["date_received"], base["date_used"])


MALFORMED = [
    ("date_received", "20160230"), ("date_received", "2016-05-12"), ("date_received", " 20160303"),
    ("date_received", "２０１６0514"), ("distance", " 2"), ("distance", "abc"), ("distance", "11"),
    ("distance", "-1"), ("distance", "NaN"), ("discount_rate", "30:"), ("discount_rate", ":5"),
    ("discount_rate", "0,95"), ("discount_rate", "30：5"), ("discount_rate", "100:10 "),
    ("coupon_id", "fixed"), ("coupon_id", "-3"), ("coupon_id", "1e6"), ("date_used", ""),
    ("date_used", "0"), ("date_used", "2016/06/02"), ("date_used", None), ("coupon_id", None),
]


def test_malformed_values_are_left_out_and_quarantined(spark):
    rows = [_ok(i, **{col: val}) for i, (col, val) in enumerate(MALFORMED)]
    rows.append(_ok(100))
    rows.append(_ok(101, coupon_id="null", discount_rate="null", distance="null", date_received="null",
                    date_used="20160217"))
    raw = _raw(spark, rows)
    typed = tables.typed_offline_history(raw)
    assert sorted(r["row_id"] for r in typed.collect()) == [100, 101]
    quarantined = {r["row_id"]: (r["column"], r["raw"]) for r in tables.quarantine_offline_history(raw).collect()}
    assert quarantined == {i: (col, val) for i, (col, val) in enumerate(MALFORMED)}


def test_discount_split_and_vocabulary_positions(spark):
    cases = {"0.2": (0.2, 0, 1, 11), "0.95": (0.95, 0, 9, 19), "5:1": (5.0, 1, 10, 20),
             "30:5:9": (30.0, 5, 17, 27), "100:1": (100.0, 1, 25, 35), "150:5": (150.0, 5, 31, 41),
             "300:50": (300.0, 50, 45, 55), "500:50": (500.0, 50, None, None), "null": (None, 0, 46, 56)}
    rows = [_ok(i, discount_rate=d, distance="0") for i, d in enumerate(cases)]
    typed = tables.typed_offline_history(_raw(spark, rows))
    basic = {r["row_id"]: r["features"] for r in features.basic_features(typed).collect()}
    extended = {r["row_id"]: r["features"] for r in features.extended_features(typed).collect()}
    by_id = {r["row_id"]: r for r in typed.collect()}
    for i, (text, (r0, r1, bpos, epos)) in enumerate(cases.items()):
        assert (by_id[i]["discount_rate0"], by_id[i]["discount_rate1"]) == (r0, r1), text
        flags_b = [j for j, v in enumerate(basic[i]) if j > 0 and v == 1.0]
        flags_e = [j for j, v in enumerate(extended[i][:57]) if v == 1.0]
        assert flags_b == ([] if bpos is None else [bpos]), text
        assert flags_e == ([] if epos is None else [epos]), text
        assert len(basic[i]) == features.BASIC_SIZE and len(extended[i]) == features.EXTENDED_SIZE


def test_distance_flags(spark):
    rows = [_ok(0, distance="null"), _ok(1, distance="0"), _ok(2, distance="10"), _ok(3, distance="4")]
    ext = {r["row_id"]: r["features"][:11] for r in
           features.extended_features(tables.typed_offline_history(_raw(spark, rows))).collect()}
    assert ext[0] == [1.0] + [0.0] * 10
    assert ext[1] == [0.0] * 11
    assert ext[2] == [0.0] * 10 + [1.0]
    assert ext[3][4] == 1.0 and sum(ext[3]) == 1.0


@pytest.mark.parametrize("received,used,label", [
    ("20160501", "null", 0), ("20160501", "20160501", 1), ("20160501", "20160516", 1),
    ("20160501", "20160517", 0), ("20160215", "20160301", 1), ("20160214", "20160301", 0),
    ("20160501", "20160420", 1),
])
def test_redemption_label(spark, received, used, label):
    typed = tables.typed_offline_history(_raw(spark, [_ok(1, date_received=received, date_used=used)]))
    row = typed.select(redemption_label().alias("l"), days_to_use().alias("d")).first()
    assert row["l"] == label
    if used == "null":
        assert row["d"] is None


def test_holdout_filters(spark):
    rows = [_ok(1, date_received="20160531"), _ok(2, date_received="20160601"),
            _ok(3, coupon_id="null", date_received="20160601"),
            _ok(4, date_received="20160602", date_used="20160530"),
            _ok(5, coupon_id="null", date_received="null", date_used="20160605")]
    typed = tables.typed_offline_history(_raw(spark, rows))

    def ids(df):
        return sorted(r["row_id"] for r in df.collect())

    assert ids(splits.holdout_window(typed)) == [2, 4]
    assert ids(splits.holdout_received(typed)) == [2, 3, 4]
    assert ids(splits.holdout_consistent(typed)) == [2, 3]
    assert ids(splits.train_window(typed, "2016-01-01", "2016-06-01")) == [1]
    assert ids(splits.train_since(typed, "2016-06-01")) == [2, 4]


def test_group_counts_with_repeats_and_null_keys(spark):
    rows = [_ok(1, user_id=1, merchant_id=10, coupon_id="100", distance="0"),
            _ok(2, user_id=1, merchant_id=10, coupon_id="100", distance="0"),
            _ok(3, user_id=1, merchant_id=10, coupon_id="101", distance="0"),
            _ok(4, user_id=2, merchant_id=10, coupon_id="100", distance="null"),
            _ok(5, user_id=2, merchant_id=20, coupon_id="200", distance="5")]
    typed = tables.typed_offline_history(_raw(spark, rows))
    got = {r["row_id"]: tuple(r[c] for c in counts.COUNT_COLUMNS)
           for r in counts.attach_counts(typed).collect()}
    assert got == {1: (3, 4, 3, 2, 3), 2: (3, 4, 3, 2, 3), 3: (3, 4, 1, 1, 3),
                   4: (1, 4, 3, 1, 1), 5: (1, 1, 1, 1, 1)}
    maxima = counts.count_maxima(spark, typed).first()
    assert tuple(maxima) == (3, 4, 3, 2, 3)
    scaled = {r["row_id"]: r for r in counts.attach_scaled_counts(typed).collect()}
    assert scaled[3]["merchant_coupon_scaled"] == pytest.approx(1 / 3)
    assert scaled[1]["user_merchant_scaled"] == 1.0
    profile = counts.count_profile(typed).collect()
    assert sorted(r["n_rows"] for r in profile) == [1, 1, 1, 2]
    # A NULL coupon (hold-out rows may lack one) keeps its row and groups with other NULLs.
    hold = tables.typed_offline_history(_raw(spark, [_ok(7, coupon_id="null"), _ok(8, coupon_id="null")]))
    assert [r["merchant_coupon_count"] for r in counts.attach_counts(hold).collect()] == [2, 2]


def test_empty_batch_gives_null_maxima(spark):
    typed = tables.typed_offline_history(_raw(spark, [_ok(1)])).where(F.lit(False))
    assert tuple(counts.count_maxima(spark, typed).first()) == (None,) * 5


def test_feature_rows_independent_of_partitioning(spark):
    rows = [_ok(i, user_id=i % 7, merchant_id=i % 3, coupon_id=str(i % 5), distance=str(i % 11),
                discount_rate=["30:5", "0.9", "null", "500:50"][i % 4]) for i in range(200)]
    typed = tables.typed_offline_history(_raw(spark, rows))
    a = sorted(map(tuple, features.extended_features(typed).collect()))
    b = sorted(map(tuple, features.extended_features(typed.repartition(13)).collect()))
    assert a == b
    for r in a:
        assert sum(r[1][0:11]) <= 1 and sum(r[1][11:20]) <= 1 and sum(r[1][20:56]) <= 1
        assert all(0.0 < v <= 1.0 for v in r[1][57:])


def test_dates_are_real_days(spark):
    typed = tables.typed_offline_history(_raw(spark, [_ok(1, date_received="20160229")]))
    assert typed.first()["date_received"] == dt.date(2016, 2, 29)


def test_group_counts_keep_users_and_offers_apart(spark):
    # 40 users with 40 coupons of one merchant: 80 groups are stored, not one per receipt.
    rows = [(u, 1, c, None) for u in range(40) for c in range(40)]
    batch = spark.createDataFrame(rows, "user_id long, merchant_id long, coupon_id long, distance int")
    table = counts.all_group_counts(batch)
    assert {name: (t.count(), t.agg(F.max(name)).first()[0]) for name, t in table.items()} == {
        "user_merchant_count": (40, 40), "merchant_count": (1, 1600), "merchant_coupon_count": (40, 40),
        "merchant_coupon_distance_count": (40, 40), "merchant_distance_count": (1, 1600)}


def test_group_counts_are_tables_of_known_size(spark):
    # Spark broadcasts a small table from the start only if it knows the size before the join runs.
    typed = tables.typed_offline_history(_raw(spark, [_ok(1), _ok(2, user_id=2)]))
    assert all(t.inputFiles() for t in counts.all_group_counts(typed).values())


def test_fields_are_parsed_once_however_the_typed_rows_are_filtered(spark, capsys):
    typed = tables.typed_offline_history(_raw(spark, [_ok(1), _ok(2, date_received="20160701"), _ok(3, distance="abc")]))
    kept = splits.train_window(typed)
    assert [r["row_id"] for r in kept.collect()] == [1]
    capsys.readouterr()
    kept.explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters
    assert not [line for line in filters if "RLIKE" in line or "cast(" in line]
