"""Exports read back, disjoint windows, version order and long ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from couponlab.functions import parsing
from couponlab.functions.labels import redemption_label
from couponlab.plans import exports, jobs, model_queries, tables_queries
from couponlab.sources import sinks, tables


def test_online_table_keeps_every_row(spark, tiny_dir):
    table = exports.online_table(spark, tiny_dir, files=3)
    assert len(table.inputFiles()) == 3
    assert table.count() == tables.load_typed_online(spark, tiny_dir).count()
    assert table.where("discount_rate1 is null").count() == 0


def test_tables_are_overwritten_only_if_asked(spark, tmp_path):
    target = str(tmp_path / "table")
    sinks.write_table(spark.range(5), target, files=2)
    with pytest.raises(FileExistsError):
        sinks.write_table(spark.range(7), target)
    sinks.write_table(spark.range(7), target, overwrite=True)
    assert spark.read.parquet(sinks.current_output(spark, target)).count() == 7


def test_users_by_history_cover_all_scored_receipts(spark, tiny_dir):
    scored = tables.load_typed_scoring(spark, tiny_dir).where("date_received >= date'2016-07-01'")
    rows = exports.users_by_history(spark, tiny_dir).agg(F.sum("n_receipts"), F.sum("n_users")).first()
    assert tuple(rows) == (scored.count(), scored.select("user_id").distinct().count())


def test_score_export_equals_one_run(spark, tiny_dir):
    want = {r["row_id"]: r["probability"] for r in model_queries.fixed_logistic_scores(spark, tiny_dir).collect()}
    found = {r["row_id"]: r["probability"] for r in exports.score_export(spark, tiny_dir).collect()}
    assert found == pytest.approx(want, rel=1e-9)


def test_user_history_stops_at_the_cutoff(spark, tiny_dir):
    early = exports.user_redemption_history(spark, tiny_dir, "2016-03-01")
    assert early.where("n_redeemed > n_receipts").count() == 0
    assert early.agg(F.sum("n_receipts")).first()[0] == tables.load_typed_offline(spark, tiny_dir).where(
        "coupon_id is not null and date_received < date'2016-03-01'").count()


def test_overlapping_windows_are_refused(spark, tmp_path):
    for job in (jobs.train_and_validate, jobs.window_sweep, jobs.model_comparison):
        with pytest.raises(ValueError):
            job(spark, "unused", str(tmp_path / "out"), end="2016-07-01", holdout_start="2016-06-01")


def test_versions_are_ordered_by_number(spark, tmp_path):
    for number in (999_999, 1_000_000):
        spark.range(number, number + 1).write.parquet(str(tmp_path / f"v={number}"))
    assert sinks.latest_version(spark, str(tmp_path)).endswith("v=1000000")
    assert sinks.new_output(spark, str(tmp_path), overwrite=True).endswith("v=1000001")


def test_ids_with_leading_zeros_are_valid(spark):
    value, ok = parsing.parse_id("id")
    rows = spark.createDataFrame([("0" * 22 + "123",), ("9" * 20,)], "id string").select(value.alias("value"), ok.alias("ok")).collect()
    assert [tuple(r) for r in rows] == [(123, True), (None, False)]


def test_rows_without_a_day_are_staged_in_even_files(spark, tiny_dir, tmp_path):
    typed = tables.load_typed_offline(spark, tiny_dir)
    typed.repartition(12).write.parquet(str(tmp_path / "parts"))
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        staged = jobs.stage_offline_by_day(spark, spark.read.parquet(str(tmp_path / "parts")), str(tmp_path / "days"))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    sizes = [r["count"] for r in staged.where("date_received is null").groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 3 * sum(sizes) / len(sizes)
    assert staged.count() == typed.count()


def test_scored_labels_stand_beside_their_own_row(spark, tiny_dir):
    receipts = tables_queries.holdout_window_rows(spark, tiny_dir)
    want = {r["row_id"]: r["label"] for r in receipts.select("row_id", redemption_label().alias("label")).collect()}
    rows = exports.scored_label_export(spark, tiny_dir).collect()
    assert len(rows) == len(want) and {r["row_id"]: r["label"] for r in rows} == want
    assert all(0 < r["probability"] < 1 for r in rows)
