"""Jobs that write outputs: ingest, staging, score merges, sweeps and streams."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from couponlab import schemas
from couponlab.operators import splits
from couponlab.plans import jobs
from couponlab.plans import tables_queries as q
from couponlab.plans import tables_queries_sql as sql
from couponlab.sources import logs, sinks, tables
from tests.compare import assert_same


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="couponlab-job-")


@pytest.mark.parametrize("query,statement", [
    (q.offline_log_rows, sql.OFFLINE_LOG_ROWS_SQL),
    (q.online_log_rows, sql.ONLINE_LOG_ROWS_SQL),
    (q.scoring_log_rows, sql.SCORING_LOG_ROWS_SQL),
    (q.log_line_status, sql.LINE_STATUS_SQL),
    (q.merchant_receipt_counts, sql.MERCHANT_RECEIPT_COUNTS_SQL),
    (q.daily_redemptions, sql.DAILY_REDEMPTIONS_SQL),
])
@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_log_queries_match_sql(spark, request, folder, query, statement):
    d = request.getfixturevalue(folder)
    assert_same(query(spark, d), d, statement)


def test_ingest_writes_tables_and_refuses_overwrite(spark, tiny_dir):
    lines = tables.read_table(spark, tiny_dir, "log_lines")
    target = _fresh() + "/staged"
    jobs.ingest_logs(spark, lines, target)
    status = jobs.staged_line_status(spark, target)
    assert_same(status, tiny_dir, sql.LINE_STATUS_SQL)
    quarantine = jobs.malformed_lines(spark, target)
    assert quarantine.where(F.col("line_no") == 1).count() == 3
    for name, statement in (("offline_history", sql.OFFLINE_LOG_ROWS_SQL),
                            ("online_history", sql.ONLINE_LOG_ROWS_SQL),
                            ("offline_scoring", sql.SCORING_LOG_ROWS_SQL)):
        assert_same(jobs.staged_log(spark, target, name), tiny_dir, statement)
    with pytest.raises(FileExistsError):
        jobs.ingest_logs(spark, lines, target)
    second = jobs.ingest_logs(spark, lines, target, overwrite=True)["target"]
    assert second.endswith("v=000001")
    assert sinks.current_output(spark, target) == second
    assert jobs.staged_line_status(spark, target).count() == lines.count()
    # The earlier version is kept, not deleted.
    assert os.path.exists(f"{target}/v=000000/lines")


def test_ingest_from_text_files(spark):
    # Made-up export lines for the test: a header, good rows, a short row and a padded field.
    root = _fresh()
    os.makedirs(f"{root}/offline_history")
    with open(f"{root}/offline_history/chunk-0.csv", "w") as fh:
        fh.write("user_id,merchant_id,coupon_id,discount_rate,distance,date_received,date_used\n")
        fh.write("1,2,3,30:5,1,20160101,null\n")
        fh.write("1,2,3,30:5,1\n")
        fh.write("1,2,3,30:5, 1,20160101,null\n")
        fh.write("4,5,null,null,0,null,20160217\n")
    lines = logs.read_text_logs(spark, root)
    staged = logs.read_log(lines, "offline_history").join(lines.select("line_id", "line_no"), "line_id")
    got = sorted((r["line_no"], r["user_id"]) for r in staged.collect())
    assert got == [(2, 1), (5, 4)]


def test_stage_by_day_round_trip(spark, tiny_dir):
    typed = q.typed_offline(spark, tiny_dir)
    target = _fresh() + "/by_day"
    back = jobs.stage_offline_by_day(spark, typed, target)
    assert_same(back, tiny_dir, sql.TYPED_OFFLINE_SQL)
    with pytest.raises(Exception):
        jobs.stage_offline_by_day(spark, typed, target)


def test_upsert_scores_replaces_and_is_idempotent(spark):
    root = _fresh() + "/scores"
    old = spark.createDataFrame([(1, 0.1, 1), (2, 0.2, 1), (4, 0.4, 1)], "row_id long, probability double, batch int")
    new = spark.createDataFrame([(2, 0.9, 2), (3, 0.3, 2)], "row_id long, probability double, batch int")
    sinks.upsert_scores(spark, root, old)
    sinks.upsert_scores(spark, root, new)
    once = sorted(map(tuple, sinks.read_scores(spark, root).collect()))
    assert once == [(1, 0.1, 1), (2, 0.9, 2), (3, 0.3, 2), (4, 0.4, 1)]
    sinks.upsert_scores(spark, root, new)
    assert sorted(map(tuple, sinks.read_scores(spark, root).collect())) == once


def test_window_sweep_runs_every_model(spark, tiny_dir):
    rows = jobs.window_sweep(spark, tables.table_path(tiny_dir, schemas.OFFLINE_TABLE), _fresh() + "/metrics", starts=("2016-05-01",)).collect()
    assert sorted(r["model"] for r in rows) == sorted(jobs.SWEEP_MODELS)
    assert all(0.5 < r["auc"] <= 1 for r in rows) and len({(r["n_train"], r["n_holdout"]) for r in rows}) == 1


def test_window_sweep_resumes_without_duplicates(spark, tiny_dir):
    history = tables.table_path(tiny_dir, schemas.OFFLINE_TABLE)
    path = _fresh() + "/metrics"
    first = jobs.window_sweep(spark, history, path, models_=("logistic",), starts=("2016-04-01",))
    kept = first.collect()
    assert len(kept) == 1
    jobs.window_sweep(spark, history, path, models_=("logistic",), starts=("2016-04-01", "2016-05-01"))
    rerun = jobs.window_sweep(spark, history, path, models_=("logistic",), starts=("2016-04-01", "2016-05-01"))
    rows = rerun.collect()
    assert len(rows) == 2
    assert [r for r in rows if str(r["train_start"]) == "2016-04-01"] == kept
    n_train = {str(r["train_start"]): r["n_train"] for r in rows}
    typed = q.typed_offline(spark, tiny_dir)
    for start, count in n_train.items():
        assert count == splits.train_window(typed, start, "2016-06-01").count()


def test_score_and_metric_writers_round_trip(spark):
    base = _fresh()
    scored = spark.createDataFrame([(1, 0.25, 1), (2, 0.75, 0)], "row_id long, probability double, label int")
    sinks.write_scores(scored.select("row_id", "probability"), f"{base}/scores")
    sinks.write_scores(scored.select("row_id", "probability"), f"{base}/scores")
    back = spark.read.option("header", True).schema("row_id long, probability double").csv(f"{base}/scores")
    assert sorted(map(tuple, back.collect())) == [(1, 0.25), (1, 0.25), (2, 0.75), (2, 0.75)]
    sinks.write_scored_labels(scored.select("probability", "label"), f"{base}/labelled")
    tab = spark.read.option("header", True).option("sep", "\t").schema("probability double, label int") \
        .csv(f"{base}/labelled")
    assert sorted(map(tuple, tab.collect())) == [(0.25, 1), (0.75, 0)]
    metrics_rows = spark.createDataFrame([("logistic", 0.7)], "model string, auc double")
    sinks.append_metrics(metrics_rows, f"{base}/metrics")
    sinks.append_metrics(metrics_rows, f"{base}/metrics")
    assert spark.read.parquet(f"{base}/metrics").count() == 2


def test_command_line_validate(spark, tiny_dir, capsys):
    import json
    from couponlab.__main__ import main

    out = _fresh() + "/run"
    history = tables.table_path(tiny_dir, schemas.OFFLINE_TABLE)
    main(["validate", history, out, "--model", "logistic"])
    result = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert 0.5 < result["auc"] < 1.0
    assert result["n_holdout"] == spark.read.parquet(f"{sinks.current_output(spark, out)}/scores").count()


def test_sql_views_and_datasets(spark, tiny_dir):
    from couponlab.plans import datasets

    names = tables.register_views(spark, tiny_dir)
    assert {"offline_history", "typed_offline_history", "typed_scoring_receipts", "typed_online_history"} <= set(names)
    n_typed = spark.sql("SELECT count(*) FROM typed_offline_history").first()[0]
    assert n_typed == q.typed_offline(spark, tiny_dir).count()
    raw = tables.read_table(spark, tiny_dir, schemas.OFFLINE_TABLE)
    assert_same(datasets.training_set(raw, feature_set="extended"), tiny_dir,
                sql.TRAINING_EXTENDED_FEATURES_SQL)
    assert_same(datasets.holdout_set(raw, rule="consistent"), tiny_dir, sql.HOLDOUT_BASIC_FEATURES_SQL)
    scoring = tables.read_table(spark, tiny_dir, schemas.SCORING_TABLE)
    assert_same(datasets.scoring_set(scoring, feature_set="extended"), tiny_dir, sql.SCORING_EXTENDED_FEATURES_SQL)


def test_text_line_numbers_across_splits(spark):
    # Made-up export: one large file read in several splits, plus a second small file.
    root = _fresh()
    os.makedirs(f"{root}/online_history")
    with open(f"{root}/online_history/big.csv", "w") as fh:
        for i in range(1, 20001):
            fh.write(f"{i},5,0,null,null,null,null\n")
    with open(f"{root}/online_history/small.csv", "w") as fh:
        fh.write("header line\n7,5,1,null,null,null,20160101\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = logs.read_text_logs(spark, root)
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    big = {r["line_no"]: r["value"] for r in rows if r["file"] == "online_history/big.csv"}
    assert len(big) == 20000
    assert all(big[n].startswith(f"{n},") for n in (1, 2, 9999, 10000, 20000))
    assert all(big[n].split(",")[0] == str(n) for n in big)
    small = sorted((r["line_no"], r["value"]) for r in rows if r["file"] == "online_history/small.csv")
    assert small == [(1, "header line"), (2, "7,5,1,null,null,null,20160101")]
    assert len({r["line_id"] for r in rows}) == len(rows)


def test_upsert_skips_a_merge_that_died_part_way(spark):
    root = _fresh() + "/scores"
    first = spark.createDataFrame([(1, 0.1, 1)], "row_id long, probability double, batch int")
    sinks.upsert_scores(spark, root, first)
    # A later merge that stopped before committing: a version folder without _SUCCESS.
    os.makedirs(f"{root}/v=000001")
    with open(f"{root}/v=000001/part-00000-partial.parquet", "wb") as fh:
        fh.write(b"not a finished file")
    assert sinks.read_scores(spark, root).count() == 1
    second = spark.createDataFrame([(2, 0.2, 2)], "row_id long, probability double, batch int")
    out = sinks.upsert_scores(spark, root, second)
    assert out.endswith("v=000002")
    assert sorted(r["row_id"] for r in sinks.read_scores(spark, root).collect()) == [1, 2]
