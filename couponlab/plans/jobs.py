"""Jobs that write their results: ingest, staging, training and scoring, evaluation sweeps.

Each job takes explicit input paths and an output folder, writes its outputs
as a new version of that folder and refuses an existing folder unless
``overwrite=True`` (which publishes a new version; nothing is deleted).  The ``*_job`` functions
of ``(spark, tables_dir)`` run a job with the standard parameters into a fresh
folder under the session's shared checkpoint folder and return what it wrote,
read back.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from couponlab import schemas
from couponlab.operators import boosting, features, metrics, models, splits
from couponlab.plans import datasets
from couponlab.session import materialise, work_dir
from couponlab.sources import logs, sinks, tables

# Model name -> fitting function of a labelled feature DataFrame.
MODEL_FITTERS: dict[str, Callable] = {
    "logistic": models.fit_logistic,
    "deviance_boost": lambda train: boosting.fit_boosted(train, boosting.DEVIANCE),
    "subsampled_boost": lambda train: boosting.fit_boosted(train, boosting.DEVIANCE, subsample=0.8),
    "exp_boost": lambda train: boosting.fit_boosted(train, boosting.EXPONENTIAL),
    "newton_boost": lambda train: boosting.fit_boosted(train, boosting.NEWTON),
}

METRICS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("train_start", T.DateType()),
    T.StructField("auc", T.DoubleType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_holdout", T.LongType()),
])

COMPARISON_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("auc", T.DoubleType()),
    T.StructField("n_holdout", T.LongType()),
])


def _fitter(model: str) -> Callable:
    if model not in MODEL_FITTERS:
        raise ValueError(f"unknown model {model!r}; use one of {sorted(MODEL_FITTERS)}")
    return MODEL_FITTERS[model]


# Independent fits submitted at once.  A small compressed fit keeps only a few
# tasks busy, so several fits share the cluster instead of queueing.
PARALLEL_FITS = 4


def run_parallel(tasks: list[Callable[[], object]], workers: int = PARALLEL_FITS) -> list:
    """Run independent Spark fits from a bounded pool of driver threads, in order."""
    if len(tasks) <= 1 or workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def fit_inputs(train: DataFrame, models_: Iterable[str]) -> dict[str, DataFrame | boosting.BinnedRows]:
    """What each model is fitted to: the boosted ones share rows that are binned once."""
    boosted = {m for m in models_ if m.endswith("_boost")}
    binned = boosting.bin_rows(train) if boosted else None
    return {m: binned if m in boosted else train for m in models_}


def distinct_rows(holdout: DataFrame) -> DataFrame:
    """Distinct ``features, label`` with their number of rows as ``weight``: models need not score equal rows anew."""
    return materialise(models.compress(holdout))


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# ---- staging ---------------------------------------------------------------

def ingest_logs(spark: SparkSession, lines: DataFrame, target_dir: str, overwrite: bool = False) -> dict:
    """Stage the three raw logs into typed tables and a quarantine of malformed lines.

    ``lines`` has ``(line_id, file, line_no, value)``; the folder of ``file``
    names the log.  Every line is parsed and written once, into a table
    partitioned by log and status in a new version under ``target_dir`` (see
    ``couponlab.sources.sinks``).  ``staged_log`` and ``malformed_lines`` read
    the parts they need.
    """
    out = sinks.new_output(spark, target_dir, overwrite)
    logs.parse_all_lines(lines).write.partitionBy("log", "status").parquet(f"{out}/lines")
    sinks.mark_complete(spark, out)
    return {"target": out}


def _parsed_lines(spark: SparkSession, target_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sinks.current_output(spark, target_dir)}/lines")


def staged_log(spark: SparkSession, target_dir: str, log: str) -> DataFrame:
    """Typed rows of one log from an ingest's current output."""
    staged = _parsed_lines(spark, target_dir).where((F.col("log") == log) & (F.col("status") == "staged"))
    if log == schemas.ONLINE_LOG:
        staged = staged.drop("coupon_id").withColumnRenamed("coupon_text", "coupon_id")
    return staged.select(*logs.TYPED_COLUMNS[log])


def malformed_lines(spark: SparkSession, target_dir: str) -> DataFrame:
    """Lines set aside by an ingest, with the first field that failed."""
    return _parsed_lines(spark, target_dir).where(F.col("status") == "malformed").select(
        "line_id", "file", "line_no", "log", "reason", "value")


def staged_line_status(spark: SparkSession, target_dir: str) -> DataFrame:
    """``(line_id, log, status)`` of every line, read back from an ingest's current output."""
    return _parsed_lines(spark, target_dir).select("line_id", "log", "status")


def ingest_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the ``log_lines`` table and report each line's status."""
    lines = tables.read_table(spark, tables_dir, schemas.LOG_LINES_TABLE)
    target = work_dir(spark, "ingest")
    ingest_logs(spark, lines, target)
    return staged_line_status(spark, target)


def quarantine_offline(spark: SparkSession, raw: DataFrame, target_dir: str, overwrite: bool = False) -> dict:
    """Split the raw offline history into ``typed`` rows and a ``quarantine`` of invalid rows."""
    out = sinks.new_output(spark, target_dir, overwrite)
    tables.quarantine_offline_history(raw).write.parquet(f"{out}/quarantine")
    tables.typed_offline_history(raw).write.parquet(f"{out}/typed")
    sinks.mark_complete(spark, out)
    return {"target": out}


def offline_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the invalid offline rows and return the quarantine table."""
    target = work_dir(spark, "quarantine")
    quarantine_offline(spark, tables.read_table(spark, tables_dir, schemas.OFFLINE_TABLE), target)
    return spark.read.parquet(f"{sinks.current_output(spark, target)}/quarantine")


# More shuffle partitions than days, so that few days share one.
DAY_PARTITIONS = 2000


def stage_offline_by_day(spark: SparkSession, typed: DataFrame, target: str, overwrite: bool = False) -> DataFrame:
    """Write typed offline rows partitioned by receipt day; return the table read back.

    Rows arrive in no date order, so writing straight from the scan would make
    every task write a small file for every day it holds.  Rows are rebalanced
    by day instead: adaptive execution splits a large day, such as the rows
    without one, and joins small ones by their measured size.
    """
    out = sinks.new_output(spark, target, overwrite)
    typed.hint("rebalance", DAY_PARTITIONS, "date_received").write.partitionBy("date_received").parquet(out)
    sinks.mark_complete(spark, out)
    return read_offline_by_day(spark, target)


def read_offline_by_day(spark: SparkSession, target: str) -> DataFrame:
    """Read the current day-partitioned typed offline table with its declared schema."""
    return (spark.read.schema(schemas.TYPED_OFFLINE).parquet(sinks.current_output(spark, target))
                 .select(*schemas.TYPED_OFFLINE.names))


def stage_offline_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the typed offline history by receipt day and read it back."""
    return stage_offline_by_day(spark, tables.load_typed_offline(spark, tables_dir),
                                work_dir(spark, "offline-by-day"))


# ---- training and scoring -----------------------------------------------------

def train_and_score(spark: SparkSession, history_path: str, scoring_path: str, output_dir: str,
                    model: str = "logistic", feature_set: str = "basic", start="2016-03-01",
                    end="2016-07-01", scoring_start="2016-07-01", overwrite: bool = False) -> dict:
    """Fit on history receipts in ``[start, end)`` and score the scoring receipts.

    ``end=None`` trains on everything since ``start``.  Writes keyed scores
    ``(row_id, probability)`` to ``output_dir/scores`` and a one-row run summary
    (model, layout, window, training and scored row counts) to
    ``output_dir/summary``.  Extended features of scored rows are counted within
    the scored batch.
    """
    out = sinks.new_output(spark, output_dir, overwrite)
    train = datasets.training_set(spark.read.parquet(history_path), start, end, feature_set)
    fitted = _fitter(model)(train)
    scores = fitted.score(datasets.scoring_set(spark.read.parquet(scoring_path), scoring_start, feature_set))
    scores.write.parquet(f"{out}/scores")
    n_scored = spark.read.parquet(f"{out}/scores").count()
    summary = Row(model=model, feature_set=feature_set, train_start=_as_date(start),
                  train_end=_as_date(end) if end else None, n_train=int(fitted.n_train), n_scored=n_scored)
    spark.createDataFrame([summary], "model string, feature_set string, train_start date, train_end date, "
                                     "n_train bigint, n_scored bigint").write.parquet(f"{out}/summary")
    sinks.mark_complete(spark, out)
    return {**summary.asDict(), "output": out}


def _check_disjoint(end, holdout_start) -> None:
    """Refuse a training window that reaches into the hold-out."""
    if end is None or _as_date(end) > _as_date(holdout_start):
        raise ValueError(f"training up to {end} overlaps the hold-out from {holdout_start}")


def train_and_validate(spark: SparkSession, history_path: str, output_dir: str, model: str = "logistic",
                       feature_set: str = "basic", start="2016-01-01", end="2016-06-01",
                       holdout_start="2016-06-01", holdout_rule: str = "window",
                       overwrite: bool = False) -> dict:
    """Fit on ``[start, end)`` and score the hold-out from ``holdout_start`` with labels.

    ``holdout_rule`` picks the hold-out rows: ``window`` (coupon receipts),
    ``received`` (any row received) or ``consistent`` (no use before the
    hold-out start).  Writes ``(row_id, label, probability)`` to
    ``output_dir/scores`` and the global AUC with row counts to
    ``output_dir/summary``.
    """
    _check_disjoint(end, holdout_start)
    out = sinks.new_output(spark, output_dir, overwrite)
    raw = spark.read.parquet(history_path)
    train = datasets.training_set(raw, start, end, feature_set)
    fitted = _fitter(model)(train)
    scores = fitted.score(datasets.holdout_set(raw, holdout_start, feature_set, holdout_rule),
                          keep=("row_id", "label"))
    scores.write.parquet(f"{out}/scores")
    written = spark.read.parquet(f"{out}/scores")
    auc = metrics.roc_auc_value(written)
    summary = Row(model=model, feature_set=feature_set, train_start=_as_date(start), auc=auc,
                  n_train=int(fitted.n_train), n_holdout=written.count())
    spark.createDataFrame([summary], "model string, feature_set string, train_start date, auc double, "
                                     "n_train bigint, n_holdout bigint").write.parquet(f"{out}/summary")
    sinks.mark_complete(spark, out)
    return {**summary.asDict(), "output": out}


def _scores_job(model: str, feature_set: str, start, end):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        out = work_dir(spark, f"scores-{model}-{feature_set}")
        train_and_score(spark, tables.table_path(tables_dir, schemas.OFFLINE_TABLE),
                        tables.table_path(tables_dir, schemas.SCORING_TABLE), out,
                        model=model, feature_set=feature_set, start=start, end=end)
        return spark.read.parquet(f"{sinks.current_output(spark, out)}/scores")
    job.__doc__ = (f"Fit {model} on {feature_set} features of receipts from {start} "
                   f"{'to ' + end if end else 'on'} and score the July scoring receipts.")
    return job


def _holdout_job(model: str, feature_set: str, start, rule: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        out = work_dir(spark, f"holdout-{model}-{feature_set}")
        train_and_validate(spark, tables.table_path(tables_dir, schemas.OFFLINE_TABLE), out,
                           model=model, feature_set=feature_set, start=start, holdout_rule=rule)
        return spark.read.parquet(f"{sinks.current_output(spark, out)}/scores")
    job.__doc__ = (f"Fit {model} on {feature_set} features of receipts from {start} to June and "
                   f"score the June hold-out ({rule}) with labels.")
    return job


score_logistic_basic_job = _scores_job("logistic", "basic", "2016-03-01", "2016-07-01")
score_exponential_boost_basic_job = _scores_job("exp_boost", "basic", "2016-01-01", "2016-07-01")
score_deviance_boost_extended_job = _scores_job("deviance_boost", "extended", "2016-01-01", None)
score_newton_boost_extended_job = _scores_job("newton_boost", "extended", "2016-01-01", None)
score_logistic_extended_job = _scores_job("logistic", "extended", "2016-01-01", None)
holdout_logistic_basic_job = _holdout_job("logistic", "basic", "2016-01-01", "window")
holdout_exponential_boost_basic_job = _holdout_job("exp_boost", "basic", "2016-01-01", "window")
holdout_subsampled_boost_extended_job = _holdout_job("subsampled_boost", "extended", "2016-04-01", "received")
holdout_newton_boost_extended_job = _holdout_job("newton_boost", "extended", "2016-04-01", "received")


# ---- sweeps and comparisons ----------------------------------------------------

SWEEP_MODELS = ("logistic", "subsampled_boost", "newton_boost")
SWEEP_STARTS = ("2016-04-01", "2016-05-01")


def completed_pairs(spark: SparkSession, metrics_path: str) -> set[tuple[str, dt.date]]:
    """``(model, train_start)`` pairs already present in a metrics table."""
    if not sinks.path_exists(spark, metrics_path):
        return set()
    rows = spark.read.schema(METRICS_SCHEMA).parquet(metrics_path).select("model", "train_start").distinct().collect()
    return {(r["model"], r["train_start"]) for r in rows}


def window_sweep(spark: SparkSession, history_path: str, metrics_path: str,
                 models_: Iterable[str] = SWEEP_MODELS, starts: Iterable = SWEEP_STARTS,
                 end="2016-06-01", holdout_start="2016-06-01", feature_set: str = "extended",
                 holdout_rule: str = "received") -> DataFrame:
    """Hold-out AUC of each model for each training start, appended to ``metrics_path``.

    The hold-out features are built once and shared by every fit, and each
    start's training features once per start.  Pairs already in the metrics
    table are skipped, so an interrupted sweep resumes where it stopped and a
    finished one is left unchanged; each pair's row is appended as soon as it
    is computed.  Independent fits run concurrently (``PARALLEL_FITS``).
    """
    _check_disjoint(end, holdout_start)
    done = completed_pairs(spark, metrics_path)
    todo = [(m, _as_date(s)) for s in starts for m in models_ if (m, _as_date(s)) not in done]
    if todo:
        raw = spark.read.parquet(history_path)
        hold = datasets.holdout_set(raw, holdout_start, feature_set, holdout_rule)
        n_holdout = hold.count()
        hold = distinct_rows(hold)
        trained = {start: fit_inputs(datasets.training_set(raw, start, end, feature_set), [m for m, s in todo if s == start])
                   for start in dict.fromkeys(s for _, s in todo)}
        append_lock = threading.Lock()

        def run(model: str, start: dt.date) -> None:
            fitted = _fitter(model)(trained[start][model])
            auc = metrics.roc_auc_value(fitted.score(hold, keep=("label", "weight")), weight="weight")
            row = [(model, start, auc, int(fitted.n_train), int(n_holdout))]
            # Appends to one folder must not overlap: they share the committer's temporary folder.
            with append_lock:
                spark.createDataFrame(row, METRICS_SCHEMA).coalesce(1).write.mode("append").parquet(metrics_path)

        run_parallel([lambda m=m, s=st: run(m, s) for m, st in todo])
    return spark.read.schema(METRICS_SCHEMA).parquet(metrics_path)


def window_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three models by two training starts, hold-out AUC per pair."""
    path = work_dir(spark, "sweep") + "/metrics"
    return window_sweep(spark, tables.table_path(tables_dir, schemas.OFFLINE_TABLE), path)


COMPARISON_MODELS = (("logistic", "basic"), ("exp_boost", "basic"), ("deviance_boost", "extended"),
                     ("subsampled_boost", "extended"), ("newton_boost", "extended"))


def model_comparison(spark: SparkSession, history_path: str, metrics_path: str,
                     models_=COMPARISON_MODELS, start="2016-01-01", end="2016-06-01",
                     holdout_start="2016-06-01", holdout_rule: str = "received",
                     overwrite: bool = False) -> DataFrame:
    """Fit several (model, layout) pairs on one window and compare them on one shared hold-out.

    The hold-out rows are selected once; each layout's hold-out features are
    built once (extended counts within the hold-out) and shared.  Writes one
    ``(model, auc, n_holdout)`` row per pair, named ``<model>_<layout>``.
    """
    _check_disjoint(end, holdout_start)
    if sinks.path_exists(spark, metrics_path) and not overwrite:
        raise FileExistsError(f"{metrics_path} already exists; pass overwrite=True to publish a new version")
    raw = spark.read.parquet(history_path)
    hold_rows = materialise(splits.HOLDOUT_RULES[holdout_rule](
        tables.typed_offline_history(raw, holdout_start), holdout_start))
    n_holdout = hold_rows.count()
    layouts = {fs for _, fs in models_}
    hold = {fs: distinct_rows(features.build_features(hold_rows, fs)) for fs in layouts}
    train_rows = materialise(splits.train_window(tables.typed_offline_history(raw, start, end), start, end))
    train = {fs: fit_inputs(features.stored_features(train_rows, fs), [m for m, layout in models_ if layout == fs]) for fs in layouts}

    def run(model: str, fs: str) -> tuple:
        fitted = _fitter(model)(train[fs][model])
        scored = fitted.score(hold[fs], keep=("label", "weight"))
        return (f"{model}_{fs}", metrics.roc_auc_value(scored, weight="weight"), int(n_holdout))

    rows = run_parallel([lambda m=m, fs=fs: run(m, fs) for m, fs in models_])
    out = sinks.new_output(spark, metrics_path, overwrite)
    spark.createDataFrame(rows, COMPARISON_SCHEMA).coalesce(1).write.parquet(out)
    sinks.mark_complete(spark, out)
    return spark.read.schema(COMPARISON_SCHEMA).parquet(sinks.current_output(spark, metrics_path))


def model_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five model types trained on January-May, compared on the June hold-out."""
    path = work_dir(spark, "comparison") + "/metrics"
    return model_comparison(spark, tables.table_path(tables_dir, schemas.OFFLINE_TABLE), path)
