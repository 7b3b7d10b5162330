"""Command line: ``python -m couponlab <job> [options]``.

Jobs:
  ingest       stage raw log lines (a Parquet lines table or a folder of text exports)
  stage-by-day write the typed offline history partitioned by receipt day
  quarantine   split the raw offline history into typed rows and a quarantine
  score        train on a receipt window and score the scoring receipts
  validate     train on a receipt window and score a labelled hold-out (prints AUC)
  sweep        hold-out AUC per model and training start, resumable
  compare      several models on one shared hold-out

Paths may be on any file system Spark can read.  Run it with ``spark-submit``
on a cluster (set ``spark.checkpoint.dir`` to a shared folder) or with plain
``python`` for a local session.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from couponlab.plans import jobs
from couponlab.session import build_session
from couponlab.sources import logs, tables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="couponlab", description="Coupon-redemption jobs on Spark.")
    p.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("ingest", help="stage raw log lines into typed tables and a quarantine")
    s.add_argument("source", help="Parquet table of (line_id, file, line_no, value), or a folder of exports")
    s.add_argument("target")
    s.add_argument("--text", action="store_true", help="source is a folder of text exports")
    s.add_argument("--overwrite", action="store_true")

    s = sub.add_parser("stage-by-day", help="write typed offline history partitioned by receipt day")
    s.add_argument("history", help="raw offline history Parquet table")
    s.add_argument("target")
    s.add_argument("--overwrite", action="store_true")

    s = sub.add_parser("quarantine", help="split raw offline history into typed rows and a quarantine")
    s.add_argument("history")
    s.add_argument("target")
    s.add_argument("--overwrite", action="store_true")

    s = sub.add_parser("score", help="train on a receipt window and score later receipts")
    s.add_argument("history")
    s.add_argument("scoring")
    s.add_argument("output")
    s.add_argument("--model", default="logistic", choices=sorted(jobs.MODEL_FITTERS))
    s.add_argument("--features", default="basic", choices=["basic", "extended"])
    s.add_argument("--start", default="2016-03-01")
    s.add_argument("--end", default="2016-07-01", help="exclusive; 'none' for no upper bound")
    s.add_argument("--scoring-start", default="2016-07-01")
    s.add_argument("--overwrite", action="store_true")

    s = sub.add_parser("validate", help="train on a receipt window and score a labelled hold-out")
    s.add_argument("history")
    s.add_argument("output")
    s.add_argument("--model", default="logistic", choices=sorted(jobs.MODEL_FITTERS))
    s.add_argument("--features", default="basic", choices=["basic", "extended"])
    s.add_argument("--start", default="2016-01-01")
    s.add_argument("--end", default="2016-06-01")
    s.add_argument("--holdout-start", default="2016-06-01")
    s.add_argument("--holdout-rule", default="window", choices=["window", "received", "consistent"])
    s.add_argument("--overwrite", action="store_true")

    s = sub.add_parser("sweep", help="hold-out AUC per model and training start (resumable)")
    s.add_argument("history")
    s.add_argument("metrics")
    s.add_argument("--models", nargs="+", default=list(jobs.SWEEP_MODELS))
    s.add_argument("--starts", nargs="+", default=list(jobs.SWEEP_STARTS))

    s = sub.add_parser("compare", help="several models on one shared hold-out")
    s.add_argument("history")
    s.add_argument("metrics")
    s.add_argument("--overwrite", action="store_true")
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    owned = SparkSession.getActiveSession() is None
    spark = build_session(app_name=f"couponlab-{args.job}", master=args.master)
    if args.job == "ingest":
        lines = logs.read_text_logs(spark, args.source) if args.text else spark.read.parquet(args.source)
        result = jobs.ingest_logs(spark, lines, args.target, overwrite=args.overwrite)
    elif args.job == "stage-by-day":
        typed = tables.typed_offline_history(spark.read.parquet(args.history))
        jobs.stage_offline_by_day(spark, typed, args.target, overwrite=args.overwrite)
        result = {"target": args.target}
    elif args.job == "quarantine":
        result = jobs.quarantine_offline(spark, spark.read.parquet(args.history), args.target,
                                         overwrite=args.overwrite)
    elif args.job == "score":
        end = None if args.end.lower() == "none" else args.end
        result = jobs.train_and_score(spark, args.history, args.scoring, args.output, model=args.model,
                                      feature_set=args.features, start=args.start, end=end,
                                      scoring_start=args.scoring_start, overwrite=args.overwrite)
    elif args.job == "validate":
        result = jobs.train_and_validate(spark, args.history, args.output, model=args.model,
                                         feature_set=args.features, start=args.start, end=args.end,
                                         holdout_start=args.holdout_start, holdout_rule=args.holdout_rule,
                                         overwrite=args.overwrite)
    elif args.job == "sweep":
        rows = jobs.window_sweep(spark, args.history, args.metrics, models_=args.models, starts=args.starts)
        result = [r.asDict() for r in rows.collect()]
    else:
        rows = jobs.model_comparison(spark, args.history, args.metrics, overwrite=args.overwrite)
        result = [r.asDict() for r in rows.collect()]
    print(json.dumps(result, default=str))
    if owned:
        spark.stop()


if __name__ == "__main__":
    main()
