"""Tables, SQL views and text exports written by the coupon jobs, and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlab.functions.labels import redemption_label
from couponlab.functions.vocab import HOLDOUT_START, SCORING_START
from couponlab.operators import features, models, splits
from couponlab.session import work_dir
from couponlab.sources import sinks, tables

SCORE_FIELDS = "row_id bigint, probability double"
SCORED_LABEL_FIELDS = "row_id bigint, probability double, label int"

USERS_BY_HISTORY_SQL = """
WITH store AS (SELECT DISTINCT user_id FROM typed_offline_history),
online AS (SELECT DISTINCT user_id FROM typed_online_history),
scored AS (SELECT user_id, count(*) AS n FROM typed_scoring_receipts WHERE date_received >= DATE '2016-07-01' GROUP BY user_id)
SELECT store.user_id IS NOT NULL AS seen_in_store, online.user_id IS NOT NULL AS seen_online,
       count(*) AS n_users, CAST(sum(n) AS BIGINT) AS n_receipts
FROM scored LEFT JOIN store ON scored.user_id = store.user_id LEFT JOIN online ON scored.user_id = online.user_id
GROUP BY 1, 2"""


def online_table(spark: SparkSession, tables_dir: str, files: int = 5) -> DataFrame:
    """Typed online history with the discount split in two texts, staged in ``files`` files and read back."""
    online = tables.load_typed_online(spark, tables_dir)
    parts = F.split("discount_rate", ":")
    path = f"{work_dir(spark, 'online-table')}/table"
    return spark.read.parquet(sinks.write_table(online.select(
        "user_id", "merchant_id", "action", "coupon_id", F.get(parts, F.lit(0)).alias("discount_rate0"),
        F.coalesce(F.get(parts, F.lit(1)), F.lit("0")).alias("discount_rate1"), "date_received", "date_used"), path, files))


def users_by_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """July receipts of users known from store history, online history, both or neither, from SQL views."""
    tables.register_views(spark, tables_dir)
    return spark.sql(USERS_BY_HISTORY_SQL)


def score_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """July scores as text lines, added in two runs (first half of the month, then the rest) and read back."""
    path = f"{work_dir(spark, 'score-export')}/scores"
    receipts = splits.scoring_window(tables.load_typed_scoring(spark, tables_dir, SCORING_START))
    scores = models.STAND_IN_LOGISTIC.score(features.basic_features(receipts, label=False, extra=("date_received",)), keep=("row_id", "date_received"))
    early = F.col("date_received") < F.lit("2016-07-16").cast("date")
    for part in (early, ~early):
        sinks.write_scores(scores.where(part).select("row_id", "probability"), path)
    return spark.read.option("header", True).schema(SCORE_FIELDS).csv(path)


def scored_label_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """June hold-out probabilities beside their labels as tab-separated lines, read back.

    The receipts of each half of the month are added in a run of their own.
    """
    path = f"{work_dir(spark, 'scored-labels')}/scores"
    receipts = splits.holdout_window(tables.load_typed_offline(spark, tables_dir, HOLDOUT_START), HOLDOUT_START)
    early = F.col("date_received") < F.lit("2016-06-16").cast("date")
    for part in (early, ~early):
        scored = models.STAND_IN_LOGISTIC.score(features.basic_features(receipts.where(part)), keep=("row_id", "label"))
        sinks.write_scored_labels(scored.select("row_id", "probability", "label"), path)
    return spark.read.option("header", True).option("sep", "\t").schema(SCORED_LABEL_FIELDS).csv(path)


def user_redemption_history(spark: SparkSession, tables_dir: str, cutoff: str = "2016-06-01") -> DataFrame:
    """Each user's coupon receipts and 15-day redemptions known before ``cutoff``."""
    day = F.lit(cutoff).cast("date")
    receipts = splits.coupon_receipts(tables.load_typed_offline(spark, tables_dir)).where(F.col("date_received") < day)
    redeemed = (redemption_label("date_received", "date_used") == 1) & (F.col("date_used") < day)
    return receipts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_receipts"), F.count_if(redeemed).alias("n_redeemed"))
