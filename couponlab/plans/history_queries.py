"""Questions about the past of users, merchants and offers, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlab import schemas
from couponlab.functions.vocab import SCORING_START
from couponlab.operators import history, reach, splits
from couponlab.session import work_dir
from couponlab.sources import by_user, tables

HISTORY_COLUMNS = ("user_receipts", "user_redeemed", "merchant_receipts", "merchant_redeemed", "online_received", "online_purchases")


def history_at_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and online history of every receipt's user and merchant, as known before its day.

    Training receipts and receipts to score get the same six counts, so a model
    meets in July what it was trained on.
    """
    offline, scoring = tables.load_typed_offline(spark, tables_dir), tables.load_typed_scoring(spark, tables_dir, SCORING_START)
    keys = ["row_id", "user_id", "merchant_id", "date_received"]
    asked = (splits.coupon_receipts(offline).select(F.lit(schemas.OFFLINE_TABLE).alias("source"), *keys)
             .unionByName(splits.scoring_window(scoring).select(F.lit(schemas.SCORING_TABLE).alias("source"), *keys)))
    found = history.features_at_receipt(offline, tables.load_typed_online(spark, tables_dir), asked)
    return found.select("source", "row_id", *HISTORY_COLUMNS)


def redemption_time_by_offer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon each offer is redeemed, with receipts whose outcome is open when scoring starts counted fairly."""
    return history.redemption_curves(tables.load_typed_offline(spark, tables_dir, received_before=SCORING_START), SCORING_START)


def redemption_after_online_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether users redeem more often shortly after they clicked, bought or collected coupons online."""
    return history.redemption_after_online_activity(
        tables.load_typed_offline(spark, tables_dir), tables.load_typed_online(spark, tables_dir))


def merchant_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different users that each merchant's coupons reach per month and over all, from daily summaries.

    The summaries are written in two runs, the second of which reads new days only.
    """
    path = f"{work_dir(spark, 'reach')}/days"
    for since, before in ((None, "2016-06-01"), ("2016-06-01", None)):
        typed = tables.load_typed_offline(spark, tables_dir, since, before)
        days = F.col("date_received").isNotNull() & (F.col("date_received") >= since if since else F.col("date_received") < before)
        reach.add_days(spark, typed.where(days), path)
    return reach.reach(spark.read.parquet(path), F.date_format("day", "yyyy-MM"), F.lit("all"))


def rows_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every user in the three typed tables, joined without moving rows after they are laid out by user."""
    folder = work_dir(spark, "by-user")
    return by_user.rows_per_user(spark, by_user.stage_by_user(
        spark, tables_dir, f"{folder}/tables", folder.rsplit("/", 1)[1].replace("-", "_")))
