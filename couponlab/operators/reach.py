"""Different users that a merchant's coupons reach, from small daily summaries.

A summary holds one sketch of user ids per merchant and day.  Sketches merge,
so any period is answered from the summaries, and a user who comes back on
another day still counts once.  The estimate is within about 0.6% (one standard
error) for large numbers and nearly exact for small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlab.operators.splits import coupon_receipts
from couponlab.sources import sinks

SKETCH_BITS = 15


def daily_reach(offline: DataFrame) -> DataFrame:
    """``merchant_id, day, n_receipts, users`` of every merchant and receipt day; ``users`` is a sketch."""
    return (coupon_receipts(offline).groupBy("merchant_id", F.col("date_received").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_receipts"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")))


def add_days(spark: SparkSession, offline: DataFrame, path: str) -> None:
    """Summarise the receipts of new days and add them to the summaries at ``path``.

    Earlier receipts are not read.  Days that are summarised already are refused,
    since their receipts would count twice.
    """
    new = daily_reach(offline)
    if sinks.path_exists(spark, path):
        known = spark.read.parquet(path).select("day").distinct()
        again = [str(r["day"]) for r in offline.select(F.col("date_received").alias("day")).distinct().join(known, "day").limit(5).collect()]
        if again:
            raise ValueError(f"days already summarised: {sorted(again)}")
    new.repartition("day").write.mode("append").partitionBy("day").parquet(path)


def reach(summaries: DataFrame, *periods: Column) -> DataFrame:
    """Receipts and estimated users of each merchant in each period.

    A period is a column that names the period of a day, such as its month.
    """
    return (summaries.select("merchant_id", F.explode(F.array(*periods)).alias("period"), "n_receipts", "users")
            .groupBy("merchant_id", "period")
            .agg(F.sum("n_receipts").alias("n_receipts"), F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("n_users")))
