"""What was known about users, merchants and offers at a given day.

Everything here first sums the logs up by key and day.  A key then has at most
one row a day, however many receipts a merchant hands out, so the running sums
over a key's days are short and no task gathers a hot merchant's receipts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponlab.functions.labels import redemption_label
from couponlab.functions.vocab import ACTION_PURCHASE, ACTION_RECEIVED, REDEMPTION_HORIZON_DAYS
from couponlab.operators.splits import coupon_receipts

USER_TOTALS = ("user_receipts", "user_redeemed", "online_received", "online_purchases")
MERCHANT_TOTALS = ("merchant_receipts", "merchant_redeemed")


def totals_before(events: DataFrame, asked: DataFrame, key: str, totals: tuple[str, ...]) -> DataFrame:
    """Sums of each column of ``totals`` over a key's events before the day, for every asked key and day.

    ``events`` has ``key``, ``day`` and the columns of ``totals``; events without
    a day never count.  ``asked`` has ``key`` and ``day``.  Keys without earlier
    events get 0.
    """
    daily = events.where("day is not null").groupBy(key, "day").agg(*[F.sum(t).alias(t) for t in totals])
    days = asked.select(key, "day").distinct()
    both = (daily.withColumn("_asked", F.lit(0))
            .unionByName(days.select("*", *[F.lit(0).cast("long").alias(t) for t in totals], F.lit(1).alias("_asked")))
            .groupBy(key, "day").agg(*[F.sum(t).alias(t) for t in totals], F.max("_asked").alias("_asked")))
    earlier = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return (both.select(key, "day", "_asked", *[F.coalesce(F.sum(t).over(earlier), F.lit(0)).cast("long").alias(t) for t in totals])
            .where("_asked = 1").drop("_asked"))


def _one_if(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0).cast("long")


def features_at_receipt(offline: DataFrame, online: DataFrame, asked: DataFrame) -> DataFrame:
    """Add six counts of the past to every row of ``asked`` (``user_id, merchant_id, date_received`` and more).

    Only what was known before the receipt's day counts: a receipt from the day
    after it was handed out, and its redemption from the day after both the
    receipt and the use.  All inputs are typed tables.
    """
    receipts = coupon_receipts(offline).select(
        "user_id", "merchant_id", "date_received", F.when(redemption_label() == 1, F.greatest("date_received", "date_used")).alias("known"))
    none = F.lit(0).cast("long")

    def receipt_events(key: str, names: tuple[str, ...]) -> DataFrame:
        """A receipt counts on its day, and once more as redeemed on the day that its redemption is known."""
        day = F.explode(F.array(F.struct(F.col("date_received").alias("day"), F.lit(False).alias("redeemed")),
                                F.struct(F.col("known").alias("day"), F.lit(True).alias("redeemed"))))
        return receipts.select(key, day.alias("e")).select(
            key, "e.day", _one_if(~F.col("e.redeemed")).alias(names[0]), _one_if(F.col("e.redeemed")).alias(names[1]),
            *[none.alias(n) for n in names[2:]])

    def online_events(day: str, received: Column, purchased: Column) -> DataFrame:
        return online.select("user_id", F.col(day).alias("day"), none.alias(USER_TOTALS[0]), none.alias(USER_TOTALS[1]),
                             received.alias(USER_TOTALS[2]), purchased.alias(USER_TOTALS[3]))

    days = asked.select("user_id", "merchant_id", F.col("date_received").alias("day"))
    user_events = (receipt_events("user_id", USER_TOTALS)
                   .unionByName(online_events("date_received", F.lit(1).cast("long"), none))
                   .unionByName(online_events("date_used", none, _one_if(F.col("action") == ACTION_PURCHASE))))
    by_user = totals_before(user_events, days, "user_id", USER_TOTALS)
    by_merchant = totals_before(receipt_events("merchant_id", MERCHANT_TOTALS), days, "merchant_id", MERCHANT_TOTALS)
    return (asked.join(by_user.withColumnRenamed("day", "date_received"), ["user_id", "date_received"])
            .join(by_merchant.withColumnRenamed("day", "date_received"), ["merchant_id", "date_received"]))


def redemption_curves(offline: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Share of each offer's receipts redeemed within so many days, with open outcomes counted fairly.

    A receipt not used before ``cutoff`` was watched until the day before it and
    leaves the receipts at risk after that.  One row per offer and number of
    days after which one of its receipts was redeemed.
    """
    end = F.lit(str(cutoff)).cast("date")
    redeemed = F.col("date_used").isNotNull() & (F.col("date_used") < end)
    days = F.when(redeemed, F.greatest(F.datediff("date_used", "date_received"), F.lit(0))).otherwise(
        F.datediff(F.date_sub(end, 1), "date_received"))
    offer = ["discount_rate0", "discount_rate1"]
    counted = (coupon_receipts(offline).where(F.col("date_received") < end).withColumn("days", days)
               .groupBy(*offer, "days").agg(F.count(F.lit(1)).alias("n"), F.count_if(redeemed).alias("n_redeemed")))
    longer = Window.partitionBy(*offer).orderBy(F.desc("days"))
    shorter = Window.partitionBy(*offer).orderBy("days")
    at_risk = counted.withColumn("n_at_risk", F.sum("n").over(longer)).where("n_redeemed > 0")
    return at_risk.select(*offer, "days", "n_at_risk", "n_redeemed",
                          (1 - F.product(1 - F.col("n_redeemed") / F.col("n_at_risk")).over(shorter)).alias("share_redeemed"))


def redemption_after_online_activity(offline: DataFrame, online: DataFrame, horizon: int = REDEMPTION_HORIZON_DAYS) -> DataFrame:
    """Redemption rate of receipts by the days since the user's latest online event of each kind.

    Only events before the receipt's day count; ``days_before`` is 0 if there was
    none within ``horizon`` days.  One row per action and number of days.
    Events and receipts are summed up to one row per user and day, which serves
    all actions, and are told apart by action only once the days are counted.
    """
    actions = range(ACTION_RECEIVED + 1)
    flags = [f"had_action_{a}" for a in actions]
    event_day = F.when(F.col("action") == ACTION_RECEIVED, F.col("date_received")).otherwise(F.col("date_used"))
    events = online.select("user_id", event_day.alias("day"), *[(F.col("action") == a).alias(f) for a, f in zip(actions, flags)],
                           *[F.lit(0).cast("long").alias(c) for c in ("n_receipts", "n_redeemed")]).where("day is not null")
    receipts = coupon_receipts(offline).select(
        "user_id", F.col("date_received").alias("day"), *[F.lit(False).alias(f) for f in flags],
        F.lit(1).cast("long").alias("n_receipts"), _one_if(redemption_label() == 1).alias("n_redeemed"))
    daily = events.unionByName(receipts).groupBy("user_id", "day").agg(
        *[F.bool_or(f).alias(f) for f in flags], F.sum("n_receipts").alias("n_receipts"), F.sum("n_redeemed").alias("n_redeemed"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    since = [F.datediff("day", F.max(F.when(F.col(f), F.col("day"))).over(earlier)) for f in flags]
    days_before = F.array(*[F.when(s <= horizon, s).otherwise(0) for s in since])
    counted = (daily.select("n_receipts", "n_redeemed", days_before.alias("days_before")).where("n_receipts > 0")
               .select("n_receipts", "n_redeemed", F.posexplode("days_before").alias("action", "days_before"))
               .groupBy("action", "days_before").agg(F.sum("n_receipts").alias("n_receipts"), F.sum("n_redeemed").alias("n_redeemed")))
    size = horizon + 1
    every = offline.sparkSession.range((ACTION_RECEIVED + 1) * size).select(
        F.floor(F.col("id") / size).cast("int").alias("action"), (F.col("id") % size).cast("int").alias("days_before"))
    filled = every.join(F.broadcast(counted), ["action", "days_before"], "left").select(
        "action", "days_before", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_receipts", "n_redeemed")])
    return filled.withColumn("rate", F.when(F.col("n_receipts") > 0, F.col("n_redeemed") / F.col("n_receipts")))
