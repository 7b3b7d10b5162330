"""Reporting aggregates over the typed coupon tables.

Each report is one or two aggregations with map-side partial aggregation, so a
hot merchant, day or content group is pre-aggregated before it is shuffled.
Distinct counts use Spark's two-phase distinct rewrite (the distinct key is
part of the shuffle key), never a collected set per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponlab.functions import indicators, parsing
from couponlab.functions.labels import redemption_label
from couponlab.functions.vocab import ACTION_CLICK, ACTION_PURCHASE, ACTION_RECEIVED
from couponlab.operators import splits
from couponlab.sources import tables


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def split_sizes_one_pass(typed_offline: DataFrame, typed_scoring: DataFrame, train_start, holdout_start,
                         scoring_start) -> DataFrame:
    """Split sizes with one scan of each table: conditional counts, then unpivot.

    Training is the receipt window ``[train_start, holdout_start)``, hold-out the
    consistent rule from ``holdout_start``, scoring the window from ``scoring_start``.
    """
    day = F.col("date_received")
    start, hold = F.lit(str(train_start)).cast("date"), F.lit(str(holdout_start)).cast("date")
    in_train = splits.is_receipt() & (day >= start) & (day < hold)
    in_hold = (day >= hold) & (F.col("date_used").isNull() | (F.col("date_used") >= hold))
    positive = redemption_label() == 1
    off = typed_offline.agg(_count_if(in_train).alias("t"), _count_if(in_train & positive).alias("tp"),
                            _count_if(in_hold).alias("h"), _count_if(in_hold & positive).alias("hp"))
    labelled = off.selectExpr("stack(2, 'train', t, tp, 'holdout', h, hp) AS (split, n_rows, n_label1)")
    scored = splits.scoring_window(typed_scoring, scoring_start)
    unlabelled = scored.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("scoring").alias("split"), "n_rows", F.lit(None).cast("bigint").alias("n_label1"))
    return labelled.unionByName(unlabelled)


def discount_split_table(discounts: DataFrame) -> DataFrame:
    """Distinct discount texts with their rate part, savings part and validity."""
    distinct = discounts.where(F.col("discount_rate").isNotNull()).select("discount_rate").distinct()
    _, rate0, rate1, ok = parsing.parse_discount(F.col("discount_rate"))
    return distinct.select(
        "discount_rate",
        F.when(ok, rate0).alias("rate0"),
        F.when(ok, rate1).alias("rate1"),
        ok.alias("valid"),
    )


def use_date_profile(typed: DataFrame) -> DataFrame:
    """Rows with and without a purchase date."""
    return typed.agg(_count_if(F.col("date_used").isNotNull()).alias("n_used"),
                     _count_if(F.col("date_used").isNull()).alias("n_unused"))


def missing_receipt_count(typed: DataFrame) -> DataFrame:
    """Rows without a receipt date."""
    return typed.agg(_count_if(F.col("date_received").isNull()).alias("n_missing"))


def redemption_rate(typed: DataFrame, keys) -> DataFrame:
    """Receipts, 15-day redemptions and their ratio per ``keys``."""
    rec = splits.coupon_receipts(typed)
    agg = rec.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_receipts"),
                                 _count_if(redemption_label() == 1).alias("n_redeemed"))
    return agg.withColumn("rate", F.col("n_redeemed") / F.col("n_receipts"))


def daily_receipt_trend(typed: DataFrame) -> DataFrame:
    """Per day: receipts, their 15-day redemptions, and plain purchases on that day.

    Each row contributes its receipt day (if it is a receipt) and its use day
    (if it is a plain purchase) through one ``explode``, so the table is
    scanned once and aggregated with one shuffle on the day.
    """
    receipt = splits.is_receipt()
    plain = F.col("coupon_id").isNull() & F.col("date_used").isNotNull()
    one, zero = F.lit(1), F.lit(0)
    events = F.array(
        F.struct(F.col("date_received").alias("day"), F.when(receipt, one).otherwise(zero).alias("r"),
                 F.when(receipt, redemption_label()).otherwise(zero).alias("x"), zero.alias("p")),
        F.struct(F.col("date_used").alias("day"), zero.alias("r"), zero.alias("x"),
                 F.when(plain, one).otherwise(zero).alias("p")))
    return (typed.where(receipt | plain)
                 .select(F.explode(events).alias("e")).select("e.*")
                 .where((F.col("r") == 1) | (F.col("p") == 1))
                 .groupBy("day")
                 .agg(F.sum("r").cast("bigint").alias("n_receipts"),
                      F.sum("x").cast("bigint").alias("n_redeemed"),
                      F.sum("p").cast("bigint").alias("n_plain")))


def daily_redemptions(typed: DataFrame) -> DataFrame:
    """Per receipt day: receipts and their 15-day redemptions."""
    rec = splits.coupon_receipts(typed)
    return rec.groupBy(F.col("date_received").alias("day")).agg(
        F.count(F.lit(1)).alias("n_receipts"), _count_if(redemption_label() == 1).alias("n_redeemed"))


def merchant_redemption_summary(typed: DataFrame) -> DataFrame:
    """Per merchant: receipts, redemptions, distinct users and coupons, rate."""
    rec = splits.coupon_receipts(typed)
    agg = rec.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        _count_if(redemption_label() == 1).alias("n_redeemed"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("coupon_id").alias("n_coupons"),
    )
    return agg.withColumn("rate", F.col("n_redeemed") / F.col("n_receipts"))


def label_balance_by_month(typed: DataFrame) -> DataFrame:
    """Per receipt month ``yyyy-MM``: receipts, redemptions and their share."""
    rec = splits.coupon_receipts(typed)
    agg = rec.groupBy(F.date_format("date_received", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_receipts"),
        _count_if(redemption_label() == 1).alias("n_redeemed"))
    return agg.withColumn("share", F.col("n_redeemed") / F.col("n_receipts"))


COVERAGE_KEYS = ("user_id", "merchant_id", "coupon_id")


def _key_pairs(df: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(k).alias("key_kind"), F.col(k).cast("bigint").alias("value"))
                      for k in COVERAGE_KEYS])
    return df.select(F.explode(pairs).alias("kv")).select("kv.*")


def scoring_coverage(typed_offline: DataFrame, typed_scoring: DataFrame,
                     history_end: str = "2016-07-01", scoring_start: str = "2016-07-01") -> DataFrame:
    """How many scoring receipts have a user, merchant or coupon seen among history receipts.

    Both tables are scanned once: each row becomes (key kind, value) pairs; the
    history pairs are deduplicated and the scored pairs counted (both with partial
    aggregation before the shuffle), so the join holds each value once per side.
    """
    scored = (_key_pairs(splits.scoring_window(typed_scoring, scoring_start))
              .groupBy("key_kind", "value").agg(F.count(F.lit(1)).alias("n")))
    history = splits.coupon_receipts(typed_offline).where(
        F.col("date_received") < F.lit(history_end).cast("date"))
    seen = _key_pairs(history).where(F.col("value").isNotNull()).distinct().withColumn("seen", F.lit(1))
    counted = (scored.join(seen, ["key_kind", "value"], "left")
                     .groupBy("key_kind")
                     .agg(F.sum("n").alias("n_rows"), F.sum(F.col("n") * F.coalesce("seen", F.lit(0))).alias("n_seen")))
    kinds = typed_scoring.sparkSession.createDataFrame([(k,) for k in COVERAGE_KEYS], "key_kind string")
    return (kinds.join(counted, "key_kind", "left")
                 .select("key_kind", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                         F.coalesce("n_seen", F.lit(0)).cast("bigint").alias("n_seen")))


def online_user_activity(typed_online: DataFrame) -> DataFrame:
    """Per user: clicks, purchases, coupons received, coupon purchases, distinct merchants.

    Two phases: per (user, merchant) partial counts, then per user sums and the
    number of merchant rows, which is the distinct merchant count.
    """
    act = F.col("action")
    coupon_buy = (act == ACTION_PURCHASE) & F.col("coupon_id").isNotNull() & (F.col("coupon_id") != F.lit("fixed"))
    per_pair = typed_online.groupBy("user_id", "merchant_id").agg(
        _count_if(act == ACTION_CLICK).alias("c"),
        _count_if(act == ACTION_PURCHASE).alias("p"),
        _count_if(act == ACTION_RECEIVED).alias("r"),
        _count_if(coupon_buy).alias("cp"))
    return per_pair.groupBy("user_id").agg(
        F.sum("c").cast("bigint").alias("n_clicks"),
        F.sum("p").cast("bigint").alias("n_purchases"),
        F.sum("r").cast("bigint").alias("n_received"),
        F.sum("cp").cast("bigint").alias("n_coupon_purchases"),
        F.count(F.lit(1)).alias("n_merchants"))


def duplicate_rows(raw: DataFrame, key: str = "row_id") -> DataFrame:
    """Contents (all columns but ``key``) that occur more than once, NULLs equal.

    A content group of any size is reduced by partial aggregation (min, count)
    before the shuffle.
    """
    content = [c for c in raw.columns if c != key]
    return (raw.groupBy(*content)
               .agg(F.min(key).alias("first_row_id"), F.count(F.lit(1)).alias("n_copies"))
               .where(F.col("n_copies") > 1)
               .select("first_row_id", "n_copies"))


def _quality_rows(raw: DataFrame, table: str, checks, text_columns) -> DataFrame:
    """One aggregation pass over a raw table, unpivoted to one row per column."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    names = []
    for c in checks:
        if c.field not in text_columns:
            continue
        raw_col = F.col(c.field)
        is_text = dict(raw.dtypes)[c.field] == "string"
        missing = (raw_col == F.lit("null")) if is_text else F.lit(False)
        aggs += [
            _count_if(missing).alias(f"m_{c.field}"),
            _count_if(raw_col.isNull()).alias(f"a_{c.field}"),
            _count_if(raw_col.isNotNull() & ~missing & ~c.ok).alias(f"x_{c.field}"),
        ]
        names.append(c.field)
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{n}', m_{n}, a_{n}, x_{n}" for n in names)
    return wide.selectExpr(
        f"'{table}' AS table", f"stack({len(names)}, {stack}) AS (column, n_missing, n_absent, n_malformed)",
        "n_rows").select("table", "column", "n_rows", "n_missing", "n_absent", "n_malformed")


def data_quality(raw_offline: DataFrame, raw_scoring: DataFrame, raw_online: DataFrame) -> DataFrame:
    """Missing (``null`` text), absent (SQL NULL) and malformed counts per raw text column."""
    def fields(df):
        return {c: F.col(c) for c in df.columns}

    off = tables.receipt_checks(fields(raw_offline), ids_as_text=False, with_used=True)
    sco = tables.receipt_checks(fields(raw_scoring), ids_as_text=False, with_used=False)
    onl = tables.online_checks(fields(raw_online), ids_as_text=False)
    receipt_cols = ("coupon_id", "discount_rate", "distance", "date_received", "date_used")
    online_cols = ("action", "coupon_id", "discount_rate", "date_received", "date_used")
    return (_quality_rows(raw_offline, "offline_history", off, receipt_cols)
            .unionByName(_quality_rows(raw_scoring, "scoring_receipts", sco, receipt_cols))
            .unionByName(_quality_rows(raw_online, "online_history", onl, online_cols)))


def flag_coverage(receipts: DataFrame) -> DataFrame:
    """Receipts per month and flag: month, flag, n_receipts, n_flagged, share.

    ``flag`` is the flag's position in the extended features.  Flag -1 counts
    the receipts whose discount sets no flag at all.
    """
    distance = indicators.distance_flags()
    discount = indicators.rate_flags() + indicators.threshold_flags() + [indicators.no_discount_flag()]
    flags = dict(enumerate(distance + discount)) | {-1: (F.greatest(*discount) == 0).cast("int")}
    counted = F.array(*[F.struct(F.lit(i).alias("flag"), F.sum(c).alias("n_flagged")) for i, c in flags.items()])
    months = receipts.groupBy(F.date_format("date_received", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_receipts"), counted.alias("flags"))
    return (months.select("month", "n_receipts", F.inline("flags"))
            .select("month", "flag", "n_receipts", "n_flagged", (F.col("n_flagged") / F.col("n_receipts")).alias("share")))
