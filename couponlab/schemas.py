"""Declared schemas of the raw and typed coupon tables.

Raw tables keep the export's text form (ids may already be BIGINT); typed tables
carry real types and SQL NULL for missing values.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_OFFLINE = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("coupon_id", T.StringType()),
    T.StructField("discount_rate", T.StringType()),
    T.StructField("distance", T.StringType()),
    T.StructField("date_received", T.StringType()),
    T.StructField("date_used", T.StringType()),
])

RAW_SCORING = T.StructType([f for f in RAW_OFFLINE.fields if f.name != "date_used"])

RAW_ONLINE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("action", T.IntegerType()),
    T.StructField("coupon_id", T.StringType()),
    T.StructField("discount_rate", T.StringType()),
    T.StructField("date_received", T.StringType()),
    T.StructField("date_used", T.StringType()),
])

LOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

TYPED_OFFLINE = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("coupon_id", T.LongType()),
    T.StructField("discount_rate", T.StringType()),
    T.StructField("discount_rate0", T.DoubleType()),
    T.StructField("discount_rate1", T.IntegerType()),
    T.StructField("distance", T.IntegerType()),
    T.StructField("date_received", T.DateType()),
    T.StructField("date_used", T.DateType()),
])

TYPED_SCORING = T.StructType([f for f in TYPED_OFFLINE.fields if f.name != "date_used"])

TYPED_ONLINE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("action", T.IntegerType()),
    T.StructField("coupon_id", T.StringType()),
    T.StructField("discount_rate", T.StringType()),
    T.StructField("date_received", T.DateType()),
    T.StructField("date_used", T.DateType()),
])

# Field order of the headerless text exports (no row id in the files).
OFFLINE_LOG_FIELDS = ("user_id", "merchant_id", "coupon_id", "discount_rate", "distance",
                      "date_received", "date_used")
ONLINE_LOG_FIELDS = ("user_id", "merchant_id", "action", "coupon_id", "discount_rate",
                     "date_received", "date_used")
SCORING_LOG_FIELDS = OFFLINE_LOG_FIELDS[:-1]

# Folder names of the three exports.
OFFLINE_LOG = "offline_history"
ONLINE_LOG = "online_history"
SCORING_LOG = "offline_scoring"

# Table names in a folder of staged Parquet tables.
OFFLINE_TABLE = "offline_history"
ONLINE_TABLE = "online_history"
SCORING_TABLE = "scoring_receipts"
LOG_LINES_TABLE = "log_lines"
