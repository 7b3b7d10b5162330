"""Reading the headerless comma-separated exports of the three coupon logs.

The exports arrive as lines, either as a Parquet table of ``(line_id, file,
line_no, value)`` or as plain text files under one folder per log.  A line is
well formed when it splits on ``,`` into exactly the log's number of fields (no
quoting, no trimming) and every field obeys its rule; anything else -- headers,
blank, short or long lines, quoted or tab-separated lines, padded fields, a
trailing carriage return, ``NULL`` -- is malformed and set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from couponlab import schemas
from couponlab.sources import tables

LOG_FIELDS = {
    schemas.OFFLINE_LOG: schemas.OFFLINE_LOG_FIELDS,
    schemas.ONLINE_LOG: schemas.ONLINE_LOG_FIELDS,
    schemas.SCORING_LOG: schemas.SCORING_LOG_FIELDS,
}

TYPED_COLUMNS = {
    schemas.OFFLINE_LOG: ["line_id"] + schemas.TYPED_OFFLINE.names[1:],
    schemas.ONLINE_LOG: ["line_id"] + schemas.TYPED_ONLINE.names,
    schemas.SCORING_LOG: ["line_id"] + schemas.TYPED_SCORING.names[1:],
}


def log_name(file: Column | str = "file") -> Column:
    """The log a line belongs to: the name of the folder holding its file."""
    file = F.col(file) if isinstance(file, str) else file
    return F.regexp_extract(file, r"([^/]+)/[^/]*\z", 1)


def _split(value: Column, names) -> tuple[dict[str, Column], Column]:
    parts = F.split(value, ",", -1)
    fields = {n: F.get(parts, i) for i, n in enumerate(names)}
    return fields, F.size(parts) == F.lit(len(names))


def _checks_for(log: str, fields: dict[str, Column]):
    if log == schemas.ONLINE_LOG:
        return tables.online_checks(fields, ids_as_text=True)
    return tables.receipt_checks(fields, ids_as_text=True, with_used=(log == schemas.OFFLINE_LOG))


def parse_log_lines(lines: DataFrame, log: str) -> DataFrame:
    """Lines of one log with typed fields, ``_valid`` and the first failing field."""
    names = LOG_FIELDS[log]
    fields, right_width = _split(F.col("value"), names)
    checks = _checks_for(log, fields)
    out = tables.validated(lines.where(log_name() == F.lit(log)),
                           [F.col("line_id"), F.col("file"), F.col("line_no"), right_width.alias("_width_ok")],
                           checks)
    return (out.withColumn("_bad_field", F.when(~F.col("_width_ok"), F.lit("fields"))
                           .otherwise(F.col("_bad_field")))
               .withColumn("_valid", F.col("_width_ok") & F.col("_valid")))


def read_log(lines: DataFrame, log: str) -> DataFrame:
    """Well-formed lines of one log as typed rows keyed by ``line_id``."""
    parsed = parse_log_lines(lines, log)
    return parsed.where(F.col("_valid")).select(*TYPED_COLUMNS[log])


def parse_all_lines(lines: DataFrame) -> DataFrame:
    """Every line with its log, ``status``, failure ``reason`` and typed fields, in one projection.

    Typed fields of a staged line are filled for its own log only: ``coupon_id``
    (BIGINT) for the offline and scoring logs, ``coupon_text`` for the online
    log; ``value`` is kept for malformed lines only.
    """
    value = F.col("value")
    parts = F.split(value, ",", -1)
    width = F.size(parts)
    name = log_name()
    outputs: dict[str, Column] = {}
    valid_any = F.lit(False)
    reason = F.lit("unknown log")
    for log, names in LOG_FIELDS.items():
        fields = {n: F.get(parts, i) for i, n in enumerate(names)}
        checks = _checks_for(log, fields)
        this = name == F.lit(log)
        valid = width == F.lit(len(names))
        for c in checks:
            valid = valid & c.ok
        first_bad = F.coalesce(*[F.when(~c.ok, F.lit(c.field)) for c in checks])
        reason = F.when(this & (width != F.lit(len(names))), F.lit("fields")).when(this, first_bad) \
            .otherwise(reason)
        valid_any = valid_any | (this & valid)
        for c in checks:
            for out_name, col in c.outputs:
                key = "coupon_text" if (log == schemas.ONLINE_LOG and out_name == "coupon_id") else out_name
                outputs[key] = F.when(this & valid, col).otherwise(outputs.get(key, F.lit(None)))
    # Online coupons are kept in coupon_text, so coupon_id takes the offline type.
    types = {f.name: f.dataType for f in (*schemas.TYPED_ONLINE.fields, *schemas.TYPED_OFFLINE.fields)}
    typed = [col.cast(types.get(k, "string")).alias(k) for k, col in outputs.items()]
    status = F.when(valid_any, F.lit("staged")).otherwise(F.lit("malformed"))
    return lines.select("line_id", "file", "line_no", name.alias("log"), status.alias("status"),
                        F.when(~valid_any, reason).alias("reason"), F.when(~valid_any, value).alias("value"),
                        *typed)


def line_status(lines: DataFrame) -> DataFrame:
    """``(line_id, log, status)`` for every line: ``staged`` or ``malformed``."""
    return parse_all_lines(lines).select("line_id", "log", "status")


def read_text_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw text exports under ``folder/<log>/`` into a lines table.

    Gives each line its file (``<log>/<name>``), its 1-based line number within
    the file and a unique ``line_id``.  Line numbers come from the reader's
    splits: every line belongs to the split it starts in, splits of a file are
    ordered by their start offset, and rows of a split arrive in order.  A
    small table of per-split row counts gives each split's first line number;
    no task ever holds a whole file.
    """
    raw = (spark.read.text(f"{folder.rstrip('/')}/*/")
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("_pos"), "value"))
    per_split = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("path", "block", "_first",
                               F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    file = F.regexp_extract(F.col("path"), r"([^/]+/[^/]+)\z", 1)
    return raw.join(offsets, ["path", "block"]).select(
        F.col("_pos").alias("line_id"),
        file.alias("file"),
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "value",
    )
