"""Reading the raw coupon tables and casting them to typed, validated tables.

A raw row is valid only if every field obeys its rule (see
``couponlab.functions.parsing``).  The same field checks drive three outputs:
the typed table (valid rows), the quarantine (invalid rows with the first
failing field) and the data-quality counts, so the three always agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlab import schemas
from couponlab.functions import parsing


@dataclass(frozen=True)
class FieldCheck:
    """Typed outputs of one raw field, its validity and its raw text."""

    field: str
    outputs: tuple[tuple[str, Column], ...]
    ok: Column
    raw: Column


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def _id_check(name: str, raw: Column, as_text: bool) -> FieldCheck:
    value, ok = parsing.parse_id(raw) if as_text else parsing.parse_bigint_column(raw)
    return FieldCheck(name, ((name, value),), ok, raw.cast("string"))


def _discount_check(raw: Column) -> FieldCheck:
    text, rate0, rate1, ok = parsing.parse_discount(raw)
    outputs = (("discount_rate", text), ("discount_rate0", rate0), ("discount_rate1", rate1))
    return FieldCheck("discount_rate", outputs, ok, raw)


def _simple(name: str, parser, raw: Column) -> FieldCheck:
    value, ok = parser(raw)
    return FieldCheck(name, ((name, value),), ok, raw.cast("string"))


def receipt_checks(fields: dict[str, Column], ids_as_text: bool, with_used: bool) -> list[FieldCheck]:
    """Checks for the offline history (``with_used``) or scoring receipt fields."""
    checks = [
        _id_check("user_id", fields["user_id"], ids_as_text),
        _id_check("merchant_id", fields["merchant_id"], ids_as_text),
        _simple("coupon_id", parsing.parse_optional_id, fields["coupon_id"]),
        _discount_check(fields["discount_rate"]),
        _simple("distance", parsing.parse_distance, fields["distance"]),
        _simple("date_received", parsing.parse_day, fields["date_received"]),
    ]
    if with_used:
        checks.append(_simple("date_used", parsing.parse_day, fields["date_used"]))
    return checks


def online_checks(fields: dict[str, Column], ids_as_text: bool) -> list[FieldCheck]:
    """Checks for the online history fields: coupon and discount stay text."""
    return [
        _id_check("user_id", fields["user_id"], ids_as_text),
        _id_check("merchant_id", fields["merchant_id"], ids_as_text),
        _simple("action", parsing.parse_action, fields["action"]),
        _simple("coupon_id", parsing.parse_text, fields["coupon_id"]),
        _simple("discount_rate", parsing.parse_text, fields["discount_rate"]),
        _simple("date_received", parsing.parse_day, fields["date_received"]),
        _simple("date_used", parsing.parse_day, fields["date_used"]),
    ]


def validated(df: DataFrame, keys: list[Column], checks: list[FieldCheck]) -> DataFrame:
    """Project typed outputs plus ``_valid``, ``_bad_field`` and ``_bad_raw``.

    ``_bad_field`` is the first failing field in table order.
    """
    typed = [col.alias(name) for c in checks for name, col in c.outputs]
    valid = F.lit(True)
    for c in checks:
        valid = valid & c.ok
    first_bad = F.coalesce(*[F.when(~c.ok, F.lit(c.field)) for c in checks], F.lit(None).cast("string"))
    # The raw text of the first failing field (NULL when that field is SQL NULL).
    bad_raw = F.when(first_bad == F.lit(checks[0].field), checks[0].raw)
    for c in checks[1:]:
        bad_raw = bad_raw.when(first_bad == F.lit(c.field), c.raw)
    return df.select(*keys, *typed, valid.alias("_valid"), first_bad.alias("_bad_field"),
                     bad_raw.alias("_bad_raw"))


def _valid_rows(parsed: DataFrame, names: list[str]) -> DataFrame:
    """``names`` of the valid rows of ``validated``.

    Filters are not moved below an explode.  Without it, this one and those of
    later windows would parse every field again.
    """
    row = F.explode(F.array(F.struct(*names, "_valid"))).alias("row")
    return parsed.select(row).where("row._valid").select(*[F.col(f"row.{n}") for n in names])


def _fields(df: DataFrame, names) -> dict[str, Column]:
    return {n: F.col(n) for n in names}


def _day_text(day) -> str:
    return str(day).replace("-", "")


def received_between(raw: DataFrame, received_from=None, received_before=None) -> DataFrame:
    """Pre-filter raw rows on the text of ``date_received`` so the scan can skip data.

    A valid day is exactly 8 ASCII digits, whose text order is the date order,
    so ``from <= text < before`` keeps every valid row that the typed window
    ``from <= day < before`` keeps; the typed window still applies afterwards.
    The predicate is on a stored column and is pushed to the Parquet reader.
    """
    cond = F.lit(True)
    if received_from is not None:
        cond = cond & (F.col("date_received") >= F.lit(_day_text(received_from)))
    if received_before is not None:
        cond = cond & (F.col("date_received") < F.lit(_day_text(received_before)))
    return raw if received_from is None and received_before is None else raw.where(cond)


def typed_offline_history(raw: DataFrame, received_from=None, received_before=None) -> DataFrame:
    """Valid offline history rows with typed columns; malformed rows left out.

    ``received_from`` / ``received_before`` only pre-filter the raw text (see
    ``received_between``); apply the typed window as well.
    """
    raw = received_between(raw, received_from, received_before)
    checks = receipt_checks(_fields(raw, schemas.OFFLINE_LOG_FIELDS), ids_as_text=False, with_used=True)
    keys = [F.col("row_id")]
    out = validated(raw, keys, checks)
    return _valid_rows(out, schemas.TYPED_OFFLINE.names).where(F.col("row_id").isNotNull())


def typed_scoring_receipts(raw: DataFrame, received_from=None, received_before=None) -> DataFrame:
    """Valid scoring receipts with typed columns; malformed rows left out."""
    raw = received_between(raw, received_from, received_before)
    checks = receipt_checks(_fields(raw, schemas.SCORING_LOG_FIELDS), ids_as_text=False, with_used=False)
    out = validated(raw, [F.col("row_id")], checks)
    return _valid_rows(out, schemas.TYPED_SCORING.names).where(F.col("row_id").isNotNull())


def typed_online_history(raw: DataFrame) -> DataFrame:
    """Valid online history rows; coupon and discount kept as text, repeats kept."""
    checks = online_checks(_fields(raw, schemas.ONLINE_LOG_FIELDS), ids_as_text=False)
    out = validated(raw, [], checks)
    return _valid_rows(out, schemas.TYPED_ONLINE.names)


def quarantine_offline_history(raw: DataFrame) -> DataFrame:
    """Offline rows that fail validation, with the first failing column and its raw text."""
    checks = receipt_checks(_fields(raw, schemas.OFFLINE_LOG_FIELDS), ids_as_text=False, with_used=True)
    out = validated(raw, [F.col("row_id")], checks)
    return out.where(~F.col("_valid")).select(
        "row_id", F.col("_bad_field").alias("column"), F.col("_bad_raw").alias("raw"))


def load_typed_offline(spark: SparkSession, tables_dir: str, received_from=None, received_before=None) -> DataFrame:
    """Typed offline history from a tables folder, optionally pre-filtered on receipt day."""
    return typed_offline_history(read_table(spark, tables_dir, schemas.OFFLINE_TABLE),
                                 received_from, received_before)


def load_typed_scoring(spark: SparkSession, tables_dir: str, received_from=None, received_before=None) -> DataFrame:
    """Typed scoring receipts from a tables folder, optionally pre-filtered on receipt day."""
    return typed_scoring_receipts(read_table(spark, tables_dir, schemas.SCORING_TABLE),
                                  received_from, received_before)


def load_typed_online(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed online history from a tables folder."""
    return typed_online_history(read_table(spark, tables_dir, schemas.ONLINE_TABLE))


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Expose the raw tables and their typed forms to SQL as temporary views.

    Raw views keep the table names; the typed ones are ``typed_offline_history``,
    ``typed_scoring_receipts`` and ``typed_online_history``.  Returns the view names.
    """
    views = {name: read_table(spark, tables_dir, name)
             for name in (schemas.OFFLINE_TABLE, schemas.ONLINE_TABLE, schemas.SCORING_TABLE, schemas.LOG_LINES_TABLE)}
    views |= {f"typed_{schemas.OFFLINE_TABLE}": load_typed_offline(spark, tables_dir),
              f"typed_{schemas.SCORING_TABLE}": load_typed_scoring(spark, tables_dir),
              f"typed_{schemas.ONLINE_TABLE}": load_typed_online(spark, tables_dir)}
    for name, table in views.items():
        table.createOrReplaceTempView(name)
    return list(views)
