"""Parsers for the raw text fields of the coupon logs.

Every parser returns a pair of Columns ``(value, ok)``: the typed value and a
boolean that is true when the raw text obeys the field's rule.  Keeping the two
apart lets callers either drop malformed rows, set them aside with the name of
the failing field, or count them, from the same expressions.

Rules (no trimming, no case folding):

* missing is exactly the lower-case text ``null`` and becomes SQL NULL;
* a SQL NULL raw field is malformed;
* ids are ASCII digits that fit a signed 64-bit integer;
* a discount is ``R`` or ``R:S`` (later ``:`` parts ignored) where ``R`` is
  digits with an optional ``.digits`` part and ``S`` is an integer; without a
  colon the savings part is 0, and ``null`` gives rate NULL and savings 0;
* a distance band is one of ``0`` .. ``10``;
* a day is 8 ASCII digits forming a real calendar date ``yyyyMMdd``.

All parsers are built from JVM-side functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from couponlab.functions.vocab import MAX_DISTANCE, MISSING_TEXT

# Anchors: \A and \z, because Java's "$" also matches before a final line
# terminator and would accept a trailing carriage return.
ID_PATTERN = r"\A[0-9]+\z"
DAY_PATTERN = r"\A[0-9]{8}\z"
DISCOUNT_PATTERN = r"\A([0-9]+(?:\.[0-9]+)?)(?::([0-9]+)(?::[\s\S]*)?)?\z"
DISTANCE_TEXTS = tuple(str(band) for band in range(MAX_DISTANCE + 1))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(raw: Column | str) -> Column:
    """True where the raw text is the missing marker ``null``."""
    return _col(raw) == F.lit(MISSING_TEXT)


def parse_id(raw: Column | str) -> tuple[Column, Column]:
    """Required integer id (user or merchant) given as text."""
    raw = _col(raw)
    value = F.when(raw.rlike(ID_PATTERN), raw.try_cast("bigint"))
    ok = F.coalesce(value.isNotNull(), F.lit(False))
    return value, ok


def parse_optional_id(raw: Column | str) -> tuple[Column, Column]:
    """Integer id that may be the missing marker (the offline coupon id)."""
    raw = _col(raw)
    digits = F.when(raw.rlike(ID_PATTERN), raw.try_cast("bigint"))
    value = F.when(~is_missing(raw), digits)
    ok = F.coalesce(is_missing(raw) | digits.isNotNull(), F.lit(False))
    return value, ok


def parse_text(raw: Column | str) -> tuple[Column, Column]:
    """Free text where only the missing marker is interpreted (online coupon, discount)."""
    raw = _col(raw)
    return F.when(~is_missing(raw), raw), F.lit(True)


def parse_discount(raw: Column | str) -> tuple[Column, Column, Column, Column]:
    """Discount text -> ``(text, rate0, rate1, ok)``.

    ``rate0`` is the price multiplier or spend threshold (DOUBLE), ``rate1`` the
    amount saved (INT, 0 for a plain multiplier or a missing discount).
    """
    raw = _col(raw)
    matches = raw.rlike(DISCOUNT_PATTERN)
    rate_text = F.regexp_extract(raw, DISCOUNT_PATTERN, 1)
    save_text = F.regexp_extract(raw, DISCOUNT_PATTERN, 2)
    rate0 = F.when(matches, rate_text.try_cast("double"))
    save = F.when(save_text == F.lit(""), F.lit(0)).otherwise(save_text.try_cast("int"))
    rate1 = F.when(is_missing(raw), F.lit(0)).when(matches, save)
    ok = F.coalesce(is_missing(raw) | (matches & rate0.isNotNull() & rate1.isNotNull()), F.lit(False))
    text = F.when(~is_missing(raw), raw)
    return text, rate0, rate1, ok


def parse_distance(raw: Column | str) -> tuple[Column, Column]:
    """Distance band ``0``..``10`` or missing."""
    raw = _col(raw)
    band = raw.isin(*DISTANCE_TEXTS)
    value = F.when(band, raw.try_cast("int"))
    ok = F.coalesce(is_missing(raw) | band, F.lit(False))
    return value, ok


def parse_day(raw: Column | str) -> tuple[Column, Column]:
    """``yyyyMMdd`` calendar day or missing.

    A cast of the dashed text takes half the time of parsing by a format.
    """
    raw = _col(raw)
    dashed = F.concat_ws("-", F.substring(raw, 1, 4), F.substring(raw, 5, 2), F.substring(raw, 7, 2))
    day = F.when(raw.rlike(DAY_PATTERN), dashed.try_cast("date"))
    value = F.when(~is_missing(raw), day)
    ok = F.coalesce(is_missing(raw) | day.isNotNull(), F.lit(False))
    return value, ok


def parse_action(raw: Column | str) -> tuple[Column, Column]:
    """Online action code 0 (click), 1 (purchase) or 2 (coupon received).

    Accepts an integer column or its text form.
    """
    raw = _col(raw)
    text = raw.cast("string")
    ok = F.coalesce(text.isin("0", "1", "2"), F.lit(False))
    return F.when(ok, text.try_cast("int")), ok


def parse_bigint_column(raw: Column | str) -> tuple[Column, Column]:
    """An id column that is already BIGINT: valid when not NULL."""
    raw = _col(raw)
    return raw, raw.isNotNull()
