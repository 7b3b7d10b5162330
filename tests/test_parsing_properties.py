"""The Spark field parsers agree with a plain-Python statement of the same rules.

The strings are generated for the test: digits, separators, spaces, full-width
characters and impossible calendar days, mixed at random from a fixed seed.
"""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from couponlab.functions import parsing

DISCOUNT = re.compile(r"([0-9]+(?:\.[0-9]+)?)(?::([0-9]+)(?::.*)?)?", re.S)
PIECES = ["0", "1", "5", "9", "30", "100", ".", ".5", ":", ":5", "::", " ", "０", "：", ",", "a", "-", "null", ""]


def python_discount(text):
    if text is None:
        return None, None, False
    if text == "null":
        return None, 0, True
    m = DISCOUNT.fullmatch(text)
    if not m:
        return None, None, False
    rate1 = int(m.group(2)) if m.group(2) is not None else 0
    if rate1 > 2 ** 31 - 1:
        return None, None, False
    return float(m.group(1)), rate1, True


def python_day(text):
    if text is None:
        return None, False
    if text == "null":
        return None, True
    if not re.fullmatch(r"[0-9]{8}", text):
        return None, False
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date(), True
    except ValueError:
        return None, False


def python_distance(text):
    if text == "null":
        return None, True
    if text in {str(i) for i in range(11)}:
        return int(text), True
    return None, False


def _strings(rng: random.Random, n: int) -> list[str]:
    out = []
    for _ in range(n):
        out.append("".join(rng.choice(PIECES) for _ in range(rng.randint(1, 4))))
    return out


def _days(rng: random.Random, n: int) -> list[str]:
    out = []
    for _ in range(n):
        y = rng.choice(["2015", "2016", "2017", "１６"])
        m = f"{rng.randint(0, 13):02d}"
        d = f"{rng.randint(0, 32):02d}"
        text = y + m + d
        if rng.random() < 0.1:
            text = text[:-1]
        if rng.random() < 0.05:
            text = " " + text
        out.append(text)
    return out + ["null", "20160229", "20150229", "20160230"]


def test_discount_parser_matches_python(spark):
    rng = random.Random(20160101)
    texts = _strings(rng, 3000) + ["30:5:9", "0.95", "100:10 ", "30:", ":5", "0,95", "30：5", "99999999999:1", "5:99999999999"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    _, rate0, rate1, ok = parsing.parse_discount(F.col("t"))
    got = {r["t"]: (r["r0"], r["r1"], r["ok"]) for r in
           df.select("t", F.when(ok, rate0).alias("r0"), F.when(ok, rate1).alias("r1"), ok.alias("ok")).collect()}
    for text, value in got.items():
        assert value == python_discount(text), text


def test_day_and_distance_parsers_match_python(spark):
    rng = random.Random(7)
    days = _days(rng, 2000)
    dists = _strings(rng, 1000) + [str(i) for i in range(-2, 14)] + [" 2", "NaN", "01"]
    df = spark.createDataFrame([(d,) for d in days], "t string")
    value, ok = parsing.parse_day(F.col("t"))
    for r in df.select("t", value.alias("v"), ok.alias("ok")).collect():
        assert (r["v"], r["ok"]) == python_day(r["t"]), r["t"]
    df = spark.createDataFrame([(d,) for d in dists], "t string")
    value, ok = parsing.parse_distance(F.col("t"))
    for r in df.select("t", value.alias("v"), ok.alias("ok")).collect():
        assert (r["v"], r["ok"]) == python_distance(r["t"]), r["t"]
