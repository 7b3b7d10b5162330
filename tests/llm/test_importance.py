"""Importance resampling against a plain count of every feature."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from couponlab.llm import importance

COLUMNS = "doc_id bigint, text string, place int, large string, score double"


def features(text):
    """Words and word pairs of one text, counted the long way."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_features_stay_within_their_document():
    texts = ["", "One TWO three", "x", "", "Über-Größe 2 𝔘\n\nend", "\0", "É é"]
    document, bucket = importance.hashed_features(texts)
    for i, text in enumerate(texts):
        assert sorted(bucket[document == i].tolist()) == sorted(features(text))


def test_draw_equals_plain_count(spark):
    rng = np.random.default_rng(2)
    words = [f"word{i}" for i in range(60)] + ["Ünï", "7"]
    rows = [(i, " ".join(rng.choice(words, rng.integers(1, 60)))) for i in range(-20, 300)]
    rows += [(400, None), (401, ""), (402, "- !"), (403, rows[5][1]), (404, " ".join(["long"] * 300_000))]
    target = [(None, " ".join(words[:9] * 3)), (1, None), (1, "word3 word4")]
    frame = spark.createDataFrame([(i, t, 1, "x", 0.5) for i, t in rows], COLUMNS)
    found = {r["doc_id"]: r for r in importance.resample(frame.repartition(7), spark.createDataFrame(target, "item_id bigint, text string")).collect()}
    s, t = (Counter(b for _, text in side for b in features(text)) for side in (rows, target))
    total_s, total_t, want = sum(s.values()), sum(t.values()), {}
    for i, text in rows:
        own = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000)))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = (len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    large = sorted((-score, i) for i, (n, _, score) in want.items() if n >= 39)
    ranks = {i: place + 1 for place, (_, i) in enumerate(large[:len(large) * 25 // 100])}
    assert {i: tuple(r)[1:] for i, r in found.items()} == {i: (*v, ranks.get(i)) for i, v in want.items()}


def test_odd_tables(spark):
    frame = spark.createDataFrame([(None, "a " * 30, 1, "x", 0.5), (1, "a " * 30, 1, "x", 0.5), (1, "a " * 30, 1, "x", 0.5)], COLUMNS)
    target = spark.createDataFrame([], "text string")
    rows = importance.resample(frame, target, percent=100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3] and len({r["score"] for r in rows if r["doc_id"] == 1}) == 1
    assert importance.resample(frame.limit(0), target).count() == 0
