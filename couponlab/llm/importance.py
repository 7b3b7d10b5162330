"""Choosing documents that resemble a target collection, by importance resampling on hashed n-grams.

Words and pairs of neighbouring words fall into hash buckets.  A bucket that is
more frequent in the target than in the corpus has a positive gain; a
document's weight is the mean gain of its features.  Weights plus Gumbel noise
that is drawn from a hash of the document's id give the order of the draw, so a
rerun draws the same documents.

Texts are handled many at a time: they are joined with a separator, one pattern
finds the words of all of them, and the words' places tell where a pair would
reach from one document into the next.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlab.llm.batches import text_runs
from couponlab.llm.ordering import running_total
from couponlab.llm.storage import stored

WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\n"
BUCKETS = 10_000


def hashed_features(texts: list[str], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """``(document, bucket)`` of every word and every pair of neighbouring words of some texts.

    ``document`` is the place in ``texts``.  Only A-Z is lower-cased.
    """
    encoded = [t.encode() for t in texts]
    joined = SEPARATOR.join(encoded).lower()
    found = list(WORDS.finditer(joined))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = [m.group() for m in found]
    places = np.fromiter((m.start() for m in found), np.int64, len(found))
    starts = np.cumsum([0, *(len(t) + len(SEPARATOR) for t in encoded[:-1])])
    document = np.searchsorted(starts, places, side="right") - 1
    single = list(map(zlib.crc32, words))
    pairs = map(zlib.crc32, [b" " + w for w in words[1:]], single)
    within = document[1:] == document[:-1]
    hashes = np.fromiter(chain(single, pairs), np.int64, 2 * len(words) - 1)
    return np.r_[document, document[1:][within]], np.r_[hashes[:len(words)], hashes[len(words):][within]] % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Features per bucket over all rows of column ``text``.

    Every task counts its own texts and gives out one row a bucket at most.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, run in text_runs(batch["text"]):
                total += np.bincount(hashed_features(run, buckets)[1], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    out = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInPandas(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, smoothed by one, floored."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def document_weights(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_features, weight`` of every row: the floored mean gain of its features, 0 without any."""
    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            count, total = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for first, run in text_runs(batch["text"]):
                document, bucket = hashed_features(run, len(gains))
                order = np.argsort(document, kind="stable")
                edges = np.searchsorted(document[order], np.arange(len(run) + 1))
                sums = np.r_[0, np.cumsum(gains[bucket[order]])]
                count[first:first + len(run)] = np.diff(edges)
                total[first:first + len(run)] = np.diff(sums[edges])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_features": count, "weight": total // np.maximum(count, 1)})

    return (documents.select(F.col("doc_id").cast("string"), "text")
            .mapInPandas(weigh, "doc_id string, n_features bigint, weight bigint")
            .withColumn("doc_id", F.col("doc_id").cast("bigint")))


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
             buckets: int = BUCKETS, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those like the ``target`` texts first of all.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of
    ``documents``; ``rank`` counts the drawn ones from 1 and is null for the
    rest.  Both tables are counted whole.  A null text has no words.  Equal
    scores go to the smaller doc_id, null first; rows that share an id draw the
    same noise.  An empty target weighs all buckets by their rarity in the
    corpus, and an empty table gives an empty result.  Extra columns are ignored.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 2.0 ** 32)))
    scored = stored(document_weights(documents, gains).withColumn("score", F.col("weight") + noise), "importance")
    large = F.col("n_features") >= 2 * least_words - 1
    n_drawn = scored.where(large).count() * percent // 100
    ordered = running_total(
        scored.select("*", F.lit(0).alias("all"), (-F.col("score")).alias("last"), large.cast("long").alias("large")),
        "all", ["last", "doc_id"], "large", "place")
    drawn = (F.col("large") == 1) & (F.col("place") <= n_drawn)
    return ordered.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("place")).alias("rank"))
