"""Toxicity scores from the nearest labelled examples.

Terms are the beginnings of words (three to eight letters), so inflected forms
share terms.  A bounded sample of labelled documents picks the terms that mark
toxic texts and serves as the examples.  Document frequencies come from every
document of the corpus.  Similarity is the exact cosine of TF-IDF vectors over
these terms, found through an inverted index: each term lists the examples that
hold it, in blocks with the largest weight of each.  A block whose best possible
similarity is below that of the neighbours found so far is skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponlab.session import materialise

LETTERS = re.compile(r"[^\W\d_]+")
SHORTEST, LONGEST = 3, 8
BLOCK = 64
CACHED_WORDS = 500_000


def term_counts(text: str | None) -> Counter:
    """Words of a text by frequency, lower-cased and cut to their first letters."""
    return Counter(w[:LONGEST] for w in LETTERS.findall((text or "").lower()))


def beginnings(word: str) -> list[str]:
    """Terms of a word: its beginnings, or the whole of a shorter word."""
    return [word[:n] for n in range(SHORTEST, len(word) + 1)] or [word]


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, usable: Column, size: int) -> DataFrame:
    """Up to ``size`` labelled documents, drawn by a hash of their id: doc_id, text, label."""
    drawn = (labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"])


def marking_terms(sample: DataFrame) -> list[str]:
    """Terms that toxic examples hold far more often than others, best first.

    A term must pass a likelihood-ratio test whose level falls with the number
    of terms tried, so chance finds among many rare words stay out.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [Counter(), Counter()]
            for text, label in zip(batch["text"], batch["label"]):
                both[label == 1].update({t for w in term_counts(text) for t in beginnings(w)})
            for label, counts in ((i, c) for i, c in enumerate(both) if c):
                yield pd.DataFrame({"term": list(counts), "clean": [n * (1 - label) for n in counts.values()],
                                    "toxic": [n * label for n in counts.values()]})

    sizes = sample.agg(F.sum(F.when(F.col("label") == 1, 1).otherwise(0)), F.count("*")).first()
    toxic, clean = sizes[0] or 0, (sizes[1] or 0) - (sizes[0] or 0)
    if not toxic or not clean:
        return []
    terms = materialise(sample.select("text", "label").mapInPandas(run, "term string, clean long, toxic long")
                        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                        .where("clean + toxic > 1"))
    share = (F.col("clean") + F.col("toxic")) / F.lit(float(clean + toxic))

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    gain = 2 * (part(F.col("toxic"), toxic * share) + part(F.col("clean"), clean * share)
                + part(toxic - F.col("toxic"), toxic * (1 - share)) + part(clean - F.col("clean"), clean * (1 - share)))
    least = 2 * np.log(max(2, terms.count()))
    rows = (terms.withColumn("gain", gain).where((F.col("gain") > least) & (F.col("toxic") > toxic * share))
            .orderBy(F.desc("gain"), "term").collect())
    return [r["term"] for r in rows]


def term_hits(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Vocabulary terms of every whole text: doc_id, terms, counts."""
    numbers = {t: i for i, t in enumerate(vocabulary)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            terms, counts = [], []
            for text in batch["text"]:
                found: Counter = Counter()
                for word, n in term_counts(text).items():
                    ids = known.get(word)
                    if ids is None:
                        if len(known) >= CACHED_WORDS:
                            known.clear()
                        ids = known[word] = tuple(numbers[t] for t in beginnings(word) if t in numbers)
                    for i in ids:
                        found[i] += n
                terms.append(list(found.keys()))
                counts.append(list(found.values()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "terms": terms, "counts": counts})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, terms array<int>, counts array<int>")


@dataclass
class ExampleIndex:
    """Inverted index of labelled examples as unit TF-IDF vectors.

    Each term has a list of postings (example and weight) in the order of the
    examples, which are numbered in blocks of ``BLOCK``.  ``first`` tells where a
    term's postings of a block start, and ``highest`` the largest weight among them.
    """

    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    first: np.ndarray
    highest: np.ndarray
    base: float

    @staticmethod
    def build(hits: list, idf: np.ndarray, base: float) -> ExampleIndex:
        """``hits``: (doc_id, label, terms, counts) of examples that hold a term."""
        vectors = []
        for _, _, terms, counts in hits:
            weights = (1 + np.log(counts)) * idf[terms]
            vectors.append((np.asarray(terms), weights / np.linalg.norm(weights)))
        # Examples with the same strongest term share blocks, so other blocks have low bounds for it.
        order = sorted(range(len(hits)), key=lambda i: (vectors[i][0][vectors[i][1].argmax()], hits[i][0]))
        blocks = -(-len(hits) // BLOCK)
        terms = np.concatenate([vectors[i][0] for i in order]) if hits else np.array([], int)
        weights = np.concatenate([vectors[i][1] for i in order]) if hits else np.array([])
        examples = np.repeat(np.arange(len(hits)), [len(vectors[i][0]) for i in order])
        highest = np.zeros((len(idf), blocks))
        np.maximum.at(highest, (terms, examples // BLOCK), weights)
        by_term = np.lexsort([examples, terms])
        sizes = np.bincount(terms * blocks + examples // BLOCK, minlength=len(idf) * blocks)
        return ExampleIndex(idf, np.array([hits[i][0] for i in order]), np.array([hits[i][1] for i in order]), examples[by_term],
                            weights[by_term], np.concatenate([[0], np.cumsum(sizes)]).astype(int), highest, base)

    def similarities(self, blocks: np.ndarray, terms: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Examples of some blocks that share a term with the query, and their cosines, from the postings."""
        lists = (terms[:, None] * self.highest.shape[1] + blocks).ravel()
        starts, sizes = self.first[lists], self.first[lists + 1] - self.first[lists]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        found, place = np.unique(self.examples[at], return_inverse=True)
        return found, np.bincount(place, self.weights[at] * np.repeat(np.repeat(query, len(blocks)), sizes), len(found))

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and similarities of the ``k`` nearest examples with a shared term; ties go to smaller ids."""
        query = (1 + np.log(counts)) * self.idf[terms]
        query /= np.linalg.norm(query)
        bound = query @ self.highest[terms]
        order = np.argsort(-bound, kind="stable")
        order = order[:np.count_nonzero(bound)]
        places, sims, at, step = np.array([], int), np.array([]), 0, 2
        while at < len(order) and (len(sims) < k or bound[order[at]] + 1e-5 >= sims[k - 1]):
            found, exact = self.similarities(order[at:at + step], terms, query)
            places, sims = np.r_[places, found], np.r_[sims, exact]
            best = np.lexsort([self.ids[places], -np.round(sims, 5)])[:k]
            places, sims, at, step = places[best], sims[best], at + step, step * 2
        return places, sims


def toxicity_scores(documents: DataFrame, labels: DataFrame, usable: Column | None = None, label: str = "toxic",
                    examples: int = 8192, neighbours: int = 16) -> DataFrame:
    """Score of every whole text: doc_id, score (0 to 1), neighbours (doc_id, label, similarity).

    The score is the toxic share of the nearest examples' votes.  A vote weighs
    the similarity squared, and the share of toxic labels among examples without
    any marking term stands in as half a vote.  A text without marking terms gets that
    share itself; so do null and empty texts.  ``neighbours`` is the evidence,
    nearest first.

    Learning is bounded: at most ``examples`` labelled documents (of those that
    ``usable``, a condition on the labels table, admits), and every term of theirs
    that marks toxic texts counts.  Without labels of both kinds every score is the toxic share.
    Repeated rows are scored alike, null ids are kept, and extra columns ignored.
    """
    usable = F.lit(True) if usable is None else usable
    sample = materialise(labelled_sample(documents, labels, label, usable, examples))
    terms = marking_terms(sample)
    hits = materialise(term_hits(documents, terms))
    seen = dict(hits.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    total = hits.count()
    idf = np.array([1 + np.log((1 + total) / (1 + seen.get(i, 0))) for i in range(len(terms))])
    labelled = term_hits(sample, terms).join(sample.select("doc_id", "label"), "doc_id")
    rows = [(r["doc_id"], r["label"], r["terms"], r["counts"]) for r in labelled.collect()]
    silent = [r[1] for r in rows if not r[2]]
    base = (sum(silent) + 0.5) / (len(silent) + 5)
    index = ExampleIndex.build([r for r in rows if r[2]], idf, base)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores, evidence = [], []
            for found, counts in zip(batch["terms"], batch["counts"]):
                places, sims = index.nearest(found, counts, neighbours) if len(found) else ((), ())
                votes = np.square(sims, dtype=float)
                toxic = index.toxic[places] if len(places) else votes
                scores.append(float((votes @ toxic + 0.5 * index.base) / (votes.sum() + 0.5)))
                evidence.append([{"doc_id": int(index.ids[p]), "label": int(index.toxic[p]), "similarity": float(s)}
                                 for p, s in zip(places, sims)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "neighbours": evidence})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return hits.mapInPandas(
        run, f"doc_id {kind}, score double, neighbours array<struct<doc_id: bigint, label: int, similarity: double>>")
