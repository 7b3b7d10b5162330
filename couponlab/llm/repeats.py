"""Remove long passages that occur more than once anywhere in a corpus.

Texts are parsed into phrases at places chosen by a rolling hash: every string
of ``length`` bytes is led by the phrase inside it with the lowest hash, so equal
strings are led by equal phrases wherever they stand.  Only phrases that occur
twice can belong to a repeated string.  Neighbouring strings with the same
leading phrase form a run.  Runs that occur twice as a whole are repeated
entirely; runs that share a phrase but differ lie at the edge of a repeated
passage, and there the strings themselves are compared, by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlab.llm.storage import small_side, stored

PLACE_BITS = 20
PIECE = 1 << 19
BASE = 0x9E3779B97F4A7C15
MIX = 0xD6E8FEB86659FD93


class RollingHash:
    """Hashes of all strings of a buffer, from sums of byte values times powers of an odd base."""

    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

    def __init__(self, size: int):
        self.powers = np.full(size + 1, BASE, np.uint64)
        self.inverse = np.full(size + 1, pow(BASE, -1, 1 << 64), np.uint64)
        for table in (self.powers, self.inverse):
            table[0] = 1
            np.multiply.accumulate(table, out=table)

    def sums(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:len(data)], out=out[1:])
        return out

    def strings(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of data[start:end] for every pair, the same wherever the string stands."""
        found = (sums[ends] - sums[starts]) * self.inverse[starts]
        found ^= found >> np.uint64(32)
        found *= np.uint64(MIX)
        return found ^ (found >> np.uint64(29))


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def pieces(rows: list[tuple[int, bytes]], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Texts of at least ``length`` bytes in buffers of bounded size: (row, offset, bytes).

    A longer text is cut into pieces that overlap by ``length - 1`` bytes, so
    every string lies in exactly one piece.
    """
    held, size = [], 0
    for row, text in rows:
        for at in range(0, max(0, len(text) - length + 1), PIECE):
            part = text[at:at + PIECE + length - 1]
            if size + len(part) > PIECE + length and held:
                yield held
                held, size = [], 0
            held.append((row, at, part))
            size += len(part)
    if held:
        yield held


def phrase_runs(texts: DataFrame, length: int, phrase: int) -> DataFrame:
    """Runs of strings led by one phrase: row, start, size, phrase, run (hash of the text they cover)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rolling, mask = RollingHash(PIECE + 2 * length), np.uint64((1 << PLACE_BITS) - 1)
        for batch in batches:
            rows = ((r, t.encode()) for r, t in zip(batch["row"], batch["text"]) if t)
            for some in pieces(rows, length):
                data = np.frombuffer(b"".join(p[2] for p in some), np.uint8)
                sizes = np.array([len(p[2]) for p in some])
                ends = np.cumsum(sizes)
                sums = rolling.sums(data)
                at = np.arange(len(data) - phrase + 1)
                hashes = rolling.strings(sums, at, at + phrase)
                places = lowest((hashes & ~mask) | (mask - at.astype(np.uint64)), length - phrase + 1) & mask
                leads = (mask - places).astype(np.int64)
                owner = np.repeat(np.arange(len(some)), sizes)[:len(leads)]
                valid = np.arange(len(leads)) + length <= ends[owner]
                same = (leads[1:] == leads[:-1]) & (owner[1:] == owner[:-1]) & valid[1:] & valid[:-1]
                first = np.flatnonzero(np.r_[True, ~same] & valid)
                last = np.flatnonzero(np.r_[~same, True] & valid)
                row, offset = np.array([p[0] for p in some]), np.array([p[1] for p in some])
                yield pd.DataFrame({
                    "row": row[owner[first]], "start": offset[owner[first]] + first - (ends - sizes)[owner[first]],
                    "size": last - first + 1, "phrase": hashes[leads[first]].view(np.int64),
                    "run": rolling.strings(sums, first, last + length).view(np.int64)})

    return texts.mapInPandas(run, "row bigint, start bigint, size int, phrase bigint, run bigint")


def string_hashes(edges: DataFrame, length: int) -> DataFrame:
    """Hash of every string in the given runs of a text: row, start, hash.  ``edges``: text, row, runs."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rolling = RollingHash(4 * length)
        for batch in batches:
            for row, text, runs in zip(batch["row"], batch["text"], batch["runs"]):
                raw, starts, hashes = text.encode(), [], []
                for part in runs:
                    start, size = part["start"], part["size"]
                    for at in range(start, start + size, 2 * length):
                        n = min(2 * length, start + size - at)
                        sums = rolling.sums(np.frombuffer(raw, np.uint8, n + length - 1, at))
                        own = np.arange(n)
                        starts.append(at + own)
                        hashes.append(rolling.strings(sums, own, own + length).view(np.int64))
                yield pd.DataFrame({"row": row, "start": np.concatenate(starts), "hash": np.concatenate(hashes)})

    return edges.mapInPandas(run, "row bigint, start bigint, hash bigint")


def repeated_strings(texts: DataFrame, length: int, phrase: int) -> DataFrame:
    """Where the repeated strings of each text start: row, start, size (neighbouring starts)."""
    runs = stored(phrase_runs(texts, length, phrase), "runs")
    twice = runs.groupBy("phrase").count().where("count > 1").select("phrase")
    shared = stored(runs.join(twice, "phrase"), "shared-runs")
    kinds = stored(shared.groupBy("phrase", "run").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "start", "size")).alias("example")), "run-kinds")
    whole = shared.join(kinds.where("times > 1").select("phrase", "run"), ["phrase", "run"]).select("row", "start", "size")
    mixed = kinds.groupBy("phrase").agg(F.count("*").alias("kinds")).where("kinds > 1").select("phrase")
    edges = stored(kinds.join(mixed, "phrase").groupBy("example.row")
                   .agg(F.collect_list(F.struct("example.start", "example.size")).alias("runs")), "edges")
    strings = stored(string_hashes(texts.join(small_side(edges), "row"), length), "edge-strings")
    again = strings.groupBy("hash").count().where("count > 1").select("hash")
    return whole.union(strings.join(again, "hash").select("row", "start", F.lit(1).alias("size")))


def remove_repeats(documents: DataFrame, length: int = 400, phrase: int = 300) -> DataFrame:
    """Every text without its repeated passages: doc_id, n_bytes, removed (start, end), kept (bytes).

    A byte goes if any string of ``length`` bytes that covers it also starts at
    another place of the corpus, in the same text or another.  Strings never
    cross texts and are compared as UTF-8 bytes, so ``kept`` can end inside a
    character.  ``phrase`` (below ``length``) sets how selective phrases are; it
    does not change the result.

    Null texts count as empty, and texts shorter than ``length`` are kept as they
    are.  Repeated rows are repeated texts, so all of their long strings go, in
    every copy.  Extra columns are ignored, and an empty table gives an empty result.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    places = (repeated_strings(texts.select("row", "text"), length, phrase).groupBy("row")
              .agg(F.collect_list(F.struct("start", "size")).alias("places")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            removed, kept = [], []
            for text, found in zip(batch["text"], batch["places"]):
                raw, spans, rest, at = text.encode(), [], [], 0
                for start, size in sorted((p["start"], p["size"]) for p in (found if found is not None else ())):
                    end = start + size - 1 + length
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"start": start, "end": end})
                for span in spans:
                    rest.append(raw[at:span["start"]])
                    at = span["end"]
                removed.append(spans)
                kept.append(b"".join([*rest, raw[at:]]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len(t.encode()) for t in batch["text"]],
                                "removed": pd.Series(removed, dtype=object), "kept": kept})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return texts.join(places, "row", "left").select("doc_id", "text", "places").mapInPandas(
        run, f"doc_id {kind}, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")
