"""Find benchmark questions in a corpus, also with other numbers, names or units.

Words are reduced to templates: numbers, units after a number and names become
typed placeholders.  Windows of template words are joined with those of the
benchmark by hash.  The values behind the placeholders are then compared along
each alignment: a question asked with other values replaces each value by the
same one throughout, while chance matches do not.  Windows of the plain
lower-case words are joined too, so a copy in other capitals is found whatever
its placeholders are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlab.session import materialise

NUMBER = re.compile(r"[+-]?[$£€]?[0-9][0-9.,:/]*%?")
#: Units that follow a number.
UNITS = frozenset("""mm cm m km in inch inches ft feet foot yd yard yards mi mile miles mg g kg gram grams kilogram
kilograms t ton tons tonne tonnes oz ounce ounces lb lbs pound pounds ml cl l litre litres liter liters gallon gallons
s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years cent cents dollar
dollars euro euros percent degrees kmh mph watt watts volt volts""".split())
EDGES = b"\"'`.,;:!?()[]{}<>*_-"
WINDOW = 5
LEAST = 0.8
BLOCK_HASHES = 1 << 21
CACHED_WORDS = 400_000
TEXTS = 256
WORD, NUM, UNIT, NAME = range(4)
#: Keeps the windows of plain words apart from those of template words.
PLAIN = np.uint64(0xA0761D6478BD642F)


class Templates:
    """Turns words into template hashes; remembers the words it has seen."""

    FIELDS = [("hash", "u8"), ("kind", "u1"), ("unit", "?"), ("named", "?"), ("ends", "?")]

    def __init__(self) -> None:
        self.places: dict[bytes, int] = {}
        self.table = np.zeros(0, self.FIELDS)

    @staticmethod
    def describe(word: bytes) -> tuple[int, int, bool, bool, bool]:
        """Hash, kind, whether the word may be a unit, starts like a name, ends a sentence."""
        bare = word.strip(EDGES)
        text = bare.decode()
        return (xxhash.xxh64_intdigest(text.lower().encode()), NUM if NUMBER.fullmatch(text) else WORD,
                text.lower() in UNITS, len(text) > 1 and text[0].isupper() and text[1:].islower(),
                word.rstrip(b"\"')]*")[-1:] in (b".", b"!", b"?", b":", b""))

    def read(self, words: list[bytes], first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Template hash, plain hash and kind of each word; ``first`` marks the first word of each text."""
        new = list(set(words).difference(self.places))
        if new:
            if len(self.places) + len(new) > CACHED_WORDS:
                self.places, self.table, new = {}, self.table[:0], list(set(words))
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.table = np.r_[self.table, np.array([self.describe(w) for w in new], self.FIELDS)]
        rows = self.table[np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))]
        kind = rows["kind"].copy()
        kind[1:][rows["unit"][1:] & (kind[:-1] == NUM) & ~first[1:]] = UNIT
        kind[1:][(kind[1:] == WORD) & rows["named"][1:] & ~rows["ends"][:-1] & ~first[1:]] = NAME
        return np.where(kind == WORD, rows["hash"], kind.astype(np.uint64)), rows["hash"], kind


def windows(template: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` template words."""
    out = np.zeros(max(0, len(template) - length + 1), np.uint64)
    for i in range(length):
        out = (out ^ template[i:i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _template_rows(table: DataFrame, key: str, lengths: list[int], wanted: np.ndarray | None) -> DataFrame:
    """Windows of a table's texts: key, place, window, length, plain, slots (values of the placeholders), spots (their places).

    Every place has a window of template words and one of plain words, which has no slots.

    With ``wanted`` only windows among these sorted hashes are kept.  Without it
    a text shorter than the window is one window of its own length.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, low = Templates(), np.uint64((1 << 22) - 1)
        marks = np.zeros(1 << 22, bool)
        if wanted is not None:
            marks[wanted & low] = True
        for batch in batches:
            batch = batch[batch[key].notna() & batch["text"].notna()]
            for at in range(0, len(batch), TEXTS):
                some = batch.iloc[at:at + TEXTS]
                split = [t.encode().split() for t in some["text"]]
                sizes = np.array([len(w) for w in split], np.int64)
                ends = np.repeat(np.cumsum(sizes), sizes)
                starts = ends - np.repeat(sizes, sizes)
                if not len(ends):
                    continue
                template, plain, kind = reader.read([w for words in split for w in words], starts == np.arange(len(ends)))
                keys = np.repeat(some[key].to_numpy(np.int64), sizes)
                words = np.r_[0, np.cumsum(kind == WORD)]
                sizes_wanted = lengths if wanted is not None else range(1, WINDOW + 1)
                for length, exact in product(sizes_wanted, (False, True)):
                    hashes = windows(plain ^ PLAIN if exact else template, length)
                    places = np.arange(len(hashes))
                    inside = places + length <= ends[:len(hashes)]
                    if not exact:  # a window of placeholders alone would match every list of numbers or names
                        inside &= words[length:][:len(hashes)] > words[:-length][:len(hashes)]
                    if wanted is None:
                        inside &= np.minimum(ends - starts, WINDOW)[:len(hashes)] == length
                    else:
                        inside &= marks[hashes & low]
                    places = places[inside]
                    if wanted is not None:
                        places = places[np.isin(hashes[places], wanted)]
                    if not len(places):
                        continue
                    inner = [np.flatnonzero(kind[p:p + length] != WORD) if not exact else places[:0] for p in places]
                    yield pd.DataFrame({
                        "key": keys[places], "place": places - starts[places], "window": hashes[places].view(np.int64),
                        "length": length, "plain": exact,
                        "slots": pd.Series([plain[p + i].view(np.int64) for p, i in zip(places, inner)], dtype=object),
                        "spots": pd.Series([p + i - starts[p] for p, i in zip(places, inner)], dtype=object)})

    return table.select(key, "text").mapInPandas(
        run, "key bigint, place bigint, window bigint, length int, plain boolean, slots array<bigint>, spots array<bigint>")


def contaminated(documents: DataFrame, benchmark: DataFrame, least: float = LEAST) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, share, changed_slots.

    ``share`` is the part of the item's distinct windows of five words found in
    the document, of template words or of plain words, whichever is larger; pairs
    below ``least`` are left out.  Along an alignment each value of the item
    stands for its most frequent counterpart, and windows with another one do not
    count.  Two values may have the same counterpart.  ``changed_slots`` counts
    values that differ from the item's in the longest alignment; it is 0 for
    verbatim passages, and where only the plain words match.  Windows that hold
    values only count as plain words, so a series of numbers is found as it stands.  An item shorter than five words must
    occur as a whole.

    Benchmark windows are looked up in blocks of a fixed number of hashes, each
    with its own pass over the corpus, so a benchmark of any size works.  Null
    and empty texts and null ids match nothing.  Repeated documents give one row
    per doc_id and item.  An empty table on either side gives an empty result,
    and extra columns are ignored.
    """
    items = materialise(_template_rows(benchmark, "item_id", [], None).dropDuplicates(["key", "place", "window"]))
    lengths = sorted(r[0] for r in items.select("length").distinct().collect())
    blocks = items.agg(F.approx_count_distinct("window")).first()[0] // BLOCK_HASHES + 1
    hits = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).select("window").distinct()
        wanted = np.sort(np.array([r[0] for r in own.toLocalIterator()], np.int64).view(np.uint64))
        found = _template_rows(documents, "doc_id", lengths, wanted)
        hits = found if hits is None else hits.union(found)
    sizes = items.groupBy(F.col("key").alias("item_id"), "plain").agg(F.countDistinct("window").alias("all"))
    theirs = items.select(F.col("key").alias("item_id"), "window", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"),
                          F.col("spots").alias("item_spots"))
    aligned = (hits.drop("spots").join(theirs, "window")
               .withColumn("shift", F.col("place") - F.col("item_place"))
               .withColumn("pairs", F.arrays_zip("item_slots", "slots"))
               .groupBy(F.col("key").alias("doc_id"), "item_id", "plain", "shift")
               .agg(F.collect_set(F.struct("window", "pairs")).alias("matches"),
                    F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("pairs", "item_spots")))).alias("seen")))
    # Counterparts of each value: the one at most places first, then the one that comes first.
    ranked = F.array_sort(F.transform(F.array_distinct("seen.pairs"), lambda p: F.struct(
        p["item_slots"].alias("value"), (-F.size(F.filter("seen", lambda q: q["pairs"] == p))).alias("times"),
        F.array_min(F.transform(F.filter("seen", lambda q: q["pairs"] == p), lambda q: q["item_spots"])).alias("spot"), p.alias("pair"))))
    first = F.filter("ranked", lambda r, i: (i == 0) | (F.get("ranked", i - 1)["value"] != r["value"]))
    consistent = F.filter("matches", lambda m: F.forall(m["pairs"], lambda p: F.array_contains("chosen", p)))
    used = F.array_distinct(F.flatten("kept.pairs"))
    return (aligned.withColumn("ranked", ranked).withColumn("chosen", F.transform(first, lambda r: r["pair"]))
            .withColumn("kept", consistent)
            .select("doc_id", "item_id", "plain", F.array_distinct("kept.window").alias("windows"),
                    F.size(F.filter(used, lambda p: p["item_slots"] != p["slots"])).alias("changed"))
            .groupBy("doc_id", "item_id", "plain")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_set("windows")))).alias("found"),
                 F.max(F.struct(F.size("windows"), (-F.col("changed")).alias("same")))["same"].alias("same"))
            .join(sizes, ["item_id", "plain"])
            .withColumn("share", F.col("found") / F.col("all")).where(F.col("share") >= least)
            .groupBy("doc_id", "item_id")
            .agg(F.max("share").alias("share"), F.coalesce(-F.max(F.when(~F.col("plain"), F.col("same"))), F.lit(0)).alias("changed_slots")))
