"""Document fingerprints that keep every shingle hash below a fixed threshold.

The kept hashes are a fair sample of a text's word shingles, whatever its
length.  Sketches of parts merge by union, and the share of one sketch found in
another estimates how much of one text the other contains, also between texts
of very different size.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponlab.llm.ordering import running_total
from couponlab.session import materialise

SPACE = r"[\x20\x09-\x0D]+"


def add_sketch(texts: DataFrame, text: str, name: str, words: int = 5, keep_one_in: int = 4) -> DataFrame:
    """Add ``name``: the sorted distinct shingle hashes of column ``text`` below 1/``keep_one_in`` of their range.

    A text with fewer than ``words`` words is one shingle.  If no hash is low
    enough, the lowest one stays, so every text with words has a sketch.  Null,
    empty and blank texts have an empty sketch.
    """
    highest = -(1 << 63) + (1 << 64) // keep_one_in
    parts = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), SPACE), lambda w: w != "")
    shingles = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("_words") - (words - 1), F.lit(1))),
        lambda at: F.xxhash64(F.slice("_words", at, words)))
    low = F.filter("_hashes", lambda h: h < highest)
    return (texts.withColumn("_words", parts).withColumn("_hashes", shingles)
            .withColumn("_low", low)
            .withColumn(name, F.when(F.size("_words") == 0, F.array().cast("array<bigint>"))
                        .when(F.size("_low") == 0, F.array(F.array_min("_hashes")))
                        .otherwise(F.array_sort(F.array_distinct("_low"))))
            .drop("_words", "_hashes", "_low"))


def containment(a: str, b: str) -> Column:
    """Share of the smaller sketch that the other holds; 1 for two empty ones, 0 if only one is empty."""
    least = F.least(F.size(a), F.size(b))
    return (F.when(F.greatest(F.size(a), F.size(b)) == 0, 1.0).when(least == 0, 0.0)
            .otherwise(F.size(F.array_intersect(a, b)) / least))


def as_text(sketch: str) -> Column:
    """A sketch as text: its hashes in hexadecimal."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), " ")


def with_next_text(documents: DataFrame) -> DataFrame:
    """doc_id, text and next_text: the text of the next greater doc_id; the first one's after the last.

    Null texts count as empty.  Rows that repeat a doc_id each stand on their
    own and share the next text of the id's last row.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids = documents.where("doc_id is not null").select("doc_id").distinct().withColumns({"all": F.lit(0), "one": F.lit(1)})
    places = materialise(running_total(ids, "all", ["doc_id"], "one", "place").select("doc_id", "place"))
    last = places.count()
    before = places.select(F.col("doc_id").alias("own_id"), (F.col("place") % max(last, 1) + 1).alias("place"))
    pairs = materialise(places.join(before, "place").select("doc_id", "own_id"))
    # Both joins take the texts shuffled by id, so Spark shuffles them once and reuses that.
    known = texts.where("doc_id is not null")
    following = known.join(pairs, "doc_id").select("own_id", F.col("text").alias("next_text")).dropDuplicates(["own_id"])
    found = known.join(following, known["doc_id"] == following["own_id"], "left").select(
        "doc_id", "text", F.coalesce("next_text", F.lit("")).alias("next_text"))
    return found.union(texts.where("doc_id is null").withColumn("next_text", F.lit("")))


def fingerprint_edits(documents: DataFrame, words: int = 5, keep_one_in: int = 4) -> DataFrame:
    """Sketches of every whole text, of an edited version and of the next text, with their likeness.

    The edited version replaces the last half of a text by as much of the next
    document's beginning.  Columns: doc_id, n_chars, edited, sketch,
    edited_sketch, near_edited, near_next.  An empty table gives an empty
    result, and extra columns are ignored.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next_text", F.lit(1), half))
    rows = with_next_text(documents).withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited", edited)
    for text, name in (("text", "sketch"), ("edited", "edited_sketch"), ("next_text", "next_sketch")):
        rows = add_sketch(rows, text, name, words, keep_one_in)
    return rows.select("doc_id", "n_chars", "edited", "sketch", "edited_sketch",
                       containment("sketch", "edited_sketch").alias("near_edited"),
                       containment("sketch", "next_sketch").alias("near_next"))
