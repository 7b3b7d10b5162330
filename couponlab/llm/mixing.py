"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies: the source's
target divided by its size.  The expected copies are summed up in a fixed order
within the source, one random offset is added, and a document is emitted once
for each whole number that its share of the sum crosses.  All of it is
DataFrame work; the driver sees only two sums per round of sharing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponlab.llm.ordering import running_total
from couponlab.session import materialise

WORD = r"[^\x20\x09-\x0D]+"
STEPS = 1 << 20


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: columns place, source, source_size, target.

    ``sizes`` has one row per source (null is a source of its own).  Sources in
    code-point order, null last, take ``weights`` in turn and divide ``share``
    times all words among them.  A target stops at ``most`` times its source's
    size; what is left over is shared again by weight until none is above.
    """
    named = sizes.select(
        "source", "source_size", F.lit(0).alias("all"), F.lit(1).alias("one"),
        F.col("source").isNull().alias("nameless"), F.coalesce("source", F.lit("")).alias("name"))
    turns = F.array(*[F.lit(w) for w in weights])
    ranked = materialise(
        running_total(named, "all", ["nameless", "name"], "one", "place").select(
            "place", "source", "source_size", (F.col("source_size") * most).alias("limit"),
            F.element_at(turns, ((F.col("place") - 1) % len(weights) + 1).cast("int")).alias("weight")))
    whole = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    goal = share * (whole[0] or 0)
    level = goal / (whole[1] or 1)
    while True:
        full = F.col("limit") <= F.col("weight") * level
        taken, free = ranked.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (goal - (taken or 0)) / free if free else level
        if raised <= level:
            break
        level = raised
    return ranked.select("place", "source", "source_size",
                         F.least(F.col("limit"), F.col("weight") * F.lit(float(level))).alias("target"))


def mix(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        seed: int = 42, draws: int = 16) -> DataFrame:
    """Copies to take of every document: doc_id, source, size, source_size, target, copies, taken.

    Documents are ordered by falling size within their source, so neighbours in
    the sum are alike and the words taken stay near the target.  Of ``draws``
    random offsets per source the one that comes nearest is used, which matters
    for sources of a few documents.  Offsets depend on ``seed`` and the source's
    place alone, so reruns agree.  No document gets more than ``most`` copies,
    rounded up.

    A null text has size 0; a source of size 0 yields nothing.  A null source is
    a source of its own.  Repeated rows are separate documents.  An empty table
    gives an empty result, and other columns are ignored.
    """
    sized = materialise(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    placed = sized.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select(
        "doc_id", "d.source", "size", "source_size", "target", "place",
        F.lit(1).alias("one"), (-F.col("size")).alias("by_size"), F.xxhash64("doc_id").alias("tie"))
    ranked = materialise(running_total(placed, "place", ["by_size", "tie"], "one", "rank"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def copies(offset: Column) -> Column:
        return (F.floor(F.col("rank") * rate + offset) - F.floor((F.col("rank") - 1) * rate + offset)).cast("long")

    def offset(draw) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.col("place"), F.lit(draw)), F.lit(STEPS)) / F.lit(float(STEPS))

    sums = ranked.groupBy("place").agg(
        F.first("target").alias("goal"),
        *[F.sum(F.col("size") * copies(offset(i))).alias(f"sum_{i}") for i in range(draws)])
    chosen = sums.select("place", F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"sum_{i}") - F.col("goal")).alias("miss"), offset(i).alias("offset"))
        for i in range(draws)]))["offset"].alias("offset"))
    return (ranked.join(chosen, "place").withColumn("copies", copies(F.col("offset")))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def emit(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """``documents`` with every row as often as ``mixed`` takes it.

    Rows that repeat a doc_id get the copies of that doc_id in turn, larger texts first.
    """
    shares = mixed.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("size", "copies")), asc=False).alias("shares"))
    turn = F.row_number().over(Window.partitionBy("doc_id").orderBy(word_count(F.col("text")).desc()))
    left = documents.withColumn("_turn", turn).alias("d")
    times = F.element_at("shares", F.col("_turn"))["copies"].cast("int")
    return (left.join(shares.alias("s"), F.expr("d.doc_id <=> s.doc_id"))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), times)))
            .select(*[F.col(f"d.`{c}`") for c in documents.columns]))
