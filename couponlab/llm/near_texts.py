"""Texts that are near copies of others, for statistics that should count each text once.  All steps are DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponlab.llm.sketches import SPACE
from couponlab.llm.storage import stored

BANDS = 8


def near_copies(texts: DataFrame, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """Rows of ``texts`` (``row, text``) that share most of their word shingles with a row of smaller number: row.

    Of every group of near copies at least one row is left out of the result.  Each row meets
    the smallest row with the same lowest shingle hashes, for eight pairs of hash functions, and their
    whole sets of shingles are then compared.  So a group of any size gives
    at most eight comparisons per row.  Texts without words are no copies.
    """
    parts = F.filter(F.split("text", SPACE), lambda w: w != "")
    hashes = F.transform(F.sequence(F.lit(1), F.greatest(F.size("parts") - (words - 1), F.lit(1))),
                         lambda at: F.xxhash64(F.slice("parts", at, words)))
    sets = stored(texts.select("row", parts.alias("parts")).where("size(parts) > 0")
                  .select("row", F.array_distinct(hashes).alias("shingles")), "shingles")

    def lowest_hash(number: int) -> Column:
        return F.array_min(F.transform("shingles", lambda h: F.xxhash64(h, F.lit(number))))

    lowest = [lowest_hash(n) for n in range(2 * BANDS)]
    bands = F.array(*[F.xxhash64(F.lit(n), *lowest[n:n + 2]) for n in range(0, 2 * BANDS, 2)])
    keyed = stored(sets.select("row", F.explode(bands).alias("band")), "bands")
    leaders = keyed.groupBy("band").agg(F.min("row").alias("leader"))
    pairs = keyed.join(leaders, "band").where("row > leader").select("row", "leader").distinct()
    other = sets.select(F.col("row").alias("leader"), F.col("shingles").alias("known"))
    common = F.size(F.array_intersect("shingles", "known"))
    return (pairs.join(sets, "row").join(other, "leader")
            .where(common >= similarity * (F.size("shingles") + F.size("known") - common)).select("row").distinct())
