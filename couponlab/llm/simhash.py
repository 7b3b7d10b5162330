"""Near-duplicate documents by SimHash, linked through a grid of segment bit counts.

A fingerprint is cut into segments of two bits, and every segment is mapped to
its number of set bits.  The Manhattan distance between two such maps is never
above the number of differing bits.  So if two fingerprints differ in at most
``d`` bits and the segments are dealt into ``d + 3`` blocks, at least three
blocks hold equal counts.  Every choice of three blocks is a grid whose cells
gather the candidates; the true bit distance is checked inside the cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlab.llm.components import component_roots
from couponlab.session import materialise

HASH_SEED = 42
EVEN_BITS = 0x5555555555555555
CHUNK = 1 << 16
CELL_ROWS = 20_000
SMALL = 16


def simhash(text: str | None, words: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, as a signed number; 0 without words."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = max(1, len(parts) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, shingles, CHUNK):
        some = parts[at:at + CHUNK + words - 1]
        joined = map(b" ".join, zip(*[some[i:] for i in range(words)])) if len(parts) >= words else [b" ".join(parts)]
        hashes = np.array([xxhash.xxh64_intdigest(x, HASH_SEED) for x in joined], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > shingles).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, words: int = 4) -> DataFrame:
    """doc_id and SimHash (bigint) of every whole text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "simhash": [simhash(t, words) for t in batch["text"]]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, simhash bigint")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def grid_masks(distance: int) -> list[int]:
    """Bit masks of the segment choices whose counts must agree in one grid at least."""
    blocks = np.array_split(np.arange(32), distance + 3)
    masks = [sum(3 << (2 * int(s)) for s in block) for block in blocks]
    return [_signed(a | b | c) for a, b, c in combinations(masks, 3)]


def linking_edges(distance: int):
    """Function over rows sorted by cell that links the near fingerprints of each cell.

    Small cells give every link.  In a larger one each fingerprint is linked
    once, when a search from an earlier one first reaches it: the components are
    the same and a dense group does not produce all of its pairs.
    """
    def near(a, b):
        return np.bitwise_count(a ^ b) <= distance

    def search(prints, nodes):
        left = np.arange(len(prints))
        while left.size:
            front, left = [left[0]], left[1:]
            while front and left.size:
                at = front.pop()
                hit = near(prints[left], prints[at])
                if hit.any():
                    yield np.full(hit.sum(), nodes[at]), nodes[left[hit]]
                    front.extend(left[hit])
                    left = left[~hit]

    def links(cells, prints, nodes):
        starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        sizes = np.diff(np.r_[starts, len(cells)])
        for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
            yield from search(prints[start:start + size], nodes[start:start + size])
        small = np.repeat(sizes <= SMALL, sizes)
        for step in range(1, min(SMALL, len(cells))):
            pair = (cells[step:] == cells[:-step]) & small[step:]
            if not pair.any():
                break
            pair &= near(prints[step:], prints[:-step])
            yield nodes[:-step][pair], nodes[step:][pair]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def flush(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            found = list(links(rows["cell"].to_numpy(), rows["simhash"].to_numpy().view(np.uint64), rows["simhash"].to_numpy()))
            if found:
                yield pd.DataFrame({"a": np.concatenate([x[0] for x in found]), "b": np.concatenate([x[1] for x in found])})

        for batch in batches:
            if held and len(batch) and batch["cell"].iloc[0] != held[-1]["cell"].iloc[-1]:
                yield from flush(pd.concat(held))
                held = []
            last = batch["cell"].to_numpy() == batch["cell"].iloc[-1] if len(batch) else np.array([], bool)
            if len(batch) and not last.all():
                held.append(batch[~last])
                yield from flush(pd.concat(held))
                held = []
            if len(batch):
                held.append(batch[last])
        if held:
            yield from flush(pd.concat(held))

    return run


def near_duplicates(documents: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """SimHash and component of every document: doc_id, simhash (bigint), component_id.

    Documents link when their fingerprints differ in at most ``distance`` bits;
    component_id is the smallest doc_id that links reach.  Equal fingerprints
    are one node, so exact copies cost nothing.  A cell with more than
    ``CELL_ROWS`` nodes is cut into pieces, and every pair of pieces is compared
    in a task of its own.

    Texts that are null, empty or blank have fingerprint 0 and link like any
    other.  Repeated rows share a component.  Rows with a null doc_id are kept
    and link other documents too; a component of such rows alone has a null id.
    Extra columns are ignored, and an empty table gives an empty result.
    """
    printed = materialise(fingerprints(documents, words))
    nodes = materialise(printed.groupBy("simhash").agg(F.min("doc_id").cast("long").alias("least")))
    low = F.col("simhash").bitwiseAND(F.lit(EVEN_BITS))
    high = F.shiftrightunsigned("simhash", 1).bitwiseAND(F.lit(EVEN_BITS))
    counts = F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))
    grids = F.array(*[F.xxhash64(F.lit(i), counts_in) for i, counts_in in
                      enumerate(F.col("counts").bitwiseAND(F.lit(m)) for m in grid_masks(distance))])
    cells = nodes.withColumn("counts", counts).select("simhash", F.explode(grids).alias("grid_cell"))
    large = (cells.groupBy("grid_cell").count().where(F.col("count") > CELL_ROWS)
             .select("grid_cell", F.ceil(F.col("count") / CELL_ROWS).alias("pieces")))
    piece = F.pmod(F.xxhash64("simhash"), F.col("pieces"))
    dealt = (cells.join(large, "grid_cell", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
             .withColumn("piece", piece)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
             .select(F.when(F.col("pieces") == 1, F.col("grid_cell")).otherwise(
                 F.xxhash64("grid_cell", F.least("piece", "other"), F.greatest("piece", "other"))).alias("cell"),
                 "simhash"))
    links = (dealt.repartition("cell").sortWithinPartitions("cell")
             .mapInPandas(linking_edges(distance), "a bigint, b bigint"))
    rooted = materialise(nodes.join(component_roots(links).withColumnRenamed("node", "simhash"), "simhash", "left")
                         .select("simhash", "least", F.coalesce("root", "simhash").alias("root")))
    ids = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("simhash", "component_id")
    return printed.join(ids, "simhash").select("doc_id", "simhash", "component_id")
