"""Boosted regression trees for the four losses of the redemption models.

Every round fits a tree to the negative gradient of the loss and adds its leaf
values at the learning rate:

* ``deviance``: log-loss, starts at the log-odds, leaf ``sum(y - p) / sum(p (1 - p))``;
* ``exponential``: ``y`` in {-1, 1}, starts at half the log-odds, leaf
  ``sum(y e) / sum(e)`` with ``e = exp(-y F)``, probability ``sigmoid(2 F)``;
* ``newton``: log-loss from 0, splits and leaves weighted by the second
  derivative and regularised by ``lam``;
* ``squared``: starts at the mean, leaf is the mean residual.

Features are binned first, and training rows that agree in all bins and the label
are one weighted row: no split can part them.  Weighted rows are dealt by hash
into blocks.  ``bin_rows`` prepares them once for several fits.  Most features are flags of which a row sets
a few, so features that never leave their lowest bin in the same row share a
stored column, and a block is summed once per column instead of once per feature.

One level of a tree is one job: each task sums its blocks into histograms, which
are added up, and the driver picks the splits from a table of nodes x features x
bins, which does not grow with the data.  These few hundred short jobs read the
blocks as an RDD, since planning a query for each would take longer than running it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from couponlab.session import materialise, work_dir

DEVIANCE, EXPONENTIAL, NEWTON, SQUARED = "deviance", "exponential", "newton", "squared"
TREES = 100
DEPTH = 3
RATE = 0.1
SUBSAMPLE_SEED = 20160401
MAX_BINS = 32
BLOCK_ROWS = 20_000
ALL_LEFT = 255
STATS = ("rows", "weight", "gradient", "curvature")
# Up to so many partitions, their histograms are added up without a shuffle.
FEW_PARTITIONS = 64


def descend(goes_right: Callable[[int], np.ndarray], rows: int, levels: int) -> np.ndarray:
    """Position, from the left, of the node that each row reaches after ``levels`` splits.

    ``goes_right`` tells for a split, numbered as in ``Tree``, which rows are above its threshold.
    """
    place = np.zeros(rows, np.uint16)
    for level in range(levels):
        right = np.zeros(rows, bool)
        for node in range(2 ** level):
            right |= (place == node) & goes_right(2 ** level - 1 + node)
        place = 2 * place + right
    return place


@dataclass
class Tree:
    """A full binary tree: splits from the root down, left to right, then the leaf values.

    Values up to the threshold go left.  A node without a useful split sends all
    rows left.
    """

    features: list[int] = field(default_factory=list)
    bins: list[int] = field(default_factory=list)
    thresholds: list[float] = field(default_factory=list)
    leaves: list[float] = field(default_factory=list)


@dataclass
class BoostedTrees:
    """A fitted boosted-tree model: start value, learning rate, trees and training loss before each."""

    kind: str
    base: float
    rate: float
    depth: int
    trees: list[Tree] = field(default_factory=list)
    train_loss: list[float] = field(default_factory=list)
    n_train: int = 0

    @property
    def leaf_values(self) -> list[dict[int, float]]:
        """Leaf values of each tree, keyed by their place from the left."""
        return [dict(enumerate(t.leaves)) for t in self.trees]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability (squared error: prediction) of each row of a feature matrix."""
        total, columns = np.full(len(x), self.base), np.ascontiguousarray(x.T)
        for tree in self.trees:
            place = descend(lambda i, t=tree: columns[t.features[i]] > t.thresholds[i], len(x), self.depth)
            total += (self.rate * np.array(tree.leaves))[place]
        if self.kind == SQUARED:
            return total
        return sigmoid(2 * total if self.kind == EXPONENTIAL else total)

    def score(self, df: DataFrame, keep=("row_id",), out: str = "probability") -> DataFrame:
        """``keep`` columns of ``df`` and the model's score of its array ``features``."""
        predict = self.predict

        @F.arrow_udf("double")
        def scores(features: pa.Array) -> pa.Array:
            return pa.array(predict(matrix(features)) if len(features) else [], pa.float64())

        return df.select(*keep, scores("features").alias(out))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def row_stats(kind: str, y: np.ndarray, drawn: np.ndarray, score: np.ndarray) -> list[np.ndarray]:
    """``STATS`` of every row, from how often it was drawn."""
    if kind == SQUARED:
        return [drawn, drawn, drawn * (y - score), drawn]
    if kind == EXPONENTIAL:
        sign = 2 * y - 1
        e = np.exp(-sign * score)
        return [drawn, drawn, drawn * sign * e, drawn * e]
    p = sigmoid(score)
    curvature = drawn * p * (1 - p)
    return [drawn, curvature if kind == NEWTON else drawn, drawn * (y - p), curvature]


def total_loss(kind: str, y: np.ndarray, weight: np.ndarray, score: np.ndarray) -> float:
    """Summed loss of all rows, drawn or not."""
    if kind == SQUARED:
        return float(weight @ (y - score) ** 2)
    if kind == EXPONENTIAL:
        return float(weight @ np.exp(-(2 * y - 1) * score))
    return float(weight @ (np.logaddexp(0, score) - y * score))


def matrix(features: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Equally long feature arrays as the rows of a matrix."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def split_thresholds(train: DataFrame, data: DataFrame, n_features: int, max_bins: int = MAX_BINS) -> list[np.ndarray]:
    """Candidate thresholds per feature.

    A feature with up to ``max_bins`` values keeps each but the largest, however
    rare.  Others get evenly spaced quantiles over all training rows.  ``data``
    holds the same feature values as ``train``, each at least once.
    """
    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [np.zeros(0)] * n_features
        for batch in batches:
            if len(batch):
                # One value more than fits is enough to tell that a feature has too many.
                seen = [known if len(known) > max_bins else np.union1d(known, column[~np.isin(column, known)])[:max_bins + 1]
                        for known, column in zip(seen, np.ascontiguousarray(matrix(batch.column(0)).T))]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(n_features, dtype=np.int32), [len(v) for v in seen])),
                                          pa.array(np.concatenate(seen))], ["feature", "value"])

    found = (data.select("features").mapInArrow(values, "feature int, value double").distinct()
             .groupBy("feature").agg(F.count("*").alias("n"), F.min("value").alias("least"),
                                     F.when(F.count("*") <= max_bins, F.sort_array(F.collect_set("value"))).alias("all"))
             .collect())
    cuts = [np.zeros(0)] * n_features
    for row in found:
        if row["all"]:
            cuts[row["feature"]] = np.array(row["all"][:-1], float)
    many = [row["feature"] for row in found if row["n"] > max_bins]
    if many:
        shares = [i / max_bins for i in range(1, max_bins)]
        quantiles = train.agg(*[F.percentile_approx(F.col("features")[j], shares, 100 * max_bins) for j in many]).first()
        for j, q in zip(many, quantiles):
            cuts[j] = np.unique(q)
    return cuts


def merge_bins(train: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """``bins, label, weight``: one row per distinct binned features and label, with its number of training rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                columns = np.ascontiguousarray(matrix(batch.column(0)).T)
                bins = np.stack([np.searchsorted(cut, column).astype(np.uint8) for cut, column in zip(cuts, columns)], axis=1)
                rows = pa.Array.from_buffers(pa.binary(len(cuts)), len(bins), [None, pa.py_buffer(bins.tobytes())]).cast(pa.binary())
                found = pa.table({"bins": rows, "label": batch.column(1)}).group_by(["bins", "label"]).aggregate([([], "count_all")])
                yield from found.select(["bins", "label", "count_all"]).rename_columns(["bins", "label", "weight"]).to_batches()

    return (train.select("features", F.col("label").cast("double")).mapInArrow(run, "bins binary, label double, weight long")
            .groupBy("bins", "label").agg(F.sum("weight").cast("double").alias("weight")))


@dataclass(frozen=True)
class Layout:
    """Stored columns of binned features.

    Bin ``b`` above the lowest of feature ``j`` is the code ``first[j] + b`` in
    ``column[j]``.  Code 0 means that all features of a column are in their lowest bin.
    """

    column: list[int]
    first: list[int]
    cuts: list[int]
    widths: list[int]

    def pack(self, bins: np.ndarray) -> np.ndarray:
        """Columns x rows of codes from rows x features of bins."""
        codes = np.zeros((len(self.widths), len(bins)), np.uint8)
        for values, c, first in zip(bins.T, self.column, self.first):
            codes[c] += np.where(values > 0, values + np.uint8(first), np.uint8(0))
        return codes

    def above(self, codes: np.ndarray, feature: int, cut: int) -> np.ndarray:
        """Which rows are in a bin of ``feature`` above ``cut``."""
        column, first = codes[self.column[feature]], self.first[feature]
        return (column > min(first + cut, 255)) & (column <= first + self.cuts[feature])

    def by_feature(self, sums: np.ndarray) -> np.ndarray:
        """Nodes x features x bins from sums by node and code, columns one after the other."""
        starts = np.cumsum([0, *self.widths])
        out = np.zeros((len(sums), len(self.column), MAX_BINS, sums.shape[-1]))
        for j, (c, first, cuts) in enumerate(zip(self.column, self.first, self.cuts)):
            codes = sums[:, starts[c]:starts[c + 1]]
            out[:, j, 1:cuts + 1] = codes[:, first + 1:first + cuts + 1]
            out[:, j, 0] = codes[:, :first + 1].sum(axis=1) + codes[:, first + cuts + 1:].sum(axis=1)
        return out


def share_columns(data: DataFrame, cuts: list[int]) -> Layout:
    """Put features with ``cuts`` thresholds in one column if no row of ``data`` has two of them above their lowest bin."""
    n = len(cuts)

    def clashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = np.zeros((n, n), bool)
        for batch in batches:
            if len(batch):
                high = (np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, n) > 0).astype(np.float32)
                met |= high.T @ high > 0
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(met))], ["pair"])

    met = np.zeros(n * n, bool)
    met[[row["pair"] for row in data.select("bins").mapInArrow(clashes, "pair long").distinct().collect()]] = True
    met = met.reshape(n, n)
    members, widths, column, first = [], [], [], []
    for j in range(n):
        free = (c for c, others in enumerate(members) if widths[c] + cuts[j] <= 256 and not met[j, others].any())
        c = next(free, len(members))
        if c == len(members):
            members.append([])
            widths.append(1)
        column.append(c)
        first.append(widths[c] - 1)
        members[c].append(j)
        widths[c] += cuts[j]
    return Layout(column, first, list(cuts), widths)


def write_blocks(data: DataFrame, blocks: int, layout: Layout, path: str) -> None:
    """Write the weighted rows in blocks; equal rows give equal blocks in any order."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        bins = np.frombuffer(b"".join(rows["bins"]), np.uint8).reshape(len(rows), -1)
        return pd.DataFrame({"block": rows["block"].iloc[:1].to_numpy(), "codes": [layout.pack(bins).tobytes()],
                             "label": [rows["label"].to_numpy(float).tobytes()],
                             "weight": [rows["weight"].to_numpy(float).tobytes()], "score": [None]})

    (data.withColumn("key", F.xxhash64("bins", "label"))
     .withColumn("block", F.pmod("key", F.lit(blocks))).repartition(blocks, "block")
     .groupBy("block").applyInPandas(pack, BLOCK_SCHEMA).write.parquet(path))


BLOCK_SCHEMA = "block long, codes binary, label binary, weight binary, score binary"


@dataclass(frozen=True)
class BinnedRows:
    """Training rows in blocks, with the thresholds of their bins and their mean label."""

    blocks: DataFrame
    layout: Layout
    cuts: list[np.ndarray]
    n_train: int
    share: float


def bin_rows(train: DataFrame) -> BinnedRows:
    """Prepare array ``features`` and 0/1 ``label`` for one or more fits."""
    first = train.select(F.size("features")).first()
    if first is None:
        raise ValueError("cannot fit a model on an empty training set")
    cuts = split_thresholds(train, train, first[0])
    data = materialise(merge_bins(train, cuts))
    distinct, n, positive = data.agg(F.count("*"), F.sum("weight"), F.sum(F.col("weight") * F.col("label"))).first()
    path = f"{work_dir(train.sparkSession, 'boosting')}/rows"
    layout = share_columns(data, [len(c) for c in cuts])
    write_blocks(data, -(-distinct // BLOCK_ROWS), layout, path)
    return BinnedRows(train.sparkSession.read.parquet(path), layout, cuts, int(n), positive / n)


@dataclass
class Rounds:
    """What the tasks of a round need besides the blocks."""

    kind: str
    base: float
    rate: float
    depth: int
    layout: Layout
    subsample: float
    seed: int

    def places(self, codes: np.ndarray, tree: Tree, levels: int) -> np.ndarray:
        """Position, from the left, of the node that each row of a block reaches after ``levels`` splits."""
        return descend(lambda i: self.layout.above(codes, tree.features[i], tree.bins[i]), codes.shape[1], levels)

    def unpack(self, row, newer: list[Tree]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Codes, labels, weights and scores of a block, with the trees since it was written added."""
        codes = np.frombuffer(row.codes, np.uint8).reshape(len(self.layout.widths), -1)
        score = np.full(codes.shape[1], self.base) if row.score is None else np.frombuffer(row.score).copy()
        for tree in newer:
            score += (self.rate * np.array(tree.leaves))[self.places(codes, tree, self.depth)]
        return codes, np.frombuffer(row.label), np.frombuffer(row.weight), score

    def histograms(self, blocks: RDD[Row], newer: list[Tree], tree: Tree, level: int, number: int) -> tuple[np.ndarray, float]:
        """Summed ``STATS`` by node of the level, feature and bin; before the first split also the loss."""
        nodes, widths = 2 ** level, self.layout.widths

        def run(rows: Iterable[Row]) -> Iterator[tuple[np.ndarray, float]]:
            sums, loss = np.zeros((nodes, sum(widths), len(STATS))), 0.0
            for row in rows:
                codes, y, weight, score = self.unpack(row, newer)
                if level == 0:
                    loss += total_loss(self.kind, y, weight, score)
                drawn = weight
                if self.subsample < 1:
                    chance = np.random.default_rng([self.seed, number, row.block])
                    drawn = chance.binomial(weight.astype(np.int64), self.subsample).astype(float)
                stats = row_stats(self.kind, y, drawn, score)
                node, start = self.places(codes, tree, level).astype(np.intp), 0
                for column, width in zip(codes, widths):
                    cell = node * width + column
                    # Some losses use one array for several sums.
                    found = {id(v): np.bincount(cell, v, nodes * width).reshape(nodes, width) for v in {id(v): v for v in stats}.values()}
                    sums[:, start:start + width] += np.stack([found[id(v)] for v in stats], axis=-1)
                    start += width
            yield sums, loss

        depth = 1 if blocks.getNumPartitions() <= FEW_PARTITIONS else 2
        sums, loss = blocks.mapPartitions(run).treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1]), depth)
        return self.layout.by_feature(sums), loss

    def add_trees(self, table: DataFrame, newer: list[Tree], path: str) -> None:
        """Write the blocks with the scores after ``newer``."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch.assign(score=[self.unpack(row, newer)[3].tobytes() for row in batch.itertuples()])

        table.mapInPandas(run, BLOCK_SCHEMA).write.parquet(path)


def best_split(sums: np.ndarray, cuts: list[np.ndarray], lam: float) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Feature, bin and the sums left and right of a node's best split; ties go to the first feature and bin."""
    rows, weight, gradient = (STATS.index(s) for s in ("rows", "weight", "gradient"))
    total = sums[0].sum(axis=0)
    left = sums.cumsum(axis=1)
    right = total - left
    usable = np.arange(sums.shape[1]) < np.array([len(c) for c in cuts])[:, None]
    usable &= (left[..., rows] > 0.5) & (right[..., rows] > 0.5)

    def gain(part: np.ndarray) -> np.ndarray:
        return part[..., gradient] ** 2 / np.maximum(part[..., weight] + lam, 1e-300)

    gains = np.where(usable, gain(left) + gain(right) - gain(total), 0)
    # Sums arrive in any order, so their last digits must not decide between equal splits.
    best = gains.max()
    if best <= 1e-9:
        return 0, ALL_LEFT, total, np.zeros_like(total)
    j, k = np.unravel_index(int(np.argmax(gains >= best * (1 - 1e-9))), gains.shape)
    return int(j), int(k), left[j, k], right[j, k]


def start_value(kind: str, share: float) -> float:
    """Score before the first tree, from the mean label."""
    if kind == NEWTON:
        return 0.0
    if kind == SQUARED:
        return share
    share = min(max(share, 1e-12), 1 - 1e-12)
    odds = float(np.log(share / (1 - share)))
    return odds / 2 if kind == EXPONENTIAL else odds


def fit_boosted(train: DataFrame | BinnedRows, kind: str, trees: int = TREES, depth: int = DEPTH, rate: float = RATE,
                lam: float = 1.0, subsample: float = 1.0, seed: int = SUBSAMPLE_SEED,
                checkpoint_every: int = 20) -> BoostedTrees:
    """Fit boosted trees to array ``features`` and 0/1 ``label``, or to rows binned before.

    ``lam`` regularises Newton boosting.  With ``subsample`` below 1 every tree
    sees each training row with that chance; the draw depends on the seed, the
    round and the rows' content, not on their order or partitions.
    """
    if kind not in (DEVIANCE, EXPONENTIAL, NEWTON, SQUARED):
        raise ValueError(f"unknown boosting kind {kind!r}")
    binned = train if isinstance(train, BinnedRows) else bin_rows(train)
    cuts, n = binned.cuts, binned.n_train
    model = BoostedTrees(kind, start_value(kind, binned.share), rate, depth, n_train=n)
    rounds = Rounds(kind, model.base, rate, depth, binned.layout, subsample, seed)
    lam = lam if kind == NEWTON else 0.0

    table, written = binned.blocks, 0
    session = table.sparkSession
    folder = work_dir(session, "boosting")
    blocks = table.rdd.persist(StorageLevel.MEMORY_AND_DISK)
    for number in range(trees):
        if number - written == checkpoint_every:
            rounds.add_trees(table, model.trees[written:], f"{folder}/{number}")
            blocks.unpersist()
            table, written = session.read.parquet(f"{folder}/{number}"), number
            blocks = table.rdd.persist(StorageLevel.MEMORY_AND_DISK)
        tree = Tree()
        for level in range(depth):
            sums, loss = rounds.histograms(blocks, model.trees[written:], tree, level, number)
            if level == 0:
                model.train_loss.append(loss / n)
            ends = []
            for node in sums:
                j, k, left, right = best_split(node, cuts, lam)
                tree.features.append(j)
                tree.bins.append(k)
                tree.thresholds.append(float("inf") if k == ALL_LEFT else float(cuts[j][k]))
                ends += [left, right]
        for end in ends:
            under = end[STATS.index("curvature")] + lam
            tree.leaves.append(float(end[STATS.index("gradient")] / under) if under > 0 else 0.0)
        model.trees.append(tree)
    blocks.unpersist()
    return model
