"""Boosted trees and forests for two classes, grown from packed rows.

Boosting needs a pass over all rows for every level of every tree, hundreds
in all, and a forest looks at every row for each of its trees, so a look has
to be cheap.  Trees see a feature only through its bins, and a few features
together often have no more than 256 combinations of bins.  Such features
share one byte per row.  A pass adds up rows by these bytes; how many rows
fall to the left of each possible split, and the sum of what they should
teach, follows from the sums.  The number of these figures does not depend on
the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.tuning import SAMPLED, cut_points
from tessera.session import shared_dir

#: Values of a byte.
CODES = 256
#: Rows of a packed block: few enough that what a pass makes of them stays in a core's cache.
BLOCK = 10_000
#: Rows that are worth a task of their own, and the most that a task should hold.
LEAST_ROWS, MOST_ROWS = 20_000, 2_000_000
#: Trees after which the scores of rows are worked out anew, so that a lost block never needs a longer history.
HISTORY = 25
#: Blocks of a forest that are counted together, since its deep levels have many nodes.
JOINED = 20
#: How often a tree of a forest draws a row (on average once), for each of 65,536 equally likely numbers.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]), (np.arange(65_536) + 0.5) / 65_536) \
    .astype(float)


class Packing:
    """Features as bytes, several of them in one where their bins allow it.

    ``right`` tells for every possible split and every value of its byte
    (``byte``) whether a row goes right.  The last entry is no split: all rows
    go left.
    """

    def __init__(self, cuts: Sequence[np.ndarray]):
        self.cuts = list(cuts)
        sizes: list[int] = []
        self.places = []
        for cut in self.cuts:
            bins = len(cut) + 1
            at = next((i for i, size in enumerate(sizes) if size * bins <= CODES), len(sizes))
            sizes[at:] = sizes[at:] or [1]
            self.places.append((at, sizes[at]))
            sizes[at] *= bins
        self.bytes = len(sizes)
        values, right, byte, feature = np.arange(CODES), [], [], []
        for number, (cut, (at, step)) in enumerate(zip(self.cuts, self.places)):
            for last in range(len(cut)):
                right.append(values // step % (len(cut) + 1) > last)
                byte.append(at)
                feature.append(number)
        self.right = np.array([*right, np.zeros(CODES, bool)])
        self.byte = np.array([*byte, 0])
        self.feature = np.array(feature, int)

    def pack(self, x: np.ndarray) -> np.ndarray:
        """Bytes of rows of features, one line per byte."""
        packed = np.zeros((self.bytes, len(x)), np.uint8)
        for column, cut, (at, step) in zip(x.T, self.cuts, self.places):
            packed[at] += (np.searchsorted(cut, column) * step).astype(np.uint8)
        return packed

    def descend(self, packed: np.ndarray, levels: Sequence[np.ndarray]) -> np.ndarray:
        """Where rows arrive in a tree; a level lists the splits of its nodes from left to right."""
        rows = packed.shape[1]
        node, row, flat, right = np.zeros(rows, int), np.arange(rows), packed.ravel(), self.right.ravel()
        for splits in levels:
            value = flat.take((self.byte[splits] * rows).take(node) + row)
            node = 2 * node + right.take((splits * CODES).take(node) + value)
        return node

    def left_sums(self, blocks: Iterator[tuple[np.ndarray, np.ndarray]], levels: Sequence[np.ndarray]) -> np.ndarray:
        """Number of rows and sum of their targets to the left of every split of every node below ``levels``."""
        nodes = 2 ** len(levels)
        sums = np.zeros((2, self.bytes, nodes * CODES))
        for packed, target in blocks:
            node = self.descend(packed, levels) * CODES
            for at, values in enumerate(packed):
                cell = node + values
                sums[0, at] += np.bincount(cell, minlength=nodes * CODES)
                sums[1, at] += np.bincount(cell, target, nodes * CODES)
        return self.to_the_left(sums)

    def to_the_left(self, sums: np.ndarray) -> np.ndarray:
        """Sums to the left of every split of every node, from two sums for every value of every byte."""
        sums = sums.reshape(2, self.bytes, -1, CODES)
        left = np.empty((2, sums.shape[2], len(self.byte)))
        for at in range(self.bytes):
            here = self.byte == at
            left[:, :, here] = sums[:, at] @ ~self.right[here].T
        return left


def best_splits(left: np.ndarray) -> np.ndarray:
    """For every node the split that lowers the variance of the targets most, the first one on a tie."""
    total = left[:, :, -1:]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - total[1] ** 2 / total[0]
        noise = 1e-12 * (total[1] ** 2 / total[0])
    gain[(left[0] == 0) | (right[0] == 0)] = 0
    most = gain.max(axis=1, keepdims=True)
    found = (gain >= most * (1 - 1e-9)).argmax(axis=1)
    return np.where((most > noise)[:, 0], found, left.shape[2] - 1)


def leaf_means(left: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Mean target in the leaves under the last splits of a tree."""
    sides = left[:, np.arange(left.shape[1]), splits]
    rows, total = np.stack([sides, left[:, :, -1] - sides], axis=2).reshape(2, -1)
    return np.divide(total, rows, out=np.zeros(len(total)), where=rows > 0)


def target(side: np.ndarray, score: np.ndarray) -> np.ndarray:
    """What the next tree should learn: the downhill slope of the logistic loss, for classes -1 and 1."""
    return 4 * side / (1 + np.exp(np.minimum(2 * side * score, 700)))


class TreeSum:
    """Fitted trees: the splits of every level and what each leaf adds to a row's score, which is positive for class 1."""

    def __init__(self, packing: Packing):
        self.packing = packing
        self.trees: list[tuple[list[np.ndarray], np.ndarray]] = []

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, 0.0 or 1.0, to rows with ``features``."""
        packing, trees = self.packing, self.trees

        @F.arrow_udf("double")
        def predict(features: pa.Array) -> pa.Array:
            x = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)
            return pa.array((add_trees(packing, trees, packing.pack(x), 0.0) > 0).astype(float))

        return df.withColumn("prediction", predict(vector_to_array("features")))


def add_trees(packing: Packing, trees: Sequence[tuple[list[np.ndarray], np.ndarray]], packed: np.ndarray,
              score: np.ndarray | float) -> np.ndarray:
    for levels, leaves in trees:
        score = score + leaves.take(packing.descend(packed, levels))
    return score


def fit_packing(estimator: GBTClassifier | RandomForestClassifier, train: DataFrame, rows: int) -> Packing:
    """Bins follow from some ten thousand rows, as is usual for trees."""
    if not rows:
        raise ValueError("there are no rows to learn from")
    sample = train.select(vector_to_array("features").alias("x"))
    if rows > SAMPLED:
        sample = sample.sample(SAMPLED / rows, seed=estimator.getSeed())
    x = np.array([r["x"] for r in sample.collect()])
    return Packing([cut_points(column, min(estimator.getMaxBins(), rows) - 1) for column in x.T])


def pack_rows(train: DataFrame, packing: Packing) -> RDD:
    """Blocks of packed features and classes (-1 or 1), with the task that packed them and their number in it."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), count()
        for batch in batches:
            label = batch["label"].to_numpy(zero_copy_only=False)
            if not np.isin(label, (0, 1)).all():
                raise ValueError("labels must be 0 or 1")
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(label), -1)
            for start in range(0, len(label), BLOCK):
                part = slice(start, start + BLOCK)
                yield pa.RecordBatch.from_pydict({"packed": [packing.pack(x[part]).tobytes()],
                                                  "side": [(2 * label[part] - 1).astype(np.int8).tobytes()],
                                                  "task": [task], "number": [next(number)]})

    found = train.select(vector_to_array("features").alias("x"), "label")
    return found.mapInArrow(pack, "packed binary, side binary, task long, number long").rdd


def few_tasks(train: DataFrame, rows: int) -> int:
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, rows // MOST_ROWS)
    return max(1, min(tasks, rows // LEAST_ROWS))


def fit_boosted_trees(estimator: GBTClassifier, train: DataFrame) -> TreeSum:
    """Fit the trees that ``estimator`` describes on ``features`` and ``label`` (0 or 1); ``train`` should be cached.

    The method is MLlib's: the first tree learns the classes, each later one
    the slope of the loss and counts ``stepSize`` times.
    """
    rows = train.count()
    packing = fit_packing(estimator, train, rows)
    model = TreeSum(packing)
    shared = train.sparkSession.sparkContext.broadcast(packing)

    packed = pack_rows(train.coalesce(few_tasks(train, rows)), packing).map(
        lambda r: (np.frombuffer(r.packed, np.uint8).reshape(shared.value.bytes, -1), np.frombuffer(r.side, np.int8)))
    packed.persist(StorageLevel.MEMORY_AND_DISK)
    shared_dir(train.sparkSession)
    packed.checkpoint()  # else every task of every pass would carry the plan of the rows
    packed.count()

    def scored(blocks: RDD, trees: list) -> RDD:
        """Blocks with the scores that the rows have after further trees, and what to learn next."""
        def score(block: tuple) -> tuple:
            now = add_trees(shared.value, trees, block[0], block[2] if len(block) > 2 else np.zeros(len(block[1])))
            return block[0], block[1], now, target(block[1], now)
        return blocks.map(score).persist(StorageLevel.MEMORY_AND_DISK)

    current = packed.map(lambda block: (*block, None, block[1].astype(float)))
    for number in range(estimator.getMaxIter()):
        levels: list[np.ndarray] = []
        before = None
        if number:
            before, anew = current, number == 1 or number % HISTORY == 0
            current = scored(packed, model.trees[:]) if anew else scored(current, model.trees[-1:])
        for _ in range(estimator.getMaxDepth()):
            left = current.mapPartitions(lambda blocks, levels=tuple(levels): [
                shared.value.left_sums(((b[0], b[3]) for b in blocks), levels)]).reduce(np.add)
            levels.append(best_splits(left))
            if before is not None:
                before.unpersist()
                before = None
        model.trees.append((levels, leaf_means(left, levels[-1]) * (estimator.getStepSize() if number else 1.0)))
    current.unpersist()
    packed.unpersist()
    return model


def fit_forest(estimator: RandomForestClassifier, train: DataFrame) -> TreeSum:
    """Fit the forest that ``estimator`` describes on ``features`` and ``label`` (0 or 1); ``train`` should be cached.

    Every tree draws as many rows as there are, with replacement, and every
    split is the best among the square root of all features, drawn for its
    node.  All trees grow by a level in one pass.  The draws are made anew in
    every pass from the seed, the tree and the block, so nothing is kept per
    row and tree.
    """
    rows = train.count()
    packing = fit_packing(estimator, train, rows)
    shared = train.sparkSession.sparkContext.broadcast(packing)
    seed, features = estimator.getSeed(), len(packing.cuts)
    packed = pack_rows(train, packing).persist(StorageLevel.MEMORY_AND_DISK)
    shared_dir(train.sparkSession)
    packed.checkpoint()  # else every task of every pass would carry the plan of the rows
    packed.count()
    tasks = few_tasks(train, rows)

    def class_counts(blocks: Iterator, grown: list[list[np.ndarray]]) -> Iterator[tuple[int, np.ndarray]]:
        """For every tree the rows, and those of class 1, to the left of the splits that its nodes may choose from."""
        packing, blocks = shared.value, list(blocks)
        parts = []
        for start in range(0, len(blocks), JOINED):
            part = blocks[start:start + JOINED]
            side = [np.frombuffer(b.side, np.int8) for b in part]
            values = np.hstack([np.frombuffer(b.packed, np.uint8).reshape(packing.bytes, -1) for b in part])
            parts.append((values, np.concatenate(side) > 0, [(b.task, b.number, len(s)) for b, s in zip(part, side)]))
        for tree, levels in enumerate(grown):
            cells = 2 ** len(levels) * CODES
            sums = np.zeros((2, packing.bytes, cells))
            for values, positive, places in parts:
                drawn = DRAWS.take(np.concatenate([
                    np.random.default_rng([seed, tree, task, number]).integers(0, len(DRAWS), n, np.uint16)
                    for task, number, n in places]))
                cell = packing.descend(values, levels) * CODES + positive * cells
                for at, value in enumerate(values):
                    sums[:, at] += np.bincount(cell + value, drawn, 2 * cells).reshape(2, cells)
            left = packing.to_the_left(sums)
            left[0] += left[1]
            order = np.random.default_rng([seed, tree, len(levels)]).random((left.shape[1], features)).argsort(axis=1)
            tried = order.argsort(axis=1) < math.ceil(math.sqrt(features))
            left[:, :, :-1] *= tried[:, packing.feature]
            yield tree, left.astype(np.int64)

    def choose(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        splits = best_splits(left.astype(float))
        return splits, leaf_means(left, splits)

    grown: list[list[np.ndarray]] = [[] for _ in range(estimator.getNumTrees())]
    few, leaves = packed.coalesce(tasks), {}
    for _ in range(estimator.getMaxDepth()):
        counts = few.mapPartitions(lambda blocks, grown=grown: class_counts(blocks, grown))
        for tree, (splits, shares) in counts.reduceByKey(np.add, tasks).mapValues(choose).collect():
            grown[tree].append(splits)
            leaves[tree] = shares
    packed.unpersist()
    model = TreeSum(packing)
    model.trees = [(levels, leaves[tree] - 0.5) for tree, levels in enumerate(grown)]
    return model
