"""Near-duplicate vectors by learned binary codes and multi-index Hamming tables.

Iterative quantisation learns a rotation under which the signs of a vector's
entries make a balanced binary code that similar vectors nearly share.  Codes
are cut into substrings, each the key of one table, so vectors that differ in
few bits meet in some table.  Only codes travel there.  Those close to each
other are joined into candidate groups, and only groups receive the original
vectors, which decide.

Crowded buckets and large groups are cut into blocks, and each pair of blocks
is a cell that any task can take.  A cell returns one link and one count per
vector at most, never its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.vectors import as_matrix, finite, map_batches
from tessera.plans.common import persist_table

#: Vectors from which the rotations are learned, and turns of that learning.
SAMPLE, TURNS = 20_000, 30
WORD = 64
#: Part of the pairs at the similarity limit that may share no table.
MISSED = 0.001
#: Vectors in an average bucket, and the most of a group that one cell compares with as many others.
BUCKET, BLOCK = 200, 1_500


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; the largest entry goes first, so no square overflows."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learn_rotation(centred: np.ndarray, seed: int) -> np.ndarray:
    """A matrix whose products' signs are balanced codes of a centred sample:
    its principal directions, turned until entries lie close to their signs."""
    directions = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :WORD]
    reduced = centred @ directions
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(reduced.shape[1],) * 2))[0]
    for _ in range(TURNS):
        left, _, right = np.linalg.svd(np.where(reduced @ turn > 0, 1.0, -1.0).T @ reduced)
        turn = (left @ right).T
    return directions @ turn


class HammingIndex:
    """Rotations, substring width and number of tables for ``rows`` vectors like ``sample``.

    The width grows with the rows, so that buckets keep their size, and the
    number of tables with the width, so that pairs at the limit still meet.
    """

    def __init__(self, sample: np.ndarray, rows: int, similarity: float):
        self.middle = sample.mean(axis=0)
        centred = sample - self.middle
        # Centring spreads vectors that lie on one side, and with them near pairs.
        spread = max(float((centred ** 2).sum(axis=1).mean()), 1e-9)
        differ = math.acos(max(1 - (1 - similarity) / spread, 0.5)) / math.pi
        self.width = min(max(math.ceil(math.log2(max(rows, 1) / BUCKET)), 6), 30)
        same = (1 - differ) ** self.width
        self.tables = math.ceil(math.log(MISSED) / math.log(1 - same))
        self.words = math.ceil(self.width * self.tables / WORD)
        #: Differing bits of the first word that a pair at the limit all but never exceeds.
        self.reach = math.ceil(WORD * differ + 4.5 * math.sqrt(WORD * differ * (1 - differ)))
        needed = math.ceil(self.words * WORD / min(WORD, sample.shape[1]))
        self.rotation = np.hstack([learn_rotation(centred, seed) for seed in range(needed)])[:, :self.words * WORD]

    def codes(self, rows: np.ndarray) -> np.ndarray:
        """One row of 64-bit words for every vector."""
        bits = (unit_rows(rows) - self.middle) @ self.rotation > 0
        return np.packbits(bits, axis=1, bitorder="little").view(np.int64)

    def keys(self, words: list[Column]) -> list[Column]:
        """The substring of each table."""
        found = []
        for table in range(self.tables):
            word, bit = divmod(table * self.width, WORD)
            key = F.shiftrightunsigned(words[word], bit)
            if bit + self.width > WORD:
                key = key.bitwiseOR(F.shiftleft(words[word + 1], WORD - bit))
            found.append(key.bitwiseAND(F.lit((1 << self.width) - 1).cast("long")))
        return found


def parents(near: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix a row that it is near to, itself if
    none; together these links connect all that the matrix connects."""
    parent = np.arange(len(near))
    left = near.sum(axis=1) > near.diagonal()
    while left.any():
        first = int(left.argmax())
        todo, left[first] = [first], False
        while todo:
            at = todo.pop()
            found = np.flatnonzero(near[at] & left)
            left[found] = False
            parent[found] = at
            todo += found.tolist()
    return parent


def map_cells(df: DataFrame, group: Column, size: Column, function: Callable[[pa.Table, bool, np.ndarray], pa.Table],
              schema: str) -> DataFrame:
    """Apply ``function`` to the rows of every cell of every group.

    Groups of up to ``BLOCK`` rows are one cell.  Larger ones are cut into
    blocks by the hash of ``node``, and each pair of blocks is a cell, whose
    rows are told apart by the third argument; the second says whether both
    are the same block.
    """
    blocks = F.ceil(size / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    low, high = F.least("own", "other"), F.greatest("own", "other")
    dealt = df.withColumn("group", group).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select(F.xxhash64("group", low, high).alias("cell"), (F.col("own") == F.col("other")).alias("within"),
                         (F.col("own") == low).alias("side"), *df.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by cell; the last cell of a batch waits for the next one."""
        kept: list[pa.RecordBatch] = []

        def finish(rows: pa.Table, cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
            for start, end in zip(cuts, cuts[1:]):
                if end - start > 1:
                    cell = rows.slice(start, end - start)
                    yield from function(cell, cell["within"][0].as_py(), cell["side"].to_numpy()).to_batches()

        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch["cell"].to_numpy()
            if kept and kept[-1]["cell"][0].as_py() == cells[-1]:
                kept.append(batch)
                continue
            rows = pa.Table.from_batches([*kept, batch])
            cells = rows["cell"].to_numpy()
            cuts = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1 if cells[0] > 0 else cells[0] + 1))
            yield from finish(rows, cuts)
            kept = rows.slice(cuts[-1]).to_batches()
        if kept:
            rows = pa.Table.from_batches(kept)
            yield from finish(rows, np.array([0, rows.num_rows]))

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, schema)


def code_links(nodes: DataFrame, index: HammingIndex) -> DataFrame:
    """Links ``a``-``b`` that connect the nodes of a class that share a table's
    bucket and whose first words differ in few bits."""
    words = [F.col(f"word{i}") for i in range(index.words)]
    keyed = nodes.select("node", "class", F.col("word0").alias("code"), F.posexplode(F.array(*index.keys(words))).alias(
        "table", "key")).select("node", "code", F.xxhash64("class", "table", "key").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")

    def link(cell: pa.Table, within: bool, side: np.ndarray) -> pa.Table:
        node, code = cell["node"].to_numpy(), cell["code"].to_numpy()
        near = np.bitwise_count(code[:, None] ^ code) <= index.reach
        parent = parents(near)
        found = np.flatnonzero(parent != np.arange(len(parent)))
        return pa.table({"a": node[found], "b": node[parent[found]]})

    return map_cells(keyed.join(shared, "bucket"), F.col("bucket"), F.col("size"), link, "a long, b long").distinct()


def vector_links(members: DataFrame, similarity: float) -> DataFrame:
    """For the members of all groups (``root``, ``size``): how many rows each is
    linked to in a cell, and one of them as ``parent``, itself if none."""

    def link(cell: pa.Table, within: bool, side: np.ndarray) -> pa.Table:
        rows = unit_rows(as_matrix(cell["body"].combine_chunks()))
        near = rows @ rows.T >= similarity
        if within:
            np.fill_diagonal(near, True)
        else:
            near &= side[:, None] != side
        node = cell["node"].to_numpy()
        return pa.table({"node": node, "parent": node[parents(near)],
                         "links": near @ cell["copies"].to_numpy() - int(within)})

    group = F.xxhash64("root", "class")
    return map_cells(members, group, F.col("size"), link, "node long, parent long, links long")


def near_vectors(df: DataFrame, key: str, vector: str = "embedding", label: str = "label",
                 similarity: float = 0.98) -> DataFrame:
    """One row per input row: ``key``, ``n_links`` and ``component``.

    Two rows are linked if their labels are equal and the cosine of their
    vectors, in double precision, is ``similarity`` or more.  ``n_links``
    counts the other rows linked to a row, ``component`` is the smallest key
    that links lead to, its own included.  No pair below the limit is linked;
    of those just at it about one in a thousand shares no table and is missed,
    of closer ones fewer.

    Rows without a label, and vectors that are null, empty, zero or hold null
    or non-finite entries, link with nothing, nor do vectors of unequal
    length.  Repeated rows are linked like other equal vectors.  Null keys are
    never the smallest.  Other columns are not read.

    Equal vectors are counted once with their number, so one that fills much
    of the table costs no more than any other.  A large group of unequal but
    similar vectors is compared pair by pair, in cells spread over all tasks,
    since the links of each are counted.
    """
    body, zero = F.col("body"), F.lit(0).cast(df.schema[vector].dataType.elementType)
    fit = F.col("tag").isNotNull() & finite(body) & F.exists(body, lambda c: c != zero)
    parts = [F.col("tag"), body]
    rows = df.select(F.col(key).alias("row_key"), F.col(label).alias("tag"), F.col(vector).alias("body"))
    rows = rows.withColumn("key_a", F.when(fit, F.xxhash64(*parts))).withColumn(
        "key_b", F.when(fit, F.xxhash64(F.lit("second"), *parts)))
    valid = rows.filter("key_a is not null").withColumn("class", F.xxhash64("tag", F.size("body")))
    distinct, longest = valid.agg(F.approx_count_distinct("key_a"), F.max(F.size("body"))).first()
    if not distinct:
        return rows.select(F.col("row_key").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("row_key").alias("component"))
    # Zeros at the end change no cosine and make all vectors equally long.
    valid = valid.withColumn("body", F.concat("body", F.array_repeat(zero, longest - F.size("body"))))

    chance = min(1.5 * SAMPLE / distinct, 1.0)
    sample = valid.filter(F.pmod("key_b", F.lit(1 << 30)) <= int(chance * (1 << 30))).groupBy("key_a").agg(
        F.first("body").alias("body")).orderBy("key_a").limit(SAMPLE).select("body").toArrow()
    index = HammingIndex(unit_rows(as_matrix(sample["body"].combine_chunks())), distinct, similarity)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes = index.codes(as_matrix(batch["body"]))
        names = ["row_key", "key_a", "key_b", "class"]
        return pa.RecordBatch.from_arrays(
            [*[batch[n] for n in names], *map(pa.array, np.ascontiguousarray(codes.T))],
            [*names, *[f"word{i}" for i in range(index.words)]])

    words = [f"word{i}" for i in range(index.words)]
    kind = df.schema[key].dataType.simpleString()
    coded = map_batches(valid.drop("tag"), encode, ", ".join(
        [f"row_key {kind}, key_a long, key_b long, class long", *[f"{w} long" for w in words]]))
    nodes = coded.groupBy("key_a", "key_b").agg(
        F.min("row_key").alias("low"), F.count("*").alias("copies"), F.max("class").alias("class"),
        *[F.max(w).alias(w) for w in words])
    nodes = persist_table(nodes.withColumn("node", F.monotonically_increasing_id()), "vector-codes")[0]

    groups = persist_table(connected_components(code_links(nodes, index)), "candidate-groups")[0]
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    members = groups.join(sizes, "root").join(nodes.select("node", "key_a", "key_b", "copies"), "node")
    members = valid.select("key_a", "key_b", "class", "body").join(members, ["key_a", "key_b"]).groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("root", "class", "size", "copies", "body")])
    found = persist_table(vector_links(members, similarity), "vector-links")[0]

    roots = connected_components(found.filter("node <> parent").select(F.col("node").alias("a"), F.col("parent").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    judged = nodes.select("node", "key_a", "key_b", "low", "copies").join(links, "node", "left").join(
        roots, "node", "left").withColumn("links", F.coalesce("links", F.col("copies") - 1)).filter("links > 0")
    judged = persist_table(judged.withColumn("root", F.coalesce("root", "node")), "linked-vectors")[0]
    lowest = judged.groupBy("root").agg(F.min("low").alias("component"))
    judged = judged.join(lowest, "root").select("key_a", "key_b", "links", "component")
    return rows.select("row_key", "key_a", "key_b").join(judged, ["key_a", "key_b"], "left").select(
        F.col("row_key").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "row_key").alias("component"))
