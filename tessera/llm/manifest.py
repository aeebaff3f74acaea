"""Merkle manifests: one root digest for a whole table, and for every row a
proof that it belongs to it.

Rows are the leaves of one tree per group, and the groups' tops the leaves of
the tree above.  Trees are cut into slices of a few levels: one shuffle brings
together the few nodes of a slice, whose digests and sibling segments are then
plain expressions over an array.  Every slice's top knows its siblings up to
the next slice; joining these nodes with themselves doubles how far up each
one sees and appends the segment of the one it reached, until all see the
root.  The number of joins is the logarithm of the tree's height, and no group
is ever in one task, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.plans.common import persist_table

#: Consecutive nodes that share a parent.
WIDTH = 3
#: Levels that one shuffle builds.
LEVELS = 4
PROOF = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes in lowercase hex."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*columns: Column) -> Column:
    """The digest of a row: every value in order with its length in bytes, so
    neighbours cannot trade characters; a null is a bare dash."""
    texts = [c.cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to over the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def proof_text(proof: Column) -> Column:
    """All siblings of a proof, level by level and from left to right."""
    return F.concat_ws("", F.transform(proof, lambda step: F.concat(step["before"], step["after"])))


def positions(df: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Number the rows of every group from 0 as ``place`` and add its ``size``.

    Rows are sorted into ranges over all groups, so a large group spans many
    tasks; only the counts per range and group are summed across them.
    """
    keys = [F.col(c).asc_nulls_first() for c in [*groups, *order]]
    ranges = max(df.sparkSession.sparkContext.defaultParallelism,
                 int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed = df.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
    placed = persist_table(placed.withColumn("serial", F.monotonically_increasing_id()), "ordered-leaves")[0]
    placed = placed.withColumn("range", F.shiftright("serial", 33))
    parts = placed.groupBy(*groups, "range").agg(F.count("*").alias("rows"), F.min("serial").alias("first"))
    whole = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    parts = parts.select(
        *[F.col(g).alias(f"part_{g}") for g in groups], F.col("range").alias("part_range"),
        (F.sum("rows").over(whole.orderBy("range")) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(whole).alias("size"))
    same = F.col("range") == F.col("part_range")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"part_{g}"))
    return placed.join(parts, same).select(*df.columns, (F.col("serial") + F.col("shift")).alias("place"), "size")


def slice_levels(nodes: DataFrame, groups: Sequence[str], carried: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Build the next ``LEVELS`` levels over ``nodes`` (groups, place, size, digest).

    The first result is every node with its ``segment`` of siblings up to the
    slice's top, whose ``place`` it takes over as ``top``; the second the tops
    themselves as new nodes.  A group stops growing when one node is left.
    """
    def parents(below: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / WIDTH).cast("int"))
        return F.transform(runs, lambda r: digest(F.concat_ws("", F.slice(below, r * WIDTH + 1, WIDTH))))

    span = WIDTH ** LEVELS
    row = F.struct("place", "digest", *carried)
    found = nodes.groupBy(*groups, "size", F.floor(F.col("place") / span).alias("top")).agg(
        F.array_sort(F.collect_list(row), lambda a, b: (a["place"] - b["place"]).cast("int")).alias("rows"))
    found = found.withColumn("level0", F.transform("rows", lambda r: r["digest"])).withColumn("size0", F.col("size"))
    for k in range(LEVELS):
        grows = F.col(f"size{k}") > 1
        found = found.withColumn(f"level{k + 1}", F.when(grows, parents(F.col(f"level{k}"))).otherwise(
            F.col(f"level{k}"))).withColumn(f"size{k + 1}", F.ceil(F.col(f"size{k}") / WIDTH))

    def siblings(k: int, at: Column) -> Column:
        at = F.floor(at / WIDTH ** k).cast("int")
        first, level = at - at % WIDTH, F.col(f"level{k}")
        step = F.struct(F.concat_ws("", F.slice(level, first + 1, at % WIDTH)).alias("before"),
                        F.concat_ws("", F.slice(level, at + 2, WIDTH - 1 - at % WIDTH)).alias("after"))
        return F.when(F.col(f"size{k}") > 1, F.array(step)).otherwise(F.array().cast(PROOF))

    segments = F.transform("rows", lambda r, i: F.struct(
        r.alias("row"), F.concat(*[siblings(k, i) for k in range(LEVELS)]).alias("segment")))
    members = found.select(*groups, "top", F.explode(segments).alias("m")).select(
        *groups, "top", "m.row.*", "m.segment")
    tops = found.select(*groups, F.col("top").alias("place"), F.col(f"size{LEVELS}").alias("size"),
                        F.col(f"level{LEVELS}")[0].alias("digest"))
    return members, tops


def see_root(slices: list[DataFrame], groups: Sequence[str]) -> DataFrame:
    """Every slice top with its siblings up to its group's root.

    Pointer jumping: each node points at an ancestor, and a self-join replaces
    it by the ancestor's own ancestor while the segments are strung together.
    """
    nodes = None
    for depth, members in enumerate(slices):
        level = members.select(*groups, F.lit(depth).alias("depth"), "place", F.lit(depth + 1).alias("up"),
                               F.col("top").alias("up_place"), "segment")
        nodes = level if nodes is None else nodes.unionByName(level)
    reach = 1
    while reach < len(slices):
        other = nodes.select(*[F.col(g).alias(f"o_{g}") for g in groups], F.col("depth").alias("o_depth"),
                             F.col("place").alias("o_place"), F.col("up").alias("o_up"),
                             F.col("up_place").alias("o_up_place"), F.col("segment").alias("o_segment"))
        same = (F.col("up") == F.col("o_depth")) & (F.col("up_place") == F.col("o_place"))
        for g in groups:
            same &= F.col(g).eqNullSafe(F.col(f"o_{g}"))
        nodes = persist_table(nodes.join(other, same, "left").select(
            *groups, "depth", "place", F.coalesce("o_up", "up").alias("up"),
            F.coalesce("o_up_place", "up_place").alias("up_place"),
            F.concat("segment", F.coalesce("o_segment", F.array().cast(PROOF))).alias("segment")), "pointers")[0]
        reach *= 2
    return nodes


def grow_trees(leaves: DataFrame, groups: Sequence[str], order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """One tree per group over ``leaves``, which have a column ``digest``.

    Returns the leaves with their ``proof`` up to the group's top, and the
    tops (groups, ``digest``).  Leaves ascend by ``order``, nulls first; equal
    ones by digest.
    """
    carried = [c for c in leaves.columns if c not in (*groups, "digest")]
    nodes = positions(leaves, groups, [*order, "digest"])
    longest = nodes.agg(F.max("size")).first()[0] or 0
    slices: list[DataFrame] = []
    while True:
        members, nodes = slice_levels(nodes, groups, [] if slices else carried)
        slices.append(persist_table(members, "tree-slices")[0])
        longest = -(-longest // WIDTH ** LEVELS)
        nodes = persist_table(nodes, "tree-nodes")[0]
        if longest <= 1:
            break
    found = slices[0]
    if len(slices) > 1:
        above = see_root(slices[1:], groups).filter("depth = 0").select(
            *[F.col(g).alias(f"a_{g}") for g in groups], F.col("place").alias("a_place"), F.col("segment").alias("rest"))
        same = F.col("top") == F.col("a_place")
        for g in groups:
            same &= F.col(g).eqNullSafe(F.col(f"a_{g}"))
        found = found.join(above, same).withColumn("segment", F.concat("segment", "rest"))
    return (found.select(*groups, *carried, "digest", F.col("segment").alias("proof")),
            nodes.select(*groups, "digest"))


def prove(df: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """All columns of ``df`` and ``subroot``, ``root`` and ``proof``.

    ``leaf`` names the column with each row's digest.  Per ``group``, leaves
    ascend by ``order``; every ``WIDTH`` consecutive ones, or what is left of
    them, have their joint digest as parent, and so on until one node remains,
    the ``subroot``.  The subroots, ordered by group, grow into ``root`` the
    same way.  ``proof`` holds the siblings from the leaf to the root, before
    and after the path; ``fold`` recomputes the root from it.

    A null group comes first and is a group like any other, and so does a null
    order.  Rows with equal order stand by leaf, so repeated rows all get
    proofs and the root does not depend on how the table is stored.  An empty
    table has no root and returns no rows.  Columns of ``df`` named like the
    new ones are replaced.
    """
    kept = [c for c in df.columns if c not in ("subroot", "root", "proof")]
    rest = F.struct(*[c for c in kept if c not in (leaf, group, order)] or [F.lit(0).alias("none")])
    rows = df.select(F.col(group).alias("tree"), F.col(order).alias("rank"), F.col(leaf).alias("digest"),
                     rest.alias("carried"))
    leaves, tops = grow_trees(rows, ["tree"], ["rank"])
    tops, crown = grow_trees(tops, [], ["tree"])
    tops = tops.select(F.col("tree").alias("top_tree"), F.col("digest").alias("subroot"), F.col("proof").alias("rest"))
    root = crown.first()
    found = leaves.join(tops, F.col("tree").eqNullSafe(F.col("top_tree")))
    originals = {group: F.col("tree"), order: F.col("rank"), leaf: F.col("digest")}
    return found.select(*[originals.get(c, F.col("carried")[c]).alias(c) for c in kept], "subroot",
                        F.lit(root["digest"] if root else None).cast("string").alias("root"),
                        F.concat("proof", "rest").alias("proof"))
