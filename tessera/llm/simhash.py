"""Near-duplicate documents by SimHash and covering hash tables.

A document's fingerprint is the bitwise majority of its shingle hashes, so
similar texts differ in few bits.  To find all fingerprints within a radius
of each other, the bits are looked at through masks built from a linear code:
bit i carries a vector of radius + 1 bits, and mask v shows the bits whose
vector has an odd product with v.  Any ``radius`` differing bits leave some
mask untouched, so every pair in reach shares a bucket in some table, without
luck and without comparing all pairs.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.text import map_rows
from tessera.plans.common import persist_table

BITS = 64
#: Buckets with more fingerprints are split by a second set of masks over the bits the first one hides.
SPLIT_ABOVE = 500
WORD_BYTES = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all word shingles.

    A-Z are lower-cased.  A text of fewer words counts as one shingle; one
    without words has fingerprint zero.
    """
    words = WORD_BYTES.findall(text.encode().lower()) if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for block in np.array_split(hashes, len(hashes) // 50_000 + 1):
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist())


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over ``bits`` of which one at least misses any ``radius`` of them."""
    codes = (1 << (radius + 1)) - 1
    return [sum(1 << bit for i, bit in enumerate(bits) if ((1 + i % codes) & v).bit_count() % 2)
            for v in range(1, codes + 1)]


def signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def bucket_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """One link from the first member to each other member of every cluster in a bucket."""
    links, left = [], np.unique(prints).view(np.uint64)
    while len(left) > 1:
        first, todo, left = left[0], [left[0]], left[1:]
        while todo and len(left):
            near = np.bitwise_count(left ^ todo.pop()) <= radius
            links += [(signed(int(first)), signed(int(x))) for x in left[near]]
            todo += list(left[near])
            left = left[~near]
    return links


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct fingerprints ``print`` within ``radius`` bits."""
    masks = covering_masks(list(range(BITS)), radius)
    hidden = [[i for i in range(BITS) if not mask >> i & 1] for mask in masks]
    finer = [[mask | sub for sub in covering_masks(bits, radius)] for mask, bits in zip(masks, hidden)]

    def keys(choices: list[int]) -> Column:
        return F.array(*[F.col("print").bitwiseAND(F.lit(signed(m))) for m in choices])

    keyed = prints.select("print", F.posexplode(keys(masks)).alias("table", "key"))
    shared = persist_table(keyed.groupBy("table", "key").agg(F.count("*").alias("size")).filter("size > 1"),
                           "buckets")[0]
    placed = keyed.join(shared, ["table", "key"])
    chosen = F.lit(None)
    for table, choices in enumerate(finer):
        chosen = F.when(F.col("table") == table, keys(choices)).otherwise(chosen)
    parts = F.when(F.col("size") > SPLIT_ABOVE, chosen).otherwise(F.array("key"))
    buckets = placed.select("print", "table", (F.col("size") > SPLIT_ABOVE).alias("finer"), F.posexplode(parts).alias(
        "part", "bucket")).groupBy("table", "finer", "part", "bucket").agg(F.collect_list("print").alias("prints"))

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        found = [pair for prints in pdf["prints"] for pair in bucket_links(np.asarray(prints, np.int64), radius)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return map_rows(buckets.filter("size(prints) > 1").select("prints"), link, "a long, b long").distinct()


def near_duplicates(df: DataFrame, key: str, text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per input row: ``key``, ``fingerprint`` (16 hex digits) and ``component``.

    ``component`` is the smallest key among all rows that can be reached over
    fingerprints differing in ``radius`` bits or fewer, the row included.
    Null, empty and wordless texts have fingerprint zero and are linked like
    any other.  Repeated rows each get their row.  Null keys are never the
    smallest; a component of null keys only is null.  Other columns are not
    read.
    """
    def hashed(pdf: pd.DataFrame) -> pd.DataFrame:
        prints = [signed(fingerprint(t, shingle)) for t in pdf["body"]]
        return pd.DataFrame({"row_key": pdf["row_key"], "print": pd.Series(prints, dtype="int64")})

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("row_key"), F.col(text).cast("string").alias("body"))
    rows = persist_table(map_rows(rows, hashed, f"row_key {kind}, print long"), "fingerprints")[0]

    roots = connected_components(near_links(rows.select("print").distinct(), radius))
    roots = persist_table(roots.withColumnRenamed("node", "print"), "roots")[0]
    rooted = rows.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("row_key").alias("component"), F.count("*").alias("n"))
    groups = persist_table(groups.filter("n > 1").drop("n"), "groups")[0]
    return rooted.join(groups, "root", "left").select(
        F.col("row_key").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.coalesce("component", "row_key").alias("component"))
