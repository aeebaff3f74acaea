"""Splits, folds, oversampling and batch numbering on hashed keys.

All of them rest on ``distributed_rank``: a global row number inside a group
computed without an unpartitioned window.  Rows are bucketed by a column that
is monotone in the sort order (the top bits of a uniform hash, or a range of
the key), bucket sizes are counted (a table of at most groups x buckets
rows), their running offsets are joined back and a ``row_number`` inside
each (group, bucket) finishes the rank.  No task ever holds more than one
bucket, so a class holding a third of all rows is still spread over many
tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import HASH_BITS, seeded_hash
from tessera.operators.relational import broadcast_if_small

DEFAULT_BUCKETS = 256


def bucket_count(rows: int | None, target_rows_per_bucket: int = 2_000_000) -> int:
    """Power-of-two bucket count that keeps buckets near the target size."""
    if not rows:
        return DEFAULT_BUCKETS
    need = max(1, math.ceil(rows / target_rows_per_bucket))
    return max(DEFAULT_BUCKETS, 1 << (need - 1).bit_length())


def hash_bucket(h: Column, buckets: int) -> Column:
    """Top bits of a 60-bit hash: monotone in the hash, uniform in size."""
    shift = HASH_BITS - int(math.log2(buckets))
    return F.shiftright(h, shift)


def distributed_rank(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                     bucket: Column, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` (1-based, dense-free row number) within ``group_cols``.

    ``bucket`` must be non-decreasing in ``order_cols`` inside a group.
    """
    group_cols = list(group_cols)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group_cols).orderBy("_bucket") if group_cols \
        else Window.orderBy("_bucket")
    offsets = counts.select(*group_cols, "_bucket",
                            (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    ranked = (b.join(offsets, on=[*group_cols, "_bucket"], how="inner")
              .withColumn(rank_col, F.col("_offset") + F.row_number().over(within))
              .drop("_bucket", "_offset"))
    return ranked


def hash_rank(df: DataFrame, key: str, seed: int | str, group_cols: Sequence[str] = (),
              extra_keys: Sequence[str] = (), rank_col: str = "rank",
              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Random but reproducible order inside each group, ranked 1..n."""
    h = seeded_hash(seed, *extra_keys, key)
    with_h = df.withColumn("_h", h)
    out = distributed_rank(with_h, group_cols, [F.col("_h"), F.col(key)],
                           hash_bucket(F.col("_h"), buckets), rank_col)
    return out.drop("_h")


def split_random(df: DataFrame, key: str, fraction: float, seed: int | str,
                 test_label: str = "test", train_label: str = "train",
                 split_col: str = "split") -> DataFrame:
    """Exactly ceil(fraction * n) rows labelled test, chosen by seeded hash."""
    n = df.count()
    k = math.ceil(round(fraction * n, 9))
    ranked = hash_rank(df, key, seed, buckets=bucket_count(n))
    return (ranked.withColumn(split_col, F.when(F.col("rank") <= k, F.lit(test_label))
                              .otherwise(F.lit(train_label)))
            .drop("rank"))


def largest_remainder_quotas(class_counts: dict, total: int) -> dict:
    """Share ``total`` among classes in proportion to their counts.

    Each class gets the floor of its exact share; the leftover units go to
    the largest remainders, ties broken by class value.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    exact = {c: total * cnt / n for c, cnt in class_counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(class_counts, key=lambda c: (-(exact[c] - quotas[c]), str(c)))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def split_stratified(df: DataFrame, key: str, class_col: str, fraction: float,
                     seed: int | str, split_col: str = "split") -> DataFrame:
    """Hold out round(fraction * n) rows with class shares kept by largest remainder.

    Only the per-class counts (one number per class) reach the driver.
    """
    counts = {r[0]: r[1] for r in df.groupBy(class_col).count().collect()}
    n = sum(counts.values())
    total = math.floor(fraction * n + 0.5)
    quotas = largest_remainder_quotas(counts, total)
    ranked = hash_rank(df, key, seed, group_cols=[class_col], buckets=bucket_count(n))
    quota = F.lit(0)
    for c, q in quotas.items():
        cond = F.col(class_col).isNull() if c is None else (F.col(class_col) == F.lit(c))
        quota = F.when(cond, F.lit(q)).otherwise(quota)
    return (ranked.withColumn(split_col, F.when(F.col("rank") <= quota, F.lit("test"))
                              .otherwise(F.lit("train")))
            .drop("rank"))


def kfold_stratified(df: DataFrame, key: str, class_col: str, folds: int, repeats: int,
                     seed: int | str) -> DataFrame:
    """One row per (row, repeat) with a fold number 0..folds-1.

    Inside each repeat and class, rows are ranked by a hash of (seed, repeat,
    key) and dealt round-robin, so fold sizes differ by at most one.
    """
    rep = df.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    ranked = hash_rank(rep, key, seed, group_cols=["repeat", class_col],
                       extra_keys=["repeat"])
    return (ranked.withColumn("fold", ((F.col("rank") - 1) % folds).cast("int"))
            .withColumn("repeat", F.col("repeat").cast("int"))
            .drop("rank"))


def split_tail(df: DataFrame, order_col: str, group_cols: Sequence[str], fraction: float,
               tail_label: str = "validation", head_label: str = "train",
               role_col: str = "role") -> DataFrame:
    """Label the last ceil(fraction * n) rows by ``order_col`` inside each group."""
    ranked = split_key_rank(df, order_col, group_cols, count_col="_cnt")
    tail = F.ceil(F.round(F.col("_cnt") * F.lit(fraction), 9))
    return (ranked.withColumn(role_col, F.when(F.col("rank") > F.col("_cnt") - tail,
                                               F.lit(tail_label)).otherwise(F.lit(head_label)))
            .drop("rank", "_cnt"))


def oversample_smallest(df: DataFrame, key: str, class_col: str, seed: int | str,
                        copy_col: str = "copy") -> DataFrame:
    """Originals (copy 0) plus draws with replacement from the smallest class.

    The number of draws is the largest class count minus the smallest.  Draw
    d picks minority rank ``hash(seed, d) mod m + 1`` and is matched to the
    minority rows by an equi-join on that rank, so nothing is collected.
    """
    counts = df.groupBy(class_col).count().collect()
    if len(counts) < 2:
        return df.withColumn(copy_col, F.lit(0).cast("long"))
    smallest = min(counts, key=lambda r: (r[1], str(r[0])))
    largest = max(r[1] for r in counts)
    minority_value, m = smallest[0], smallest[1]
    deficit = largest - m
    originals = df.withColumn(copy_col, F.lit(0).cast("long"))
    if deficit == 0:
        return originals
    spark = df.sparkSession
    minority = hash_rank(df.where(F.col(class_col) == F.lit(minority_value)), key, seed,
                         buckets=bucket_count(m))
    draws = (spark.range(1, deficit + 1).withColumnRenamed("id", copy_col)
             .withColumn("rank", F.pmod(seeded_hash(f"{seed}:draw", copy_col), F.lit(m)) + 1))
    copies = draws.join(minority, on="rank", how="inner").drop("rank")
    return originals.unionByName(copies.select(*originals.columns))


def assign_batches(df: DataFrame, key: str, batch_size: int, epochs: int, seed: int | str,
                   shuffle: bool = True) -> DataFrame:
    """Batch numbers per epoch: a seeded permutation per epoch, or key order."""
    if shuffle:
        rep = df.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
        ranked = hash_rank(rep, key, seed, group_cols=["epoch"], extra_keys=["epoch"])
    else:
        rep = df.withColumn("epoch", F.lit(0))
        ranked = split_key_rank(rep, key, ["epoch"])
    return (ranked.withColumn("batch", F.floor((F.col("rank") - 1) / batch_size).cast("long"))
            .withColumn("epoch", F.col("epoch").cast("int"))
            .drop("rank"))


def split_key_rank(df: DataFrame, key: str, group_cols: Sequence[str],
                   rank_col: str = "rank", count_col: str | None = None) -> DataFrame:
    """Rank by the key itself inside groups; with ``count_col`` also each group's size.

    A sketch of each group's keys cuts it into ranges of about equal row
    counts, so one far-off key does not put all others into one range.
    """
    steps = [i / DEFAULT_BUCKETS for i in range(1, DEFAULT_BUCKETS)]
    cuts = df.groupBy(*group_cols).agg(F.array_distinct(F.percentile_approx(key, steps, 10 * DEFAULT_BUCKETS)).alias("_cuts"),
                                       F.count(F.lit(1)).alias("_size"))
    placed = df.join(broadcast_if_small(cuts), on=list(group_cols), how="inner")
    bucket = F.size(F.filter("_cuts", lambda cut: cut < F.col(key))).cast("long")
    ranked = distributed_rank(placed, group_cols, [F.col(key)], bucket, rank_col).drop("_cuts")
    return ranked.withColumnRenamed("_size", count_col) if count_col else ranked.drop("_size")
