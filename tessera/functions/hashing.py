"""Seeded, partition-independent randomness.

Every random choice (splits, folds, oversampling draws, batch order, augment
angles) comes from a hash of a seed and the row's key, never from a random
number stream.  The same seed and key give the same draw under any
partitioning, on any cluster size, after any executor loss and retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(seed: int | str, *keys: Column | str) -> Column:
    """Uniform 60-bit integer: the first 15 hex digits of ``md5(seed:key...)``."""
    parts = [F.lit(str(seed))] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def seeded_uniform(seed: int | str, *keys: Column | str) -> Column:
    """A double in [0, 1) from ``seeded_hash``."""
    return seeded_hash(seed, *keys) / F.lit(float(2 ** HASH_BITS))


def hash_sql(seed: int | str, key_sql: str) -> str:
    """The same 60-bit hash written in DuckDB SQL, for test oracles."""
    return (f"('0x' || substr(md5('{seed}' || ':' || CAST({key_sql} AS VARCHAR)),"
            f" 1, 15))::BIGINT")
