"""Word splitting, row keys and batch helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A word is a run of anything but the six ASCII white space characters.
WORD = re.compile(r"[^\x20\x09-\x0D]+")


#: Most bytes of rows that a Python task holds at once, but for a single longer row.
BATCH_BYTES = 4 << 20


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text) if text else []


def text_key(text: Column, *more: Column) -> list[Column]:
    """Two independent 64-bit hashes of a text, named ``key_a`` and ``key_b``.

    Together they name the text itself, so copies share a key and no row
    needs an id; with ``more`` columns, only rows that agree on those too.
    A null text has the key of the empty one.
    """
    parts = [F.coalesce(text.cast("string"), F.lit("")), *more]
    return [F.xxhash64(*parts).alias("key_a"), F.xxhash64(F.lit("second"), *parts).alias("key_b")]


def small_batches(df: DataFrame) -> DataFrame:
    """Have Python tasks of ``df``'s session receive rows in batches of a few
    megabytes, however long the texts are.

    Spark knows this only as a setting of the session; it changes no result.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def map_rows(df: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str,
             chars: int = 4_000_000) -> DataFrame:
    """Apply ``function`` to Arrow batches of ``df``.  If there is a column
    ``body``, they are split further: one call then sees about ``chars``
    characters of it, or one row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if "body" not in pdf or not len(pdf):
                yield function(pdf)
                continue
            block = pdf["body"].str.len().fillna(0).cumsum() // chars
            for _, part in pdf.groupby(block, sort=False):
                yield function(part.reset_index(drop=True))

    return small_batches(df).mapInPandas(run, schema)
