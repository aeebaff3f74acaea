"""Exact removal of word passages that occur more than once in a corpus.

Every window of ``window`` words is filed under its minimiser: the smallest
hash of the short word groups inside it.  Equal windows have equal
minimisers, and neighbouring windows mostly share theirs, so a run of them
travels as one packed string to the minimiser's bucket, where sorting the
bucket's windows counts them exactly.  Minimisers seen once in the corpus
cannot hold a repeated window; their text stays where it is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import map_rows, text_key, words_of
from tessera.plans.common import persist_table

#: Words in the groups whose hashes compete to be the minimiser.
GROUP = 8
#: Buckets with more packed strings (some 3 MB, 60 MB when sorted) are counted window by window across tasks.
SPLIT_ABOVE = 10_000
KEYS = ["key_a", "key_b"]


def packed_runs(words: list[str], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every run of windows that share their minimiser: the minimiser, the first
    window, the number of windows, and how often the text has that minimiser (1, or 2 for more)."""
    group = min(GROUP, window)
    if len(words) < window:
        return (np.empty(0, np.int64),) * 4
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    low = np.zeros(len(words) - group + 1, np.uint64)
    for i in range(group):
        low = low * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(low)]
    low ^= low >> np.uint64(32)
    low *= np.uint64(0xD6E8FEB86659FD93)
    low ^= low >> np.uint64(29)
    ordered = np.sort(low)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    reach, span = window - group + 1, 1
    while 2 * span <= reach:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < reach:
        low = np.minimum(low[:span - reach], low[reach - span:])
    starts = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
    found = low[starts]
    return found.view(np.int64), starts, np.diff(np.append(starts, len(low))), 1 + np.isin(found, again)


def windows_in(packed: str, window: int) -> list[str]:
    """The windows of a packed string, in order."""
    ends = [i for i, c in enumerate(packed) if c == " "] + [len(packed)]
    starts = [0] + [e + 1 for e in ends[:-1]]
    return [packed[a:b] for a, b in zip(starts, ends[window - 1:])]


def repeated_windows(strings: list[tuple[str, int]], window: int) -> dict[str, list[int]]:
    """Offsets of the windows that occur twice or more in a bucket of (packed string, copies)."""
    found: dict[str, list[int]] = {}
    ranked = sorted((w, packed, at, copies) for packed, copies in strings
                    for at, w in enumerate(windows_in(packed, window)))
    first = 0
    for i in range(1, len(ranked) + 1):
        if i == len(ranked) or ranked[i][0] != ranked[first][0]:
            if i - first > 1 or ranked[first][3] > 1:
                for _, packed, at, _ in ranked[first:i]:
                    found.setdefault(packed, []).append(at)
            first = i
    return found


def string_key(name: str) -> list[Column]:
    return [F.xxhash64(name).alias("string_a"), F.xxhash64(F.lit("second"), name).alias("string_b")]


def repeated_offsets(strings: DataFrame, window: int) -> DataFrame:
    """Offsets of repeated windows by packed string, from ``bucket``, ``packed`` and ``copies``."""
    crowded = persist_table(strings.groupBy("bucket").count().filter(F.col("count") > SPLIT_ABOVE)
                            .select("bucket", F.lit(True).alias("crowded")), "crowded-buckets")[0]
    placed = strings.join(crowded, "bucket", "left")

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        found = [item for members in pdf["members"]
                 for item in repeated_windows([(m["packed"], m["copies"]) for m in members], window).items()]
        return pd.DataFrame(found, columns=["packed", "offsets"])

    members = placed.filter("crowded is null").groupBy("bucket").agg(
        F.collect_list(F.struct("packed", "copies")).alias("members"))
    sorted_here = map_rows(members.select("members"), count, "packed string, offsets array<int>").select(
        *string_key("packed"), "offsets")

    # A crowded bucket is spread by its windows' own hashes; copies are summed before they travel.
    def spread(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = [(a, b, at, copies, xxhash.xxh64_intdigest(w) - 2**63, xxhash.xxh64_intdigest(w, 1) - 2**63)
                for a, b, packed, copies in zip(pdf["string_a"], pdf["string_b"], pdf["packed"], pdf["copies"])
                for at, w in enumerate(windows_in(packed, window))]
        return pd.DataFrame(rows, columns=["string_a", "string_b", "at", "copies", "window_a", "window_b"])

    crowd = placed.filter("crowded").select(*string_key("packed"), "packed", "copies")
    single = map_rows(crowd, spread, "string_a long, string_b long, at int, copies long, window_a long, window_b long")
    often = persist_table(single.groupBy("window_a", "window_b").agg(F.sum("copies").alias("n")).filter("n > 1")
                          .drop("n"), "repeated-windows")[0]
    counted = single.join(often, ["window_a", "window_b"]).groupBy("string_a", "string_b").agg(
        F.collect_list("at").alias("offsets"))
    return sorted_here.unionByName(counted)


def remove_repeats(df: DataFrame, key: str, text: str = "text", window: int = 35) -> DataFrame:
    """One row per input row: ``key``, ``n_words``, ``n_removed`` and ``kept``.

    Every word is removed that lies in a window of ``window`` words whose
    word sequence also starts elsewhere, in the same row or another; windows
    are judged on the input.  ``kept`` holds the other words, joined by one
    space.  Null and empty texts have no words; copies of a whole text, and
    repeated rows, lose all windows; texts shorter than a window lose
    nothing.  Other columns are not read.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = df.select(F.col(key).alias("row_key"), body.alias("body"), *text_key(F.col(text)))

    def runs(pdf: pd.DataFrame) -> pd.DataFrame:
        found = [packed_runs(words_of(body), window) for body in pdf["body"]]
        counts = [len(bucket) for bucket, *_ in found]
        parts = [np.concatenate(part) for part in zip(*found)] if found else [np.empty(0, np.int64)] * 4
        return pd.DataFrame({"bucket": parts[0], **{key: np.repeat(pdf[key].to_numpy(), counts) for key in KEYS},
                             "start": parts[1], "n": parts[2], "seen": parts[3]})

    # First only numbers travel: which minimisers occur in more than one place?
    placed = map_rows(rows.select(*KEYS, "body"), runs, "bucket long, key_a long, key_b long, start int, n int,"
                                                  " seen int")
    shared = persist_table(placed.groupBy("bucket").agg(F.sum("seen").alias("seen")).filter("seen > 1").select("bucket"), "minimisers")[0]
    wanted = placed.join(shared, "bucket").groupBy(*KEYS).agg(F.collect_set(F.struct("bucket", "start", "n")).alias("runs"))

    # Then the runs filed under those, once for each distinct text, with its number of copies.
    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        found = []
        for a, b, body, copies, spans in zip(pdf["key_a"], pdf["key_b"], pdf["body"], pdf["copies"], pdf["runs"]):
            words = words_of(body)
            found += [(a, b, s["start"], s["bucket"], " ".join(words[s["start"]:s["start"] + s["n"] + window - 1]), copies)
                      for s in spans]
        return pd.DataFrame(found, columns=[*KEYS, "start", "bucket", "packed", "copies"])

    texts = rows.groupBy(*KEYS).agg(F.first("body").alias("body"), F.count("*").alias("copies"))
    packed = persist_table(map_rows(texts.join(wanted, KEYS), pack, "key_a long, key_b long, start int, bucket long,"
                                    " packed string, copies long"), "packed-runs")[0]
    strings = persist_table(packed.groupBy("bucket", "packed").agg(F.sum("copies").alias("copies")), "strings")[0]
    offsets = persist_table(repeated_offsets(strings, window), "repeated-offsets")[0]
    found = packed.select(*KEYS, "start", *string_key("packed")).join(offsets, ["string_a", "string_b"])
    found = persist_table(found.groupBy(*KEYS).agg(F.collect_list(F.struct("start", "offsets")).alias("found")),
                          "repeats")[0]

    def cut(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row, body, spans in zip(pdf["row_key"], pdf["body"], pdf["found"]):
            words = words_of(body)
            if spans is None:
                out.append((row, len(words), 0, " ".join(words)))
                continue
            gone = np.zeros(len(words) + 1, np.int64)
            for span in spans:
                starts = span["start"] + np.asarray(span["offsets"])
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + window, -1)
            gone = np.cumsum(gone[:-1]) > 0
            out.append((row, len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone.tolist()) if not g)))
        return pd.DataFrame(out, columns=["row_key", "n_words", "n_removed", "kept"])

    kind = df.schema[key].dataType.simpleString()
    return map_rows(rows.join(found, KEYS, "left").select("row_key", "body", "found"), cut,
                    f"row_key {kind}, n_words long, n_removed long, kept string").withColumnRenamed("row_key", key)
