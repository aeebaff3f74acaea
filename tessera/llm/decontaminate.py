"""Benchmark passages in training texts, found in spite of changed words.

A spaced seed is a mask over neighbouring words of which some positions are
ignored: two passages that differ only there have the same hash.  Several
masks together leave few substitutions that hide a passage from all of them.
Each hit fixes how the two texts line up; the words around it are then
compared, and the best stretch counts if it is long and mostly equal.

A benchmark of bounded size travels with the tasks.  A larger one stays
distributed: its hashes are joined with those of the texts, and only texts
with a hit meet the items they may hold.  Either way the corpus is read once.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import map_rows, small_batches, text_key
from tessera.plans.common import persist_table

#: Seeds over 11 words that compare 7 of them; 0 marks an ignored word.
MASKS = ("11101010011", "11001011101", "10110110101", "11111110000")
#: Items with fewer words, such as names and single answers, count only where they fill whole lines.
LEAST_INSIDE = 5
#: Words of a benchmark that travels with the tasks; its index takes some 20 MB in each.
INDEX_WORDS = 200_000
#: Groups in which a text meets the items it may hold, if they are very many.
PARTS = 64
TOKEN = re.compile(r"[^\W_]+")
FOUND = "array<struct<item:{}, equal_words:int, first_word:int, last_word:int>>"


def tokens_of(text: str | None) -> list[str]:
    """Lower-case runs of letters and digits; other characters only separate."""
    return TOKEN.findall(text.lower()) if text else []


def masks_for(words: int) -> tuple[str, ...]:
    """The masks to find an item by; one shorter than a seed is compared whole."""
    return MASKS if words >= len(MASKS[0]) else ("1" * words,) if words else ()


def seeds(numbers: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the places where all words that a mask compares are known, not 0."""
    n = max(0, len(numbers) - len(mask) + 1)
    known, hashes = np.ones(n, bool), np.full(n, int(mask, 2), np.uint64)
    for i, compared in enumerate(mask):
        if compared == "1":
            part = numbers[i:i + n]
            known &= part > 0
            hashes = (hashes ^ part.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(31)
    starts = np.flatnonzero(known)
    return starts, hashes[starts]


def text_seeds(text: str, numbers: np.ndarray, masks: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The seeds of a text for every mask; those under LEAST_INSIDE words only where they fill whole lines."""
    edges = None
    for mask in masks:
        starts, hashes = seeds(numbers, mask)
        if len(mask) < LEAST_INSIDE and len(starts):
            if edges is None:
                edges = np.cumsum([0, *(len(tokens_of(line)) for line in text.split("\n"))])
            full = np.isin(starts, edges) & np.isin(starts + len(mask), edges)
            starts, hashes = starts[full], hashes[full]
        yield starts, hashes


def best_stretch(equal: np.ndarray, identity: float) -> tuple[int, int]:
    """The stretch with most equal words of those where their share is ``identity`` or more."""
    gains = np.round(np.concatenate([[0.0], np.cumsum(np.where(equal, 1 - identity, -identity))]), 9)
    # A stretch has the share if its gains do not fall from start to end; the earliest such start is best for an end.
    starts = np.searchsorted(-np.minimum.accumulate(gains), -gains)
    count = np.concatenate([[0], np.cumsum(equal)])
    end = int((count - count[starts]).argmax())
    start = int(starts[end])
    return start + int(equal[start:end].argmax()) if end > start else end, end


class SeedIndex:
    """Benchmark items as word numbers, with a sorted table of the hashes of all their seeds."""

    def __init__(self, items: list[tuple[object, str]], least_words: int, identity: float):
        self.least_words, self.identity = least_words, identity
        self.keys = [key for key, _ in items]
        self.words: dict[str, int] = {}
        self.items = [np.array([self.words.setdefault(w, len(self.words) + 1) for w in tokens_of(text)], np.int64)
                      for _, text in items]
        found = [(hashes, np.full(len(starts), i), starts) for i, item in enumerate(self.items)
                 for starts, hashes in (seeds(item, mask) for mask in masks_for(len(item)))]
        self.masks = sorted({mask for item in self.items for mask in masks_for(len(item))})
        hashes, owners, starts = (np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, int),) * 3
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners, self.starts = hashes[order], owners[order], starts[order]

    def overlaps(self, text: str | None) -> list[tuple[object, int, int, int]]:
        """(item, equal words, first and last word in the text) of every item that the text holds."""
        number = self.words.get
        tokens = tokens_of(text)
        numbers = np.fromiter((number(w, 0) for w in tokens), np.int64, len(tokens))
        lines: set[tuple[int, int]] = set()
        for starts, hashes in text_seeds(text or "", numbers, self.masks):
            first, last = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
            for hit in np.flatnonzero(last > first):
                lines |= {(int(self.owners[j]), int(starts[hit] - self.starts[j])) for j in range(first[hit], last[hit])}
        best: dict[int, tuple[int, int, int]] = {}
        for owner, shift in lines:
            item = self.items[owner]
            low, high = max(0, shift), min(len(numbers), shift + len(item))
            equal = numbers[low:high] == item[low - shift:high - shift]
            start, end = best_stretch(equal, self.identity)
            count = int(equal[start:end].sum())
            if count >= min(self.least_words, math.ceil(self.identity * len(item))):
                best[owner] = max(best.get(owner, (0, 0, 0)), (count, low + start, low + end - 1))
        return [(self.keys[owner], *found) for owner, found in sorted(best.items())]


def items_of(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    return benchmark.select(F.col(item).alias("item"), F.col(text).cast("string").alias("body")).filter("body is not null")


def small_index(items: DataFrame, least_words: int, identity: float) -> SeedIndex | None:
    """An index over all items, or None if they are too many for one task."""
    chars = items.agg(F.sum(F.length("body"))).first()[0] or 0
    if chars / 4 > INDEX_WORDS:
        return None
    return SeedIndex([(r["item"], r["body"]) for r in items.collect()], least_words, identity)


def overlaps_with(index: SeedIndex | None, kind: str, text: Column, *items: Column, least_words: int = 0,
                  identity: float = 0.0) -> Column:
    """What every text holds of the index, or without one of its own list of ``items``."""
    names = ("item", "equal_words", "first_word", "last_word")

    def listed(found: list) -> list[dict]:
        return [dict(zip(names, f)) for f in found]

    if index:
        @F.pandas_udf(FOUND.format(kind))
        def find(bodies: pd.Series) -> pd.Series:
            return pd.Series([listed(index.overlaps(body)) for body in bodies], dtype=object)
    else:
        @F.pandas_udf(FOUND.format(kind))
        def find(bodies: pd.Series, items: pd.Series) -> pd.Series:
            return pd.Series([listed(SeedIndex([(i["item"], i["body"]) for i in own], least_words, identity).overlaps(body))
                              for body, own in zip(bodies, items)], dtype=object)

    return find(text.cast("string"), *items)


def joined_overlaps(texts: DataFrame, items: DataFrame, kind: str, least_words: int, identity: float) -> DataFrame:
    """``key_a``, ``key_b`` and ``found`` for every distinct text of ``body`` that holds items, by a join of seed hashes."""
    def hashed(pdf: pd.DataFrame, masks: list[str] | None = None) -> pd.DataFrame:
        parts, numbers = [], {}
        for at, body in enumerate(pdf["body"]):
            words = tokens_of(body)
            row = np.fromiter((numbers.get(w) or numbers.setdefault(w, xxhash.xxh64_intdigest(w) >> 1 | 1) for w in words),
                              np.int64, len(words))
            # An item has its seeds wherever it stands; a text has short ones only where they fill lines.
            found = text_seeds(body, row, masks) if masks else (seeds(row, mask) for mask in masks_for(len(row)))
            hashes = np.unique(np.concatenate([np.empty(0, np.uint64), *(h for _, h in found)]))
            parts.append(pd.DataFrame({"at": at, "hash": hashes.view(np.int64)}))
        rows = pd.concat(parts) if parts else pd.DataFrame({"at": [], "hash": []}, dtype="int64")
        names = [c for c in pdf.columns if c != "body"]
        return pdf[names].iloc[rows["at"]].reset_index(drop=True).assign(hash=rows["hash"].to_numpy())

    named = items.select("item", *text_key(F.col("body")), "body").withColumnsRenamed({"key_a": "item_a", "key_b": "item_b"})
    words = F.udf(lambda body: min(len(tokens_of(body)), len(MASKS[0])), "int")
    lengths = [r[0] for r in named.select(words("body")).distinct().collect()]
    masks = sorted({mask for n in lengths for mask in masks_for(n)})
    if not masks:
        return texts.limit(0).select("key_a", "key_b", F.lit(None).cast(FOUND.format(kind)).alias("found"))
    wanted = map_rows(named.select("item_a", "item_b", "body"), hashed, "item_a long, item_b long, hash long")
    held = map_rows(texts.select("key_a", "key_b", "body"), lambda pdf: hashed(pdf, masks), "key_a long, key_b long, hash long")
    pairs = held.join(persist_table(wanted.distinct(), "seeds")[0], "hash").select("key_a", "key_b", "item_a", "item_b").distinct()
    own = persist_table(pairs.join(named, ["item_a", "item_b"]).groupBy(
        "key_a", "key_b", F.pmod("item_a", F.lit(PARTS)).alias("part")).agg(
        F.collect_list(F.struct("item", "body")).alias("items")), "possible-items")[0]
    found = small_batches(texts.select("key_a", "key_b", "body").join(own, ["key_a", "key_b"])).select(
        "key_a", "key_b", F.explode(overlaps_with(None, kind, F.col("body"), F.col("items"), least_words=least_words,
                                                  identity=identity)).alias("found"))
    # Copies of a text find the same; one of them is enough.
    return persist_table(found.distinct().groupBy("key_a", "key_b").agg(F.collect_list("found").alias("found")), "leaks")[0]


def find_leaks(df: DataFrame, key: str, benchmark: DataFrame, item: str = "item_id", text: str = "text",
               item_text: str = "text", least_words: int = 13, identity: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that it holds: ``key``, ``item``,
    ``equal_words``, ``first_word`` and ``last_word`` of the longest match.

    A document holds an item if some stretch lines up with ``least_words``
    equal words or more (for shorter items the share ``identity`` of theirs),
    and at least ``identity`` of the stretch's words are equal.  Items of
    fewer words than a seed (11) must be there word for word, those of fewer
    than 5 words as whole lines.  Case and punctuation do not count.  Null
    and empty texts hold nothing, items without a word are held by none,
    repeated rows each get their rows, and other columns are not read.
    """
    kind, items = benchmark.schema[item].dataType.simpleString(), items_of(benchmark, item, item_text)
    rows = df.select(F.col(key).alias("row_key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("body"))
    if index := small_index(items, least_words, identity):
        found = small_batches(rows).select("row_key", F.explode(overlaps_with(index, kind, F.col("body"))).alias("found"))
    else:
        texts = rows.select("row_key", *text_key(F.col("body")), "body")
        found = texts.join(joined_overlaps(texts, items, kind, least_words, identity), ["key_a", "key_b"]).select(
            "row_key", F.explode("found").alias("found"))
    return found.select(
        F.col("row_key").alias(key), F.col("found.item").alias(item), "found.equal_words", "found.first_word",
        "found.last_word")


def remove_leaks(df: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text",
                 item_text: str = "text", least_words: int = 13, identity: float = 0.8) -> DataFrame:
    """The rows of ``df``, with all columns, that hold no benchmark item; see ``find_leaks``."""
    kind, items = benchmark.schema[item].dataType.simpleString(), items_of(benchmark, item, item_text)
    if index := small_index(items, least_words, identity):
        return small_batches(df).filter(F.size(overlaps_with(index, kind, F.col(text))) == 0)
    texts = df.select(*text_key(F.col(text)), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("body"))
    leaks = joined_overlaps(texts, items, kind, least_words, identity)
    key_a, key_b = text_key(df[text])
    return df.join(leaks, (key_a == leaks["key_a"]) & (key_b == leaks["key_b"]), "left_anti")
