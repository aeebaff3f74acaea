"""Removal of line runs that an earlier document, or earlier line, already holds.

All documents form one sequence of line ids.  Its suffixes are sorted by
prefix doubling: the rank of 2k lines is that of the pair of ranks of their
halves, so each round is a join and a distributed sort of the distinct pairs.
Suffixes that agree on a run lie side by side, an interval of the suffix
array with a common prefix of that length.  The earliest of them keeps the
run, the others lose it.  Compared are the shortest runs worth removing that
start at a line and those that end at one; they add up to the maximal repeats.

Suffixes are sorted only as deep as a run needs to be worth removing, and
lines that occur once drop out at the start.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.text import WORD, map_rows, text_key
from tessera.plans.common import persist_table

DOC = ["key_a", "key_b"]


def ranks(found: DataFrame, parts: list[str]) -> DataFrame:
    """Dense ``rank`` of every distinct row of ``parts`` that occurs twice or more, in their sort order.

    Each task ranks its own range; the ranges' sizes, one number a task, are
    summed up to offsets.
    """
    often = found.groupBy(*parts).count().filter("count > 1").drop("count")
    ranges = persist_table(often.repartitionByRange(*parts).withColumn("range", F.spark_partition_id()), "ranges")[0]
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("range").orderBy(*parts))
    ranked = ranges.withColumn("inside", inside).join(offsets, "range")
    return persist_table(ranked.select(*parts, (F.col("offset") + F.col("inside")).alias("rank")), "ranks")[0]


def run_lengths(lines: list[str], least_chars: int) -> list[tuple[int, int]]:
    """For every line, the fewest and the most lines of the runs to compare from it on; zeros if there are none.

    These are the runs of ``least_chars`` characters that have fewer without
    their last line, or without their first.  The latter reach the short lines
    at the end of a repeat.
    """
    found, end, chars = [], 0, 0
    for start, line in enumerate(lines):
        while chars < least_chars and end < len(lines):
            chars += len(lines[end])
            end += 1
        found.append(end - start if chars >= least_chars else 0)
        chars -= len(line)
    # Without its first line, a run is too short until it holds the next line's shortest run.
    following = [*found[1:], 0]
    return [(n, max(n, after or len(lines) - at)) if n else (0, 0) for at, (n, after) in enumerate(zip(found, following))]


def later_runs(rows: DataFrame, least_chars: int) -> DataFrame:
    """``line`` and ``lines`` of every run of ``least_chars`` characters that also starts earlier.

    ``rows`` has ``row_key``, ``body`` and the columns of DOC.  Lines count
    from 0, those of white space left out.
    """
    def number(pdf: pd.DataFrame) -> pd.DataFrame:
        found = []
        for row, a, b, body in zip(pdf["row_key"], pdf["key_a"], pdf["key_b"], pdf["body"]):
            lines = [line for line in body.split("\n") if WORD.search(line)]
            found += [(row, a, b, at, *n, xxhash.xxh64_intdigest(line) - 2**63, xxhash.xxh64_intdigest(line, 1) - 2**63)
                      for at, (line, n) in enumerate(zip(lines, run_lengths(lines, least_chars)))]
        return pd.DataFrame(found, columns=["row_key", *DOC, "line", "fewest", "most", "id_a", "id_b"])

    kind = rows.schema["row_key"].dataType.simpleString()
    lines = map_rows(rows.select("row_key", *DOC, "body"), number,
                     f"row_key {kind}, key_a long, key_b long, line int, fewest int, most int, id_a long, id_b long")
    suffixes = lines.join(ranks(lines, ["id_a", "id_b"]), ["id_a", "id_b"]).drop("id_a", "id_b").distinct()
    suffixes = persist_table(suffixes, "suffixes")[0]

    longest = suffixes.agg(F.max("most")).first()[0] or 0
    parts, size = [], 1
    while size <= longest:
        # A run is named by the ranks of its first and of its last `size` lines.
        heads = suffixes.filter((F.col("most") >= size) & (F.col("fewest") < 2 * size))
        lengths = F.sequence(F.greatest("fewest", F.lit(size)), F.least("most", F.lit(2 * size - 1)))
        heads = heads.select("row_key", *DOC, "line", "rank", F.explode(lengths).alias("lines"))
        tails = suffixes.select(*DOC, F.col("line").alias("end"), F.col("rank").alias("tail"))
        parts.append(heads.withColumn("end", F.col("line") + F.col("lines") - size).join(tails, [*DOC, "end"]).drop("end"))
        size *= 2
        if size <= longest:
            halves = suffixes.select(*DOC, (F.col("line") - size // 2).alias("line"), F.col("rank").alias("second"))
            pairs = persist_table(suffixes.withColumnRenamed("rank", "first").join(halves, [*DOC, "line"]), "pairs")[0]
            deeper = ranks(pairs, ["first", "second"])
            suffixes = persist_table(pairs.join(deeper, ["first", "second"]).drop("first", "second"), "suffixes")[0]
    if not parts:
        return suffixes.select(*DOC, "line", F.col("most").alias("lines"))
    runs = persist_table(reduce(DataFrame.unionByName, parts), "runs")[0]
    name, place = ["lines", "rank", "tail"], F.struct("row_key", *DOC, "line")
    firsts = runs.groupBy(*name).agg(F.min(place).alias("earliest"), F.count("*").alias("n")).filter("n > 1").drop("n")
    firsts = persist_table(firsts, "first-runs")[0]
    return runs.join(firsts, name).filter(~place.eqNullSafe(F.col("earliest"))).select(*DOC, "line", "lines")


def remove_repeated_lines(df: DataFrame, key: str, text: str = "text", least_chars: int = 30) -> DataFrame:
    """All columns of ``df``, with line runs gone that start earlier in the corpus.

    A run is any stretch of whole lines with ``least_chars`` characters or
    more; its earliest copy, by ``key`` and then line, stays.  Two columns are
    added, replacing any of the same name: ``lines_removed`` and
    ``lines_left``, which count lines that hold more than white space.  Lines
    of white space stay where they are.  Null and empty texts are returned as
    they are; a null key comes before all others; rows that agree on key and
    text are one document and keep the same lines.
    """
    names = [c for c in df.columns if c not in ("lines_removed", "lines_left")]
    docs = df.select(F.struct(*names).alias("row"), F.col(key).alias("row_key"),
                     F.coalesce(F.col(text).cast("string"), F.lit("")).alias("body"), *text_key(F.col(text), F.col(key)))
    gone = later_runs(docs, least_chars).groupBy(*DOC).agg(F.collect_list(F.struct("line", "lines")).alias("gone"))
    gone = persist_table(gone, "repeated-lines")[0]

    @F.pandas_udf("text string, lines_removed long, lines_left long")
    def cut(bodies: pd.Series, gone: pd.Series) -> pd.DataFrame:
        out = []
        for body, runs in zip(bodies, gone):
            drop = {at for r in (runs if runs is not None else ()) for at in range(r["line"], r["line"] + r["lines"])}
            kept, seen = [], 0
            for line in body.split("\n"):
                full = WORD.search(line) is not None
                if not (full and seen in drop):
                    kept.append(line)
                seen += full
            out.append(("\n".join(kept), len(drop), seen - len(drop)))
        return pd.DataFrame(out, columns=["text", "lines_removed", "lines_left"])

    body = F.coalesce(F.col("row")[text].cast("string"), F.lit(""))
    done = docs.drop("body").join(gone, DOC, "left").select("row", cut(body, "gone").alias("cut"))
    whole = F.when(F.col("row")[text].isNotNull(), F.col("cut.text")).alias(text)
    return done.select(*(whole if c == text else F.col("row")[c].alias(c) for c in names),
                       "cut.lines_removed", "cut.lines_left")
