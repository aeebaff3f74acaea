"""Whitespace-separated numeric text split over several lines per record.

Input is one row per text line (file id, line number, line).  Each record
spans ``lines_per_record`` consecutive lines after a fixed preamble; lines
are trimmed, split on runs of white space and each field becomes a double
(NULL when it does not parse).  Records are rebuilt with one grouped
aggregate on (file, record number) - at most ``lines_per_record`` rows per
group, so no task ever sees more than one record at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import split_whitespace


def read_line_table(spark, path: str, file_col: str = "file_id") -> DataFrame:
    """Text files under ``path`` as (file, line_no, line) rows, one file per task.

    ``wholetext`` keeps each file in one row so line numbers are exact; the
    files are read in parallel across tasks.
    """
    raw = spark.read.option("wholetext", "true").text(path) \
        .withColumn(file_col, F.input_file_name())
    return raw.select(file_col, F.posexplode(F.split("value", "\n")).alias("pos", "line")) \
        .select(file_col, (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def records_from_lines(lines: DataFrame, fields_per_line: Sequence[Sequence[str]], skip: int,
                       file_col: str = "file_id", line_no: str = "line_no", line: str = "line",
                       record_col: str = "record_no") -> DataFrame:
    """One row per (file, record) with the named double fields; short lines pad with NULL."""
    per = len(fields_per_line)
    body = lines.where(F.col(line_no) > skip).select(
        file_col,
        (F.floor((F.col(line_no) - skip - 1) / per) + 1).cast("long").alias(record_col),
        ((F.col(line_no) - skip - 1) % per).cast("int").alias("_part"),
        F.col(line))
    grouped = body.groupBy(file_col, record_col).agg(
        *[F.max(F.when(F.col("_part") == i, F.col(line))).alias(f"_l{i}") for i in range(per)])
    cols = []
    for i, names in enumerate(fields_per_line):
        parts = split_whitespace(F.col(f"_l{i}"))
        for j, name in enumerate(names):
            cols.append(F.try_element_at(parts, F.lit(j + 1)).try_cast("double").alias(name))
    return grouped.select(file_col, record_col, *cols)
