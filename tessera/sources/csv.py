"""Headed CSV files: typed reading with inference, and writing that reads back
to the same rows.

Reading follows the usual data-science convention: the first line is the
header, types are inferred, an empty field is missing, a doubled quote inside
a quoted field is a literal quote, and spaces around values are kept.
Writing uses the same quoting and keeps spaces, so a written table reads
back unchanged, except that an empty string, like a missing value, is an
empty field and reads back missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMON = {"header": "true", "quote": '"', "escape": '"',
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             line_breaks: bool = True) -> DataFrame:
    """Read headed CSV under ``path``; with no ``schema`` the types are inferred.

    Inference costs one extra pass over the files; pass a schema when the
    layout is known so the read is a single pass.  Fields may hold line
    breaks, so each file is read by one task; without ``line_breaks`` large
    files are split between tasks, but then no field may hold any.
    """
    reader = spark.read.options(**_COMMON, mode="PERMISSIVE", multiLine=str(line_breaks).lower())
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV part files under ``path``; the folder must be new."""
    df.write.options(**_COMMON).csv(path)
    return path
