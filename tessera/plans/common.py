"""Small shared pieces for the jobs: table loading and persisted outputs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.session import fresh_subdir
from tessera.sources.tables import read_table


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def persist_table(df: DataFrame, name: str, path: str | None = None) -> tuple[DataFrame, str]:
    """Write ``df`` as parquet (to ``path`` or a fresh folder under the shared
    folder) and return the re-read table with its location.

    A table that is already at ``path`` is left alone, which is an error.
    """
    spark = df.sparkSession
    target = path or fresh_subdir(spark, name)
    df.write.parquet(target)
    return spark.read.schema(df.schema).parquet(target), target


def save_run(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Write ``df`` to ``path`` as the newest run of a job and read it back.

    Runs lie side by side in ``run=`` folders and nothing is deleted; readers
    take the newest (``latest_run``), so a rerun replaces the output as a whole.
    """
    run = time.time_ns()
    df.withColumn("run", F.lit(run)).write.partitionBy("run").mode("append").format(fmt).options(**options).save(path)
    return latest_run(df.sparkSession, path, df.schema, fmt, **options)


def latest_run(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options: str) -> DataFrame:
    """The rows that the newest run of a job wrote to ``path``."""
    saved = spark.read.schema(StructType([*schema.fields, StructField("run", LongType())])).format(fmt).options(
        **options).load(path)
    return saved.where(F.col("run") == saved.agg(F.max("run")).first()[0]).drop("run")
