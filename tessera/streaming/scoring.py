"""Score new rows with a fitted model as files arrive.

Fitted feature steps in this library are projections with literal lookups
and MLlib models are row-wise transformers, so the same ``transform`` that
scores a batch table also scores a streaming frame.  The stream reads
parquet files with a declared schema, scores each micro-batch and appends
to a parquet sink; the checkpoint folder records which files were done, so a
restarted query (or one that lost an executor) neither skips nor repeats a
file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def score_file_stream(spark: SparkSession, source: str, schema: StructType,
                      score: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Run ``score`` over parquet files arriving at ``source`` and append the result to ``sink``.

    With ``once`` the query processes every file present now (in micro-batches
    of at most ``max_files_per_trigger`` files) and stops; otherwise it keeps
    running and the caller owns the returned query's lifetime.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    scored = score(reader.parquet(source))
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination()
    return query
