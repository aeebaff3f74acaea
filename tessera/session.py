"""Spark session helpers shared by jobs, tests and command-line use."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and the UI off.

    On a cluster the master and most settings come from ``spark-submit``;
    here we only set what the jobs rely on: AQE (runtime partition
    coalescing, skew-join splitting, broadcast conversion from measured
    sizes), UTC session time and Arrow for pandas interop.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # In local mode the driver JVM is the whole cluster.
            builder = builder.config("spark.driver.memory", driver_memory or "8g")
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and cut lineage there.  A cluster names
    this folder; only when it is unset in local mode (a laptop or a test run)
    do we make a fresh local one and register it.
    """
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return conf
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    path = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the shared folder for one job's output."""
    base = shared_dir(spark)
    stamp = f"{name}-{os.getpid()}-{os.urandom(4).hex()}"
    return base.rstrip("/") + "/" + stamp
