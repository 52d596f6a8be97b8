"""Spark session defaults and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: UTC clock and adaptive execution
# (runtime coalescing and skew-join splitting).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Arrow batches handed to the page scanner hold whole pages (up to a few
    # hundred KB each); cap the bytes per batch, as Python holds several copies of it.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # The typed tables repeat their texts, so Parquet holds them in a fortieth of
    # the memory that a sort of their rows takes: read them in small pieces.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    # A table has a folder for each run.  Listing one takes far less than starting a
    # task, so let a task list many of them.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # HotSpot leaves longer methods uncompiled, and typing a feed's columns gives one:
    # let Spark cut it up instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(app_name: str = "vitalframe", master: str | None = None, **conf: str) -> SparkSession:
    """Create or get a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for k, v in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs need to an existing session."""
    for k, v in SESSION_DEFAULTS.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            pass


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without one
    gets a fresh folder of its own; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="vitalframe-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_workspace(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared folder for one job's tables."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: computed once, safe from lost executors, columns prunable."""
    path = os.path.join(new_workspace(df.sparkSession, label), "table")
    if partition_by:
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(path)
    else:
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
