"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs rely on: UTC wall clock, ANSI semantics, adaptive execution
#: with skew-join splitting (one merchant may hold a large share of all rows).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "payflow",
                  shuffle_partitions: int | None = None,
                  local_memory: str = "12g") -> SparkSession:
    """Create or reuse a session with ``SESSION_CONF`` applied.

    In local mode the driver JVM runs every task, so it gets ``local_memory``
    of heap (on a cluster, executor memory is the cluster's setting).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", local_memory)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if spark.sparkContext.master.startswith("local") or spark.conf.get("spark.checkpoint.dir", None):
        checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set, since executors need a folder they all see.
    Only a local-mode session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="payflow-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the checkpoint folder for one run's outputs."""
    root = checkpoint_dir(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def share_listing(spark: SparkSession) -> None:
    """Let each task list many folders: by default every folder of a landing gets a task of its own."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > tasks:
        spark.conf.set(LISTING_TASKS, str(tasks))
