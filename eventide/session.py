"""Spark session settings and shared work folders for eventide jobs."""

from __future__ import annotations

import gc
import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings every eventide session uses: UTC day boundaries, adaptive execution
# (runtime broadcast choice from measured sizes, skew-join splitting, partition
# coalescing) and Arrow transfer for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

# Bytes handed to a Python worker at once: Spark's own choice, of which a task may hold several, and ours for texts.
SPARK_BATCH_BYTES, TEXT_BATCH_BYTES = "67108864b", "4194304b"


def build_session(app_name: str = "eventide", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with eventide's settings; ``conf`` overrides or adds settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Render and read timestamps in UTC, the zone of all event-log times."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in small batches, which take less memory, unless the session has a limit of its own."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name) == SPARK_BATCH_BYTES:
        spark.conf.set(name, TEXT_BATCH_BYTES)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  A
    local-mode session without one gets a fresh folder of its own; on a cluster
    the setting is required, since a machine-local folder is not shared.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="eventide-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base.rstrip("/")


# Job folders made by this process, the only ones it may delete from.
_made: set[str] = set()


def made_here(path: str) -> bool:
    """Whether ``path`` lies in a job folder that this process made."""
    return any(path == folder or path.startswith(folder + "/") for folder in _made)


def made_folders() -> set[str]:
    """The job folders that this process made and has not deleted."""
    return set(_made)


def delete_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process made through ``job_dir``, or a part of it; others raise ``ValueError``."""
    if not made_here(path) or ".." in path:
        raise ValueError(f"{path} was not made here")
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
    _made.discard(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished queries now.

    It does so once their plans are collected as garbage, which a driver with free memory puts off.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def run_together(*steps: Callable[[], object]) -> None:
    """Run ``steps`` that do not need each other at the same time, so that small Spark jobs do not wait in line.

    Returns when all have ended; the first error is raised then.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(step)) for step in steps]
    for step in running:
        step.result()


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one job run under the shared folder."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    _made.add(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: what is used twice is computed once."""
    path = f"{job_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
