"""Spark session setup, the shared scratch directory, and caching and checkpointing helpers."""

import gc
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Window functions and random forests cost far more per byte than AQE coalescing assumes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The indicator plan alone generates nearly enough classes to fill the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Py4J notifies the JVM of garbage-collected Python references about once per second.
RELEASE_DELAY_SECONDS = 2


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which only affect performance."""
    builder = SparkSession.builder.appName("fundgauge")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``; very large if it has no source files."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fundgauge-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block; lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def release_unused(spark: SparkSession) -> None:
    """Schedule a JVM garbage collection so Spark cleans up unreferenced shuffles and checkpoints.

    Spark only detects them when the driver JVM runs a GC, which may not happen for 30 minutes,
    so a long job would otherwise hold the disk space of all its steps at once.
    """
    gc.collect()
    timer = threading.Timer(RELEASE_DELAY_SECONDS, spark._jvm.System.gc)
    timer.daemon = True
    timer.start()


def run_in_parallel(
    spark: SparkSession, *jobs: Callable[[], Result], max_workers: int = 4
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Exceptions are raised only after all jobs finish, so none keeps writing in the background.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
