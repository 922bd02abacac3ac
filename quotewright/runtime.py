"""Helpers for Spark session setup, partitioning, shared scratch storage, checkpointing and caching."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from quotewright.sources.paths import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# About 100 MB as a hash table, assuming each row holds a key and at most one numeric value.
MAX_BROADCAST_ROWS = 1_000_000
MAX_PARALLEL_ACTIONS = 16
# Number of rows a task can hold in each of several consecutive sorts without spilling.
ROWS_PER_TASK = 250_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # One job run generates more classes than the default codegen cache holds, so every batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few hundred partition directories on the driver is faster than scheduling a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "quotewright") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, leaving master and sizing to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_width(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large stage."""
    # On a cluster, executors may still be starting, so use the configured shuffle partitions as a lower bound.
    min_partitions = (
        1 if _is_local(spark) else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(spark.sparkContext.defaultParallelism, min_partitions)


def repartition_for_parallelism(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a compute-heavy stage that Spark would under-parallelise based on its input size."""
    return frame.repartition(shuffle_width(frame.sparkSession), *keys)


def partition_by_size(frame: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition before window functions, scaling the partition count with ``n_rows`` to limit task size.

    ``n_rows`` is an upper bound on the row count. Spark sizes tasks by compressed shuffle bytes, which greatly
    underestimates the memory that consecutive sorts need.
    """
    if n_rows <= ROWS_PER_TASK:
        return frame.repartition(*keys)
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(cores * math.ceil(n_rows / (cores * ROWS_PER_TASK)), *keys)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a new temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder on storage that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quotewright-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{get_shared_dir(spark)}/quotewright-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it on exit."""
    path = new_scratch_dir(spark)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(frame.sparkSession))
    return frame.checkpoint()


def broadcast_if_small(frame: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small enough; otherwise let Spark pick the join strategy.

    ``max_rows`` is a known upper bound on the row count. Without it the DataFrame is counted, so it should already
    be cached or materialised.
    """
    n_rows = frame.count() if max_rows is None else max_rows
    return broadcast(frame) if n_rows <= MAX_BROADCAST_ROWS else frame


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` in memory or on disk within the context. Lost blocks are recomputed from lineage."""
    storage_level = frame.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Actions may only share DataFrames backed by files or checkpoints. For in-memory local relations, Spark evaluates
    expressions during planning, and some expressions are stateful and not thread-safe.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
