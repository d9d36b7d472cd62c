"""Spark session setup and helpers for materializing intermediate results on shared storage."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from histore.sources.files import FileSystem

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when runtime partition sizes are within this limit, to avoid sorting long join keys.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keys are shuffled in compact form and hashed afterwards, so even a small partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The default codec does not compress hex hashes. zstd halves the shuffle size for the same CPU time.
    "spark.io.compression.codec": "zstd",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every load runs the same few hundred stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # A partitioned table has a few hundred directories, too few to justify a distributed listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession tuned for warehouse loads. The tuning does not affect results.

    If ``master`` is omitted, ``spark-submit`` sets it. Only ``settings`` can override `SESSION_DEFAULTS`.
    """
    builder = SparkSession.builder.appName("histore").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run ``tasks`` concurrently and return their results. Their Spark jobs inherit the caller's job group."""
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` across all shuffle partitions, for stages that are compute-heavy for their input size."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory in ``spark.checkpoint.dir``, setting it as the checkpoint directory if none is set.

    Only a local session may omit the setting; it then falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="histore-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_work_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    parent = ensure_checkpoint_dir(spark)
    return FileSystem(spark, parent).new_temporary_folder(parent, prefix)


def scratch_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Like `create_work_dir`, but delete the directory when the ``with`` block exits."""
    parent = ensure_checkpoint_dir(spark)
    return FileSystem(spark, parent).scratch_folder(parent, prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, so that executor loss cannot change them through recomputation."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, path: str) -> DataFrame:
    """Truncate lineage by writing ``rows`` to Parquet and reading them back.

    Iterative algorithms use this instead of `checkpoint`, which inherits the original plan's size estimate:
    every self-join squares that estimate, until query planning takes longer than execution.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
