"""Spark session configuration and helpers for shared storage, checkpointing, partitioning and concurrency."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Tuning for these jobs. None of these settings affects results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description for listeners on every AQE update, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Static size estimates ignore exploded geometry, so only broadcast based on runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # One job generates more classes than the default codegen cache holds, and per-session class loaders double that.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds every change id, which is too much to keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def create_session_builder(app_name: str = "sitesieve") -> SparkSession.Builder:
    """Return a session builder configured with ``RECOMMENDED_SETTINGS``."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Falls back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="sitesieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_output_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/sitesieve-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and return the result with the aggregate metrics observed during the write."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed_df, observation.get


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return the result with its row count."""
    checkpointed_df, metrics = checkpoint_with_metrics(rows, rows_written=F.count("*"))
    return checkpointed_df, metrics["rows_written"]


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan or checkpoint if it has fewer partitions than cores. Large tables are not shuffled."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= num_cores
        else rows.repartition(num_cores, F.xxhash64(*keys))
    )


def spread_evenly(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of large values, such as shapes or files, across all cores.

    Always shuffles, because one Parquet row group of such values can take hours to process,
    regardless of how many splits the scan has.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(num_cores, rows.rdd.getNumPartitions()), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for small but compute-heavy stages that AQE would otherwise coalesce."""
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(configured_partitions)
        if configured_partitions
        else 2 * spark.sparkContext.defaultParallelism
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results. The first failure cancels the rest."""
    job_tag = f"sitesieve-{uuid.uuid4().hex}"

    def run_with_tag(action: Callable[[], Any]) -> Any:
        spark.sparkContext.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_with_tag), action)
            for action in actions
        ]
        done, pending = wait(futures, return_when=FIRST_EXCEPTION)
        while pending:
            spark.sparkContext.cancelJobsWithTag(job_tag)
            pending = wait(pending, timeout=0.1).not_done
    for future in done:
        future.result()
    return [future.result() for future in futures]
