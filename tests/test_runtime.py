"""Test checkpointing and parallel step execution."""

import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sitesieve.runtime import (
    checkpoint_with_count,
    run_in_parallel,
    checkpoint_with_metrics,
    get_shared_dir,
)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_checkpoint_collects_metrics_on_write(spark):
    checkpointed_df, metrics = checkpoint_with_metrics(
        spark.range(10), total=F.sum("id")
    )
    assert (checkpointed_df.count(), metrics) == (10, {"total": 45})
    assert checkpoint_with_count(spark.range(10).where("id < 0").distinct())[1] == 0


def test_run_in_parallel_preserves_result_order(spark):
    assert run_in_parallel(spark, spark.range(3).count, spark.range(5).count) == [3, 5]


def test_run_in_parallel_cancels_other_steps_on_first_failure(spark):
    def fail():
        raise KeyError("stopped on purpose")

    long_running_df = spark.range(10**15).agg(F.max(F.xxhash64("id")))
    start_time = time.monotonic()
    with pytest.raises(KeyError, match="on purpose"):
        run_in_parallel(spark, long_running_df.collect, fail)
    assert time.monotonic() - start_time < 60
