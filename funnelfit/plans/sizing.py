"""Estimate data sizes and partition counts without triggering a Spark job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Parquet data expands about 10x in memory, and each sort or aggregation in a task holds a copy.
KEYED_BYTES_SETTING = "spark.funnelfit.keyedTaskBytes"
DEFAULT_KEYED_BYTES = 2 * 2**20

MAX_CACHED_BYTES_PER_TASK = 8 * 2**20

_MAX_BYTES_PER_TASK = 32 * 2**20
_MAX_TASKS = 2**20
_UNKNOWN_BYTES = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses for broadcast joins. Unknown sizes are overestimated."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def plan_fingerprint(df: DataFrame) -> tuple[int, int]:
    """Return a fingerprint shared by equivalent query plans over inputs of the same size."""
    return df._jdf.queryExecution().optimizedPlan().semanticHash(), estimate_size_bytes(
        df
    )


def max_useful_tasks(df: DataFrame, min_task_bytes: int = 1) -> int:
    """Return the maximum useful task count, using all cores once each gets ``min_task_bytes``."""
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        1,
        min(num_cores, size_bytes // min_task_bytes),
        math.ceil(size_bytes / _MAX_BYTES_PER_TASK),
    )
    return min(num_tasks, _MAX_TASKS)


def num_shuffle_partitions(df: DataFrame, min_task_bytes: int = 1) -> int:
    """Return the number of shuffle partitions to use for ``df``.

    The estimate is unbounded for unknown sizes, so the result is capped at the session's shuffle
    partition count or default parallelism, whichever is larger.
    """
    spark = df.sparkSession
    configured_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured_partitions = int(
        configured_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return min(
        max_useful_tasks(df, min_task_bytes),
        max(configured_partitions, spark.sparkContext.defaultParallelism),
    )


def _num_partitions_for_size(df: DataFrame, max_task_bytes: int) -> int:
    """Return the partition count for at most ``max_task_bytes`` each, or 0 if the size is unknown.

    Spark estimates a join as the product of its input sizes, so the estimate is capped at the total
    size of the source tables.
    """
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_bytes = sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )
    if source_bytes >= _UNKNOWN_BYTES:
        return 0
    return min(
        math.ceil(min(estimate_size_bytes(df), source_bytes) / max_task_bytes),
        _MAX_TASKS,
    )


def num_keyed_partitions(df: DataFrame) -> int:
    """Return the partition count for per-key operations, or 0 if the input size is unknown."""
    max_task_bytes = df.sparkSession.conf.get(
        KEYED_BYTES_SETTING, str(DEFAULT_KEYED_BYTES)
    )
    return _num_partitions_for_size(df, int(max_task_bytes))


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the input to bound partition size.

    Spark sizes partitions by compressed bytes, regardless of the work each task does. That default
    is used only when the input is small or its size is unknown.
    """
    num_partitions = num_keyed_partitions(df)
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(key)
    return df.repartition(num_partitions, key)


def num_cache_partitions(df: DataFrame, min_task_bytes: int = 1) -> int:
    """Return a partition count for multi-pass caching, with bounded sizes and full task waves."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(
        _num_partitions_for_size(df, MAX_CACHED_BYTES_PER_TASK) / num_cores
    )
    return (
        num_waves * num_cores
        if num_waves > 1
        else num_shuffle_partitions(df, min_task_bytes)
    )
