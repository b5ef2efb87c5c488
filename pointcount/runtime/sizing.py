"""Broadcast and parallelism heuristics based on plan statistics. No data is read."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIB = 1024 * 1024

# Applies to compressed file sizes, so it leaves headroom for the much larger decompressed data.
BROADCAST_LIMIT_BYTES = 4 * MIB

# The planner reports sizes of this magnitude when it has no statistics.
_UNKNOWN_BYTES = 2**55


def estimate_size_bytes(df: DataFrame) -> int | None:
    """Return the planner's size estimate (total file size for a scan), or None if unknown."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size if size < _UNKNOWN_BYTES else None


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is known to be small enough to broadcast."""
    size = estimate_size_bytes(df)
    return size is not None and size <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast limit.

    Otherwise, rely on a shuffle join, where adaptive query execution handles skewed keys.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate a task count for compute-heavy work, no lower than the default parallelism."""
    spark = df.sparkSession
    size = estimate_size_bytes(df)
    if size is None:
        num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        num_tasks = math.ceil(size / bytes_per_task)
    return max(num_tasks, spark.sparkContext.defaultParallelism)
