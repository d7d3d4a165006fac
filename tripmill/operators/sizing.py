"""Physical plan hints based on data size. They affect performance only, never results."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024


def _estimate_size_bytes(plan: JavaObject) -> int:
    """Return the optimiser's size estimate, which is based on file sizes for file-backed data."""
    return int(str(plan.stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is at most ``limit`` bytes.

    Larger inputs fall back to a shuffle join, where adaptive query execution (AQE) handles skewed keys.
    """
    return (
        F.broadcast(df)
        if _estimate_size_bytes(df._jdf.queryExecution().optimizedPlan()) <= limit
        else df
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame before joining it to a potentially skewed one.

    AQE splits skewed partitions only if both join sides come directly from a shuffle. Without
    this hint the join would reuse the aggregate's partitioning, sending all rows of a hot key to one task.
    """
    return aggregated_df.hint("rebalance")
