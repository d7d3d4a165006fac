"""Deduplication by key and duplicate key detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``. Null keys compare equal.

    Spark plans this as a window group limit that also runs before the shuffle, so each input task
    emits at most one row per key, and even a hot key with a third of all rows causes no task skew.
    Sorting is fastest with the most selective key first.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def dedup_keep_latest(
    df: DataFrame, keys: Sequence[str], loaded_at: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Keep the most recently loaded row per key, breaking ties by ``tiebreakers`` ascending, nulls last."""
    return dedup_keep_first(
        df, keys, [F.desc_nulls_last(loaded_at), *map(F.asc_nulls_last, tiebreakers)]
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the keys that occur in more than one row, with ``row_count`` and any additional aggregates."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"), *aggregates)
        .filter(F.col("row_count") > 1)
    )
