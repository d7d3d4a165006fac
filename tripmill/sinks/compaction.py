"""Compaction of the small files created by repeated appends to a table."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.lookups import join_lookup
from tripmill.sinks.table import Partition, Table
from tripmill.sources.tables import create_local_dataframe

TARGET_FILE_BYTES = 128 * 1024 * 1024

REPORT_SCHEMA = "partition array<string>, files_before bigint, bytes_before bigint, files_after bigint"


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact, in one job, only the partitions that have more files than their size requires.

    Returns the partition columns with ``files_before``, ``bytes_before`` and ``files_after``. The data is
    unchanged, and an interrupted compaction is completed by the next write to the table.
    """
    schema = table.recover()
    if schema is None:
        raise FileNotFoundError(f"No table at {table.path}")
    sizes_before = table.file_sizes()
    target_counts = {
        key: math.ceil(sum(sizes) / target_bytes) for key, sizes in sizes_before.items()
    }
    if to_compact := {
        key: count
        for key, count in target_counts.items()
        if count < len(sizes_before[key])
    }:
        replace(table, rebalance=False).rewrite(
            to_compact, _repartition_for_compaction(table, to_compact)
        )
    sizes_after = table.file_sizes() if to_compact else sizes_before
    stats = [
        (list(key), len(sizes), sum(sizes), len(sizes_after.get(key, ())))
        for key, sizes in sizes_before.items()
    ]
    report = create_local_dataframe(table.spark, stats, REPORT_SCHEMA)
    partition_values = (
        F.col("partition")[index].cast(schema[name].dataType).alias(name)
        for index, name in enumerate(table.partition_columns)
    )
    return report.select(*partition_values, *report.columns[1:])


def _repartition_for_compaction(
    table: Table, file_counts: Mapping[Partition, int]
) -> DataFrame:
    """Repartition the given partitions into one task per output file, keeping row order to preserve compression.

    Hashing each row's source position distributes duplicates evenly and is deterministic across task retries.
    """
    task_offsets = accumulate(file_counts.values(), initial=0)
    task_ranges = [
        (list(key), count, offset)
        for (key, count), offset in zip(file_counts.items(), task_offsets)
    ]
    task_ranges = create_local_dataframe(
        table.spark, task_ranges, "partition array<string>, files int, first_task int"
    )
    df = table.read(set(file_counts))
    indexed_df = df.withColumn(
        "_place", F.struct(F.xxhash64("_metadata.file_path"), "_metadata.row_index")
    )
    column_map = {"_files": "files", "_first": "first_task"}
    indexed_df = join_lookup(
        indexed_df, table.partition_name(), task_ranges, "partition", column_map
    )
    task_id = F.col("_first") + F.pmod(F.hash("_place"), F.col("_files"))
    repartitioned_df = indexed_df.repartitionById(sum(file_counts.values()), task_id)
    return repartitioned_df.sortWithinPartitions(
        *table.partition_columns, "_place"
    ).drop("_place", "_files", "_first")
