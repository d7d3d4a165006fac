"""Strategies for reloaded files: upsert by trip, replace by file, or diff against the previous load."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill import files
from tripmill.operators.columns import filter_not_null
from tripmill.operators.dedup import dedup_keep_first
from tripmill.operators.sizing import broadcast_if_small
from tripmill.plans.landing import (
    MEASURE_COLUMNS,
    REQUIRED_COLUMNS,
    normalize_landed_trips,
)
from tripmill.scratch import checkpoint_to_parquet
from tripmill.sinks.merges import delete_insert, merge
from tripmill.sinks.table import Table, TimePartition

RESTATED_KEY = ("taxi_type", "vendor_id", "pickup_datetime", "pickup_location_id")
RESTATED_VALUES = ("dropoff_datetime", "payment_type", "fare_amount", "total_amount")


def apply_new_loads(
    landing_df: DataFrame, table: Table, apply_load: Callable[[DataFrame], None]
) -> None:
    """Call ``apply_load`` for each load not yet applied to ``table``, oldest first, including late-arriving loads.

    The ``<table>.loads`` state file records the timestamp and row count of each applied load, one entry
    per landing run. A load is reapplied if its row count has changed or it was interrupted.
    """
    state_path = f"{table.path}.loads"
    applied_counts = (
        files.read_state(table.spark, state_path) if table.partitions() else {}
    )
    load_counts_df = (
        landing_df.groupBy("extracted_at")
        .count()
        .select(F.col("extracted_at").cast("string"), "count")
    )
    for load_time, row_count in sorted(load_counts_df.collect()):
        if applied_counts.get(load_time) != row_count:
            apply_load(
                landing_df.filter(
                    F.col("extracted_at") == F.lit(load_time).cast("timestamp_ntz")
                )
            )
            applied_counts[load_time] = row_count
            files.write_state(table.spark, state_path, applied_counts)


def restated_trips_table(spark: SparkSession, path: str) -> Table:
    """Return the trip-grain table for :func:`upsert_loads`. An outlier pickup rewrites only one daily partition."""
    return Table(
        spark, path, by_time=TimePartition("pickup_day", "pickup_datetime", "day")
    )


def deduplicate_restated_trips(load_df: DataFrame) -> DataFrame:
    """Deduplicate a load by trip, preferring the earliest drop-off, then highest total, then lowest other values."""
    trips_df = normalize_landed_trips(load_df).withColumnsRenamed(
        {"vendorid": "vendor_id", "pulocationid": "pickup_location_id"}
    )
    order_by = [
        F.asc_nulls_last("dropoff_datetime"),
        F.desc_nulls_last("total_amount"),
        F.asc_nulls_last("payment_type"),
        F.asc_nulls_last("fare_amount"),
    ]
    return dedup_keep_first(
        filter_not_null(trips_df, RESTATED_KEY), RESTATED_KEY, order_by
    ).select(
        *RESTATED_KEY,
        *RESTATED_VALUES,
        F.col("extracted_at").alias("first_loaded_at"),
        F.col("extracted_at").alias("last_loaded_at"),
    )


def upsert_loads(table: Table, landing_df: DataFrame) -> None:
    """Upsert each new load in order: insert new trips and update existing ones unless the stored version is newer."""

    def merge_trips(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("arrived", F.lit(False)).unionByName(
            incoming_df.withColumn("arrived", F.lit(True))
        )
        trips_df = combined_df.groupBy(*RESTATED_KEY).agg(
            F.max(F.struct("last_loaded_at", "arrived", *RESTATED_VALUES)).alias(
                "latest"
            ),
            F.min("first_loaded_at").alias("first_loaded_at"),
        )
        return trips_df.select(*RESTATED_KEY, "first_loaded_at", "latest.*").drop(
            "arrived"
        )

    table.prepare(deduplicate_restated_trips(landing_df))
    apply_new_loads(
        landing_df,
        table,
        lambda load_df: merge(table, deduplicate_restated_trips(load_df), merge_trips),
    )


def latest_files_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for :func:`replace_reloaded_files`, partitioned by source file."""
    return Table(spark, path, partition_by=["source_key"], rebalance=False)


def replace_reloaded_files(table: Table, landing_df: DataFrame) -> None:
    """Apply each new load in order, replacing the rows of its source files unless the stored version is newer.

    Rows from other source files are left unchanged.
    """

    def add_source_key(df: DataFrame) -> DataFrame:
        # Hash the URL: it may be too long for a directory name, and some file systems are case-insensitive.
        return normalize_landed_trips(df).withColumn("source_key", F.md5("source_url"))

    def apply_load(load_df: DataFrame) -> None:
        incoming_df = add_source_key(load_df)
        stored_versions_df = table.read(table.partitions_of(incoming_df)).select(
            "source_key", "extracted_at"
        )
        newer_versions_df = stored_versions_df.filter(
            F.col("extracted_at") > load_df.agg(F.max("extracted_at")).scalar()
        )
        superseded_keys = [key for (key,) in table.partitions_of(newer_versions_df)]
        delete_insert(
            table,
            incoming_df.filter(~F.col("source_key").isin(superseded_keys)),
            ["source_key"],
        )

    table.prepare(add_source_key(landing_df))
    apply_new_loads(landing_df, table, apply_load)


def diff_reloads(landing_df: DataFrame) -> DataFrame:
    """Diff each load of a file against its previous load, treating both as multisets of rows.

    Each row is counted on the new side of its own load's diff and on the old side of the next
    load's, so all diffs share one shuffle, and files loaded only once aren't shuffled.
    """
    file_window = Window.partitionBy("source_url").orderBy("extracted_at")

    def build_diff_side(old_column: str, new_column: str) -> Column:
        is_new = F.lit(new_column == "extracted_at")
        return F.struct(
            F.col(old_column).alias("old_load"),
            F.col(new_column).alias("new_load"),
            is_new.alias("is_new"),
        )

    diff_sides_df = checkpoint_to_parquet(
        landing_df.select("source_url", "extracted_at")
        .distinct()
        .withColumn("previous_load", F.lag("extracted_at").over(file_window))
        .withColumn("next_load", F.lead("extracted_at").over(file_window))
        .select(
            "source_url",
            "extracted_at",
            F.inline(
                F.array(
                    build_diff_side("previous_load", "extracted_at"),
                    build_diff_side("extracted_at", "next_load"),
                )
            ),
        )
        .dropna()
    )
    diff_keys = ["source_url", "new_load", "old_load"]
    row_counts_df = (
        normalize_landed_trips(landing_df)
        .join(broadcast_if_small(diff_sides_df), ["source_url", "extracted_at"])
        .groupBy(*diff_keys, *REQUIRED_COLUMNS, *MEASURE_COLUMNS)
        .agg(
            F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("old")
        )
    )
    unchanged_count = F.least("new", "old")
    return (
        row_counts_df.groupBy(*diff_keys)
        .agg(
            F.sum(unchanged_count).alias("unchanged_rows"),
            F.sum(F.col("new") - unchanged_count).alias("added_rows"),
            F.sum(F.col("old") - unchanged_count).alias("removed_rows"),
        )
        .withColumnsRenamed(
            {"new_load": "extracted_at", "old_load": "previous_extracted_at"}
        )
    )
