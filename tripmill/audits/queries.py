"""Audit entry points with default settings. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmill.audits import csv_files, losses, raw_values, repeats
from tripmill.operators.summaries import preview
from tripmill.plans.trips import deduplicate_trips, build_staged_records
from tripmill.services import GREEN, SERVICES, YELLOW
from tripmill.sources.monthly import read_raw_trips
from tripmill.sources.seeds import read_lookup
from tripmill.sources.tables import read_table, scan_parquet, table_path


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show 20 rows of the yellow trip table and summarize each column as stored."""
    return preview(scan_parquet(spark, [table_path(data_dir, YELLOW.table)]))


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime = datetime(2025, 12, 3, 6)
) -> DataFrame:
    """Check the freshness of each raw trip table, reporting a warning after 24 hours and an error after 48."""
    return raw_values.check_source_freshness(
        read_raw_trips(spark, data_dir, SERVICES.values()), now
    )


def safe_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each green trip string ID that a safe cast normalizes or converts to null."""
    return raw_values.find_malformed_integers(read_table(spark, data_dir, GREEN.table))


def invalid_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List codes outside their accepted values and IDs with no matching lookup row."""
    return raw_values.find_invalid_codes(
        read_raw_trips(spark, data_dir),
        read_lookup(spark, data_dir, "taxi_zone_lookup"),
        read_lookup(spark, data_dir, "payment_type_lookup"),
    )


def measure_sign_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, negative and non-positive values of each measure per monthly file."""
    return raw_values.profile_measure_signs(read_raw_trips(spark, data_dir))


def total_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files and vendors whose totals differ from the sum of their itemized charges.

    These mismatches make the revenue columns inconsistent.
    """
    return raw_values.find_total_mismatches(read_raw_trips(spark, data_dir))


def monthly_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing monthly files and rows dated outside their file's month, to help plan backfills."""
    return raw_values.audit_monthly_files(
        read_raw_trips(spark, data_dir, SERVICES.values())
    )


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate trip keys in the raw tables."""
    return repeats.find_duplicate_trip_keys(read_raw_trips(spark, data_dir))


def row_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct yellow trips that collide on the row hash used as the merge key."""
    return repeats.find_row_hash_collisions(
        read_table(spark, data_dir, YELLOW.table), YELLOW
    )


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate yellow trip records, including reversals and timestamp corrections that key matching misses."""
    return repeats.find_duplicate_trip_groups(
        read_table(spark, data_dir, YELLOW.table), YELLOW
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and total amounts between the raw tables and the trip fact table."""
    raw_trips = read_raw_trips(spark, data_dir)
    return losses.reconcile_layers(
        raw_trips, deduplicate_trips(build_staged_records(raw_trips), ["total_amount"])
    )


def high_water_missed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving trips that a monthly incremental load using a high-water mark would miss."""
    return losses.count_high_water_missed_trips(read_raw_trips(spark, data_dir))
