"""Entry points that run each query or report with standard settings, given a session and a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.ingest.api_load import RECORD_FIELDS
from tripmill.periods import TimeWindow
from tripmill.plans.trips import deduplicate_trips, build_staged_records
from tripmill.reports import estimates, questions, trip_reports
from tripmill.services import FHV, GREEN, SERVICES, YELLOW
from tripmill.sources.monthly import read_raw_trips
from tripmill.sources.pages import explode_page_records, scan_paged_json
from tripmill.sources.seeds import read_lookup
from tripmill.sources.tables import read_table

NOVEMBER_2025 = TimeWindow.of_month(date(2025, 11, 1))


def _read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lookup(spark, data_dir, "taxi_zone_lookup")


def _trips(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return deduplicate_trips(
        build_staged_records(read_raw_trips(spark, data_dir)), columns
    )


def green_short_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the green trips in November 2025 that were at most a mile long."""
    return questions.short_trip_count(
        read_table(spark, data_dir, GREEN.table), GREEN, NOVEMBER_2025
    )


def green_longest_trip_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pickup date of the longest green trip under 100 miles."""
    return questions.longest_trip_day(read_table(spark, data_dir, GREEN.table), GREEN)


def green_top_revenue_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pickup zone with the highest green taxi revenue since 1 November 2025."""
    green_df = read_table(spark, data_dir, GREEN.table)
    return questions.top_revenue_zone(
        green_df, GREEN, _read_zone_lookup(spark, data_dir), NOVEMBER_2025.start
    )


def green_top_tip_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where the best-tipped green trip from Larkmoor Quay went in November 2025."""
    green_df = read_table(spark, data_dir, GREEN.table)
    return questions.top_tip_dropoff_zone(
        green_df,
        GREEN,
        _read_zone_lookup(spark, data_dir),
        "Larkmoor Quay",
        NOVEMBER_2025,
    )


def yellow_trips_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the yellow trips that began on 15 November 2025."""
    return questions.trips_on_day(
        read_table(spark, data_dir, YELLOW.table), YELLOW, date(2025, 11, 15)
    )


def longest_trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum yellow trip duration in hours."""
    return questions.max_duration_hours(
        read_table(spark, data_dir, YELLOW.table), YELLOW
    )


def least_frequent_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty zone names with the fewest yellow pickups."""
    yellow_df = read_table(spark, data_dir, YELLOW.table)
    return questions.least_frequent_pickup_zones(
        yellow_df, YELLOW, _read_zone_lookup(spark, data_dir)
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip count, revenue and mean duration per service and borough pair."""
    trips = _trips(
        spark, data_dir, "dropoff_datetime", "total_amount", "dropoff_location_id"
    )
    return trip_reports.borough_flow_matrix(trips, _read_zone_lookup(spark, data_dir))


def top_dropoffs_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three most common dropoff zones for each pickup zone."""
    return trip_reports.top_dropoffs_per_zone(
        _trips(spark, data_dir, "dropoff_location_id"),
        _read_zone_lookup(spark, data_dir),
    )


def payment_tip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payment mix and tipping per month and service."""
    trips = _trips(spark, data_dir, "fare_amount", "tip_amount", "payment_type")
    return trip_reports.payment_tip_report(
        trips, read_lookup(spark, data_dir, "payment_type_lookup")
    )


def api_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise payment methods, tips and pickup time ranges for trips from the paginated API."""
    pages = scan_paged_json(
        read_table(spark, data_dir, "trip_api_pages"), RECORD_FIELDS
    )
    return trip_reports.payment_method_summary(explode_page_records(pages))


def service_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yellow, green and for-hire pickups per zone and month."""
    raw_trips = read_raw_trips(spark, data_dir, SERVICES.values())
    return trip_reports.service_share_by_zone(
        raw_trips, _read_zone_lookup(spark, data_dir)
    )


def fhv_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly activity and location ID completeness for each for-hire base."""
    return trip_reports.fhv_base_activity(read_table(spark, data_dir, FHV.table))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips and routes per monthly file and per service to monitor duplicates."""
    return estimates.estimate_distinct_trips(read_raw_trips(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yellow trip duration percentiles per pickup zone."""
    return estimates.estimate_duration_percentiles(
        read_table(spark, data_dir, YELLOW.table), YELLOW
    )


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.2% of the trips with both location IDs, across all services."""
    return estimates.frequent_routes(read_raw_trips(spark, data_dir, SERVICES.values()))
