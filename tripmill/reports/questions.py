"""Ad hoc queries, each computed in a single scan of a service's raw table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import duration_seconds, time_literal, truncate_date
from tripmill.operators.columns import filter_not_null
from tripmill.operators.lookups import filter_by_lookup, join_lookup
from tripmill.operators.summaries import (
    count_where,
    least_frequent,
    top_group,
    top_k_rows,
)
from tripmill.periods import TimeWindow
from tripmill.services import Service


def with_zone_name(df: DataFrame, zone_lookup: DataFrame, prefix: str) -> DataFrame:
    """Add ``<prefix>_zone`` by joining the zone lookup on ``<prefix>_location_id``."""
    return join_lookup(
        df,
        f"{prefix}_location_id",
        zone_lookup,
        "locationid",
        {f"{prefix}_zone": "zone"},
    )


def short_trip_count(
    raw_df: DataFrame, service: Service, window: TimeWindow, max_miles: float = 1.0
) -> DataFrame:
    """Count trips picked up in the window that were at most ``max_miles`` long."""
    return count_where(
        raw_df,
        window.covers(service.pickup) & (F.col("trip_distance") <= max_miles),
        "short_trips",
    )


def trips_on_day(raw_df: DataFrame, service: Service, day: date) -> DataFrame:
    """Count trips picked up on ``day``, regardless of source file."""
    return count_where(
        raw_df, TimeWindow.of_days(day, day).covers(service.pickup), "trips"
    )


def longest_trip_day(
    raw_df: DataFrame, service: Service, outlier_miles: float = 100
) -> DataFrame:
    """Return the date and distance of the longest trip under ``outlier_miles``, breaking ties by earliest pickup."""
    valid_df = raw_df.filter(F.col("trip_distance") < outlier_miles)
    longest_trip = top_k_rows(
        valid_df, [F.desc("trip_distance"), F.asc_nulls_last(service.pickup)], 1
    )
    return longest_trip.select(
        truncate_date(service.pickup, "day").alias("pickup_date"), "trip_distance"
    )


def max_duration_hours(raw_df: DataFrame, service: Service) -> DataFrame:
    """Return the maximum trip duration in hours, or null if all durations are null or negative."""
    max_seconds = F.max(duration_seconds(service.pickup, service.dropoff))
    return raw_df.agg(F.when(max_seconds >= 0, max_seconds / 3600).alias("max_hours"))


def top_revenue_zone(
    raw_df: DataFrame, service: Service, zone_lookup: DataFrame, start_time: datetime
) -> DataFrame:
    """Return the pickup zone with the highest revenue since ``start_time``, comparing totals to the cent."""
    recent_df = raw_df.filter(F.col(service.pickup) >= time_literal(start_time))
    valid_df = filter_not_null(
        recent_df.withColumn("pickup_location_id", service.code("pulocationid")),
        ["pickup_location_id"],
    )
    top_df = top_group(
        valid_df,
        "pickup_location_id",
        F.sum(F.zeroifnull("total_amount")),
        "total_amount",
        decimals=2,
    )
    return with_zone_name(top_df, zone_lookup, "pickup").select(
        "pickup_location_id", "pickup_zone", "total_amount"
    )


def top_tip_dropoff_zone(
    raw_df: DataFrame,
    service: Service,
    zone_lookup: DataFrame,
    pickup_zone: str,
    window: TimeWindow,
) -> DataFrame:
    """Return the dropoff zone with the highest tip in the window, for trips from the lowest ``pickup_zone`` ID."""
    window_trips = raw_df.filter(window.covers(service.pickup))
    zone_trips = filter_by_lookup(
        window_trips,
        service.code("pulocationid"),
        zone_lookup,
        "locationid",
        F.col("zone") == pickup_zone,
    )
    tips = zone_trips.select(
        service.code("dolocationid").alias("dropoff_location_id"), "tip_amount"
    )
    top_df = top_group(
        filter_not_null(tips, tips.columns),
        "dropoff_location_id",
        F.max("tip_amount"),
        "tip_amount",
    )
    return with_zone_name(top_df, zone_lookup, "dropoff").select(
        "dropoff_location_id", "dropoff_zone", "tip_amount"
    )


def least_frequent_pickup_zones(
    raw_df: DataFrame, service: Service, zone_lookup: DataFrame, k: int = 20
) -> DataFrame:
    """Return the ``k`` zone names with the fewest pickups, pre-aggregating by ID to keep the join small."""
    counts = raw_df.groupBy(
        service.code("pulocationid").alias("pickup_location_id")
    ).agg(F.count("*").alias("trips"))
    return least_frequent(
        with_zone_name(counts, zone_lookup, "pickup"),
        "pickup_zone",
        "trips",
        k,
        "zone_rank",
    )
