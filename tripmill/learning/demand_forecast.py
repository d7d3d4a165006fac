"""Forecast hourly pickups per zone.

The count for a single zone and hour is mostly noise, so the forecast is the product of three factors
that can each be estimated reliably: citywide pickups on recent days of the same weekday, the zone's
share of all pickups, and the hour's share of the zone's pickups.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.times import time_literal, truncate_date
from tripmill.periods import TimeWindow
from tripmill.scratch import checkpoint_to_parquet
from tripmill.services import Service

# Weight, in trips, of the citywide prior used to smooth each zone's hourly shares.
PRIOR_TRIPS = 50


def forecast_demand(
    raw: DataFrame,
    service: Service,
    zone_lookup: DataFrame,
    start: date,
    days: int = 7,
    recent_weeks: int = 3,
) -> DataFrame:
    """Return ``predicted_trips`` and ``actual_trips`` per zone and hour for ``days`` days from ``start``.

    Only pickups before ``start`` are used for training. Trips are scanned once and aggregated by zone and hour.
    Shares use the full history. A weekday's baseline is the median of its latest ``recent_weeks`` occurrences:
    a smaller value reacts faster to changes in demand, and a larger one is more stable.
    """
    horizon = TimeWindow.of_days(start, start + timedelta(days=days - 1))
    counts = checkpoint_to_parquet(
        raw.filter(F.col(service.pickup) < time_literal(horizon.end))
        .groupBy(
            service.code("pulocationid").alias("location_id"),
            truncate_date(service.pickup, "day").alias("day"),
            F.hour(service.pickup).alias("hour"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.bool_or(
                truncate_date(service.pickup, "month") == F.col("file_month")
            ).alias("has_file"),
        )
    )
    history = counts.filter(F.col("day") < start)
    actuals = counts.filter(F.col("day") >= start).select(
        "location_id", "day", "hour", "trips"
    )
    baselines = F.broadcast(_compute_weekday_baselines(history, recent_weeks))
    zone_hours = checkpoint_to_parquet(_trips_per_zone_and_hour(history, baselines))
    zone_totals = zone_hours.groupBy("location_id").agg(
        F.sum("zone_hour_trips").alias("zone_trips")
    )
    city_hours = zone_hours.groupBy("hour").agg(
        F.sum("zone_hour_trips").alias("city_hour_trips")
    )
    city_hours = city_hours.withColumn(
        "city_trips", F.sum("city_hour_trips").over(Window.partitionBy())
    )

    prior = PRIOR_TRIPS * F.col("city_hour_trips") / F.col("city_trips")
    hour_share = (F.zeroifnull("zone_hour_trips") + prior) / (
        F.col("zone_trips") + PRIOR_TRIPS
    )
    predicted = (
        F.col("daily_trips") * F.col("zone_trips") / F.col("city_trips") * hour_share
    )
    return (
        _build_zone_hour_grid(zone_lookup, start, days)
        .join(baselines, "weekday", "left")
        .join(F.broadcast(city_hours), "hour", "left")
        .join(zone_totals, "location_id", "left")
        .join(zone_hours, ["location_id", "hour"], "left")
        .join(actuals, ["location_id", "day", "hour"], "left")
        .select(
            "location_id",
            (
                F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours="hour")
            ).alias("hour_start"),
            F.zeroifnull("trips").alias("actual_trips"),
            F.zeroifnull(predicted).alias("predicted_trips"),
        )
    )


def _trips_per_zone_and_hour(history: DataFrame, baselines: DataFrame) -> DataFrame:
    """Sum trips by zone and hour, capping each day at its weekday baseline so spikes can't dominate the shares."""
    scale = F.least(
        F.lit(1.0),
        F.col("daily_trips") / F.sum("trips").over(Window.partitionBy("day")),
    )
    return (
        history.withColumn("weekday", F.weekday("day"))
        .join(baselines, "weekday")
        .withColumn("scaled", F.col("trips") * scale)
        .groupBy("location_id", "hour")
        .agg(F.sum("scaled").alias("zone_hour_trips"))
    )


def _build_zone_hour_grid(zone_lookup: DataFrame, start: date, days: int) -> DataFrame:
    return (
        zone_lookup.select(F.col("locationid").alias("location_id"))
        .withColumn(
            "day",
            F.explode(
                F.lit([start + timedelta(days=offset) for offset in range(days)])
            ),
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("weekday", F.weekday("day"))
    )


def _compute_weekday_baselines(history: DataFrame, recent_weeks: int) -> DataFrame:
    """Return one row per weekday with the median pickups over its latest ``recent_weeks`` occurrences.

    A month with no source file still has a few out-of-period pickups from other files. Its days would look
    like a sharp drop in demand, so they are used only when the weekday has no other data.
    """
    daily = history.groupBy("day").agg(
        F.sum("trips").alias("trips"), F.bool_or("has_file").alias("has_file")
    )
    weekday_window = Window.partitionBy("weekday")
    return (
        daily.withColumn("weekday", F.weekday("day"))
        .withColumn("any_has_file", F.bool_or("has_file").over(weekday_window))
        .filter(F.col("has_file") == F.col("any_has_file"))
        .withColumn("age", F.row_number().over(weekday_window.orderBy(F.desc("day"))))
        .filter(F.col("age") <= recent_weeks)
        .groupBy("weekday")
        .agg(F.median("trips").alias("daily_trips"))
    )
