"""Entry points that run each model with default settings, given a Spark session and a data directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.times import time_literal
from tripmill.learning import (
    demand_clusters,
    demand_forecast,
    fare_anomalies,
    flow_rank,
    trip_duration,
)
from tripmill.scratch import create_session_dir
from tripmill.services import YELLOW
from tripmill.sources.monthly import read_raw_trips
from tripmill.sources.seeds import read_lookup
from tripmill.sources.tables import read_table


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by weighted PageRank over yellow taxi trips."""
    zones = read_lookup(spark, data_dir, "taxi_zone_lookup")
    return flow_rank.compute_zone_pagerank(
        read_table(spark, data_dir, YELLOW.table), YELLOW, zones
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly distribution of yellow taxi pickups."""
    profiles = demand_clusters.build_hourly_profiles(
        read_table(spark, data_dir, YELLOW.table), YELLOW
    )
    return demand_clusters.cluster_zones(profiles)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a duration model on yellow taxi trips before November 2025, then score the later trips."""
    trips = trip_duration.filter_plausible_trips(
        read_table(spark, data_dir, YELLOW.table), YELLOW
    )
    is_training = F.col("pickup_datetime") < time_literal(datetime(2025, 11, 1))
    model_path = f"{create_session_dir(spark, 'model')}/trip_duration"
    trip_duration.train(trips.filter(is_training), model_path)
    return trip_duration.predict(trips.filter(~is_training), model_path)


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly yellow taxi pickups per zone for the week starting 24 November 2025."""
    zones = read_lookup(spark, data_dir, "taxi_zone_lookup")
    return demand_forecast.forecast_demand(
        read_table(spark, data_dir, YELLOW.table), YELLOW, zones, date(2025, 11, 24)
    )


def fare_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit expected fares per service, rate code and year, and rank the trips with anomalous fares."""
    trips = fare_anomalies.filter_valid_trips(read_raw_trips(spark, data_dir))
    return fare_anomalies.rank_anomalies(
        fare_anomalies.score_fares(trips, fare_anomalies.fit_tariffs(trips))
    )
