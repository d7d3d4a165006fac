"""Recurring reports on trip flows, payments and the for-hire market.

Partial aggregation reduces zone skew before the shuffle, and window functions only run on aggregated rows.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.money import TOTAL_TYPE, exact_amount
from tripmill.functions.times import count_distinct_days_of_month, truncate_date
from tripmill.operators.columns import filter_not_null, union_all
from tripmill.operators.lookups import join_lookup
from tripmill.plans.staging import stg_fhv, stg_trips
from tripmill.plans.trips import trip_duration_minutes, with_payment_description
from tripmill.reports.questions import with_zone_name
from tripmill.scratch import checkpoint_to_parquet
from tripmill.services import FHV, Service
from tripmill.sources.tables import RawTrips


def borough_flow_matrix(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Aggregate trip count, revenue and mean duration per service and borough pair, including 'Unknown'."""
    for prefix in ("pickup", "dropoff"):
        column_map = {f"{prefix}_borough": "borough"}
        trips = join_lookup(
            trips,
            f"{prefix}_location_id",
            zone_lookup,
            "locationid",
            column_map,
            default="Unknown",
        )
    return trips.groupBy("service_type", "pickup_borough", "dropoff_borough").agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").cast(TOTAL_TYPE).alias("revenue"),
        F.avg(trip_duration_minutes()).alias("avg_duration_minutes"),
    )


def top_dropoffs_per_zone(
    trips: DataFrame, zone_lookup: DataFrame, k: int = 3
) -> DataFrame:
    """Return each pickup zone's top ``k`` dropoff zones and their trip share, excluding null location IDs."""
    route_key = ["pickup_location_id", "dropoff_location_id"]
    zone_window = Window.partitionBy("pickup_location_id")
    ranked_df = (
        filter_not_null(trips, route_key)
        .groupBy(*route_key)
        .agg(F.count("*").alias("trips"))
        .withColumn("share", F.col("trips") / F.sum("trips").over(zone_window))
        .withColumn(
            "dropoff_rank",
            F.row_number().over(
                zone_window.orderBy(F.desc("trips"), "dropoff_location_id")
            ),
        )
        .filter(F.col("dropoff_rank") <= k)
    )
    enriched_df = with_zone_name(
        with_zone_name(ranked_df, zone_lookup, "pickup"), zone_lookup, "dropoff"
    )
    return enriched_df.select(
        "pickup_location_id",
        "pickup_zone",
        "dropoff_rank",
        "dropoff_location_id",
        "dropoff_zone",
        "trips",
        "share",
    )


def payment_tip_report(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Report the payment mix per month and service, with total fares, total tips and the tip-to-fare ratio."""
    month = truncate_date("pickup_datetime", "month").alias("pickup_month")
    totals = (
        with_payment_description(trips, payment_types)
        .groupBy(month, "service_type", "payment_type_description")
        .agg(
            F.count("*").alias("trips"),
            F.zeroifnull(F.sum("fare_amount")).cast(TOTAL_TYPE).alias("fare_sum"),
            F.zeroifnull(F.sum("tip_amount")).cast(TOTAL_TYPE).alias("tip_sum"),
        )
    )
    fares = F.col("fare_sum").cast("double")
    tips = F.col("tip_sum").cast("double")
    return totals.select(
        "pickup_month",
        "service_type",
        "payment_type_description",
        "trips",
        (
            F.col("trips")
            / F.sum("trips").over(Window.partitionBy("pickup_month", "service_type"))
        ).alias("trip_share"),
        "fare_sum",
        "tip_sum",
        F.when(fares > 0, tips / fares).alias("tip_rate"),
    )


def payment_method_summary(records: DataFrame) -> DataFrame:
    """Summarise API records by normalised payment method: trip count and share, tips and pickup time range."""
    totals = records.groupBy(
        F.lower(F.trim("payment_method")).alias("payment_method")
    ).agg(
        F.count("*").alias("trips"),
        F.sum(exact_amount("tip_amount")).cast(TOTAL_TYPE).alias("tip_sum"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
    totals = checkpoint_to_parquet(totals)
    return totals.withColumn(
        "trip_share", F.col("trips") / totals.agg(F.sum("trips")).scalar()
    )


def service_share_by_zone(raw_trips: RawTrips, zone_lookup: DataFrame) -> DataFrame:
    """Count each service's staged pickups per month and zone, and compute the for-hire share."""

    def select_pickups(service: Service, df: DataFrame) -> DataFrame:
        if service == FHV:
            staged_df = stg_fhv(df).withColumnRenamed(
                "pulocationid", "pickup_location_id"
            )
        else:
            staged_df = stg_trips(df, service)
        return staged_df.select(
            "pickup_datetime",
            "pickup_location_id",
            F.lit(service.name).alias("service"),
        )

    count_exprs = {
        f"{service.name}_trips": F.count_if(F.col("service") == service.name)
        for service in raw_trips
    }
    pickups = union_all(
        select_pickups(service, df) for service, df in raw_trips.items()
    )
    zone_counts = (
        filter_not_null(pickups, ["pickup_datetime", "pickup_location_id"])
        .groupBy(
            truncate_date("pickup_datetime", "month").alias("pickup_month"),
            "pickup_location_id",
        )
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            (count_exprs["fhv_trips"] / F.count("*")).alias("fhv_share"),
        )
    )
    enriched_df = with_zone_name(zone_counts, zone_lookup, "pickup")
    return enriched_df.select(
        "pickup_month", "pickup_location_id", "pickup_zone", *count_exprs, "fhv_share"
    )


def fhv_base_activity(raw_df: DataFrame) -> DataFrame:
    """Count trips, active days, pickup zones and trips missing a zone per month and trimmed, uppercased base."""
    base = F.translate(
        F.trim("dispatching_base_num"), string.ascii_lowercase, string.ascii_uppercase
    )
    return (
        raw_df.filter(
            (F.trim("dispatching_base_num") != "") & F.col(FHV.pickup).isNotNull()
        )
        .groupBy(
            base.alias("base"), truncate_date(FHV.pickup, "month").alias("pickup_month")
        )
        .agg(
            F.count("*").alias("trips"),
            count_distinct_days_of_month(FHV.pickup)
            .cast("bigint")
            .alias("active_days"),
            F.count_distinct("pulocationid").alias("pickup_zones"),
            F.count_if(F.isnull("pulocationid") | F.isnull("dolocationid")).alias(
                "unlocated_trips"
            ),
        )
    )
