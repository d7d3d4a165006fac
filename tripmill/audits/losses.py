"""Audits of data loss between the raw tables and the trip fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.money import TOTAL_TYPE
from tripmill.functions.times import truncate_date
from tripmill.operators.columns import filter_not_null
from tripmill.operators.lookups import join_null_safe
from tripmill.plans.trips import TRIP_KEY, build_all_records
from tripmill.sources.tables import RawTrips


def reconcile_layers(raw_trips: RawTrips, fact_df: DataFrame) -> DataFrame:
    """Reconcile row counts and total amounts between the raw and fact layers by service and pickup month.

    Each raw row is counted as a null-vendor row, a duplicate or a fact row.
    """

    def aggregate_by_month(df: DataFrame, layer: str, *extra_aggs: Column) -> DataFrame:
        return df.groupBy(
            "service_type",
            truncate_date("pickup_datetime", "month").alias("pickup_month"),
        ).agg(
            F.count("*").alias(f"{layer}_rows"),
            F.sum("total_amount").cast(TOTAL_TYPE).alias(f"{layer}_total"),
            *extra_aggs,
        )

    raw_totals_df = aggregate_by_month(
        build_all_records(raw_trips),
        "raw",
        F.count_if(F.isnull("vendor_id")).alias("no_vendor_rows"),
    )
    joined_df = join_null_safe(
        raw_totals_df,
        aggregate_by_month(fact_df, "fact"),
        ["service_type", "pickup_month"],
        "left",
    ).fillna(0)
    return joined_df.select(
        "service_type",
        "pickup_month",
        "raw_rows",
        "no_vendor_rows",
        (F.col("raw_rows") - F.col("no_vendor_rows") - F.col("fact_rows")).alias(
            "duplicate_rows"
        ),
        "fact_rows",
        "raw_total",
        "fact_total",
    )


def count_high_water_missed_trips(raw_trips: RawTrips) -> DataFrame:
    """Count the new trips in each monthly file and how many a high-water mark load would miss.

    A month's high-water mark is the latest pickup time in all earlier files, across all services.
    There is one mark per calendar month, which keeps the unpartitioned window and the broadcast small.
    """
    records = filter_not_null(build_all_records(raw_trips), ["vendor_id"])
    prior_months_window = Window.orderBy("file_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks_df = (
        records.groupBy("file_month")
        .agg(F.max("pickup_datetime").alias("latest"))
        .select(
            "file_month",
            F.max("latest").over(prior_months_window).alias("high_water_mark"),
        )
    )
    high_water_mark = F.col("high_water_mark")
    is_missed = high_water_mark.isNotNull() & (
        F.isnull("pickup_datetime") | (F.col("pickup_datetime") <= high_water_mark)
    )
    return (
        records.groupBy(*TRIP_KEY)
        .agg(F.min("file_month").alias("file_month"))
        .join(F.broadcast(high_water_marks_df), "file_month")
        .groupBy("file_month", "service_type", "high_water_mark")
        .agg(
            F.count("*").alias("new_trips"), F.count_if(is_missed).alias("missed_trips")
        )
    )
