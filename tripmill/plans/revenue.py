"""Monthly revenue by pickup zone and the reports derived from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.money import TOTAL_TYPE
from tripmill.functions.times import truncate_date
from tripmill.periods import MonthRange
from tripmill.plans.staging import CHARGE_COLUMNS
from tripmill.plans.trips import deduplicate_trips, with_zones

UNKNOWN_ZONE = "Unknown Zone"
REVENUE_KEY = ("pickup_zone", "revenue_month", "service_type")


def _aggregate_by_zone_and_month(trips_df: DataFrame, *measures: Column) -> DataFrame:
    return trips_df.groupBy(
        F.coalesce("pickup_zone", F.lit(UNKNOWN_ZONE)).alias("pickup_zone"),
        truncate_date("pickup_datetime", "month").alias("revenue_month"),
        "service_type",
    ).agg(*measures)


def _sum_revenue(charge_col: str) -> Column:
    return (
        F.sum(charge_col)
        .cast(TOTAL_TYPE)
        .alias(
            f"revenue_monthly_{'fare' if charge_col == 'fare_amount' else charge_col}"
        )
    )


def monthly_zone_revenue(fact_df: DataFrame) -> DataFrame:
    """Aggregate charges, trip count, and average passengers and distance by zone name, month and service.

    Zone IDs that share a name are grouped together.
    """
    return _aggregate_by_zone_and_month(
        fact_df,
        *map(_sum_revenue, CHARGE_COLUMNS),
        F.count("*").alias("total_monthly_trips"),
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        F.avg(F.col("trip_distance").cast("double")).alias("avg_monthly_trip_distance"),
    )


def monthly_zone_totals(staged_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Just the trips and the total of :func:`monthly_zone_revenue`, straight from staged records."""
    trips_df = with_zones(
        deduplicate_trips(staged_df, ["total_amount"]), zones_df, ["pickup"]
    )
    return _aggregate_by_zone_and_month(
        trips_df,
        F.count("*").alias("total_monthly_trips"),
        _sum_revenue("total_amount"),
    )


def zone_revenue_ranking(
    monthly_df: DataFrame, year: int, service_type: str
) -> DataFrame:
    """Rank zone names by descending revenue for one year. The global sort covers only one row per name."""
    yearly_df = (
        monthly_df.filter(
            MonthRange.in_year(year).covers("revenue_month")
            & (F.col("service_type") == service_type)
        )
        .groupBy("pickup_zone")
        .agg(F.sum("revenue_monthly_total_amount").alias("total_revenue"))
    )
    rank = F.row_number().over(
        Window.orderBy(F.desc_nulls_last("total_revenue"), "pickup_zone")
    )
    return yearly_df.select(rank.alias("revenue_rank"), "pickup_zone", "total_revenue")


def monthly_trip_total(
    monthly_df: DataFrame, month: date, service_type: str
) -> DataFrame:
    """Return ``total_trips`` for one month and service, with the number of rows summed as ``zone_rows``."""
    filtered_df = monthly_df.filter(
        (F.col("revenue_month") == month) & (F.col("service_type") == service_type)
    )
    return filtered_df.agg(
        F.sum("total_monthly_trips").alias("total_trips"),
        F.count("*").alias("zone_rows"),
    )


def zone_revenue_growth(monthly_df: DataFrame) -> DataFrame:
    """Compute month-over-month growth and year-to-date revenue per zone and service, excluding null months."""
    history_window = Window.partitionBy("pickup_zone", "service_type").orderBy(
        "revenue_month"
    )
    ytd_window = Window.partitionBy(
        "pickup_zone", "service_type", F.year("revenue_month")
    ).orderBy("revenue_month")
    is_consecutive_month = F.lag("revenue_month").over(history_window) == F.add_months(
        "revenue_month", -1
    )
    revenue = F.col("revenue").cast("double")
    previous_revenue = F.col("previous_revenue").cast("double")
    return (
        monthly_df.filter(F.col("revenue_month").isNotNull())
        .withColumn(
            "revenue",
            F.coalesce("revenue_monthly_total_amount", F.lit(0).cast(TOTAL_TYPE)),
        )
        .select("pickup_zone", "service_type", "revenue_month", "revenue")
        .withColumn(
            "previous_revenue",
            F.when(is_consecutive_month, F.lag("revenue").over(history_window)),
        )
        .withColumn(
            "growth",
            F.when(
                previous_revenue > 0, (revenue - previous_revenue) / previous_revenue
            ),
        )
        .withColumn("year_to_date", F.sum("revenue").over(ytd_window))
    )
