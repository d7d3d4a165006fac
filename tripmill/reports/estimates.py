"""Low-cost estimates for monitoring the raw tables. Only partial aggregates are shuffled, never raw rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import duration_seconds
from tripmill.operators.columns import filter_not_null, union_all
from tripmill.plans.trips import build_all_records
from tripmill.services import Service
from tripmill.sources.tables import RawTrips

ROUTE_KEY = ("pickup_location_id", "dropoff_location_id")

# HyperLogLog with 2**15 registers has a standard error of about 0.6%.
HLL_LG_CONFIG_K = 15

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTILES = (50, 90, 99)


def _hll_sketch(*columns: str) -> Column:
    # xxhash64 skips nulls, so also hash the null flags to distinguish (1, null) from (null, 1).
    return F.hll_sketch_agg(
        F.xxhash64(*columns, *map(F.isnull, columns)), HLL_LG_CONFIG_K
    )


def estimate_distinct_trips(raw_trips: RawTrips) -> DataFrame:
    """Count rows and estimate distinct trips and routes per service and monthly file.

    Per-service subtotals have a null month. They merge the monthly sketches, so the input is scanned once.
    """
    monthly_sketches = (
        build_all_records(raw_trips)
        .groupBy(F.lower("service_type").alias("service"), "file_month")
        .agg(
            F.count("*").alias("rows"),
            _hll_sketch("vendor_id", "pickup_datetime", "pickup_location_id").alias(
                "trips"
            ),
            _hll_sketch(*ROUTE_KEY).alias("routes"),
        )
    )
    return monthly_sketches.groupingSets(
        [["service", "file_month"], ["service"]], "service", "file_month"
    ).agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("trips")).alias("distinct_trips"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("distinct_routes"),
    )


def estimate_duration_percentiles(raw_df: DataFrame, service: Service) -> DataFrame:
    """Estimate p50, p90 and p99 trip duration in seconds per pickup zone, excluding negative durations."""
    durations = raw_df.select(
        service.code("pulocationid").alias("pickup_location_id"),
        duration_seconds(service.pickup, service.dropoff).alias("seconds"),
    )
    estimates = F.percentile_approx(
        "seconds", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        durations.filter(
            F.col("pickup_location_id").isNotNull() & (F.col("seconds") >= 0)
        )
        .groupBy("pickup_location_id")
        .agg(
            F.count("*").alias("trips"),
            *(estimates[i].alias(f"p{p}_seconds") for i, p in enumerate(PERCENTILES)),
        )
    )


def frequent_routes(raw_trips: RawTrips, min_share: float = 0.002) -> DataFrame:
    """Return routes that account for at least ``min_share`` of the trips with both location IDs.

    Route cardinality is low regardless of trip volume, so each task's partial counts are as small as a
    sketch would be, and the results are exact.
    """
    routes = union_all(
        df.select(service.code("pulocationid"), service.code("dolocationid")).toDF(
            *ROUTE_KEY
        )
        for service, df in raw_trips.items()
    )
    counts = (
        filter_not_null(routes, ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("estimated_trips"))
    )
    counts_with_total = counts.withColumn(
        "total_trips", counts.agg(F.sum("estimated_trips")).scalar()
    )
    return counts_with_total.filter(
        F.col("estimated_trips") / F.col("total_trips") >= min_share
    )
