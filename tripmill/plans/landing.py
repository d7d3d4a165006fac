"""Transform the mixed-schema landing table into staged trips and the daily report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.keys import surrogate_key
from tripmill.functions.text import decimal_text, read_time
from tripmill.functions.times import time_literal, truncate_date
from tripmill.operators.columns import filter_not_null
from tripmill.operators.dedup import dedup_keep_latest
from tripmill.operators.lookups import join_lookup
from tripmill.periods import TimeWindow

COLUMN_RENAMES = {
    "vendorid": "vendor_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
    "payment_type": "payment_type_id",
}
REQUIRED_COLUMNS = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "payment_type",
)
MEASURE_COLUMNS = ("passenger_count", "trip_distance", "fare_amount", "total_amount")

# These columns and the key measures form a trip's natural key. They are hashed into trip_id in this order.
IDENTIFIER_COLUMNS = (
    "taxi_type",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
)
KEY_MEASURE_COLUMNS = ("trip_distance", "total_amount")
TRIP_KEY = (
    "pickup_datetime",
    *(name for name in IDENTIFIER_COLUMNS if name != "pickup_datetime"),
    *KEY_MEASURE_COLUMNS,
)


def add_lineage(
    df: DataFrame, taxi_type: str, source_url: Column, extracted_at: datetime
) -> DataFrame:
    """Add lineage columns: taxi type, source URL and the extraction timestamp shared by the whole run."""
    return df.withColumns(
        {
            "taxi_type": F.lit(taxi_type),
            "source_url": source_url,
            "extracted_at": time_literal(extracted_at),
        }
    )


def coalesce_trip_time(name: str) -> Column:
    """Coalesce the source-specific variants of ``pickup_datetime`` or ``dropoff_datetime``."""
    return F.coalesce(f"tpep_{name}", f"lpep_{name}", read_time(name))


def filter_by_pickup_window(landing_df: DataFrame, window: TimeWindow) -> DataFrame:
    """Return the landing rows whose pickup time falls within the window."""
    # This predicate is implied by the coalesced one, but can be pushed down to skip Parquet row groups.
    pushdown_predicate = (
        window.covers("tpep_pickup_datetime")
        | window.covers("lpep_pickup_datetime")
        | F.col("pickup_datetime").isNotNull()
    )
    return landing_df.filter(
        pushdown_predicate & window.covers(coalesce_trip_time("pickup_datetime"))
    )


def normalize_landed_trips(landing_df: DataFrame) -> DataFrame:
    """Return all landing rows with lineage columns and coalesced pickup and drop-off timestamps."""
    normalized_df = landing_df.withColumns(
        {
            name: coalesce_trip_time(name)
            for name in ("pickup_datetime", "dropoff_datetime")
        }
    )
    return normalized_df.select(
        "source_url", "extracted_at", "taxi_type", *REQUIRED_COLUMNS, *MEASURE_COLUMNS
    )


def select_complete_trips(landing_df: DataFrame) -> DataFrame:
    """Drop landing rows with a null in any required column and standardise the column names."""
    return filter_not_null(
        normalize_landed_trips(landing_df), REQUIRED_COLUMNS
    ).withColumnsRenamed(COLUMN_RENAMES)


def with_payment_name(trips_df: DataFrame, payment_lookup_df: DataFrame) -> DataFrame:
    """Add ``payment_type_name``, defaulting to 'unknown' for codes missing from the lookup."""
    column_mapping = {"payment_type_name": "payment_type_name"}
    return join_lookup(
        trips_df,
        "payment_type_id",
        payment_lookup_df,
        "payment_type_id",
        column_mapping,
        default="unknown",
    )


def staging_trips(
    landing_df: DataFrame, payment_lookup_df: DataFrame, window: TimeWindow
) -> DataFrame:
    """Return the latest record for each complete trip in the window, with ``trip_id`` and payment name.

    ``trip_id`` may not be unique: it hashes a null distance or total as 0, while deduplication
    treats null and 0 as distinct.
    """
    complete_df = select_complete_trips(filter_by_pickup_window(landing_df, window))
    tie_breakers = ["payment_type_id", "passenger_count", "fare_amount"]
    latest_df = dedup_keep_latest(complete_df, TRIP_KEY, "extracted_at", tie_breakers)
    key_measures = (
        F.coalesce(decimal_text(name), F.lit("0.0")) for name in KEY_MEASURE_COLUMNS
    )
    trip_id = surrogate_key([*IDENTIFIER_COLUMNS, *key_measures], "||")
    return with_payment_name(latest_df, payment_lookup_df).select(
        trip_id.alias("trip_id"),
        *IDENTIFIER_COLUMNS,
        "payment_type_id",
        "payment_type_name",
        *MEASURE_COLUMNS,
    )


def daily_trips_report(staged_df: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and average distance by day, service and payment type. Null measures count as 0."""
    return staged_df.groupBy(
        truncate_date("pickup_datetime", "day").alias("trip_date"),
        "taxi_type",
        "payment_type_name",
    ).agg(
        F.count("*").alias("trip_count"),
        F.sum(F.zeroifnull("total_amount")).alias("total_amount_sum"),
        F.avg(F.zeroifnull("trip_distance")).alias("avg_trip_distance"),
    )
