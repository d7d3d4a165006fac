"""Staging layer: standardise the column names and types of raw trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.money import exact_amount
from tripmill.operators.columns import filter_not_null
from tripmill.periods import TimeWindow
from tripmill.services import Service

ID_COLUMN_MAPPING = {
    "vendor_id": "vendorid",
    "rate_code_id": "ratecodeid",
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
}
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)
DETAIL_COLUMNS = (
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    *CHARGE_COLUMNS,
    "payment_type",
)


def standardize_trips(
    raw_df: DataFrame, service: Service, *passthrough_cols: str
) -> DataFrame:
    """Standardise yellow or green trip columns, casting IDs to integers and distance and amounts to decimals.

    Detail columns missing from the service's schema are omitted. ``passthrough_cols`` are kept unchanged.
    """
    detail_cols = (
        (
            exact_amount(name).alias(name)
            if service.columns[name] == "double"
            else F.col(name)
        )
        for name in DETAIL_COLUMNS
        if name in service.columns
    )
    return raw_df.select(
        *(
            service.code(source).alias(name)
            for name, source in ID_COLUMN_MAPPING.items()
        ),
        F.col(service.pickup).alias("pickup_datetime"),
        F.col(service.dropoff).alias("dropoff_datetime"),
        *detail_cols,
        *passthrough_cols,
    )


def stg_trips(
    raw_df: DataFrame, service: Service, window: TimeWindow | None = None
) -> DataFrame:
    """Return standardised yellow or green trips with a non-null vendor, optionally filtered by pickup window."""
    filtered_df = (
        raw_df if window is None else raw_df.filter(window.covers(service.pickup))
    )
    return filter_not_null(standardize_trips(filtered_df, service), ["vendor_id"])


def stg_fhv(raw_df: DataFrame) -> DataFrame:
    """Return the for-hire vehicle rows with a non-null dispatching base, unchanged."""
    return filter_not_null(raw_df, ["dispatching_base_num"])
