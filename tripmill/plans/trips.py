"""Build the trip fact table from staged records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.keys import surrogate_key
from tripmill.functions.money import AMOUNT_TYPE
from tripmill.functions.times import duration_minutes
from tripmill.operators.columns import union_all
from tripmill.operators.dedup import dedup_keep_first
from tripmill.operators.lookups import join_lookup, join_role_playing
from tripmill.periods import TimeWindow
from tripmill.plans.staging import CHARGE_COLUMNS, standardize_trips, stg_trips
from tripmill.quality.contracts import check_contract
from tripmill.services import Service
from tripmill.sources.tables import RawTrips

# Natural key of a trip, used for deduplication.
TRIP_KEY = ("vendor_id", "pickup_datetime", "pickup_location_id", "service_type")

# Null placeholder used when hashing trip_id, for compatibility with IDs already in SQL warehouses.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"

STREET_HAIL = 1
DEFAULT_PAYMENT_TYPE = 0

# Deduplication priority: earliest drop-off, then highest total, so that a charge is kept over
# its reversal. The remaining columns are tie-breakers that make the result deterministic.
DEDUP_ORDER = (
    "dropoff_datetime",
    "total_amount",
    "rate_code_id",
    "dropoff_location_id",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    *(charge_col for charge_col in CHARGE_COLUMNS if charge_col != "total_amount"),
    "payment_type",
)

FACT_CONTRACT = {
    "trip_id": "string",
    "vendor_id": "bigint",
    "service_type": "string",
    "rate_code_id": "bigint",
    "pickup_location_id": "bigint",
    "pickup_borough": "string",
    "pickup_zone": "string",
    "dropoff_location_id": "bigint",
    "dropoff_borough": "string",
    "dropoff_zone": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "passenger_count": "bigint",
    "trip_distance": AMOUNT_TYPE,
    "trip_type": "bigint",
    "trip_duration_minutes": "bigint",
    **dict.fromkeys(CHARGE_COLUMNS, AMOUNT_TYPE),
    "payment_type": "bigint",
    "payment_type_description": "string",
}


def union_services(staged_by_service: Mapping[Service, DataFrame]) -> DataFrame:
    """Union all services' records and add ``service_type``. Yellow trips default to street hail and no e-hail fee."""

    def with_service_columns(service: Service, df: DataFrame) -> DataFrame:
        defaults = {
            "trip_type": F.lit(STREET_HAIL).cast("bigint"),
            "ehail_fee": F.lit(0).cast(AMOUNT_TYPE),
        }
        missing_cols = {
            name: value
            for name, value in defaults.items()
            if name not in service.columns
        }
        return df.withColumns({**missing_cols, "service_type": F.lit(service.label)})

    return union_all(
        with_service_columns(service, df) for service, df in staged_by_service.items()
    )


def build_all_records(raw_trips: RawTrips) -> DataFrame:
    """Standardise and union all raw rows, including those with a null vendor, keeping ``file_month``."""
    return union_services(
        {
            service: standardize_trips(df, service, "file_month")
            for service, df in raw_trips.items()
        }
    )


def build_staged_records(
    raw_trips: RawTrips, window: TimeWindow | None = None
) -> DataFrame:
    """Build the staging model for each raw table and union the results."""
    return union_services(
        {service: stg_trips(df, service, window) for service, df in raw_trips.items()}
    )


def deduplicate_trips(
    staged_df: DataFrame, columns: Sequence[str] = DEDUP_ORDER
) -> DataFrame:
    """Keep the first record per trip by :data:`DEDUP_ORDER`, returning its key and ``columns``.

    Tie-breakers after the last requested column can't affect the result, so they are pruned from
    the scan and shuffle: a revenue report shuffles six columns instead of twenty.
    """
    sort_cols = DEDUP_ORDER[: 1 + max(map(DEDUP_ORDER.index, columns))]
    order_by = [
        F.desc_nulls_last(name) if name == "total_amount" else F.asc_nulls_last(name)
        for name in sort_cols
    ]
    keys = sorted(TRIP_KEY, key=lambda name: name != "pickup_datetime")
    filled_df = staged_df.fillna(DEFAULT_PAYMENT_TYPE, "payment_type")
    return dedup_keep_first(filled_df, keys, order_by).select(*TRIP_KEY, *columns)


def with_payment_description(
    trips_df: DataFrame, payment_types_df: DataFrame
) -> DataFrame:
    """Add ``payment_type_description``, defaulting to 'Unknown' for codes with no description in the lookup."""
    column_mapping = {"payment_type_description": "description"}
    return join_lookup(
        trips_df,
        "payment_type",
        payment_types_df,
        "payment_type",
        column_mapping,
        default="Unknown",
    )


def with_zones(
    trips_df: DataFrame,
    zones_df: DataFrame,
    roles: Sequence[str] = ("pickup", "dropoff"),
) -> DataFrame:
    """Join the zone dimension to add the borough and zone name for each role. Unmatched locations get nulls."""
    return join_role_playing(
        trips_df, zones_df, "location_id", ["borough", "zone"], roles
    )


def trip_duration_minutes() -> Column:
    return duration_minutes("pickup_datetime", "dropoff_datetime")


def int_trips(staged_df: DataFrame, payment_types_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per trip, adding ``trip_id`` and the payment description after the shuffle."""
    trips_df = deduplicate_trips(staged_df).withColumn(
        "trip_id", surrogate_key(TRIP_KEY, "-", SURROGATE_KEY_NULL)
    )
    enriched_df = with_payment_description(trips_df, payment_types_df)
    return enriched_df.select(
        sorted(enriched_df.columns, key=list(FACT_CONTRACT).index)
    )


def fct_trips(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Build the trip fact table: add zones and duration to :func:`int_trips` and enforce :data:`FACT_CONTRACT`."""
    fact_df = with_zones(trips_df, zones_df).withColumn(
        "trip_duration_minutes", trip_duration_minutes()
    )
    return check_contract(fact_df, FACT_CONTRACT)
