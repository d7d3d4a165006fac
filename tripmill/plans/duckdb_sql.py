"""DuckDB common table expressions (CTEs) for the data models, used to compose each job's SQL."""

from __future__ import annotations

from tripmill.functions.duckdb_sql import cast_amount, integer, month, time

_CHARGE_COLUMNS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount")
_AMOUNTS_SQL = ", ".join(f"{cast_amount(name)} AS {name}" for name in _CHARGE_COLUMNS)
_TRAILING_AMOUNTS_SQL = ", ".join(
    f"{cast_amount(name)} AS {name}"
    for name in ("improvement_surcharge", "total_amount")
)

RECORDS_CTE = f"""records AS (
    SELECT {integer("vendorid")} AS vendor_id, 'Green' AS service_type, {integer("ratecodeid")} AS rate_code_id,
        {integer("pulocationid")} AS pickup_location_id, {integer("dolocationid")} AS dropoff_location_id,
        lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime, store_and_fwd_flag,
        passenger_count, {cast_amount("trip_distance")} AS trip_distance, trip_type, {_AMOUNTS_SQL},
        {cast_amount("ehail_fee")} AS ehail_fee, {_TRAILING_AMOUNTS_SQL}, payment_type, file_month
    FROM green_tripdata
    UNION ALL
    SELECT vendorid, 'Yellow', ratecodeid, pulocationid, dolocationid, tpep_pickup_datetime, tpep_dropoff_datetime,
        store_and_fwd_flag, passenger_count, {cast_amount("trip_distance")}, 1, {_AMOUNTS_SQL}, {cast_amount("0")}, {_TRAILING_AMOUNTS_SQL},
        payment_type, file_month
    FROM yellow_tripdata
)"""


def build_fact_sql(predicate: str = "true") -> str:
    """Build the trip fact query over the ``records`` rows that match ``predicate``."""
    return f"""
    SELECT md5(concat_ws('-', vendor_id,
            coalesce(CAST(pickup_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(pickup_location_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), service_type)) AS trip_id,
        vendor_id, service_type, rate_code_id,
        pickup_location_id, origin.borough AS pickup_borough, origin.zone AS pickup_zone,
        dropoff_location_id, destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
        pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
        date_diff('minute', date_trunc('minute', pickup_datetime), date_trunc('minute', dropoff_datetime))
            AS trip_duration_minutes,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
        payment_type, coalesce(description, 'Unknown') AS payment_type_description
    FROM (
        SELECT DISTINCT ON (vendor_id, pickup_datetime, pickup_location_id, service_type) *
        FROM (SELECT * REPLACE (coalesce(payment_type, 0) AS payment_type) FROM records)
        WHERE vendor_id IS NOT NULL AND {predicate}
        ORDER BY dropoff_datetime, total_amount DESC, rate_code_id, dropoff_location_id, store_and_fwd_flag,
            passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
            ehail_fee, improvement_surcharge, payment_type
    )
    LEFT JOIN payment_type_lookup USING (payment_type)
    LEFT JOIN taxi_zone_lookup origin ON origin.locationid = pickup_location_id
    LEFT JOIN taxi_zone_lookup destination ON destination.locationid = dropoff_location_id
    """


FACT_CTE = f"{RECORDS_CTE}, fact AS ({build_fact_sql()})"

MONTHLY_CTE = f"""{FACT_CTE}, monthly AS (
    SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone, {month("pickup_datetime")} AS revenue_month,
        service_type, sum(fare_amount) AS revenue_monthly_fare,
        sum(COLUMNS('^(extra|mta_tax|tip_amount|tolls_amount|ehail_fee|improvement_surcharge|total_amount)$'))
            AS "revenue_monthly_\\1",
        count(*) AS total_monthly_trips, avg(passenger_count) AS avg_monthly_passenger_count,
        avg(trip_distance) AS avg_monthly_trip_distance
    FROM fact GROUP BY 1, 2, 3
)"""

LANDED_CTE = f"""landed AS (
    SELECT source_url, extracted_at, taxi_type, vendorid,
        coalesce(tpep_pickup_datetime, lpep_pickup_datetime, {time("pickup_datetime")}) AS pickup_datetime,
        coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime, {time("dropoff_datetime")}) AS dropoff_datetime,
        pulocationid, dolocationid, payment_type,
        -- Adding 0 removes negative zeros, which DuckDB's set operations tell from zeros.
        COLUMNS('^(passenger_count|trip_distance|fare_amount|total_amount)$') + 0
    FROM trip_landing
)"""


def build_staging_sql(predicate: str) -> str:
    """Build the staged trips query over the ``landed`` rows that match ``predicate``."""
    identifier_cols = "taxi_type, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid"
    return f"""
    SELECT DISTINCT ON ({identifier_cols}, trip_distance, total_amount)
        md5(concat_ws('||', {identifier_cols}, coalesce(trip_distance, 0), coalesce(total_amount, 0))) AS trip_id,
        taxi_type, vendorid AS vendor_id, pickup_datetime, dropoff_datetime, pulocationid AS pickup_location_id,
        dolocationid AS dropoff_location_id, payment_type AS payment_type_id,
        coalesce(payment_type_name, 'unknown') AS payment_type_name,
        passenger_count, trip_distance, fare_amount, total_amount
    FROM landed LEFT JOIN payment_lookup ON payment_lookup.payment_type_id = payment_type
    WHERE COLUMNS('^(vendorid|pickup_datetime|dropoff_datetime|pulocationid|dolocationid|payment_type)$') IS NOT NULL
        AND {predicate}
    ORDER BY extracted_at DESC, payment_type, passenger_count, fare_amount
    """


REPORT_CTE = """report AS (
    SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type_name, count(*) AS trip_count,
        coalesce(sum(total_amount), 0) AS total_amount_sum,
        coalesce(sum(trip_distance), 0) / count(*) AS avg_trip_distance
    FROM staged GROUP BY ALL
)"""
