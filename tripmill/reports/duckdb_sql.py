"""Reference DuckDB SQL over the raw tables, defining the expected results of the queries and reports."""

from tripmill.functions.duckdb_sql import cast_amount, integer, month
from tripmill.ingest.duckdb_sql import API_RECORDS
from tripmill.plans.duckdb_sql import FACT_CTE, RECORDS_CTE

_IN_NOVEMBER = f"{month('lpep_pickup_datetime')} = DATE '2025-11-01'"
_SECONDS = "epoch(date_trunc('second', tpep_dropoff_datetime) - date_trunc('second', tpep_pickup_datetime))"

GREEN_SHORT_TRIP_COUNT = f"""
SELECT count(*) AS short_trips FROM green_tripdata WHERE {_IN_NOVEMBER} AND trip_distance <= 1
"""

GREEN_LONGEST_TRIP_DAY = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, trip_distance
FROM green_tripdata WHERE trip_distance < 100 ORDER BY trip_distance DESC, lpep_pickup_datetime LIMIT 1
"""

GREEN_TOP_REVENUE_ZONE = f"""
SELECT pickup_location_id, zone AS pickup_zone, total_amount
FROM (
    SELECT {integer("pulocationid")} AS pickup_location_id, coalesce(sum(total_amount), 0) AS total_amount
    FROM green_tripdata WHERE lpep_pickup_datetime >= DATE '2025-11-01' GROUP BY ALL
)
LEFT JOIN taxi_zone_lookup ON locationid = pickup_location_id
WHERE pickup_location_id IS NOT NULL ORDER BY round(total_amount, 2) DESC, pickup_location_id LIMIT 1
"""

GREEN_TOP_TIP_DROPOFF_ZONE = f"""
SELECT dropoff_location_id, zone AS dropoff_zone, tip_amount
FROM (
    SELECT {integer("dolocationid")} AS dropoff_location_id, tip_amount
    FROM green_tripdata
    WHERE {_IN_NOVEMBER}
        AND {integer("pulocationid")} = (SELECT min(locationid) FROM taxi_zone_lookup WHERE zone = 'Larkmoor Quay')
)
LEFT JOIN taxi_zone_lookup ON locationid = dropoff_location_id
WHERE dropoff_location_id IS NOT NULL AND tip_amount IS NOT NULL ORDER BY tip_amount DESC, dropoff_location_id LIMIT 1
"""

YELLOW_TRIPS_ON_DAY = """
SELECT count(*) AS trips FROM yellow_tripdata WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2025-11-15'
"""

YELLOW_DURATIONS_SQL = f"SELECT pulocationid, {_SECONDS} AS seconds FROM yellow_tripdata WHERE seconds >= 0"

LONGEST_TRIP_HOURS = (
    f"SELECT max(seconds) / 3600 AS max_hours FROM ({YELLOW_DURATIONS_SQL})"
)

LEAST_FREQUENT_PICKUP_ZONES = """
SELECT CAST(row_number() OVER (ORDER BY count(*), zone NULLS FIRST) AS INTEGER) AS zone_rank,
    zone AS pickup_zone, count(*) AS trips
FROM yellow_tripdata LEFT JOIN taxi_zone_lookup ON locationid = pulocationid
GROUP BY zone QUALIFY zone_rank <= 20
"""

BOROUGH_FLOW_MATRIX = f"""
WITH {FACT_CTE}
SELECT service_type, coalesce(pickup_borough, 'Unknown') AS pickup_borough,
    coalesce(dropoff_borough, 'Unknown') AS dropoff_borough,
    count(*) AS trips, sum(total_amount) AS revenue, avg(trip_duration_minutes) AS avg_duration_minutes
FROM fact GROUP BY 1, 2, 3
"""

TOP_DROPOFFS_PER_ZONE = f"""
WITH {FACT_CTE}
SELECT pickup_location_id, pickup_zone,
    CAST(row_number() OVER (origin ORDER BY count(*) DESC, dropoff_location_id) AS INTEGER) AS dropoff_rank,
    dropoff_location_id, dropoff_zone, count(*) AS trips, count(*) / sum(count(*)) OVER origin AS share
FROM fact WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY pickup_location_id, pickup_zone, dropoff_location_id, dropoff_zone
WINDOW origin AS (PARTITION BY pickup_location_id) QUALIFY dropoff_rank <= 3
"""

PAYMENT_TIP_REPORT = f"""
WITH {FACT_CTE}, totals AS (
    SELECT {month("pickup_datetime")} AS pickup_month, service_type, payment_type_description, count(*) AS trips,
        coalesce(sum(fare_amount), 0) AS fare_sum, coalesce(sum(tip_amount), 0) AS tip_sum
    FROM fact GROUP BY ALL
)
SELECT pickup_month, service_type, payment_type_description, trips,
    trips / sum(trips) OVER (PARTITION BY pickup_month, service_type) AS trip_share,
    fare_sum, tip_sum, CASE WHEN fare_sum > 0 THEN tip_sum / fare_sum END AS tip_rate
FROM totals
"""

API_PAYMENT_SUMMARY = f"""
SELECT lower(trim(payment_method, ' ')) AS payment_method, count(*) AS trips, sum({cast_amount("tip_amount")}) AS tip_sum,
    min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
    count(*) / sum(count(*)) OVER () AS trip_share
FROM ({API_RECORDS}) GROUP BY 1
"""

SERVICE_SHARE_BY_ZONE = f"""
WITH {RECORDS_CTE}, pickups AS (
    SELECT service_type, pickup_datetime, pickup_location_id FROM records WHERE vendor_id IS NOT NULL
    UNION ALL
    SELECT 'For hire', pickup_datetime, pulocationid FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL
)
SELECT {month("pickup_datetime")} AS pickup_month, pickup_location_id, zone AS pickup_zone,
    count(*) FILTER (service_type = 'Yellow') AS yellow_trips, count(*) FILTER (service_type = 'Green') AS green_trips,
    count(*) FILTER (service_type = 'For hire') AS fhv_trips, fhv_trips / count(*) AS fhv_share
FROM pickups LEFT JOIN taxi_zone_lookup ON locationid = pickup_location_id
WHERE pickup_datetime IS NOT NULL AND pickup_location_id IS NOT NULL GROUP BY 1, 2, 3
"""

FHV_BASE_ACTIVITY = f"""
SELECT translate(trim(dispatching_base_num, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS base,
    {month("pickup_datetime")} AS pickup_month, count(*) AS trips,
    count(DISTINCT CAST(pickup_datetime AS DATE)) AS active_days, count(DISTINCT pulocationid) AS pickup_zones,
    count(*) FILTER (pulocationid IS NULL OR dolocationid IS NULL) AS unlocated_trips
FROM fhv_tripdata WHERE base <> '' AND pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

PEAK_CONCURRENT_TRIPS = f"""
WITH {FACT_CTE}, steps AS (
    SELECT service_type, unnest([pickup_datetime, dropoff_datetime]) AS moment, unnest([1, -1]) AS step
    FROM fact WHERE dropoff_datetime > pickup_datetime
), levels AS (
    SELECT *, CAST(sum(step) OVER (PARTITION BY service_type ORDER BY moment) AS BIGINT) AS under_way FROM steps
)
SELECT DISTINCT ON (1, 2) service_type, CAST(moment AS DATE) AS trip_date, under_way AS peak_trips, moment AS peak_at
FROM levels WHERE step = 1 ORDER BY under_way DESC, moment
"""

EXACT_DISTINCT_TRIPS = f"""
WITH {RECORDS_CTE}
SELECT lower(service_type) AS service, file_month, count(*) AS row_count,
    count(DISTINCT (vendor_id, pickup_datetime, pickup_location_id)) AS distinct_trips,
    count(DISTINCT (pickup_location_id, dropoff_location_id)) AS distinct_routes
FROM records GROUP BY service_type, ROLLUP (file_month)
"""

EXACT_ROUTE_COUNTS = f"""
WITH {RECORDS_CTE}
SELECT origin, destination, count(*) AS trips
FROM (
    SELECT pickup_location_id, dropoff_location_id FROM records
    UNION ALL
    SELECT pulocationid, dolocationid FROM fhv_tripdata
) AS routes (origin, destination)
WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY ALL
"""
