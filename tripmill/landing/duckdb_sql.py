"""DuckDB reference queries that compute the expected results of the landing jobs from the raw tables."""

from tripmill.functions.duckdb_sql import integer, month
from tripmill.plans.duckdb_sql import LANDED_CTE, REPORT_CTE, build_staging_sql

_WINDOW_PREDICATE = (
    "pickup_datetime >= DATE '2022-01-01' AND pickup_datetime < DATE '2022-05-01'"
)
_REFRESH_PREDICATE = "(pickup_datetime >= TIMESTAMP '2022-02-10 12:00' AND pickup_datetime < TIMESTAMP '2022-03-20 06:00')"
_STAGED_CTE = f"{LANDED_CTE}, staged AS ({build_staging_sql(_WINDOW_PREDICATE)})"

STAGING_TRIPS = f"WITH {_STAGED_CTE} SELECT * FROM staged"

DAILY_TRIPS_REPORT = f"WITH {_STAGED_CTE}, {REPORT_CTE} SELECT * FROM report"

REFRESHED_STAGING_TRIPS = f"""
WITH {LANDED_CTE}
({build_staging_sql(f"{_WINDOW_PREDICATE} AND NOT {_REFRESH_PREDICATE} AND extracted_at < DATE '2022-05-05'")})
UNION ALL
({build_staging_sql(_REFRESH_PREDICATE)})
"""

FIRST_HALF_OF_2024 = f"""
SELECT * FROM (
    SELECT *, 'yellow' AS taxi_type FROM yellow_tripdata
    UNION ALL BY NAME
    SELECT * EXCLUDE (ratecodeid) REPLACE (
        {integer("vendorid")} AS vendorid,
        {integer("pulocationid")} AS pulocationid,
        {integer("dolocationid")} AS dolocationid
    ), 'green' AS taxi_type
    FROM green_tripdata
) WHERE file_month BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
"""

# Run n ingests month n, and run 7 reloads March. Each month is staged from the data available at its last run.
_LAST_RUN_PREDICATE = f"""{month("pickup_datetime")} BETWEEN DATE '2024-01-01' AND DATE '2024-06-01'
    AND (month(pickup_datetime) = 3 OR extracted_at <= month(pickup_datetime))"""

SCHEDULED_REPORT = f"""
WITH landed AS (
    SELECT *, coalesce(tpep_pickup_datetime, lpep_pickup_datetime) AS pickup_datetime,
        coalesce(tpep_dropoff_datetime, lpep_dropoff_datetime) AS dropoff_datetime,
        unnest(CASE month(file_month) WHEN 3 THEN [3, 7] ELSE [month(file_month)] END) AS extracted_at
    FROM ({FIRST_HALF_OF_2024})
), staged AS ({build_staging_sql(_LAST_RUN_PREDICATE)}), {REPORT_CTE}
SELECT * FROM report
"""

_FAILURE_COUNT_QUERIES = {
    "not_null": "SELECT count(*) - count({column}) FROM {rows}",
    "non_negative": "SELECT count(*) FROM {rows} WHERE round({column}, 6) < 0",
    "unique": "SELECT count({column}) - count(DISTINCT {column}) FROM {rows}",
    "duplicate_trip_ids": "SELECT count(*) FROM (SELECT 1 FROM {rows} GROUP BY {column} HAVING count(*) > 1)",
}
_ASSET_TABLES = {
    "payment_lookup": "payment_lookup",
    "staging_trips": "staged",
    "daily_trips_report": "report",
}
_CHECKS = [
    ("payment_lookup", "not_null", "payment_type_id payment_type_name"),
    ("payment_lookup", "unique", "payment_type_id"),
    (
        "staging_trips",
        "not_null",
        "trip_id taxi_type vendor_id pickup_datetime dropoff_datetime",
    ),
    (
        "staging_trips",
        "not_null",
        "pickup_location_id dropoff_location_id payment_type_id payment_type_name",
    ),
    (
        "staging_trips",
        "non_negative",
        "passenger_count trip_distance fare_amount total_amount",
    ),
    ("staging_trips", "unique", "trip_id"),
    ("staging_trips", "duplicate_trip_ids", "trip_id"),
    ("daily_trips_report", "not_null", "taxi_type trip_date payment_type_name"),
    (
        "daily_trips_report",
        "non_negative",
        "trip_count total_amount_sum avg_trip_distance",
    ),
]
_CHECK_RESULTS_SQL = " UNION ALL ".join(
    f"SELECT '{asset}', '{check}', '{column}', ({_FAILURE_COUNT_QUERIES[check].format(column=column, rows=_ASSET_TABLES[asset])})"
    for asset, check, columns in _CHECKS
    for column in columns.split()
)

CHECK_FAILURES = f"""
WITH {_STAGED_CTE}, {REPORT_CTE}
SELECT *, failures = 0 AS passed FROM ({_CHECK_RESULTS_SQL}) AS outcomes (asset, check_name, column_name, failures)
"""

RESTATED_TRIPS = f"""
WITH {LANDED_CTE}
SELECT taxi_type, vendorid AS vendor_id, pickup_datetime, pulocationid AS pickup_location_id, dropoff_datetime,
    payment_type, fare_amount, total_amount,
    min(extracted_at) OVER trip AS first_loaded_at, extracted_at AS last_loaded_at
FROM landed WHERE vendorid IS NOT NULL AND pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
WINDOW trip AS (PARTITION BY taxi_type, vendorid, pickup_datetime, pulocationid)
QUALIFY row_number() OVER (
    trip ORDER BY extracted_at DESC, dropoff_datetime, total_amount DESC, payment_type, fare_amount
) = 1
"""

LATEST_FILE_VERSIONS = f"""
WITH {LANDED_CTE} SELECT * FROM landed QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY source_url)
"""

RELOAD_DIFF = f"""
WITH {LANDED_CTE}, loads AS (
    SELECT source_url, extracted_at, count(*) AS row_count,
        lag(extracted_at) OVER file AS previous_extracted_at, lag(count(*)) OVER file AS previous_row_count
    FROM landed GROUP BY source_url, extracted_at WINDOW file AS (PARTITION BY source_url ORDER BY extracted_at)
), unchanged AS (
    FROM landed
    INTERSECT ALL
    SELECT landed.* REPLACE (loads.extracted_at AS extracted_at)
    FROM landed JOIN loads ON loads.source_url = landed.source_url AND previous_extracted_at = landed.extracted_at
)
SELECT source_url, extracted_at, previous_extracted_at, coalesce(kept, 0) AS unchanged_rows,
    row_count - unchanged_rows AS added_rows, previous_row_count - unchanged_rows AS removed_rows
FROM loads
LEFT JOIN (SELECT source_url, extracted_at, count(*) AS kept FROM unchanged GROUP BY ALL)
    USING (source_url, extracted_at)
WHERE previous_extracted_at IS NOT NULL
"""

_REQUIRED_COLUMNS = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "payment_type",
)
_MEASURES = ("passenger_count", "trip_distance", "fare_amount", "total_amount")
_RULE_VIOLATIONS_SQL = ", ".join(
    f"CASE WHEN {name} {'IS NULL' if name in _REQUIRED_COLUMNS else '< 0'} THEN '{name}' END"
    for name in _REQUIRED_COLUMNS + _MEASURES
)

QUARANTINED_ROWS = f"""
WITH {LANDED_CTE} SELECT *, concat_ws(',', {_RULE_VIOLATIONS_SQL}) AS failed_columns FROM landed WHERE failed_columns <> ''
"""
