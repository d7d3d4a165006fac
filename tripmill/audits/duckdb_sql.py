"""DuckDB reference queries that compute the expected audit results from the raw tables."""

from tripmill.functions.duckdb_sql import (
    cast_amount,
    integer,
    month,
    number,
    format_plain_number,
    time,
)
from tripmill.plans.duckdb_sql import FACT_CTE, RECORDS_CTE
from tripmill.services import SERVICES, YELLOW
from tripmill.sources.duckdb_sql import SPLIT_LINES_CTE

_PICKUPS_CTE = """pickups AS (
    SELECT 'yellow' AS service, file_month, tpep_pickup_datetime AS pickup FROM yellow_tripdata
    UNION ALL
    SELECT 'green', file_month, lpep_pickup_datetime FROM green_tripdata
    UNION ALL
    SELECT 'fhv', file_month, pickup_datetime FROM fhv_tripdata
)"""

_CELLS_CTE = f"""{SPLIT_LINES_CTE}, cells AS (
    FROM (
        SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell
        FROM split_lines WHERE len(fields) = len(names)
    ) WHERE cell <> ''
), headers AS (
    SELECT file_name, service, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
    FROM (SELECT *, string_split(header_line, ',') AS names FROM csv_files)
)"""

_DECLARED_COLUMNS = ", ".join(
    f"('{service.name}', '{name}', '{data_type}')"
    for service in SERVICES.values()
    for name, data_type in service.columns.items()
)

YELLOW_COLUMNS = " UNION ALL ".join(
    f"SELECT {position} AS column_no, '{name}' AS column_name, '{data_type}' AS data_type, "
    f"count(*) AS row_count, count({name}) AS non_null_count FROM yellow_tripdata"
    for position, (name, data_type) in enumerate(
        {**YELLOW.columns, "file_month": "date"}.items(), start=1
    )
)

SOURCE_FRESHNESS = """
SELECT *, date_diff('microsecond', max_loaded_at, TIMESTAMP '2025-12-03 06:00:00') / 3600e6 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT 'yellow_tripdata' AS source_table, max(tpep_pickup_datetime) AS max_loaded_at FROM yellow_tripdata
    UNION ALL
    SELECT 'green_tripdata', max(lpep_pickup_datetime) FROM green_tripdata
    UNION ALL
    SELECT 'fhv_tripdata', max(pickup_datetime) FROM fhv_tripdata
)
"""

INFERRED_CSV_TYPES = f"""
WITH {_CELLS_CTE}
SELECT file_name, CAST(column_no AS INTEGER) AS column_no, column_name,
    CASE count(cell)
        WHEN 0 THEN 'empty'
        WHEN count({integer("cell")}) FILTER (NOT contains(cell, '.')) THEN 'integer'
        WHEN count({number("cell")}) THEN 'double'
        WHEN count({time("cell")}) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count
FROM headers LEFT JOIN cells USING (file_name, column_no) GROUP BY 1, 2, 3
"""

CSV_CONTRACT_PROBLEMS = f"""
WITH {_CELLS_CTE}, declared AS (
    SELECT file_name, column_name, data_type
    FROM csv_files JOIN (VALUES {_DECLARED_COLUMNS}) AS types (service, column_name, data_type) USING (service)
), present AS (
    SELECT file_name, lower(column_name) AS column_name, min(column_no) AS column_no
    FROM headers WHERE service IN ('yellow', 'green', 'fhv') GROUP BY 1, 2
)
SELECT file_name, column_name, CASE WHEN column_no IS NULL THEN 'missing' ELSE 'unexpected' END AS problem,
    CAST(0 AS BIGINT) AS bad_values
FROM declared FULL JOIN present USING (file_name, column_name) WHERE column_no IS NULL OR data_type IS NULL
UNION ALL
SELECT file_name, column_name, 'wrong_type', count(*)
FROM declared JOIN present USING (file_name, column_name) JOIN cells USING (file_name, column_no)
WHERE CASE data_type
    WHEN 'bigint' THEN {integer("cell")} IS NULL
    WHEN 'double' THEN {number("cell")} IS NULL
    WHEN 'timestamp_ntz' THEN {time("cell")} IS NULL
END
GROUP BY 1, 2
"""

CSV_FILE_SIZES = """
SELECT file_name, CAST(coalesce(length(header_line) + 1, 0) + coalesce(line_bytes, 0) AS BIGINT) AS size_bytes,
    size_bytes > 1024 AS accepted, CASE WHEN accepted THEN coalesce(line_count, 0) ELSE 0 END AS lines_read
FROM csv_files LEFT JOIN (
    SELECT file_name, count(*) AS line_count, sum(octet_length(raw_line)) + count(*) AS line_bytes
    FROM csv_lines GROUP BY 1
) USING (file_name)
"""

MALFORMED_GREEN_IDS = f"""
SELECT column_name, raw_text, {integer("raw_text")} AS cast_value, count(*) AS row_count
FROM green_tripdata UNPIVOT (raw_text FOR column_name IN (vendorid, ratecodeid, pulocationid, dolocationid))
WHERE CAST(cast_value AS VARCHAR) IS DISTINCT FROM raw_text GROUP BY ALL
"""

_CODE_CHECKS = [
    ("vendorid", "accepted_values", "vendor_id", "1, 2, 4"),
    ("ratecodeid", "accepted_values", "rate_code_id", "1, 2, 3, 4, 5, 6"),
    ("trip_type", "accepted_values", "trip_type", "1, 2"),
    ("store_and_fwd_flag", "accepted_values", "store_and_fwd_flag", "'Y', 'N'"),
    (
        "pulocationid",
        "relationships",
        "pickup_location_id",
        "SELECT locationid FROM taxi_zone_lookup",
    ),
    (
        "dolocationid",
        "relationships",
        "dropoff_location_id",
        "SELECT locationid FROM taxi_zone_lookup",
    ),
    (
        "payment_type",
        "relationships",
        "payment_type",
        "SELECT payment_type FROM payment_type_lookup",
    ),
]

INVALID_CODE_VALUES = f"WITH {RECORDS_CTE} " + " UNION ALL ".join(
    f"SELECT lower(service_type) AS service, '{name}' AS column_name, '{check}' AS check_name, "
    f"CAST({column} AS VARCHAR) AS bad_value, count(*) AS row_count "
    f"FROM records WHERE {column} IS NOT NULL AND {column} NOT IN ({allowed}) GROUP BY 1, 4"
    for name, check, column, allowed in _CODE_CHECKS
)

_MEASURES = "passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount"

MEASURE_SIGN_PROFILE = f"""
SELECT service, file_month, column_name, count(*) AS row_count, count(*) - count(measure) AS null_rows,
    count(*) FILTER (measure < 0) AS negative_rows, count(*) FILTER (measure <= 0) AS non_positive_rows,
    min(measure) AS min_value, max(measure) AS max_value
FROM (
    SELECT 'yellow' AS service, file_month, {_MEASURES} FROM yellow_tripdata
    UNION ALL
    SELECT 'green', file_month, {_MEASURES} FROM green_tripdata
) UNPIVOT INCLUDE NULLS (measure FOR column_name IN ({_MEASURES}))
GROUP BY 1, 2, 3
"""


def _total_difference_sql(*service_fees: str) -> str:
    common_charges = "fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge congestion_surcharge".split()
    return " - ".join(
        [
            cast_amount("total_amount"),
            *(
                f"coalesce({cast_amount(name)}, 0)"
                for name in (*common_charges, *service_fees)
            ),
        ]
    )


TOTAL_MISMATCHES = f"""
SELECT service, file_month, vendor_id, count(gap) AS checked_rows, count(*) FILTER (gap > 0) AS overstated_rows,
    count(*) FILTER (gap < 0) AS understated_rows, coalesce(sum(gap), 0) AS unexplained_amount
FROM (
    SELECT 'yellow', file_month, vendorid, {_total_difference_sql("airport_fee", "cbd_congestion_fee")} FROM yellow_tripdata
    UNION ALL
    SELECT 'green', file_month, {integer("vendorid")}, {_total_difference_sql("ehail_fee")} FROM green_tripdata
) AS gaps (service, file_month, vendor_id, gap)
GROUP BY 1, 2, 3
"""

MONTHLY_FILE_AUDIT = f"""
WITH {_PICKUPS_CTE}, calendar AS (
    SELECT service,
        CAST(unnest(generate_series(min(file_month), max(file_month), INTERVAL 1 MONTH)) AS DATE) AS file_month
    FROM pickups GROUP BY 1
)
SELECT service, file_month, count(filed) = 0 AS missing, count(filed) AS row_count,
    count(*) FILTER (pickup < file_month) AS early_rows,
    count(*) FILTER (pickup >= file_month + INTERVAL 1 MONTH) AS overspill_rows,
    count(filed) - count(pickup) AS undated_rows,
    CAST(count(DISTINCT CAST(pickup AS DATE)) FILTER ({month("pickup")} = file_month) AS INTEGER) AS days_covered
FROM calendar LEFT JOIN (SELECT *, true AS filed FROM pickups) USING (service, file_month) GROUP BY 1, 2
"""

DUPLICATE_TRIP_KEYS = f"""
WITH {RECORDS_CTE}
SELECT md5(concat(vendor_id, '|', pickup_datetime, '|', pickup_location_id, '|', service_type)) AS trip_key,
    vendor_id, pickup_datetime, pickup_location_id, service_type,
    count(*) AS row_count, count(DISTINCT file_month) AS file_count
FROM records WHERE vendor_id IS NOT NULL GROUP BY 2, 3, 4, 5 HAVING count(*) > 1
"""

_HASHED = (
    "vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid"
)

ROW_HASH_COLLISIONS = f"""
SELECT md5(concat({_HASHED}, {format_plain_number("fare_amount")}, {format_plain_number("trip_distance")})) AS unique_row_id,
    count(DISTINCT ({_HASHED}, fare_amount, trip_distance)) AS variants, count(*) AS row_count
FROM yellow_tripdata GROUP BY 1 HAVING variants > 1
"""

DUPLICATE_TRIP_GROUPS = """
WITH RECURSIVE versions AS (
    SELECT {'vendor_id': vendorid, 'pickup_location_id': pulocationid, 'dropoff_location_id': dolocationid,
            'abs_total_amount': abs(total_amount)} AS ride,
        tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, count(*) AS copies
    FROM yellow_tripdata WHERE COLUMNS('^(vendorid|tpep_.*|..locationid|total_amount)$') IS NOT NULL GROUP BY ALL
), reached (ride, pickup, dropoff, other_pickup, other_dropoff) AS (
    SELECT ride, pickup, dropoff, pickup, dropoff FROM versions
    UNION
    SELECT reached.ride, reached.pickup, reached.dropoff, versions.pickup, versions.dropoff
    FROM reached JOIN versions
        ON versions.ride = reached.ride AND (versions.pickup = other_pickup OR versions.dropoff = other_dropoff)
)
SELECT ride.*, first_pickup, last_dropoff, row_count, versions
FROM (
    SELECT ride, first_pickup, max(dropoff) AS last_dropoff, CAST(sum(copies) AS BIGINT) AS row_count,
        count(*) AS versions
    FROM versions
    JOIN (SELECT ride, pickup, dropoff, min(other_pickup) AS first_pickup FROM reached GROUP BY ALL)
        USING (ride, pickup, dropoff)
    GROUP BY ALL HAVING row_count > 1
)
"""

LAYER_RECONCILIATION = f"""
WITH {FACT_CTE}
SELECT service_type, {month("pickup_datetime")} AS pickup_month, count(*) FILTER (is_raw) AS raw_rows,
    count(*) FILTER (vendor_id IS NULL) AS no_vendor_rows,
    count(vendor_id) FILTER (is_raw) - count(*) FILTER (NOT is_raw) AS duplicate_rows,
    count(*) FILTER (NOT is_raw) AS fact_rows,
    coalesce(sum(total_amount) FILTER (is_raw), 0) AS raw_total,
    coalesce(sum(total_amount) FILTER (NOT is_raw), 0) AS fact_total
FROM (SELECT *, true AS is_raw FROM records UNION ALL BY NAME SELECT *, false AS is_raw FROM fact) GROUP BY 1, 2
"""

HIGH_WATER_MISSED_TRIPS = f"""
WITH {RECORDS_CTE}, arrivals AS (
    SELECT service_type, pickup_datetime, min(file_month) AS file_month
    FROM records WHERE vendor_id IS NOT NULL GROUP BY vendor_id, pickup_datetime, pickup_location_id, service_type
)
SELECT file_month, service_type, high_water_mark, count(*) AS new_trips,
    count(high_water_mark) - count(*) FILTER (pickup_datetime > high_water_mark) AS missed_trips
FROM (
    SELECT *, (SELECT max(pickup_datetime) FROM arrivals WHERE file_month < this.file_month) AS high_water_mark
    FROM arrivals this
) GROUP BY 1, 2, 3
"""
