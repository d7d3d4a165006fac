"""DuckDB reference queries that compute the expected results of the ingestion jobs from the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from tripmill.functions.duckdb_sql import (
    json_field,
    json_well_formed,
    format_plain_number,
    cast_text,
)
from tripmill.services import FHV, GREEN, ID_COLUMNS, YELLOW, Service
from tripmill.sources.duckdb_sql import SPLIT_LINES_CTE, field, validated_lines_sql


def _typed_columns_sql(types: Mapping[str, str]) -> str:
    return ", ".join(
        f"{cast_text(field(name), data_type)} AS {name}"
        for name, data_type in types.items()
    )


def _merged_rows_sql(service: Service, excluded_columns: str) -> str:
    hash_columns = (
        f"vendorid, {service.pickup}, {service.dropoff}, pulocationid, dolocationid"
    )
    return f"""
    WITH {SPLIT_LINES_CTE}, typed_lines AS (
        SELECT file_month, file_name AS filename, {_typed_columns_sql({**service.columns, **dict.fromkeys(ID_COLUMNS, "string")})}
        FROM {validated_lines_sql(service)} WHERE intact
    )
    SELECT md5(concat({hash_columns}, {format_plain_number("fare_amount")}, {format_plain_number("trip_distance")})) AS unique_row_id,
        * EXCLUDE ({excluded_columns})
    FROM typed_lines QUALIFY rank() OVER (PARTITION BY unique_row_id ORDER BY file_month) = 1
    """


YELLOW_CSV_ROWS = f"""
WITH {SPLIT_LINES_CTE}
SELECT * EXCLUDE (airport_fee, cbd_congestion_fee)
FROM (SELECT {_typed_columns_sql(YELLOW.columns)} FROM {validated_lines_sql(YELLOW)} WHERE intact)
"""

YELLOW_MERGED_ROWS = _merged_rows_sql(
    YELLOW, "file_month, airport_fee, cbd_congestion_fee"
)

GREEN_MERGED_ROWS = _merged_rows_sql(GREEN, "file_month")

YELLOW_REPLACED_ROWS = "SELECT * FROM yellow_tripdata WHERE file_month BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'"

APPENDED_LOADS = """
SELECT load_id, service, file_month, count(*) AS row_count, min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM (
    SELECT 'yellow' AS service, file_month, tpep_pickup_datetime AS pickup FROM yellow_tripdata
    UNION ALL
    SELECT 'green', file_month, lpep_pickup_datetime FROM green_tripdata
)
JOIN (VALUES (1, 'yellow', 1), (2, 'green', 1), (3, 'yellow', 5)) AS loads (load_id, service, first_month)
    USING (service)
WHERE year(file_month) = 2024 AND month(file_month) BETWEEN first_month AND 6
GROUP BY ALL
"""

CONVERTED_ROWS = f"""
WITH {SPLIT_LINES_CTE}
SELECT service, file_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, lpep_pickup_datetime,
    lpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, store_and_fwd_flag, pulocationid, dolocationid,
    payment_type, trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    total_amount, congestion_surcharge, ehail_fee, airport_fee
FROM (
    SELECT service, file_month, {_typed_columns_sql({**GREEN.columns, **YELLOW.columns})}
    FROM ({validated_lines_sql(YELLOW)} UNION ALL {validated_lines_sql(GREEN)})
    WHERE intact AND year(file_month) IN (2019, 2020)
)
"""

# CTEs used in place of the raw tables.
CONVERTED_TABLES = ", ".join(
    [
        SPLIT_LINES_CTE,
        *(f"""{service.table} AS (
                SELECT {_typed_columns_sql(service.columns)}, file_month
                FROM {validated_lines_sql(service)} WHERE intact AND year(file_month) IN (2019, 2020)
            )""" for service in (YELLOW, GREEN)),
    ]
)

FHV_WELL_FORMED_ROWS = f"""
WITH {SPLIT_LINES_CTE}
SELECT {_typed_columns_sql({**FHV.columns, "base_name": "string"})}, file_month
FROM {validated_lines_sql(FHV)} WHERE well_formed AND file_month BETWEEN DATE '2019-01-01' AND DATE '2021-07-31'
"""

FHV_MONTH_OUTCOMES = f"""
WITH {SPLIT_LINES_CTE}, counts AS (
    SELECT file_name, count(*) FILTER (well_formed) AS kept, count(*) FILTER (NOT well_formed) AS dropped
    FROM {validated_lines_sql(FHV)} GROUP BY ALL
)
SELECT file_month,
    CASE WHEN file_name IS NULL THEN 'missing' WHEN kept > 0 THEN 'converted' ELSE 'failed' END AS status,
    coalesce(kept, 0) AS rows_kept, coalesce(dropped, 0) AS lines_dropped
FROM (SELECT CAST(DATE '2019-01-01' + to_months(CAST(range AS INTEGER)) AS DATE) AS file_month FROM range(31))
LEFT JOIN (FROM csv_files WHERE service = 'fhv') USING (file_month)
LEFT JOIN counts USING (file_name)
"""

_RECORD_KINDS = {
    "vendor_id": "integer",
    "payment_method": "text",
    "pickup_datetime": "time",
    "dropoff_datetime": "time",
    "passenger_count": "integer",
    **dict.fromkeys(
        ("trip_distance", "fare_amount", "tip_amount", "total_amount"), "number"
    ),
}

API_RECORDS = f"""
WITH arrays AS (
    SELECT page_no, json_extract(page, '$[*]') AS records
    FROM (SELECT page_no, CASE WHEN json_valid(body) THEN body END AS page FROM trip_api_pages WHERE page_no >= 1)
    WHERE json_type(page) = 'ARRAY'
), records AS (
    SELECT page_no, CAST(generate_subscripts(records, 1) AS INTEGER) AS record_no, unnest(records) AS record
    FROM arrays
    WHERE NOT EXISTS (FROM arrays earlier WHERE len(earlier.records) = 0 AND earlier.page_no < arrays.page_no)
)
SELECT page_no, record_no, {", ".join(f"{json_field('record', *kind)} AS {kind[0]}" for kind in _RECORD_KINDS.items())}
FROM records QUALIFY bool_and({json_well_formed("record", _RECORD_KINDS)}) OVER (PARTITION BY page_no)
"""
