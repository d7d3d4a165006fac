"""DuckDB reference queries for the expected output of the warehouse jobs, run over the raw tables."""

from tripmill.functions.duckdb_sql import month
from tripmill.ingest.duckdb_sql import CONVERTED_TABLES
from tripmill.plans.duckdb_sql import FACT_CTE, MONTHLY_CTE, RECORDS_CTE, build_fact_sql

STG_GREEN_TRIPS_SQL = f"""
WITH {RECORDS_CTE}
SELECT * EXCLUDE (service_type, file_month) FROM records WHERE service_type = 'Green' AND vendor_id IS NOT NULL
"""

STG_YELLOW_TRIPS_SQL = f"""
WITH {RECORDS_CTE}
SELECT * EXCLUDE (service_type, file_month, trip_type, ehail_fee)
FROM records WHERE service_type = 'Yellow' AND vendor_id IS NOT NULL
"""

STG_FHV_TRIPS_SQL = "SELECT * FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL"

INT_TRIPS_UNIONED_SQL = f"""
WITH {RECORDS_CTE}
SELECT * EXCLUDE (service_type, file_month), service_type FROM records WHERE vendor_id IS NOT NULL
"""

INT_TRIPS_SQL = f"""
WITH {FACT_CTE}
SELECT * EXCLUDE (pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, trip_duration_minutes) FROM fact
"""

FCT_TRIPS_SQL = f"WITH {FACT_CTE} SELECT * FROM fact"

FCT_TRIPS_INCREMENTAL_SQL = f"""
WITH {FACT_CTE}, first_run AS ({build_fact_sql("file_month < DATE '2024-04-01'")})
SELECT * FROM first_run
UNION ALL
SELECT * FROM fact WHERE pickup_datetime > (SELECT max(pickup_datetime) FROM first_run)
"""

DIM_ZONES_SQL = "SELECT locationid AS location_id, borough, zone, service_zone FROM taxi_zone_lookup"

DIM_VENDORS_SQL = f"""
WITH {FACT_CTE}
SELECT DISTINCT vendor_id, vendor_name
FROM fact LEFT JOIN (
    VALUES (1, 'Creative Mobile Technologies'), (2, 'VeriFone Inc.'), (4, 'Unknown/Other')
) AS makers (id, vendor_name) ON id = vendor_id
"""

MONTHLY_ZONE_REVENUE_SQL = f"WITH {MONTHLY_CTE} SELECT * FROM monthly"

ARCHIVE_ZONE_REVENUE_SQL = (
    f"WITH {CONVERTED_TABLES}, {MONTHLY_CTE} SELECT * FROM monthly"
)

PUBLISHED_MODEL_TOTALS_SQL = f"""
WITH {MONTHLY_CTE}, staged AS (FROM records WHERE vendor_id IS NOT NULL), model_rows (model, amount, in_dev) AS (
    SELECT unnest(['stg_' || lower(service_type) || '_tripdata', 'int_trips_unioned']), total_amount,
        {month("pickup_datetime")} = DATE '2019-01-01'
    FROM staged
    UNION ALL
    SELECT unnest(['int_trips', 'fct_trips']), total_amount, {month("pickup_datetime")} = DATE '2019-01-01' FROM fact
    UNION ALL
    SELECT 'fct_monthly_zone_revenue', revenue_monthly_total_amount, revenue_month = DATE '2019-01-01' FROM monthly
    UNION ALL
    SELECT 'dim_vendors', NULL, bool_or({month("pickup_datetime")} = DATE '2019-01-01') FROM fact GROUP BY vendor_id
    UNION ALL
    SELECT 'dim_zones', NULL, true FROM taxi_zone_lookup
    UNION ALL
    SELECT 'stg_fhv_tripdata', NULL, true FROM ({STG_FHV_TRIPS_SQL})
), models AS (
    SELECT target, unnest([
        'stg_green_tripdata', 'stg_yellow_tripdata', 'stg_fhv_tripdata', 'int_trips_unioned', 'int_trips', 'fct_trips',
        'fct_monthly_zone_revenue', 'dim_zones', 'dim_vendors'
    ]) AS model
    FROM (VALUES ('prod'), ('dev')) AS targets (target)
)
SELECT target, models.model, if(models.model LIKE 'stg%', 'view', 'table') AS kind,
    count(model_rows.model) AS row_count, CAST(sum(amount) AS DECIMAL(38, 3)) AS total_amount
FROM models LEFT JOIN model_rows ON model_rows.model = models.model AND (target = 'prod' OR in_dev)
GROUP BY ALL
"""

DEV_REVENUE_SQL = f"""
WITH {MONTHLY_CTE}
SELECT pickup_zone, revenue_month, service_type, total_monthly_trips, revenue_monthly_total_amount
FROM monthly WHERE revenue_month = DATE '2019-01-01'
"""


def _build_test_queries(
    model: str,
    relation: str,
    not_null_columns: str,
    unique_key: str = "",
    has_service: bool = False,
) -> list[str]:
    checks = [
        ("not_null", name, f"SELECT count(*) - count({name}) FROM {relation}")
        for name in not_null_columns.split()
    ]
    if unique_key:
        key_not_null_sql = " AND ".join(
            f"{name} IS NOT NULL" for name in unique_key.split(",")
        )
        duplicates_sql = f"SELECT 1 FROM {relation} WHERE {key_not_null_sql} GROUP BY {unique_key} HAVING count(*) > 1"
        checks.append(
            ("unique", unique_key, f"SELECT count(*) FROM ({duplicates_sql})")
        )
    if has_service:
        invalid_services_sql = f"SELECT count(DISTINCT service_type) FROM {relation} WHERE service_type NOT IN ('Green', 'Yellow')"
        checks.append(("accepted_values", "service_type", invalid_services_sql))
    return [
        f"SELECT '{model}', '{test_name}', '{column}', ({failure_count_sql})"
        for test_name, column, failure_count_sql in checks
    ]


_TRIP_NOT_NULL_COLUMNS = "trip_id vendor_id service_type pickup_datetime total_amount"
_REVENUE_NOT_NULL_COLUMNS = "pickup_zone revenue_month service_type revenue_monthly_total_amount total_monthly_trips"
_TEST_QUERIES = [
    *_build_test_queries(
        "stg_green_trips",
        "(FROM staged WHERE service_type = 'Green')",
        "vendor_id pickup_datetime",
    ),
    *_build_test_queries(
        "stg_yellow_trips",
        "(FROM staged WHERE service_type = 'Yellow')",
        "vendor_id pickup_datetime",
    ),
    *_build_test_queries(
        "int_trips", "fact", _TRIP_NOT_NULL_COLUMNS, "trip_id", has_service=True
    ),
    *_build_test_queries(
        "fct_trips", "fact", _TRIP_NOT_NULL_COLUMNS, "trip_id", has_service=True
    ),
    *(
        f"SELECT 'fct_trips', 'relationships', '{name}', count({name}) "
        f"FROM fact ANTI JOIN taxi_zone_lookup ON {name} = locationid"
        for name in ("pickup_location_id", "dropoff_location_id")
    ),
    *_build_test_queries(
        "dim_zones", f"({DIM_ZONES_SQL})", "location_id", "location_id"
    ),
    *_build_test_queries(
        "dim_vendors", "(SELECT DISTINCT vendor_id FROM fact)", "vendor_id", "vendor_id"
    ),
    *_build_test_queries(
        "payment_type_lookup", "payment_type_lookup", "payment_type", "payment_type"
    ),
    *_build_test_queries(
        "monthly_zone_revenue",
        "monthly",
        _REVENUE_NOT_NULL_COLUMNS,
        "pickup_zone,revenue_month,service_type",
        True,
    ),
]

TEST_FAILURES_SQL = f"""
WITH {MONTHLY_CTE}, staged AS (FROM records WHERE vendor_id IS NOT NULL)
SELECT *, failures = 0 AS passed
FROM ({" UNION ALL ".join(_TEST_QUERIES)}) AS outcomes (model, test_name, column_name, failures)
"""

ZONE_REVENUE_RANKING_SQL = f"""
WITH {MONTHLY_CTE}, yearly AS (
    SELECT pickup_zone, sum(revenue_monthly_total_amount) AS total_revenue
    FROM monthly WHERE service_type = 'Green' AND year(revenue_month) = 2020 GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, pickup_zone) AS INTEGER) AS revenue_rank, * FROM yearly
"""

MONTHLY_TRIP_TOTAL_SQL = f"""
WITH {MONTHLY_CTE}
SELECT CAST(sum(total_monthly_trips) AS BIGINT) AS total_trips, count(*) AS zone_rows
FROM monthly WHERE service_type = 'Green' AND revenue_month = DATE '2019-10-01'
"""

ZONE_REVENUE_GROWTH_SQL = f"""
WITH {MONTHLY_CTE}, dated AS (
    SELECT pickup_zone, service_type, revenue_month, coalesce(revenue_monthly_total_amount, 0) AS revenue
    FROM monthly WHERE revenue_month IS NOT NULL
)
SELECT this.*, earlier.revenue AS previous_revenue,
    CASE WHEN earlier.revenue > 0 THEN (this.revenue - earlier.revenue) / earlier.revenue END AS growth,
    sum(this.revenue) OVER (
        PARTITION BY this.pickup_zone, this.service_type, year(this.revenue_month) ORDER BY this.revenue_month
    ) AS year_to_date
FROM dated this LEFT JOIN dated earlier
    ON (earlier.pickup_zone, earlier.service_type) = (this.pickup_zone, this.service_type)
    AND earlier.revenue_month = this.revenue_month - INTERVAL 1 MONTH
"""

REFRESHED_MONTHLY_REVENUE_SQL = f"""
WITH {MONTHLY_CTE}
SELECT pickup_zone, revenue_month, service_type, total_monthly_trips, revenue_monthly_total_amount,
    EXISTS (
        FROM records
        WHERE file_month >= DATE '2025-11-01' AND vendor_id IS NOT NULL AND records.service_type = monthly.service_type
            AND {month("pickup_datetime")} IS NOT DISTINCT FROM revenue_month
    ) AS refreshed
FROM monthly
"""

TOTALS_BY_DROPOFF_DATE_SQL = """
SELECT CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date, vendorid, count(*) AS row_count,
    sum(total_amount) AS total_amount
FROM yellow_tripdata GROUP BY ALL
"""

EXTERNAL_TABLE_COUNTS_SQL = """
SELECT unnest(['external', 'stored']) AS table_kind, count(*) AS row_count,
    count(tpep_pickup_datetime) FILTER (fare_amount = 0) AS zero_fare_trips
FROM yellow_tripdata
"""

VENDORS_IN_DROPOFF_RANGE_SQL = """
SELECT DISTINCT vendorid AS vendor_id
FROM yellow_tripdata WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
"""
