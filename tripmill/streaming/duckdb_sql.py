"""DuckDB reference queries for the expected output of the streaming jobs, run over the stored topics."""

from __future__ import annotations

from collections.abc import Mapping

from tripmill.functions.duckdb_sql import (
    TIME_FORMAT,
    integer,
    json_field,
    json_well_formed,
)
from tripmill.plans.duckdb_sql import LANDED_CTE, REPORT_CTE, build_staging_sql

_COMMON_FIELD_KINDS = {
    "PULocationID": "integer",
    "DOLocationID": "integer",
    "trip_distance": "number",
    "total_amount": "number",
}


def _decode_messages_sql(
    table: str,
    pickup_field: str,
    pickup_kind: str,
    extra_field_kinds: Mapping[str, str],
) -> str:
    field_kinds = {**_COMMON_FIELD_KINDS, **extra_field_kinds}
    return f"""(
        SELECT msg_offset, payload, {json_well_formed("message", {**field_kinds, pickup_field: pickup_kind})} AS well_formed,
            {", ".join(f"{json_field('message', name, kind)} AS {name.lower()}" for name, kind in field_kinds.items())},
            {json_field("message", pickup_field, pickup_kind)} AS pickup_datetime
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS message FROM {table})
    )"""


_GREEN_FIELD_KINDS = {
    "lpep_dropoff_datetime": "time",
    "tip_amount": "number",
    "passenger_count": "integer",
}
_TOPICS_CTE = f"""all_rides AS {_decode_messages_sql("ride_messages", "tpep_pickup_datetime", "millis", {})},
    all_green AS {_decode_messages_sql("green_trip_messages", "lpep_pickup_datetime", "time", _GREEN_FIELD_KINDS)},
    rides AS (FROM all_rides WHERE well_formed AND pickup_datetime IS NOT NULL),
    green AS (FROM all_green WHERE well_formed AND pickup_datetime IS NOT NULL)"""
_RIDE_COLUMNS = (
    "pulocationid, dolocationid, trip_distance, total_amount, pickup_datetime"
)
_HOUR = "date_trunc('hour', pickup_datetime)"


def _finite_or_null_sql(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END AS {column}"


PUBLISHED_GREEN_FIELDS = f"""
SELECT {integer("pulocationid")} AS pulocationid, {integer("dolocationid")} AS dolocationid, {_finite_or_null_sql("trip_distance")},
    strftime(lpep_pickup_datetime, {TIME_FORMAT}) AS lpep_pickup_datetime,
    strftime(lpep_dropoff_datetime, {TIME_FORMAT}) AS lpep_dropoff_datetime,
    {_finite_or_null_sql("total_amount")}, {_finite_or_null_sql("tip_amount")}, passenger_count
FROM green_tripdata
"""

PUBLISHED_YELLOW_FIELDS_SQL = f"""
SELECT pulocationid, dolocationid, {_finite_or_null_sql("trip_distance")}, {_finite_or_null_sql("total_amount")},
    CAST(floor(epoch_us(tpep_pickup_datetime) / 1000) AS BIGINT) AS tpep_pickup_datetime
FROM yellow_tripdata
"""

WELL_FORMED_RIDES_SQL = (
    f"WITH {_TOPICS_CTE} SELECT {_RIDE_COLUMNS} FROM all_rides WHERE well_formed"
)

DISTINCT_RIDES_SQL = f"WITH {_TOPICS_CTE} SELECT DISTINCT {_RIDE_COLUMNS} FROM rides"

HOURLY_ZONE_REVENUE_SQL = f"""
WITH {_TOPICS_CTE}
SELECT {_HOUR} AS window_start, pulocationid, count(*) AS num_trips, sum(total_amount) AS total_revenue
FROM rides WHERE pulocationid IS NOT NULL GROUP BY ALL
"""

FINALIZED_HOURLY_ZONE_REVENUE_SQL = f"""
WITH {_TOPICS_CTE}, located AS (FROM rides WHERE pulocationid IS NOT NULL)
SELECT {_HOUR} AS window_start, pulocationid, count(*) AS num_trips, sum(total_amount) AS total_revenue
FROM located WHERE window_start + INTERVAL 3605 SECONDS <= (SELECT max(pickup_datetime) FROM located) GROUP BY ALL
"""

FIVE_MINUTE_ZONE_COUNTS_SQL = f"""
WITH {_TOPICS_CTE}
SELECT time_bucket(INTERVAL 5 MINUTES, pickup_datetime) AS window_start, pulocationid, count(*) AS num_trips
FROM green WHERE pulocationid IS NOT NULL GROUP BY ALL
"""

REPLAYED_ZONE_COUNTS_SQL = f"""
SELECT window_start, zone_id AS pulocationid, count(*) AS num_trips
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTES, lpep_pickup_datetime) AS window_start, {integer("pulocationid")} AS zone_id
    FROM green_tripdata
) WHERE window_start IS NOT NULL AND zone_id IS NOT NULL GROUP BY ALL
"""

ZONE_SESSIONS_SQL = f"""
WITH {_TOPICS_CTE}, marked AS (
    SELECT pulocationid, pickup_datetime,
        pickup_datetime > lag(pickup_datetime) OVER (PARTITION BY pulocationid ORDER BY pickup_datetime)
            + INTERVAL 5 MINUTES AS after_pause
    FROM green WHERE pulocationid IS NOT NULL
)
SELECT min(pickup_datetime) AS session_start, max(pickup_datetime) + INTERVAL 5 MINUTES AS session_end,
    pulocationid, count(*) AS num_trips
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY pulocationid ORDER BY pickup_datetime) AS pauses
    FROM marked
) GROUP BY pulocationid, pauses
"""

HOURLY_TIPS_SQL = f"""
WITH {_TOPICS_CTE} SELECT {_HOUR} AS window_start, sum(tip_amount) AS total_tip_amount FROM green GROUP BY 1
"""

LONG_TRIP_COUNTS_SQL = f"""
WITH {_TOPICS_CTE}
SELECT count(*) AS total_messages, count(*) FILTER (trip_distance > 5) AS long_trips FROM all_green WHERE well_formed
"""

HOURLY_LATENESS_SQL = f"""
WITH {_TOPICS_CTE}, lags AS (
    SELECT {_HOUR} AS window_start,
        max(pickup_datetime) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front,
        greatest(date_diff('millisecond', pickup_datetime, front), 0) AS lag_ms
    FROM rides
)
SELECT window_start, count(*) AS num_trips, count(*) FILTER (lag_ms > 0) AS out_of_order,
    count(*) FILTER (lag_ms > 5000) AS behind_watermark,
    count(*) FILTER (front >= window_start + INTERVAL 3605 SECONDS) AS missed_window, max(lag_ms) AS max_lag_ms
FROM lags GROUP BY 1
"""

DEAD_LETTERS_SQL = f"""
WITH {_TOPICS_CTE}
SELECT topic, msg_offset,
    CASE
        WHEN coalesce(trim(payload, ' '), '') = '' THEN 'empty'
        WHEN NOT well_formed THEN 'malformed'
        WHEN pickup_datetime IS NULL THEN 'no_pickup_time'
        WHEN pulocationid IS NULL THEN 'no_pickup_zone'
    END AS reason,
    payload
FROM (SELECT 'rides' AS topic, * FROM all_rides UNION ALL BY NAME SELECT 'green-trips' AS topic, * FROM all_green)
WHERE reason IS NOT NULL
"""

HOURLY_BOROUGH_REVENUE_SQL = f"""
WITH {_TOPICS_CTE}
SELECT {_HOUR} AS window_start, service_type, coalesce(borough, 'Unknown') AS pickup_borough,
    count(*) AS num_trips, sum(total_amount) AS total_revenue
FROM (SELECT 'Yellow' AS service_type, * FROM rides UNION ALL BY NAME SELECT 'Green' AS service_type, * FROM green)
LEFT JOIN taxi_zone_lookup ON locationid = pulocationid GROUP BY ALL
"""

FULL_DAILY_REPORT_SQL = f"WITH {LANDED_CTE}, staged AS ({build_staging_sql('true')}), {REPORT_CTE} SELECT * FROM report"

WINDOW_RESULTS_SQL = f"""
SELECT result_table, window_start, session_end, pulocationid, num_trips, total_revenue, total_tip_amount
FROM (
    SELECT 'processed_events_aggregated' AS result_table, * FROM ({HOURLY_ZONE_REVENUE_SQL})
    UNION ALL BY NAME
    SELECT 'green_trip_window_5min' AS result_table, * FROM ({FIVE_MINUTE_ZONE_COUNTS_SQL})
    UNION ALL BY NAME
    SELECT 'green_trip_tips_hourly' AS result_table, * FROM ({HOURLY_TIPS_SQL})
    UNION ALL BY NAME
    SELECT 'green_trip_sessions_5min' AS result_table, session_start AS window_start,
        least(session_end, TIMESTAMP '9999-12-31 23:59:59') AS session_end, pulocationid, num_trips
    FROM ({ZONE_SESSIONS_SQL})
)
"""
