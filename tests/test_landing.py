"""Tests for landing job reruns and failure recovery."""

import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.helpers import at, data_files, stopped_in
from tripmill.landing import duckdb_sql, queries, reloads
from tripmill.landing.daily_report import DailyReport
from tripmill.landing.quarantine import quarantine_invalid_rows
from tripmill.operators.columns import add_missing_columns
from tripmill.periods import TimeWindow
from tripmill.plans.landing import normalize_landed_trips
from tripmill.services import GREEN
from tripmill.sinks.table import Table
from tripmill.sources.tables import LANDING_COLUMNS, create_local_dataframe, read_table

MARCH = TimeWindow.parse("2024-03-01", "2024-04-01")


@pytest.fixture
def landing(spark, odd_dir):
    return read_table(spark, odd_dir, "trip_landing")


def test_window_ingest_loads_whole_files_with_lineage_columns(spark, data_dir):
    expected_sql = f"""
        SELECT vendorid, tpep_pickup_datetime, lpep_pickup_datetime, NULL::VARCHAR AS pickup_datetime,
            tpep_dropoff_datetime, lpep_dropoff_datetime, NULL::VARCHAR AS dropoff_datetime, pulocationid, dolocationid,
            payment_type, passenger_count::DOUBLE AS passenger_count, trip_distance, fare_amount, total_amount,
            ehail_fee, airport_fee, taxi_type,
            '{data_dir}/' || taxi_type || strftime(file_month, '_tripdata_%Y-%m.parquet') AS source_url,
            TIMESTAMP '2024-07-01 06:00:00' AS extracted_at
        FROM ({duckdb_sql.FIRST_HALF_OF_2024})
    """
    assert_matches_sql(
        queries.landing_window_ingest(spark, data_dir), expected_sql, data_dir
    )


def test_window_without_files_succeeds_as_noop(spark, odd_dir, tmp_path):
    job = DailyReport(spark, str(tmp_path))
    check_results = job.run(
        odd_dir, TimeWindow.parse("2001-01-01", "2001-02-01"), at("2024-07-01")
    )
    assert check_results.filter("passed").count() == 24
    assert job.landing.read().isEmpty()
    assert job.report.read().isEmpty()


def test_rerun_after_failure_produces_same_report(spark, odd_dir, tmp_path):
    baseline_job, restarted_job = (
        DailyReport(spark, str(tmp_path / name)) for name in ("unbroken", "stopped")
    )
    baseline_job.run(odd_dir, MARCH, at("2024-04-01"), [GREEN])
    with stopped_in(DailyReport, "publish"):
        restarted_job.run(odd_dir, MARCH, at("2024-04-01"), [GREEN])
    restarted_job.run(odd_dir, MARCH, at("2024-04-02"), [GREEN])

    assert not baseline_job.report.read().isEmpty()
    assert_rows_equal(restarted_job.report.read(), baseline_job.report.read().collect())
    assert (
        restarted_job.landing.read().count() == 2 * baseline_job.landing.read().count()
    )
    assert "tolls_amount" in restarted_job.landing.read().columns


def test_upsert_rerun_after_failure_produces_same_table(
    spark, landing, odd_dir, tmp_path
):
    table = reloads.restated_trips_table(spark, str(tmp_path / "trips"))
    with stopped_in(Table, "_publish"):
        reloads.upsert_loads(table, landing)
    reloads.upsert_loads(table, landing)
    assert_matches_sql(
        table.read().drop("pickup_day"), duckdb_sql.RESTATED_TRIPS, odd_dir
    )
    reloads.apply_new_loads(landing, table, pytest.fail)


def make_landing_df(spark, *rows):
    """Build a landing DataFrame from (source URL, load time, pickup time, total amount) tuples."""
    schema = "source_url string, extracted_at timestamp_ntz, tpep_pickup_datetime timestamp_ntz, total_amount double"
    df = create_local_dataframe(
        spark,
        [
            (url, at(loaded_at), at(pickup), total)
            for url, loaded_at, pickup, total in rows
        ],
        schema,
    )
    return add_missing_columns(
        df.selectExpr("*", "'yellow' taxi_type", "1L vendorid", "1L pulocationid"),
        LANDING_COLUMNS,
    )


NEWER_ROWS = [
    ("a", "2022-05-02", "2022-01-01", 2.0),
    ("a", "2022-05-02", "2022-01-02", 2.0),
]
OLDER_ROWS = [
    ("a", "2022-05-01", "2022-01-01", 1.0),
    ("b", "2022-05-01", "2022-02-01", 1.0),
]


def test_upsert_of_late_arriving_load_keeps_newer_values_and_rewrites_one_partition(
    spark, tmp_path
):
    table = reloads.restated_trips_table(spark, str(tmp_path / "trips"))
    reloads.upsert_loads(table, make_landing_df(spark, *NEWER_ROWS))
    files_before = data_files(table.path)
    reloads.upsert_loads(table, make_landing_df(spark, *NEWER_ROWS, *OLDER_ROWS))
    older_ts = at("2022-05-01")
    newer_ts = at("2022-05-02")
    assert_rows_equal(
        table.read().select("total_amount", "first_loaded_at", "last_loaded_at"),
        [
            (2.0, older_ts, newer_ts),
            (2.0, newer_ts, newer_ts),
            (1.0, older_ts, older_ts),
        ],
    )
    assert {path.parent.name for path in files_before - data_files(table.path)} == {
        "pickup_day=2022-01-01"
    }


def test_late_arriving_load_replaces_only_files_without_newer_version(spark, tmp_path):
    table = reloads.latest_files_table(spark, str(tmp_path / "files"))
    for rows in (NEWER_ROWS, NEWER_ROWS + OLDER_ROWS):
        reloads.replace_reloaded_files(table, make_landing_df(spark, *rows))
    assert_rows_equal(
        table.read().select("source_url", "total_amount"),
        [("a", 2.0), ("a", 2.0), ("b", 1.0)],
    )


def test_reloading_one_file_rewrites_only_its_partition(
    spark, landing, odd_dir, tmp_path
):
    table = reloads.latest_files_table(spark, str(tmp_path / "files"))
    reloads.replace_reloaded_files(table, landing)
    files_before = data_files(table.path)
    reloads.replace_reloaded_files(table, landing.filter("source_url = ''"))
    assert len({path.parent for path in files_before - data_files(table.path)}) == 1
    assert_matches_sql(
        table.read().drop("source_key"), duckdb_sql.LATEST_FILE_VERSIONS, odd_dir
    )


def test_every_landed_row_is_either_valid_or_quarantined(landing, tmp_path):
    valid_df, quarantined_df = quarantine_invalid_rows(landing, str(tmp_path / "split"))
    assert not valid_df.isEmpty()
    assert_rows_equal(
        valid_df.unionByName(quarantined_df.drop("failed_columns")),
        normalize_landed_trips(landing).collect(),
    )
