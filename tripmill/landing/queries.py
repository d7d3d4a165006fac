"""Landing jobs with default settings, each taking a SparkSession and a data directory.

Tables are written to a new temporary directory that is kept until the application exits.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.times import time_literal
from tripmill.landing import reloads
from tripmill.landing.daily_report import DailyReport, check_assets
from tripmill.landing.quarantine import quarantine_invalid_rows
from tripmill.periods import MonthRange, TimeWindow
from tripmill.plans import landing as models
from tripmill.scratch import create_session_dir, checkpoint_to_parquet
from tripmill.sources.seeds import read_lookup
from tripmill.sources.tables import LANDING_COLUMNS, LINEAGE_COLUMNS, read_table

REPORTING_WINDOW = TimeWindow.parse("2022-01-01", "2022-05-01")
FIRST_LOAD_TIME = datetime(2024, 7, 1, 6)


def _make_report_job(spark: SparkSession) -> DailyReport:
    return DailyReport(spark, create_session_dir(spark, "daily"))


def _read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_landing")


def _read_payment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lookup(spark, data_dir, "payment_lookup")


def scheduled_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job for each month from January to June 2024, rerun March, and return the report."""
    job = _make_report_job(spark)
    for run_index, month in enumerate(
        [*MonthRange.in_year(2024, 1, 6), date(2024, 3, 1)]
    ):
        job.run(
            data_dir,
            TimeWindow.of_month(month),
            FIRST_LOAD_TIME + timedelta(hours=run_index),
        )
    return job.report.read().drop("pickup_month")


def landing_window_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the yellow and green taxi files for the window from 15 January to 1 July 2024."""
    job = _make_report_job(spark)
    job.ingest(data_dir, TimeWindow.parse("2024-01-15", "2024-07-01"), FIRST_LOAD_TIME)
    return job.landing.read().select(
        *LANDING_COLUMNS, "ehail_fee", "airport_fee", *LINEAGE_COLUMNS
    )


def staging_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest version of each complete trip for January to April 2022, adding an ID and payment type name."""
    job = _make_report_job(spark)
    job.stage(
        _read_landing(spark, data_dir),
        _read_payment_lookup(spark, data_dir),
        REPORTING_WINDOW,
    )
    return job.staging.read().drop("pickup_month")


def daily_trips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip count, revenue and mean distance per day, service and payment type for January to April 2022."""
    job = _make_report_job(spark)
    staged_df = models.staging_trips(
        _read_landing(spark, data_dir),
        _read_payment_lookup(spark, data_dir),
        REPORTING_WINDOW,
    )
    job.publish(REPORTING_WINDOW, staged_df)
    return job.report.read().drop("pickup_month")


def staging_interval_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage data ingested before 5 May 2022, then refresh part of February and March with the reissued files."""
    job = _make_report_job(spark)
    landing_df = _read_landing(spark, data_dir)
    payments_df = _read_payment_lookup(spark, data_dir)
    job.stage(
        landing_df.filter(F.col("extracted_at") < time_literal(datetime(2022, 5, 5))),
        payments_df,
        REPORTING_WINDOW,
    )
    job.stage(
        landing_df,
        payments_df,
        TimeWindow.parse("2022-02-10 12:00", "2022-03-20 06:00"),
    )
    return job.staging.read().drop("pickup_month")


def staging_and_report_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of every check on the payment lookup, the staged trips and the daily report."""
    payments_df = _read_payment_lookup(spark, data_dir)
    staged_df = checkpoint_to_parquet(
        models.staging_trips(
            _read_landing(spark, data_dir), payments_df, REPORTING_WINDOW
        )
    )
    return check_assets(payments_df, staged_df, models.daily_trips_report(staged_df))


def upsert_restated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landing loads sequentially into a table with the latest version of each trip."""
    table = reloads.restated_trips_table(
        spark, f"{create_session_dir(spark, 'reloads')}/trips"
    )
    reloads.upsert_loads(table, _read_landing(spark, data_dir))
    return table.read().drop(*table.partition_columns)


def delete_insert_reloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the landing loads sequentially using delete+insert, keeping only the latest version of each file."""
    table = reloads.latest_files_table(
        spark, f"{create_session_dir(spark, 'reloads')}/files"
    )
    reloads.replace_reloaded_files(table, _read_landing(spark, data_dir))
    return table.read().drop(*table.partition_columns)


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed rows for each reload of a file."""
    return reloads.diff_reloads(_read_landing(spark, data_dir))


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the landing table into clean and quarantined rows, and return the latter with their failed columns."""
    _, quarantined_df = quarantine_invalid_rows(
        _read_landing(spark, data_dir),
        f"{create_session_dir(spark, 'quarantine')}/landing",
    )
    return quarantined_df
