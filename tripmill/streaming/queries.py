"""Entry points that take a session and a data directory and run a streaming job over its stored topics.

Each processes all available input, stops, and returns a result that stays readable until the application ends.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.concurrency import run_concurrently
from tripmill.operators.columns import union_allow_missing_columns
from tripmill.scratch import create_session_dir, checkpoint_to_parquet
from tripmill.services import GREEN
from tripmill.sinks.database import DatabaseTable, KeyedTable, database_url
from tripmill.sources.seeds import read_lookup
from tripmill.sources.tables import SCHEMAS, read_table, table_path
from tripmill.streaming import lateness, live_report
from tripmill.streaming.topics import FolderTopic, read_parquet_stream


def _get_rides_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, "ride_messages"))


def _get_green_trips_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, "green_trip_messages"))


def _create_stream_dir(spark: SparkSession) -> str:
    return create_session_dir(spark, "stream")


def stream_late_ride_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ride lateness per hour, including how many rides a five-second watermark would drop."""
    return lateness.late_ride_audit(
        _get_rides_topic(spark, data_dir), _create_stream_dir(spark)
    ).catch_up()


def stream_landing_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily report from the landing table's files."""
    landing_df = read_parquet_stream(
        spark, table_path(data_dir, "trip_landing"), SCHEMAS["trip_landing"]
    )
    payment_lookup_df = read_lookup(spark, data_dir, "payment_lookup")
    return live_report.build_daily_report_job(
        landing_df, payment_lookup_df, _create_stream_dir(spark)
    ).catch_up()
