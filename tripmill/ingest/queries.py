"""Ingestion jobs with default settings, each taking a SparkSession and a data directory.

Each job writes to a new temporary directory, kept until the application exits, and returns the stored data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.concurrency import run_concurrently
from tripmill.ingest.api_load import ApiLoader
from tripmill.ingest.conversion import Conversion
from tripmill.ingest.lake_loads import RawStore
from tripmill.ingest.merge_load import MergeLoader
from tripmill.operators.columns import (
    cast_columns,
    add_missing_columns,
    union_all,
    union_allow_missing_columns,
)
from tripmill.periods import MonthRange
from tripmill.scratch import create_session_dir, checkpoint_to_parquet
from tripmill.services import FHV, GREEN, METERED_SERVICES, YELLOW, Service
from tripmill.sinks.database import DatabaseTable, database_url
from tripmill.sources.tables import read_table

FHV_MONTHS = MonthRange.parse("2019-01", "2021-07")

BACKFILL_COLUMNS = (
    "service",
    "file_month",
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "ehail_fee",
    "airport_fee",
)


def _make_fhv_converter(spark: SparkSession) -> Conversion:
    return Conversion(
        spark, create_session_dir(spark, "conversion"), FHV, tolerant=True
    )


def yellow_replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the yellow taxi files for 2019, then overwrite them with the first half of 2024."""
    store = RawStore(spark, create_session_dir(spark, "raw"))
    store.replace_load(data_dir, YELLOW, MonthRange.in_year(2019), load_id=1)
    store.replace_load(data_dir, YELLOW, MonthRange.in_year(2024, 1, 6), load_id=2)
    return store.table(YELLOW).read().drop("load_id")


def trips_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append six months of yellow and green trips, append two yellow months again, and summarise each load."""
    store = RawStore(spark, create_session_dir(spark, "raw"))
    store.append_load(data_dir, YELLOW, MonthRange.in_year(2024, 1, 6), load_id=1)
    store.append_load(data_dir, GREEN, MonthRange.in_year(2024, 1, 6), load_id=2)
    store.append_load(data_dir, YELLOW, MonthRange.in_year(2024, 5, 6), load_id=3)
    return union_all(map(store.load_summary, METERED_SERVICES))


def paged_api_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load records from the stored API pages, stopping at the first empty page."""
    return ApiLoader(spark, create_session_dir(spark, "api")).run(
        read_table(spark, data_dir, "trip_api_pages")
    )
