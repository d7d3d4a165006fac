"""Schemas and readers for a data folder's raw tables, each stored as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.services import SERVICES, Service

RawTrips = Mapping[Service, DataFrame]


def to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


MESSAGE_SCHEMA = "msg_offset bigint, sent_at timestamp_ntz, payload string"

# Landed files use one of three naming conventions for timestamp columns, so the landing table includes all three.
LANDING_COLUMNS = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "lpep_pickup_datetime": "timestamp_ntz",
    "pickup_datetime": "string",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
    "dropoff_datetime": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "double",
    "total_amount": "double",
}
LINEAGE_COLUMNS = {
    "taxi_type": "string",
    "source_url": "string",
    "extracted_at": "timestamp_ntz",
}

SCHEMAS = {
    **{
        service.table: to_ddl({**service.columns, "file_month": "date"})
        for service in SERVICES.values()
    },
    "trip_landing": to_ddl({**LANDING_COLUMNS, **LINEAGE_COLUMNS}),
    "csv_files": "file_name string, service string, file_month date, header_line string",
    "csv_lines": "line_id bigint, file_name string, raw_line binary",
    "ride_messages": MESSAGE_SCHEMA,
    "green_trip_messages": MESSAGE_SCHEMA,
    "trip_api_pages": "page_no bigint, body string",
    "taxi_zone_lookup": "locationid bigint, borough string, zone string, service_zone string",
    "payment_type_lookup": "payment_type bigint, description string",
    "payment_lookup": "payment_type_id bigint, payment_type_name string",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def scan_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet files or folders. An explicit schema selects the columns and avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables defined in :data:`SCHEMAS`."""
    return scan_parquet(spark, [table_path(data_dir, table_name)], SCHEMAS[table_name])


def filter_files_before(raw_trips: RawTrips, month: date) -> RawTrips:
    """Filter each raw table to rows whose ``file_month`` is before ``month``."""
    return {
        service: df.where(F.col("file_month") < month)
        for service, df in raw_trips.items()
    }


def filter_files_since(raw_trips: RawTrips, month: date) -> RawTrips:
    """Filter each raw table to rows whose ``file_month`` is ``month`` or later."""
    return {
        service: df.where(F.col("file_month") >= month)
        for service, df in raw_trips.items()
    }


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of job metadata, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
