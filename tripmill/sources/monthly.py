"""Readers for raw trips, which arrive as monthly Parquet files.

A raw trips folder stores each service in one of three layouts: a single ``<service>_tripdata.parquet``
with a ``file_month`` column, a ``<service>_tripdata`` table written by one of the loads, or
one ``<service>_tripdata_<yyyy-MM>.parquet`` per month.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill import files
from tripmill.concurrency import run_concurrently
from tripmill.operators.columns import (
    cast_columns,
    lowercase_column_names,
    build_required_casts,
    add_missing_columns,
    union_allow_missing_columns,
)
from tripmill.periods import MonthRange
from tripmill.services import METERED_SERVICES, Service
from tripmill.sources.tables import (
    SCHEMAS,
    RawTrips,
    create_local_dataframe,
    read_table,
    scan_parquet,
    table_path,
)

MONTHLY_FILE_PATTERN = re.compile(
    r"([a-z]+)_tripdata_([1-9][0-9]{3}-(?:0[1-9]|1[0-2]))\."
)


def parse_service_and_month(file_name: str) -> tuple[str, date] | None:
    """Parse the service and month from a name like ``green_tripdata_2024-03.csv.gz``, or return ``None``."""
    match = MONTHLY_FILE_PATTERN.match(file_name)
    return (match[1], date.fromisoformat(f"{match[2]}-01")) if match else None


def monthly_file_url(folder: str, service: Service) -> Column:
    """Build each row's source file URL from its ``file_month``."""
    month = F.substring_index(F.col("file_month").cast("string"), "-", 2)
    return F.concat(F.lit(f"{folder}/{service.table}_"), month, F.lit(".parquet"))


def list_monthly_files(
    spark: SparkSession, folder: str, service: Service, months: MonthRange | None = None
) -> list[str]:
    """List the paths of a service's monthly files, optionally filtered to ``months``."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"No such folder of monthly files: {folder}")
    entries = files.find(spark, folder, f"{service.table}_????-??.parquet")
    parsed_entries = (
        (entry.path, parse_service_and_month(entry.name)) for entry in entries
    )
    return [
        path
        for path, parsed_name in parsed_entries
        if parsed_name and (months is None or parsed_name[1] in months)
    ]


def scans_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Return one DataFrame per distinct file schema, with lowercase column names and a ``source_file`` column."""
    paths_by_schema = defaultdict(list)
    for path, scan in zip(
        paths,
        run_concurrently(
            spark, *(partial(scan_parquet, spark, [path]) for path in paths)
        ),
    ):
        paths_by_schema[scan.schema].append(path)
    return [
        lowercase_column_names(
            scan_parquet(spark, group_paths, schema).withColumn(
                "source_file", F.col("_metadata.file_path")
            )
        )
        for schema, group_paths in paths_by_schema.items()
    ]


def scan_union_by_name(
    scans: Iterable[DataFrame], column_types: Mapping[str, str]
) -> DataFrame:
    """Union scans with schema drift into one DataFrame with at least the columns in ``column_types``.

    ``mergeSchema`` fails when a column changes type, so each scan is cast before the
    union. Missing columns and values that cannot be cast become null.
    """
    return add_missing_columns(
        union_allow_missing_columns(cast_columns(scan, column_types) for scan in scans),
        column_types,
    )


def count_cast_failures(
    spark: SparkSession, scans: Iterable[DataFrame], column_types: Mapping[str, str]
) -> DataFrame:
    """Count the values that :func:`scan_union_by_name` casts to null, per monthly file and column.

    Only columns whose type has drifted are read. Zero counts are omitted.
    """
    reports = [
        create_local_dataframe(
            spark, [], "file_month date, column_name string, nulled_values bigint"
        )
    ]
    for scan in scans:
        if casts := build_required_casts(scan, column_types):
            failure_counts = (
                F.count_if(F.col(name).isNotNull() & cast.isNull()).alias(name)
                for name, cast in casts.items()
            )
            counts_df = scan.groupBy(_source_file_month().alias("file_month")).agg(
                *failure_counts
            )
            reports.append(
                counts_df.unpivot(
                    "file_month", list(casts), "column_name", "nulled_values"
                )
            )
    return union_allow_missing_columns(reports).filter(F.col("nulled_values") > 0)


def union_monthly_scans(
    spark: SparkSession, scans: Sequence[DataFrame], service: Service
) -> DataFrame:
    """Union the scans of a service's monthly files into its raw table."""
    if not scans:
        return create_local_dataframe(spark, [], SCHEMAS[service.table])
    return (
        scan_union_by_name(scans, service.columns)
        .withColumn("file_month", _source_file_month())
        .drop("source_file")
    )


def find_raw_table_path(
    spark: SparkSession, folder: str, service: Service
) -> str | None:
    """Return the path of the single table holding a service's trips, or ``None`` if there is none."""
    candidates = table_path(folder, service.table), f"{folder}/{service.table}"
    return next((path for path in candidates if files.exists(spark, path)), None)


def scan_months(
    spark: SparkSession, folder: str, service: Service, months: MonthRange | None = None
) -> DataFrame:
    """Read a service's raw trips with ``file_month``, optionally filtered to ``months``. Missing months are skipped."""
    path = find_raw_table_path(spark, folder, service)
    if path is None:
        paths = list_monthly_files(spark, folder, service, months)
        if not paths and months is None:
            raise FileNotFoundError(f"{folder} holds no {service.table}")
        return union_monthly_scans(spark, scans_by_schema(spark, paths), service)
    if path.endswith(".parquet"):
        df = read_table(spark, folder, service.table)
    else:
        df = cast_columns(scan_parquet(spark, [path]), service.columns).select(
            *service.columns, "file_month"
        )
    return df if months is None else df.filter(months.covers("file_month"))


def read_raw_trips(
    spark: SparkSession, folder: str, services: Iterable[Service] = METERED_SERVICES
) -> RawTrips:
    """Read the raw trips of each service (yellow and green by default)."""
    return {service: scan_months(spark, folder, service) for service in services}


def _source_file_month() -> Column:
    return F.regexp_extract(
        "source_file", f".*/{MONTHLY_FILE_PATTERN.pattern}", 2
    ).cast("date")
