"""Union monthly Parquet files into typed raw tables, handling schema drift in column type, case and presence."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tripmill.services import Service
from tripmill.sinks.table import Table
from tripmill.sources.monthly import (
    list_monthly_files,
    count_cast_failures,
    scans_by_schema,
    union_monthly_scans,
)

log = logging.getLogger(__name__)


def load_monthly_files(
    spark: SparkSession, source: str, root: str, service: Service
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the service's raw table under ``root`` with all its files in ``source``. No rows are dropped.

    Returns the loaded table, ready for building the warehouse, and a report of values nulled by
    failed casts per file and column. The report is also logged and stored alongside the table.
    """
    scans = scans_by_schema(spark, list_monthly_files(spark, source, service))
    trips_df = union_monthly_scans(spark, scans, service).select(
        *service.columns, "file_month"
    )
    loaded_df = Table(spark, f"{root}/{service.table}").replace(trips_df)
    report_df = Table(spark, f"{root}/nulled_values/{service.name}").replace(
        count_cast_failures(spark, scans, service.columns)
    )
    for month, column, count in sorted(report_df.collect()):
        log.warning(
            "%s of %s: %d value(s) of %s became null",
            service.table,
            month,
            count,
            column,
        )
    return loaded_df, report_df
