"""Warehouse jobs with their default settings, each taking a SparkSession and a data directory.

Jobs that write tables use a new temporary directory that exists until the application ends.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.concurrency import run_concurrently
from tripmill.functions.money import TOTAL_TYPE
from tripmill.operators.columns import union_all
from tripmill.periods import MonthRange, TimeWindow
from tripmill.plans import dimensions, revenue, staging, trips
from tripmill.scratch import create_session_dir
from tripmill.services import FHV, GREEN, YELLOW
from tripmill.sinks.catalog import materialize
from tripmill.sources.monthly import read_raw_trips
from tripmill.sources.seeds import read_lookup
from tripmill.sources.tables import (
    filter_files_before,
    filter_files_since,
    read_table,
    table_path,
)
from tripmill.warehouse import layout
from tripmill.warehouse.build import MonthlyRevenue, Sources, Warehouse
from tripmill.warehouse.from_archive import build_from_archive
from tripmill.warehouse.scan_costs import ScanSpec, compare_scans

DEV_SAMPLE_WINDOW = TimeWindow.parse("2019-01-01", "2019-02-01")
LATE_FILES_START_MONTH = date(2025, 11, 1)
FIRST_HALF_OF_MARCH = (date(2024, 3, 1), date(2024, 3, 15))


def _create_warehouse(spark: SparkSession, target: str = "prod") -> Warehouse:
    return Warehouse(spark, create_session_dir(spark, "warehouse"), target)


def _load_dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_zones(read_lookup(spark, data_dir, "taxi_zone_lookup"))


def _compute_green_revenue(
    spark: SparkSession, data_dir: str, months: MonthRange
) -> DataFrame:
    staged_df = trips.build_staged_records(
        read_raw_trips(spark, data_dir, [GREEN]), months.window()
    )
    return revenue.monthly_zone_totals(staged_df, _load_dim_zones(spark, data_dir))


def _is_zero_fare() -> Column:
    return (F.col("fare_amount") == 0) & F.col(YELLOW.pickup).isNotNull()


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the full star schema, and return monthly revenue per pickup zone and service."""
    warehouse = _create_warehouse(spark)
    models = warehouse.build(Sources.read(spark, data_dir))
    warehouse.test(models)
    return models["monthly_zone_revenue"]


def warehouse_dev_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dev target from January 2019 pickups, and return its trip counts and revenue."""
    models = _create_warehouse(spark, "dev").build(
        Sources.read(spark, data_dir), DEV_SAMPLE_WINDOW
    )
    return models["monthly_zone_revenue"].select(
        *revenue.REVENUE_KEY, "total_monthly_trips", "revenue_monthly_total_amount"
    )


def warehouse_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, and return the failure count for each data test."""
    warehouse = _create_warehouse(spark)
    return warehouse.test(warehouse.build(Sources.read(spark, data_dir)))


def warehouse_sql_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the prod and dev targets, and query each model's row count and total via the catalog."""
    root = create_session_dir(spark, "warehouse")
    sources = Sources.read(spark, data_dir)

    def build_and_publish(target: str, sample_window: TimeWindow | None) -> list[str]:
        warehouse = Warehouse(spark, root, target)
        warehouse.build(sources, sample_window)
        return warehouse.publish(data_dir, sample_window)

    def summarize_model(name: str) -> DataFrame:
        df, (target, model) = spark.table(name), name.split(".")
        table_kind = (
            "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"
        )
        amount_col = next(
            (column for column in df.columns if column.endswith("total_amount")),
            F.lit(None),
        )
        totals_df = df.agg(
            F.lit(target),
            F.lit(model),
            F.lit(table_kind),
            F.count("*"),
            F.sum(amount_col).cast(TOTAL_TYPE),
        )
        return totals_df.toDF("target", "model", "kind", "row_count", "total_amount")

    prod_tables, dev_tables = run_concurrently(
        spark,
        partial(build_and_publish, "prod", None),
        partial(build_and_publish, "dev", DEV_SAMPLE_WINDOW),
    )
    return union_all(map(summarize_model, prod_tables + dev_tables))


def stg_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view of green trips that have a vendor, with standard column names, integer IDs and decimal amounts."""
    return materialize(
        staging.stg_trips(read_table(spark, data_dir, GREEN.table), GREEN),
        "stg_green_trips",
        "view",
    )


def stg_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view of yellow trips that have a vendor, with standard column names and decimal amounts."""
    return materialize(
        staging.stg_trips(read_table(spark, data_dir, YELLOW.table), YELLOW),
        "stg_yellow_trips",
        "view",
    )


def stg_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view of for-hire trips that have a dispatching base."""
    return materialize(
        staging.stg_fhv(read_table(spark, data_dir, FHV.table)), "stg_fhv_trips", "view"
    )


def int_trips_unioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the union of staged green and yellow records to one table, before deduplication."""
    staged_df = trips.build_staged_records(
        read_raw_trips(spark, data_dir, [GREEN, YELLOW])
    )
    return _create_warehouse(spark).table("int_trips_unioned").replace(staged_df)


def int_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated yellow and green trips, with trip IDs and payment labels."""
    staged_df = trips.build_staged_records(read_raw_trips(spark, data_dir))
    deduplicated_df = trips.int_trips(
        staged_df, read_lookup(spark, data_dir, "payment_type_lookup")
    )
    return _create_warehouse(spark).table("int_trips").replace(deduplicated_df)


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build of the trip fact table, enforcing its schema contract."""
    return _create_warehouse(spark).update_fact(Sources.read(spark, data_dir))


def fct_trips_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from files before April 2024, then update it from all files using a high-water mark."""
    sources = Sources.read(spark, data_dir)
    warehouse = _create_warehouse(spark)
    warehouse.update_fact(
        replace(sources, raw=filter_files_before(sources.raw, date(2024, 4, 1)))
    )
    return warehouse.update_fact(sources)


def fct_trips_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table as of October 2025, then recompute months affected by later files to capture late trips."""
    sources = Sources.read(spark, data_dir)
    warehouse = _create_warehouse(spark)
    warehouse.update_fact(
        replace(sources, raw=filter_files_before(sources.raw, LATE_FILES_START_MONTH))
    )
    return warehouse.refresh_fact(
        sources, filter_files_since(sources.raw, LATE_FILES_START_MONTH)
    )


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the zone lookup, read from its CSV seed if available, and write it as the zone dimension."""
    return _create_warehouse(spark).load_zones(
        read_lookup(spark, data_dir, "taxi_zone_lookup")
    )


def dim_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vendor dimension. Trip deduplication is skipped because it never removes a vendor entirely."""
    vendors_df = dimensions.dim_vendors(
        trips.build_staged_records(read_raw_trips(spark, data_dir))
    )
    return _create_warehouse(spark).table("dim_vendors").replace(vendors_df)


def zone_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by green taxi revenue in 2020."""
    return revenue.zone_revenue_ranking(
        _compute_green_revenue(spark, data_dir, MonthRange.in_year(2020)),
        2020,
        GREEN.label,
    )


def monthly_trip_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the green trip counts for October 2019 from the monthly revenue model."""
    october = MonthRange.parse("2019-10")
    return revenue.monthly_trip_total(
        _compute_green_revenue(spark, data_dir, october), october.first, GREEN.label
    )


def zone_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month revenue growth and year-to-date revenue for each zone."""
    staged_df = trips.build_staged_records(read_raw_trips(spark, data_dir))
    return revenue.zone_revenue_growth(
        revenue.monthly_zone_totals(staged_df, _load_dim_zones(spark, data_dir))
    )


def monthly_revenue_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly revenue as of October 2025, then recompute only the months affected by later files."""
    raw_trips = read_raw_trips(spark, data_dir)
    monthly_revenue = MonthlyRevenue(
        spark,
        f"{create_session_dir(spark, 'revenue')}/monthly",
        _load_dim_zones(spark, data_dir),
    )
    monthly_revenue.rebuild(filter_files_before(raw_trips, LATE_FILES_START_MONTH))
    monthly_revenue.refresh(
        raw_trips, filter_files_since(raw_trips, LATE_FILES_START_MONTH)
    )
    return monthly_revenue.table.read()


def yellow_month_repartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition each month of yellow trips into four evenly sized files, and return per-partition statistics."""
    path = f"{create_session_dir(spark, 'layout')}/by_month"
    repartitioned_df = layout.write_repartitioned(
        read_table(spark, data_dir, YELLOW.table), path
    )
    file_stats_df = repartitioned_df.groupBy(
        "file_year", "month_no", "_metadata.file_path"
    ).agg(F.count("*").alias("file_rows"), F.sum("total_amount").alias("total_amount"))
    return file_stats_df.groupBy("file_year", "month_no").agg(
        F.sum("file_rows").alias("row_count"),
        F.sum("total_amount").alias("total_amount"),
        F.count("*").cast("int").alias("file_count"),
        F.max("file_rows").alias("largest_file_rows"),
    )


def yellow_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yellow trips partitioned by drop-off date and clustered by vendor, and aggregate by date and vendor."""
    path = f"{create_session_dir(spark, 'layout')}/by_dropoff_date"
    partitioned_df = layout.write_partitioned_clustered(
        read_table(spark, data_dir, YELLOW.table), path
    )
    return partitioned_df.groupBy("dropoff_date", "vendorid").agg(
        F.count("*").alias("row_count"), F.sum("total_amount").alias("total_amount")
    )


def external_table_counts(
    spark: SparkSession, data_dir: str, name: str = "yellow_tripdata"
) -> DataFrame:
    """Count total and zero-fare yellow trips in the external table and in a materialized copy."""
    output_dir = create_session_dir(spark, "layout")
    tables = layout.create_external_and_stored_tables(
        spark, table_path(data_dir, YELLOW.table), output_dir, name
    )
    count_exprs = (
        F.count("*").alias("row_count"),
        F.count_if(_is_zero_fare()).alias("zero_fare_trips"),
    )
    return union_all(
        df.agg(F.lit(table_kind).alias("table_kind"), *count_exprs)
        for table_kind, df in tables.items()
    )


def vendors_in_dropoff_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vendors with a yellow taxi drop-off from 1 to 15 March 2024."""
    return layout.vendors_in_dropoff_range(
        read_table(spark, data_dir, YELLOW.table), *FIRST_HALF_OF_MARCH
    )


def scan_bytes_comparison(
    spark: SparkSession, data_dir: str, name: str = "yellow_compared"
) -> DataFrame:
    """Compare the scan costs of six typical queries on the external, materialized and partitioned yellow tables."""
    output_dir = create_session_dir(spark, "layout")
    baseline_tables, partitioned_df = run_concurrently(
        spark,
        lambda: layout.create_external_and_stored_tables(
            spark, table_path(data_dir, YELLOW.table), output_dir, name
        ),
        lambda: layout.write_partitioned_clustered(
            read_table(spark, data_dir, YELLOW.table), f"{output_dir}/partitioned"
        ),
    )
    dropoff_window = TimeWindow.of_days(*FIRST_HALF_OF_MARCH)
    scans = {
        "count_all": ScanSpec(),
        "one_column": ScanSpec(["pulocationid"]),
        "two_columns": ScanSpec(["pulocationid", "dolocationid"]),
        "vendors_in_dropoff_range": ScanSpec(["vendorid"], dropoff_window),
        "one_vendor": ScanSpec(["total_amount"], vendor=4),
        "one_vendor_in_dropoff_range": ScanSpec(
            ["total_amount"], dropoff_window, vendor=4
        ),
    }
    return compare_scans({**baseline_tables, "partitioned": partitioned_df}, scans)
