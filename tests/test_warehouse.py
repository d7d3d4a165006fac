"""Tests for warehouse storage: materialization, incremental updates and file layout."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_rows_equal, run_sql
from tests.helpers import at, data_files
from tests.odd_tables import write_table
from tripmill.plans import revenue
from tripmill.plans.dimensions import dim_zones
from tripmill.quality.contracts import ContractViolation
from tripmill.services import YELLOW
from tripmill.sinks.table import NULL_PARTITION
from tripmill.sources.tables import filter_files_before, read_table
from tripmill.warehouse import duckdb_sql, layout, queries
from tripmill.warehouse.build import (
    InvalidLookupKeyError,
    MonthlyRevenue,
    Sources,
    Warehouse,
)
from tripmill.warehouse.scan_costs import ScanSpec, compare_scans


@pytest.fixture
def sources(spark, odd_dir):
    return Sources.read(spark, odd_dir)


def test_dev_build_is_isolated_from_prod(spark, sources, odd_dir, tmp_path):
    Warehouse(spark, str(tmp_path)).build(sources)
    prod_files = data_files(tmp_path / "prod")
    Warehouse(spark, str(tmp_path), "dev").build(sources, queries.DEV_SAMPLE_WINDOW)

    assert data_files(tmp_path / "prod") == prod_files
    assert_matches_sql(
        spark.table("prod_stg_green_trips"), duckdb_sql.STG_GREEN_TRIPS_SQL, odd_dir
    )
    assert spark.sql("SELECT max(pickup_datetime) FROM dev_stg_yellow_trips").first()[
        0
    ] < at("2019-02-01")
    expected_sql_by_model = {
        "int_trips": duckdb_sql.INT_TRIPS_SQL,
        "fct_trips": duckdb_sql.FCT_TRIPS_SQL,
        "dim_zones": duckdb_sql.DIM_ZONES_SQL,
        "dim_vendors": duckdb_sql.DIM_VENDORS_SQL,
    }
    for model, sql in expected_sql_by_model.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/prod/{model}").drop("pickup_month"),
            sql,
            odd_dir,
        )


def test_published_models_are_queryable_by_name(spark, sources, odd_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "analysts")
    warehouse.update_fact(
        replace(sources, raw=filter_files_before(sources.raw, date(2019, 2, 1)))
    )
    warehouse.publish()
    fact_df = warehouse.build(sources)["fct_trips"]
    assert spark.table("analysts.fct_trips").count() == fact_df.count()
    for _ in range(2):
        warehouse.publish(odd_dir)
        assert (
            spark.sql("SHOW TABLES IN analysts").filter("NOT isTemporary").count() == 9
        )
    monthly_revenue = spark.sql("SELECT * FROM analysts.fct_monthly_zone_revenue")
    assert_matches_sql(
        revenue.zone_revenue_ranking(monthly_revenue, 2020, "Green"),
        duckdb_sql.ZONE_REVENUE_RANKING_SQL,
        odd_dir,
    )
    october_total = revenue.monthly_trip_total(
        monthly_revenue, date(2019, 10, 1), "Green"
    )
    assert_matches_sql(october_total, duckdb_sql.MONTHLY_TRIP_TOTAL_SQL, odd_dir)
    assert_matches_sql(
        spark.table("analysts.stg_green_tripdata"),
        duckdb_sql.STG_GREEN_TRIPS_SQL,
        odd_dir,
    )


def test_contract_violation_prevents_fact_table_write(spark, sources, tmp_path):
    mistyped_zones = sources.zone_lookup.withColumn("zone", F.col("locationid"))
    with pytest.raises(ContractViolation, match="pickup_zone is bigint"):
        Warehouse(spark, str(tmp_path)).update_fact(
            replace(sources, zone_lookup=mistyped_zones)
        )
    assert not list(tmp_path.iterdir())


def test_load_zones_rejects_duplicate_ids(spark, sources, tmp_path):
    with pytest.raises(InvalidLookupKeyError, match="unique"):
        Warehouse(spark, str(tmp_path)).load_zones(
            sources.zone_lookup.union(sources.zone_lookup.limit(1))
        )


def test_update_without_new_trips_writes_nothing(spark, sources, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.update_fact(sources)
    files_before = data_files(tmp_path)
    warehouse.update_fact(sources)
    assert data_files(tmp_path) == files_before


def test_late_data_refresh_rewrites_only_affected_months(
    spark, sources, odd_dir, tmp_path
):
    monthly_revenue = MonthlyRevenue(
        spark, str(tmp_path / "revenue"), dim_zones(sources.zone_lookup)
    )
    monthly_revenue.rebuild(sources.raw)
    files_before = data_files(tmp_path)
    monthly_revenue.refresh(
        sources.raw,
        filter_files_before({YELLOW: sources.raw[YELLOW]}, date(2019, 2, 1)),
    )
    affected_months = run_sql(
        """SELECT DISTINCT strftime(tpep_pickup_datetime, '%Y-%m-01') FROM yellow_tripdata
        WHERE file_month < '2019-02-01' AND vendorid IS NOT NULL""",
        odd_dir,
    )
    rewritten_partitions = {
        path.parent.relative_to(monthly_revenue.path).parts
        for path in data_files(tmp_path) - files_before
    }
    assert rewritten_partitions == {
        ("service_type=Yellow", f"revenue_month={month or NULL_PARTITION}")
        for (month,) in affected_months
    }


def test_repartition_preserves_rows_in_at_most_four_files_per_month(spark, data_dir):
    partitions = queries.yellow_month_repartition(spark, data_dir).collect()
    totals_sql = "SELECT year(file_month), month(file_month), count(*), sum(total_amount) FROM yellow_tripdata GROUP BY ALL"
    assert_rows_equal(
        [partition[:4] for partition in partitions], run_sql(totals_sql, data_dir)
    )
    assert all(1 <= partition.file_count <= 4 for partition in partitions)


@pytest.mark.parametrize("file_count", [4, 11])
def test_repartition_distributes_identical_rows_evenly(spark, tmp_path, file_count):
    write_table(tmp_path, YELLOW.table, [{"file_month": date(2024, 3, 1)}] * 12_000)
    for _ in range(2):
        layout.write_repartitioned(
            read_table(spark, str(tmp_path), YELLOW.table),
            f"{tmp_path}/out",
            file_count,
        )
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in data_files(tmp_path / "out/file_year=2024/month_no=3")
    ]
    assert (len(row_counts), sum(row_counts)) == (file_count, 12_000)
    assert max(row_counts) < 1.2 * 12_000 / file_count


def test_partitioned_table_is_sorted_by_vendor_and_matches_reference_sql(
    sources, odd_dir, tmp_path
):
    table = layout.write_partitioned_clustered(
        sources.raw[YELLOW], str(tmp_path / "table")
    )
    for path in data_files(tmp_path):
        vendors = pq.ParquetFile(path).read(["vendorid"]).column(0).to_pylist()
        assert vendors == sorted(vendors, key=lambda vendor: vendor or 0)
    vendors = layout.vendors_in_dropoff_range(table, *queries.FIRST_HALF_OF_MARCH)
    assert_matches_sql(vendors, duckdb_sql.VENDORS_IN_DROPOFF_RANGE_SQL, odd_dir)


def test_column_and_partition_pruning_reduce_bytes_read(spark, sample_dir):
    costs = {
        row[:2]: row
        for row in queries.scan_bytes_comparison(spark, sample_dir).collect()
    }
    range_predicate = (
        "tpep_dropoff_datetime >= '2024-03-01' AND tpep_dropoff_datetime < '2024-03-16'"
    )
    [(total_rows, rows_in_range)] = run_sql(
        f"SELECT count(*), count(*) FILTER ({range_predicate}) FROM yellow_tripdata",
        sample_dir,
    )
    for kind in ("external", "stored", "partitioned"):
        count_bytes, one_column_bytes, two_column_bytes = (
            costs[name, kind].bytes_read
            for name in ("count_all", "one_column", "two_columns")
        )
        assert (
            0 == count_bytes < one_column_bytes < two_column_bytes
            and costs["one_column", kind].rows_scanned == total_rows
        )
    column_chunks_sql = f"FROM parquet_metadata('{sample_dir}/yellow_tripdata.parquet') WHERE path_in_schema = 'pulocationid'"
    [(compressed_bytes,)] = run_sql(
        f"SELECT sum(total_compressed_size) {column_chunks_sql}", sample_dir
    )
    assert costs["one_column", "external"].bytes_read == compressed_bytes
    pruned_scan, full_scan = (
        costs["vendors_in_dropoff_range", kind] for kind in ("partitioned", "external")
    )
    assert (pruned_scan.files_read, pruned_scan.rows_scanned) == (15, rows_in_range)
    assert 10 * pruned_scan.bytes_read < full_scan.bytes_read


def test_vendor_filter_skips_row_groups_in_clustered_table(spark, tmp_path):
    trips = spark.range(8_000, numPartitions=1).select(
        (F.col("id") % 4).alias("vendorid"),
        F.rand(1).alias("total_amount"),
        F.lit("2024-03-01 12:00:00").cast("timestamp_ntz").alias(YELLOW.dropoff),
    )
    trips.write.option("parquet.block.row.count.limit", 500).parquet(
        str(tmp_path / "plain")
    )
    tables = {
        "plain": spark.read.parquet(str(tmp_path / "plain")),
        "clustered": layout.write_partitioned_clustered(
            trips, str(tmp_path / "clustered"), row_group_rows=500
        ),
    }
    scan = ScanSpec(["total_amount"], vendor=2)
    costs = {
        row.table_kind: row
        for row in compare_scans(tables, {"one_vendor": scan}).collect()
    }
    assert (costs["plain"].row_groups_read, costs["clustered"].row_groups_read) == (
        16,
        4,
    )
    assert 3.5 * costs["clustered"].bytes_read < costs["plain"].bytes_read
    for kind, table in tables.items():
        result_df = scan.rows(table)
        assert len(result_df.collect()) == 2_000
        file_scan = (
            result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        )
        assert (
            file_scan.metrics().apply("numOutputRows").value()
            == costs[kind].rows_scanned
        )
