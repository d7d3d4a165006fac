"""Tests for the physical plan properties that let jobs scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_files, get_physical_plan
from tripmill.audits import queries as audits
from tripmill.operators import sizing
from tripmill.reports import queries as reports
from tripmill.sinks.table import Table
from tripmill.sources.tables import read_table
from tripmill.warehouse import queries as warehouse
from tripmill.warehouse.build import Sources


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "2000")


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame where half the rows share one key, with AQE thresholds lowered to detect the skew."""
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    df = spark.range(80_000, numPartitions=8)
    return df.withColumns(
        {
            "key": F.col("id") % 2 * (F.col("id") % 100),
            "incompressible": F.xxhash64("id"),
        }
    )


def get_scanned_columns(df):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: (\S+)", get_physical_plan(df))
    ]


def test_fact_uses_one_shuffle_with_map_side_deduplication(spark, sample_dir):
    plan = get_physical_plan(Sources.read(spark, sample_dir).fact())
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("BroadcastHashJoin") == 3
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_revenue_reports_prune_unused_columns(spark, sample_dir):
    assert (
        max(
            map(
                len,
                get_scanned_columns(warehouse.zone_revenue_growth(spark, sample_dir)),
            )
        )
        == 5
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.green_short_trip_count,
        reports.green_top_revenue_zone,
        reports.green_top_tip_dropoff_zone,
        reports.yellow_trips_on_day,
        warehouse.vendors_in_dropoff_range,
        warehouse.zone_revenue_ranking,
        warehouse.monthly_trip_total,
    ],
)
def test_time_filters_are_pushed_down(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(\w+_datetime", plan)


@pytest.mark.parametrize(
    "query",
    [
        reports.borough_flow_matrix,
        reports.top_dropoffs_per_zone,
        reports.payment_tip_report,
        reports.service_share_by_zone,
        reports.approx_busy_routes,
        audits.invalid_code_values,
        audits.high_water_missed_trips,
    ],
)
def test_queries_avoid_shuffle_joins_and_python_udfs(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin|NestedLoop|Cartesian|Python|InArrow|InPandas",
        plan,
    )


def test_dataframe_above_size_limit_is_not_broadcast(spark):
    right_df = spark.range(1000)
    assert "Broadcast" in get_physical_plan(
        spark.range(10).join(sizing.broadcast_if_small(right_df), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        spark.range(10).join(sizing.broadcast_if_small(right_df, limit=100), "id")
    )


def test_join_to_aggregate_splits_skewed_partition(skewed):
    joined_df = skewed.join(
        sizing.prepare_for_skew_join(
            skewed.groupBy("key").agg(F.min("id").alias("first"))
        ),
        "key",
    )
    checksum = joined_df.agg(F.max(F.hash("incompressible", "first")))
    checksum.collect()
    assert "skew=true" in get_physical_plan(checksum)


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    table = Table(spark, str(tmp_path / "table"), partition_by=["hot"])
    table.replace(skewed.withColumn("hot", F.col("key") == 0))
    assert len(data_files(f"{table.path}/hot=true")) >= 4
