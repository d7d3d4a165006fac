"""Tests for approximate aggregations, checked against exact results."""

import math
from collections import defaultdict

from tests.comparison import assert_rows_equal, run_sql
from tripmill.reports import duckdb_sql, queries


def test_approx_distinct_counts_are_within_three_percent(spark, data_dir):
    exact = {
        row[:2]: row[2:] for row in run_sql(duckdb_sql.EXACT_DISTINCT_TRIPS, data_dir)
    }
    estimated = {
        row[:2]: row[2:]
        for row in queries.approx_distinct_trips(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, (row_count, *counts) in exact.items():
        assert estimated[group][0] == row_count
        assert all(
            abs(estimate - count) <= 0.03 * count
            for estimate, count in zip(estimated[group][1:], counts)
        )


def test_approx_percentiles_are_observed_durations_within_rank_tolerance(
    spark, data_dir
):
    durations = defaultdict(list)
    for zone, seconds in run_sql(
        f"{duckdb_sql.YELLOW_DURATIONS_SQL} AND pulocationid IS NOT NULL ORDER BY 2",
        data_dir,
    ):
        durations[zone].append(seconds)
    estimates = queries.approx_duration_percentiles(spark, data_dir).collect()
    assert {row.pickup_location_id: row.trips for row in estimates} == {
        z: len(values) for z, values in durations.items()
    }
    for zone, count, *percentiles in estimates:
        for quantile, seconds in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert seconds in durations[zone][max(min_rank, 1) - 1 : max_rank]


def test_approx_busy_routes_match_exact_routes_meeting_frequency_threshold(
    spark, data_dir
):
    routes = run_sql(duckdb_sql.EXACT_ROUTE_COUNTS, data_dir)
    total_trips = sum(trip_count for _, _, trip_count in routes)
    expected = [
        (*route, total_trips) for route in routes if 500 * route[2] >= total_trips
    ]
    assert expected
    assert_rows_equal(queries.approx_busy_routes(spark, data_dir), expected)
