"""Tests for the ML models against exact solutions, synthetic ground truth and holdout data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, run_sql
from tests.helpers import at, make_raw_trips
from tripmill.learning import (
    demand_clusters,
    demand_forecast,
    fare_anomalies,
    flow_rank,
    queries,
    trip_duration,
)
from tripmill.services import YELLOW
from tripmill.sources.tables import read_table

PROFILES_SCHEMA = "pickup_location_id bigint, trips bigint, profile array<double>"


def test_pagerank_matches_exact_solution(spark, data_dir):
    zones = [
        zone for (zone,) in run_sql("SELECT locationid FROM taxi_zone_lookup", data_dir)
    ]
    transitions = np.zeros((len(zones), len(zones)))
    for origin, destination in run_sql(
        "SELECT pulocationid, dolocationid FROM yellow_tripdata", data_dir
    ):
        if origin in zones and destination in zones:
            transitions[zones.index(origin), zones.index(destination)] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transitions.T,
        np.full(len(zones), 0.15 / len(zones)),
    )
    assert_rows_equal(
        queries.zone_flow_rank(spark, data_dir).drop("zone"),
        zip(zones, expected.tolist()),
    )


@pytest.mark.parametrize("seed", range(4))
def test_fixed_point_solver_converges_on_long_paths_and_cycles(seed):
    successors = (
        np.random.default_rng(seed).integers(300, size=300)
        if seed
        else np.minimum(np.arange(1, 301), 299)
    )
    transitions = 0.85 * np.eye(300)[successors].T
    actual = flow_rank.solve_fixed_point(
        lambda scores: transitions @ scores + 0.15 / 300, np.full(300, 1 / 300), 1e-10
    )
    assert (
        np.abs(
            actual
            - np.linalg.solve(np.eye(300) - transitions, np.full(300, 0.15 / 300))
        ).sum()
        < 1e-9
    )


def test_clustering_converges(spark, data_dir):
    counts = {}
    pickups_sql = "SELECT pulocationid, hour(tpep_pickup_datetime) FROM yellow_tripdata"
    for zone, hour in run_sql(
        f"FROM ({pickups_sql}) WHERE COLUMNS(*) IS NOT NULL", data_dir
    ):
        counts.setdefault(zone, np.zeros(24))[hour] += 1
    rows = queries.zone_demand_clusters(spark, data_dir).collect()
    assert {row[0]: row.trips for row in rows} == {
        zone: n.sum() for zone, n in counts.items() if n.sum() >= 20
    }

    profiles = np.array([counts[row[0]] / row.trips for row in rows])
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert np.allclose(distances.min(axis=1), [row.centre_distance for row in rows])


def test_recovers_synthetic_clusters_regardless_of_partitioning(frame):
    rng = np.random.default_rng(2)
    vectors = [
        rng.dirichlet(np.where(np.arange(24) // 6 == zone % 4, 50, 5)).tolist()
        for zone in range(40)
    ]
    profiles = frame(
        PROFILES_SCHEMA, *((zone, 100, vector) for zone, vector in enumerate(vectors))
    )
    rows = demand_clusters.cluster_zones(profiles.coalesce(1)).collect()
    assert (
        len({(row.pickup_location_id % 4, row.cluster) for row in rows})
        == len({row.cluster for row in rows})
        == 4
    )
    assert_rows_equal(demand_clusters.cluster_zones(profiles.repartition(5)), rows)


def test_cluster_count_does_not_exceed_distinct_profiles(frame):
    profiles = frame(
        PROFILES_SCHEMA,
        *((zone, 20, np.eye(24)[zone % 2].tolist()) for zone in range(6)),
    )
    assert {
        row.cluster for row in demand_clusters.cluster_zones(profiles).collect()
    } == {0, 1}
    assert demand_clusters.cluster_zones(frame(PROFILES_SCHEMA)).isEmpty()


def test_duration_model_beats_constant_speed_baseline_on_holdout_month(
    spark, sample_dir
):
    [(seconds_per_mile,)] = run_sql(
        """SELECT median(seconds / trip_distance)
        FROM (SELECT *, epoch(tpep_dropoff_datetime - tpep_pickup_datetime) AS seconds FROM yellow_tripdata)
        WHERE seconds BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance < 100
            AND tpep_pickup_datetime < '2025-11-01'""",
        sample_dir,
    )
    rows = queries.trip_duration_model(spark, sample_dir).collect()
    assert min(row.pickup_datetime for row in rows) >= at("2025-11-01")
    model_error = sum(abs(row.predicted_seconds - row.actual_seconds) for row in rows)
    assert model_error <= 0.9 * sum(
        abs(seconds_per_mile * row.trip_distance - row.actual_seconds) for row in rows
    )


def test_saved_model_scores_unlabeled_trips_in_unseen_zones(
    spark, frame, odd_dir, tmp_path
):
    trips = trip_duration.filter_plausible_trips(
        read_table(spark, odd_dir, YELLOW.table), YELLOW
    )
    trip_duration.train(trips, str(tmp_path / "model"))
    unlabeled_trips = frame(
        "pickup_datetime timestamp_ntz, pickup_location_id bigint, dropoff_location_id bigint, trip_distance double",
        (at("2030-01-01"), None, None, 1e-9),
        (at("2030-01-01"), 10**12, -4, 99.9),
    )
    predictions = trip_duration.predict(
        unlabeled_trips, str(tmp_path / "model")
    ).collect()
    assert all(59 < row.predicted_seconds < 10_801 for row in predictions)


def test_model_warns_and_predicts_default_when_training_set_is_empty(
    spark, odd_dir, tmp_path, caplog
):
    trips = trip_duration.filter_plausible_trips(
        read_table(spark, odd_dir, YELLOW.table), YELLOW
    )
    trip_duration.train(trips.limit(0), str(tmp_path / "model"))
    assert "no trips to learn from" in caplog.text
    predicted = (
        trip_duration.predict(trips, str(tmp_path / "model")).first().predicted_seconds
    )
    assert predicted == pytest.approx(trip_duration.DEFAULT_SECONDS)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    hourly_sql = "SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime), count(*) FROM yellow_tripdata GROUP BY ALL"
    counts = {
        (zone, hour): trip_count
        for zone, hour, trip_count in run_sql(hourly_sql, sample_dir)
    }
    [(zone_count,)] = run_sql("SELECT count(*) FROM taxi_zone_lookup", sample_dir)
    rows = queries.zone_demand_forecast(spark, sample_dir).collect()
    assert len(rows) == len({row[:2] for row in rows}) == 168 * zone_count
    assert all(
        row.actual_trips == counts.get(row[:2], 0) and row.predicted_trips >= 0
        for row in rows
    )

    actual, predicted = (np.array([row[column] for row in rows]) for column in (2, 3))
    baseline = np.array(
        [counts.get((zone, hour - timedelta(days=7)), 0) for zone, hour, *_ in rows]
    )
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)
    assert np.linalg.norm(predicted - actual) <= 0.95 * np.linalg.norm(
        baseline - actual
    )


def test_forecast_ignores_future_data_and_months_without_source_file(spark, frame):
    def make_trips(day, count):
        return [
            {
                "pickup": at(f"{day} 08:30"),
                "pulocationid": 1,
                "file_month": date(2024, 1, 1),
            }
        ] * count

    out_of_month_trips = [
        trip
        for day in ("2024-02-12", "2024-02-19", "2024-02-26")
        for trip in make_trips(day, 1)
    ]
    raw_df = make_raw_trips(
        spark,
        YELLOW,
        *make_trips("2024-01-29", 40),
        *out_of_month_trips,
        *make_trips("2024-03-04", 7),
        {"pulocationid": 1},
    )
    forecast = demand_forecast.forecast_demand(
        raw_df, YELLOW, frame("locationid bigint", (1,), (2,)), date(2024, 3, 4)
    )
    assert_rows_equal(
        forecast.filter(F.col("predicted_trips") > 0),
        [(1, at("2024-03-04 08:00"), 7, 40.0)],
    )


def test_forecast_weights_days_equally_despite_volume_spike(spark, frame):
    normal_trips = [
        {"pickup": at(f"2024-01-{day} 08:30"), "pulocationid": 1}
        for day in (15, 22, 29)
    ] * 8
    raw_df = make_raw_trips(
        spark,
        YELLOW,
        *normal_trips,
        *[{"pickup": at("2024-01-08 08:30"), "pulocationid": 2}] * 1000,
    )
    forecast = demand_forecast.forecast_demand(
        raw_df, YELLOW, frame("locationid bigint", (1,), (2,)), date(2024, 2, 5)
    )
    assert_rows_equal(
        forecast.filter("predicted_trips > 0").select("location_id", "predicted_trips"),
        [(1, 6.0), (2, 2.0)],
    )


def test_injected_anomalies_rank_first_and_flat_fares_are_not_flagged(spark):
    rng = random.Random(4)

    def make_trip(year, rate_code, factor=1.0, vendor=1):
        miles = rng.uniform(2, 12)
        minutes = rng.randint(5, 40)
        pickup = at(f"{year}-05-01")
        fare = (
            60.0
            if rate_code == 2
            else round(
                2 * (3 + 2 * miles + 0.3 * minutes) * (1.6 if year == 2024 else 1)
            )
            / 2
        )
        times = {"pickup": pickup, "dropoff": pickup + timedelta(minutes=minutes)}
        return {
            "vendorid": vendor,
            "ratecodeid": rate_code,
            "trip_distance": miles,
            "fare_amount": factor * fare,
            **times,
        }

    normal_trips = [
        make_trip(year, rate_code)
        for year in (2019, 2024)
        for rate_code in (1, 1, 1, 2)
        for _ in range(60)
    ]
    anomalies = [
        make_trip(2019, 1, 100, vendor=7),
        make_trip(2024, 1, 0.2, vendor=8),
        make_trip(2019, 1, 1.6, vendor=9),
    ]
    invalid_trips = [
        make_trip(2019, 1, -1),
        make_trip(2019, 1, 50, vendor=None),
        make_trip(2019, 1, math.nan),
        {"vendorid": 1},
    ]
    raw_df = make_raw_trips(
        spark, YELLOW, *normal_trips, *anomalies, anomalies[0], *invalid_trips
    )
    valid_df = fare_anomalies.filter_valid_trips({YELLOW: raw_df})
    ranked_df = fare_anomalies.rank_anomalies(
        fare_anomalies.score_fares(valid_df, fare_anomalies.fit_tariffs(valid_df))
    )
    assert_rows_equal(
        ranked_df.select("anomaly_rank", "vendor_id", "finding"),
        [
            (1, 7, "overcharged"),
            (1, 7, "overcharged"),
            (3, 8, "undercharged"),
            (4, 9, "overcharged"),
        ],
    )


def test_normal_fares_of_rare_tariffs_are_not_flagged(spark):
    rng = random.Random(5)

    def generate_trips(count, year, rate_code, flat_fare=None):
        for _ in range(count):
            miles = rng.uniform(2, 12)
            minutes = rng.randint(5, 40)
            pickup = at(f"{year}-05-01")
            times = {"pickup": pickup, "dropoff": pickup + timedelta(minutes=minutes)}
            fare = flat_fare or 3 + 2 * miles + 0.3 * minutes
            yield {
                "vendorid": 1,
                "ratecodeid": rate_code,
                "trip_distance": miles,
                "fare_amount": fare,
                **times,
            }

    flat_fare_trips = [
        *generate_trips(29, 2019, 2, 52.0),
        *generate_trips(30, 2020, 2, 58.0),
        *generate_trips(1, 2024, 2, 70.0),
        *generate_trips(2, 2024, 3, 9.0),
    ]
    unknown_tariff_trip = {**next(generate_trips(1, 2019, 9)), "trip_distance": 5000.0}
    raw_df = make_raw_trips(
        spark,
        YELLOW,
        *generate_trips(200, 2019, 1),
        *flat_fare_trips,
        *generate_trips(1, 2025, 2, 5800.0),
        unknown_tariff_trip,
    )
    valid_df = fare_anomalies.filter_valid_trips({YELLOW: raw_df})
    scored_df = fare_anomalies.score_fares(
        valid_df, fare_anomalies.fit_tariffs(valid_df)
    )
    assert_rows_equal(
        fare_anomalies.rank_anomalies(scored_df).select("fare_amount"), [(5800.0,)]
    )
    assert_rows_equal(
        scored_df.filter("anomaly_score IS NULL").select(
            "rate_code_id", "expected_fare"
        ),
        [(9, None)],
    )


def test_sample_fares_have_low_anomaly_rate(spark, sample_dir):
    [(trip_count,)] = run_sql(
        "SELECT (SELECT count(*) FROM yellow_tripdata) + count(*) FROM green_tripdata",
        sample_dir,
    )
    anomalies = queries.fare_anomaly_scores(spark, sample_dir).collect()
    assert 0 < len(anomalies) < 0.05 * trip_count
    for row in anomalies:
        assert row.anomaly_rank == 1 + sum(
            other.anomaly_score > row.anomaly_score for other in anomalies
        )
        assert (row.finding == "odd_distance") == (not 0 < row.trip_distance < 100)
