"""Tests for models, reports and audits, checked against hand-computed rows instead of reference SQL."""

from datetime import date
from decimal import Decimal

import pytest

from tests.comparison import assert_rows_equal
from tests.helpers import at, make_raw_trips
from tripmill.audits import losses, raw_values, repeats
from tripmill.periods import TimeWindow
from tripmill.plans import revenue, staging, trips
from tripmill.reports import trip_reports
from tripmill.services import FHV, GREEN, YELLOW
from tripmill.sources.tables import SCHEMAS
from tripmill.warehouse.build import Sources

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))

# Tie-breaker columns in priority order, each mapped to (winning value, losing value).
TIE_BREAKERS = {
    "dropoff": (at("2024-01-01 10:00"), at("2024-01-01 11:00")),
    "total_amount": (9.0, -9.0),
    "ratecodeid": ("2", "10"),
    "dolocationid": ("1", None),
    "store_and_fwd_flag": ("Y", "n"),
    "passenger_count": (1, 2),
    "trip_distance": (1.0, 2.0),
    "trip_type": (1, 2),
    **dict.fromkeys(
        ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee"],
        (1.0, 2.0),
    ),
    "improvement_surcharge": (1.0, None),
    "payment_type": (1, 2),
}


@pytest.fixture
def sources(spark, frame):
    def make_trip(pickup, minutes, route, fare, tip, total, payment_type, **overrides):
        start = at(f"2024-{pickup}")
        times = {"pickup": start, "dropoff": start.replace(minute=minutes)}
        payment = {
            "fare_amount": fare,
            "tip_amount": tip,
            "total_amount": total,
            "payment_type": payment_type,
        }
        return {
            "vendorid": 1,
            "pulocationid": route[0],
            "dolocationid": route[1],
            **times,
            **payment,
            **overrides,
        }

    raw_df = make_raw_trips(
        spark,
        YELLOW,
        make_trip("01-10 08:00", 10, (1, 3), 10.0, 2.0, 12.0, 1, passenger_count=3),
        make_trip("01-10 08:00", 10, (1, 3), -10.0, -2.0, -12.0, 1),
        make_trip("01-31 23:00", 30, (2, 3), 30.0, 0.0, 31.0, 2),
        make_trip("01-20 12:00", 20, (1, 3), 10.0, 3.0, 13.0, 1, file_month=MAR),
        make_trip("03-01 00:00", 5, (1, 99), 5.0, None, 4.5, None, file_month=MAR),
        make_trip("03-02 00:00", 5, (3, 1), 7.0, None, 7.0, 1, vendorid=None),
    )
    zones = [
        (1, "North", "Harbour", "x"),
        (2, "North", "Harbour", "x"),
        (3, "South", "Hill", "x"),
    ]
    payment_types_df = frame(SCHEMAS["payment_type_lookup"], (1, "Card"), (2, "Cash"))
    return Sources(
        {YELLOW: raw_df}, frame(SCHEMAS["taxi_zone_lookup"], *zones), payment_types_df
    )


def test_deduplication_applies_tie_breakers_in_priority_order(spark):
    records, expected_rows = [], []
    for rank, tie_breaker in enumerate(TIE_BREAKERS):
        best_row = {
            "vendorid": str(rank),
            **{name: values[0] for name, values in TIE_BREAKERS.items()},
        }
        expected_rows.append(
            best_row
            | {name: TIE_BREAKERS[name][1] for name in list(TIE_BREAKERS)[rank + 1 :]}
        )
        records += [
            best_row | {tie_breaker: TIE_BREAKERS[tie_breaker][1]},
            expected_rows[-1],
        ]
    deduplicated_df = trips.deduplicate_trips(
        trips.build_staged_records({GREEN: make_raw_trips(spark, GREEN, *records)})
    )
    expected_df = trips.build_staged_records(
        {GREEN: make_raw_trips(spark, GREEN, *expected_rows)}
    )
    assert_rows_equal(
        deduplicated_df, expected_df.select(deduplicated_df.columns).collect()
    )


def test_window_includes_start_and_excludes_end(spark):
    pickups = [
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-01-31 23:59:59.999999",
        "2024-02-01",
    ]
    raw_df = make_raw_trips(
        spark,
        YELLOW,
        *({"vendorid": n, "pickup": at(pickup)} for n, pickup in enumerate(pickups)),
    )
    assert_rows_equal(
        staging.stg_trips(raw_df, YELLOW, TimeWindow.of_month(JAN)).select("vendor_id"),
        [(1,), (2,)],
    )


def test_monthly_revenue_groups_by_zone_name_and_ignores_nulls_in_averages(sources):
    monthly_df = revenue.monthly_zone_revenue(sources.fact())
    measures = (
        "revenue_monthly_total_amount",
        "total_monthly_trips",
        "avg_monthly_passenger_count",
    )
    assert_rows_equal(
        monthly_df.select("pickup_zone", "revenue_month", *measures),
        [("Harbour", JAN, 56, 3, 3.0), ("Harbour", MAR, Decimal("4.5"), 1, None)],
    )


def test_revenue_ranking_trip_total_and_revenue_growth(frame):
    schema = "pickup_zone string, revenue_month date, service_type string, revenue_monthly_total_amount long"
    rows = [
        ("A", date(2023, 12, 1), 50),
        ("A", JAN, 100),
        ("A", MAR, 20),
        ("B", JAN, 120),
        ("C", JAN, None),
    ]
    monthly_df = frame(
        schema,
        *((zone, month, "Green", total) for zone, month, total in rows),
        ("D", JAN, "Yellow", 999),
    )
    monthly_df = monthly_df.selectExpr("*", "2 AS total_monthly_trips")
    assert_rows_equal(
        revenue.zone_revenue_ranking(monthly_df, 2024, "Green"),
        [(1, "A", 120), (2, "B", 120), (3, "C", None)],
    )
    assert_rows_equal(revenue.monthly_trip_total(monthly_df, JAN, "Green"), [(6, 3)])
    growth_df = revenue.zone_revenue_growth(monthly_df).filter("pickup_zone = 'A'")
    assert_rows_equal(
        growth_df.select(growth_df.columns[3:]),
        [(50, None, None, 50), (100, 50, 1.0, 100), (20, None, None, 120)],
    )


def test_borough_flow_top_dropoff_and_tip_reports(sources):
    fact_df = trips.deduplicate_trips(trips.build_staged_records(sources.raw))
    assert_rows_equal(
        trip_reports.borough_flow_matrix(fact_df, sources.zone_lookup),
        [
            ("Yellow", "North", "South", 3, 56, 20.0),
            ("Yellow", "North", "Unknown", 1, Decimal("4.5"), 5.0),
        ],
    )
    assert_rows_equal(
        trip_reports.top_dropoffs_per_zone(fact_df, sources.zone_lookup, k=1),
        [(1, "Harbour", 1, 3, "Hill", 2, 2 / 3), (2, "Harbour", 1, 3, "Hill", 1, 1.0)],
    )
    assert_rows_equal(
        trip_reports.payment_tip_report(fact_df, sources.payment_types).drop(
            "service_type"
        ),
        [
            (JAN, "Card", 2, 2 / 3, 20, 5, 0.25),
            (JAN, "Cash", 1, 1 / 3, 30, 0, 0.0),
            (MAR, "Unknown", 1, 1.0, 5, 0, 0.0),
        ],
    )


def test_fhv_base_activity_normalizes_case_and_whitespace(spark):
    rides = [("b1 ", "01", 1), ("B1", "01", None), ("B1", "31", 1), (" ", "01", 1)]
    rides = (
        {
            "dispatching_base_num": base,
            "pickup": at(f"2024-01-{day}"),
            "pulocationid": zone,
            "dolocationid": 1,
        }
        for base, day, zone in rides
    )
    assert_rows_equal(
        trip_reports.fhv_base_activity(make_raw_trips(spark, FHV, *rides)),
        [("B1", JAN, 3, 2, 1, 1)],
    )


def test_reconciliation_high_water_mark_and_duplicate_key_audits(sources):
    assert_rows_equal(
        losses.reconcile_layers(sources.raw, sources.fact()).drop("service_type"),
        [(JAN, 4, 0, 1, 3, 44, 56), (MAR, 2, 1, 0, 1, Decimal("11.5"), Decimal("4.5"))],
    )
    assert_rows_equal(
        losses.count_high_water_missed_trips(sources.raw).drop("service_type"),
        [(JAN, None, 2, 0), (MAR, at("2024-01-31 23:00"), 2, 1)],
    )
    assert_rows_equal(
        repeats.find_duplicate_trip_keys(sources.raw).select("row_count", "file_count"),
        [(2, 1)],
    )


def test_monthly_file_and_total_mismatch_audits(sources):
    assert_rows_equal(
        raw_values.audit_monthly_files(sources.raw).drop("service"),
        [
            (JAN, False, 4, 0, 1, 0, 2),
            (FEB, True, 0, 0, 0, 0, 0),
            (MAR, False, 2, 1, 0, 0, 1),
        ],
    )
    assert_rows_equal(
        raw_values.find_total_mismatches(sources.raw).drop("service"),
        [
            (JAN, 1, 3, 1, 0, 1),
            (JAN, None, 1, 0, 0, 0),
            (MAR, 1, 2, 0, 1, Decimal("-0.5")),
        ],
    )
