"""Tests for column expressions and periods, checked against results computed in plain Python."""

import hashlib
import itertools
import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import at
from tripmill.functions import times
from tripmill.functions.expressions import any_of, finite_or_null, map_codes
from tripmill.functions.keys import surrogate_key
from tripmill.functions.money import exact_amount
from tripmill.functions.text import (
    decimal_text,
    plain_text,
    read_integer,
    read_time,
    safe_cast,
)
from tripmill.periods import MonthRange, TimeWindow

TIMESTAMPS = [
    at("0001-01-01 00:00:00"),
    at("1969-12-31 23:59:59.9995"),
    at("1970-01-01 00:00:00"),
    at("2024-03-10 02:30:00.000999"),
    at("2024-11-03 01:30:59.5"),
    at("9999-12-31 23:59:59.999"),
]


@pytest.fixture
def evaluate(frame):
    """Return a helper that applies ``column_fn`` to values of a given Spark type and collects the results."""

    def evaluate_column(column_fn, data_type, values):
        return [
            row[0]
            for row in frame(f"x {data_type}", *zip(values))
            .select(column_fn("x"))
            .collect()
        ]

    return evaluate_column


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_read_integer_parses_leniently_and_returns_null_for_invalid_input(
    evaluate, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    valid_cases = {
        "38": 38,
        " 38 ": 38,
        "038": 38,
        "2.0": 2,
        "-0": 0,
        "9" * 18: 10**18 - 1,
    }
    invalid_inputs = [
        None,
        "",
        "?",
        "38x",
        "+1",
        "2.00",
        "2.",
        "2.5",
        "1e2",
        "\t1",
        "1\n",
        "9" * 19,
        "٣",
        "- 1",
    ]
    assert evaluate(read_integer, "string", valid_cases) == list(valid_cases.values())
    assert evaluate(read_integer, "string", invalid_inputs) == [None] * len(
        invalid_inputs
    )


def test_safe_cast_to_double_accepts_only_plain_decimals(evaluate):
    cases = {
        "7": 7.0,
        ".50": 0.5,
        "7.": 7.0,
        " -1.25 ": -1.25,
        ".": None,
        "1e3": None,
        "NaN": None,
        "1.2.3": None,
    }
    assert evaluate(
        lambda column: safe_cast(column, "double"), "string", cases
    ) == list(cases.values())


def test_read_time_parses_only_valid_timestamps(evaluate):
    def parse_or_none(text):
        try:
            return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None

    date_parts = itertools.product(
        (0, 4, 100, 1900, 2000, 2023, 2024, 9996), range(14), range(33)
    )
    texts = [
        f"{year:04}-{month:02}-{day:02} 02:30:00" for year, month, day in date_parts
    ]
    texts += [
        f"2024-01-01 {time}"
        for time in ("00:00:00", "23:59:59", "24:00:00", "12:60:00", "12:00:60")
    ]
    assert evaluate(read_time, "string", texts) == list(map(parse_or_none, texts))
    malformed = [
        "2024-1-01 00:00:00",
        "2024-01-01",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.5",
        "pending",
    ]
    assert evaluate(read_time, "string", malformed) == [None] * len(malformed)


def test_numbers_are_formatted_without_scientific_notation(evaluate):
    numbers = [
        10.0,
        0.5,
        -7.25,
        100.0,
        1e7,
        12345678.9,
        -1.25e7,
        1e-4,
        -1.234e-7,
        1e22,
        0.001,
    ]
    expected = [f"{Decimal(repr(number)).normalize():f}" for number in numbers]
    assert evaluate(plain_text, "double", [*numbers, 0.0, -0.0, None]) == [
        *expected,
        "0",
        "0",
        None,
    ]
    assert evaluate(decimal_text, "double", numbers) == [
        text if "." in text else f"{text}.0" for text in expected
    ]


def test_amounts_round_half_away_from_zero_or_become_null(evaluate):
    actual = evaluate(
        exact_amount, "double", [1.0005, -1.0005, 0.00049, 1e15, math.nan, math.inf]
    )
    assert actual == [Decimal("1.001"), Decimal("-1.001"), Decimal(0), None, None, None]


def test_epoch_conversions_round_down_regardless_of_session_time_zone(evaluate):
    since_epoch = [timestamp - times.EPOCH for timestamp in TIMESTAMPS]
    millis = [delta // timedelta(milliseconds=1) for delta in since_epoch]
    assert evaluate(times.epoch_seconds, "timestamp_ntz", TIMESTAMPS) == [
        ms // 1000 for ms in millis
    ]
    assert evaluate(times.epoch_millis, "timestamp_ntz", TIMESTAMPS) == millis
    expected_timestamps = [times.EPOCH + timedelta(milliseconds=ms) for ms in millis]
    assert evaluate(times.from_epoch_millis, "bigint", millis) == expected_timestamps


def test_timestamp_in_dst_gap_keeps_wall_clock_time(evaluate):
    gap_timestamps = [at("2024-03-10 02:30:00.75")]
    assert evaluate(times.format_time, "timestamp_ntz", gap_timestamps) == [
        "2024-03-10 02:30:00"
    ]
    assert evaluate(
        lambda x: times.truncate_date(x, "month"), "timestamp_ntz", gap_timestamps
    ) == [date(2024, 3, 1)]


def test_durations_count_unit_boundaries_crossed(frame):
    trips_df = frame(
        "start timestamp_ntz, end timestamp_ntz",
        (at("2024-01-01 10:00:59.9"), at("2024-01-01 10:01:00")),
        (at("2024-01-01 10:00:00"), at("2024-01-01 10:00:59")),
        (at("2024-01-01 10:00:00"), at("2024-01-01 09:59:59")),
        (at("2024-03-10 01:30:00"), at("2024-03-10 03:30:00")),
        (None, at("2024-01-01")),
    )
    actual = trips_df.select(
        times.duration_minutes("start", "end"), times.duration_seconds("start", "end")
    ).collect()
    assert actual == [(1, 1), (0, 59), (-1, -1), (120, 7200), (None, None)]


def test_counts_distinct_days_of_month(frame):
    timestamps_df = frame(
        "x timestamp_ntz",
        *zip([at("2024-01-01"), at("2024-01-31"), at("2024-01-31 12:00"), None]),
    )
    assert timestamps_df.agg(times.count_distinct_days_of_month("x")).first()[0] == 2


def test_surrogate_key_encodes_nulls_and_fractional_seconds(frame):
    df = frame(
        "a bigint, b timestamp_ntz, c string", (1, at("2024-03-10 02:30:00.250"), None)
    )
    key = df.select(surrogate_key(["a", "b", "c"], "-", "none")).first()[0]
    assert key == hashlib.md5(b"1-2024-03-10 02:30:00.25-none").hexdigest()


def test_unmapped_codes_and_non_finite_numbers_become_null(evaluate):
    assert evaluate(
        lambda x: map_codes(x, {1: "one", 4: "four"}), "bigint", [4, 2, None]
    ) == ["four", None, None]
    assert evaluate(finite_or_null, "double", [1.5, math.nan, -math.inf, None]) == [
        1.5,
        None,
        None,
        None,
    ]


def test_any_of_handles_large_and_empty_condition_lists(spark):
    assert (
        spark.range(3000)
        .filter(any_of(F.col("id") == 2 * n for n in range(1000)))
        .count()
        == 1000
    )
    assert spark.range(3).filter(any_of([])).count() == 0


def test_window_months_treat_end_as_exclusive():
    assert TimeWindow.parse("2023-12-15", "2024-02-01").months() == MonthRange.parse(
        "2023-12", "2024-01"
    )
    assert TimeWindow.parse(
        "2024-01-31", "2024-02-01 00:00:01"
    ).months() == MonthRange.parse("2024-01", "2024-02")
    assert list(MonthRange.parse("2023-12", "2024-01")) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    assert MonthRange.parse("2024-02").window() == TimeWindow.parse(
        "2024-02-01", "2024-03-01"
    )


def test_rejects_reversed_or_empty_periods():
    with pytest.raises(ValueError, match="range of months"):
        MonthRange.in_year(2024, 6, 1)
    with pytest.raises(ValueError, match="must end after"):
        TimeWindow.parse("2024-01-01", "2024-01-01")
