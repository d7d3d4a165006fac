"""Tests for data quality checks, schema contracts and freshness."""

import math
from datetime import timedelta

import pytest

from tests.comparison import assert_rows_equal
from tests.helpers import at
from tripmill.quality import checks
from tripmill.quality.contracts import ContractViolation, check_contract
from tripmill.quality.freshness import check_freshness


@pytest.fixture
def rows(frame):
    return frame(
        "id int, kind string, amount double",
        (1, "a", 0.0),
        (1, "x", -1e-9),
        (1, "x", -2.0),
        (2, "a", math.nan),
        (None, None, None),
        (None, None, 3.0),
    )


@pytest.fixture
def declared(frame):
    return [
        *checks.check_not_null("id"),
        *checks.check_non_negative("amount", decimals=6),
        *checks.check_positive("amount"),
        checks.check_accepted_values("kind", ["a"]),
        checks.check_relationships("id", frame("key int", (2,), (2,), (None,)), "key"),
        checks.check_unique("id", count_rows=True),
        checks.check_unique("id", "kind"),
        checks.check_custom(
            "has_six_rows", "id", "SELECT count(*) FROM {rows}", expected=6
        ),
    ]


def test_reports_failure_count_per_check(rows, declared):
    assert_rows_equal(
        checks.run_checks(rows, declared),
        [
            ("not_null", "id", 2, False),
            ("non_negative", "amount", 1, False),
            ("positive", "amount", 3, False),
            ("accepted_values", "kind", 1, False),
            ("relationships", "id", 3, False),
            ("unique", "id", 2, False),
            ("unique", "id,kind", 1, False),
            ("has_six_rows", "id", 0, True),
        ],
    )


def test_empty_table_returns_one_result_per_check(rows, declared, caplog):
    check_results = checks.report_failures(
        checks.run_suite({"empty": rows.limit(0)}, {"empty": declared})
    )
    assert check_results.count() == len(declared)
    assert caplog.messages == ["empty: has_six_rows on id has 6 failure(s)"]


def test_custom_check_fails_when_query_returns_no_rows(rows):
    check = checks.check_custom("nothing", "id", "SELECT id FROM {rows} WHERE false")
    assert checks.run_checks(rows, [check]).first().passed is False


def test_schema_contract_reports_all_violations(rows):
    assert check_contract(
        rows, {"kind": "string", "amount": "double", "id": "int"}
    ).columns == ["kind", "amount", "id"]
    with pytest.raises(
        ContractViolation,
        match="day is missing; id is int, not bigint; amount is not declared",
    ):
        check_contract(rows, {"id": "bigint", "kind": "string", "day": "date"})


@pytest.mark.parametrize(
    ("hours", "status"),
    [
        (-1, "pass"),
        (24, "pass"),
        (24.5, "warn"),
        (48, "warn"),
        (48.25, "error"),
        (None, "error"),
    ],
)
def test_freshness_thresholds_are_inclusive(frame, hours, status):
    now = at("2024-03-11 00:00")
    latest = None if hours is None else now - timedelta(hours=hours)
    assert check_freshness(frame("t timestamp_ntz", (latest,)), "t", now).first() == (
        latest,
        hours,
        status,
    )
