"""Tests for the source readers using files on disk. The malformed lines and pages are synthetic."""

import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_rows_equal
from tests.helpers import at, write_csv
from tripmill.periods import MonthRange
from tripmill.services import YELLOW
from tripmill.sources import pages, seeds
from tripmill.sources.json_records import INTEGER
from tripmill.sources.monthly import scan_months

HEADER = "dispatching_base_num,pickup_datetime,PULocationID"


def test_scan_months_handles_schema_drift(spark, tmp_path):
    contents = {
        "2023-12": {"VendorID": [9]},
        "2024-01": {"VendorID": pa.array([1], pa.int32()), "passenger_count": [2.0]},
        "2024-03": {"passenger_count": [3], "vendorid": ["2"], "New_fee": [0.75]},
    }
    for month, columns in contents.items():
        pq.write_table(pa.table(columns), tmp_path / f"yellow_tripdata_{month}.parquet")
    df = scan_months(spark, str(tmp_path), YELLOW, MonthRange.in_year(2024))
    assert_rows_equal(
        df.select("file_month", "vendorid", "passenger_count", "new_fee", "tip_amount"),
        [(date(2024, 1, 1), 1, 2, None, None), (date(2024, 3, 1), 2, 3, 0.75, None)],
    )
    assert scan_months(spark, str(tmp_path), YELLOW, MonthRange.in_year(2020)).isEmpty()


def test_seed_preserves_string_values(spark, tmp_path):
    lines = [
        "LocationID,Borough,Zone,service_zone",
        '1,NA,"Miller\'s ""End"", Upper",None',
        '2,"",Sävholm ,',
    ]
    (tmp_path / "taxi_zone_lookup.csv").write_text("\n".join(lines), encoding="utf-8")
    assert_rows_equal(
        seeds.read_lookup(spark, str(tmp_path), "taxi_zone_lookup"),
        [(1, "NA", 'Miller\'s "End", Upper', "None"), (2, "", "Sävholm ", None)],
    )


@pytest.mark.parametrize(
    "content", ["description,payment_type\n1,2", "payment_type,description\ncash,2"]
)
def test_seed_with_schema_mismatch_raises(spark, tmp_path, content):
    (tmp_path / "payment_type_lookup.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        seeds.read_lookup(spark, str(tmp_path), "payment_type_lookup").collect()


def test_csv_schema_inference_is_optional(spark, tmp_path):
    write_csv(tmp_path, "some.csv", "a,b", "1,1.5")
    assert seeds.scan_csv_inferred(spark, str(tmp_path)).dtypes == [
        ("a", "int"),
        ("b", "double"),
    ]
    assert seeds.scan_csv_inferred(spark, str(tmp_path), infer=False).dtypes == [
        ("a", "string"),
        ("b", "string"),
    ]


def test_pagination_fetches_batches_until_first_empty_page(spark, tmp_path):
    for page_no in range(1, 15):
        (tmp_path / f"{page_no}.json").write_text(
            json.dumps([] if page_no == 9 else [{"n": page_no}, {}])
        )
    fetch = pages.url_fetch(f"{tmp_path.as_uri()}/{{page}}.json")
    pages_df = pages.fetch_pages(spark, fetch, connections=2, first_wave=2)
    records = pages.explode_page_records(
        pages.scan_paged_json(pages_df, {"n": INTEGER})
    )
    assert_rows_equal(
        records,
        [
            row
            for page_no in range(1, 9)
            for row in ((page_no, 1, page_no), (page_no, 2, None))
        ],
    )


def test_pagination_continues_past_long_gap(spark):
    responses = {1: "[{}]", 2: "[{}]", 200: "[{}]", 201: "[]"}
    assert_rows_equal(
        pages.fetch_pages(spark, responses.get, connections=1), responses.items()
    )


def test_pagination_requires_empty_page_or_explicit_last_page(spark):
    responses = {1: "[{}]", 3: "[{}]"}
    assert_rows_equal(
        pages.fetch_pages(
            spark, responses.get, connections=1, first_wave=2, last_page=3
        ),
        responses.items(),
    )
    with pytest.raises(pages.IncompleteRead, match="Pages 4 to 64 are absent"):
        pages.fetch_pages(spark, responses.get, connections=1, longest_gap=50)


def test_fetch_failure_raises_only_before_last_page(spark):
    assert (
        pages.fetch_pages(
            spark, {1: "[{}]", 2: "[]"}.__getitem__, connections=1
        ).count()
        == 2
    )
    with pytest.raises(pages.IncompleteRead, match="Page 2 failed"):
        pages.fetch_pages(spark, {1: "[{}]", 3: "[]"}.__getitem__, connections=1)
