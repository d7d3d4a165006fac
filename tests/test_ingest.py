"""Tests for ingestion reruns, interruptions and corrupt files. The malformed lines are synthetic."""

import math
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.helpers import write_csv
from tripmill.ingest import duckdb_sql
from tripmill.ingest.api_load import ApiLoader
from tripmill.ingest.lake_loads import RawStore
from tripmill.ingest.parquet_load import load_monthly_files
from tripmill.periods import MonthRange
from tripmill.services import GREEN, YELLOW
from tripmill.sinks.table import Table
from tripmill.warehouse.build import Sources

FIRST_MONTHS = MonthRange.in_year(2020, 1, 4)
JAN, FEB, MAR, APR = FIRST_MONTHS


@pytest.fixture
def fhv_folder(tmp_path):
    folder = tmp_path / "csv"
    write_csv(folder, "fhv_tripdata_2020-01.csv.gz", "pulocationid", "1", "1.0")
    write_csv(
        folder, "fhv_tripdata_2020-02.csv", "base_name,PULocationID", "Café,2", "cut"
    )
    write_csv(folder, "fhv_tripdata_2020-03.csv", "<html>Try again later</html>")
    return folder


def test_replace_load_overwrites_previous_loads_in_lake_and_table(
    spark, odd_dir, tmp_path
):
    dev, prod = (RawStore(spark, str(tmp_path), mode) for mode in ("dev", "prod"))
    for store in (dev, prod):
        store.replace_load(odd_dir, YELLOW, MonthRange.in_year(2019), load_id=1)
    dev.replace_load(odd_dir, YELLOW, MonthRange.in_year(2024, 1, 6), load_id=2)
    assert set(dev.lake(YELLOW).partitions()) == {("2", "202401-202406")}
    assert set(prod.lake(YELLOW).partitions()) == {("1", "201901-201912")}
    for table in (dev.lake(YELLOW), dev.table(YELLOW)):
        assert_matches_sql(
            table.read().drop("load_id", "months"),
            duckdb_sql.YELLOW_REPLACED_ROWS,
            odd_dir,
        )


def test_append_load_is_idempotent_per_load_id(spark, odd_dir, tmp_path):
    store = RawStore(spark, str(tmp_path))
    months = MonthRange.in_year(2024)
    for load_id in (1, 1, 2):
        store.append_load(odd_dir, GREEN, months, load_id)
    for table in (store.lake(GREEN), store.table(GREEN)):
        counts_by_load = dict(table.read().groupBy("load_id").count().collect())
        assert counts_by_load[1] == counts_by_load[2] > 0
    with pytest.raises(ValueError, match="already holds"):
        store.append_load(odd_dir, GREEN, MonthRange.in_year(2025), load_id=1)


def test_api_load_reports_malformed_pages_and_overwrites_on_rerun(
    spark, frame, tmp_path, caplog
):
    loader = ApiLoader(spark, str(tmp_path))
    pages = frame(
        "page_no bigint, body string",
        (1, '[{"vendor_id": 1'),
        (3, '[{"vendor_id": 2}]'),
    )
    for _ in range(2):
        assert_rows_equal(
            loader.run(pages).select("page_no", "record_no", "vendor_id"), [(3, 1, 2)]
        )
    assert_rows_equal(loader.damaged_pages.read(), [(1,)])
    assert "1 damaged page(s)" in caplog.text


def test_schema_drift_reports_failed_casts_and_preserves_rows_in_warehouse(
    spark, odd_dir, tmp_path
):
    contents = {
        "yellow_tripdata_2020-01": {
            "vendorid": [1, 2, 3, 4, 5],
            "passenger_count": [2.0, math.nan, 1.5, 1e30, None],
        },
        "yellow_tripdata_2020-02": {
            "VENDORID": pa.array([6], pa.int32()),
            "PASSENGER_COUNT": ["many"],
        },
        "green_tripdata_2020-01": {"VendorID": [7]},
    }
    for name, columns in contents.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    _, report = load_monthly_files(spark, str(tmp_path), f"{tmp_path}/raw", YELLOW)
    load_monthly_files(spark, str(tmp_path), f"{tmp_path}/raw", GREEN)
    assert_rows_equal(
        report, [(JAN, "passenger_count", 3), (FEB, "passenger_count", 1)]
    )
    for folder in (str(tmp_path), f"{tmp_path}/raw"):
        fact = Sources.read(spark, folder, lookups=odd_dir).fact()
        assert_rows_equal(
            fact.select("vendor_id", "passenger_count"),
            [(1, 2), *((vendor, None) for vendor in range(2, 8))],
        )
