"""In-process tests for the command-line interface."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import write_csv
from tripmill import cli


@pytest.fixture
def run(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(command.format(data=odd_dir, out=tmp_path).split())


def test_query_prints_result_or_writes_parquet(spark, run, tmp_path, capsys):
    assert run("query longest_trip_hours {data}") == 0
    assert "max_hours" in capsys.readouterr().out
    assert run("query longest_trip_hours {data} --output {out}/longest") == 0
    assert spark.read.parquet(f"{tmp_path}/longest").count() == 1


def test_data_quality_failures_return_dedicated_exit_code(run):
    assert run("freshness {data} --now 2025-12-01") == 0
    assert run("freshness {data} --now 2026-01-01") == cli.EXIT_DATA_QUALITY_FAILURE
    assert run("convert {data} {out} --service fhv --first 2020-01 --last 2020-02") == 0
    assert (
        run("convert {data} {out} --service fhv --first 2020-03")
        == cli.EXIT_DATA_QUALITY_FAILURE
    )


def test_preview_prints_inferred_csv_types(run, tmp_path, capsys):
    write_csv(tmp_path, "trips.csv.gz", "fare", "1.5")
    assert run("preview {out}/trips.csv.gz") == 0
    assert "double" in capsys.readouterr().out


def test_streaming_job_consumes_published_trips(spark, run, tmp_path):
    assert run("publish {data} {out}/topic --service green --first 2025-10") == 0
    assert run("stream hourly-tips {out}/topic {out}/tips --once") == 0
    assert not spark.read.parquet(f"{tmp_path}/tips/result").isEmpty()


def test_streaming_report_from_landing_table_matches_batch_row_count(
    spark, run, tmp_path
):
    run("daily-report {data} {out}/daily --window 2024-03-01 2024-04-01")
    assert (
        run(
            "stream landing-to-report {out}/daily/landing {data} {out}/live --once --files-per-batch 8"
        )
        == 0
    )
    live_report_df = spark.read.parquet(f"{tmp_path}/live/result").filter(
        "pickup_month = '2024-03-01'"
    )
    assert (
        live_report_df.count()
        == spark.read.parquet(f"{tmp_path}/daily/report").count()
        > 0
    )


def test_build_from_csv_creates_queryable_warehouse(run, tmp_path, capsys):
    write_csv(
        tmp_path / "csv",
        "green_tripdata_2020-01.csv.gz",
        "VendorID,total_amount",
        "1,10.5",
        "2.0,20",
        "2,20",
    )
    run(
        "build-from-csv {out}/csv {out}/warehouse --first 2020-01 --lookups {data} --target from_csv"
    )
    capsys.readouterr()
    revenue_sql = "SELECT sum(revenue_monthly_total_amount) FROM from_csv.fct_monthly_zone_revenue"
    staging_sql = "SELECT sum(total_amount) FROM from_csv.stg_green_tripdata"
    assert (
        cli.main(
            [
                "sql",
                f"{tmp_path}/warehouse",
                f"{revenue_sql} UNION {staging_sql}",
                "--targets",
                "from_csv",
            ]
        )
        == 0
    )
    assert {"30.500", "50.500"} <= set(
        capsys.readouterr().out.replace("|", " ").split()
    )
    assert run("compact {out}/warehouse/from_csv/fct_trips") == 0


def test_repartition_and_cluster_accept_monthly_files_or_loaded_tables(
    spark, run, tmp_path
):
    pq.write_table(
        pa.table({"VendorID": [1.0, 2.0]}), tmp_path / "yellow_tripdata_2024-01.parquet"
    )
    pq.write_table(
        pa.table({"vendorid": [4]}), tmp_path / "yellow_tripdata_2024-02.parquet"
    )
    assert run("load-parquet {out} {out}/raw --services yellow") == 0
    for source in ("{out}", "{out}/raw"):
        assert (
            run(f"repartition {source} {{out}}/laid")
            == run(f"cluster {source} {{out}}/laid")
            == 0
        )
        for table in ("by_month", "by_dropoff_date"):
            assert spark.read.parquet(f"{tmp_path}/laid/{table}").count() == 3


def test_stream_writes_window_aggregates_to_database(run, capsys):
    topics = "{data}/ride_messages.parquet {data}/green_trip_messages.parquet"
    assert (
        run(
            f"stream windows-to-database {topics} {{out}}/job --once --state-partitions 2"
        )
        == 0
    )
    assert "total_tip_amount" in capsys.readouterr().out
