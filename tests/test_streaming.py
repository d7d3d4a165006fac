"""Tests for streaming jobs under different batching, restarts and replays. The malformed messages are synthetic."""

import json
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tests.helpers import at
from tests.odd_tables import write_table
from tripmill.sources.tables import SCHEMAS, read_table
from tripmill.streaming import duckdb_sql, live_report, queries
from tripmill.streaming.topics import (
    FolderTopic,
    KafkaTopic,
    normalize_kafka_records,
    open_topic,
    read_parquet_stream,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def rides(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "ride_messages"))


@pytest.fixture
def green_trips(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "green_trip_messages"))


@pytest.fixture
def send(frame):
    return lambda topic, *payloads: topic.publish(
        frame("payload string", *zip(payloads))
    )


def delete_last_commit(job_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(job_dir, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def check_in_instalments(odd_dir, tmp_path, folder):
    """Return a function that checks a job's incremental output against reference SQL.

    It loads the edge-case tables in two parts, restarts the job between them and replays the last batch.
    """

    def assert_job_matches_sql(make_job, sql):
        for part in range(2):
            for name in ("ride_messages", "green_trip_messages", "trip_landing"):
                rows = pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist()
                rows.sort(key=lambda row: row.get("msg_offset", 0))
                split_index = len(rows) // 2 + 5
                write_table(
                    tmp_path / name,
                    name,
                    rows[split_index:] if part else rows[:split_index],
                    f"{part}.parquet",
                )
            make_job().catch_up()
        delete_last_commit(folder)
        assert_matches_sql(make_job().catch_up(), sql, odd_dir)

    return assert_job_matches_sql


def test_live_report_is_independent_of_load_order(
    spark, check_in_instalments, odd_dir, tmp_path, folder
):
    def make_job():
        landing = read_parquet_stream(
            spark, str(tmp_path / "trip_landing"), SCHEMAS["trip_landing"]
        )
        return live_report.build_daily_report_job(
            landing, read_table(spark, odd_dir, "payment_lookup"), folder
        )

    check_in_instalments(make_job, duckdb_sql.FULL_DAILY_REPORT_SQL)


def test_kafka_offsets_stay_unique_across_partitions(spark, frame):
    records = frame(
        "partition int, offset bigint, value binary",
        (0, 1, "é".encode()),
        (1, 1, None),
        (1, 0, b"{}"),
    )
    messages = normalize_kafka_records(
        records.withColumn("timestamp", F.timestamp_seconds(F.lit(60)))
    ).collect()
    assert len({message.msg_offset for message in messages}) == 3
    assert messages[0][1:] == (at("1970-01-01 00:01"), "é")
    assert open_topic(spark, "kafka://a:1,b:2/rides") == KafkaTopic(
        spark, "a:1,b:2", "rides"
    )
