"""Tests for the JDBC sink, using a Derby database embedded in the test process."""

import uuid
from types import SimpleNamespace

import pytest

from tests.comparison import assert_rows_equal
from tests.helpers import at
from tripmill.scratch import shared_folder
from tripmill.sinks.database import DatabaseTable, KeyedTable, database_url

SCHEMA = "id bigint, moment timestamp_ntz, note string, fare double"
ROWS = [
    (-5, at("2024-03-10 02:30:00.125"), " é ", 1.5),
    (0, None, None, None),
    (10**15, at("1970-01-01"), "", -2.0),
]


@pytest.fixture
def target(spark):
    return DatabaseTable(
        spark, database_url(spark), f"t_{uuid.uuid4().hex}", key="id", connections=2
    )


@pytest.fixture
def first_write_runs_twice(monkeypatch):
    """Simulate tasks that commit, lose their executor before reporting success, and are retried."""
    original_write = DatabaseTable._write

    def write_twice(table, df, mode):
        monkeypatch.undo()
        original_write(table, df, mode)
        original_write(table, df.filter("id >= 0"), "append")

    return lambda: monkeypatch.setattr(DatabaseTable, "_write", write_twice)


def test_replace_overwrites_table_and_round_trips_values(target, frame):
    target.replace(frame(SCHEMA, (99, None, "old", None)))
    target.replace(frame(SCHEMA, *ROWS))
    assert target.read().dtypes == frame(SCHEMA).dtypes
    assert_rows_equal(target.read(), ROWS)


def test_append_is_idempotent(target, frame):
    target.create_if_absent(frame(SCHEMA).schema)
    assert target.read().isEmpty()
    for batch in ([], ROWS[:1], ROWS, ROWS):
        target.append(frame(SCHEMA, *batch))
        target.create_if_absent(frame(SCHEMA).schema)
    assert_rows_equal(target.read(), ROWS)


@pytest.mark.parametrize("method", ["replace", "append"])
def test_task_retries_do_not_create_duplicates(
    target, frame, first_write_runs_twice, method
):
    target.create_if_absent(frame(SCHEMA).schema)
    first_write_runs_twice()
    getattr(target, method)(frame(SCHEMA, *ROWS))
    assert_rows_equal(target.read(), ROWS)


def test_replace_creates_index_on_key(target, frame):
    target.replace(frame(SCHEMA, *ROWS))
    with target._statement() as statement:
        indexes = (
            statement.getConnection()
            .getMetaData()
            .getIndexInfo(None, None, target.name.upper(), False, True)
        )
        assert indexes.next() and indexes.getString("COLUMN_NAME") == "id"


def test_upsert_keeps_one_row_per_key_across_reruns_and_task_retries(spark, frame):
    table = KeyedTable(spark, database_url(spark), f"t_{uuid.uuid4().hex}")
    keys = ["hour", "zone"]
    schema = "hour timestamp_ntz, zone bigint, total double"
    noon = at("2024-03-10 12:00")
    batch_df = frame(schema, (noon, 1, None), (noon, 4, 4.0))
    table.create_if_absent(batch_df.schema, keys)
    table.upsert(frame(schema, *((noon, zone, 1.0) for zone in (1, 2, 3))), keys)
    for _ in range(2):
        table.create_if_absent(batch_df.schema, keys)
        table.upsert(
            batch_df.union(batch_df), keys, removed=frame(schema, (noon, 2, 1.0))
        )
        assert_rows_equal(
            table.read(), [(noon, 1, None), (noon, 3, 1.0), (noon, 4, 4.0)]
        )


@pytest.mark.parametrize("resource", [database_url, shared_folder])
def test_cluster_does_not_fall_back_to_local_resources(resource):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="every executor can reach"):
        resource(SimpleNamespace(conf={}, sparkContext=context))
