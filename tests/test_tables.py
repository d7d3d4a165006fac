"""Tests for Parquet tables and their merge strategies."""

import shutil
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.helpers import at, data_files, stopped_in
from tripmill import files
from tripmill.periods import TimeWindow
from tripmill.sinks import merges
from tripmill.sinks.catalog import create_external_table, materialize, points_at
from tripmill.sinks.compaction import compact
from tripmill.sinks.table import SchemaConflictError, Table, TimePartition

SCHEMA = "id int, moment timestamp_ntz, value string"
KEY = ["id", "moment"]
JAN, FEB, MAR, APR = (at(f"2024-0{month}-15 12:00") for month in range(1, 5))


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "table"),
        by_time=TimePartition("month", "moment", "month"),
    )


def read_without_partition_columns(table):
    return table.read().drop(*table.partition_columns)


def test_empty_table_is_readable(table, frame):
    assert not table.exists()
    assert table.replace(frame(SCHEMA)).columns == ["id", "moment", "value", "month"]
    assert table.read().isEmpty()


def test_replace_overwrites_entire_table_in_dynamic_overwrite_mode(
    table, frame, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.replace(frame(SCHEMA, (1, JAN, "old")))
    table.replace(frame("moment timestamp_ntz", (FEB,)))
    assert_rows_equal(read_without_partition_columns(table), [(FEB,)])


def test_writes_reject_non_table_directory(table, frame):
    unrelated_file = Path(table.path) / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    for write in (table.replace, table.append, table.overwrite_partitions):
        with pytest.raises(FileExistsError):
            write(frame(SCHEMA, (1, JAN, "x")))
    with pytest.raises(FileExistsError):
        materialize(frame(SCHEMA), "intruder", "table", table.path)
    assert unrelated_file.read_text() == "keep"


@pytest.mark.parametrize("write", [Table.replace, Table.overwrite_partitions])
def test_failed_write_leaves_table_unchanged(table, frame, tmp_path, write):
    table.replace(frame(SCHEMA, (1, JAN, "old")))
    files_before = data_files(tmp_path)
    failing_df = table.read().withColumn(
        "value", F.raise_error(F.col("value")).cast("string")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write(table, failing_df)
    assert_rows_equal(read_without_partition_columns(table), [(1, JAN, "old")])
    assert data_files(tmp_path) == files_before


@pytest.mark.parametrize("moves_done", [0, 1])
def test_next_write_completes_interrupted_replace(
    table, frame, monkeypatch, moves_done
):
    table.replace(frame(SCHEMA, (1, JAN, "old")))
    moves = iter([files.move] * moves_done)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(files, "move", lambda *paths: next(moves)(*paths))
        table.replace(frame(SCHEMA, (2, FEB, "new")))
    table.append(frame(SCHEMA, (3, MAR, "later")))
    assert_rows_equal(
        read_without_partition_columns(table), [(2, FEB, "new"), (3, MAR, "later")]
    )


def test_overwrite_backs_up_files_from_previous_run(table, frame, monkeypatch):
    table.replace(frame(SCHEMA, (1, JAN, "earlier run")))
    previous_file_names = {path.name for path in data_files(table.path)}
    monkeypatch.setattr("tripmill.sinks.table._OWN_FOLDERS", set())
    for value in ("first", "second"):
        table.overwrite_partitions(frame(SCHEMA, (1, JAN, value)))
    assert {
        path.name for path in data_files(f"{table.path}.replaced")
    } == previous_file_names


def test_truncated_state_file_falls_back_to_previous_state(spark, tmp_path):
    path = str(tmp_path / "state")
    for number in range(3):
        files.write_state(spark, path, {"number": number})
        files.write_state(spark, path, {"number": "torn"})
        [latest_slot] = (
            slot for slot in tmp_path.glob("state*") if "torn" in slot.read_text()
        )
        # Truncate the file to simulate a partial write.
        latest_slot.write_text(latest_slot.read_text()[: 7 * number])
        assert files.read_state(spark, path) == {"number": number}


def test_recover_publishes_staged_files_without_copying(table, frame, tmp_path):
    table.replace(frame(SCHEMA, (1, JAN, "old")))
    with stopped_in(Table, "_publish"):
        merges.merge_upsert(table, frame(SCHEMA, (1, JAN, "new")), KEY)
    assert_rows_equal(read_without_partition_columns(table), [(1, JAN, "old")])
    staged_inodes = {
        path.stat().st_ino for path in data_files(tmp_path) - data_files(table.path)
    }
    table.recover()
    assert {path.stat().st_ino for path in data_files(table.path)} == staged_inodes


def test_interrupted_compaction_preserves_rows_and_already_compact_partitions(
    spark, table, frame
):
    duplicated_rows = [(1, JAN, "a"), (2, None, None)]
    for rows in (
        [*duplicated_rows, (3, FEB, "alone")],
        duplicated_rows,
        duplicated_rows,
    ):
        table.append(frame(SCHEMA, *rows))
    february_files = data_files(f"{table.path}/month=2024-02-01")
    with stopped_in(files, "move"):
        compact(table)
    report = compact(Table.open(spark, table.path))
    assert_rows_equal(
        report.select("month", "files_after"),
        [(date(2024, 1, 1), 1), (date(2024, 2, 1), 1), (None, 1)],
    )
    assert_rows_equal(
        read_without_partition_columns(table), [*duplicated_rows * 3, (3, FEB, "alone")]
    )
    assert february_files <= data_files(table.path)


def test_compaction_respects_target_file_size(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    table.append(
        spark.range(40_000, numPartitions=20).select(F.xxhash64("id").alias("noise"))
    )
    assert_rows_equal(compact(table, 100_000).drop("bytes_before"), [(20, 4)])
    assert (
        max(table.file_sizes()[()]) < 100_000
        and table.read().distinct().count() == 40_000
    )


def test_append_ignores_uncommitted_files_from_killed_job(table, frame):
    table.append(frame(SCHEMA, (1, JAN, "first")))
    # Simulate the output a completed task leaves behind when the application is killed.
    frame(SCHEMA, (2, JAN, "second")).write.parquet(
        f"{table.path}/_temporary/0/task_1_0001_m_000001/month=2024-01-01"
    )
    table.append(frame(SCHEMA, (2, JAN, "second")))
    assert_rows_equal(
        read_without_partition_columns(table), [(1, JAN, "first"), (2, JAN, "second")]
    )


def test_upsert_supports_unpartitioned_table(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path / "table"))
    for batch in ([(1, JAN, "old"), (2, JAN, "stays")], [], [(1, JAN, "new")]):
        merges.merge_upsert(table, frame(SCHEMA, *batch), ["id"])
    assert_rows_equal(table.read(), [(1, JAN, "new"), (2, JAN, "stays")])


def test_schema_evolution_adds_columns_and_rejects_type_changes(table, frame):
    table.append(frame(SCHEMA, (1, JAN, "a")))
    table.append(frame("fee double, moment timestamp_ntz, ID int", (0.5, JAN, 2)))
    assert_rows_equal(
        read_without_partition_columns(table),
        [(1, JAN, "a", None), (2, JAN, None, 0.5)],
    )
    with pytest.raises(SchemaConflictError, match="id is stored as int"):
        table.append(frame("id string, moment timestamp_ntz"))


def test_upsert_matches_special_partition_values(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), partition_by=["name"])
    names = ["a/b=c", "100%", "sp ace+", "007", None]
    merges.merge_upsert(
        table, frame("name string, n int", *((name, 1) for name in names)), ["name"]
    )
    merges.merge_upsert(
        table, frame("name string, m int", *((name, 2) for name in names)), ["name"]
    )
    assert_rows_equal(table.read(), [(name, 1, 2) for name in names])


def test_upsert_updates_and_inserts_only_in_affected_partitions(table, frame):
    table.replace(
        frame(
            SCHEMA,
            (1, JAN, "stays"),
            (1, FEB, "old"),
            (2, FEB, "stays"),
            (None, None, "old"),
        )
    )
    january_files = data_files(f"{table.path}/month=2024-01-01")
    batch = frame(SCHEMA, (1, FEB, None), (None, None, "new"), (3, MAR, "new"))
    for _ in range(2):
        merges.merge_upsert(table, batch, KEY)
        assert_rows_equal(
            read_without_partition_columns(table),
            [(1, JAN, "stays"), (2, FEB, "stays"), *batch.collect()],
        )
    assert data_files(f"{table.path}/month=2024-01-01") == january_files


def test_upsert_preserves_existing_values_in_keep_columns(table, frame):
    table.replace(frame(SCHEMA, (1, JAN, "first"), (2, JAN, None)))
    merges.merge_upsert(
        table,
        frame(SCHEMA, *((n, JAN, "later") for n in (1, 2, 3))),
        KEY,
        keep=["value"],
    )
    assert_rows_equal(
        read_without_partition_columns(table),
        [(1, JAN, "first"), (2, JAN, None), (3, JAN, "later")],
    )


def test_merge_keep_first_is_independent_of_arrival_order(table, frame):
    for value in ("b", "c", "a"):
        merges.merge_keep_first(
            table, frame(SCHEMA, (1, JAN, value), (1, JAN, "A")), KEY, [F.desc("value")]
        )
    assert_rows_equal(read_without_partition_columns(table), [(1, JAN, "c")])


def test_merge_keep_first_rewrites_only_partitions_with_superseded_rows(table, frame):
    table.replace(
        frame(SCHEMA, (1, JAN, "m"), (1, FEB, "m"), (2, FEB, "m"), (1, None, "m"))
    )
    files_before = data_files(table.path)
    batch = frame(
        SCHEMA,
        (1, JAN, "a"),
        (2, JAN, "a"),
        (1, FEB, "z"),
        (3, FEB, "a"),
        (1, None, "z"),
    )
    for _ in range(2):
        merges.merge_keep_first(table, batch, KEY, [F.desc("value")])
        assert_rows_equal(
            read_without_partition_columns(table),
            [(1, JAN, "m"), (2, FEB, "m"), *batch.collect()[1:]],
        )
    assert {path.parent.name for path in files_before & data_files(table.path)} == {
        "month=2024-01-01"
    }


def test_insert_only_keeps_existing_rows_and_duplicates_of_new_keys(
    spark, frame, table
):
    table = Table(spark, table.path, partition_by=["load"], by_time=table.by_time)
    merges.merge_insert_only(table, frame(SCHEMA, (None, JAN, "first")), KEY, "load")
    files_before = data_files(table.path)
    for _ in range(2):
        merges.merge_insert_only(
            table,
            frame(SCHEMA, (None, JAN, "again"), (2, JAN, "x"), (2, JAN, "y")),
            KEY,
            "load",
        )
    assert_rows_equal(
        read_without_partition_columns(table),
        [(None, JAN, "first"), (2, JAN, "x"), (2, JAN, "y")],
    )
    assert files_before < data_files(table.path)


def test_delete_insert_replaces_all_rows_for_matching_key(table, frame):
    table.replace(frame(SCHEMA, (1, JAN, "a"), (1, JAN, "b"), (2, JAN, "c")))
    merges.delete_insert(table, frame(SCHEMA, (1, JAN, "x"), (1, JAN, "x")), KEY)
    assert_rows_equal(
        read_without_partition_columns(table),
        [(1, JAN, "x"), (1, JAN, "x"), (2, JAN, "c")],
    )


def test_replace_time_interval_overwrites_window_even_without_new_rows(table, frame):
    out_of_window_rows = [
        (0, at("2024-01-15 11:59:59"), "before"),
        (0, MAR, "at the end"),
        (0, None, "undated"),
    ]
    table.replace(
        frame(SCHEMA, *out_of_window_rows, (1, JAN, "at the start"), (2, FEB, "inside"))
    )
    merges.replace_time_interval(
        table, frame(SCHEMA, (9, APR, "not in the window")), TimeWindow(JAN, MAR)
    )
    assert_rows_equal(read_without_partition_columns(table), out_of_window_rows)
    merges.replace_time_interval(
        table, frame(SCHEMA, (3, FEB, "new")), TimeWindow(JAN, MAR)
    )
    assert_rows_equal(
        read_without_partition_columns(table), [*out_of_window_rows, (3, FEB, "new")]
    )


def test_interrupted_rewrite_recovers_without_data_loss(table, frame):
    out_of_window_row = (0, at("2024-01-01"), "outside")
    table.replace(frame(SCHEMA, out_of_window_row, (1, JAN, "old")))
    batch = frame(SCHEMA, (1, JAN, "new"))
    with stopped_in(Table, "_publish"):
        merges.replace_time_interval(table, batch, TimeWindow(JAN, FEB))
    # Simulate the worst-case failure: the old partition is removed but the new one is not yet published.
    shutil.rmtree(f"{table.path}/month=2024-01-01")
    merges.replace_time_interval(table, batch, TimeWindow(JAN, FEB))
    assert_rows_equal(
        read_without_partition_columns(table), [out_of_window_row, (1, JAN, "new")]
    )


def test_high_water_merge_adds_only_newer_rows_and_evolves_schema(table, frame):
    merges.merge_above_high_water_mark(
        table, frame(SCHEMA, (1, FEB, "first"), (2, None, "first")), ["id"]
    )
    incoming_rows = [
        (1, FEB, "restated"),
        (3, FEB, "at the mark"),
        (4, JAN, "late"),
        (5, None, "undated"),
        (6, MAR, "new"),
    ]
    for _ in range(2):
        merges.merge_above_high_water_mark(
            table, frame(SCHEMA, *incoming_rows).withColumn("fee", F.lit(1)), ["id"]
        )
        assert_rows_equal(
            read_without_partition_columns(table),
            [(1, FEB, "first", None), (2, None, "first", None), (6, MAR, "new", 1)],
        )


def test_high_water_merge_inserts_nothing_when_mark_is_null(table, frame):
    merges.merge_above_high_water_mark(
        table, frame(SCHEMA, (1, None, "undated")), ["id"]
    )
    merges.merge_above_high_water_mark(table, frame(SCHEMA, (2, JAN, "dated")), ["id"])
    assert_rows_equal(read_without_partition_columns(table), [(1, None, "undated")])


def test_interrupted_high_water_merge_does_not_skip_earlier_months(table, frame):
    rows = [(1, JAN, "a"), (2, FEB, "b"), (3, MAR, "c")]
    merges.merge_above_high_water_mark(table, frame(SCHEMA, rows[0]), ["id"])
    with stopped_in(Table, "_publish"):
        merges.merge_above_high_water_mark(table, frame(SCHEMA, *rows), ["id"])
    # Simulate a partial commit in which March was published but February was not.
    frame(SCHEMA, rows[2]).write.parquet(f"{table.path}/month=2024-03-01")
    merges.merge_above_high_water_mark(table, frame(SCHEMA, *rows), ["id"])
    assert_rows_equal(read_without_partition_columns(table), rows)


def test_replacing_external_table_preserves_data_files(spark, frame, table):
    table.replace(frame(SCHEMA, (1, JAN, "a")))
    files_before = data_files(table.path)
    for _ in range(2):
        assert_rows_equal(
            create_external_table(spark, "outside", table.path),
            [(1, JAN, "a", date(2024, 1, 1))],
        )
    assert data_files(table.path) == files_before


def test_create_external_table_does_not_drop_managed_table(spark, frame, tmp_path):
    materialize(frame("n int", (1,)), "owned", "table")
    with pytest.raises(ValueError, match="not an external table"):
        create_external_table(spark, "owned", str(tmp_path))
    assert_rows_equal(spark.sql("SELECT * FROM owned"), [(1,)])


def test_external_table_replacement_is_atomic_across_threads(
    spark, frame, table, monkeypatch
):
    table.replace(frame(SCHEMA, (1, JAN, "a")))
    create_external_table(spark, "contested", table.path)
    original_create_table = spark.catalog.createTable
    lookup_futures = []

    def create_table_with_concurrent_lookup(*args, **kwargs):
        lookup_futures.append(pool.submit(points_at, spark, "contested", table.path))
        wait(lookup_futures, timeout=2)
        return original_create_table(*args, **kwargs)

    monkeypatch.setattr(
        spark.catalog, "createTable", create_table_with_concurrent_lookup
    )
    with ThreadPoolExecutor() as pool:
        create_external_table(spark, "contested", table.path)
    assert [future.result() for future in lookup_futures] == [True]
