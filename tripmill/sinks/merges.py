"""Incremental loads into a :class:`~tripmill.sinks.table.Table`.

Each load reads and rewrites only the partitions affected by the batch, so its cost scales with
the batch rather than the table. Merge keys, where used, must determine a row's partition. All
loads are idempotent and safe to restart after an interruption. Key comparisons are null-safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.expressions import all_of
from tripmill.functions.times import time_literal
from tripmill.operators.columns import add_missing_columns, union_allow_missing_columns
from tripmill.operators.dedup import dedup_keep_first
from tripmill.operators.lookups import join_null_safe
from tripmill.operators.sizing import broadcast_if_small, prepare_for_skew_join
from tripmill.periods import TimeWindow
from tripmill.scratch import cached, stored_briefly
from tripmill.sinks.table import Partition, Table, calendar_day


def merge(
    table: Table,
    batch: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the batch's partitions with ``merge_fn(existing rows, batch)``, or with the batch if all are new."""
    table.prepare(batch)
    existing_partitions = table.partitions()
    if not existing_partitions:
        table.overwrite_partitions(batch)
        return
    with cached(batch):
        batch_partitions = table.partitions_of(batch)
        if matched_partitions := {
            partition: existing_partitions[partition]
            for partition in batch_partitions & existing_partitions.keys()
        }:
            table.rewrite(
                matched_partitions,
                merge_fn(table.read(matched_partitions), table.with_partition(batch)),
            )
        elif batch_partitions:
            table.overwrite_partitions(batch)


def merge_upsert(
    table: Table, batch: DataFrame, keys: Sequence[str], keep: Collection[str] = ()
) -> None:
    """Upsert the batch: update rows with matching keys and insert the rest.

    The batch must have one row per key. Its values, including nulls, overwrite existing ones,
    except in the columns listed in ``keep`` and those missing from the batch.
    """

    def upsert(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        source_columns = {name.lower() for name in source_df.columns}
        preserved_columns = [
            name
            for name in target_df.columns
            if name in keep or name.lower() not in source_columns
        ]
        return (
            _update_by_key(target_df, source_df, keys, preserved_columns)
            if preserved_columns
            else _replace_by_key(target_df, source_df, keys)
        )

    merge(table, batch, upsert)


def _anti_join_on_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], unique: bool
) -> DataFrame:
    """Return rows whose key is not in ``other_df``, deduplicating its keys first unless ``unique`` is set."""
    other_keys_df = (
        other_df.select(*keys)
        if unique
        else prepare_for_skew_join(other_df.select(*keys).distinct())
    )
    return join_null_safe(df, other_keys_df, keys, "left_anti")


def _replace_by_key(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str], unique: bool = True
) -> DataFrame:
    return union_allow_missing_columns(
        [_anti_join_on_keys(target_df, source_df, keys, unique), source_df]
    )


def _update_by_key(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    preserved_columns: Collection[str],
) -> DataFrame:
    """Return one row per key from either side. Matched rows keep the target's ``preserved_columns``."""
    old_df = target_df.select(F.struct("*").alias("old"))
    new_df = add_missing_columns(source_df, dict(target_df.dtypes)).select(
        F.struct("*").alias("new")
    )
    join_condition = all_of(
        F.col("old")[key].eqNullSafe(F.col("new")[key]) for key in keys
    )

    def resolve_column(name: str) -> Column:
        preferred, fallback = map(
            F.col, ("old", "new") if name in preserved_columns else ("new", "old")
        )
        return (
            F.when(preferred.isNotNull(), preferred[name])
            .otherwise(fallback[name])
            .alias(name)
        )

    return old_df.join(new_df, join_condition, "full").select(
        *map(resolve_column, target_df.columns)
    )


def merge_keep_first(
    table: Table, batch: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> set[Partition]:
    """Keep the first row per key across all loads, ranked by ``order_by``, and return the batch's partitions.

    Only existing rows that match the batch's keys are compared. New keys are appended, and a
    partition is rewritten only if one of its rows is superseded.
    """
    table.prepare(batch)
    with stored_briefly(
        table.with_partition(dedup_keep_first(batch, keys, order_by))
    ) as source_df:
        batch_partitions = table.partitions_of(source_df)
        matched_partitions = {
            partition: folder
            for partition, folder in table.partitions().items()
            if partition in batch_partitions
        }
        if not matched_partitions:
            table.append(source_df)
            return batch_partitions
        matched_df = join_null_safe(
            table.read(matched_partitions),
            broadcast_if_small(source_df.select(*keys)),
            keys,
            "left_semi",
        )
        with stored_briefly(
            _select_rows_to_upsert(matched_df, source_df, keys, order_by)
        ) as upserts_df:
            stale_partitions = table.partitions_of(upserts_df.filter("_replaces"))
            in_stale_partition = table.holds(stale_partitions)
            if stale_partitions:
                changes_df = upserts_df.filter(in_stale_partition).drop("_replaces")
                table.rewrite(
                    stale_partitions,
                    _replace_by_key(table.read(stale_partitions), changes_df, keys),
                )
            table.append(upserts_df.filter(~in_stale_partition).drop("_replaces"))
    return batch_partitions


def _select_rows_to_upsert(
    matched_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Return source rows that are new or sort before their existing match, flagging the latter with ``_replaces``."""
    key_window = Window.partitionBy(*keys).orderBy(*order_by, "_arrived")
    return (
        union_allow_missing_columns(
            [
                matched_df.withColumn("_arrived", F.lit(False)),
                source_df.withColumn("_arrived", F.lit(True)),
            ]
        )
        .withColumn("_place", F.row_number().over(key_window))
        .withColumn("_replaces", F.lead("_arrived").over(key_window).isNotNull())
        .filter("_arrived AND _place = 1")
        .drop("_arrived", "_place")
    )


def merge_insert_only(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    load_id_column: str | None = None,
) -> None:
    """Insert rows whose key is not yet in the table, including all duplicates of a new key.

    Existing rows never change, and the keys only need to determine the first partition column. If
    keys are not unique, pass an additional partition column as ``load_id_column``. Each call fills
    it with a new ID, so a key's rows become visible atomically and a restart cannot mistake a
    partially written key for a complete one.
    """
    if load_id_column:
        batch = batch.withColumn(load_id_column, F.lit(uuid.uuid4().hex))
    table.prepare(batch)
    if existing_partitions := table.partitions():
        batch_prefixes = {partition[:1] for partition in table.partitions_of(batch)}
        target_df = table.read(
            {
                partition: folder
                for partition, folder in existing_partitions.items()
                if partition[:1] in batch_prefixes
            }
        )
        if batch_prefixes and table.by_time:
            target_df = target_df.filter(
                _time_range_filter(batch, table.by_time.source)
            )
        batch = _anti_join_on_keys(
            batch, target_df, keys, unique=load_id_column is None
        )
    if load_id_column:
        table.overwrite_partitions(batch)
    else:
        table.append(batch)


def _time_range_filter(batch: DataFrame, time_column: str) -> Column:
    """Build a pushdown predicate that skips Parquet files entirely outside the batch's time range."""
    min_time, max_time = batch.agg(
        F.min(time_column).cast("string"), F.max(time_column).cast("string")
    ).first()
    bounds = (
        F.lit(bound).cast(batch.schema[time_column].dataType)
        for bound in (min_time, max_time)
    )
    return F.col(time_column).between(*bounds) | F.isnull(time_column)


def delete_insert(table: Table, batch: DataFrame, keys: Sequence[str]) -> None:
    """Delete every existing row whose key occurs in the batch, then insert the whole batch."""
    if set(keys) == set(table.partition_columns):
        table.overwrite_partitions(batch)
    else:
        merge(
            table,
            batch,
            lambda target_df, source_df: _replace_by_key(
                target_df, source_df, keys, unique=False
            ),
        )


def replace_time_interval(table: Table, df: DataFrame, window: TimeWindow) -> None:
    """Overwrite ``window`` in a time-partitioned table with the rows of ``df`` that fall within it.

    Existing rows outside the window are preserved, even in partially overlapping partitions.
    If ``df`` has no rows in the window, the window is cleared.
    """
    table.prepare(df)
    in_window = window.covers(table.by_time.source)
    if affected_partitions := table.partitions_in(window):
        table.rewrite(
            affected_partitions,
            union_allow_missing_columns(
                [
                    table.read(affected_partitions).filter(~in_window),
                    df.filter(in_window),
                ]
            ),
        )
    else:
        table.overwrite_partitions(df.filter(in_window))


def read_latest_partition(table: Table) -> DataFrame:
    """Read the latest non-empty day or month of a time-partitioned table."""
    existing_partitions = table.partitions()
    for period in sorted(
        {partition[0] for partition in existing_partitions if partition[0]},
        key=calendar_day,
        reverse=True,
    ):
        df = table.read(
            {
                partition: folder
                for partition, folder in existing_partitions.items()
                if partition[0] == period
            }
        )
        if not df.isEmpty():
            return df
    return table.read(())


def merge_above_high_water_mark(
    table: Table, df: DataFrame, keys: Sequence[str]
) -> None:
    """Create a time-partitioned table, or upsert the rows newer than its high-water mark.

    The upsert skips rows at or before the mark and rows with a null time. The mark is read from the
    latest partition and applied as a literal, so the filter is pushed down to the scans of ``df``.
    """
    if not table.exists():
        table.replace(df)
        return
    table.prepare(df)
    time_column = table.by_time.source
    high_water_mark = read_latest_partition(table).agg(F.max(time_column)).first()[0]
    if high_water_mark is not None:
        merge_upsert(
            table, df.filter(F.col(time_column) > time_literal(high_water_mark)), keys
        )
