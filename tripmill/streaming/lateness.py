"""Lateness metrics for out-of-order rides, used to choose a watermark delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import epoch_millis, from_epoch_millis
from tripmill.operators.running import with_preceding_aggregate
from tripmill.scratch import cached
from tripmill.sinks.merges import read_latest_partition
from tripmill.sinks.table import TimePartition
from tripmill.streaming.job import (
    StreamJob,
    accumulate,
    read_result,
    result_table,
    with_batch_id,
)
from tripmill.streaming.messages import RIDES
from tripmill.streaming.topics import Topic

HOUR_MS = 3_600_000
COUNT_COLUMNS = ("num_trips", "out_of_order", "behind_watermark", "missed_window")
MAX_VALUE_COLUMNS = ("max_lag_ms", "latest_pickup_ms")


def _aggregate_by_hour(metrics_df: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(F.col(name).cast("bigint")).alias(name) for name in COUNT_COLUMNS
    )
    return metrics_df.groupBy("window_start").agg(
        *sum_exprs, *(F.max(name).alias(name) for name in MAX_VALUE_COLUMNS)
    )


def compute_hourly_lateness(rides: DataFrame, delay_ms: int) -> DataFrame:
    """Compute hourly lateness by comparing each ride's ``pickup_ms`` to ``front_ms``, the max event time seen before it."""
    hour_start = F.col("pickup_ms") - F.pmod("pickup_ms", HOUR_MS)
    max_event_time = F.greatest("front_ms", "pickup_ms")
    lag = max_event_time - F.col("pickup_ms")
    return _aggregate_by_hour(
        rides.select(
            from_epoch_millis(hour_start).alias("window_start"),
            F.lit(1).alias("num_trips"),
            (lag > 0).alias("out_of_order"),
            (lag > delay_ms).alias("behind_watermark"),
            (max_event_time - delay_ms >= hour_start + HOUR_MS).alias("missed_window"),
            lag.alias("max_lag_ms"),
            F.col("pickup_ms").alias("latest_pickup_ms"),
        )
    )


def late_ride_audit(rides: Topic, folder: str, delay_ms: int = 5000) -> StreamJob:
    """Build a job that counts out-of-order, late and dropped rides per pickup hour for a ``delay_ms`` watermark.

    Within a micro-batch, the max event time is a running maximum in offset order, computed per offset range.
    Across micro-batches it is restored from the result table, so batch boundaries don't affect the result.
    """
    pickups_df = RIDES.rides(rides.stream(), "pickup_datetime").select(
        "msg_offset", epoch_millis("pickup_datetime").alias("pickup_ms")
    )
    table = result_table(
        pickups_df, folder, TimePartition("window_month", "window_start", "month")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_max_ms = (
            read_latest_partition(table).agg(F.max("latest_pickup_ms")).first()[0]
        )
        with cached(batch_df):
            running_max_df = with_preceding_aggregate(
                batch_df, "front_ms", "max", "pickup_ms", "msg_offset"
            )
            running_max_df = running_max_df.withColumn(
                "front_ms",
                F.greatest("front_ms", F.lit(previous_max_ms).cast("bigint")),
            )
            with cached(compute_hourly_lateness(running_max_df, delay_ms)) as hourly_df:
                accumulate(
                    table,
                    table.partitions_of(hourly_df),
                    hourly_df,
                    batch_id,
                    _aggregate_by_hour,
                )

    table.prepare(
        with_batch_id(
            compute_hourly_lateness(
                pickups_df.withColumn("front_ms", F.col("pickup_ms")), delay_ms
            ),
            0,
        )
    )
    writer = pickups_df.writeStream.foreachBatch(process_batch)
    return StreamJob(
        table.spark, writer, folder, lambda: read_result(table).drop("latest_pickup_ms")
    )
