"""Incremental updates to the daily report as files land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.plans.landing import (
    TRIP_KEY,
    select_complete_trips,
    daily_trips_report,
    with_payment_name,
)
from tripmill.sinks.merges import delete_insert, merge_keep_first
from tripmill.sinks.table import Table, TimePartition
from tripmill.streaming.job import StreamJob, read_result, result_table


def build_daily_report_job(
    landing_df: DataFrame, payment_lookup_df: DataFrame, folder: str
) -> StreamJob:
    """Build a job that streams landing rows and recomputes the days affected by reissued files or late trips.

    The latest version of each trip is kept in a table partitioned by day rather than in a state
    store. Each micro-batch is upserted into that table and the report is recomputed for the affected
    days only, so an updated trip is removed from its old group and empty groups are deleted.
    """
    trip_updates_df = select_complete_trips(landing_df).select(
        *TRIP_KEY, "extracted_at", "payment_type_id"
    )
    day_partition = TimePartition("pickup_day", "pickup_datetime", "day")
    trips_table = Table(
        landing_df.sparkSession, f"{folder}/trips", by_time=day_partition
    )
    report_table = result_table(
        landing_df, folder, TimePartition("pickup_month", "trip_date", "month")
    )

    def build_report(trips_df: DataFrame) -> DataFrame:
        return daily_trips_report(with_payment_name(trips_df, payment_lookup_df))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_days = merge_keep_first(
            trips_table,
            batch_df,
            TRIP_KEY,
            [F.desc("extracted_at"), F.asc("payment_type_id")],
        )
        delete_insert(
            report_table, build_report(trips_table.read(affected_days)), ["trip_date"]
        )

    report_table.prepare(build_report(trip_updates_df))
    return StreamJob(
        report_table.spark,
        trip_updates_df.writeStream.foreachBatch(process_batch),
        folder,
        lambda: read_result(report_table),
    )
