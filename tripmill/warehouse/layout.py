"""Physical storage layouts for the yellow trips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.periods import TimeWindow
from tripmill.services import YELLOW
from tripmill.session import get_shuffle_partitions
from tripmill.sinks.catalog import create_external_table, materialize
from tripmill.sinks.table import Table, TimePartition

DROPOFF_DATE_PARTITION = TimePartition("dropoff_date", YELLOW.dropoff, "day")


def write_repartitioned(
    raw_df: DataFrame, path: str, files_per_month: int = 4
) -> DataFrame:
    """Overwrite one partition per year and month of ``file_month`` with evenly sized files.

    ``raw_df`` must be a Parquet scan. Rows are distributed by a hash of their source file path and
    row index. Unlike hashing row values, this avoids skew from duplicate rows. Unlike a random
    number, it is deterministic, so a retried task sends each row to the same file.
    """
    spark = raw_df.sparkSession
    num_month_buckets = max(1, get_shuffle_partitions(spark) // files_per_month)
    month_bucket = F.pmod(
        12 * F.col("file_year") + F.col("month_no"), num_month_buckets
    )
    file_index = F.pmod(
        F.xxhash64("_metadata.file_path", "_metadata.row_index"), files_per_month
    )
    repartitioned_df = (
        raw_df.withColumns(
            {"file_year": F.year("file_month"), "month_no": F.month("file_month")}
        )
        .withColumn("_task", (month_bucket * files_per_month + file_index).cast("int"))
        .repartitionById(num_month_buckets * files_per_month, "_task")
        .drop("_task")
    )
    table = Table(spark, path, partition_by=("file_year", "month_no"), rebalance=False)
    table.overwrite_partitions(repartitioned_df)
    return table.read()


def write_partitioned_clustered(
    raw_df: DataFrame, path: str, row_group_rows: int = 100_000
) -> DataFrame:
    """Overwrite a table of yellow trips, partitioned by drop-off date and sorted by vendor.

    Date filters can then prune partitions and vendor filters can skip row groups. Large partitions span multiple files.
    """
    options = {"parquet.block.row.count.limit": str(row_group_rows)}
    return Table(
        raw_df.sparkSession,
        path,
        by_time=DROPOFF_DATE_PARTITION,
        sort_by=["vendorid"],
        options=options,
    ).replace(raw_df)


def create_external_and_stored_tables(
    spark: SparkSession, source_path: str, folder: str, name: str
) -> dict[str, DataFrame]:
    """Create or replace ``<name>_external`` over ``source_path`` and ``<name>_stored``, a copy in ``folder``."""
    external_df = create_external_table(spark, f"{name}_external", source_path)
    return {
        "external": external_df,
        "stored": materialize(
            external_df, f"{name}_stored", "table", f"{folder}/{name}_stored"
        ),
    }


def is_dropoff_in_range(trips_df: DataFrame, date_range: TimeWindow) -> Column:
    """Return a predicate for drop-offs in a range of whole days. It prunes drop-off date partitions if the table has them."""
    if DROPOFF_DATE_PARTITION.name in trips_df.columns:
        return F.col(DROPOFF_DATE_PARTITION.name).between(
            date_range.first_day, date_range.last_day
        )
    return date_range.covers(DROPOFF_DATE_PARTITION.source)


def vendors_in_dropoff_range(
    trips_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the distinct vendors with drop-offs from ``start_date`` to ``end_date``, inclusive."""
    in_range = is_dropoff_in_range(trips_df, TimeWindow.of_days(start_date, end_date))
    return (
        trips_df.filter(in_range)
        .select(F.col("vendorid").alias("vendor_id"))
        .distinct()
    )
