"""Monthly insert-only merge: stage CSV files, hash each row, and insert rows whose hash is new."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.keys import concat_key
from tripmill.functions.text import plain_text
from tripmill.ingest.database_load import loaded_columns
from tripmill.operators.sizing import prepare_for_skew_join
from tripmill.periods import MonthRange
from tripmill.services import ID_COLUMNS, Service
from tripmill.sinks.merges import merge_insert_only
from tripmill.sinks.table import Table
from tripmill.sources.csv_archive import CsvArchive
from tripmill.sources.csv_rows import scan_csv_typed


def hashed_columns(service: Service) -> list[str]:
    """Return the seven columns hashed to form the merge key."""
    return [
        "vendorid",
        service.pickup,
        service.dropoff,
        "pulocationid",
        "dolocationid",
        "fare_amount",
        "trip_distance",
    ]


def _row_hash_input(service: Service) -> Column:
    values = (
        plain_text(name) if service.columns[name] == "double" else name
        for name in hashed_columns(service)
    )
    return concat_key(values, separator="")


def row_hash(service: Service) -> Column:
    """Compute ``unique_row_id``. The hash input has no separator, so zone pairs (1, 23) and (12, 3) collide."""
    return F.md5(_row_hash_input(service))


@dataclass(frozen=True)
class MergeLoader:
    """Merges a service's CSV files into a target table via a staging table, both stored under ``root``."""

    spark: SparkSession
    root: str
    service: Service

    @property
    def target(self) -> Table:
        """Merge target, partitioned by the month of the first date in the hash input. Matching IDs
        share that month, so a load scans only a few partitions instead of the full history.
        """
        return Table(
            self.spark,
            f"{self.root}/{self.service.table}",
            partition_by=("trip_month", "load_id"),
        )

    @property
    def staging(self) -> Table:
        return Table(self.spark, f"{self.root}/{self.service.table}_staging")

    def backfill_months(
        self, archive: CsvArchive, months: MonthRange | None = None
    ) -> dict[str, int]:
        """Merge the files for ``months`` (default: all), equivalent to merging them sequentially, oldest first.

        Files with malformed lines are skipped entirely. Returns the malformed line count per skipped file.
        """
        source_files = archive.choose(self.service, months)
        column_types = {
            **loaded_columns(self.service),
            **dict.fromkeys(ID_COLUMNS, "string"),
        }
        parsed_df, failed_files = scan_csv_typed(
            archive.open(source_files), self.service, column_types
        )
        file_order = F.lit([file.name for file in source_files]).cast("array<string>")
        staged_df = self.staging.replace(
            parsed_df.withColumn("hashed", _row_hash_input(self.service)).select(
                F.md5("hashed").alias("unique_row_id"),
                F.col("file_name").alias("filename"),
                *column_types,
                F.regexp_extract("hashed", "([0-9]{4}-[0-9]{2})-[0-9]{2} ", 1).alias(
                    "trip_month"
                ),
                F.array_position(file_order, F.col("file_name")).alias("file_no"),
            )
        )
        merge_insert_only(
            self.target,
            _deduplicate_across_files(staged_df).drop("file_no"),
            ["unique_row_id"],
            "load_id",
        )
        return failed_files

    def read(self) -> DataFrame:
        return self.target.read().drop(*self.target.partition_by)


def _deduplicate_across_files(staged_df: DataFrame) -> DataFrame:
    """Drop rows whose ID appears in an earlier file of the same backfill."""
    duplicate_ids_df = (
        staged_df.groupBy(F.col("unique_row_id").alias("redelivered_id"))
        .agg(
            F.min("file_no").alias("first_file_no"),
            F.max("file_no").alias("last_file_no"),
        )
        .filter(F.col("first_file_no") < F.col("last_file_no"))
    )
    is_later_duplicate = (F.col("unique_row_id") == F.col("redelivered_id")) & (
        F.col("file_no") > F.col("first_file_no")
    )
    return staged_df.join(
        prepare_for_skew_join(duplicate_ids_df), is_later_duplicate, "left_anti"
    )
