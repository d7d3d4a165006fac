"""Load ranges of monthly Parquet files into the data lake and raw warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.concurrency import run_concurrently
from tripmill.periods import MonthRange
from tripmill.services import Service
from tripmill.sinks.table import Table
from tripmill.sources.monthly import scan_months


@dataclass(frozen=True)
class RawStore:
    """Data lake and raw warehouse tables for one environment (``mode``), stored under ``root``.

    Source files are already split by month, so loads copy rows without a shuffle.
    """

    spark: SparkSession
    root: str
    mode: Literal["dev", "prod"] = "dev"
    dataset: str = "raw"

    def lake(self, service: Service) -> Table:
        """One folder per load, named by its id and its range of months."""
        path = f"{self.root}/lake/{self.mode}/{self.dataset}/{service.table}"
        return Table(
            self.spark, path, partition_by=("load_id", "months"), rebalance=False
        )

    def table(self, service: Service) -> Table:
        path = f"{self.root}/warehouse/{self.mode}/{self.dataset}/{service.table}"
        return Table(self.spark, path, partition_by=("load_id",), rebalance=False)

    def replace_load(
        self, source: str, service: Service, months: MonthRange, load_id: int
    ) -> None:
        """Overwrite the service's lake and warehouse tables with the files for ``months``."""
        warehouse_df, lake_df = self._load(source, service, months, load_id)
        run_concurrently(
            self.spark,
            lambda: self.lake(service).replace(lake_df),
            lambda: self.table(service).replace(warehouse_df),
        )

    def append_load(
        self, source: str, service: Service, months: MonthRange, load_id: int
    ) -> None:
        """Append the files for ``months`` as a separate load, even if they were loaded before.

        Each load is written atomically, and rerunning it with the same ``load_id`` is idempotent.
        """
        warehouse_df, lake_df = self._load(source, service, months, load_id)
        existing_ranges = {
            month_range
            for existing_id, month_range in self.lake(service).partitions()
            if existing_id == str(load_id)
        }
        if existing_ranges - {str(months)}:
            raise ValueError(
                f"Load {load_id} of {service.table} already holds the months {', '.join(existing_ranges)}."
            )
        run_concurrently(
            self.spark,
            lambda: self.lake(service).overwrite_partitions(lake_df),
            lambda: self.table(service).overwrite_partitions(warehouse_df),
        )

    def _load(
        self, source: str, service: Service, months: MonthRange, load_id: int
    ) -> tuple[DataFrame, DataFrame]:
        df = scan_months(self.spark, source, service, months).withColumn(
            "load_id", F.lit(load_id).cast("int")
        )
        return df, df.withColumn("months", F.lit(str(months)))

    def load_summary(self, service: Service) -> DataFrame:
        """Return the row count and pickup time range per load and monthly file in the service's table."""
        return (
            self.table(service)
            .read()
            .groupBy("load_id", F.lit(service.name).alias("service"), "file_month")
            .agg(
                F.count("*").alias("row_count"),
                F.min(service.pickup).alias("first_pickup"),
                F.max(service.pickup).alias("last_pickup"),
            )
        )
