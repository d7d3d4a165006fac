"""Scheduled job that ingests a time window's files, stages its trips, builds the report and runs quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.times import truncate_date
from tripmill.operators.columns import (
    cast_columns,
    add_missing_columns,
    union_allow_missing_columns,
)
from tripmill.periods import TimeWindow
from tripmill.plans import landing as models
from tripmill.quality.checks import (
    Check,
    check_custom,
    check_non_negative,
    check_not_null,
    check_unique,
    report_failures,
    run_suite,
)
from tripmill.services import ID_COLUMNS, METERED_SERVICES, Service
from tripmill.sinks.merges import replace_time_interval
from tripmill.sinks.table import Table, TimePartition
from tripmill.sources.monthly import monthly_file_url, scan_months
from tripmill.sources.seeds import read_lookup
from tripmill.sources.tables import LANDING_COLUMNS

# Written to match the uniqueness check, so Spark computes their shared aggregation only once.
DUPLICATE_TRIP_IDS = """
SELECT count(*) FROM (SELECT trip_id FROM {rows} WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1)
"""


def declared_checks() -> dict[str, list[Check]]:
    """Return the data quality checks for the payment lookup, staged trips and report."""
    return {
        "payment_lookup": [
            *check_not_null("payment_type_id", "payment_type_name"),
            check_unique("payment_type_id", count_rows=True),
        ],
        "staging_trips": [
            *check_not_null(
                "trip_id",
                *models.IDENTIFIER_COLUMNS,
                "payment_type_id",
                "payment_type_name",
            ),
            *check_non_negative(*models.MEASURE_COLUMNS, decimals=6),
            check_unique("trip_id", count_rows=True),
            check_custom("duplicate_trip_ids", "trip_id", DUPLICATE_TRIP_IDS),
        ],
        "daily_trips_report": [
            *check_not_null("taxi_type", "trip_date", "payment_type_name"),
            *check_non_negative(
                "trip_count", "total_amount_sum", "avg_trip_distance", decimals=6
            ),
        ],
    }


def check_assets(
    payments_df: DataFrame, staged_df: DataFrame, report_df: DataFrame
) -> DataFrame:
    """Run :func:`declared_checks`, log failures and return all results. No rows are removed."""
    assets = {
        "payment_lookup": payments_df,
        "staging_trips": staged_df,
        "daily_trips_report": report_df,
    }
    return report_failures(run_suite(assets, declared_checks())).withColumnRenamed(
        "table_name", "asset"
    )


@dataclass(frozen=True)
class DailyReport:
    """Maintains the landing, staging and report tables under ``root``.

    All three are partitioned by pickup month, so a run reads and writes only the months in its window.
    A window spans few months, so trips are written without rebalancing and only shuffled for deduplication.
    """

    spark: SparkSession
    root: str

    @property
    def landing(self) -> Table:
        return Table(
            self.spark,
            f"{self.root}/landing",
            partition_by=("pickup_month", "load_id"),
            rebalance=False,
        )

    @property
    def staging(self) -> Table:
        by_month = TimePartition("pickup_month", "pickup_datetime", "month")
        return Table(
            self.spark, f"{self.root}/staging", by_time=by_month, rebalance=False
        )

    @property
    def report(self) -> Table:
        return Table(
            self.spark,
            f"{self.root}/report",
            by_time=TimePartition("pickup_month", "trip_date", "month"),
        )

    def run(
        self,
        source: str,
        window: TimeWindow,
        extracted_at: datetime,
        services: Sequence[Service] = METERED_SERVICES,
    ) -> DataFrame:
        """Process one window from the monthly files in ``source`` and return its check results.

        Each step is idempotent, so an interrupted run can be safely restarted.
        """
        payments_df = read_lookup(self.spark, source, "payment_lookup")
        self.ingest(source, window, extracted_at, services)
        months = {month.isoformat() for month in window.months()}
        window_partitions = {
            key: path
            for key, path in self.landing.partitions().items()
            if key[0] in months
        }
        self.stage(self.landing.read(window_partitions), payments_df, window)
        days = window.whole_days()
        staged_df = self.staging.read_window(days)
        self.publish(window, staged_df)
        return check_assets(
            payments_df,
            staged_df.filter(window.covers("pickup_datetime")),
            self.report.read_window(days),
        )

    def ingest(
        self,
        source: str,
        window: TimeWindow,
        extracted_at: datetime,
        services: Sequence[Service] = METERED_SERVICES,
    ) -> None:
        """Append all rows and columns of the window's monthly files to the landing table, adding lineage.

        The load ID is derived from ``extracted_at``, so rerunning with the same timestamp is idempotent.
        """
        column_types = {**dict.fromkeys(ID_COLUMNS, "bigint"), **LANDING_COLUMNS}

        def read_with_lineage(service: Service) -> DataFrame:
            typed_df = cast_columns(
                scan_months(self.spark, source, service, window.months()), column_types
            )
            lineage_df = models.add_lineage(
                typed_df, service.name, monthly_file_url(source, service), extracted_at
            )
            return lineage_df.drop("file_month")

        df = add_missing_columns(
            union_allow_missing_columns(map(read_with_lineage, services)),
            LANDING_COLUMNS,
        )
        partition_columns = {
            "pickup_month": truncate_date(
                models.coalesce_trip_time("pickup_datetime"), "month"
            ),
            "load_id": F.lit(f"{extracted_at:%Y%m%dT%H%M%S%f}"),
        }
        # Every task has a few pickups from other months. Rebalance them to write one file per month, not per task.
        df = df.withColumns(partition_columns)
        in_window_months = window.months().covers("pickup_month").eqNullSafe(True)
        out_of_range_df = df.filter(~in_window_months).hint("rebalance", "pickup_month")
        self.landing.overwrite_partitions(
            df.filter(in_window_months).unionByName(out_of_range_df)
        )

    def stage(
        self, landing_df: DataFrame, payments_df: DataFrame, window: TimeWindow
    ) -> None:
        """Overwrite the window in the staging table with the corresponding trips from ``landing_df``."""
        replace_time_interval(
            self.staging, models.staging_trips(landing_df, payments_df, window), window
        )

    def publish(self, window: TimeWindow, staged_df: DataFrame | None = None) -> None:
        """Rebuild the report for the window's days from ``staged_df`` (default: the staging table).

        Days that partially overlap the window are recomputed in full.
        """
        days = window.whole_days()
        trips_df = self.staging.read_window(days) if staged_df is None else staged_df
        replace_time_interval(self.report, models.daily_trips_report(trips_df), days)
