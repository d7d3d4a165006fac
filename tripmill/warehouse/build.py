"""Building and maintaining the star schema."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.concurrency import run_concurrently
from tripmill.functions.expressions import any_of
from tripmill.functions.times import truncate_date
from tripmill.periods import TimeWindow
from tripmill.plans import dimensions, revenue, staging, trips
from tripmill.quality.checks import report_failures, run_suite
from tripmill.services import FHV, METERED_SERVICES, SERVICES
from tripmill.sinks.catalog import (
    create_external_table,
    create_persistent_view,
    materialize,
    points_at,
)
from tripmill.sinks.merges import merge_above_high_water_mark
from tripmill.sinks.table import Table, TimePartition
from tripmill.sources.monthly import find_raw_table_path, read_raw_trips, scan_months
from tripmill.sources.seeds import read_lookup
from tripmill.sources.tables import RawTrips
from tripmill.warehouse.data_tests import build_model_checks, build_primary_key_checks

# Catalog table names of the materialized models that analysts query.
MODEL_TABLE_NAMES = {
    "int_trips_unioned": "int_trips_unioned",
    "int_trips": "int_trips",
    "fct_trips": "fct_trips",
    "dim_zones": "dim_zones",
    "dim_vendors": "dim_vendors",
    "monthly_zone_revenue": "fct_monthly_zone_revenue",
}


class InvalidLookupKeyError(ValueError):
    """A lookup table has null or duplicate join keys, which would drop or duplicate trips in a join."""


@dataclass(frozen=True)
class Sources:
    """The raw trips and lookup tables that the warehouse is built from."""

    raw: RawTrips
    zone_lookup: DataFrame
    payment_types: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, lookups: str | None = None
    ) -> Sources:
        """Read raw trips in any supported layout from ``data_dir``, and lookup tables from ``lookups`` or ``data_dir``."""
        return cls(
            read_raw_trips(spark, data_dir, METERED_SERVICES),
            read_lookup(spark, lookups or data_dir, "taxi_zone_lookup"),
            read_lookup(spark, lookups or data_dir, "payment_type_lookup"),
        )

    def fact(self) -> DataFrame:
        """Build the trip fact table as a single plan, with one shuffle and no intermediate materialization."""
        deduplicated_df = trips.int_trips(
            trips.build_staged_records(self.raw), self.payment_types
        )
        return trips.fct_trips(deduplicated_df, dimensions.dim_zones(self.zone_lookup))


@dataclass(frozen=True)
class Warehouse:
    """The tables of one ``target`` environment, such as prod or dev, stored under ``<root>/<target>``."""

    spark: SparkSession
    root: str
    target: str = "prod"

    @property
    def raw_folder(self) -> str:
        """The directory that raw tables are loaded into, shared by all targets."""
        return f"{self.root}/raw"

    def table(self, model: str) -> Table:
        """Return a model's table. Only ``fct_trips`` is queried by time, so the others skip the partitioning overhead."""
        time_partition = (
            TimePartition("pickup_month", "pickup_datetime", "month")
            if model == "fct_trips"
            else None
        )
        return Table(
            self.spark, f"{self.root}/{self.target}/{model}", by_time=time_partition
        )

    def build(
        self, sources: Sources, sample: TimeWindow | None = None
    ) -> dict[str, DataFrame]:
        """Build every model in dependency order and return them by name.

        Staging models are materialized as views named ``<target>_<model>``, and the rest as tables. If
        ``sample`` is set, only pickups in that window are staged, which keeps a development build small.
        """
        models: dict[str, DataFrame] = {}

        def write_model(model: str, df: DataFrame) -> DataFrame:
            models[model] = self.table(model).replace(df)
            return models[model]

        staged_by_service = {}
        for service, raw_df in sources.raw.items():
            model = f"stg_{service.name}_trips"
            view_df = materialize(
                staging.stg_trips(raw_df, service, sample),
                f"{self.target}_{model}",
                "view",
            )
            models[model] = staged_by_service[service] = view_df

        unioned_df, zones_df, payment_types_df = run_concurrently(
            self.spark,
            lambda: write_model(
                "int_trips_unioned", trips.union_services(staged_by_service)
            ),
            lambda: write_model("dim_zones", dimensions.dim_zones(sources.zone_lookup)),
            lambda: write_model("payment_type_lookup", sources.payment_types),
        )
        deduplicated_df = write_model(
            "int_trips", trips.int_trips(unioned_df, payment_types_df)
        )
        fact_df = write_model("fct_trips", trips.fct_trips(deduplicated_df, zones_df))
        run_concurrently(
            self.spark,
            lambda: write_model("dim_vendors", dimensions.dim_vendors(fact_df)),
            lambda: write_model(
                "monthly_zone_revenue", revenue.monthly_zone_revenue(fact_df)
            ),
        )
        self._republish(*MODEL_TABLE_NAMES)
        return models

    def publish(
        self, raw_folder: str | None = None, sample: TimeWindow | None = None
    ) -> list[str]:
        """Create or replace ``<target>.<model>`` in the catalog for every materialized model, and return the names.

        Nothing is rebuilt. Pass the ``raw_folder`` and ``sample`` that the target was built from to also
        publish the staging models as views over the raw tables.
        """
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:target)",
            args={"target": self.target},
        )
        published_names = [
            self._publish_table(model)
            for model in MODEL_TABLE_NAMES
            if self.table(model).exists()
        ]
        for service in SERVICES.values() if raw_folder else ():
            if path := find_raw_table_path(self.spark, raw_folder, service):
                raw_df = scan_months(self.spark, raw_folder, service)
                staged_df = (
                    staging.stg_fhv(raw_df)
                    if service == FHV
                    else staging.stg_trips(raw_df, service, sample)
                )
                published_names.append(f"{self.target}.stg_{service.table}")
                create_persistent_view(staged_df, published_names[-1], path)
        return published_names

    def _publish_table(self, model: str) -> str:
        name = f"{self.target}.{MODEL_TABLE_NAMES[model]}"
        table = self.table(model)
        create_external_table(self.spark, name, table.path, table.schema())
        return name

    def _republish(self, *models: str) -> None:
        """Refresh the existing catalog entries of ``models`` so that new files and partitions are visible."""
        if self.spark.catalog.databaseExists(f"`{self.target}`"):
            for model in models:
                if points_at(
                    self.spark,
                    f"{self.target}.{MODEL_TABLE_NAMES[model]}",
                    self.table(model).path,
                ):
                    self._publish_table(model)

    def test(self, models: dict[str, DataFrame]) -> DataFrame:
        """Run every declared data test on the built models, log failures and return all results."""
        results_df = report_failures(
            run_suite(models, build_model_checks(models["dim_zones"]))
        )
        return results_df.withColumnsRenamed(
            {"table_name": "model", "check_name": "test_name"}
        )

    def load_zones(self, zone_lookup_df: DataFrame) -> DataFrame:
        """Validate the zone dimension's primary key, then overwrite only that table."""
        zones_df = dimensions.dim_zones(zone_lookup_df)
        results_df = run_suite(
            {"dim_zones": zones_df},
            {"dim_zones": build_primary_key_checks("location_id")},
        )
        if failed_checks := [
            result.check_name for result in results_df.collect() if not result.passed
        ]:
            raise InvalidLookupKeyError(
                f"location_id of the zone lookup fails: {', '.join(failed_checks)}"
            )
        return self.table("dim_zones").replace(zones_df)

    def update_fact(self, sources: Sources) -> DataFrame:
        """Create the fact table, or merge in the trips above its pickup-time high-water mark."""
        fact_table = self.table("fct_trips")
        merge_above_high_water_mark(fact_table, sources.fact(), ["trip_id"])
        self._republish("fct_trips")
        return fact_table.read().drop(fact_table.by_time.name)

    def refresh_fact(self, sources: Sources, new_trips: RawTrips) -> DataFrame:
        """Recompute the fact table's pickup-month partitions affected by ``new_trips``, the new rows in ``sources``.

        This rewrites more data than :meth:`update_fact`, but also handles late-arriving and updated trips.
        """
        fact_table = self.table("fct_trips")
        if not fact_table.exists():
            return self.update_fact(sources)
        affected_months = {month for _, month in _get_affected_months(new_trips)}
        affected_trips = {
            service: _filter_by_pickup_months(raw_df, service.pickup, affected_months)
            for service, raw_df in sources.raw.items()
        }
        fact_table.overwrite_partitions(replace(sources, raw=affected_trips).fact())
        self._republish("fct_trips")
        return fact_table.read().drop(fact_table.by_time.name)


@dataclass(frozen=True)
class MonthlyRevenue:
    """Monthly trips and revenue per zone, maintained incrementally to match a full rebuild.

    Unlike a high-water mark load, a refresh includes late-arriving trips: it finds the months
    affected by the new files and recomputes them from all raw rows.
    """

    spark: SparkSession
    path: str
    zones: DataFrame

    @property
    def table(self) -> Table:
        return Table(
            self.spark, self.path, partition_by=("service_type", "revenue_month")
        )

    def rebuild(self, raw_trips: RawTrips) -> None:
        self.table.replace(self._totals(raw_trips, refreshed=False))

    def refresh(self, raw_trips: RawTrips, new_trips: RawTrips) -> None:
        """Recompute the partitions affected by ``new_trips``, which must already be included in ``raw_trips``."""
        if not self.table.exists():
            self.rebuild(raw_trips)
            return
        affected_partitions = _get_affected_months(new_trips)
        affected_trips = {
            service: _filter_by_pickup_months(
                raw_df,
                service.pickup,
                [
                    month
                    for label, month in affected_partitions
                    if label == service.label
                ],
            )
            for service, raw_df in raw_trips.items()
        }
        self.table.overwrite_partitions(self._totals(affected_trips, refreshed=True))

    def _totals(self, raw_trips: RawTrips, refreshed: bool) -> DataFrame:
        totals_df = revenue.monthly_zone_totals(
            trips.build_staged_records(raw_trips), self.zones
        )
        return totals_df.withColumn("refreshed", F.lit(refreshed))


def _get_affected_months(new_trips: RawTrips) -> list[tuple[str, date | None]]:
    """Return the distinct (service label, pickup month) pairs of the rows that pass staging."""
    month = truncate_date("pickup_datetime", "month")
    return (
        trips.build_staged_records(new_trips)
        .select("service_type", month)
        .distinct()
        .collect()
    )


def _filter_by_pickup_months(
    raw_df: DataFrame, pickup_column: str, months: Collection[date | None]
) -> DataFrame:
    """Filter to the given pickup months, using ranges on the raw column to allow predicate pushdown."""

    def is_in_month(month: date | None) -> Column:
        if month is None:
            return F.isnull(pickup_column)
        start, end = (
            F.add_months(F.lit(month), offset).cast("timestamp_ntz")
            for offset in (0, 1)
        )
        return (F.col(pickup_column) >= start) & (F.col(pickup_column) < end)

    return raw_df.filter(any_of(map(is_in_month, months)))
