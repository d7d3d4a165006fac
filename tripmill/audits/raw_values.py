"""Audits of the values and the completeness of the raw trip tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.money import TOTAL_TYPE, exact_amount
from tripmill.functions.text import matches, read_integer
from tripmill.functions.times import count_distinct_days_of_month, truncate_date
from tripmill.operators.columns import cast_columns, union_all
from tripmill.plans.dimensions import VENDOR_NAMES
from tripmill.quality import checks
from tripmill.quality.freshness import check_freshness
from tripmill.services import ID_COLUMNS, Service
from tripmill.sources.tables import RawTrips

# Valid values for vendor, rate code, trip type (street-hail or dispatch) and the store-and-forward flag.
ACCEPTED_VALUES = {
    "vendorid": list(VENDOR_NAMES),
    "ratecodeid": [1, 2, 3, 4, 5, 6],
    "trip_type": [1, 2],
    "store_and_fwd_flag": ["Y", "N"],
}
PROFILED_MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)


def check_source_freshness(raw: RawTrips, now: datetime) -> DataFrame:
    """Return the age of each raw table's latest pickup as of ``now``, along with its freshness status."""
    return union_all(
        check_freshness(df, service.pickup, now).select(
            F.lit(service.table).alias("source_table"), "*"
        )
        for service, df in raw.items()
    )


def find_malformed_integers(
    raw_df: DataFrame, columns: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return each string that isn't a canonical integer, with its leniently cast value and row count."""
    return (
        raw_df.unpivot([], list(columns), "column_name", "raw_text")
        .filter(~matches("raw_text", "0|-?[1-9][0-9]{0,17}"))
        .groupBy("column_name", "raw_text")
        .agg(F.count("*").alias("row_count"))
        .select(
            "column_name",
            "raw_text",
            read_integer("raw_text").alias("cast_value"),
            "row_count",
        )
    )


def find_invalid_codes(
    raw: RawTrips, zone_lookup: DataFrame, payment_types: DataFrame
) -> DataFrame:
    """Return the codes not in :data:`ACCEPTED_VALUES` and the IDs missing from their lookup table, per service."""

    def validate_codes(service: Service, df: DataFrame) -> DataFrame:
        accepted = {
            name: values
            for name, values in ACCEPTED_VALUES.items()
            if name in service.columns
        }
        rules = [
            *(
                checks.check_accepted_values(name, values)
                for name, values in accepted.items()
            ),
            checks.check_relationships("pulocationid", zone_lookup, "locationid"),
            checks.check_relationships("dolocationid", zone_lookup, "locationid"),
            checks.check_relationships("payment_type", payment_types, "payment_type"),
        ]
        failures = checks.count_failing_values(
            cast_columns(df, dict.fromkeys(ID_COLUMNS, "bigint")), rules
        )
        return failures.select(F.lit(service.name).alias("service"), "*")

    return union_all(validate_codes(service, df) for service, df in raw.items())


def profile_measure_signs(
    raw: RawTrips, measures: Sequence[str] = PROFILED_MEASURES
) -> DataFrame:
    """Return null, negative and non-positive row counts, plus min and max, per monthly file and measure."""

    def profile_measure(name: str) -> Column:
        rules = [
            *checks.check_not_null(name),
            *checks.check_non_negative(name),
            *checks.check_positive(name),
        ]
        labels = ["null_rows", "negative_rows", "non_positive_rows"]
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            *(rule.failures().alias(label) for rule, label in zip(rules, labels)),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )

    return union_all(
        df.groupBy("file_month")
        .agg(F.array(*map(profile_measure, measures)).alias("profiles"))
        .select(
            F.lit(service.name).alias("service"), "file_month", F.inline("profiles")
        )
        for service, df in raw.items()
    )


def find_total_mismatches(raw: RawTrips) -> DataFrame:
    """Count totals that differ from the sum of their charges and sum the differences, per monthly file and vendor.

    Includes every charge the service records, treating null as 0. Rows without a valid total can't be checked.
    """

    def compute_differences(service: Service, df: DataFrame) -> DataFrame:
        double_columns = (
            name for name, data_type in service.columns.items() if data_type == "double"
        )
        charges = [
            F.zeroifnull(exact_amount(c))
            for c in double_columns
            if c not in ("trip_distance", "total_amount")
        ]
        return df.select(
            F.lit(service.name).alias("service"),
            "file_month",
            service.code("vendorid").alias("vendor_id"),
            (exact_amount("total_amount") - sum(charges)).alias("gap"),
        )

    return (
        union_all(compute_differences(service, df) for service, df in raw.items())
        .groupBy("service", "file_month", "vendor_id")
        .agg(
            F.count("gap").alias("checked_rows"),
            F.count_if(F.col("gap") > 0).alias("overstated_rows"),
            F.count_if(F.col("gap") < 0).alias("understated_rows"),
            F.zeroifnull(F.sum("gap")).cast(TOTAL_TYPE).alias("unexplained_amount"),
        )
    )


def audit_monthly_files(raw: RawTrips) -> DataFrame:
    """Flag missing files and count out-of-month rows for every month from a service's first file to its last."""
    pickups = union_all(
        df.select(
            F.lit(service.name).alias("service"),
            truncate_date("file_month", "month").alias("file_month"),
            F.col(service.pickup).alias("pickup"),
        )
        for service, df in raw.items()
    )
    pickup_month = truncate_date("pickup", "month")
    counts = {
        "row_count": F.count("*"),
        "early_rows": F.count_if(pickup_month < F.col("file_month")),
        "overspill_rows": F.count_if(pickup_month > F.col("file_month")),
        "undated_rows": F.count_if(F.isnull("pickup")),
        "days_covered": count_distinct_days_of_month(
            F.when(pickup_month == F.col("file_month"), F.col("pickup"))
        ),
    }
    file_stats = pickups.groupBy("service", "file_month").agg(
        *(count.alias(name) for name, count in counts.items())
    )

    # Explode each file's row into its own month plus any missing months before the next file.
    next_file_month = F.lead("file_month").over(
        Window.partitionBy("service").orderBy("file_month")
    )
    gap_months = F.coalesce(
        F.months_between(next_file_month, "file_month").cast("int") - 1, F.lit(0)
    )
    is_missing = F.col("months_later") > 0
    return (
        file_stats.withColumn("gap", gap_months)
        .withColumn("months_later", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            "service",
            F.add_months("file_month", "months_later").alias("file_month"),
            is_missing.alias("missing"),
            *(
                F.when(is_missing, 0).otherwise(F.col(name)).alias(name)
                for name in counts
            ),
        )
    )
