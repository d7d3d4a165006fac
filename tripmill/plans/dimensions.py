"""Dimension tables of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.expressions import map_codes

# Taximeter vendor names by vendor ID.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}


def dim_zones(zone_lookup_df: DataFrame) -> DataFrame:
    """Build the zone dimension, with one row per zone ID. Several IDs may share a zone name."""
    return zone_lookup_df.select(
        F.col("locationid").alias("location_id"), "borough", "zone", "service_zone"
    )


def dim_vendors(trips_df: DataFrame) -> DataFrame:
    """Build the vendor dimension, with one row per vendor with trips. Unmapped IDs get a null ``vendor_name``."""
    return (
        trips_df.select("vendor_id")
        .distinct()
        .withColumn("vendor_name", map_codes("vendor_id", VENDOR_NAMES))
    )
