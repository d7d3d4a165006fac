"""Audits of duplicate records and of the keys used to deduplicate them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.keys import surrogate_key
from tripmill.ingest.merge_load import hashed_columns, row_hash
from tripmill.operators.columns import filter_not_null
from tripmill.operators.components import connected_components
from tripmill.operators.dedup import find_duplicate_keys
from tripmill.operators.sizing import broadcast_if_small
from tripmill.plans.trips import TRIP_KEY, build_all_records
from tripmill.scratch import checkpoint_to_parquet
from tripmill.services import Service
from tripmill.sources.tables import RawTrips

RIDE_MATCH_KEY = (
    "vendor_id",
    "pickup_location_id",
    "dropoff_location_id",
    "abs_total_amount",
)


def find_duplicate_trip_keys(raw: RawTrips) -> DataFrame:
    """Return the trip keys shared by multiple raw rows, with a ``trip_key``, row count and monthly file count."""
    records = filter_not_null(build_all_records(raw), ["vendor_id"])
    # collect_set holds at most one entry per month for each key, and avoids the second shuffle of a distinct count.
    duplicates = find_duplicate_keys(
        records,
        TRIP_KEY,
        F.size(F.collect_set("file_month")).cast("bigint").alias("file_count"),
    )
    return duplicates.select(surrogate_key(TRIP_KEY).alias("trip_key"), "*")


def find_row_hash_collisions(raw_df: DataFrame, service: Service) -> DataFrame:
    """Return the merge load's row hashes shared by multiple distinct ``variants`` of the hashed values."""
    variants = raw_df.groupBy(*hashed_columns(service)).agg(
        F.count("*").alias("copies")
    )
    return (
        variants.groupBy(row_hash(service).alias("unique_row_id"))
        .agg(F.count("*").alias("variants"), F.sum("copies").alias("row_count"))
        .filter(F.col("variants") > 1)
    )


def find_duplicate_trip_groups(raw_df: DataFrame, service: Service) -> DataFrame:
    """Return groups of two or more records that describe the same ride.

    Records with the same vendor, zones and absolute total match if they share a pickup or drop-off
    time, and each group is a connected component. Records with the same pickup time form one node,
    and each shared drop-off time connects its pickups to the earliest of them. This needs one edge
    per record rather than one per pair, and only records with an edge enter the component search.
    """
    records = raw_df.select(
        service.code("vendorid"),
        service.code("pulocationid"),
        service.code("dolocationid"),
        F.abs("total_amount"),
        service.pickup,
        service.dropoff,
    ).toDF(*RIDE_MATCH_KEY, "node", "dropoff")
    records = filter_not_null(records, records.columns)
    shared_dropoffs = checkpoint_to_parquet(
        records.groupBy(*RIDE_MATCH_KEY, "dropoff")
        .agg(F.min("node").alias("parent"), F.max("node").alias("latest"))
        .filter(F.col("parent") < F.col("latest"))
        .drop("latest")
    )
    edges = (
        records.join(broadcast_if_small(shared_dropoffs), [*RIDE_MATCH_KEY, "dropoff"])
        .filter(F.col("node") > F.col("parent"))
        .select(*RIDE_MATCH_KEY, "node", "parent")
        .distinct()
    )
    components = broadcast_if_small(connected_components(edges, RIDE_MATCH_KEY))
    record_counts = records.groupBy(*records.columns).agg(F.count("*").alias("copies"))
    return (
        record_counts.join(components, [*RIDE_MATCH_KEY, "node"], "left")
        .groupBy(*RIDE_MATCH_KEY, F.coalesce("parent", "node").alias("first_pickup"))
        .agg(
            F.max("dropoff").alias("last_dropoff"),
            F.sum("copies").alias("row_count"),
            F.count("*").alias("versions"),
        )
        .filter(F.col("row_count") > 1)
    )
