"""Cluster zones by their hourly pickup distribution."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.expressions import array_literal
from tripmill.operators.columns import filter_not_null
from tripmill.scratch import checkpoint_to_parquet
from tripmill.services import Service

HOURS_PER_DAY = 24

# Tolerance for treating profiles as equal, well above the floating-point error caused by summation order.
EPSILON = 1e-12

Centroids = list[list[float]]


def build_hourly_profiles(
    raw: DataFrame, service: Service, min_trips: int = 20
) -> DataFrame:
    """Return ``trips`` and ``profile`` (share of pickups per hour) for each zone with at least ``min_trips``."""
    pickups = raw.select(
        service.code("pulocationid").alias("pickup_location_id"),
        F.hour(service.pickup).alias("hour"),
    )
    hourly_counts = (
        filter_not_null(pickups, pickups.columns).groupBy(*pickups.columns).count()
    )
    counts = (
        F.sum(F.when(F.col("hour") == hour, F.col("count")).otherwise(0))
        for hour in range(HOURS_PER_DAY)
    )
    shares = (count / F.sum("count") for count in counts)
    return (
        hourly_counts.groupBy("pickup_location_id")
        .agg(F.sum("count").alias("trips"), F.array(*shares).alias("profile"))
        .filter(F.col("trips") >= min_trips)
    )


def cluster_zones(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Run k-means on the profiles until convergence and return each zone's ``cluster`` and ``centre_distance``.

    The algorithm is deterministic, so the result doesn't depend on partitioning. At initialization,
    or when a cluster becomes empty, the new centroid is the zone with the largest trip-weighted squared
    distance to its nearest centroid. The weighting keeps small, noisy zones from becoming centroids.
    """
    profiles = checkpoint_to_parquet(profiles)
    centroids = _add_missing_centroids(profiles, [], k)
    while centroids:
        previous = centroids
        centroids = _add_missing_centroids(
            profiles, _compute_centroids(profiles, centroids), k
        )
        if len(previous) == len(centroids) and np.allclose(
            previous, centroids, rtol=0, atol=EPSILON
        ):
            break
    return profiles.withColumn("nearest", _nearest(centroids)).select(
        "pickup_location_id",
        "trips",
        "nearest.cluster",
        F.sqrt("nearest.squared").alias("centre_distance"),
    )


def _nearest(centroids: Centroids) -> Column:
    """Return a struct of the ``squared`` distance to a profile's nearest centroid and its ``cluster`` index."""

    def distance_struct(centroid: Column, cluster: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
        )
        squared_distance = F.aggregate(
            squared_diffs, F.lit(0.0), lambda acc, x: acc + x
        )
        return F.struct(squared_distance.alias("squared"), cluster.alias("cluster"))

    return F.array_min(
        F.transform(array_literal(centroids, "array<array<double>>"), distance_struct)
    )


def _compute_centroids(profiles: DataFrame, centroids: Centroids) -> Centroids:
    mean_profile = F.array(
        *(F.avg(F.get("profile", hour)) for hour in range(HOURS_PER_DAY))
    )
    cluster_means = (
        profiles.groupBy(_nearest(centroids)["cluster"].alias("cluster"))
        .agg(mean_profile)
        .collect()
    )
    return [centroid for _, centroid in sorted(cluster_means)]


def _add_missing_centroids(
    profiles: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Add centroids until there are ``k`` or every profile matches a centroid."""
    while len(centroids) < k:
        farthest = (
            profiles.withColumn(
                "squared", _nearest(centroids)["squared"] if centroids else F.lit(1.0)
            )
            .filter(F.col("squared") > EPSILON**2)
            .orderBy((F.col("squared") * F.col("trips")).desc(), "pickup_location_id")
            .first()
        )
        if farthest is None:
            break
        centroids = [*centroids, farthest.profile]
    return centroids
