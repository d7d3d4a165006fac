"""Weighted PageRank over zones: the long-run distribution of cabs that follow the observed trips."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.expressions import array_literal
from tripmill.operators.sizing import broadcast_if_small
from tripmill.scratch import cached
from tripmill.services import Service
from tripmill.session import get_shuffle_partitions

ROUTES_PER_TASK = 25_000


def compute_zone_pagerank(
    raw: DataFrame,
    service: Service,
    zone_lookup: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Compute a PageRank ``flow_score`` for every zone in the lookup. The scores sum to 1.

    Trips are scanned once and counted by route. The routes stay distributed, and each iteration
    propagates the scores along them. Only the scores, one per lookup row, are collected to the driver.
    """
    zones = zone_lookup.withColumn(
        "zone_no", F.row_number().over(Window.orderBy("locationid")) - 1
    )
    zone_count = zones.count()
    if zone_count == 0:
        return _with_scores(zones, np.zeros(0))
    # Partition the routes by destination once to avoid a shuffle in every iteration.
    num_partitions = min(
        1 + zone_count**2 // ROUTES_PER_TASK, get_shuffle_partitions(raw.sparkSession)
    )
    with cached(
        _compute_transition_probabilities(raw, service, zones).repartition(
            num_partitions, "destination"
        )
    ) as routes:

        def propagate_scores(scores: np.ndarray) -> np.ndarray:
            contributions = F.sum(F.col("share") * _lookup_score(scores, "origin"))
            new_scores = np.zeros(zone_count)
            for destination, score in (
                routes.groupBy("destination").agg(contributions).collect()
            ):
                new_scores[destination] = damping * score
            # Uniformly redistribute the mass lost to damping and dangling nodes (zones without pickups).
            return new_scores + (1 - new_scores.sum()) / zone_count

        return _with_scores(
            zones,
            solve_fixed_point(
                propagate_scores, np.full(zone_count, 1 / zone_count), tolerance
            ),
        )


def solve_fixed_point(
    step: Callable[[np.ndarray], np.ndarray], estimate: np.ndarray, tolerance: float
) -> np.ndarray:
    """Iterate a linear ``step`` until the L1 norm of the residual is below ``tolerance``.

    Uses Anderson acceleration: each estimate combines all previous results to minimize the residual.
    This takes far fewer iterations, and therefore Spark jobs, than plain fixed-point iteration.
    """
    results, residuals = [], []
    while True:
        results.append(step(estimate))
        residuals.append(results[-1] - estimate)
        if np.abs(residuals[-1]).sum() < tolerance:
            return results[-1]
        coefficients = np.linalg.lstsq(
            np.diff(residuals, axis=0).T, residuals[-1], rcond=None
        )[0]
        estimate = results[-1] - coefficients @ np.diff(results, axis=0)


def _lookup_score(scores: np.ndarray, index_col: str) -> Column:
    return F.get(array_literal(scores.tolist(), "array<double>"), index_col)


def _with_scores(zones: DataFrame, scores: np.ndarray) -> DataFrame:
    flow_score = _lookup_score(scores, "zone_no")
    return zones.select(
        F.col("locationid").alias("location_id"), "zone", flow_score.alias("flow_score")
    )


def _compute_transition_probabilities(
    raw: DataFrame, service: Service, zones: DataFrame
) -> DataFrame:
    """Return each route between known zones with its share of the origin's trips."""
    endpoints = {
        "origin": service.code("pulocationid"),
        "destination": service.code("dolocationid"),
    }
    routes = raw.groupBy(
        *(zone_id.alias(f"{endpoint}_id") for endpoint, zone_id in endpoints.items())
    ).count()
    for endpoint in endpoints:
        zone_indices = zones.select(
            F.col("locationid").alias(f"{endpoint}_id"),
            F.col("zone_no").alias(endpoint),
        )
        routes = routes.join(broadcast_if_small(zone_indices), f"{endpoint}_id")
    share = F.col("count") / F.sum("count").over(Window.partitionBy("origin"))
    return routes.select("origin", "destination", share.alias("share"))
