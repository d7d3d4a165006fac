"""Connected components.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Each iteration roughly halves every path, and no step
collects a node's neighbours in one place, so it scales to both long chains and high-degree nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.sizing import prepare_for_skew_join
from tripmill.scratch import checkpoint_to_parquet


def connected_components(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Map each node in ``edges`` to the minimum node of its connected component.

    ``edges`` has the ``graph_keys`` columns, which identify the graph an edge belongs to, plus
    ``node`` and ``parent`` with ``parent < node``. All must be non-null. The result has the same
    columns and one row per node, excluding the minimum node of each component.
    """
    edges = checkpoint_to_parquet(edges)
    while not _is_forest_of_stars(edges, graph_keys):
        edges = checkpoint_to_parquet(
            _small_star(_large_star(edges, graph_keys), graph_keys).distinct()
        )
    return edges


def _min_parents(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(*graph_keys, "node").agg(F.min("parent").alias("least"))
    )


def _large_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _min_parents(edges, graph_keys).withColumnRenamed("node", "parent")
    joined = edges.join(grandparents, [*graph_keys, "parent"], "left")
    return joined.select(
        *graph_keys, "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    joined = edges.join(_min_parents(edges, graph_keys), [*graph_keys, "node"])
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(
        *graph_keys, child.alias("node"), F.col("least").alias("parent")
    )


def _is_forest_of_stars(edges: DataFrame, graph_keys: Sequence[str]) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.unpivot(list(graph_keys), ["node", "parent"], "role", "member")
    node_degrees = endpoints.groupBy(*graph_keys, "member").agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("role") == "node").alias("has_parent"),
    )
    return node_degrees.filter(F.col("has_parent") & (F.col("links") > 1)).isEmpty()
