"""Mix sources to target weights without sorting the documents.

Each document gets a sampling hash of its id and text, stored as ``ticket``. A source whose target
exceeds its size is repeated for as many full epochs as fit; the remainder is filled by documents
whose hash is below a threshold. Thresholds are found by histogram refinement: sizes are summed by
source and hash prefix, and only the bucket where the budget is exhausted is subdivided, until it
contains a single hash value. A larger budget only raises the threshold, so mixes are nested: each
contains all smaller ones.

Only the sources table, with one row per source, is ever sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.columns import qualified_columns, word_count
from tripmill.operators.sizing import broadcast_if_small
from tripmill.scratch import checkpoint_to_parquet

SAMPLING_HASH_BITS = 60

_TARGET_COLUMNS = ("source", "source_size", "budget", "target", "epochs")


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add a ``weight`` column by cycling through ``weights``, with sources in code point order and nulls last."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(weights)
    return sources.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    )


def compute_capped_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Allocate each budget, a multiple of the corpus size, across sources with a ``source_size`` and a ``weight``.

    Each ``target`` is capped at ``max_epochs`` times its source's size, and the excess is redistributed by weight.
    Sources without a positive weight get nothing. Returns one row per source and ``budget``.
    """
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    budget_window = Window.partitionBy("budget")
    saturation_window = budget_window.orderBy(F.try_divide(cap, weight), "source")
    # Water-filling: find the allocation per unit weight if all preceding sources are capped, then take the maximum.
    capped_total = F.coalesce(
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    level = F.try_divide(
        F.col("budget") * F.sum("source_size").over(budget_window) - capped_total,
        F.sum(weight).over(saturation_window.rowsBetween(0, Window.unboundedFollowing)),
    )
    return (
        sources.select("source", "source_size", "weight")
        .withColumn("budget", F.explode(F.lit(sorted(set(map(float, budgets))))))
        .withColumn("level", level)
        .withColumn("target", F.least(cap, weight * F.max("level").over(budget_window)))
        .drop("weight", "level")
    )


@dataclass(frozen=True)
class Mixer:
    """Samples mixes from documents with a ``source`` column, treating null as its own source.

    Each source's sampled size is within half a document of its target. Rows with the same id and text
    share a sampling hash, so they are sampled together and count as one document for that bound.
    """

    docs: DataFrame
    tickets: DataFrame
    seed: int
    bucket_bits: int

    @classmethod
    def measure(
        cls,
        docs: DataFrame,
        size: Column | None = None,
        seed: int = 0,
        bucket_bits: int = 10,
    ) -> Mixer:
        """Scan the texts once and checkpoint each document's sampling hash and ``size`` (word count by default)."""
        size = (
            word_count("text")
            if size is None
            else F.coalesce(size.cast("long"), F.lit(0))
        )
        doc_hashes = docs.select(
            "doc_id",
            "source",
            size.alias("size"),
            _sampling_hash(docs, seed).alias("ticket"),
        )
        return cls(docs, checkpoint_to_parquet(doc_hashes), seed, bucket_bits)

    def sources(self) -> DataFrame:
        """Return each ``source`` with its total ``source_size``."""
        return self.tickets.groupBy("source").agg(F.sum("size").alias("source_size"))

    def thresholds(self, targets: DataFrame) -> DataFrame:
        """Add the number of full ``epochs`` and the hash ``threshold`` for an extra copy.

        ``targets`` is the output of :func:`compute_capped_targets`.
        """
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        pending = checkpoint_to_parquet(
            targets.select(
                *_TARGET_COLUMNS[:-1],
                epochs.alias("epochs"),
                F.greatest(
                    F.col("target") - epochs * F.col("source_size"), F.lit(0.0)
                ).alias("wanted"),
                F.lit(0).cast("long").alias("bucket"),
            )
        )
        resolved, shift = [], SAMPLING_HASH_BITS
        while True:
            next_shift = max(shift - self.bucket_bits, 0)
            boundaries = checkpoint_to_parquet(
                self._boundary_buckets(pending, shift, next_shift)
            )
            has_single_hash = F.col("lowest") == F.col("highest")
            include_boundary = 2 * F.col("wanted") > F.col("size")
            threshold = F.col("lowest") + include_boundary.cast("long")
            resolved.append(
                boundaries.filter(has_single_hash).select(
                    *_TARGET_COLUMNS, threshold.alias("threshold")
                )
            )
            pending = boundaries.filter(~has_single_hash).select(pending.columns)
            shift = next_shift
            if pending.isEmpty():
                return reduce(DataFrame.unionByName, resolved)

    def allotment(self, thresholds: DataFrame) -> DataFrame:
        """Return the ``size``, source totals, ``copies`` and sampled size (``taken``) per document and budget."""
        plan = broadcast_if_small(thresholds.withColumnRenamed("source", "planned"))
        copies = _copy_count(plan, F.col("ticket"))
        return self.tickets.join(
            plan, F.col("source").eqNullSafe(F.col("planned"))
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
            "budget",
        )

    def mixed(self, thresholds: DataFrame, budget: float) -> DataFrame:
        """Return the mix for ``budget``, with one row per sampled copy and a zero-based ``epoch``.

        Any existing ``epoch`` column is replaced.
        """
        docs = self.docs
        plan = broadcast_if_small(thresholds.filter(F.col("budget") == budget))
        copies = _copy_count(plan, _sampling_hash(docs, self.seed))
        passthrough_cols = [
            column
            for name, column in qualified_columns(docs).items()
            if name.lower() != "epoch"
        ]
        sampled = docs.join(plan, docs["source"].eqNullSafe(plan["source"])).filter(
            copies > 0
        )
        return sampled.select(
            *passthrough_cols,
            F.explode(F.sequence(F.lit(0), copies - 1)).alias("epoch"),
        )

    def _boundary_buckets(
        self, pending: DataFrame, shift: int, next_shift: int
    ) -> DataFrame:
        """Subdivide each pending search's bucket and return the sub-bucket where its budget is exhausted."""
        searches = broadcast_if_small(pending)
        doc_hashes = self.tickets.withColumnRenamed("source", "drawn_by")
        join_condition = F.col("drawn_by").eqNullSafe(F.col("source")) & (
            F.shiftright("ticket", shift) == F.col("bucket")
        )
        histogram = (
            doc_hashes.join(searches, join_condition)
            .groupBy(
                *_TARGET_COLUMNS,
                "wanted",
                F.shiftright("ticket", next_shift).alias("part"),
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("ticket").alias("lowest"),
                F.max("ticket").alias("highest"),
            )
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("source", "budget").orderBy("part")
        ) - F.col("size")
        boundary_bucket = F.max(
            F.struct(
                F.col("part").alias("bucket"), "wanted", "size", "lowest", "highest"
            )
        )
        return (
            histogram.withColumn("wanted", F.col("wanted") - preceding_size)
            .filter(F.col("wanted") >= 0)
            .groupBy(*_TARGET_COLUMNS)
            .agg(boundary_bucket.alias("boundary"))
            .select(*_TARGET_COLUMNS, "boundary.*")
        )


def _sampling_hash(docs: DataFrame, seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), 64 - SAMPLING_HASH_BITS
    )


def _copy_count(plan: DataFrame, sampling_hash: Column) -> Column:
    return plan["epochs"] + (sampling_hash < plan["threshold"]).cast("long")
