"""Detect benchmark contamination in documents with SimHash, using only DataFrame operations.

1. Compute a 64-bit SimHash (Charikar, 2002) for sliding windows over every document. Windows are
   sized to the benchmark items, up to sixty words. A window is one step shorter than its items and
   advances by that step, while items are indexed at every word offset, so at least one window
   aligns with an indexed window wherever an item occurs.
2. Split the fingerprints into blocks for multi-index hashing (Norouzi, Punjani and Fleet, 2012).
   Two fingerprints within Hamming distance ``radius`` differ by at most ``radius // BLOCKS`` bits in
   some block. The index holds all such variants of each block, so equi-joins find every pair.
3. Each hit identifies a candidate span of the document with the same length as the item. Verify it
   by computing the exact weighted Jaccard similarity of their word shingles.

Verbatim items are always detected, regardless of case, spacing or punctuation. Edited items are
detected if they stay within the Hamming radius.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.columns import (
    index_range,
    let,
    row_key,
    fold_sliding_windows,
    token_hashes,
)
from tripmill.operators.columns import union_all
from tripmill.operators.sizing import broadcast_if_small, prepare_for_skew_join
from tripmill.scratch import checkpoint_to_parquet

# Split on whitespace and ASCII punctuation so that quotes or markup don't change an item's tokens.
WORD_SEPARATOR_PATTERN = r"[\s\p{Punct}]+"

BLOCKS, BLOCK_BITS = 4, 16

# Window length in steps, and the maximum step. Each item uses the largest step that guarantees it contains a window.
STEPS_PER_WINDOW, LONGEST_STEP = 4, 15

# Windows are padded to this many votes, so each count fits in six bits and its top bit gives the majority.
SIMHASH_VOTES = 63


@dataclass(frozen=True)
class ContaminationDetector:
    """Finds document spans that match benchmark items.

    A match is within Hamming distance ``radius`` and has at least ``threshold`` similarity over
    shingles of ``shingle`` words.

    The benchmark must have ``item_id`` and ``text`` columns. Items shorter than one shingle or the
    minimum window of four words are skipped because they would match by chance. Shingles shared by
    many items are down-weighted so that a common instruction does not outweigh the question.

    The index is broadcast in shards of about ``index_entries`` rows. A larger benchmark takes one
    corpus scan per shard, which is far cheaper than shuffling several rows per word.
    """

    radius: int = 7
    threshold: float = 0.75
    shingle: int = 5
    index_entries: int = 2_000_000

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the best span for each matching document and item; duplicate rows are reported once.

        The columns are ``doc_id``, ``item_id``, ``start`` (a zero-based word offset) and ``similarity``.
        Ties go to the earliest span.
        """
        return self._matches(docs, benchmark).select(
            "key.doc_id", "item_id", "start", "similarity"
        )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each document's ``contaminated`` flag, matched ``item_ids`` and best ``similarity`` (0 if none)."""
        matches = self._matches(docs, benchmark).groupBy("key")
        matches = matches.agg(
            F.sort_array(F.collect_set("item_id")).alias("items"),
            F.max("similarity").alias("best"),
        )
        doc_keys = docs.select("doc_id", row_key(docs).alias("key"))
        return doc_keys.join(
            broadcast_if_small(checkpoint_to_parquet(matches)), "key", "left"
        ).select(
            "doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("items", F.array()).alias("item_ids"),
            F.coalesce("best", F.lit(0.0)).alias("similarity"),
        )

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that match no benchmark item."""
        matched_keys = broadcast_if_small(
            checkpoint_to_parquet(
                self._matches(docs, benchmark).select("key").distinct()
            )
        )
        return docs.join(
            matched_keys, row_key(docs) == matched_keys["key"], "left_anti"
        )

    def _matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        items = checkpoint_to_parquet(self._items(benchmark))
        hits = self._near_windows(docs, items)
        candidates = checkpoint_to_parquet(
            hits.groupBy("key").agg(
                F.collect_set(F.struct("item", "start")).alias("places")
            )
        )
        candidate_docs = docs.select(row_key(docs).alias("key"), "text").join(
            broadcast_if_small(candidates), "key"
        )
        # Slice out each span before joining it to its item, to avoid copying the full document per hit.
        scored_spans = (
            candidate_docs.withColumn(
                "words", token_hashes("text", WORD_SEPARATOR_PATTERN)
            )
            .select("key", "words", F.inline("places"))
            .withColumn(
                "words", F.slice("words", F.col("start") + 1, F.col("item.length"))
            )
            .join(
                broadcast_if_small(checkpoint_to_parquet(self._weights(items))), "item"
            )
            .select(
                "key",
                "item_id",
                "start",
                _weighted_jaccard(self._shingles(F.col("words"))).alias("similarity"),
            )
        )
        best_match = F.max(F.struct("similarity", (-F.col("start")).alias("earliness")))
        return (
            scored_spans.groupBy("key", "item_id")
            .agg(
                best_match["similarity"].alias("similarity"),
                (-best_match["earliness"]).alias("start"),
            )
            .filter(F.col("similarity") >= self.threshold)
        )

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Return the items long enough to search for, with their ``words``, ``step`` and a surrogate key."""
        length = F.size("words")
        step = F.least(
            ((length + 1) / (STEPS_PER_WINDOW + 1)).cast("int"), F.lit(LONGEST_STEP)
        )
        item_key = F.struct(
            F.monotonically_increasing_id().alias("number"), length.alias("length")
        )
        return (
            benchmark.select(
                "item_id", token_hashes("text", WORD_SEPARATOR_PATTERN).alias("words")
            )
            .filter(length >= max(self.shingle, STEPS_PER_WINDOW))
            .distinct()
            .select(item_key.alias("item"), "item_id", "words", step.alias("step"))
        )

    def _near_windows(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Find windows within the Hamming radius of an item window and return the item's implied ``start``."""
        steps = [row.step for row in items.select("step").distinct().collect()]
        tokenized = docs.select(
            row_key(docs).alias("key"),
            token_hashes("text", WORD_SEPARATOR_PATTERN).alias("words"),
        )
        windows = _fingerprint_windows(
            tokenized.withColumn("step", F.explode(F.lit(steps).cast("array<int>")))
        )
        probes = windows.withColumn("slot", F.explode(_band_join_keys()))
        distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("indexed")))
        index = checkpoint_to_parquet(self._index(items))
        num_shards = math.ceil(index.count() / self.index_entries) or 1
        shards = (
            index.filter(F.pmod(F.xxhash64("item", "offset"), num_shards) == i)
            for i in range(num_shards)
        )
        hits = union_all(
            probes.join(F.broadcast(shard), "slot").filter(distance <= self.radius)
            for shard in shards
        )
        return hits.select(
            "key",
            "item",
            F.greatest(F.col("start") - F.col("offset"), F.lit(0)).alias("start"),
        )

    def _index(self, items: DataFrame) -> DataFrame:
        """Index the item windows at every offset, under each join key that a nearby fingerprint may have."""
        flip_masks = [
            sum(1 << bit for bit in bits)
            for num_flips in range(self.radius // BLOCKS + 1)
            for bits in combinations(range(BLOCK_BITS), num_flips)
        ]
        shifted = items.select(
            "item",
            "step",
            "words",
            F.explode(index_range(F.col("step"))).alias("shift"),
        )
        windows = _fingerprint_windows(
            shifted.withColumn(
                "words", F.slice("words", F.col("shift") + 1, F.size("words"))
            )
        )
        return (
            windows.withColumn("slot", F.explode(_band_join_keys()))
            .withColumn("flip", F.explode(F.lit(flip_masks)))
            .select(
                F.col("slot").bitwiseXOR(F.col("flip")).alias("slot"),
                F.col("fingerprint").alias("indexed"),
                "item",
                (F.col("start") + F.col("shift")).alias("offset"),
            )
        )

    def _weights(self, items: DataFrame) -> DataFrame:
        """Build each item's shingle ``weights`` map: 1 for shingles unique to the item, less for shared ones."""
        shingles = items.select(
            "item",
            "item_id",
            F.explode(self._shingles(F.col("words"))).alias("shingle"),
        )
        weights = shingles.groupBy("shingle").agg(
            (1 / (1 + F.log(F.count("*")))).alias("weight")
        )
        entries = F.sort_array(F.collect_list(F.struct("shingle", "weight")))
        weighted = shingles.join(prepare_for_skew_join(weights), "shingle")
        return weighted.groupBy("item", "item_id").agg(
            F.map_from_entries(entries).alias("weights")
        )

    def _shingles(self, words: Column) -> Column:
        return F.array_distinct(
            fold_sliding_windows(
                words, self.shingle, lambda left, right, _: F.xxhash64(left, right)
            )
        )


def _fingerprint_windows(df: DataFrame) -> DataFrame:
    """Explode ``words`` into sliding windows with stride ``step``, each with a ``start`` and a ``fingerprint``."""
    step = F.col("step")
    window_size = F.col("step") * STEPS_PER_WINDOW
    passthrough_cols = [name for name in df.columns if name != "words"]
    starts = F.when(
        F.size("words") >= window_size,
        F.sequence(F.lit(0), F.size("words") - window_size, step),
    )
    windows = df.withColumn("start", F.explode(starts))
    windows = windows.withColumn(
        "words", F.slice("words", F.col("start") + 1, window_size)
    )
    # Pad the window with alternating all-zero and all-one votes, which only affects ties.
    votes = [
        f"coalesce(get(words, {position}), {-(position % 2)}L)"
        for position in range(SIMHASH_VOTES)
    ]
    return _with_majority_fingerprint(windows, [*passthrough_cols, "start"], votes)


def _with_majority_fingerprint(
    df: DataFrame, passthrough_cols: list[str], votes: list[str]
) -> DataFrame:
    """Select ``passthrough_cols`` and a ``fingerprint`` holding the bitwise majority of ``votes``.

    Full adders count all 64 bit positions in parallel, each reducing three values of equal significance
    to a sum and a carry. Unlike a higher-order array function, this stays in whole-stage codegen.
    """
    bit_planes = [votes]
    while any(len(digits) > 2 for digits in bit_planes):
        adder_outputs: list[list[str]] = [[] for _ in range(len(votes).bit_length())]
        for plane, digits in enumerate(bit_planes):
            for a, b, c in zip(digits[::3], digits[1::3], digits[2::3]):
                adder_outputs[plane].append(f"{a} ^ {b} ^ {c}")
                adder_outputs[plane + 1].append(f"({a} & {b}) | (({a} ^ {b}) & {c})")
            adder_outputs[plane] += digits[len(digits) // 3 * 3 :]
        bit_planes = [
            [f"digit_{plane}_{n}" for n in range(len(digits))]
            for plane, digits in enumerate(adder_outputs)
        ]
        df = df.selectExpr(
            *passthrough_cols,
            *map("{} AS {}".format, chain(*adder_outputs), chain(*bit_planes)),
        )
    return df.select(*passthrough_cols, F.col(bit_planes[-1][0]).alias("fingerprint"))


def _band_join_keys() -> Column:
    """Build one join key per fingerprint block from the step, the block index and the block's bits."""
    return F.array(
        *(
            F.shiftleft(F.col("step") * BLOCKS + block, BLOCK_BITS)
            + F.shiftright("fingerprint", block * BLOCK_BITS).bitwiseAND(
                2**BLOCK_BITS - 1
            )
            for block in range(BLOCKS)
        )
    )


def _weighted_jaccard(shingles: Column) -> Column:
    """Compute weighted Jaccard similarity against an item's ``weights``. Shingles not in the item have weight 1."""

    def sum_weights(weights: Column) -> Column:
        return F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)

    def compute_similarity(span_shingles: Column) -> Column:
        lookup = F.map_from_arrays(span_shingles, span_shingles)
        matched_weights = F.map_zip_with(
            "weights",
            lookup,
            lambda _, weight, match: F.when(match.isNotNull(), weight),
        )
        return let(
            F.array_compact(F.map_values(matched_weights)),
            lambda shared: sum_weights(shared)
            / (
                sum_weights(F.map_values("weights"))
                + (F.size(span_shingles) - F.size(shared))
            ),
        )

    return let(shingles, compute_similarity)
