"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count shingles across the corpus and sort each document's set by ascending frequency. Similar sets
   must share a shingle in their short prefixes. Most prefixes contain only shingles unique to their
   document, so those documents are pruned. Documents with identical sets collapse into one node.
2. Join nodes on their prefix shingles, applying the length and positional filters.
3. Apply the suffix filter to each distinct candidate pair, then verify it once.

Connected components need only a spanning subset of the edges. Each node is first compared with one
central candidate, which connects a large cluster of near-duplicates with one comparison per member.
The full join then runs only across groups, so every edge that could merge two groups is still found.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import (
    TokenizedTexts,
    distinct,
    hash_ngrams,
    lengths_to_offsets,
    to_string_array,
    unpack,
)
from tripmill.llm.blocks import BLOCK_BYTES, FAN_IN, CorpusBlocks, lookup_global_counts
from tripmill.llm.columns import row_key
from tripmill.llm.set_filters import (
    has_required_overlap,
    prefix_length,
    required_overlap,
)
from tripmill.operators.components import connected_components
from tripmill.operators.sizing import broadcast_if_small, prepare_for_skew_join
from tripmill.scratch import release_shuffles, checkpoint_to_parquet
from tripmill.session import get_shuffle_partitions

# A token has a frequency code in its high bits and the shingle hash in its low bits, so rare tokens sort first.
HASH_BITS, FREQUENCY_CODES_PER_DOUBLING = 55, 7

# Salt each group's postings for a token into this many buckets, so that a hot token doesn't skew the join.
SALT_BUCKETS = 8

# Limits on the tokens and pairs that one task verifies at a time.
TILE_TOKENS, TILE_PAIRS = 2_000_000, 200_000

# ``prefix`` and ``tokens`` exclude shingles unique to the document; only ``size`` counts them.
SHINGLE_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "tokens": pa.binary(),
    }
)


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents with a Jaccard similarity of at least ``percent`` over shingles of ``shingle`` words.

    Text is split on ASCII whitespace and A to Z are lowercased. A shorter text forms a single shingle.
    A text with no words has an empty set and matches nothing. Shingles are compared by 55-bit
    hashes. ``block_bytes`` and ``fan_in`` tune the counting stage and never affect the result.
    """

    shingle: int = 5
    percent: int = 75
    block_bytes: int = BLOCK_BYTES
    fan_in: int = FAN_IN

    def __post_init__(self) -> None:
        if self.shingle < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle must be positive, and percent between 1 and 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in its component).

        Rows with the same id but different texts are treated as separate documents. A component
        whose ids are all null has a null ``component_id``.
        """
        sets = self._ordered_sets(docs)
        singletons = sets.filter(F.col("digest").isNull()).select(
            "doc_id", "size", "doc_id"
        )
        grouped = self._grouped(sets).select("doc_id", "size", "first.doc_id")
        return singletons.union(grouped).toDF("doc_id", "n_shingles", "component_id")

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all edges (``left_id``, ``right_id``) between distinct sets, and a document-to-set mapping.

        Each set is represented by its minimum document id. The mapping gives the ``representative_id`` of each
        ``doc_id``. The edge count can be quadratic in the number of near-duplicates; :meth:`components` avoids that.
        """
        sets = self._ordered_sets(docs)
        nodes = _assign_node_ids(sets)
        pairs = self._verified(
            self._candidates(self._postings(nodes.withColumn("group", F.col("node")))),
            nodes,
        )
        representatives = checkpoint_to_parquet(
            sets.join(nodes, "digest")
            .groupBy("digest", "node")
            .agg(F.min("doc_id").alias("name"))
        )
        for endpoint in ("node", "parent"):
            pairs = pairs.join(
                representatives.select(
                    F.col("node").alias(endpoint), F.col("name").alias(f"{endpoint}_id")
                ),
                endpoint,
            )
        endpoint_cols = ("node_id", "parent_id")
        singletons = sets.filter(F.col("digest").isNull()).select(
            "doc_id", F.col("doc_id").alias("representative_id")
        )
        return (
            pairs.select(
                F.least(*endpoint_cols).alias("left_id"),
                F.greatest(*endpoint_cols).alias("right_id"),
            ),
            singletons.union(
                sets.join(representatives, "digest").select("doc_id", "name")
            ),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum id in each near-duplicate group, dropping its exact duplicates too."""
        key_counts = self._grouped(self._ordered_sets(docs)).groupBy(
            F.struct("doc_id", "text_hash").alias("key"), "first"
        )
        key_counts = key_counts.count().select(
            "key", (F.col("key") == F.col("first")).alias("stays"), "count"
        )
        duplicate_keys = broadcast_if_small(
            checkpoint_to_parquet(key_counts.filter("NOT stays OR count > 1"))
        )
        canonical_keys = duplicate_keys.filter("stays")
        canonical_docs = docs.join(
            canonical_keys, row_key(docs) == canonical_keys["key"], "left_semi"
        ).dropDuplicates(["doc_id", "text"])
        return docs.join(
            duplicate_keys, row_key(docs) == duplicate_keys["key"], "left_anti"
        ).union(canonical_docs)

    def _ordered_sets(self, docs: DataFrame) -> DataFrame:
        """Return one :data:`SHINGLE_SETS_SCHEMA` row per document.

        Documents that cannot match any other have a null ``digest`` and no tokens.
        """
        blocks = CorpusBlocks.of(docs, self.block_bytes, self.fan_in)
        counts = blocks.key_counts(
            lambda block: np.concatenate(self._shingle_sets(block))
        )
        sets = checkpoint_to_parquet(
            blocks.receive(counts, self._order_block, SHINGLE_SETS_SCHEMA)
        )
        release_shuffles(docs.sparkSession)
        return sets

    def _shingle_sets(self, block: pa.Table) -> list[np.ndarray]:
        words = TokenizedTexts.of(pc.ascii_lower(to_string_array(block["text"])))
        hashes = words.hashes()
        ngrams = hash_ngrams(hashes, self.shingle)
        return [
            (
                distinct(ngrams[start : stop - self.shingle + 1])
                if stop - start >= self.shingle
                else hash_ngrams(hashes[start:stop], max(stop - start, 1))
            )
            for start, stop in pairwise(words.offsets.tolist())
        ]

    def _order_block(self, block: pa.Table, global_counts: pa.Table) -> pa.Table:
        sets = self._shingle_sets(block)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        frequencies = np.split(
            lookup_global_counts(np.concatenate(sets), global_counts),
            lengths_to_offsets(sizes)[1:-1],
        )
        digests, prefixes, tokens = zip(*map(self._order_set, sets, frequencies))
        return pa.table(
            [
                block["doc_id"],
                block["text_hash"],
                sizes,
                list(digests),
                list(prefixes),
                list(tokens),
            ],
            SHINGLE_SETS_SCHEMA,
        )

    def _order_set(self, shingles: np.ndarray, frequencies: np.ndarray) -> tuple:
        """Return the digest, prefix and frequency-sorted tokens of one shingle set."""
        is_shared = frequencies > 1
        prefix_size = prefix_length(len(shingles), self.percent) - (
            len(shingles) - np.count_nonzero(is_shared)
        )
        if prefix_size <= 0:
            return None, None, None
        codes = (
            np.log2(frequencies[is_shared]) * FREQUENCY_CODES_PER_DOUBLING + 0.5
        ).astype(np.uint64)
        tokens = np.sort(
            codes << np.uint64(HASH_BITS)
            | shingles[is_shared] >> np.uint64(64 - HASH_BITS)
        ).view(np.int64)
        return (
            xxhash.xxh3_128_digest(shingles.tobytes()),
            tokens[:prefix_size],
            tokens.tobytes(),
        )

    def _grouped(self, sets: DataFrame) -> DataFrame:
        """Cluster the unpruned documents, adding the key of each group's canonical document as ``first``."""
        nodes = _assign_node_ids(sets)
        initial_pairs = checkpoint_to_parquet(
            self._central_partners(
                self._postings(nodes.withColumn("group", F.col("node")))
            )
        )
        initial_components = connected_components(
            self._verified(initial_pairs, nodes), []
        )
        release_shuffles(sets.sparkSession)
        grouped = _relabel_groups(
            nodes.withColumn("group", F.col("node")), initial_components
        )
        remaining_pairs = checkpoint_to_parquet(
            self._candidates(self._postings(grouped)).join(
                initial_pairs, ["node", "parent"], "left_anti"
            )
        )
        if not remaining_pairs.isEmpty():
            cross_group_edges = (
                self._verified(remaining_pairs, nodes).select("groups.*").distinct()
            )
            grouped = _relabel_groups(
                grouped, connected_components(cross_group_edges, [])
            )
        members = checkpoint_to_parquet(
            sets.join(grouped.select("digest", "group"), "digest").drop(
                "digest", "prefix", "tokens"
            )
        )
        key = F.struct("doc_id", "text_hash")
        canonical_keys = members.groupBy("group").agg(
            F.min_by(key, F.struct(F.isnull("doc_id"), key)).alias("first")
        )
        return members.join(prepare_for_skew_join(canonical_keys), "group")

    def _postings(self, nodes: DataFrame) -> DataFrame:
        """Return one posting per prefix token.

        ``reach`` is the maximum size of a similar set, assuming no earlier token is shared. The positional
        filter requires each set's size to be at most the other's ``reach``. At the first position this
        reduces to the length filter.
        """
        postings = nodes.select(
            "node",
            "group",
            "size",
            "shared",
            F.posexplode("prefix").alias("position", "token"),
        )
        max_match_size = F.expr(
            f"((shared - position) * {100 + self.percent}L) div {self.percent} - size"
        )
        return postings.select(
            "token", "node", "group", "size", max_match_size.alias("reach")
        )

    def _central_partners(self, postings: DataFrame) -> DataFrame:
        """Pick at most one candidate per node: the set with the fewest rare tokens before a shared token."""
        centrality = F.struct(
            (F.col("reach") / F.col("size")).alias("centrality"),
            (-F.col("node")).alias("earliness"),
            *(F.col(name).alias(f"other_{name}") for name in ("node", "size", "reach")),
        )
        centres = (
            _index_prefix_postings(postings)
            .groupBy("token")
            .agg(F.max(centrality).alias("centre"))
        )
        candidates = postings.join(prepare_for_skew_join(centres), "token").select(
            "node", "size", "reach", "centre", "centre.*"
        )
        best_candidates = candidates.filter(
            _passes_positional_filter() & (F.col("node") != F.col("other_node"))
        ).groupBy("node")
        best_candidates = best_candidates.agg(
            F.max("centre")["other_node"].alias("other_node")
        )
        return (
            best_candidates.select(_ordered_edge("node", "other_node").alias("pair"))
            .select("pair.*")
            .distinct()
        )

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Return cross-group pairs that share a prefix token and pass the filters, with their ``groups``.

        Postings are joined to per-token group summaries first, and only then to the members
        of other groups, so pairs within a group are never generated.
        """
        index = _index_prefix_postings(postings).select(
            "token",
            F.pmod(F.xxhash64("node"), SALT_BUCKETS).alias("salt"),
            *(
                F.col(name).alias(f"other_{name}")
                for name in ("node", "group", "size", "reach")
            ),
        )
        join_keys = ["token", "other_group", "salt"]
        size_bounds = F.min("other_size").alias("other_size"), F.max(
            "other_reach"
        ).alias("other_reach")
        summaries = prepare_for_skew_join(index.groupBy(join_keys).agg(*size_bounds))
        passes_filters = _passes_positional_filter() & (
            F.col("other_size") <= F.col("size")
        )
        probes = postings.join(summaries, "token").filter(
            passes_filters & (F.col("group") != F.col("other_group"))
        )
        candidates = (
            probes.drop("other_size", "other_reach")
            .join(index, join_keys)
            .filter(passes_filters)
        )
        pairs = candidates.select(
            _ordered_edge("node", "other_node").alias("pair"),
            _ordered_edge("group", "other_group").alias("groups"),
        )
        return pairs.select("pair.*", "groups").distinct()

    def _verified(self, pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return the (``node``, ``parent``) pairs that meet the similarity threshold.

        Pairs are hash-partitioned by both nodes into a square grid of tiles. Each set is sent once to
        each tile that needs it, which avoids replicating a high-degree node once per pair.
        """
        total_tokens = nodes.agg(F.sum("shared")).first()[0] or 0
        min_tiles = max(
            pairs.count() / TILE_PAIRS, get_shuffle_partitions(pairs.sparkSession)
        )
        grid_size = math.ceil(max(total_tokens / TILE_TOKENS, math.sqrt(min_tiles)))
        pairs = pairs.withColumn(
            "tile",
            F.pmod(F.xxhash64("node"), grid_size) * grid_size
            + F.pmod(F.xxhash64("parent"), grid_size),
        )
        node_tiles = pairs.select(
            "tile", F.explode(F.array("node", "parent")).alias("node")
        )
        node_tiles = broadcast_if_small(
            checkpoint_to_parquet(
                node_tiles.groupBy("node").agg(F.collect_set("tile").alias("tiles"))
            )
        )
        sets = nodes.join(node_tiles, "node").select(
            F.explode("tiles").alias("tile"), "node", "size", "boundary", "tokens"
        )

        def verify_tile(tile_pairs: pa.Table, tile_sets: pa.Table) -> pa.Table:
            values, offsets = unpack(tile_sets["tokens"], np.int64)
            node_ids, sizes, boundaries = (
                tile_sets[name].to_pylist() for name in ("node", "size", "boundary")
            )
            sets_by_node = dict(
                zip(node_ids, zip(np.split(values, offsets[1:-1]), sizes, boundaries))
            )
            is_similar = []
            for node, parent in zip(
                tile_pairs["node"].to_pylist(), tile_pairs["parent"].to_pylist()
            ):
                (left, left_size, left_boundary), (
                    right,
                    right_size,
                    right_boundary,
                ) = (sets_by_node[node], sets_by_node[parent])
                min_overlap = required_overlap(left_size, right_size, self.percent)
                is_similar.append(
                    has_required_overlap(
                        left, right, min(left_boundary, right_boundary), min_overlap
                    )
                )
            return tile_pairs.filter(pa.array(is_similar, pa.bool_()))

        return (
            pairs.groupBy("tile")
            .cogroup(sets.groupBy("tile"))
            .applyInArrow(verify_tile, pairs.schema)
            .drop("tile")
        )


def _assign_node_ids(sets: DataFrame) -> DataFrame:
    """Assign a node id to each distinct set, checkpointing so that the ids are stable across retries."""
    distinct_sets = (
        sets.filter(F.col("digest").isNotNull())
        .select("digest", "size", "prefix", "tokens")
        .distinct()
    )
    return checkpoint_to_parquet(
        distinct_sets.withColumns(
            {
                "node": F.monotonically_increasing_id(),
                "shared": F.expr("length(tokens) div 8"),
                "boundary": F.element_at("prefix", -1),
            }
        )
    )


def _index_prefix_postings(postings: DataFrame) -> DataFrame:
    """Filter postings to the shorter index prefix, where a set can match as the smaller of a pair."""
    return postings.filter(F.col("reach") >= F.col("size"))


def _passes_positional_filter() -> Column:
    return (F.col("other_size") <= F.col("reach")) & (
        F.col("size") <= F.col("other_reach")
    )


def _ordered_edge(left_col: str, right_col: str) -> Column:
    return F.struct(
        F.greatest(left_col, right_col).alias("node"),
        F.least(left_col, right_col).alias("parent"),
    )


def _relabel_groups(nodes: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each ``group`` with its parent in ``merges``, if it has one."""
    joined = nodes.join(
        broadcast_if_small(merges).withColumnRenamed("node", "group"), "group", "left"
    )
    return joined.withColumn("group", F.coalesce("parent", "group")).drop("parent")
