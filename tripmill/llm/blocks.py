"""Partition documents into fixed-size blocks and compute corpus-wide counts of their hashed keys.

Using one row per n-gram would shuffle many times the corpus size. Instead, a block sends each of its
distinct keys once, as four bytes in a packed row, and receives the totals in the same order.

Aggregation is hierarchical, so no task receives data from more than ``fan_in`` others. Counts are summed
in *merge groups* of at most that many blocks, then in successively larger groups until one covers all
blocks. This keeps the packed rows full at any corpus size and prevents hot keys from causing skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmill.llm.arrays import mark_run_starts, pack, unpack
from tripmill.llm.columns import row_key, text_or_empty
from tripmill.session import get_shuffle_partitions

BLOCK_BYTES = 4 << 20

# At the default block size, one aggregation level covers 32 GiB of text and two cover 256 TiB.
FAN_IN = 8192

# Per-row overhead in addition to the text, so that blocks of empty texts also stay bounded.
ROW_BYTES = 64

MAX_COUNT = 2**32 - 1

# ``block`` sends the request and ``bucket`` responds. At the next level, that bucket becomes the requester.
COUNT_REQUEST_SCHEMA = "bucket long, block long, tags binary, counts binary"
COUNT_RESPONSE_SCHEMA = "block long, bucket long, totals binary"


@dataclass(frozen=True)
class CorpusBlocks:
    """A corpus partitioned into blocks, shuffled once for all steps of a query.

    ``rows`` has the columns ``block``, ``doc_id``, ``text_hash`` and ``text``. ``circles`` holds the
    merge group size at each aggregation level; the last group covers all ``count`` blocks.
    """

    rows: DataFrame
    count: int
    circles: list[int]

    @classmethod
    def of(
        cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES, fan_in: int = FAN_IN
    ) -> CorpusBlocks:
        """Hash-partition the documents by id and text, so duplicate texts are spread like any other documents."""
        total_bytes = (
            docs.agg(F.sum(F.octet_length(text_or_empty("text")) + ROW_BYTES)).first()[
                0
            ]
            or 0
        )
        count = max(
            math.ceil(total_bytes / block_bytes),
            get_shuffle_partitions(docs.sparkSession),
        )
        rows = docs.select(
            row_key(docs).alias("key"), text_or_empty("text").alias("text")
        )
        block = F.pmod(F.xxhash64("key"), count).alias("block")
        return cls(
            rows.select(block, "key.*", "text").repartition("block"),
            count,
            compute_merge_group_sizes(count, fan_in),
        )

    def key_counts(self, extract_keys: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Count the 64-bit keys that ``extract_keys`` returns for each block.

        Use :func:`lookup_global_counts` to read the responses. Keys are identified by their bucket and
        low 32 bits, so collisions overcount about one key in ten thousand. Keys are never undercounted,
        and equal keys always get the same count.
        """
        group_sizes = self.circles

        def request_counts(block: pa.Table) -> pa.Table:
            return _build_count_requests(
                block["block"][0],
                *np.unique(extract_keys(block), return_counts=True),
                group_sizes,
            )

        return _answered(
            self.rows.groupBy("block").applyInArrow(
                request_counts, COUNT_REQUEST_SCHEMA
            ),
            group_sizes[1:],
        )

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Cogroup each block with its ``messages`` and apply ``func``.

        Documents are sorted deterministically, by id (nulls last) and text hash, so positions within
        a block are stable across steps and task retries.
        """

        def sort_and_apply(block: pa.Table, received: pa.Table) -> pa.Table:
            return func(
                block.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")]),
                received,
            ).cast(schema)

        cogrouped = self.rows.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(sort_and_apply, from_arrow_schema(schema))


def compute_merge_group_sizes(count: int, fan_in: int) -> list[int]:
    """Return the merge group size at each level, using the fewest levels that cover ``count`` blocks.

    Sizes grow by a constant factor of at most ``fan_in``.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    levels = 1
    while fan_in**levels < count:
        levels += 1
    factor = next(factor for factor in range(1, fan_in + 1) if factor**levels >= count)
    return [factor**level for level in range(1, levels + 1)]


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Assign each key to a bucket by its high bits, preserving key order."""
    return (((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(
        np.int64
    )


def lookup_global_counts(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return the corpus-wide count of each key. ``keys`` must be the same keys that the block requested."""
    totals = unpack(responses.sort_by("bucket")["totals"], np.uint32)[0]
    return totals[np.unique(keys, return_inverse=True)[1]]


def _build_count_requests(
    requester: pa.Scalar, keys: np.ndarray, counts: np.ndarray, group_sizes: list[int]
) -> pa.Table:
    """Partition sorted keys across the buckets of the requester's next merge group.

    Keys keep all 64 bits if they will be forwarded to another level, and are truncated to 32 bits otherwise.
    """
    group_size, *remaining_sizes = group_sizes
    bucket_ids = requester.as_py() // group_size * group_size + assign_buckets(
        keys, group_size
    )
    offsets = np.append(np.flatnonzero(mark_run_starts(bucket_ids)), len(keys))
    return pa.table(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "block": pa.repeat(requester, len(offsets) - 1),
            "tags": pack(
                keys.astype(np.uint64 if remaining_sizes else np.uint32, copy=False),
                offsets,
            ),
            "counts": pack(counts.astype(np.uint32), offsets),
        }
    )


def _answered(requests_df: DataFrame, remaining_sizes: list[int]) -> DataFrame:
    """Return the totals for all requests, summing per bucket and recursing through the remaining levels."""

    def compute_totals(requests: pa.Table) -> pa.Table:
        tags, offsets = unpack(requests["tags"], np.uint32)
        key_indices = np.unique(tags, return_inverse=True)[1]
        return _build_count_responses(
            requests, _sum_counts(requests, key_indices)[key_indices], offsets
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(
            unpack(requests["tags"], np.uint64)[0], return_inverse=True
        )
        return _build_count_requests(
            requests["bucket"][0],
            keys,
            _sum_counts(requests, key_indices),
            remaining_sizes,
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        keys, offsets = unpack(requests["tags"], np.uint64)
        return _build_count_responses(
            requests, lookup_global_counts(keys, responses), offsets
        )

    if not remaining_sizes:
        return requests_df.groupBy("bucket").applyInArrow(
            compute_totals, COUNT_RESPONSE_SCHEMA
        )
    buckets = requests_df.repartition("bucket").groupBy("bucket")
    totals = _answered(
        buckets.applyInArrow(forward_requests, COUNT_REQUEST_SCHEMA),
        remaining_sizes[1:],
    )
    return buckets.cogroup(totals.groupBy("block")).applyInArrow(
        relay_responses, COUNT_RESPONSE_SCHEMA
    )


def _sum_counts(requests: pa.Table, key_indices: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.bincount(key_indices, unpack(requests["counts"], np.uint32)[0]), MAX_COUNT
    ).astype(np.uint32)


def _build_count_responses(
    requests: pa.Table, totals: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "block": requests["block"],
            "bucket": requests["bucket"],
            "totals": pack(totals, offsets),
        }
    )
