"""Exact substring deduplication using a distributed merge sort of suffixes.

A byte is removed if it lies in a *window*, a substring of ``length`` bytes, that also occurs in a document
with a smaller id. The result is exact: hashes only route suffixes, and matches are found by comparing bytes.

1. **Sparse suffixes.** Each window has an *anchor*: the position of its minimizer, the short substring with
   the lowest hash. Equal windows have the same anchor, and about sixteen adjacent windows share one, so
   only suffixes at anchors are sorted. Each includes its *lead*, the preceding bytes that its windows
   also cover. Suffixes whose anchor occurs once in the corpus cannot match and are not shuffled.
2. **Sorted runs.** Each block of documents sorts its suffixes and shuffles them, front coded, to buckets
   partitioned by their leading bytes. Identical suffixes within a run are deduplicated first. To avoid skew,
   each window of a hot (very frequent) anchor becomes its own suffix, spreading them over all buckets.
3. **Merge.** A loser tree merges a bucket's runs into a segment of the suffix array and its longest common
   prefix (LCP) array, which identify equal windows. The spans to remove are returned to their source blocks.
4. **Hierarchical merge.** Hot windows are first compared only within a merge group of ``circle`` blocks. Those
   with no earlier occurrence there are compared again in larger groups, until one covers the corpus. A bucket
   therefore receives a passage from a bounded number of blocks, even if every document contains it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tripmill.llm.arrays import (
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    pack,
    slice_by_weight,
    concat_ranges,
    unpack,
)
from tripmill.llm.blocks import (
    BLOCK_BYTES,
    FAN_IN,
    CorpusBlocks,
    assign_buckets,
    lookup_global_counts,
)
from tripmill.llm.suffix_runs import (
    common_prefix_lengths,
    front_encode,
    merge_runs,
    sort_order,
    tail_offsets,
)

# A suffix is identified within its block by ``first``, the offset of its first window.
SUFFIX_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("first", "i4"),
        ("shared", "u1"),
        ("length", "u1"),
        ("lead", "u1"),
    ]
)
# A byte range to remove, and the suffix that produced it.
SPAN_DTYPE = np.dtype([("first", "i4"), ("start", "i4"), ("end", "i4")])
# A suffix that was not shuffled because it duplicates suffix ``first``, ``shift`` bytes away in the same document.
DUPLICATE_DTYPE = np.dtype([("first", "i4"), ("shift", "i4")])

# ``pending`` lists the hot windows that were sent to a merge group smaller than the whole corpus.
MATCH_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "spans": pa.binary(),
        "twins": pa.binary(),
        "pending": pa.binary(),
    }
)
RUN_SCHEMA = pa.schema(
    [
        *MATCH_SCHEMA,
        ("bucket", pa.int64()),
        *((name, pa.binary()) for name in ("suffixes", "tails", "leads")),
    ]
)
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)

NULL_ID = 2**63 - 1
WINDOW_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Suffixes:
    """Suffixes of a block. Each starts at ``anchor`` and represents ``windows`` consecutive windows from ``first``."""

    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    key: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> Suffixes:
        return Suffixes(
            self.first[index], self.windows[index], self.anchor[index], self.key[index]
        )


@dataclass(frozen=True)
class SuffixDedup:
    """Removes duplicate substrings of at least ``length`` bytes (1 to 255). Other settings only affect performance.

    An anchor is hot if it occurs at least ``hot_count`` times. Each block sorts ``run_size`` suffixes at a time.
    Merge groups grow by a factor of at most ``fan_in`` per level.
    """

    length: int = 50
    block_bytes: int = BLOCK_BYTES
    hot_count: int = 50_000
    run_size: int = 100_000
    fan_in: int = FAN_IN

    def __post_init__(self) -> None:
        if not 1 <= self.length <= 255:
            raise ValueError("length must be between 1 and 255")

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_bytes``, maximal ``removed`` UTF-8 byte spans, and ``kept`` bytes.

        Duplicates within a document, or between rows with the same id, are retained. Null ids sort
        last. A span boundary may split a multibyte character, so ``kept`` is binary.
        """
        blocks = CorpusBlocks.of(docs, self.block_bytes, self.fan_in)
        results = blocks.key_counts(
            lambda block: self._sparse_suffixes(*self._content(block)).key
        )
        for level, circle in enumerate(blocks.circles):
            build_runs = partial(
                self._pending_runs if level else self._sorted_runs,
                circle=circle,
                buckets=blocks.count,
            )
            runs = blocks.receive(results, build_runs, RUN_SCHEMA).groupBy("bucket")
            results = runs.applyInArrow(
                lambda bucket: self._merge(bucket), from_arrow_schema(MATCH_SCHEMA)
            )
        return blocks.receive(results, self._cut, RESULT_SCHEMA)

    @property
    def _anchor_length(self) -> int:
        return max(self.length * 2 // 5, 1)

    @property
    def _longest_lead(self) -> int:
        return self.length - self._anchor_length

    def _content(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's bytes, padded to allow reads past the end, and its document offsets."""
        data, offsets = unpack(block["text"], np.uint8)
        return np.pad(data, (0, self.length + 8)), offsets

    def _sparse_suffixes(self, data: np.ndarray, offsets: np.ndarray) -> Suffixes:
        """Return one suffix per sequence of windows with the same anchor. Hash ties resolve to the leftmost position."""
        window_counts = np.maximum(np.diff(offsets) - self.length + 1, 0)
        segment_lengths = np.column_stack(
            [window_counts, np.diff(offsets) - window_counts]
        ).ravel()
        is_window_start = np.repeat(
            np.tile([True, False], len(window_counts)), segment_lengths
        )
        position_mask = np.uint64(2 * WINDOW_BATCH_SIZE - 1)
        batches = [np.zeros((3, 0), np.int32)]
        for base in range(0, offsets[-1], WINDOW_BATCH_SIZE):
            stop = min(base + WINDOW_BATCH_SIZE, offsets[-1]) + self._longest_lead
            minimizers = (
                _hash_bytes(data, slice(base, stop), self._anchor_length)
                & ~position_mask
            )
            minimizers |= np.arange(stop - base, dtype=np.uint64)
            covered = 1
            while step := min(covered, self._longest_lead + 1 - covered):
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                covered = covered + step
            windows = np.flatnonzero(is_window_start[base : base + WINDOW_BATCH_SIZE])
            anchors = minimizers[windows]
            run_starts = np.flatnonzero(mark_run_starts(anchors))
            positions = base + (anchors[run_starts] & position_mask).astype(np.int64)
            batches.append(
                np.array(
                    [
                        base + windows[run_starts],
                        np.diff(run_starts, append=len(windows)),
                        positions,
                    ],
                    np.int32,
                )
            )
        first, windows, anchor = np.concatenate(batches, axis=1)
        return Suffixes(
            first,
            windows,
            anchor,
            mix64(_hash_bytes(data, anchor, self._anchor_length)),
        )

    def _sorted_runs(
        self, block: pa.Table, key_counts: pa.Table, circle: int, buckets: int
    ) -> pa.Table:
        data, offsets = self._content(block)
        suffixes = self._sparse_suffixes(data, offsets)
        counts = lookup_global_counts(suffixes.key, key_counts)
        suffixes, is_hot = suffixes[counts > 1], counts[counts > 1] >= self.hot_count
        runs = [
            self._runs_of(
                block, data, offsets, suffixes[batch], is_hot[batch], circle, buckets
            )
            for batch in slice_by_weight(
                np.where(is_hot, suffixes.windows, 1), self.run_size
            )
        ]
        return pa.concat_tables(
            [RUN_SCHEMA.empty_table(), *runs], promote_options="default"
        )

    def _pending_runs(
        self, block: pa.Table, matches: pa.Table, circle: int, buckets: int
    ) -> pa.Table:
        """Build runs for hot windows with no earlier match yet, plus a passthrough row with the previous results."""
        data, offsets = self._content(block)
        spans = unpack(matches["spans"], SPAN_DTYPE)[0]
        duplicates = unpack(matches["twins"], DUPLICATE_DTYPE)[0]
        first = np.setdiff1d(unpack(matches["pending"], np.int32)[0], spans["first"])
        pending = Suffixes(
            first, np.ones_like(first), first, np.zeros(len(first), np.uint64)
        )
        is_hot = np.ones(len(first), bool)
        runs = [
            self._runs_of(
                block, data, offsets, pending[batch], is_hot[batch], circle, buckets
            )
            for batch in slice_by_weight(pending.windows, self.run_size)
        ]
        passthrough = _passthrough_row(block, spans=spans, twins=duplicates)
        return pa.concat_tables(
            [RUN_SCHEMA.empty_table(), passthrough, *runs], promote_options="default"
        )

    def _spread(
        self, data: np.ndarray, suffixes: Suffixes, is_hot: np.ndarray, salt: int
    ) -> tuple[Suffixes, np.ndarray]:
        """Explode hot suffixes into one per window, keyed by its salted hash. Return all suffixes and the hot mask."""
        copies = np.where(is_hot, suffixes.windows, 1)
        first = concat_ranges(suffixes.first, copies)
        is_hot = np.repeat(is_hot, copies)
        suffixes = suffixes[np.repeat(np.arange(len(copies)), copies)]
        suffixes.key[is_hot] = mix64(
            _hash_bytes(data, first[is_hot], self.length) + np.uint64(salt)
        )
        windows = np.where(is_hot, 1, suffixes.windows)
        anchor = np.where(is_hot, first, suffixes.anchor)
        return Suffixes(first, windows, anchor, suffixes.key), is_hot

    def _runs_of(
        self,
        block: pa.Table,
        data: np.ndarray,
        offsets: np.ndarray,
        suffixes: Suffixes,
        is_hot: np.ndarray,
        circle: int,
        buckets: int,
    ) -> pa.Table:
        """Build one front-coded run per bucket, plus a passthrough row with the local deduplication results."""
        exploded, is_hot = self._spread(
            data, suffixes, is_hot, salt=block["block"][0].as_py() // circle
        )
        lead = exploded.anchor - exploded.first
        bucket = assign_buckets(exploded.key, buckets)
        length = exploded.windows - 1 + self.length - lead
        # Sort by bucket, suffix and lead. The sort is stable, so the smallest document id comes first among equal rows.
        rows = np.column_stack(
            [
                bucket.astype(">u4").view(np.uint8).reshape(-1, 4),
                _extract_padded_strings(data, exploded.anchor, length, self.length),
                _extract_padded_strings(data, exploded.first, lead, self._longest_lead),
                length.astype(np.uint8),
                lead.astype(np.uint8),
            ]
        )
        order = sort_order(rows)
        is_new = common_prefix_lengths(rows[order]) < rows.shape[1]
        unique_idx = order[is_new]
        duplicate_idx = order[~is_new]
        doc_ids = pc.fill_null(block["doc_id"], NULL_ID).to_numpy()[
            np.searchsorted(offsets, exploded.first, "right") - 1
        ]
        original_idx = unique_idx[np.cumsum(is_new)[~is_new] - 1]
        spans, duplicates = self._settle(
            exploded[duplicate_idx],
            exploded.first[original_idx],
            doc_ids[duplicate_idx] > doc_ids[original_idx],
        )

        rows = rows[unique_idx]
        bucket = bucket[unique_idx]
        length = length[unique_idx]
        lead = lead[unique_idx]
        run_offsets = np.append(
            np.flatnonzero(mark_run_starts(bucket)), len(unique_idx)
        )
        lcps, tails = front_encode(
            rows[:, 4 : 4 + self.length], length, run_offsets[:-1]
        )
        leads = rows[:, 4 + self.length : -2][
            np.arange(self._longest_lead) < lead[:, None]
        ]
        runs = {
            "block": pa.repeat(block["block"][0], len(run_offsets) - 1),
            "bucket": bucket[run_offsets[:-1]],
            "suffixes": pack(
                _to_record_array(
                    SUFFIX_DTYPE,
                    doc_ids[unique_idx],
                    exploded.first[unique_idx],
                    lcps,
                    length,
                    lead,
                ),
                run_offsets,
            ),
            "tails": pack(tails, tail_offsets(lcps, length)[run_offsets]),
            "leads": pack(leads, lengths_to_offsets(lead)[run_offsets]),
        }
        pending = exploded.first[
            unique_idx[is_hot[unique_idx] & (circle < buckets)]
        ].astype(np.int32)
        passthrough = _passthrough_row(
            block, spans=spans, twins=duplicates, pending=pending
        )
        return pa.concat_tables(
            [pa.table(runs), passthrough], promote_options="default"
        )

    def _settle(
        self,
        duplicates: Suffixes,
        original_offsets: np.ndarray,
        in_later_doc: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Mark duplicates in later documents for full removal. Link same-document ones to their original's result."""
        cross_doc = duplicates[in_later_doc]
        same_doc = duplicates[~in_later_doc]
        start, end = _merge_spans(
            cross_doc.first, cross_doc.first + cross_doc.windows - 1 + self.length
        )
        return (
            _to_record_array(SPAN_DTYPE, np.full(len(start), -1), start, end),
            _to_record_array(
                DUPLICATE_DTYPE,
                original_offsets[~in_later_doc],
                same_doc.first - original_offsets[~in_later_doc],
            ),
        )

    def _merge(self, bucket: pa.Table) -> pa.Table:
        """Merge a bucket's runs and return the spans to remove, keyed by source block."""
        is_run = pc.is_valid(bucket["suffixes"])
        runs = bucket.filter(is_run)
        passthrough = bucket.filter(pc.invert(is_run)).select(MATCH_SCHEMA.names)
        suffixes, run_offsets = unpack(runs["suffixes"], SUFFIX_DTYPE)
        tails = b"".join(runs["tails"].to_pylist())
        order, lcps = merge_runs(
            suffixes["shared"], suffixes["length"], tails, run_offsets, self.length
        )

        leads = np.zeros((len(suffixes), self._longest_lead), np.uint8)
        lead_mask = np.arange(self._longest_lead, 0, -1) <= suffixes["lead"][:, None]
        leads[:, ::-1][lead_mask] = unpack(runs["leads"], np.uint8)[0]
        suffixes = suffixes[order]
        block_ids = np.repeat(runs["block"].to_numpy(), np.diff(run_offsets))[order]
        nearest, farthest = self._repeated_windows(suffixes, lcps, leads[order])

        # All windows of a suffix cover its anchor, so its duplicate windows form one contiguous span.
        matched_idx = np.flatnonzero(farthest >= 0)
        matched_idx = matched_idx[np.argsort(block_ids[matched_idx], kind="stable")]
        first = suffixes["first"][matched_idx]
        anchor = first + suffixes["lead"][matched_idx]
        spans = _to_record_array(
            SPAN_DTYPE,
            first,
            anchor - farthest[matched_idx],
            anchor - nearest[matched_idx] + self.length,
        )
        offsets = np.append(
            np.flatnonzero(mark_run_starts(block_ids[matched_idx])), len(matched_idx)
        )
        matches = pa.table(
            {
                "block": block_ids[matched_idx][offsets[:-1]],
                "spans": pack(spans, offsets),
            }
        )
        return pa.concat_tables(
            [passthrough.cast(MATCH_SCHEMA), matches], promote_options="default"
        )

    def _repeated_windows(
        self, suffixes: np.ndarray, lcps: np.ndarray, leads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return how many bytes before each anchor its nearest and farthest duplicate windows start, or -1 if none.

        Windows starting ``distance`` bytes before two anchors are equal if the suffixes share a prefix of
        ``length - distance`` bytes and their ``leads``, stored reversed, share a prefix of ``distance`` bytes.
        """
        count = len(suffixes)
        doc_ids, lengths, lead_lengths = (
            np.ascontiguousarray(suffixes[name])
            for name in ("doc_id", "length", "lead")
        )
        lead_order = sort_order(leads)
        lead_lcps = common_prefix_lengths(leads[lead_order])
        lead_rank = np.argsort(lead_order)
        nearest = np.full(count, -1)
        farthest = np.full(count, -1)
        for distance in range(self._longest_lead + 1):
            candidates = np.flatnonzero(
                (lead_lengths >= distance) & (lengths >= self.length - distance)
            )
            if not len(candidates):
                continue
            suffix_group = np.cumsum(lcps < self.length - distance)[candidates]
            window_key = (
                suffix_group * (count + 1)
                + np.cumsum(lead_lcps < distance)[lead_rank[candidates]]
            )
            window_order = np.argsort(window_key, kind="stable")
            candidates = candidates[window_order]
            is_new = mark_run_starts(window_key[window_order])
            min_doc_ids = np.minimum.reduceat(
                doc_ids[candidates], np.flatnonzero(is_new)
            )[np.cumsum(is_new) - 1]
            duplicate_idx = candidates[doc_ids[candidates] > min_doc_ids]
            nearest[duplicate_idx[farthest[duplicate_idx] < 0]] = distance
            farthest[duplicate_idx] = distance
        return nearest, farthest

    def _cut(self, block: pa.Table, matches: pa.Table) -> pa.Table:
        data, offsets = unpack(block["text"], np.uint8)
        spans = _propagate_spans_to_duplicates(
            unpack(matches["spans"], SPAN_DTYPE)[0],
            unpack(matches["twins"], DUPLICATE_DTYPE)[0],
        )
        start, end = spans["start"], spans["end"]

        # Shift each document by one extra byte so spans cannot merge across document boundaries.
        doc_idx = np.searchsorted(offsets, start, "right") - 1
        start, end = _merge_spans(start + doc_idx, end + doc_idx, touching=True)
        doc_idx = np.searchsorted(offsets + np.arange(len(offsets)), start, "right") - 1
        start, end = start - doc_idx, end - doc_idx

        segment_lengths = np.diff(
            np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
        )
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(block)))
        removed = pa.StructArray.from_arrays(
            [start - offsets[doc_idx], end - offsets[doc_idx]], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, removed),
                "kept": pack(
                    retained_bytes,
                    offsets - lengths_to_offsets(end - start)[span_offsets],
                ),
            }
        )


def _passthrough_row(block: pa.Table, **fields: np.ndarray) -> pa.Table:
    """Build a row that passes through the merge unchanged and is returned to its source block."""
    block_id = block["block"][:1]
    return pa.table(
        {
            "block": block_id,
            "bucket": block_id,
            **{name: [field.tobytes()] for name, field in fields.items()},
        }
    )


def _propagate_spans_to_duplicates(
    spans: np.ndarray, duplicates: np.ndarray
) -> np.ndarray:
    """Copy spans to same-document duplicates transitively, since duplicates can chain across merge levels."""
    all_spans = [spans]
    while len(spans):
        spans = spans[np.argsort(spans["first"])]
        affected = duplicates[np.isin(duplicates["first"], spans["first"])]
        source_spans = spans[np.searchsorted(spans["first"], affected["first"])]
        spans = _to_record_array(
            SPAN_DTYPE,
            *(source_spans[name] + affected["shift"] for name in SPAN_DTYPE.names),
        )
        all_spans.append(spans)
    return np.concatenate(all_spans)


def _hash_bytes(
    data: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the ``length`` bytes at each start offset, eight bytes at a time. The high bits are the best mixed."""
    hashes = np.uint64(0)
    for offset in range(0, length, 8):
        words = np.ndarray(len(data) - offset - 7, "<u8", data, offset, (1,))[starts]
        if excess_bytes := max(offset + 8 - length, 0):
            words = words << np.uint64(8 * excess_bytes)
        hashes = (words ^ hashes ^ (hashes >> np.uint64(32))) * np.uint64(
            0x9E3779B97F4A7C15
        )
    return hashes


def _extract_padded_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    return sliding_window_view(data, width)[starts] * (
        np.arange(width) < lengths[:, None]
    )


def _to_record_array(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays(fields, dtype)


def _merge_spans(
    start: np.ndarray, end: np.ndarray, touching: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans, and also adjacent spans if ``touching`` is set."""
    start, end = np.sort(start), np.sort(end)
    boundaries = np.flatnonzero(start[1:] >= end[:-1] + touching)
    return np.concatenate([start[:1], start[boundaries + 1]]), np.concatenate(
        [end[boundaries], end[-1:]]
    )
