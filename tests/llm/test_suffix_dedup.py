"""Test the suffix merge against a plain sort, and substring deduplication against a brute-force window index."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.helpers import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, text
from tripmill.llm import queries
from tripmill.llm.arrays import lengths_to_offsets
from tripmill.llm.blocks import CorpusBlocks
from tripmill.llm.suffix_dedup import NULL_ID, SuffixDedup
from tripmill.llm.suffix_runs import front_encode, merge_runs

WIDTH = 6


def remove_by_brute_force(rows, min_length):
    encoded_docs = [
        (NULL_ID if doc_id is None else doc_id, doc_id, (content or "").encode())
        for doc_id, content in rows
    ]
    min_rank_by_window = {}
    for rank, doc_id, content in sorted(encoded_docs, key=lambda row: row[0]):
        removal_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if (
                min_rank_by_window.setdefault(content[start : start + min_length], rank)
                < rank
            ):
                removal_mask[start : start + min_length] = b"\1" * min_length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        yield doc_id, len(content), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], retained_bytes


def generate_overlapping_texts(count):
    """Generate texts by joining overlapping slices of one passage, so duplicates start and end at varied offsets."""
    rng = random.Random(count)
    passage = text("passage", 150, "abé")
    for doc_id in rng.sample(range(-count, count), count):
        starts = rng.choices(range(len(passage)), k=rng.randint(0, 5))
        yield doc_id, rng.choice(["", "\0", "x"]).join(
            passage[start : start + rng.randint(30, 120)] for start in starts
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=WIDTH).map(str.encode), max_size=8),
        max_size=9,
    )
)
def test_loser_tree_merge_returns_sorted_order_and_lcp_lengths(runs):
    strings = [string for run in runs for string in sorted(run)]
    padded = [string.ljust(WIDTH, b"\0") for string in strings]
    lengths = np.array(list(map(len, strings)), int)
    offsets = lengths_to_offsets([len(run) for run in runs])
    matrix = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WIDTH)
    prefix_lengths, tails = front_encode(
        matrix, lengths, offsets[offsets < len(strings)]
    )
    order, lcp_lengths = merge_runs(
        prefix_lengths, lengths, tails.tobytes(), offsets, WIDTH
    )
    merged = [padded[index] for index in order]
    assert sorted(order) == list(range(len(strings))) and merged == sorted(padded)
    assert lcp_lengths.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


@pytest.mark.parametrize(
    "dedup",
    [
        SuffixDedup(),
        SuffixDedup(hot_count=20, run_size=300, block_bytes=20_000),
        SuffixDedup(hot_count=20, run_size=300, block_bytes=20_000, fan_in=3),
        SuffixDedup(1),
        SuffixDedup(23),
    ],
    ids=[
        "standard",
        "hot anchors and short runs",
        "three levels",
        "single bytes",
        "odd length",
    ],
)
def test_deduplication_matches_brute_force(documents, dedup):
    rows = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(150),
        (0, "z" * 50),
        (12, "a b " * 30 + "|" + "a b " * 30),
    ]
    actual = dedup.remove_repeats(documents(rows)).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in actual
    ]
    assert_rows_equal(actual, remove_by_brute_force(rows, dedup.length))


def test_passage_in_every_block_reaches_final_merge_once_per_merge_group(
    documents, monkeypatch
):
    sender_counts = []
    original_receive = CorpusBlocks.receive

    def record_sender_count(*args):
        result = original_receive(*args)
        if "suffixes" in result.columns:
            sender_counts.append(
                result.filter("suffixes IS NOT NULL").select("block").distinct().count()
            )
        return result

    monkeypatch.setattr(CorpusBlocks, "receive", record_sender_count)
    # Each text repeats the passage across several runs, so removal decisions must propagate transitively to duplicates.
    rows = [(n, "z" * 70) for n in range(200)]
    actual = SuffixDedup(
        block_bytes=1_100, hot_count=20, run_size=7, fan_in=5
    ).remove_repeats(documents(rows))
    assert_rows_equal(
        actual.selectExpr("doc_id", "length(kept)"),
        [(n, 0 if n else 70) for n in range(200)],
    )
    initial_count, final_count = sender_counts
    assert initial_count > 20 and final_count <= 5


def test_removes_50_byte_duplicates_and_keeps_49_byte_duplicates(documents):
    passage = text("passage", 20)[:50]
    docs = documents(
        [
            (1, passage + passage),
            (2, f"<{passage}>"),
            (3, f"[{passage[:49]}"),
            (4, passage[49:] + "]"),
        ]
    )
    actual = SuffixDedup().remove_repeats(docs).selectExpr("doc_id", "string(kept)")
    assert_rows_equal(
        actual,
        [
            (1, passage + passage),
            (2, "<>"),
            (3, f"[{passage[:49]}"),
            (4, passage[49:] + "]"),
        ],
    )


def test_empty_input_returns_no_rows(documents):
    assert SuffixDedup().remove_repeats(documents([])).collect() == []


def test_sample_matches_brute_force_with_single_file_scan(spark, sample_dir):
    rows = (
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in remove_by_brute_force(rows, 50)
    ]
    actual = queries.repeated_passages(spark, sample_dir)
    assert_rows_equal(actual, expected)
    assert get_physical_plan(actual).count("FileScan") == 1
