"""Test SimHash window matching against a brute-force comparison of every window with every benchmark item."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, text
from tripmill.llm import queries
from tripmill.llm.columns import token_hashes
from tripmill.llm.decontamination import (
    LONGEST_STEP,
    STEPS_PER_WINDOW,
    ContaminationDetector,
)
from tripmill.scratch import checkpoint_to_parquet

BENCHMARK_SCHEMA = "item_id long, text string"


def compute_simhashes(hashes, window_size, step):
    bits = (np.array(hashes, np.int64)[:, None] >> np.arange(64)) & 1
    return {
        start: 2 * bits[start : start + window_size].sum(axis=0) > window_size
        for start in range(0, len(hashes) - window_size + 1, step)
    }


def make_shingles(words):
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def match_by_brute_force(docs, items, detector):
    item_frequencies = Counter(
        shingle for _, item in items for shingle in make_shingles(item)
    )
    for item_id, item in items:
        step = min((len(item) + 1) // (STEPS_PER_WINDOW + 1), LONGEST_STEP)
        item_simhashes = compute_simhashes(item, STEPS_PER_WINDOW * step, 1)
        weights = {
            shingle: 1 / (1 + math.log(item_frequencies[shingle]))
            for shingle in make_shingles(item)
        }
        for doc_id, words in docs:
            candidate_starts = {
                max(start - offset, 0)
                for start, doc_bits in compute_simhashes(
                    words, STEPS_PER_WINDOW * step, step
                ).items()
                for offset, item_bits in item_simhashes.items()
                if (doc_bits != item_bits).sum() <= detector.radius
            }
            scores = []
            for start in candidate_starts:
                doc_shingles = make_shingles(words[start : start + len(item)])
                overlap_weight = sum(
                    weight
                    for shingle, weight in weights.items()
                    if shingle in doc_shingles
                )
                scores.append(
                    (
                        overlap_weight
                        / (sum(weights.values()) + len(doc_shingles - weights.keys())),
                        -start,
                    )
                )
            if scores and max(scores)[0] >= detector.threshold:
                yield doc_id, item_id, -max(scores)[1], max(scores)[0]


def test_detects_verbatim_items_at_every_offset_and_length(documents, frame):
    lengths = [5, 8, 9, 14, 23, 38, 59, 200]
    items = frame(
        BENCHMARK_SCHEMA,
        *((length, text(("item", length), length)) for length in lengths),
    )
    cases = [
        (length, start)
        for length in lengths
        for start in range(0, 33 if length > 99 else 13)
    ]
    rows = [
        (
            n,
            ",\n'".join(
                generate_words(n, start)
                + generate_words(("item", length), length)
                + generate_words(-n, n % 3)
            ).upper(),
        )
        for n, (length, start) in enumerate(cases)
    ]
    actual = ContaminationDetector().matches(documents(rows), items)
    assert_rows_equal(
        actual, [(n, length, start, 1.0) for n, (length, start) in enumerate(cases)]
    )


@pytest.mark.parametrize(
    "search",
    [
        ContaminationDetector(),
        ContaminationDetector(radius=10, threshold=0.1, index_entries=15_000),
    ],
)
def test_verifies_every_window_within_hamming_radius(documents, frame, search):
    questions = [
        generate_words("instruction", 8) + generate_words(n, 8 + 9 * n)
        for n in range(6)
    ]
    rows = []
    for n in range(60):
        edited_words = [
            f"{word}x" if position % (7 + n) == n % 7 else word
            for position, word in enumerate(questions[n % 6])
        ]
        rows.append(
            (
                n,
                " ".join(
                    generate_words(-n, n % 11) + edited_words + generate_words("end", 3)
                ),
            )
        )
    docs = documents(rows)
    items = frame(BENCHMARK_SCHEMA, *enumerate(map(" ".join, questions)))
    hashed_inputs = [
        df.select(df.columns[0], token_hashes("text")).collect() for df in (docs, items)
    ]
    expected = list(match_by_brute_force(*hashed_inputs, search))
    assert 10 < len(expected) and any(similarity < 0.9 for *_, similarity in expected)
    assert_rows_equal(search.matches(docs, items), expected)


def test_handles_edge_case_documents_and_items(documents, frame):
    leaked_text = text("twice", 40)
    items = frame(
        BENCHMARK_SCHEMA,
        (1, leaked_text),
        (1, leaked_text),
        (None, text("no id", 30)),
        (2, None),
        (3, "one"),
    )
    docs = documents(EDGE_CASE_TEXTS)
    detector = ContaminationDetector()
    expected_flags = [
        leaked_text in (content or "") or content == text("no id", 30)
        for _, content in EDGE_CASE_TEXTS
    ]
    assert_rows_equal(
        detector.report(docs, items).select("doc_id", "contaminated"),
        zip((row[0] for row in EDGE_CASE_TEXTS), expected_flags),
    )
    assert_rows_equal(
        detector.clean(docs, items),
        [
            row
            for row, is_contaminated in zip(docs.collect(), expected_flags)
            if not is_contaminated
        ],
    )


def test_window_search_codegen_fits_jit_method_size_limit(
    spark, documents, frame, capsys
):
    detector = ContaminationDetector()
    items = checkpoint_to_parquet(
        detector._items(frame(BENCHMARK_SCHEMA, (1, text(1, 50))))
    )
    candidates = detector._near_windows(
        checkpoint_to_parquet(documents([(1, text(1, 50))])), items
    )
    assert candidates.collect()
    candidates.explain("codegen")
    assert (
        2_000
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_empty_inputs_produce_no_matches(documents, frame):
    assert_rows_equal(
        ContaminationDetector().report(
            documents([(1, text(1, 50))]), frame(BENCHMARK_SCHEMA)
        ),
        [(1, False, [], 0.0)],
    )
    assert_rows_equal(
        ContaminationDetector().report(
            documents([]), frame(BENCHMARK_SCHEMA, (1, text(1, 50)))
        ),
        [],
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [row.text for row in queries.read(spark, sample_dir, "benchmark").collect()]
    report = queries.benchmark_leaks(spark, sample_dir).join(
        queries.read(spark, sample_dir, "documents"), "doc_id"
    )
    confusion_matrix = Counter(
        (any(item in row.text for item in items), row.contaminated)
        for row in report.collect()
    )
    assert confusion_matrix[True, True] > 0 and confusion_matrix[True, False] == 0
    assert report.filter(
        F.col("contaminated") != (F.col("similarity") >= 0.75)
    ).isEmpty()
    assert confusion_matrix[False, True] <= confusion_matrix[True, True] / 5
