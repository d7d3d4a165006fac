"""Test source targets against hand-computed allocations, and thresholds against a sort-based reference."""

import random
from collections import Counter

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, text, split_words
from tripmill.llm import queries
from tripmill.llm.mixing import (
    Mixer,
    compute_capped_targets,
    assign_round_robin_weights,
)

SOURCES_SCHEMA = "source string, source_size long, weight double"


def count_copies_by_sorting(rows, target):
    """Count copies per document by cycling through rows in ``ticket`` order while the total gets closer to ``target``."""
    epochs, remaining = divmod(target, sum(row.size for row in rows))
    copies, target_reached = {}, False
    for row in sorted(rows, key=lambda row: row.ticket):
        target_reached = target_reached or 2 * remaining <= row.size
        copies[row.doc_id], remaining = (
            epochs + (not target_reached),
            remaining - row.size,
        )
    return copies


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(frame):
    sources = frame(
        "source string", *[(name,) for name in (None, "é", "b", "a10", "a2", "Z")]
    )
    assert_rows_equal(
        assign_round_robin_weights(sources, (5, 2, 1)),
        zip(("Z", "a10", "a2", "b", "é", None), (5.0, 2.0, 1.0) * 2),
    )


def test_redistributes_excess_from_capped_sources(frame):
    sources = frame(
        SOURCES_SCHEMA,
        ("a", 10, 5),
        ("b", 30, 2),
        (None, 60, 1),
        ("empty", 0, 5),
        ("unwanted", 100, None),
    )
    targets = {
        (row.budget, row.source): row.target
        for row in compute_capped_targets(sources, [0.08, 0.75, 9], 2).collect()
    }
    for budget, expected in {
        0.08: [10, 4, 2],
        0.75: [20, 60, 70],
        9: [20, 60, 120],
    }.items():
        assert [
            targets[budget, row.source] for row in sources.collect()
        ] == pytest.approx([*expected, 0, 0])


def test_nested_budgets_match_sort_based_reference(documents):
    rng = random.Random(0)
    rows = [
        (
            n,
            text(n, rng.randint(1, 60)),
            None,
            rng.choice(["hot"] * 5 + ["b", "c", None]),
        )
        for n in range(400)
    ]
    mixer = Mixer.measure(documents(rows), bucket_bits=4)
    thresholds = mixer.thresholds(
        compute_capped_targets(
            assign_round_robin_weights(mixer.sources(), (5, 2, 1)), [0.2, 0.6, 1.5], 2
        )
    )
    actual = {
        (row.budget, row.doc_id): row.copies
        for row in mixer.allotment(thresholds).collect()
    }
    ticket_rows = mixer.tickets.collect()
    expected = {}
    for allocation in thresholds.collect():
        copies = count_copies_by_sorting(
            [row for row in ticket_rows if row.source == allocation.source],
            allocation.target,
        )
        expected |= {
            (allocation.budget, doc_id): count for doc_id, count in copies.items()
        }
    assert actual == expected
    assert all(
        actual[0.2, n] <= actual[0.6, n] <= actual[1.5, n] <= 2 for n in range(400)
    )
    mixed = mixer.mixed(thresholds, 1.5)
    assert mixed.columns == [*mixer.docs.columns, "epoch"]
    assert_rows_equal(
        mixed.select("doc_id", "epoch"),
        [(n, epoch) for n in range(400) for epoch in range(actual[1.5, n])],
    )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_TEXTS, [(1, None, None, "blank")], []],
    ids=["odd", "blank", "empty"],
)
def test_returns_one_word_count_per_input_row(documents, rows):
    mixer = Mixer.measure(documents(rows))
    actual = mixer.allotment(queries.default_mix_thresholds(mixer)).collect()
    assert_rows_equal(
        [(row.doc_id, row.size) for row in actual],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    assert all(row.size <= row.taken <= 2 * row.size for row in actual)


def test_default_mix_is_within_half_a_document_of_each_target(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    sampled_word_counts = Counter()
    for row in rows:
        sampled_word_counts[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_word_counts) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    for (source, target), word_count in sampled_word_counts.items():
        assert (
            abs(word_count - target)
            <= max(row.size for row in rows if row.source == source) / 2
        )
