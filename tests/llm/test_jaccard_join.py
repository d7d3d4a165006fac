"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, text, split_words
from tripmill.llm import duckdb_sql, queries
from tripmill.llm.jaccard_join import JaccardJoin
from tripmill.llm.set_filters import hamming_lower_bound, has_required_overlap

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_shingles(content, length):
    words = split_words((content or "").translate(ASCII_LOWERCASE_TABLE))
    return frozenset(
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    )


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def components_by_brute_force(rows, join):
    shingle_sets = [make_shingles(content, join.shingle) for _, content in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if components[i] is not components[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j], join.percent
        ):
            merged = components[i] | components[j]
            for index in merged:
                components[index] = merged
    member_ids = [
        [rows[index][0] for index in component if rows[index][0] is not None]
        for component in components
    ]
    return [
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, shingle_sets, member_ids)
    ]


def generate_near_duplicates(count):
    """Generate copies of earlier texts with up to two edits, producing chains and many pairs near the threshold."""
    rng = random.Random(count)
    texts = [generate_words(seed, 20 + 15 * seed) for seed in range(6)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = rng.choices(
                "xyz", k=rng.randint(0, 2)
            )
        texts.append(words)
    return list(zip(rng.sample(range(100, 100 + count), count), map(" ".join, texts)))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(st.integers(0, 30)),
    st.sets(st.integers(0, 30)),
    st.integers(-1, 31),
    st.integers(0, 20),
)
def test_suffix_filter_has_no_false_negatives(
    left_set, right_set, boundary, min_overlap
):
    left = np.array(sorted(left_set), np.int64)
    right = np.array(sorted(right_set), np.int64)
    assert (
        abs(len(left_set) - len(right_set))
        <= hamming_lower_bound(left, right)
        <= len(left_set ^ right_set)
    )
    assert has_required_overlap(left, right, boundary, min_overlap) == (
        len(left_set & right_set) >= min_overlap
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(2, 90, block_bytes=30_000),
        JaccardJoin(block_bytes=30_000, fan_in=3),
    ],
)
def test_connected_components_match_brute_force(documents, join):
    rows = [
        *EDGE_CASE_TEXTS,
        *generate_near_duplicates(300),
        (20, "É b"),
        (21, "é b"),
        (22, "é\tB"),
    ]
    rows += [
        (30, text("edge", 7)),
        (31, text("edge", 8)),
        (32, text("under", 78)),
        (33, text("under", 103)),
    ]
    assert_rows_equal(
        join.components(documents(rows)), components_by_brute_force(rows, join)
    )


def test_links_include_all_similar_pairs_of_distinct_shingle_sets(documents):
    rows = generate_near_duplicates(150)
    canonical_ids = {}
    for doc_id, content in sorted(rows):
        canonical_ids.setdefault(make_shingles(content, 5), doc_id)
    links, members = JaccardJoin().links(documents(rows))
    assert_rows_equal(
        links,
        [
            (canonical_ids[left], canonical_ids[right])
            for left, right in combinations(canonical_ids, 2)
            if meets_jaccard_threshold(left, right, 75)
        ],
    )
    assert_rows_equal(
        members,
        [
            (doc_id, canonical_ids[make_shingles(content, 5)])
            for doc_id, content in rows
        ],
    )


def test_verification_count_is_linear_for_large_near_duplicate_cluster(
    documents, monkeypatch
):
    verified_pairs = []
    original_verified = JaccardJoin._verified

    def record_pairs(self, pairs, nodes):
        verified_pairs.extend((row.node, row.parent) for row in pairs.collect())
        return original_verified(self, pairs, nodes)

    monkeypatch.setattr(JaccardJoin, "_verified", record_pairs)
    base_words = generate_words("original", 100)
    rows = [
        (n, " ".join([*base_words[: n % 100], f"own{n}", *base_words[n % 100 :]]))
        for n in range(1_000)
    ]
    assert JaccardJoin().components(documents(rows)).select(
        "component_id"
    ).distinct().collect() == [(0,)]
    assert len(set(verified_pairs)) == len(verified_pairs) < 2 * len(rows)


def test_deduplicate_keeps_one_row_per_group(documents):
    docs = documents([*EDGE_CASE_TEXTS, (None, text("no id", 30))])
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [row for row in EDGE_CASE_TEXTS if row[0] not in (5, 6)],
    )


def test_empty_input_has_no_components(documents):
    assert JaccardJoin().components(documents([])).collect() == []


def test_sample_groups_match_duckdb(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample_dir),
        duckdb_sql.NEAR_DUPLICATE_GROUPS,
        sample_dir,
    )
