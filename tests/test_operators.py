"""Tests for the generic DataFrame operators against brute-force results."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.helpers import at
from tripmill.operators import columns, dedup, lookups, summaries
from tripmill.operators.components import connected_components
from tripmill.operators.running import with_preceding_aggregate

MIDNIGHT = at("2024-03-10")


def test_mismatched_schemas_are_cast_padded_and_unioned_by_name(frame):
    old_df = frame("ID string, fare double", (" 7", 1.5), ("?", math.nan))
    new_df = frame("tip double, id int", (2.0, 8))
    unioned_df = columns.union_allow_missing_columns(
        columns.cast_columns(
            columns.lowercase_column_names(df), {"id": "bigint", "absent": "date"}
        )
        for df in (old_df, new_df)
    )
    padded_df = columns.add_missing_columns(
        unioned_df, {"TIP": "double", "toll": "double"}
    )
    assert padded_df.dtypes == [
        ("id", "bigint"),
        ("fare", "double"),
        ("tip", "double"),
        ("toll", "double"),
    ]
    assert_rows_equal(
        columns.filter_not_null(padded_df, ["fare"]),
        [(7, 1.5, None, None), (None, math.nan, None, None)],
    )


def test_lookup_join_keeps_all_rows_and_fills_nulls_with_default(frame):
    df = frame("code bigint", (1,), (2,), (3,), (None,))
    lookup = frame("code bigint, name string", (1, "one"), (2, None))
    joined_df = lookups.join_lookup(
        df, "code", lookup, "code", {"label": "name"}, default="?"
    )
    assert_rows_equal(joined_df, [(1, "one"), (2, "?"), (3, "?"), (None, "?")])


def test_joins_role_playing_dimension(frame):
    df = frame("from_id bigint, to_id bigint", (1, 2), (2, 9))
    locations = frame("id bigint, name string", (1, "a"), (2, "b"))
    joined_df = lookups.join_role_playing(df, locations, "id", ["name"], ["from", "to"])
    assert_rows_equal(
        joined_df.select("from_name", "to_name"), [("a", "b"), ("b", None)]
    )


@pytest.mark.parametrize(("name", "kept"), [("twin", [(3,)]), ("nowhere", [])])
def test_filter_by_lookup_uses_lowest_matching_id(frame, name, kept):
    locations = frame("id bigint, name string", (4, "twin"), (3, "twin"), (1, "Twin"))
    df = frame("place bigint", (1,), (3,), (4,), (None,))
    assert_rows_equal(
        lookups.filter_by_lookup(df, "place", locations, "id", F.col("name") == name),
        kept,
    )


def test_deduplication_treats_null_keys_as_equal(frame):
    df = frame(
        "key int, loaded int, price int",
        (None, 1, 1),
        (None, 2, None),
        (None, 2, 5),
        (7, None, 0),
        (7, 1, 9),
    )
    assert_rows_equal(
        dedup.dedup_keep_latest(df, ["key"], "loaded", ["price"]),
        [(None, 2, 5), (7, 1, 9)],
    )
    assert_rows_equal(dedup.find_duplicate_keys(df, ["key", "loaded"]), [(None, 2, 2)])


def test_top_group_breaks_ties_on_rounded_sum_by_lowest_key(frame):
    df = frame("key int, amount double", (2, 0.1), (2, 0.2), (1, 0.3))
    assert (
        summaries.top_group(df, "key", F.sum("amount"), "amount", decimals=2)
        .first()
        .key
        == 1
    )


def test_least_frequent_sorts_nulls_first_on_ties(frame):
    counts = frame(
        "name string, n bigint", ("b", 1), (None, 1), ("B", 1), ("a", 1), ("a", 1)
    )
    ranked_df = summaries.least_frequent(counts, "name", "n", 3, "rank")
    assert ranked_df.collect() == [(1, None, 1), (2, "B", 1), (3, "b", 1)]


@pytest.mark.parametrize(("how", "fold"), [("max", max), ("sum", sum)])
def test_preceding_aggregate_spans_range_partitions(frame, how, fold):
    rng = random.Random(3)
    positions = sorted(
        {
            *range(200),
            *range(2**62, 2**62 + 20),
            *(rng.randint(-(10**12), 10**12) for _ in range(80)),
        }
    )
    values = [rng.randint(-5, 5) + index // 7 for index in range(len(positions))]
    df = frame("position bigint, value bigint", *zip(positions, values))
    expected = [
        (*row, fold(values[:index]) if index else None)
        for index, row in enumerate(zip(positions, values))
    ]
    assert_rows_equal(
        with_preceding_aggregate(df, "before", how, "value", "position"), expected
    )
    assert with_preceding_aggregate(
        df.limit(0), "before", how, "value", "position"
    ).isEmpty()


def test_connected_components_handles_long_chains_hubs_and_cycles(frame):
    rng = random.Random(5)
    graphs = {
        "chain": list(itertools.pairwise(rng.sample(range(300), 300))),
        "hub": [(100, leaf) for leaf in range(200) if leaf != 100],
        "tangle": [tuple(rng.sample(range(150), 2)) for _ in range(120)],
    }
    expected = []
    for graph, pairs in graphs.items():
        components = {node: {node} for pair in pairs for node in pair}
        for left, right in pairs:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
        expected += [
            (graph, node, min(component))
            for node, component in components.items()
            if node != min(component)
        ]
    edges = [
        (graph, max(pair), min(pair))
        for graph, pairs in graphs.items()
        for pair in pairs
    ]
    assert_rows_equal(
        connected_components(
            frame("graph string, node int, parent int", *edges), ["graph"]
        ),
        expected,
    )
