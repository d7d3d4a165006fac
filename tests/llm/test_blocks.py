"""Test multi-level key count aggregation against a local count."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tests.helpers import get_physical_plan
from tests.llm.corpora import text
from tripmill.llm import blocks
from tripmill.llm.arrays import TokenizedTexts, to_string_array
from tripmill.llm.blocks import (
    CorpusBlocks,
    compute_merge_group_sizes,
    lookup_global_counts,
)
from tripmill.scratch import checkpoint_to_parquet

WORD_COUNTS_SCHEMA = pa.schema({"word": pa.string(), "count": pa.int64()})


@settings(deadline=None, database=None)
@given(st.integers(1, 10**9), st.integers(2, 10**4))
def test_merge_groups_cover_all_blocks_in_fewest_levels(num_blocks, fan_in):
    group_sizes = compute_merge_group_sizes(num_blocks, fan_in)
    assert all(
        outer % inner == 0 and outer // inner <= fan_in
        for inner, outer in pairwise([1, *group_sizes])
    )
    assert group_sizes[-1] >= num_blocks and (
        len(group_sizes) == 1 or fan_in ** (len(group_sizes) - 1) < num_blocks
    )


def test_rejects_fan_in_below_two():
    with pytest.raises(ValueError, match="fan_in"):
        compute_merge_group_sizes(10, 1)


def test_global_counts_are_exact_with_bounded_fan_in(documents, monkeypatch):
    requests_by_level = []
    original_answered = blocks._answered

    def record_requests(requests, parent_counts):
        requests_by_level.append(requests)
        return original_answered(requests, parent_counts)

    def lookup_word_counts(block, responses):
        words = TokenizedTexts.of(to_string_array(block["text"]))
        counts = lookup_global_counts(words.hashes(), responses).astype(np.int64)
        return pa.table({"word": words.vocabulary.take(words.ids), "count": counts})

    monkeypatch.setattr(blocks, "_answered", record_requests)
    rows = [
        (n, f"everywhere {text(n, 20, 'ab')}" if n % 3 else None) for n in range(60)
    ]
    corpus_blocks = CorpusBlocks.of(
        checkpoint_to_parquet(documents(rows)), block_bytes=400, fan_in=3
    )
    counts = corpus_blocks.key_counts(
        lambda block: TokenizedTexts.of(to_string_array(block["text"])).hashes()
    )
    actual = corpus_blocks.receive(counts, lookup_word_counts, WORD_COUNTS_SCHEMA)
    expected = Counter(word for _, content in rows for word in (content or "").split())
    assert_rows_equal(actual, [(word, expected[word]) for word in expected.elements()])
    assert get_physical_plan(actual).count("FileScan") == 1
    assert [
        max(Counter(row.bucket for row in requests.collect()).values())
        for requests in requests_by_level
    ] == [3, 3, 3]
