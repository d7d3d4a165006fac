"""Tests for winnowing, checked against a sequential reference implementation that uses a rolling hash."""

import pytest

from tests.helpers import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, text, split_words
from tripmill.llm.columns import token_hashes
from tripmill.llm.winnowing import (
    BASE,
    MODULUS,
    Winnowing,
    as_text,
    fingerprint_similarity,
    shared_hash_positions,
)


def winnow(tokens, gram_size, window_size):
    tokens = [token % MODULUS for token in tokens]
    gram_size = min(gram_size, len(tokens))
    hashes = []
    rolling_hash = 0
    for position, token in enumerate(tokens):
        outgoing_term = (
            tokens[position - gram_size] * pow(BASE, gram_size, MODULUS)
            if position >= gram_size
            else 0
        )
        rolling_hash = (rolling_hash * BASE + token - outgoing_term) % MODULUS
        if position >= gram_size - 1:
            hashes.append(rolling_hash)
    window_size = min(window_size, len(hashes)) or 1
    windows = (
        range(start, start + window_size)
        for start in range(len(hashes) - window_size + 1)
    )
    min_positions = {
        min(positions, key=lambda position: (hashes[position], -position))
        for positions in windows
    }
    return [(position, hashes[position]) for position in sorted(min_positions)]


@pytest.mark.parametrize("winnowing", [Winnowing(), Winnowing(1, 1), Winnowing(3, 7)])
def test_fingerprint_selects_rightmost_minimum_of_each_window(documents, winnowing):
    docs_df = documents(
        EDGE_CASE_TEXTS
        + [(100 + length, text(length, length, "ab")) for length in range(30)]
    )
    for content, tokens, fingerprint in docs_df.select(
        "text", token_hashes("text"), winnowing.fingerprint("text")
    ).collect():
        assert len(tokens) == len(split_words(content))
        assert list(map(tuple, fingerprint)) == winnow(
            tokens, winnowing.gram, winnowing.window
        )


def test_locates_shared_passage_at_guarantee_threshold(frame):
    winnowing = Winnowing()
    passages = [
        generate_words(("passage", shift), winnowing.guarantee) for shift in range(40)
    ]
    rows = [
        (
            shift,
            " ".join(
                generate_words(shift, shift) + passage + generate_words("tail", 9)
            ),
            " ".join(generate_words("head", 50) + passage),
        )
        for shift, passage in enumerate(passages)
    ]
    pairs_df = frame("shift int, one string, other string", *rows)
    shared_positions = shared_hash_positions(
        winnowing.fingerprint("one"), winnowing.fingerprint("other")
    )
    for shift, matches in pairs_df.select("shift", shared_positions).collect():
        assert {match.right - match.left for match in matches} == {50 - shift}


def test_similarity_ignores_case_whitespace_and_short_overlaps(frame):
    base_text = text("whole", 300)
    pairs_df = frame(
        "one string, other string",
        (base_text, base_text.upper().replace(" ", " \n")),
        (None, " "),
        (base_text, None),
        (base_text, " ".join(generate_words("whole", 4) + generate_words("else", 200))),
        (
            base_text,
            " ".join(generate_words("whole", 200) + generate_words("else", 100)),
        ),
    )
    similarities = [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(*map(Winnowing().fingerprint, pairs_df.columns))
        ).collect()
    ]
    assert similarities == [1, 1, 0, 0, pytest.approx(0.5, abs=0.1)]


def test_supports_character_level_tokens(frame):
    fingerprint = (
        frame("text string", ("aaaaaa",))
        .select(as_text(Winnowing(2, 3, "").fingerprint("text")))
        .first()[0]
    )
    assert [entry.split(":")[0] for entry in fingerprint.split(",")] == ["2", "3", "4"]


def test_fingerprint_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = get_physical_plan(docs_df.select(Winnowing().fingerprint("text")))
    assert "Exchange" not in plan and "Python" not in plan


def test_empty_input_produces_no_fingerprints(documents):
    assert documents([]).select(Winnowing().fingerprint("text")).collect() == []
