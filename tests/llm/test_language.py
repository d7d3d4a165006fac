"""Test rank-order language profiles against a reference implementation and on held-out documents."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, text
from tripmill.llm import queries
from tripmill.llm.language import LanguageProfiles

PROFILE_SIZE = 60


def profile(*texts):
    counts = Counter()
    for content in texts:
        for word in re.findall(
            r"[^\W\d_]+", "".join(char.lower()[0] for char in content or "")
        ):
            padded = f" {word} "
            counts.update(word)
            counts.update(
                padded[start : start + n]
                for n in (2, 3)
                for start in range(len(padded) - n + 1)
            )
    ranked_ngrams = sorted(
        counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked_ngrams[:PROFILE_SIZE])}


def find_nearest_language(content, profiles):
    doc_profile = profile(content)
    if not doc_profile:
        return "und", 0
    distances = sorted(
        (
            sum(
                abs(ranks[ngram] - rank) if ngram in ranks else PROFILE_SIZE
                for ngram, rank in doc_profile.items()
            ),
            language,
        )
        for language, ranks in profiles.items()
    )
    return distances[0][1], pytest.approx(1 - distances[0][0] / distances[1][0])


def test_predictions_use_out_of_place_distance(documents):
    alphabets = {"first": "aabbcdef", "second": "defghhijj", "accents": "éèüßab"}
    training_rows = [
        (n, text(n, 80, alphabet), language)
        for language, alphabet in alphabets.items()
        for n in range(4)
    ]
    training_rows += [
        (20, text("long", 40_000, "abc"), "first"),
        (21, None, "second"),
        (22, "zzz " * 999, None),
    ]
    profiles = {
        language: profile(*(row[1] for row in training_rows if row[2] == language))
        for language in alphabets
    }
    model = LanguageProfiles.fit(documents(training_rows), PROFILE_SIZE)
    docs = documents(
        EDGE_CASE_TEXTS
        + [(0, text("new", 12, alphabet).upper()) for alphabet in alphabets.values()]
    )
    for content, prediction in docs.select("text", model.predict("text")).collect():
        assert tuple(prediction) == find_nearest_language(content, profiles)


def test_predicts_undetermined_without_training_data(documents):
    model = LanguageProfiles.fit(documents([]))
    assert tuple(
        documents([(1, "words")]).select(model.predict("text")).first()[0]
    ) == ("und", 0)
    assert documents([]).select(model.predict("text")).collect() == []


def test_treats_invalid_utf8_bytes_as_separators(frame):
    # The malformed text is synthetic test data.
    docs = frame("lang string, raw binary", ("only", b"ab\xff\xc3 cd")).selectExpr(
        "lang", "string(raw) AS text"
    )
    assert tuple(
        docs.select(LanguageProfiles.fit(docs).predict("text")).first()[0]
    ) == ("only", 1)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).join(
        queries.read(spark, sample_dir, "documents"), "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    assert predictions.filter("held_out").agg(F.avg(is_correct)).first()[0] > 0.97
