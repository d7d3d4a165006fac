"""Test importance weights against a reference calculation, and sampling against the expected probabilities."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, text
from tripmill.llm import queries
from tripmill.llm.importance import ImportanceModel, gumbel_top_k


def features(content):
    tokens = re.findall(r"[a-z]+|[^a-z\s]+", (content or "").lower())
    return tokens + list(zip(tokens, tokens[1:]))


def test_weights_equal_target_to_raw_likelihood_ratio(documents):
    num_buckets = 1_000_003
    high_quality = ["the cat sat.", "The cat ran"]
    low_quality = ["buy!! now!!", "the buy", None, " "]
    target_counts, raw_counts = (
        Counter(feature for content in texts for feature in features(content))
        for texts in (high_quality, high_quality + low_quality)
    )

    def log_ratio(feature):
        raw_prob = (raw_counts[feature] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[feature] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    docs = documents(list(enumerate(high_quality + low_quality)))
    model = ImportanceModel.fit(docs.filter("doc_id < 2"), docs, num_buckets)
    for content, weight in docs.select("text", model.log_weight("text")).collect():
        assert weight == pytest.approx(sum(map(log_ratio, features(content))))


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )
    rows = gumbel_top_k(docs, F.log(1.0 + 2 * (F.col("doc_id") % 2)), 1_000).collect()
    selected_ids = {row.doc_id for row in rows if row.selected}
    assert selected_ids == {
        row.doc_id for row in sorted(rows, key=lambda row: -row.key)[:1_000]
    }
    assert sum(doc_id % 2 for doc_id in selected_ids) == pytest.approx(750, abs=45)


@pytest.mark.parametrize("count, selected", [(0, 0), (1_000, len(EDGE_CASE_TEXTS))])
def test_empty_target_gives_edge_case_rows_uniform_weights(documents, count, selected):
    docs = documents(EDGE_CASE_TEXTS)
    rows = ImportanceModel.fit(documents([]), docs).resample(docs, count).collect()
    assert [row.log_weight for row in rows] == pytest.approx(
        [0] * len(EDGE_CASE_TEXTS), abs=1e-9
    )
    assert sum(row.selected for row in rows) == selected


def test_resampling_empty_input_returns_no_rows(documents):
    assert (
        ImportanceModel.fit(documents([]), documents([]))
        .resample(documents([]), 5)
        .collect()
        == []
    )


def test_long_text_is_scored_without_truncation(documents):
    body = text("body", 20_000)
    docs = documents([(1, body), (2, body + " spam!!" * 50)])
    clean_row, spam_row = docs.select(
        ImportanceModel.fit(docs.limit(1), docs).log_weight("text")
    ).collect()
    assert spam_row[0] < clean_row[0] - 50


def test_resampling_excludes_most_low_quality_documents(spark, sample_dir):
    resampled = queries.quality_resample(spark, sample_dir).join(
        queries.read(spark, sample_dir, "labels"), "doc_id", "left"
    )
    low_quality = resampled.filter("quality = 0")
    assert resampled.filter("selected").count() == resampled.count() // 2
    assert low_quality.filter("selected").count() < 0.05 * low_quality.count()
