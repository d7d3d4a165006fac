"""Tests for the toxicity model: finite-difference gradient checks and evaluation on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_words
from tripmill.llm import queries
from tripmill.llm.recurrent import ForwardPass, init_weights
from tripmill.llm.toxicity import ToxicityModel, TrainingConfig
from tripmill.sources.tables import create_local_dataframe

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic insults used only in tests.
INSULTS = ["zorkling", "zorkster", "quaxx"]


def generate_text(seed, length, insult=None):
    rng = random.Random(seed)
    words = rng.choices(generate_words("vocabulary", 300), k=length)
    if insult:
        words.insert(rng.randint(0, length), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            generate_text(n, 20 + n % 150, n % 4 == 0 and INSULTS[n % 3]),
            None,
            None,
            None,
        )
        for n in range(600)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9_999, 1),
        (600, 1),
    ]
    docs_df = create_local_dataframe(
        spark, [*rows, rows[0], (600, None, None, None, None)], DOCUMENTS_SCHEMA
    )
    return ToxicityModel.fit(
        docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float) for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 5, 3, 1]
    weight_grads, input_grads = ForwardPass(weights, inputs, mask).gradients(
        logit_grads
    )
    for values, gradient in [
        *((weights[name], weight_grads[name]) for name in weights),
        (inputs, input_grads),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6):
                values[index] += delta
                losses.append(ForwardPass(weights, inputs, mask).logits @ logit_grads)
            values[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_detects_single_insult_anywhere_in_long_text(documents, model):
    body = generate_text("long", 50_000)
    texts = [body, f"quaxx {body}", f"{body} ZORKLING!", f"{body} zorklings {body}"]
    predictions = (
        documents(list(enumerate(texts))).select(model.score("text") >= 0.7).collect()
    )
    assert [row[0] for row in predictions] == [False, True, True, True]


def test_scores_very_long_word_in_chunks(documents, model):
    docs_df = documents([(1, "é" * 3_000_000), (2, "é" * 3_000_000 + " quaxx")])
    assert docs_df.select(model.score("text") >= 0.7).collect() == [(False,), (True,)]


def test_scores_are_independent_of_partitioning(documents, model):
    docs_df = documents(EDGE_CASE_TEXTS)
    coalesced, partitioned = (
        dict(df.select("text", model.score("text")).collect())
        for df in (docs_df.coalesce(1), docs_df)
    )
    assert coalesced == pytest.approx(partitioned, abs=1e-5)
    assert coalesced[None] == coalesced[""] == 0 and all(
        0 <= score < 0.7 for score in coalesced.values()
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(4, 0), (6, 0)], [(1, 1), (4, 0)]],
    ids=["none", "one label", "blank text"],
)
def test_predicts_non_toxic_unless_trained_on_both_classes(documents, frame, labels):
    docs_df = documents(EDGE_CASE_TEXTS)
    model = ToxicityModel.fit(
        docs_df, frame(LABELS_SCHEMA, *labels), TrainingConfig(documents=5)
    )
    assert docs_df.agg(F.max(model.score("text"))).first()[0] < 0.01
    assert documents([]).select(model.score("text")).collect() == []


def test_held_out_false_positive_rate_and_recall_meet_thresholds(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).join(
        queries.read(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.6
