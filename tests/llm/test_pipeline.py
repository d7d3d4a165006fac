"""Test the pipeline stages in sequence on stage-specific test documents mixed with edge-case rows."""

import corpus_pipeline
from tests.comparison import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, text
from tripmill.llm import queries
from tripmill.scratch import checkpoint_to_parquet


def test_each_stage_affects_only_expected_rows(spark, documents, sample_dir):
    benchmark_text = queries.read(spark, sample_dir, "benchmark").first().text
    # The insults and the password are synthetic test data.
    injected_texts = {
        101: "you worthless idiot and pathetic stupid moron",
        102: text("original", 200),
        103: text("original", 201),
        104: f"{text('before', 70)} {benchmark_text} {text('after', 9)}",
        105: "the password=made4up9value here",
    }
    docs = documents([*EDGE_CASE_TEXTS, *injected_texts.items()])
    expected = [row.asDict() for row in docs.collect()]
    dropped_ids = {
        "toxicity": [101],
        "near_duplicates": [5, 6, 103],
        "decontamination": [104],
        "secrets": [],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs, expected = checkpoint_to_parquet(stage(spark, docs, sample_dir)), [
            row for row in expected if row["doc_id"] not in dropped_ids[name]
        ]
        if name == "secrets":
            expected[-1] |= {"text": "the password=<SECRET> here", "n_chars": 26}
        assert_rows_equal(docs, [row.values() for row in expected])
    mixed = corpus_pipeline.mix_sources(spark, docs, sample_dir)
    assert_rows_equal(
        mixed.filter("epoch = 0").drop("epoch"), [row.values() for row in expected]
    )
    assert 0 < mixed.filter("epoch = 1").count() < len(expected)


def test_empty_corpus_produces_empty_output(spark, documents, sample_dir, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        queries.read(spark, sample_dir, name).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*documents([]).columns, "epoch"] and mixed.isEmpty()
