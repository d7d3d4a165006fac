"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination, redaction and mixing.

Each stage takes the session, the output of the previous stage, and the data directory, from which
it reads labels or the benchmark. Every stage preserves all input columns, and the last stage adds
one. Null and empty texts pass every filter, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.decontamination import ContaminationDetector
from tripmill.llm.jaccard_join import JaccardJoin
from tripmill.llm.mixing import Mixer
from tripmill.llm.queries import (
    MIX_BUDGET,
    TOXICITY_THRESHOLD,
    read,
    default_mix_thresholds,
    train_default_toxicity_model,
)
from tripmill.llm.secret_scan import SecretScanner
from tripmill.scratch import release_shuffles, checkpoint_to_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a neural classifier trained on the labelled documents in ``sf_dir``."""
    return docs.filter(
        train_default_toxicity_model(spark, sf_dir).score("text") < TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping the lowest ``doc_id`` in each group."""
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return ContaminationDetector().clean(docs, read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a marker for its verdict and recompute ``n_chars`` for redacted documents."""
    return SecretScanner().redact(
        docs, {"n_chars": lambda text: F.length(text).cast("long")}
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using the default source mix, returning one row per copy with its ``epoch``."""
    mixer = Mixer.measure(docs)
    return mixer.mixed(default_mix_thresholds(mixer), MIX_BUDGET)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to the shared scratch directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
        release_shuffles(spark)
    return docs
