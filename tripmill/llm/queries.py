"""Corpus queries with default settings. Each query takes a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm import warc
from tripmill.llm.decontamination import ContaminationDetector
from tripmill.llm.importance import ImportanceModel
from tripmill.llm.jaccard_join import JaccardJoin
from tripmill.llm.language import LanguageProfiles
from tripmill.llm.mixing import (
    Mixer,
    compute_capped_targets,
    assign_round_robin_weights,
)
from tripmill.llm.secret_scan import BASE_RULES, SecretScanner
from tripmill.llm.suffix_dedup import SuffixDedup
from tripmill.llm.toxicity import ToxicityModel
from tripmill.llm.winnowing import Winnowing
from tripmill.operators.sizing import broadcast_if_small
from tripmill.scratch import create_session_dir
from tripmill.sources.tables import scan_parquet, table_path

TOXICITY_THRESHOLD = 0.7
SELECTION_FRACTION = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return scan_parquet(spark, [table_path(data_dir, table_name)])


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_default_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, holding out one third of them."""
    return ToxicityModel.fit(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").filter(~in_fold(1, 3)),
    )


def default_mix_thresholds(mixer: Mixer) -> DataFrame:
    """Return mix thresholds for 150% of the corpus, with round-robin source weights 5, 2, 1 and at most two epochs."""
    return mixer.thresholds(
        compute_capped_targets(
            assign_round_robin_weights(mixer.sources(), SOURCE_WEIGHTS),
            [MIX_BUDGET],
            MAX_EPOCHS,
        )
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's winnowing fingerprint. Texts with a common twelve-word sequence share a hash."""
    return read(spark, data_dir, "documents").select(
        "doc_id", Winnowing().fingerprint("text").alias("fingerprint")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted with one quarter of the documents held out."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = LanguageProfiles.fit(docs.filter(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("nearest")
    ).select(
        "doc_id", "held_out", F.col("nearest.lang").alias("lang_pred"), "nearest.score"
    )


def quality_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights with documents labelled high quality as the target, and flag the sampled half."""
    docs = read(spark, data_dir, "documents")
    high_quality_ids = (
        read(spark, data_dir, "labels").filter(F.col("quality") == 1).select("doc_id")
    )
    model = ImportanceModel.fit(
        docs.join(broadcast_if_small(high_quality_ids), "doc_id", "left_semi"), docs
    )
    return model.resample(docs, round(SELECTION_FRACTION * docs.count()))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read them back and resolve revisits."""
    archive_dir = create_session_dir(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir)).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document."""
    mixer = Mixer.measure(read(spark, data_dir, "documents"))
    return mixer.allotment(default_mix_thresholds(mixer)).drop("budget")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document; return removal counts and a hash of the remainder."""
    return (
        SuffixDedup()
        .remove_repeats(read(spark, data_dir, "documents"))
        .select(
            "doc_id",
            "n_bytes",
            (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
            F.size("removed").cast("long").alias("n_spans"),
            F.sha2("kept", 256).alias("kept_sha256"),
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    return ContaminationDetector().report(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the secrets in each document: counts by kind and verdict, and spans as ``kind:start:end``."""

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(spans, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return (
        SecretScanner()
        .scan(read(spark, data_dir, "documents"))
        .select(
            "doc_id",
            *(
                F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
                for kind in kinds
            ),
            F.sha2(format_spans(filter_findings("kind", *kinds)), 256).alias(
                "base_sha256"
            ),
            format_spans(F.col("findings")).alias("spans"),
            *(
                F.size(filter_findings("verdict", verdict))
                .cast("long")
                .alias(f"n_{verdict}")
                for verdict in ("live", "example")
            ),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    score = train_default_toxicity_model(spark, data_dir).score("text")
    scored = read(spark, data_dir, "documents").select(
        "doc_id", in_fold(1, 3).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with five-word shingle Jaccard similarity >= 0.75."""
    return JaccardJoin().components(read(spark, data_dir, "documents"))
