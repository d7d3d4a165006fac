"""Select high-quality documents by importance resampling (DSIR).

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Two bag
models of hashed unigrams and bigrams are fitted, one to target text and one to the raw corpus. A
document's weight is its likelihood ratio under the two. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights. Log weights
are summed over a text, so of two texts equally similar to the target, the longer is sampled first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.expressions import ColumnOrName
from tripmill.llm.arrays import (
    TokenizedTexts,
    iter_text_chunks,
    hash_ngrams,
    concat_ranges,
)
from tripmill.llm.columns import sanitize_utf8
from tripmill.operators.running import with_preceding_aggregate
from tripmill.scratch import checkpoint_to_parquet

# Each run of characters other than letters, marks and digits becomes a separate token.
PUNCTUATION_PATTERN = r"[^\pL\pM\pN]+"

UNIFORM_BITS = 52


@dataclass(frozen=True)
class ImportanceModel:
    """Holds the log ratio of target probability to raw probability for each hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, target: DataFrame, raw: DataFrame, buckets: int = 10_000
    ) -> ImportanceModel:
        """Fit the model to hashed n-gram counts from the ``text`` column of both DataFrames.

        The target is smoothed towards the raw corpus, so an empty target makes all weights equal.
        """
        raw_counts = _count_by_bucket(raw, buckets)
        target_counts = _count_by_bucket(target, buckets)
        raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
        target_probs = (target_counts + buckets * raw_probs) / (
            target_counts.sum() + buckets
        )
        return cls(np.log(target_probs / raw_probs))

    def log_weight(self, text: ColumnOrName) -> Column:
        """Return the log importance weight of the full text, or 0 if it is null or blank."""

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            weights = [np.zeros(0)]
            for chunk in iter_text_chunks(texts):
                text_indices, features = _hash_ngram_features(
                    chunk, len(self.log_ratios)
                )
                weights.append(
                    np.bincount(text_indices, self.log_ratios[features], len(chunk))
                )
            return pa.array(np.concatenate(weights))

        return F.arrow_udf(compute_log_weights, "double")(sanitize_utf8(text))

    def resample(self, docs: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
        """Return each document's ``doc_id``, ``log_weight``, Gumbel ``key`` and ``selected`` flag."""
        return gumbel_top_k(docs, self.log_weight("text"), sample_size, seed)


def gumbel_top_k(
    docs: DataFrame, log_weight: Column, sample_size: int, seed: int = 0
) -> DataFrame:
    """Flag ``sample_size`` documents as selected, or all if there are fewer, without a single-partition sort.

    The noise is derived from a hash of the seed, id and text, so it is deterministic across reruns and
    task retries. Rows with the same id and text share a key; if it falls at the cutoff, all are selected.
    """
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - UNIFORM_BITS
    )
    noise = -F.log(-F.log((random_bits + 0.5) / 2**UNIFORM_BITS))
    weighted = docs.select(
        "doc_id", log_weight.alias("log_weight"), noise.alias("noise")
    )
    keyed = checkpoint_to_parquet(
        weighted.select(
            "doc_id", "log_weight", (F.col("log_weight") + F.col("noise")).alias("key")
        )
    )
    key_counts = checkpoint_to_parquet(
        keyed.groupBy((-F.col("key")).alias("descending")).count()
    )
    top_keys = with_preceding_aggregate(
        key_counts, "ahead", "sum", "count", "descending"
    ).filter(F.coalesce("ahead", F.lit(0)) < sample_size)
    cutoff = top_keys.agg(-F.max("descending")).first()[0]
    return keyed.withColumn(
        "selected", F.lit(False) if cutoff is None else F.col("key") >= cutoff
    )


def _hash_ngram_features(
    texts: pa.LargeStringArray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    Punctuation is split off once per distinct word.
    """
    words = TokenizedTexts.of(texts)
    subtokens = TokenizedTexts.of(
        pc.replace_substring_regex(
            pc.utf8_lower(words.vocabulary), PUNCTUATION_PATTERN, r" \0 "
        )
    )
    subtoken_counts = subtokens.lengths[words.ids]
    tokens = subtokens.hashes()[
        concat_ranges(subtokens.offsets[words.ids], subtoken_counts)
    ]
    text_indices = np.repeat(words.owners(), subtoken_counts)
    is_same_text = text_indices[:-1] == text_indices[1:]
    hashes = np.concatenate([tokens, hash_ngrams(tokens, 2)[is_same_text]])
    return np.concatenate([text_indices, text_indices[:-1][is_same_text]]), (
        hashes % np.uint64(buckets)
    ).astype(np.int64)


def _count_by_bucket(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                counts += np.bincount(
                    _hash_ngram_features(chunk, buckets)[1], minlength=buckets
                )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    partial_counts = docs.select(sanitize_utf8("text").alias("text")).mapInArrow(
        count_partition_features, "bucket long, count long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["count"].to_numpy(), buckets)
