"""Language identification using rank-order n-gram profiles.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile ranks the most
frequent character n-grams of a text or a language. A document's out-of-place distance to a language
is the sum, over the document's profile, of each n-gram's rank difference between the two profiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.expressions import ColumnOrName
from tripmill.llm.arrays import mark_run_starts, iter_text_chunks, lengths_to_offsets
from tripmill.llm.columns import sanitize_utf8

UNDETERMINED = "und"

# Three 21-bit code points fit in one int64, so n-grams are counted exactly without hashing.
LONGEST_GRAM, CODE_POINT_BITS = 3, 21
SPACE_CODE_POINT = ord(" ")

# Number of characters whose n-grams are held in memory at once.
CHUNK_SIZE = 1 << 17


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[g, l]`` is the rank of ``grams[g]`` in the profile of ``languages[l]``, or -1 if absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def fit(cls, docs: DataFrame, profile_size: int = 1_000) -> LanguageProfiles:
        """Keep the top ``profile_size`` n-grams per language, counted over each document's full ``text``.

        Rows with a null ``lang`` are ignored. Frequency ties are broken by length, then by code point.
        """
        labelled = docs.filter(F.col("lang").isNotNull()).select(
            "lang", sanitize_utf8("text").alias("text")
        )
        partial_counts = labelled.mapInArrow(
            _count_by_language, "lang string, gram long, count long"
        )
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
        )
        totals = partial_counts.groupBy("lang", "gram").agg(
            F.sum("count").alias("count")
        )
        top_ngrams = (
            totals.select("lang", "gram", rank.alias("rank"))
            .filter(F.col("rank") <= profile_size)
            .toArrow()
        )
        languages, col_indices = np.unique(
            top_ngrams["lang"].to_numpy(), return_inverse=True
        )
        ngrams, row_indices = np.unique(
            top_ngrams["gram"].to_numpy(), return_inverse=True
        )
        ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
        ranks[row_indices, col_indices] = top_ngrams["rank"].to_numpy() - 1
        return cls(languages.tolist(), ngrams, ranks, profile_size)

    def predict(self, text: ColumnOrName) -> Column:
        """Return a struct of the nearest language ``lang`` and a confidence ``score`` from 0 to 1.

        The score is the relative margin between the best and second-best distances. Ties score 0 and
        go to the first language in code point order. Returns ``und`` with score 0 if the text is null
        or has no letters, or if no languages were fitted.
        """

        def classify(texts: pa.Array) -> pa.Array:
            predictions = [
                self._nearest(code_points)
                for chunk in iter_text_chunks(texts)
                for code_points in _iter_code_points(chunk)
            ]
            return pa.array(
                predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
            )

        return F.arrow_udf(classify, "lang string, score double")(sanitize_utf8(text))

    def _nearest(self, code_points: np.ndarray) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(code_points)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        row_indices = np.minimum(
            np.searchsorted(self.grams, profile), len(self.grams) - 1
        )
        ranks = self.ranks[row_indices]
        is_ranked = (ranks >= 0) & (self.grams[row_indices] == profile)[:, None]
        distances = np.where(
            is_ranked, np.abs(ranks - np.arange(len(profile))[:, None]), self.size
        ).sum(axis=0)
        best, second_best = sorted([*distances.tolist(), self.size * len(profile)])[:2]
        return self.languages[distances.argmin()], (second_best - best) / max(
            second_best, 1
        )


def _to_code_points(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points and each text's start offset.

    Texts are padded with spaces, and non-letters are replaced with spaces.
    """
    lowercased = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer(
        f" {' '.join(lowercased)} ".encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(np.array([len(text) + 1 for text in lowercased]))
    return (
        np.where(
            np.char.isalpha(code_points.view("<U1")), code_points, SPACE_CODE_POINT
        ),
        offsets,
    )


def _iter_code_points(texts: pa.LargeStringArray) -> Iterator[np.ndarray]:
    code_points, offsets = _to_code_points(texts)
    return (code_points[start : stop + 1] for start, stop in zip(offsets, offsets[1:]))


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct n-grams and their counts. An n-gram may start or end with a space but not span one."""
    partial_counts = []
    for start in range(0, len(code_points), CHUNK_SIZE):
        chunk = code_points[start : start + CHUNK_SIZE + LONGEST_GRAM - 1].astype(
            np.int64
        )
        is_letter = chunk != SPACE_CODE_POINT
        bigrams = chunk[:-1] << CODE_POINT_BITS | chunk[1:]
        trigrams = bigrams[:-1] << CODE_POINT_BITS | chunk[2:]
        candidates = [
            (chunk, is_letter),
            (bigrams, is_letter[:-1] | is_letter[1:]),
            (trigrams, is_letter[1:-1]),
        ]
        ngrams = np.concatenate(
            [
                np.sort(values[:CHUNK_SIZE][mask[:CHUNK_SIZE]])
                for values, mask in candidates
            ]
        )
        run_starts = np.flatnonzero(mark_run_starts(ngrams))
        partial_counts.append(
            (
                ngrams[run_starts],
                np.append(run_starts[1:], len(ngrams))[: len(run_starts)] - run_starts,
            )
        )
    return _merge_counts(partial_counts)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    if len(partial_counts) == 1:
        return partial_counts[0]
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams, counts = _merge_counts(
                [
                    _count_ngrams(_to_code_points(chunk)[0])
                    for chunk in iter_text_chunks(texts)
                ]
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )
