"""Scoring toxicity with a bidirectional gated recurrent network.

A word enters the network as two learned vectors: its own, and the sum of the vectors of its
character n-grams, which carries over to unseen spellings. The network reads overlapping windows of
words and pools each by attention. A document is as toxic as its worst window, so an insult on the
last page counts like one on the first.

Labels belong to documents, not windows. Training therefore alternates between finding each
document's worst window and learning from those.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.expressions import ColumnOrName
from tripmill.llm.arrays import (
    TokenizedTexts,
    mark_run_starts,
    iter_text_chunks,
    distinct,
    hash_ngrams,
    lengths_to_offsets,
    to_string_array,
    slice_by_weight,
    concat_ranges,
    release_memory,
    hash_words,
)
from tripmill.llm.columns import text_or_empty, sanitize_utf8
from tripmill.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid

WINDOW, STRIDE = 32, 24
GRAM_LENGTHS, LONGEST_WORD = (4, 6), 200
EMBEDDING, HIDDEN = 8, 8

# One n-gram counts this much of a whole word, so a harmless word that shares one with an insult stays harmless.
NGRAM_WEIGHT = 0.3

# How much is in memory at once.
WINDOWS_AT_ONCE, CHARACTERS_AT_ONCE = 512, 1 << 15

# A word or n-gram is learned if this many training documents have it, and is among the most frequent such.
MIN_DOCUMENTS, MAX_FEATURES = 3, 1 << 17

# Vectors start from how much likelier their word is in toxic documents, as if seen in this many neutral ones too.
PRIOR_DOCUMENTS = 20
# Log ratios up to this are put down to chance. The network would use them to recognise its training documents.
CHANCE_RATIO = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """The network learns from at most ``documents`` texts and ``text_bytes`` bytes for each of the two labels.

    Texts are drawn by a hash and used whole; one that would fill an eighth of those bytes is not drawn.
    The worst windows are found anew in each of ``epochs``, and then ``steps`` batches of them are
    learned from. Inputs are blurred by ``noise``, and the share ``word_dropout`` of words is shown by
    its spelling alone, as an unknown word will be. The share ``label_noise`` of labels may be wrong.
    """

    documents: int = 2_000
    text_bytes: int = 8 << 20
    epochs: int = 3
    steps: int = 80
    batch: int = 64
    rate: float = 0.02
    embedding_rate: float = 0.5
    noise: float = 0.25
    word_dropout: float = 0.25
    label_noise: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class WordFeatures:
    """The features of distinct words: ``whole[i]``, and ``grams[:, offsets[i]:offsets[i + 1]]``, by n-gram length."""

    whole: np.ndarray
    grams: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.LargeStringArray) -> WordFeatures:
        """Hash each word, without case and the punctuation around it, and its n-grams with a space on both sides."""
        bare = pc.ascii_trim(pc.utf8_lower(words), string.punctuation)
        gap = " " * max(GRAM_LENGTHS)
        spaced = f" {gap.join(bare.to_numpy(zero_copy_only=False))}{gap}"
        points = np.frombuffer(spaced.encode("utf-32-le"), np.uint32).astype(np.uint64)
        lengths = pc.utf8_length(bare).to_numpy()
        counts = np.maximum(lengths + 3 - min(GRAM_LENGTHS), 1)
        starts = concat_ranges(lengths_to_offsets(lengths + len(gap))[:-1], counts)
        grams = []
        hashes = np.zeros(len(starts), np.uint64)
        for length in range(1, max(GRAM_LENGTHS) + 1):
            hashes = (hashes + points[starts + (length - 1)]) * np.uint64(
                0x9E3779B97F4A7C15
            )
            if length in GRAM_LENGTHS:
                grams.append(hashes)
        return cls(hash_words(bare), np.array(grams), lengths_to_offsets(counts))

    def __getitem__(self, words: np.ndarray) -> WordFeatures:
        counts = self.offsets[words + 1] - self.offsets[words]
        return WordFeatures(
            self.whole[words],
            self.grams[:, concat_ranges(self.offsets[words], counts)],
            lengths_to_offsets(counts),
        )

    def rows_in(self, known: pd.Index) -> WordFeatures:
        """The same with each hash replaced by its row of the embeddings; -1, the row of zeros, if it has none."""
        grams = known.get_indexer(self.grams.ravel()).reshape(self.grams.shape)
        return WordFeatures(
            known.get_indexer(self.whole).astype(np.int32),
            grams.astype(np.int32),
            self.offsets,
        )

    def features(self) -> np.ndarray:
        return distinct(np.concatenate([self.whole, self.grams.ravel()]))


@dataclass(frozen=True)
class TextWindows:
    """Windows that cover texts: the text of each, where its words start, and how many it has."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def over(cls, words: TokenizedTexts) -> TextWindows:
        """The last window of a text ends with its last word."""
        last = np.maximum(words.lengths - WINDOW, 0)
        counts = np.where(words.lengths > 0, -(-last // STRIDE) + 1, 0)
        owner = np.repeat(np.arange(len(counts)), counts)
        start = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * STRIDE, last[owner]
        )
        return cls(
            owner,
            words.offsets[owner] + start,
            np.minimum(words.lengths, WINDOW)[owner],
        )

    def tokens(
        self, words: TokenizedTexts, which: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Word ids by step and window, and whether a word is really there."""
        steps = np.arange(WINDOW)[:, None]
        present = steps < self.length[which]
        return words.ids[self.start[which] + steps * present], present

    def batches(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(self.owner), WINDOWS_AT_ONCE):
            yield self.tokens(words, slice(start, start + WINDOWS_AT_ONCE))

    def worst(self, values: np.ndarray) -> np.ndarray:
        """The window with the highest value of each text that has words."""
        order = np.lexsort((-values, self.owner))
        return order[mark_run_starts(self.owner[order])]


@dataclass(frozen=True)
class ToxicityModel:
    """``embeddings`` has a row for each hash in ``known``, and a last row of zeros."""

    known: pd.Index
    embeddings: np.ndarray
    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Learn from the documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``; of both labels, 1 counts.

        Other labels and texts without words are left out. Unless both labels remain there is nothing
        to tell apart, and the model scores every text near 0.
        """
        model = cls._fitted(*_sample_training_data(docs, labels, training), training)
        release_memory()
        return model

    @classmethod
    def _fitted(
        cls, texts: pa.LargeStringArray, toxic: np.ndarray, training: TrainingConfig
    ) -> ToxicityModel:
        wanted = _drop_near_duplicates(texts, toxic)
        words = _tokenize(texts.take(wanted))
        toxic = toxic[wanted]
        release_memory()
        random = np.random.default_rng(training.seed)
        weights = init_weights(2 * EMBEDDING, HIDDEN, random)
        if toxic.all() or not toxic.any():
            weights["output"][:], weights["output_bias"][:] = 0, -20
            return cls(
                pd.Index([], np.uint64), np.zeros((1, EMBEDDING), np.float32), weights
            )
        model = cls(*_init_embeddings(words, toxic, random), weights)
        model._train(
            words,
            _lookup_embedding_rows(words.vocabulary, model.known),
            toxic,
            training,
            random,
        )
        return model

    def score(self, text: ColumnOrName) -> Column:
        """From 0 to 1, higher where a toxic label is likelier; 0 for a null or blank text."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        np.zeros(0),
                        *(
                            self._scores(_tokenize(chunk))
                            for chunk in iter_text_chunks(texts)
                        ),
                    ]
                )
            )

        return F.arrow_udf(score_batch, "double")(sanitize_utf8(text))

    def _scores(self, words: TokenizedTexts) -> np.ndarray:
        windows = TextWindows.over(words)
        scores = np.zeros(len(words.lengths))
        np.maximum.at(
            scores,
            windows.owner,
            sigmoid(self._logits(words, windows).astype(np.float64)),
        )
        return scores

    def _logits(self, words: TokenizedTexts, windows: TextWindows) -> np.ndarray:
        vectors = self._word_vectors(words.vocabulary)
        logits = [np.zeros(0, np.float32)]
        for ids, present in windows.batches(words):
            logits.append(
                ForwardPass(
                    self.weights, _gather_inputs(vectors, ids, present), present
                ).logits
            )
        return np.concatenate(logits)

    def _word_vectors(self, vocabulary: pa.LargeStringArray) -> np.ndarray:
        vectors = [
            self._embed(spelling.rows_in(self.known))
            for spelling in _iter_word_features(vocabulary)
        ]
        return np.concatenate([np.zeros((0, 2 * EMBEDDING), np.float32), *vectors])

    def _embed(self, rows: WordFeatures) -> np.ndarray:
        characters = np.add.reduceat(
            self.embeddings.take(rows.grams, axis=0).sum(axis=0), rows.offsets[:-1]
        )
        return np.hstack([self.embeddings[rows.whole], NGRAM_WEIGHT * characters])

    def _train(
        self,
        words: TokenizedTexts,
        rows: WordFeatures,
        toxic: np.ndarray,
        training: TrainingConfig,
        random: np.random.Generator,
    ) -> None:
        windows = TextWindows.over(words)
        optimiser = Adam(self.weights)
        # The untrained network knows nothing, so the first choice follows the starting vectors alone.
        evidence = self._word_vectors(words.vocabulary)[:, [0, EMBEDDING]].sum(axis=1)
        suspicion = np.concatenate(
            [evidence[ids].max(axis=0) for ids, _ in windows.batches(words)]
        )
        labels = np.arange(training.batch) % 2
        for epoch in range(training.epochs):
            worst = windows.worst(self._logits(words, windows) if epoch else suspicion)
            for _ in range(training.steps):
                batch = np.where(
                    labels,
                    *(
                        random.choice(worst[kind], training.batch)
                        for kind in (toxic, ~toxic)
                    ),
                )
                ids, present = windows.tokens(words, batch)
                slowing = 1 - optimiser.steps / (training.epochs * training.steps)
                gradients = self._learn_words(
                    rows, ids, present, labels, training, slowing, random
                )
                optimiser.step(gradients, training.rate * slowing)

    def _learn_words(
        self,
        rows: WordFeatures,
        ids: np.ndarray,
        present: np.ndarray,
        labels: np.ndarray,
        training: TrainingConfig,
        slowing: float,
        random: np.random.Generator,
    ) -> Weights:
        """Move the embeddings of one batch down their gradient, and return that of the network's weights."""
        used, places = np.unique(ids, return_inverse=True)
        rows = rows[used]
        places = places.reshape(ids.shape)
        rate = training.embedding_rate * slowing
        rows.whole[random.random(len(used)) < training.word_dropout] = -1
        vectors = self._embed(rows)
        inputs = _gather_inputs(vectors, places, present)
        run = ForwardPass(
            self.weights,
            inputs + training.noise * random.standard_normal(inputs.shape, np.float32),
            present,
        )
        gradients, by_inputs = run.gradients(
            _loss_gradient(run.logits, labels, training.label_noise)
        )
        by_vector = np.zeros_like(vectors)
        np.add.at(by_vector, places[present], by_inputs.swapaxes(1, 2)[present])
        by_gram = NGRAM_WEIGHT * np.repeat(
            by_vector[:, EMBEDDING:], np.diff(rows.offsets), axis=0
        )
        np.subtract.at(self.embeddings, rows.grams, rate * by_gram)
        np.subtract.at(self.embeddings, rows.whole, rate * by_vector[:, :EMBEDDING])
        self.embeddings[-1] = 0
        return gradients


def _tokenize(texts: pa.LargeStringArray) -> TokenizedTexts:
    """A very long run without spaces is read as several words, so that no single word can exhaust memory."""
    words = TokenizedTexts.of(texts)
    if pc.binary_length(words.vocabulary).to_numpy().max(initial=0) <= LONGEST_WORD:
        return words
    return TokenizedTexts.of(
        pc.replace_substring_regex(
            texts, rf"[^\x20\x09-\x0D]{{{LONGEST_WORD}}}", r"\0 "
        )
    )


def _iter_word_features(vocabulary: pa.LargeStringArray) -> Iterator[WordFeatures]:
    for part in slice_by_weight(
        pc.binary_length(vocabulary).to_numpy() + 1, CHARACTERS_AT_ONCE
    ):
        yield WordFeatures.of(vocabulary[part])


def _lookup_embedding_rows(
    vocabulary: pa.LargeStringArray, known: pd.Index
) -> WordFeatures:
    parts = [spelling.rows_in(known) for spelling in _iter_word_features(vocabulary)]
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(part.offsets) for part in parts])
    )
    return WordFeatures(
        np.hstack([part.whole for part in parts]),
        np.hstack([part.grams for part in parts]),
        offsets,
    )


def _loss_gradient(
    logits: np.ndarray, labels: np.ndarray, label_noise: float
) -> np.ndarray:
    """Of the mean log loss when any label may be wrong. A label that defies all evidence then pulls little."""
    toxic = sigmoid(logits)
    likelihood = label_noise + (1 - 2 * label_noise) * np.where(
        labels, toxic, 1 - toxic
    )
    slope = (1 - 2 * label_noise) * toxic * (1 - toxic) * (1 - 2 * labels)
    return (slope / likelihood / len(labels)).astype(np.float32)


def _gather_inputs(
    vectors: np.ndarray, ids: np.ndarray, present: np.ndarray
) -> np.ndarray:
    gathered = vectors.take(ids, axis=0)
    gathered[~present] = 0
    return gathered.swapaxes(1, 2)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The training texts and their labels, in an order that depends on no partitioning."""
    known = labels.select("doc_id", F.col("toxic").cast("int")).where(
        F.col("toxic").isin(0, 1)
    )
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.join(docs.select("doc_id").distinct(), "doc_id")
    known = known.withColumn("turn", F.xxhash64(F.lit(training.seed), "doc_id"))
    clean, toxic = (
        known.where(F.col("toxic") == label).orderBy("turn").limit(training.documents)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", sanitize_utf8(text_or_empty("text")).alias("text"))
    texts = texts.where(F.octet_length("text") <= training.text_bytes // 8)
    texts = texts.join(F.broadcast(clean.union(toxic)), "doc_id").distinct()
    in_turn = Window.partitionBy("toxic").orderBy("turn", "text")
    bytes_so_far = F.sum(F.octet_length("text")).over(in_turn)
    texts_so_far = F.row_number().over(in_turn)
    fits = (bytes_so_far <= training.text_bytes) & (texts_so_far <= training.documents)
    sample = (
        texts.withColumn("fits", fits)
        .where("fits")
        .select("toxic", "turn", "text")
        .toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    return to_string_array(sample["text"]), sample["toxic"].to_numpy().astype(bool)


def _drop_near_duplicates(texts: pa.LargeStringArray, toxic: np.ndarray) -> np.ndarray:
    """The texts with words, one per label and least hash of three words.

    Copies of a toxic text would make its harmless rare words look toxic too.
    """
    firsts = {}
    for number, hashes in enumerate(
        one
        for chunk in iter_text_chunks(texts)
        for one in _tokenize(chunk).hashes_by_text()
    ):
        if len(hashes):
            firsts.setdefault(
                (toxic[number], hash_ngrams(hashes, min(3, len(hashes))).min()), number
            )
    return np.array(list(firsts.values()), np.int64)


def _init_embeddings(
    words: TokenizedTexts, toxic: np.ndarray, random: np.random.Generator
) -> tuple[pd.Index, np.ndarray]:
    """The features worth learning, and small random vectors whose first value is the feature's log count ratio."""
    features = pd.Index(
        distinct(
            np.concatenate(
                [
                    spelling.features()
                    for spelling in _iter_word_features(words.vocabulary)
                ]
            )
        )
    )
    rows = _lookup_embedding_rows(words.vocabulary, features)
    counts = np.zeros((2, len(features)), np.int32)
    for label, (start, stop) in zip(
        toxic.astype(int), pairwise(words.offsets.tolist())
    ):
        counts[label, rows[distinct(words.ids[start:stop])].features()] += 1
    frequent = np.argsort(-counts.sum(axis=0), kind="stable")[:MAX_FEATURES]
    frequent = frequent[counts.sum(axis=0)[frequent] >= MIN_DOCUMENTS]
    share = counts[1].sum() / counts.sum()
    ratios = (counts[1, frequent] + PRIOR_DOCUMENTS * share) / (
        counts[0, frequent] + PRIOR_DOCUMENTS * (1 - share)
    )
    embeddings = random.normal(0, 0.01, (len(frequent) + 1, EMBEDDING)).astype(
        np.float32
    )
    embeddings[:-1, 0] = np.maximum(
        np.log(ratios) - math.log(share / (1 - share)) - CHANCE_RATIO, 0
    )
    embeddings[-1] = 0
    return features[frequent], embeddings
