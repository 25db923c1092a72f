"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Shards train in parallel from the same optimizer state, and Spark averages their updates (iterative
parameter mixing). Only that state, whose size is set by ``hash_bits``, is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.batches import (
    iter_chunks,
    to_bytes_and_offsets,
    sizes_to_parent_indices,
    is_run_start,
    make_text_udf,
)
from loanlake.llm.columns import sanitized_text
from loanlake.llm.words import (
    WORD_PUNCT_CLASSES,
    Words,
    hash_words,
    splitmix64,
    split_words,
)
from loanlake.scratch import materialize

_MAX_BROADCAST_LABELS = 1_000_000
_INTERCEPT = 0

_LOWER, _UPPER, _DIGIT, _PAUSE, _SYMBOL, _LONG, _ECHO = (1 << bit for bit in range(7))


def _byte_shape(byte: int) -> int:
    character = chr(byte)
    if byte >= 128:
        return 0
    if character.isalnum():
        return (
            _LOWER if character.islower() else _UPPER if character.isupper() else _DIGIT
        )
    return _PAUSE if character in ".,;:'\"()-" else _SYMBOL


_BYTE_SHAPES = bytes(map(_byte_shape, range(256)))


@dataclass(frozen=True)
class HashedNgrams:
    """Hashes word n-grams of up to ``order`` words into ``2 ** hash_bits`` features.

    Consecutive punctuation counts as one word. Each n-gram is hashed twice: by its lowercased words
    and by their word shapes (case, digits, symbols, repetition of a recent word), so all-caps and
    repetitive text is detected even for out-of-vocabulary words. Feature values are normalized for
    text length as ``sqrt(feature count / word count)``.
    """

    order: int = 2
    hash_bits: int = 18

    @property
    def size(self) -> int:
        return 1 << self.hash_bits

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature vectors in COO format (rows, features, values), sorted by row."""
        words = split_words(texts, WORD_PUNCT_CLASSES)
        text_indices = sizes_to_parent_indices(words.counts)
        packed_keys = [np.arange(len(texts)) << self.hash_bits | _INTERCEPT]
        for tokens in (
            hash_words(words.vocabulary)[words.ids],
            _compute_word_shapes(words, text_indices),
        ):
            hashes = np.zeros(len(tokens) + 1, np.uint64)
            for offset in range(self.order):
                hashes = splitmix64(hashes[:-1] + tokens[offset:])
                features = np.maximum(hashes >> (64 - self.hash_bits), 1).astype(
                    np.int64
                )
                within_text = text_indices[: len(hashes)] == text_indices[offset:]
                packed_keys.append(
                    (text_indices[offset:] << self.hash_bits | features)[within_text]
                )

        sorted_keys = np.sort(np.concatenate(packed_keys))
        starts = np.flatnonzero(is_run_start(sorted_keys))
        rows = sorted_keys[starts] >> self.hash_bits
        features = sorted_keys[starts] & (self.size - 1)
        values = np.sqrt(
            np.diff(starts, append=len(sorted_keys)) / np.maximum(words.counts, 1)[rows]
        )
        values[features == _INTERCEPT] = 1
        return rows, features, values


def _compute_word_shapes(words: Words, text_indices: np.ndarray) -> np.ndarray:
    data, offsets = to_bytes_and_offsets(words.vocabulary)
    byte_shapes = np.frombuffer(data.translate(_BYTE_SHAPES), np.uint8)
    vocab_shapes = np.bitwise_or.reduceat(byte_shapes, offsets[:-1]) | _LONG * (
        np.diff(offsets) > 1
    )
    shapes = vocab_shapes[words.ids]
    for lag in (1, 2):
        is_repeat = (words.ids[lag:] == words.ids[:-lag]) & (
            text_indices[lag:] == text_indices[:-lag]
        )
        shapes[lag:] |= _ECHO * is_repeat
    return shapes.astype(np.uint64)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularized-leader with per-feature learning rates ``alpha / (beta + sqrt(n))``.

    Each feature's state consists of ``z``, the adjusted sum of gradients, and ``n``, the sum of
    squared gradients. Its weight is exactly 0 while ``|z| <= l1``.
    """

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        label: float,
    ) -> None:
        """Update the state in place with one example."""
        old_z, old_n = z[features], n[features]
        weights = self.weights(old_z, old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = old_n + gradient**2
        z[features] = (
            old_z + gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )
        n[features] = new_n


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A linear model over hashed features. Scores each full text independently, without a shuffle.

    Null or empty texts get the intercept-only score, and duplicate rows get identical scores.
    """

    ngrams: HashedNgrams
    weights: np.ndarray

    def _scores(self, texts: pa.Array) -> pa.Array:
        rows, features, values = self.ngrams.vectors(texts)
        return pa.array(_sigmoid(np.bincount(rows, self.weights[features] * values)))

    def _score(self) -> Column:
        return make_text_udf(lambda chunks: map(self._scores, chunks), "double")(
            sanitized_text()
        )

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that ``text`` has label 1."""
        return docs.withColumn("score", self._score())

    def accepted(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows scoring at least ``threshold``, with all columns unchanged."""
        return docs.filter(self._score() >= threshold)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 20_000,
    ngrams: HashedNgrams = HashedNgrams(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    mixes: int = 3,
    epochs_per_mix: int = 3,
    shard_bytes: int = 8 << 20,
) -> QualityModel:
    """Train a model to predict the binary ``label`` column from ``text``, joining on ``doc_id``.

    Up to ``max_examples`` labelled documents are sampled by ID hash and split into shards of about
    ``shard_bytes`` of text. The model is independent of input partitioning.

    Rows with a null label or ID are ignored, multiple labels for an ID are averaged, and examples
    are deduplicated. With no training examples, every text scores 0.5.
    """
    examples = materialize(
        _sample_training_examples(docs, labels, label, max_examples), "examples"
    )
    total_bytes = examples.agg(F.sum("bytes")).first()[0] or 0
    num_shards = math.ceil(total_bytes / shard_bytes)
    z, n = np.zeros((2, ngrams.size))

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        vectors = list(_iter_sparse_vectors(shard["text"].combine_chunks(), ngrams))
        local_z, local_n = z.copy(), n.copy()
        for _ in range(epochs_per_mix):
            for (features, values), target in zip(vectors, shard["label"].to_pylist()):
                optimizer.learn(local_z, local_n, features, values, target)
        updated = np.flatnonzero(local_z != z)
        return pa.table(
            {
                "feature": updated,
                "z": (local_z - z)[updated],
                "n": (local_n - n)[updated],
            }
        )

    for mix_round in range(mixes if num_shards else 0):
        sharded_df = examples.withColumn(
            "shard", F.pmod(F.xxhash64("draw", F.lit(mix_round)), num_shards)
        )
        deltas_df = sharded_df.groupBy("shard").applyInArrow(
            lambda shard: train_shard(shard), "feature long, z double, n double"
        )
        totals = (
            deltas_df.groupBy("feature")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )
        z[totals["feature"].to_numpy()] += totals["z"].to_numpy() / num_shards
        n[totals["feature"].to_numpy()] += totals["n"].to_numpy() / num_shards
    return QualityModel(ngrams, optimizer.weights(z, n))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.dropna(subset=["doc_id", label])
        .groupBy("doc_id")
        .agg(F.avg(F.col(label).cast("double")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(
            (
                F.broadcast(sampled_labels)
                if max_examples <= _MAX_BROADCAST_LABELS
                else sampled_labels
            ),
            "doc_id",
        )
        .select(
            F.xxhash64("doc_id", "text").alias("draw"),
            sanitized_text().alias("text"),
            "label",
        )
        .dropDuplicates(["draw"])
        .withColumn("bytes", F.octet_length("text") + 100)
    )


def _iter_sparse_vectors(
    texts: pa.Array, ngrams: HashedNgrams
) -> Iterator[tuple[np.ndarray, ...]]:
    for chunk in iter_chunks(texts):
        rows, features, values = ngrams.vectors(chunk)
        for start, end in pairwise(np.searchsorted(rows, np.arange(len(chunk) + 1))):
            yield features[start:end], values[start:end]
