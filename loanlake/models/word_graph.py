"""Compute the top singular vectors of a sparse document-term matrix by subspace iteration.

The matrix stays distributed, and the term-term Gram matrix is never materialized. Each iteration
collects a few values per hash bucket, of which there are at most :data:`WORD_HASH_BUCKETS`.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_HASH_BUCKETS = 1 << 16
NUM_ITERATIONS = 8
_TEXTS_PER_BATCH = 1000
# Words found in only this fraction of texts get half weight, so outliers can't form a component.
_RARE_WORD_FRACTION = 1e-4


@dataclass(frozen=True)
class _TermMatrixBuilder:
    """Builds document-term rows from the used hash buckets, their IDF weights and scale factors."""

    slots: np.ndarray
    rarity: np.ndarray
    scale: np.ndarray

    def rows(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return COO rows, columns and values, and the square root of each row's total weight."""
        buckets, weights = texts.flatten()
        rows = np.repeat(np.arange(len(texts)), buckets.value_lengths().to_numpy())
        columns = self.slots.searchsorted(buckets.flatten().to_numpy())
        values = weights.flatten().to_numpy() * self.rarity[columns]
        sqrt_sums = np.sqrt(np.bincount(rows, values))
        return rows, columns, values * self.scale[columns] / sqrt_sums[rows], sqrt_sums

    def word_totals(self, texts: pa.Array) -> np.ndarray:
        rows, columns, values, sqrt_sums = self.rows(texts)
        return _sum_by_group(
            columns, (values * sqrt_sums[rows])[:, None], len(self.slots)
        )

    def times(self, texts: pa.Array, directions: np.ndarray) -> np.ndarray:
        rows, columns, values, _ = self.rows(texts)
        return _sum_by_group(rows, values[:, None] * directions[columns], len(texts))

    def there_and_back(self, texts: pa.Array, directions: np.ndarray) -> np.ndarray:
        rows, columns, values, _ = self.rows(texts)
        projected = self.times(texts, directions)
        return _sum_by_group(
            columns, values[:, None] * projected[rows], len(self.slots)
        )


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(groups, column, num_groups) for column in values.T]
    )


def _iter_batches(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts[offset:][:_TEXTS_PER_BATCH]
        for offset in range(0, len(texts), _TEXTS_PER_BATCH)
    )


class WordGraph:
    """A bipartite text-word graph. Each text has non-empty arrays of hash buckets and weights."""

    def __init__(self, texts: DataFrame, slots: Column, weights: Column):
        self._text = F.struct(slots.alias("slots"), weights.alias("weights"))
        self._texts = texts.select(self._text.alias("text"))
        buckets = texts.select(F.explode(slots).alias("slot"))
        bucket_counts = buckets.groupBy("slot").count().toArrow().sort_by("slot")
        doc_freqs = bucket_counts["count"].to_numpy()
        max_freq = doc_freqs.max(initial=1)
        # Downweight words that occur in a single text, since they don't link it to any other.
        idf = np.log1p(max_freq / doc_freqs) * np.where(doc_freqs > 1, 1, 1e-6)
        unscaled = _TermMatrixBuilder(
            bucket_counts["slot"].to_numpy(), idf, np.ones(len(doc_freqs))
        )
        totals = self._sum_over_texts(unscaled.word_totals, len(doc_freqs), 1)[:, 0]
        self._matrix = replace(
            unscaled, scale=(totals + idf * max_freq * _RARE_WORD_FRACTION) ** -0.5
        )

    def principal_directions(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``k`` eigenvalues in [0, 1], descending, and their eigenvector columns."""
        matrix = self._matrix
        num_buckets = len(self._matrix.slots)
        if not num_buckets:
            return np.zeros(0), np.zeros((0, 1))
        subspace = np.random.default_rng(0).normal(
            size=(num_buckets, min(2 * k, num_buckets))
        )
        for _ in range(NUM_ITERATIONS):
            basis = np.linalg.qr(subspace).Q
            gram_product = partial(matrix.there_and_back, directions=basis)
            subspace = self._sum_over_texts(gram_product, *basis.shape)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ subspace)
        return eigenvalues[::-1][:k], (basis @ eigenvectors)[:, ::-1][:, :k]

    def positions(self, directions: np.ndarray) -> Column:
        """Project each text onto ``directions`` and return its L2-normalized embedding."""
        matrix = self._matrix

        def embed_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in (chunk for batch in batches for chunk in _iter_batches(batch)):
                embeddings = matrix.times(texts, directions)
                embeddings /= np.maximum(
                    np.linalg.norm(embeddings, axis=1, keepdims=True), 1e-12
                )
                yield pa.array(embeddings.round(9).tolist())

        return F.arrow_udf(embed_texts, "array<double>")(self._text)

    def _sum_over_texts(
        self, sum_chunk: Callable[[pa.Array], np.ndarray], num_rows: int, num_cols: int
    ) -> np.ndarray:
        sum_cols = [f"sum_{i}" for i in range(num_cols)]

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (chunk for batch in batches for chunk in _iter_batches(batch[0]))
            total = sum(map(sum_chunk, chunks), np.zeros((num_rows, num_cols)))
            yield pa.record_batch([np.arange(num_rows), *total.T], ["slot", *sum_cols])

        schema = ", ".join(["slot long", *(f"{name} double" for name in sum_cols)])
        sums = (
            self._texts.mapInArrow(sum_partition, schema).groupBy("slot").sum(*sum_cols)
        )
        return np.column_stack(sums.toArrow().sort_by("slot").columns[1:])
