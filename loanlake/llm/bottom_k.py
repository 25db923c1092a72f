"""Bottom-k MinHash sketches of word shingles, and near-duplicate detection within a tile of texts.

A sketch holds a text's ``k`` smallest shingle hashes under a single hash function. The ``k``
smallest values across two sketches are a uniform sample of the union of the two sets, so the
fraction present in both estimates the Jaccard similarity (Broder, 1997).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from loanlake.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    sizes_to_parent_indices,
    concat_ranges,
    records,
    is_run_start,
)
from loanlake.llm.words import (
    NON_WHITESPACE_CLASSES,
    hash_words,
    splitmix64,
    factorize_rows,
    split_words,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch settings for near-duplicate detection.

    Each text is split on ASCII whitespace, ASCII-lowercased and represented as a set of shingles
    of ``shingle_words`` words; a shorter text is a single shingle. Two texts are linked if their
    Jaccard similarity is at least ``threshold``. Sketches of ``sketch_size`` values have a false
    negative probability below ``miss_probability`` and never introduce false positives.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_probability: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                f"threshold must lie in (0, 1] and shingles need a word: {self}"
            )
        if self.least_shared() < 1:
            raise ValueError(f"the sketch is too small for so low a threshold: {self}")

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as an integer ratio to avoid rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def least_shared(self) -> int:
        """Return the overlap required in a full union sketch, given ``miss_probability``."""
        k, p = self.sketch_size, self.threshold
        pmf = (
            math.comb(k, hits) * p**hits * (1 - p) ** (k - hits)
            for hits in range(k + 1)
        )
        return sum(cdf <= self.miss_probability for cdf in accumulate(pmf))


@dataclass(frozen=True)
class _SortedSets:
    """Sorted integer sets stored contiguously in a flat array."""

    values: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, counts: np.ndarray) -> _SortedSets:
        values = values.copy()
        set_indices = sizes_to_parent_indices(counts)
        for start, end in pairwise(sizes_to_offsets(counts).tolist()):
            values[start:end].sort()
        distinct_mask = is_run_start(values) | is_run_start(set_indices)
        sizes = np.bincount(set_indices[distinct_mask], minlength=len(counts))
        return cls(values[distinct_mask], sizes, sizes_to_offsets(sizes)[:-1])

    def smallest(self, limit: int | None) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes if limit is None else np.minimum(self.sizes, limit)
        return sizes, self.values[concat_ranges(self.starts, sizes)]

    def members(self, set_indices: np.ndarray | list[int]) -> np.ndarray:
        return self.values[
            concat_ranges(self.starts[set_indices], self.sizes[set_indices])
        ]


class _Shingles:
    """Word shingles for a batch of texts, as sets of hashes or collision-free IDs."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = split_words(texts, NON_WHITESPACE_CLASSES, fold_case=True)
        self._vocabulary = words.vocabulary
        self._rows, self._counts = words.shingles(shingle_words)

    def hashed(self) -> _SortedSets:
        word_hashes = np.append(hash_words(self._vocabulary), np.uint64(0))
        hashes = np.zeros(len(self._rows), np.uint64)
        for word_ids in self._rows.T:
            hashes = splitmix64(hashes + word_hashes[word_ids])
        return _SortedSets.of(hashes.view(np.int64), self._counts)

    def exact(self) -> _SortedSets:
        return _SortedSets.of(factorize_rows(self._rows), self._counts)


def compute_sketches(texts: pa.Array, shingle_words: int, k: int | None) -> pa.Array:
    """Return each text's ``n_shingles`` and bottom-k ``sketch`` (all hashes if ``k`` is None)."""
    hashes = _Shingles(texts, shingle_words).hashed()
    return records(n_shingles=hashes.sizes, sketch=to_list_array(*hashes.smallest(k)))


class TileLinker:
    """Links near-duplicate texts within a tile of one or two blocks.

    Each text's ``label`` identifies its current connected component. Texts that share a label,
    initially or after a merge, are not compared, so a tile of near duplicates needs only one
    comparison per text. The output has at most one edge per label.
    """

    def __init__(self, config: SimilarityConfig):
        self._width = config.shingle_words
        self._k = config.sketch_size
        self._part, self._whole = config.ratio()
        self._least_shared = config.least_shared()

    def links(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        input_labels = tile["label"].to_numpy()
        blocks = tile["block"].to_numpy()
        labels = input_labels.copy()
        if labels.min() < labels.max():
            shingles = _Shingles(tile["text"].combine_chunks(), self._width)
            self._merge_labels(
                labels, shingles, second_block=blocks.searchsorted(blocks[-1])
            )
        old_labels, first_indices = np.unique(input_labels, return_index=True)
        is_merged = old_labels != labels[first_indices]
        return pa.table(
            {"a": old_labels[is_merged], "b": labels[first_indices][is_merged]}
        )

    def _merge_labels(
        self, labels: np.ndarray, shingles: _Shingles, second_block: int
    ) -> None:
        sketches = _SketchMatrix(shingles.hashed(), self._k)
        sets = None
        for row in range(second_block or len(labels) - 1):
            start = max(second_block, row + 1)
            candidates = start + np.flatnonzero(labels[start:] != labels[row])
            if len(candidates):
                candidates = candidates[
                    self._estimate_passes(sketches, row, candidates)
                ]
            if len(candidates):
                sets = sets or shingles.exact()
                linked_labels = np.append(
                    labels[candidates[self._verified(sets, row, candidates)]],
                    labels[row],
                )
                labels[np.isin(labels, linked_labels)] = linked_labels.min()

    def _estimate_passes(
        self, sketches: _SketchMatrix, row: int, candidates: np.ndarray
    ):
        """Flag candidates by sketch overlap. Unions below ``k`` are exact and need no margin."""
        shared_counts, union_sizes = sketches.union_sketches(row, candidates)
        meets_threshold = shared_counts * self._whole >= union_sizes * self._part
        return np.where(
            union_sizes < self._k, meets_threshold, shared_counts >= self._least_shared
        )

    def _verified(
        self, sets: _SortedSets, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        in_query_set = np.zeros(len(sets.values), bool)
        in_query_set[sets.members([row])] = True
        starts = sizes_to_offsets(sets.sizes[candidates])[:-1]
        intersection_sizes = np.add.reduceat(
            in_query_set[sets.members(candidates)], starts, dtype=np.int64
        )
        union_sizes = sets.sizes[row] + sets.sizes[candidates] - intersection_sizes
        return intersection_sizes * self._whole >= union_sizes * self._part


class _SketchMatrix:
    """A zero-padded matrix with one sketch per row, storing hashes as 1-based dense ranks."""

    def __init__(self, hashes: _SortedSets, k: int):
        self._k = k
        self._sizes, values = hashes.smallest(k)
        self._rows = np.zeros((len(self._sizes), k), np.int64)
        dense_ranks = np.unique(values, return_inverse=True)[1] + 1
        self._rows[np.arange(k) < self._sizes[:, None]] = dense_ranks

    def union_sketches(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the overlap and size of the union sketch of ``row`` with each candidate."""
        size = self._sizes[row]
        query_ranks = np.zeros(self._rows.size + 1, np.int32)
        query_ranks[self._rows[row, :size]] = np.arange(1, size + 1)
        ranks = query_ranks[self._rows[candidates]]
        overlap = np.cumsum(ranks > 0, axis=1, dtype=np.int32)
        union_ranks = ranks + np.arange(1, self._k + 1, dtype=np.int32) - overlap
        shared_counts = np.count_nonzero((ranks > 0) & (union_ranks <= self._k), axis=1)
        return shared_counts, np.minimum(
            size + self._sizes[candidates] - overlap[:, -1], self._k
        )
