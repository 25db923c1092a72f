"""Tokenize a batch of texts into integer-encoded words and shingles."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from loanlake.llm.batches import (
    sizes_to_offsets,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    concat_ranges,
)

_WHITESPACE_BYTES = frozenset(string.whitespace.encode())
_ALPHANUMERIC_BYTES = frozenset(
    (string.ascii_letters + string.digits).encode()
) | frozenset(range(128, 256))

# Tokenization tables that map each byte to a class. A word is a run of the same nonzero class.
NON_WHITESPACE_CLASSES = bytes(byte not in _WHITESPACE_BYTES for byte in range(256))
ALPHANUMERIC_CLASSES = bytes(byte in _ALPHANUMERIC_BYTES for byte in range(256))
WORD_PUNCT_CLASSES = bytes(
    (byte not in _WHITESPACE_BYTES) + (byte in _ALPHANUMERIC_BYTES)
    for byte in range(256)
)


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts.

    ``ids`` index into ``vocabulary`` and are only valid within this batch. ``counts`` holds the
    word count of each text. ``starts`` and ``ends`` are byte offsets into the concatenated texts.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def spaced(self, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text's IDs with ``padding`` trailing -1s; return the IDs and start offsets."""
        offsets = sizes_to_offsets(self.counts + padding)
        ids = np.full(offsets[-1], -1, np.int32)
        ids[concat_ranges(offsets[:-1], self.counts)] = self.ids
        return ids, offsets[:-1]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of IDs per ``width``-word shingle, and the shingle count of each text.

        A text with fewer words yields one row padded with -1. A text with no words yields none.
        """
        ids, offsets = self.spaced(width)
        shingle_counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return (
            sliding_window_view(ids, width)[concat_ranges(offsets, shingle_counts)],
            shingle_counts,
        )


def split_words(
    texts: pa.Array, byte_classes: bytes, *, fold_case: bool = False
) -> Words:
    """Tokenize non-null texts. ``fold_case`` lowercases ASCII letters only."""
    data, offsets = to_bytes_and_offsets(texts)
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes[boundaries[:-1]] > 0)

    encoded = (
        from_bytes_and_offsets(data.lower() if fold_case else data, boundaries)
        .take(word_runs)
        .dictionary_encode()
    )
    starts = boundaries[word_runs]
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        counts,
        starts,
        boundaries[word_runs + 1],
    )


def factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Assign a zero-based ID to each distinct matrix row. Rows are compared by value, not hash."""
    row_type = pa.binary(rows.shape[1] * rows.itemsize)
    packed = pa.Array.from_buffers(
        row_type, len(rows), [None, pa.py_buffer(rows.tobytes())]
    )
    return packed.dictionary_encode().indices.to_numpy()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit integers with the SplitMix64 output function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, ASCII case-insensitive and deterministic across tasks."""
    data, offsets = to_bytes_and_offsets(vocabulary)
    sizes = np.diff(offsets)
    positional_codes = concat_ranges(np.zeros_like(sizes), sizes) * 256 + np.frombuffer(
        data.lower(), np.uint8
    )
    return splitmix64(
        np.add.reduceat(splitmix64(positional_codes.astype(np.uint64)), offsets[:-1])
    )
