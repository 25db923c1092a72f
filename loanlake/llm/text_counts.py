"""Word, symbol and repetition counts used by document-level quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanlake.llm.batches import (
    to_bytes_and_offsets,
    sizes_to_parent_indices,
    records,
    make_text_udf,
)
from loanlake.llm.columns import sanitized_text, with_struct_fields
from loanlake.llm.words import (
    NON_WHITESPACE_CLASSES,
    Words,
    factorize_rows,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_STARTS_WORD_CHARACTER = bytes(
    NON_WHITESPACE_CLASSES[byte] and byte >> 6 != 0b10 for byte in range(256)
)
_LINE_BYTE_CLASSES = bytes(byte != ord("\n") for byte in range(256))


def with_text_counts(docs: DataFrame, *, window: int = 5) -> DataFrame:
    """Add exact counts over the full ``text``, replacing existing columns with the same names.

    * ``n_words``: words delimited by ASCII whitespace; ``word_chars``: code points in those words.
    * ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a shingle of ``window`` words that repeats in the text.

    Rows are processed independently, including duplicates. All counts are 0 for null or empty text.
    """
    count_udf = make_text_udf(
        lambda chunks: (_compute_text_counts(texts, window) for texts in chunks),
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )
    return with_struct_fields(docs, count_udf(sanitized_text()))


def _compute_text_counts(texts: pa.Array, window: int) -> pa.Array:
    words = split_words(texts, NON_WHITESPACE_CLASSES)
    return records(
        n_words=words.counts,
        word_chars=_count_matching_bytes(texts, _STARTS_WORD_CHARACTER),
        n_symbols=_count_matching_bytes(texts, _IS_SYMBOL),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(words, window),
    )


def _count_matching_bytes(texts: pa.Array, lookup_table: bytes) -> np.ndarray:
    data, offsets = to_bytes_and_offsets(texts)
    match_positions = np.flatnonzero(np.frombuffer(data.translate(lookup_table), bool))
    return np.diff(np.searchsorted(match_positions, offsets))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = split_words(texts, _LINE_BYTE_CLASSES)
    has_word = pc.match_substring_regex(lines.vocabulary, r"[^\x20\x09-\x0D]")
    is_duplicate = has_word.to_numpy(zero_copy_only=False)[lines.ids]
    text_indices = sizes_to_parent_indices(lines.counts)
    is_duplicate[
        np.unique(text_indices * len(lines.vocabulary) + lines.ids, return_index=True)[
            1
        ]
    ] = False
    return np.bincount(text_indices[is_duplicate], minlength=len(texts))


def _count_repeated_words(words: Words, window: int) -> np.ndarray:
    shingles, shingle_counts = words.shingles(window)
    text_indices = sizes_to_parent_indices(shingle_counts)
    shingle_ids = factorize_rows(
        np.column_stack([text_indices.astype(np.int32), shingles])
    )
    repeated = np.flatnonzero(np.bincount(shingle_ids)[shingle_ids] > 1)
    # Offset each text by one window so that shingles from adjacent texts never appear to overlap.
    positions = repeated + text_indices[repeated] * window
    newly_covered = np.minimum(np.diff(positions, prepend=-window), window)
    return np.bincount(
        text_indices[repeated], newly_covered, len(shingle_counts)
    ).astype(np.int64)
