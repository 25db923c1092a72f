"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. The search doesn't shuffle the corpus.

Words are sequences of ASCII letters, digits and characters from other scripts. ASCII letters are
lowercased, so matching ignores differences in punctuation, whitespace and case.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.batches import (
    to_bytes_and_offsets,
    to_list_array,
    sizes_to_parent_indices,
    concat_ranges,
    records,
    is_run_start,
    make_text_udf,
)
from loanlake.llm.columns import (
    fingerprint,
    sanitized_text,
    unique_column_name,
    with_struct_fields,
)
from loanlake.llm.suffix_array import END_OF_TEXT, SuffixArray
from loanlake.llm.words import ALPHANUMERIC_CLASSES, split_words
from loanlake.operators.joins import join_lookup
from loanlake.scratch import materialize
from loanlake.session import union_all

_MATCH = "struct<word: long, words: long, start: long, end: long, item_id: string, item_word: long>"
_NO_MATCHES = np.empty((3, 0), np.int64)


@dataclass(frozen=True)
class Decontaminator:
    """Searches documents for verbatim passages from ``benchmark`` (``item_id``, ``text``).

    A match must span at least ``window`` words; shorter items must match in full. Items with no
    words never match. Items are deduplicated, and item IDs are compared as strings.

    The benchmark's size is computed first, then it is sent to the executors in slices of about
    ``slice_bytes``, with one corpus scan per slice. Each shard holds about ``shard_bytes`` of
    whole documents, or a single oversized document.
    """

    benchmark: DataFrame
    window: int = 10
    shard_bytes: int = 2 << 20
    slice_bytes: int = 8 << 20

    def with_matches(self, docs: DataFrame) -> DataFrame:
        """Add or replace columns describing the overlap between ``text`` and the benchmark.

        * ``matches``: all maximal matches (not contained in a longer one from the same item), in
          text order. ``word`` and ``words`` are the word offset and length, ``start`` and ``end``
          are code point offsets, and ``item_id`` and ``item_word`` give the benchmark position.
        * ``n_words`` and ``n_hit``: the total word count and the number of words in any match.
        * ``longest_match`` and ``item_ids``: the maximum length in words and sorted non-null IDs.

        Null text has no words. Matching depends only on the text, so IDs may be null or duplicated.
        """
        result_col = unique_column_name(docs, "_found")
        result_df = with_struct_fields(
            self._searched(docs, result_col), F.col(result_col)
        ).drop(result_col)
        matches = F.col("matches")
        return result_df.withColumn("matches", F.sort_array(matches)).withColumns(
            {
                "n_hit": _count_covered_words(matches),
                "longest_match": F.coalesce(F.array_max(matches["words"]), F.lit(0)),
                "item_ids": F.sort_array(
                    F.array_distinct(F.array_compact(matches["item_id"]))
                ),
            }
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return the rows with no benchmark matches, with all columns unchanged."""
        result_col = unique_column_name(docs, "_found")
        return (
            self._searched(docs, result_col)
            .filter(F.size(F.col(result_col)["matches"]) == 0)
            .drop(result_col)
        )

    def leaked_items(self, docs: DataFrame) -> DataFrame:
        """Return the match count and longest match across all shards for each leaked item."""
        matches_df = self.with_matches(docs).select("doc_id", F.inline("matches"))
        sort_key = F.struct(
            (-F.col("words")).alias("rank"), "doc_id", "start", "end", "words"
        )
        return (
            matches_df.groupBy("item_id")
            .agg(
                F.count("*").alias("n_matches"),
                F.min(sort_key).dropFields("rank").alias("longest"),
            )
            .select("item_id", "n_matches", "longest.*")
        )

    def _searched(self, docs: DataFrame, result_col: str) -> DataFrame:
        """Add ``result_col``, a struct of ``n_words`` and ``matches`` across all slices."""
        first_slice, *remaining_slices = self._slices()
        result_df = docs.withColumn(result_col, self._search(first_slice))
        if not remaining_slices:
            return result_df

        join_key = unique_column_name(docs, "_text_key")
        extra_col = unique_column_name(docs, "_more")

        def find_slice_matches(items: DataFrame) -> DataFrame:
            matches_df = docs.select(
                fingerprint(sanitized_text()), self._search(items)["matches"]
            )
            matches_df = matches_df.toDF(join_key, extra_col).filter(
                F.size(extra_col) > 0
            )
            return materialize(matches_df.dropDuplicates([join_key]), "hits")

        extra_df = (
            union_all(map(find_slice_matches, remaining_slices))
            .groupBy(join_key)
            .agg(F.collect_list(extra_col).alias(extra_col))
        )
        extra_matches = F.coalesce(F.flatten(extra_col), F.array())
        matches = F.concat(F.col(result_col)["matches"], extra_matches)
        return (
            join_lookup(
                result_df.withColumn(join_key, fingerprint(sanitized_text())),
                extra_df,
                join_key,
            )
            .withColumn(result_col, F.col(result_col).withField("matches", matches))
            .drop(join_key, extra_col)
        )

    def _slices(self) -> list[DataFrame]:
        item_id = F.col("item_id").cast("string")
        items = self.benchmark.select(
            item_id, sanitized_text().alias("text")
        ).distinct()
        total_bytes = items.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        num_slices = math.ceil((total_bytes or 1) / self.slice_bytes)
        slice_id = F.pmod(F.xxhash64("item_id", "text"), num_slices)
        return [items.filter(slice_id == i) for i in range(num_slices)]

    def _search(self, items: DataFrame) -> Column:
        table, window = items.toArrow(), self.window

        def search_shards(shards: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_BenchmarkSuffixIndex(table, window).find_in, shards)

        return_type = f"n_words long, matches array<{_MATCH}>"
        return make_text_udf(search_shards, return_type, self.shard_bytes)(
            sanitized_text()
        )


def _count_covered_words(matches: Column) -> Column:
    def make_state(covered: Column, max_end: Column) -> Column:
        return F.struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def merge_match(acc: Column, match: Column) -> Column:
        start = F.greatest(match["word"], acc["reach"])
        end = F.greatest(match["word"] + match["words"], acc["reach"])
        return make_state(acc["covered"] + end - start, end)

    return F.aggregate(matches, make_state(F.lit(0), F.lit(0)), merge_match)["covered"]


class _BenchmarkSuffixIndex:
    """An index of all item suffixes in one benchmark slice."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(
            items["text"].combine_chunks(), ALPHANUMERIC_CLASSES, fold_case=True
        )
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.vocabulary
        self.ids, self.firsts = words.spaced(1)
        self.items = sizes_to_parent_indices(words.counts + 1)
        self.window = window
        self.least_words = np.minimum(words.counts, window)[self.items]

    def find_in(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC_CLASSES, fold_case=True)
        word_ids, text_starts = words.spaced(1)
        vocab_map = (
            pc.index_in(self.vocabulary, words.vocabulary)
            .fill_null(END_OF_TEXT)
            .to_numpy()
        )
        query_ids = np.append(vocab_map, END_OF_TEXT)[self.ids]
        positions, lengths, suffixes = self._maximal_matches(
            SuffixArray(word_ids), query_ids
        )

        text_indices = np.searchsorted(text_starts, positions, "right") - 1
        first_words = positions - text_indices
        item_indices = self.items[suffixes]
        byte_spans = np.stack(
            [words.starts[first_words], words.ends[first_words + lengths - 1]]
        )
        starts, ends = _to_code_point_offsets(texts, text_indices, byte_spans)
        matches = records(
            word=positions - text_starts[text_indices],
            words=lengths,
            start=starts,
            end=ends,
            item_id=self.item_ids.take(item_indices),
            item_word=suffixes - self.firsts[item_indices],
        )
        matches_per_text = to_list_array(
            np.bincount(text_indices, minlength=len(texts)), matches
        )
        return records(n_words=words.counts, matches=matches_per_text)

    def _maximal_matches(
        self, suffix_array: SuffixArray, query_ids: np.ndarray
    ) -> np.ndarray:
        """Return each maximal match's shard position, length and query suffix, by position."""
        matches = np.concatenate(
            [_NO_MATCHES, *self._ended_matches(suffix_array, query_ids)], axis=1
        )
        positions, lengths, suffixes = matches
        starts = self.items[suffixes] * len(suffix_array.order) + positions
        sort_order = np.argsort(starts)
        maximal = sort_order[
            is_run_start(np.maximum.accumulate((starts + lengths)[sort_order]))
        ]
        return matches[:, maximal[np.argsort(positions[maximal])]]

    def _ended_matches(
        self, suffix_array: SuffixArray, query_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each item's matches once per position, when it drops out of the search ranges.

        Ranges are offset per item so that different items never overlap. Suffixes of an item that
        share a prefix have the same range and are deduplicated, keeping the first.
        """
        stride = len(suffix_array.order) + 1
        prev_lows, prev_highs, prev_suffixes = _NO_MATCHES
        for length, suffixes, low, high in suffix_array.search(query_ids, self.window):
            item_offsets = self.items[suffixes] * stride
            ranges = np.stack([item_offsets + low, item_offsets + high, suffixes])
            ranges = ranges[:, self.least_words[suffixes] <= length]
            lows, highs, suffixes = ranges[
                :, np.unique(ranges[0], return_index=True)[1]
            ]

            gap_starts = np.sort(np.append(prev_lows, highs))
            gap_sizes = np.maximum(np.sort(np.append(lows, prev_highs)) - gap_starts, 0)
            if gap_sizes.any():
                ended = concat_ranges(gap_starts, gap_sizes)
                positions = suffix_array.order[ended % stride]
                lengths = np.full(len(ended), length - 1)
                source_suffixes = prev_suffixes[
                    prev_lows.searchsorted(ended, "right") - 1
                ]
                yield np.stack([positions, lengths, source_suffixes])
            prev_lows = lows
            prev_highs = highs
            prev_suffixes = suffixes


def _to_code_point_offsets(
    texts: pa.Array, text_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the concatenated texts to code point offsets within each text."""
    data, text_offsets = to_bytes_and_offsets(texts)
    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 0b10)
    num_continuations = continuations.searchsorted(
        byte_offsets
    ) - continuations.searchsorted(text_offsets[text_indices])
    return byte_offsets - text_offsets[text_indices] - num_continuations
