"""A word-level suffix array over one shard, with vectorized search for test suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from loanlake.llm.batches import is_run_start

END_OF_TEXT = -1

SearchStep = tuple[int, np.ndarray, np.ndarray, np.ndarray]


class SuffixArray:
    """A suffix array over word ids. Each text in ``ids`` must end with ``END_OF_TEXT``."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.order = _sort_suffixes(ids)

    def search(self, test_ids: np.ndarray, window: int) -> Iterator[SearchStep]:
        """Binary-search every suffix of ``test_ids``, extending matches by one word per step.

        For each length 1, 2, ..., yield the length, the test suffixes whose prefix of that length
        occurs in the shard, and the range of ``order`` holding each one's occurrences. The last step
        has no matches. ``END_OF_TEXT`` never matches, and ``test_ids`` must end with it.

        Beyond ``window`` words, a suffix is pruned if it occurs only as the tail of the preceding
        suffix. A long match is therefore extended once rather than from each of its words.
        """
        suffixes = np.flatnonzero(test_ids != END_OF_TEXT)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        depth = 0
        while len(suffixes):
            target_ids = test_ids[suffixes + depth]
            prev_counts = high - low
            low = self._first_from(target_ids, depth, low, high)
            high = self._first_from(target_ids + 1, depth, low, high)
            match_counts = np.where(target_ids == END_OF_TEXT, 0, high - low)
            is_active = match_counts > 0
            if depth == window:
                is_active[1:] &= (np.diff(suffixes) > 1) | (
                    match_counts[:-1] < prev_counts[1:]
                )
            suffixes = suffixes[is_active]
            low = low[is_active]
            high = high[is_active]
            depth += 1
            yield depth, suffixes, low, high

    def _first_from(
        self, target_ids: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find each range's lower bound: the first suffix whose word at ``depth`` is >= the target."""
        low, high = low.copy(), high.copy()
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) >> 1
            is_before = self.ids[self.order[middle] + depth] < target_ids[pending]
            low[pending[is_before]] = middle[is_before] + 1
            high[pending[~is_before]] = middle[~is_before]
            pending = pending[low[pending] < high[pending]]
        return low


def _sort_suffixes(ids: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993), re-sorting only ties.

    Each text ends in a unique sentinel that sorts before all words, so comparisons never cross text
    boundaries and duplicate texts need no more iterations than their length requires.
    """
    size = len(ids)
    text_ends = np.flatnonzero(ids == END_OF_TEXT)
    symbols = ids.astype(np.int64) + len(text_ends)
    symbols[text_ends] = np.arange(len(text_ends))

    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols * size + np.append(symbols[1:], 0)
    prefix_length = 2
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied] = order[tied[key_order]]
        is_group_start = is_run_start(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order
