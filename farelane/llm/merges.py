"""Apply byte-pair encoding (BPE) merges to many words in vectorised rounds over flat arrays."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

from farelane.llm.ragged import counts_to_offsets, concat_ranges
from farelane.llm.workers import iter_batch_slices

# Each merge takes one round, so the cost is quadratic in word length. Longer words use a heap.
MAX_ROUND_SYMBOLS = 256
# Symbols per batch, sized so that the arrays stay in the CPU cache between rounds.
BATCH_SYMBOLS = 2**16

_NO_MERGE = 2**30


class MergeTable:
    """BPE merge rules, mapping each pair of token ids to its rank and merged token id.

    Each word repeatedly merges its lowest-rank pair, leftmost first on ties, until no rule applies.
    """

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        self._pairs = pd.Index(
            [left << 32 | right for left, right in merges], dtype=np.int64
        )
        # A failed lookup returns -1, which indexes the sentinel appended here.
        self._ranks, self._ids = np.array([*merges.values(), (_NO_MERGE, -1)]).T.copy()

    def merge(self, symbols: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Merge each pair in place into its left symbol. Return a mask of the remaining symbols."""
        starts = np.flatnonzero(is_word_start)
        sizes = np.diff(starts, append=len(symbols))
        keep_mask = np.ones(len(symbols), bool)
        is_long = sizes > MAX_ROUND_SYMBOLS
        for start, end in zip(starts[is_long], starts[is_long] + sizes[is_long]):
            self._merge_by_queue(symbols[start:end], keep_mask[start:end])
        starts, sizes = starts[~is_long], sizes[~is_long]
        for batch in iter_batch_slices(sizes, BATCH_SYMBOLS):
            self._merge_in_rounds(symbols, keep_mask, starts[batch], sizes[batch])
        return keep_mask

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        keep_mask: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Apply one merge per word in each round, selected by a segmented minimum over the ranks.

        `positions` indexes the remaining symbols of unfinished words, and `pairs` holds the merge
        rule index for each symbol and its successor. Both are compacted after each round.
        """
        positions = concat_ranges(starts, sizes)
        pairs = self._pair(symbols[positions], symbols[np.roll(positions, -1)])
        pairs[np.cumsum(sizes) - 1] = -1
        while len(sizes):
            offsets = counts_to_offsets(sizes)
            priorities = self._ranks[pairs] << 32 | np.arange(len(positions))
            best = np.minimum.reduceat(priorities, offsets[:-1])
            has_merge = best >> 32 < _NO_MERGE
            left = best[has_merge] & 0xFFFFFFFF
            symbols[positions[left]], keep_mask[positions[left + 1]] = (
                self._ids[pairs[left]],
                False,
            )

            pairs[left] = -1
            inner = left[left + 2 < offsets[1:][has_merge]]
            pairs[inner] = self._pair(
                symbols[positions[inner]], symbols[positions[inner + 2]]
            )
            inner = left[left > offsets[:-1][has_merge]]
            pairs[inner - 1] = self._pair(
                symbols[positions[inner - 1]], symbols[positions[inner]]
            )

            is_active = np.repeat(has_merge, sizes)
            is_active[left + 1] = False
            positions = positions[is_active]
            pairs = pairs[is_active]
            sizes = sizes[has_merge] - 1

    def _merge_by_queue(self, symbols: np.ndarray, keep_mask: np.ndarray) -> None:
        """Merge one long word using a priority queue, in the same order as `_merge_in_rounds`."""
        size, heap = len(symbols), []
        prev_idx = list(range(-1, size))
        next_idx = list(range(1, size + 1))

        def lookup_pair(left: int) -> int:
            if left < 0 or next_idx[left] == size or not keep_mask[left]:
                return -1
            key = int(symbols[left]) << 32 | int(symbols[next_idx[left]])
            return self._pairs.get_loc(key) if key in self._pairs else -1

        def push_pair(left: int) -> None:
            if (pair := lookup_pair(left)) >= 0:
                heapq.heappush(heap, (int(self._ranks[pair]), left, pair))

        for left in range(size):
            push_pair(left)
        while heap:
            _, left, pair = heapq.heappop(heap)
            if lookup_pair(left) == pair:
                right = next_idx[left]
                symbols[left], keep_mask[right] = self._ids[pair], False
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_pair(prev_idx[left])
                push_pair(left)
