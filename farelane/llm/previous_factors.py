"""Detection of repeated fixed-length substrings using suffix arrays.

A window is the substring of that length starting at a given position. Equal windows have the same
minimizer, the smallest hash among their shorter substrings. The corpus suffix array can therefore
be built separately for each minimizer, and skipped for minimizers that occur only once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farelane.llm.ragged import RaggedArray, sliding_uint64, mix64, is_run_start


def find_minimizer_runs(
    texts: RaggedArray, length: int, n_candidates: int
) -> tuple[np.ndarray, ...]:
    """Group windows into runs by minimizer; return each run's hash, text index, start and size.

    A window's minimizer is chosen from `n_candidates` substrings, so a run has at most that many
    windows. The minimizer is at a different offset in each, so no two windows in a run are equal.
    Every text must contain at least one window.
    """
    hashes = _hash_substrings(texts.values, length - n_candidates + 1)
    minimizers = _reduce_sliding_windows(hashes, 1, n_candidates, np.minimum)
    run_start_mask = is_run_start(minimizers)
    run_start_mask[1:] |= (hashes[: len(minimizers)] == minimizers)[:-1]
    offsets = texts.offsets
    past_last_window = offsets[1:] - length + 1
    run_start_mask[offsets[:-1]] = run_start_mask[past_last_window[:-1]] = True

    starts = np.flatnonzero(run_start_mask)
    window_counts = np.diff(starts, append=len(minimizers))
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < past_last_window[text_idx]
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    return (
        minimizers[starts],
        text_idx,
        starts - offsets[text_idx],
        window_counts[in_bounds],
    )


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest previous factor (LPF) length and source for each suffix at `starts`.

    `starts` must be in corpus order, and sources are indexes into it. Factors are capped at
    `length` bytes, and shorter ones count as 0. Among earlier suffixes, the one with the longest
    common prefix (LCP) is the nearest one on either side in the suffix array.
    """
    windows = sliding_window_view(data, length)[starts]
    suffix_array = np.argsort(windows.view(f"V{length}").ravel())
    windows = windows[suffix_array]
    lcp = np.where((windows[1:] == windows[:-1]).all(axis=1), length, 0)

    prev_lcp, prev_sources = _find_previous_smaller(suffix_array, np.append(0, lcp))
    next_lcp, next_sources = _find_previous_smaller(
        suffix_array[::-1], np.append(0, lcp[::-1])
    )
    factors = np.empty_like(suffix_array)
    sources = np.empty_like(suffix_array)
    factors[suffix_array] = np.maximum(prev_lcp, next_lcp[::-1])
    sources[suffix_array] = np.where(
        prev_lcp >= next_lcp[::-1], prev_sources, next_sources[::-1]
    )
    return factors, sources


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's LCP with the previous smaller position, and that position.

    `lcp` initially holds the common prefix length with the preceding entry. It is updated in place
    by vectorised pointer jumping, keeping the minimum along each path.
    """
    pointers = np.arange(len(positions)) - 1
    active = np.flatnonzero(lcp)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        predecessors = pointers[active]
        lcp[active] = np.minimum(lcp[active], lcp[predecessors])
        pointers[active] = pointers[predecessors]
        active = active[lcp[active] > 0]
    return lcp, positions[pointers]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> 29
        mixed += right
        return mixed

    word_bytes = min(length, 8)
    words = sliding_uint64(data)[: len(data) - word_bytes + 1] << 8 * (8 - word_bytes)
    return mix64(_reduce_sliding_windows(words, word_bytes, length, combine_hashes))


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Combine values for sliding windows of `width` into values for windows of `target_width`."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
