"""Parity sketches of sets, used to bound their Jaccard similarity.

Each token is XORed into one position of a sketch. Tokens shared by two sets cancel out, so the
Hamming distance between the sketches is at most the size of the sets' symmetric difference. Sets
are represented as rows of sorted 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from farelane.llm.ragged import (
    RaggedArray,
    mix64,
    counts_to_offsets,
    concat_ranges,
    is_run_start,
)

MIN_BLOCKS = 16
BITS_PER_TOKEN = 8


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity of `shared` / `out_of`, and the bounds derived from it."""

    shared: int
    out_of: int

    @classmethod
    def at_least(cls, threshold: float) -> JaccardThreshold:
        ratio = Fraction(threshold).limit_denominator(10**6)
        if not 0 < ratio <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        return cls(ratio.numerator, ratio.denominator)

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.shared // self.out_of)

    def widest_difference(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference from a similar set of equal or greater size."""
        return smaller_size * (self.out_of - self.shared) // self.shared

    def allowed_difference(self, combined_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which two sets still meet the threshold."""
        return (
            combined_size * (self.out_of - self.shared) // (self.out_of + self.shared)
        )


def pigeonhole_keys(
    sets: RaggedArray, is_rare: np.ndarray, threshold: JaccardThreshold
) -> RaggedArray:
    """Generate join keys for each set such that any two similar sets share at least one key.

    Size band b covers sizes in [2^(b-1), 2^b), and a pair is matched in the band of its smaller
    set. Within a band, every sketch has the same number of 64-bit blocks. If two sets differ in at
    most d tokens, at most d blocks differ. So when blocks are ranked by their own content, the top
    d + 1 of each set have a block in common. Blocks with more `is_rare` tokens rank first, which
    keeps empty blocks and boilerplate out of the join.
    """
    min_band = _band(threshold.smallest_partner(sets.counts))
    max_band = _band(sets.counts)
    bands_per_set = (max_band - min_band + 1) * (sets.counts > 0)
    set_idx = np.repeat(np.arange(len(sets.counts)), bands_per_set)
    band = concat_ranges(min_band, bands_per_set)
    max_size = (1 << band) - 1
    n_blocks = np.maximum(2 * (threshold.widest_difference(max_size) + 1), MIN_BLOCKS)
    n_keys = threshold.widest_difference(np.minimum(sets.counts[set_idx], max_size)) + 1

    sizes = sets.counts[set_idx]
    block_offsets = counts_to_offsets(n_blocks)
    token_idx = concat_ranges(sets.offsets[set_idx], sizes)
    tokens = sets.values[token_idx]
    # The high bits select the block, so each block's tokens are contiguous in sorted order.
    block_idx = (tokens >> 32).view(np.int64) * np.repeat(n_blocks, sizes) >> 32
    block_idx += np.repeat(block_offsets[:-1], sizes)
    run_starts = np.flatnonzero(is_run_start(block_idx))
    parity = np.zeros(block_offsets[-1], np.uint64)
    parity[block_idx[run_starts]] = np.bitwise_xor.reduceat(tokens, run_starts)

    rare_counts = np.bincount(block_idx[is_rare[token_idx]], minlength=len(parity))
    scores = 16 * np.minimum(rare_counts, 15) + np.minimum(
        np.bincount(block_idx, minlength=len(parity)), 15
    )
    sketch_idx = np.repeat(np.arange(len(n_blocks)), n_blocks)
    ranked_blocks = np.sort(
        sketch_idx << 40 | (255 - scores) << 32 | concat_ranges(0, n_blocks)
    )
    position = ranked_blocks[concat_ranges(block_offsets[:-1], n_keys)] & 0xFFFFFFFF
    selected_parity = parity[np.repeat(block_offsets[:-1], n_keys) + position]
    keys = selected_parity ^ mix64(np.repeat(band, n_keys) << 32 | position)
    return RaggedArray(keys, n_keys).joined(bands_per_set)


def compute_bit_sketches(sets: RaggedArray) -> np.ndarray:
    """Return one row of 64-bit words per set, in which each token flips one bit."""
    n_words = int(sets.counts.mean()) * BITS_PER_TOKEN // 64 + 1
    bit_idx = (sets.values % (64 * n_words)).view(np.int64)
    sketches = np.zeros(len(sets.counts) * n_words, np.int64)
    np.bitwise_xor.at(
        sketches, sets.rows * n_words + (bit_idx >> 6), 1 << (bit_idx & 63)
    )
    return sketches.view(np.uint64).reshape(-1, n_words)


class SetComparison:
    """Compares each probe set with each target set; `probes` and `targets` are boolean masks."""

    def __init__(
        self,
        sets: RaggedArray,
        probes: np.ndarray,
        targets: np.ndarray,
        threshold: JaccardThreshold,
    ):
        self._sizes = sets.counts
        self._members = sets.split()
        self._sketches = compute_bit_sketches(sets)
        self._probes = probes
        self._targets = targets
        self._least = threshold

    def merged(self, labels: np.ndarray) -> np.ndarray:
        """Return `labels` with the clusters of similar sets merged under their smallest label.

        Only pairs from different clusters are verified.
        """
        labels = labels.copy()
        for probe, candidates in self._meetings():
            for candidate in self._near(
                probe, candidates[labels[candidates] != labels[probe]]
            ):
                min_label, max_label = sorted((labels[probe], labels[candidate]))
                if min_label != max_label and self._are_similar(probe, candidate):
                    labels[labels == max_label] = min_label
        return labels

    def partners(
        self, weights: np.ndarray, seen_buckets: Sequence[set[int]]
    ) -> np.ndarray:
        """Sum the weights of each set's matches, skipping pairs whose `seen_buckets` overlap."""
        totals = np.zeros(len(weights), np.int64)
        for probe, candidates in self._meetings():
            for candidate in self._near(probe, candidates):
                if seen_buckets[probe].isdisjoint(
                    seen_buckets[candidate]
                ) and self._are_similar(probe, candidate):
                    totals[probe] += weights[candidate]
                    totals[candidate] += weights[probe]
        return totals

    def _meetings(self) -> Iterator[tuple[int, np.ndarray]]:
        remaining_targets = self._targets.copy()
        for probe in np.flatnonzero(self._probes):
            remaining_targets[probe] = False
            yield probe, np.flatnonzero(remaining_targets)

    def _near(self, probe: int, candidates: np.ndarray) -> list[int]:
        """Return the candidates whose sketches pass the Hamming distance filter."""
        differing_bits = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[probe]
        )
        max_distance = self._least.allowed_difference(
            self._sizes[probe] + self._sizes[candidates]
        )
        return candidates[
            differing_bits.sum(axis=1, dtype=np.int64) <= max_distance
        ].tolist()

    def _are_similar(self, left: int, right: int) -> bool:
        tokens = np.concatenate([self._members[left], self._members[right]])
        tokens.sort()
        difference = len(tokens) - 2 * np.count_nonzero(tokens[1:] == tokens[:-1])
        return difference <= self._least.allowed_difference(len(tokens))


def _band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)
