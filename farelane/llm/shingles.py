"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelane.llm.ragged import (
    RaggedArray,
    sliding_uint64,
    mix64,
    counts_to_offsets,
    concat_ranges,
    is_run_start,
)
from farelane.llm.workers import convert_in_batches

LOT_BYTES = 2**19


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `width`
    words yields one shingle, and a text with no words yields none.
    """
    return convert_in_batches(
        texts, partial(_build_shingle_sets, width=width), LOT_BYTES, cut_long=False
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    word_hashes = convert_in_batches(texts, _hash_words, LOT_BYTES)
    # Zero-pad each text so that a short text still yields one full-width shingle.
    offsets = counts_to_offsets(word_hashes.counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], word_hashes.counts)] = word_hashes.values
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for position in range(width):
        rolling_hashes *= 0x9E3779B97F4A7C15
        rolling_hashes += padded[position : position + len(rolling_hashes)]
    counts = np.maximum(word_hashes.counts - width + 1, word_hashes.counts > 0)
    shingles = RaggedArray(
        mix64(rolling_hashes[concat_ranges(offsets[:-1], counts)]), counts
    )
    for text_shingles in shingles.split():
        text_shingles.sort()
    is_first = is_run_start(shingles.values)
    is_first[shingles.offsets[:-1][counts > 0]] = True
    return shingles.where(is_first)


def _hash_words(texts: pa.Array) -> RaggedArray:
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    utf8 = RaggedArray.of_bytes(padded)
    in_word = (utf8.values != ord(" ")) & (
        (utf8.values < ord("\t")) | (utf8.values > ord("\r"))
    )
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read each word in 8-byte blocks, hashing each with the length remaining from its start.
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(0, block_counts)
    remaining_bytes = np.repeat(lengths, block_counts) - block_offsets
    blocks = sliding_uint64(utf8.values)[
        np.repeat(starts, block_counts) + block_offsets
    ]
    blocks <<= (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
    block_hashes = mix64(mix64(blocks) + remaining_bytes.astype(np.uint64))
    word_hashes = np.add.reduceat(block_hashes, counts_to_offsets(block_counts)[:-1])
    return RaggedArray(word_hashes, np.diff(np.searchsorted(starts, utf8.offsets)))
