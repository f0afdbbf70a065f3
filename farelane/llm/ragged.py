"""Lists of different lengths as flat NumPy arrays, for vectorised work inside a task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Row i consists of the `counts[i]` values that follow those of the rows before it."""

    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """A null list counts as empty, and null values are left out."""
        values = lists.flatten()
        counts = lists.value_lengths().fill_null(0).to_numpy()
        if values.null_count:
            counts = sum_by_row(
                values.is_valid().to_numpy(zero_copy_only=False), counts
            )
        return cls(values.drop_null().to_numpy(), counts.astype(np.int64))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """The bytes of strings or binaries without nulls, not copied."""
        wide = texts.cast(pa.large_binary())
        _, offsets, data = wide.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            wide.offset : wide.offset + len(wide) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            np.diff(bounds),
        )

    @classmethod
    def of_code_points(cls, texts: Sequence[str]) -> RaggedArray:
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        return cls(to_code_points("".join(texts)), counts)

    @property
    def offsets(self) -> np.ndarray:
        return counts_to_offsets(self.counts)

    @property
    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def where(self, keep: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[keep], sum_by_row(keep, self.counts))

    def take(self, rows: np.ndarray) -> RaggedArray:
        counts = self.counts[rows]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[rows], counts)], counts
        )

    def joined(self, rows_per_group: np.ndarray) -> RaggedArray:
        """One row for each group of consecutive rows."""
        return RaggedArray(self.values, sum_by_row(self.counts, rows_per_group))

    def split(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binaries(self) -> pa.Array:
        """For values that are bytes."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.counts), buffers)

    def to_texts(self) -> pa.Array:
        """For values that are code points."""
        text = self.values.astype("<u4", copy=False).tobytes().decode("utf-32-le")
        parts = [text[start:end] for start, end in pairwise(self.offsets.tolist())]
        return pa.array(parts, pa.string())


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each row starts, followed by where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def sum_by_row(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.diff(counts_to_offsets(values)[counts_to_offsets(counts)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """`arange(start, start + count)` for each start and count, one after the other."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the little-endian word that starts there, with zeros past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit words one to one, with the finaliser of the SplitMix64 generator."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed
