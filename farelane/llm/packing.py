"""Online bin packing of tokenised documents into training sequences (sum-of-squares heuristic)."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farelane.llm.corpus import select_id_and_text, repartition_if_small
from farelane.llm.word_tokenizer import WordTokenizer
from farelane.llm.workers import prepare_workers

SEQUENCE_LENGTH = 2048
ID_BYTES = 4
# Documents are never split to fill a gap smaller than this.
MIN_SPLIT_TOKENS = 16
# Total capacity of a task's open windows, and target size of an output batch, both in tokens.
MAX_OPEN_TOKENS = 2**23
BATCH_TOKENS = 2**20

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, end: int | None = None) -> Piece:
        """Return a slice, copied so that a buffered piece doesn't keep its batch in memory."""
        return self._replace(start=self.start + start, ids=self.ids[start:end].copy())


class OpenWindows:
    """The partially filled windows of one task, indexed by fill level."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self._at_level: list[list[list[Piece]]] = [[] for _ in range(window)]

    def best_level(self, size: int) -> int:
        """Return the fill level where adding `size` tokens minimises the sum of squared `counts`.

        Level 0 opens a window. Empty and full windows aren't counted. Ties go to the fuller level.
        """
        max_level = self.window - size
        source_counts = self.counts[: max_level + 1]
        target_counts = self.counts[size:]
        cost_delta = 2 * (target_counts - source_counts) + 2
        cost_delta[0] -= 1
        cost_delta[max_level] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return max_level - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece, and return its window if the window is now full."""
        level = self.best_level(len(piece.ids))
        pieces = self._at_level[level].pop() if level else []
        self.counts[level] -= bool(level)
        pieces.append(piece)
        level += len(piece.ids)
        if level == self.window:
            return pieces
        self._at_level[level].append(pieces)
        self.counts[level] += 1
        return None

    def close(self, min_cut: int) -> Iterator[list[Piece]]:
        """Flush all windows, splitting the emptiest to fill gaps of at least `min_cut` tokens."""
        fullest_first = [
            pieces for level in reversed(self._at_level) for pieces in level
        ]
        for position, pieces in enumerate(fullest_first):
            gap = self.window - sum(len(piece.ids) for piece in pieces)
            while gap >= min_cut and position < len(fullest_first) - 1:
                emptiest = fullest_first[-1]
                moved_piece = emptiest.pop()
                if len(moved_piece.ids) > gap:
                    emptiest.append(moved_piece.part(gap))
                elif not emptiest:
                    fullest_first.pop()
                pieces.append(moved_piece.part(0, gap))
                gap -= len(pieces[-1].ids)
            yield pieces


def pack_online(
    pieces: Iterable[Piece], window: int, min_cut: int
) -> Iterator[list[Piece]]:
    """Yield windows as they fill; flush open ones above `MAX_OPEN_TOKENS` and at end of input."""
    windows = OpenWindows(window)
    for piece in pieces:
        if full_window := windows.place(piece):
            yield full_window
        elif windows.counts.sum() * window > MAX_OPEN_TOKENS:
            yield from windows.close(min_cut)
            windows = OpenWindows(window)
    yield from windows.close(min_cut)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = SEQUENCE_LENGTH,
    min_cut: int = MIN_SPLIT_TOKENS,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most `window` tokens.

    Returns one row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset.

    Each document's token ids end with `end_id`; `ids` stores them as little-endian 32-bit integers.
    A long document fills whole windows, and its remainder is placed like a short document: unsplit,
    using `OpenWindows.best_level`. This keeps windows open at every fill level, so most pieces fit
    exactly. Pieces are split further only to fill open windows when they are flushed; set
    `min_cut=window` to disable this.

    Each task packs its own partition in a deterministic order, so packing needs no shuffle and a
    retried task produces the same sequences. Sequence ids are unique but not consecutive.

    A null or empty text encodes to just `end_id`. Every row is packed regardless of its id,
    including duplicates.
    """
    if min(window, min_cut) < 1:
        raise ValueError("Windows and cuts need at least one token.")
    sc = prepare_workers(docs.sparkSession).sparkContext
    pack_fn = partial(
        _pack_partition,
        sc.broadcast(WordTokenizer(tokenizer_path)),
        end_id,
        window,
        min_cut,
    )
    sorted_docs = repartition_if_small(select_id_and_text(docs)).sortWithinPartitions(
        "doc_id", "text"
    )
    return sorted_docs.mapInArrow(pack_fn, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, window: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return n_tokens, `piece_offsets` (attention boundaries) and padded `ids` per sequence_id.

    A sequence is padded to `window` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("placed")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = aggregate("placed.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(ids, window * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("placed.offset").alias("piece_offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


def _pack_partition(
    tokenizer: Broadcast[WordTokenizer],
    end_id: int,
    window: int,
    min_cut: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer threading by default: Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    windows = pack_online(
        _tokenize_into_pieces(tokenizer.value, end_id, window, batches), window, min_cut
    )
    rows, buffered_tokens = [], 0
    for sequence_id, pieces in enumerate(
        windows, TaskContext.get().partitionId() << 32
    ):
        offset = 0
        for doc_id, doc_tokens, start, ids in pieces:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    ids.tobytes(),
                    doc_tokens,
                    sequence_id,
                    offset,
                )
            )
            offset += len(ids)
        buffered_tokens += offset
        if buffered_tokens >= BATCH_TOKENS:
            yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)
            rows, buffered_tokens = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)


def _tokenize_into_pieces(
    tokenizer: WordTokenizer,
    end_id: int,
    window: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Piece]:
    for batch in batches:
        encoded = tokenizer.encode(batch["text"]).split()
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            document = Piece(
                doc_id, len(ids) + 1, 0, np.append(ids, end_id).astype("<u4")
            )
            for start in range(0, document.doc_tokens, window):
                yield document.part(start, start + window)
