"""A SentencePiece BPE model backed by NumPy lookup tables, for batch encoding and decoding."""

from __future__ import annotations

from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from farelane.llm.merges import MergeTable
from farelane.llm.ragged import (
    RaggedArray,
    to_code_points,
    counts_to_offsets,
    sum_by_row,
)
from farelane.llm.workers import convert_in_batches, iter_batch_slices

SPACE_MARKER = "▁"
LOT_BYTES = 2**21
BATCH_TOKENS = 2**18

_PROBE_TEXT = "  Two  spaces,\ta ﬁligree Ａ and 12\n\U0001f9ff "
# Python's surrogate escapes for undecodable bytes, each of which SentencePiece decodes as U+FFFD.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class PieceModel:
    """A BPE model with byte fallback that adds a leading space and applies no other normalisation.

    Any other kind of model raises ValueError. Internally, `SPACE_MARKER` is stored as a space.
    """

    def __init__(self, path: str):
        self.library = processor = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        self.size = processor.get_piece_size()
        pieces = [
            processor.id_to_piece(i).replace(SPACE_MARKER, " ")
            for i in range(self.size)
        ]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        self._index_merges(vocab)
        self._index_surfaces(vocab)
        if self.encode(pa.array([_PROBE_TEXT])).values.tolist() != processor.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that keeps its input."
            )

    def _index_merges(self, vocab: dict[str, int]) -> None:
        char_ids = {ord(piece): i for piece, i in vocab.items() if len(piece) == 1}
        # A failed lookup returns index -1, which selects the sentinel appended here.
        self._letters, self._letter_ids = pd.Index(char_ids), np.array(
            [*char_ids.values(), -1]
        )
        scores = np.array([self.library.get_score(i) for i in range(self.size)])
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        self._merges = MergeTable(
            {
                (vocab[piece[:split]], vocab[piece[split:]]): (ranks[i], i)
                for piece, i in vocab.items()
                for split in range(1, len(piece))
                if piece[:split] in vocab and piece[split:] in vocab
            }
        )
        self._neighbours = pd.Index(
            sorted(
                {ord(a) << 32 | ord(b) for piece in vocab for a, b in pairwise(piece)}
            )
        )
        if any(" " in piece.lstrip(" ") for piece in vocab):
            raise ValueError("Pieces that span several words are not supported.")

    def _index_surfaces(self, vocab: dict[str, int]) -> None:
        surfaces = [b""] * self.size
        for piece, i in vocab.items():
            surfaces[i] = piece.encode()
        self._opens_with_space = np.array([surface[:1] == b" " for surface in surfaces])
        for byte, i in enumerate(self._byte_ids):
            surfaces[i] = bytes([byte])
        surfaces[self.library.unk_id()] = self.library.decode(
            [self.library.unk_id()]
        ).encode()
        self.surfaces = RaggedArray.of_bytes(pa.array(surfaces))

    def separates(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent code point pairs that occur in no vocabulary piece.

        No merge can cross such a boundary, so the two sides can be encoded independently.
        """
        normalised = np.where(
            code_points == ord(SPACE_MARKER), ord(" "), code_points
        ).astype(np.int64)
        return self._neighbours.get_indexer(normalised[:-1] << 32 | normalised[1:]) < 0

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode texts into token ids. `texts` must not contain nulls."""
        normalised = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARKER, " "), 0, 0, " "
        )
        prefixed = pc.if_else(pc.equal(texts, ""), texts, normalised)
        return convert_in_batches(prefixed, self._encode_lot, LOT_BYTES)

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids. Control ids produce no text; out-of-range ids raise ValueError."""
        if not ((ids.values >= 0) & (ids.values < self.size)).all():
            raise ValueError(f"Ids must lie between 0 and {self.size - 1}.")
        texts, offsets = [], ids.offsets
        for rows in iter_batch_slices(ids.counts, BATCH_TOKENS):
            batch = RaggedArray(
                ids.values[offsets[rows.start] : offsets[rows.stop]], ids.counts[rows]
            )
            texts += self._decode_lot(batch)
        return pa.array(texts, pa.string())

    def _decode_lot(self, ids: RaggedArray) -> list[str]:
        surfaces = RaggedArray.of_bytes(self.surfaces.to_binaries().take(ids.values))
        nonempty_idx = RaggedArray(np.arange(len(ids.values)), ids.counts).where(
            surfaces.counts > 0
        )
        first_idx = nonempty_idx.values[
            nonempty_idx.offsets[:-1][nonempty_idx.counts > 0]
        ]
        prefix_space_idx = first_idx[self._opens_with_space[ids.values[first_idx]]]
        data = np.delete(surfaces.values, surfaces.offsets[prefix_space_idx])
        surfaces.counts[prefix_space_idx] -= 1

        # Bytes on either side of a control id never form one character.
        boundaries = np.union1d(ids.offsets, np.flatnonzero(surfaces.counts == 0))
        segments = (
            RaggedArray(data, surfaces.counts).joined(np.diff(boundaries)).split()
        )
        parts = [_decode_utf8(segment.tobytes()) for segment in segments]
        return [
            "".join(parts[a:b])
            for a, b in pairwise(np.searchsorted(boundaries, ids.offsets))
        ]

    def _encode_lot(self, texts: pa.Array) -> RaggedArray:
        """Split texts before each run of spaces, and encode each distinct word once."""
        text_bytes = RaggedArray.of_bytes(texts)
        is_word_start = text_bytes.values == ord(" ")
        is_word_start[1:] &= text_bytes.values[:-1] != ord(" ")
        is_word_start[text_bytes.offsets[:-1][text_bytes.counts > 0]] = True
        starts = np.flatnonzero(is_word_start)
        words = RaggedArray(
            text_bytes.values, np.diff(starts, append=len(text_bytes.values))
        ).to_binaries()
        words = words.cast(pa.large_string()).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices.to_numpy())
        return ids.joined(np.diff(np.searchsorted(starts, text_bytes.offsets)))

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        code_points = to_code_points(
            RaggedArray.of_bytes(words).values.tobytes().decode()
        )
        lengths = pc.utf8_length(words).to_numpy()
        symbols = self._letter_ids[
            self._letters.get_indexer(code_points.astype(np.int64))
        ]
        run_start_mask = np.ones(len(symbols), bool)
        run_start_mask[1:] = self.separates(code_points)
        run_start_mask[counts_to_offsets(lengths)[:-1]] = True
        keep_mask = self._merges.merge(symbols, run_start_mask)
        ids = self._with_byte_fallback(symbols[keep_mask], code_points[keep_mask])
        return ids.joined(sum_by_row(keep_mask, lengths))

    def _with_byte_fallback(
        self, symbols: np.ndarray, code_points: np.ndarray
    ) -> RaggedArray:
        """Return each symbol's id, or its UTF-8 byte ids if the character is out of vocabulary."""
        is_unknown = symbols < 0
        fallback_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        counts = np.ones(len(symbols), np.int64)
        counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        ids = np.repeat(symbols, counts).astype(np.int32)
        ids[ids < 0] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return RaggedArray(ids, counts)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
