"""Compute token IDs for a `tokenizers` model without running its full pipeline on every word."""

from __future__ import annotations

import json
from functools import cached_property
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from farelane.llm.merges import MergeTable
from farelane.llm.ragged import RaggedArray, is_run_start
from farelane.llm.workers import convert_in_batches

LOT_BYTES = 2**21
BYTES_PER_CALL = 2**15

# A plain word consists of Latin-1 letters, optionally followed by trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_TRAILING_PUNCTUATION = '!"#$%&()*+,./:;=?@{}~'


class WordTokenizer:
    """Encodes text to the same IDs as `tokenizers`, with no special tokens, truncation or padding.

    For a byte-level BPE model that uses an end-of-word suffix, lowercases and drops whitespace,
    each distinct word in a batch is encoded once. Plain words go directly through the BPE merges,
    and the rest fall back to the library. If this fast path disagrees with the library on a probe
    text, whole texts are encoded by the library instead.
    """

    def __init__(self, path: str):
        definition = json.loads(Path(path).read_text("utf-8"))
        self._definition = json.dumps(
            definition | {"truncation": None, "padding": None}
        )
        self._merges = None
        if definition["model"].get("end_of_word_suffix"):
            self._index_merges(definition["model"])
        added = [token["content"] for token in definition["added_tokens"]]
        words = [f"The{letter}re" for letter in _LETTERS]
        words += [
            f"end{punct}"
            for punct in (*_TRAILING_PUNCTUATION, _TRAILING_PUNCTUATION, "...")
        ]
        self._probe = " ".join(
            [" It's  a\ttest\n\nof 12\x0b\x0c\r!", _LETTERS, *added, *words]
        )

    def _index_merges(self, model: dict) -> None:
        ids = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = {
            (ids[a], ids[b]): (rank, ids.get(a + b, -1))
            for rank, (a, b) in enumerate(pairs)
        }
        self._merges = MergeTable(merges)
        # Byte-level BPE maps visible bytes to themselves and the rest to code points from U+0100.
        raw_chars = map(chr, range(0x100))
        remapped = map(chr, count(0x100))
        chars = [
            ch if ch.isprintable() and ch != " " else next(remapped) for ch in raw_chars
        ]
        suffixes = ("", model["end_of_word_suffix"])
        self._byte_ids = np.array(
            [[ids.get(ch + sfx, -1) for ch in chars] for sfx in suffixes]
        )

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def goes_by_word(self) -> bool:
        probe = pa.array([self._probe])
        return self._merges is not None and np.array_equal(
            self._encode_by_word(probe).values, self._ask_library(probe).values
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        if self.goes_by_word:
            return convert_in_batches(texts, self._encode_by_word, LOT_BYTES)
        return self._ask_library(texts)

    def _encode_by_word(self, texts: pa.Array) -> RaggedArray:
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        is_plain = pc.match_substring_regex(
            words.dictionary, f"^[{_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain = self._merge(words.dictionary.filter(is_plain))
        fallback = self._ask_library(words.dictionary.filter(~is_plain))
        encoded = RaggedArray(*map(np.concatenate, zip(plain, fallback)))
        rows = (
            np.where(
                is_plain, is_plain.cumsum(), len(plain.counts) + (~is_plain).cumsum()
            )
            - 1
        )
        return encoded.take(rows[words.indices.to_numpy()]).joined(
            split.value_lengths().to_numpy()
        )

    def _merge(self, plain_words: pa.Array) -> RaggedArray:
        """Apply BPE to letters and punctuation separately, each with an end-of-word suffix."""
        words = RaggedArray.of_bytes(pc.utf8_lower(plain_words))
        is_segment_start = is_run_start(
            np.isin(words.values, list(_TRAILING_PUNCTUATION.encode()))
        )
        is_segment_start[words.offsets[:-1]] = True
        symbols = self._byte_ids[
            np.roll(is_segment_start, -1).view(np.uint8), words.values
        ]
        keep_mask = self._merges.merge(symbols, is_segment_start)
        return RaggedArray(symbols.astype(np.uint32), words.counts).where(keep_mask)

    def _ask_library(self, texts: pa.Array) -> RaggedArray:
        def encode_batch(batch: pa.Array) -> RaggedArray:
            encoded = self._library.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encoded]
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            return RaggedArray(np.fromiter(chain.from_iterable(ids), np.uint32), counts)

        return convert_in_batches(texts, encode_batch, BYTES_PER_CALL, cut_long=False)
