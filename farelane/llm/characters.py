"""Character n-gram language model and the reduced alphabet used to encode text for it."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelane.llm.corpus import select_id_and_text, repartition_if_small
from farelane.llm.ragged import RaggedArray
from farelane.llm.workers import convert_in_batches, prepare_workers

LOT_BYTES = 2**19

# Symbols 1 to 26 are the letters a to z, with or without accents.
SPACE = 0
OTHER_LETTER = 27
DIGIT = 28
PUNCTUATION = 29
SIGN = 30
INVISIBLE = 31
NUM_SYMBOLS = 32
NGRAM_ORDER = 4
NUM_CONTEXTS = NUM_SYMBOLS ** (NGRAM_ORDER - 1)

# Code points at or above this limit are mostly rare ideographs and private-use characters.
_TABLE_SIZE = 0x20000


@cache
def _get_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return tables mapping each code point to its normalized lowercase form and its symbol."""
    normalization_table = np.arange(0x110000, dtype=np.uint32)
    symbol_table = np.full(len(normalization_table), OTHER_LETTER, np.uint8)
    for code_point, character in enumerate(map(chr, range(_TABLE_SIZE))):
        normalized = unicodedata.normalize("NFKC", character).lower()
        normalization_table[code_point] = (
            ord(normalized) if len(normalized) == 1 else code_point
        )
        symbol_table[code_point] = _char_to_symbol(character)
    return normalization_table, symbol_table


def _char_to_symbol(character: str) -> int:
    base = unicodedata.normalize("NFD", character)[0]
    category = unicodedata.category(character)
    if "a" <= base <= "z":
        return ord(base) - ord("a") + 1
    if character.isspace():
        return SPACE
    if character in ".,;:!?":
        return PUNCTUATION
    if category == "Cf":
        return INVISIBLE
    return {"L": OTHER_LETTER, "M": OTHER_LETTER, "N": DIGIT}.get(category[0], SIGN)


def to_symbols(code_points: np.ndarray) -> np.ndarray:
    return _get_lookup_tables()[1].take(code_points)


def is_latin(symbols: np.ndarray) -> np.ndarray:
    return (symbols > SPACE) & (symbols < OTHER_LETTER)


def is_alphanumeric(symbols: np.ndarray) -> np.ndarray:
    return (symbols > SPACE) & (symbols <= DIGIT)


def normalize_texts(texts: pa.Array) -> RaggedArray:
    """Normalize texts to newline-terminated lowercase code points without invisible characters."""
    original = RaggedArray.of_code_points([f"{text}\n" for text in texts.to_pylist()])
    normalized = RaggedArray(
        _get_lookup_tables()[0].take(original.values), original.counts
    )
    is_visible = to_symbols(normalized.values) != INVISIBLE
    return normalized if is_visible.all() else normalized.where(is_visible)


def advance_context(context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Shift `symbol` into the context (last `NGRAM_ORDER` - 1 symbols); reset to 0 on a space."""
    return (context * NUM_SYMBOLS + symbol) % NUM_CONTEXTS * (symbol != SPACE)


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model where `costs[context, symbol]` is -log P(symbol | context)."""

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        """Fit on the full corpus. The alphabet size bounds the counts collected to the driver."""
        prepare_workers(docs.sparkSession)
        texts = repartition_if_small(select_id_and_text(docs)).select("text")
        partial_counts = texts.mapInArrow(_count_ngrams, "gram long, count long")
        ngrams, totals = partial_counts.groupBy("gram").sum("count").toArrow().columns
        counts = np.zeros(NUM_CONTEXTS * NUM_SYMBOLS)
        counts[ngrams.to_numpy()] = totals.to_numpy()
        return cls.of_counts(counts)

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> CharacterModel:
        """Build a model from n-gram counts using interpolated Witten-Bell smoothing."""
        probs = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
        for order in range(1, NGRAM_ORDER + 1):
            freqs = counts.reshape(-1, *[NUM_SYMBOLS] * order).sum(axis=0)
            num_distinct = np.maximum((freqs > 0).sum(axis=-1, keepdims=True), 1)
            probs = (freqs + num_distinct * probs) / (
                freqs.sum(-1, keepdims=True) + num_distinct
            )
        return cls(-np.log(probs).reshape(NUM_CONTEXTS, NUM_SYMBOLS).astype(np.float32))

    def costs_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the costs of the symbols at `positions`. The text must end in whitespace."""
        context = np.zeros(len(positions), np.int64)
        for offset in range(NGRAM_ORDER - 1, 0, -1):
            context = advance_context(
                context, symbols.take(positions - offset, mode="wrap")
            )
        return self.costs[context, symbols[positions]]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_CONTEXTS * NUM_SYMBOLS, np.int64)
    for batch in batches:
        np.add.at(
            counts,
            convert_in_batches(batch["text"], _extract_ngrams, LOT_BYTES).values,
            1,
        )
    ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})


def _extract_ngrams(texts: pa.Array) -> RaggedArray:
    normalized = normalize_texts(texts)
    symbols = to_symbols(normalized.values)
    contexts = np.zeros(len(symbols), np.uint32)
    for _ in range(NGRAM_ORDER - 1):
        contexts[1:] = advance_context(contexts[:-1], symbols[:-1])
    return RaggedArray(contexts * NUM_SYMBOLS + symbols, normalized.counts)
