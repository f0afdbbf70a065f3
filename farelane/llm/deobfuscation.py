"""Restore words obfuscated with homoglyphs, inserted separators or repeated characters.

Obfuscation is modelled as a noisy channel. Each observed character can be kept, replaced by a
letter it resembles, or deleted. These candidates form a lattice, and the Viterbi algorithm finds
the path with the lowest combined channel and `CharacterModel` cost. Words with no sign of
obfuscation are passed through.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from farelane.llm.characters import (
    NUM_CONTEXTS,
    SPACE,
    CharacterModel,
    advance_context,
    normalize_texts,
    is_alphanumeric,
    is_latin,
    to_symbols,
)
from farelane.llm.ragged import RaggedArray, to_code_points, concat_ranges, is_run_start

# Maps digits, symbols, and Cyrillic and Greek letters to the Latin letters they can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "і": "i",
    "к": "k",
    "м": "m",
    "о": "o",
    "р": "p",
    "с": "c",
    "ѕ": "s",
    "т": "t",
    "у": "y",
    "х": "x",
    "α": "a",
    "ε": "e",
    "ι": "i",
    "ν": "v",
    "ο": "o",
    "υ": "u",
}
# At the end of a word these are punctuation, not letters.
TRAILING_PUNCTUATION = "!*"
SEPARATORS = " .-_*/~"
# Maximum number of separators between spaced-out letters, as in "w - o - r - d".
MAX_SPACING = 3

# Channel costs, as negative log probabilities. Keeping a character unchanged has zero cost.
LOOK_ALIKE_COST = 1.5
SEPARATOR_COST = 1.0
REPEAT_COST = 2.0
# The exception is a separator between spaced-out letters, which is rarely a real word boundary.
SPACED_BOUNDARY_COST = 4.0
# Double letters also occur in normal words, so flag them only if their model cost exceeds this.
RARE_DOUBLE_LETTER_COST = 6.0

# Longer spans of suspect text are decoded in segments of this length.
MAX_SEGMENT_LENGTH = 64
SEGMENTS_PER_BATCH = 2048

_NO_CHAR = 0xFFFFFFFF
_MAX_LETTERS = max(map(len, HOMOGLYPHS.values()))
_LOOK_ALIKE, _CLOSING, _SEPARATOR = 1, 2, 4


@cache
def _get_channel_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return code point lookup tables of character flags and zero-padded candidate letters."""
    flags = np.zeros(0x110000, np.uint8)
    flags[to_code_points("".join(HOMOGLYPHS))] |= _LOOK_ALIKE
    flags[to_code_points(TRAILING_PUNCTUATION)] |= _CLOSING
    flags[to_code_points(SEPARATORS)] |= _SEPARATOR
    letters = np.zeros((ord(max(HOMOGLYPHS)) + 1, _MAX_LETTERS), np.uint32)
    for homoglyph, candidates in HOMOGLYPHS.items():
        letters[ord(homoglyph), : len(candidates)] = to_code_points(candidates)
    return flags, letters


class Lattice:
    """Candidate decodings of normalised text. The text must end in whitespace."""

    def __init__(self, code_points: np.ndarray):
        self.written = code_points
        self._symbols = to_symbols(code_points)
        flags = _get_channel_tables()[0].take(code_points)
        is_alnum = is_alphanumeric(self._symbols)
        is_homoglyph = flags & _LOOK_ALIKE > 0
        is_punct = flags & _CLOSING > 0
        is_separator = flags & _SEPARATOR > 0
        word_continues = _lead(is_alnum | (is_homoglyph & ~is_punct))
        self._disguised = is_homoglyph & (
            ~is_punct | word_continues | _lag(is_separator & ~is_punct)
        )
        self._letterlike = is_alnum | self._disguised
        between_letters = _lag(self._letterlike) & _lead(self._letterlike)
        is_isolated = (
            self._letterlike & ~_lag(self._letterlike) & ~_lead(self._letterlike)
        )
        self._spacing = _spacing(is_isolated, is_separator)
        self._separates = (is_separator & between_letters) | self._spacing
        self._repeats = self._letterlike & (code_points == _lag(code_points))

    def suspect_stretches(self, model: CharacterModel) -> tuple[np.ndarray, np.ndarray]:
        """Return segment starts and lengths for words that look obfuscated, spaced out or not."""
        latin_mask = is_latin(self._symbols)
        space_mask = self._symbols == SPACE
        is_unusual = self._disguised | self._spacing | (self._separates & ~space_mask)
        is_suspect = is_unusual & (_lag(latin_mask) | _lead(latin_mask))
        is_suspect |= latin_mask & self._repeats & _lag(self._repeats)
        # The model ignores accents, so it can't score doubled accented letters.
        doubled = np.flatnonzero(
            latin_mask & self._repeats & (self.written <= ord("z"))
        )
        is_suspect[doubled] |= (
            model.costs_at(self._symbols, doubled) > RARE_DOUBLE_LETTER_COST
        )

        ends = np.flatnonzero(space_mask & ~self._spacing)
        word_idx = np.unique(np.searchsorted(ends, np.flatnonzero(is_suspect)))
        starts = np.where(word_idx > 0, ends[word_idx - 1] + 1, 0)
        ends = ends[word_idx]
        num_segments = -((starts - ends) // MAX_SEGMENT_LENGTH)
        starts = np.repeat(starts, num_segments) + MAX_SEGMENT_LENGTH * concat_ranges(
            0, num_segments
        )
        return starts, np.minimum(
            np.repeat(ends, num_segments) - starts, MAX_SEGMENT_LENGTH
        )

    def arcs(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidates and their costs, one row per position. Invalid arcs cost infinity."""
        observed = self.written[positions]
        letters = _get_channel_tables()[1][
            np.where(self._disguised[positions], observed, 0)
        ]
        deletion_costs = np.select(
            [self._separates[positions], self._repeats[positions]],
            [SEPARATOR_COST, REPEAT_COST],
            np.inf,
        )
        substitution_costs = np.where(letters > 0, LOOK_ALIKE_COST, np.inf)
        candidates = np.column_stack(
            [observed, np.full_like(observed, _NO_CHAR), letters]
        )
        keep_costs = np.where(self._spacing[positions], SPACED_BOUNDARY_COST, 0.0)
        return candidates, np.column_stack(
            [keep_costs, deletion_costs, substitution_costs]
        )


def restore(texts: pa.Array, model: CharacterModel) -> RaggedArray:
    """Return the most likely decoding of each text as lowercase code points."""
    normalized = normalize_texts(texts)
    lattice = Lattice(normalized.values)
    decoded = normalized.values.copy()
    starts, lengths = lattice.suspect_stretches(model)
    for offset in range(0, len(starts), SEGMENTS_PER_BATCH):
        batch = slice(offset, offset + SEGMENTS_PER_BATCH)
        _viterbi_decode(lattice, model, starts[batch], lengths[batch], decoded)
    decoded[normalized.offsets[1:] - 1] = _NO_CHAR
    return RaggedArray(decoded, normalized.counts).where(decoded != _NO_CHAR)


def _viterbi_decode(
    lattice: Lattice,
    model: CharacterModel,
    starts: np.ndarray,
    lengths: np.ndarray,
    decoded: np.ndarray,
) -> None:
    """Run Viterbi over all segments in lockstep and write the best paths into `decoded`.

    Each step keeps only the lowest-cost path per (segment, model context) state.
    """
    segment = np.arange(len(starts))
    context = np.zeros(len(starts), np.int64)
    cost = np.zeros(len(starts))
    active, backpointers = segment, []
    for step in range(lengths.max()):
        candidates, arc_costs = lattice.arcs(starts[segment[active]] + step)
        path, arc = np.nonzero(np.isfinite(arc_costs))
        parent = active[path]
        candidate = candidates[path, arc]
        segment = segment[parent]
        context = context[parent]
        cost = cost[parent] + arc_costs[path, arc]
        emits_char = candidate != _NO_CHAR
        symbol = to_symbols(candidate[emits_char])
        cost[emits_char] += model.costs[context[emits_char], symbol]
        context[emits_char] = advance_context(context[emits_char], symbol)
        is_final = lengths[segment] == step + 1
        cost[is_final] += model.costs[context[is_final], SPACE]
        context[is_final] = 0

        state = segment * NUM_CONTEXTS + context
        order = np.lexsort((cost, state))
        best = order[is_run_start(state[order])]
        segment = segment[best]
        context = context[best]
        cost = cost[best]
        is_final = is_final[best]
        backpointers.append(
            (
                starts[segment] + step,
                candidate[best],
                parent[best],
                np.flatnonzero(is_final),
            )
        )
        active = np.flatnonzero(~is_final)

    best_paths = active
    for position, candidate, parent, finished in reversed(backpointers):
        best_paths = np.concatenate([best_paths, finished])
        decoded[position[best_paths]] = candidate[best_paths]
        best_paths = parent[best_paths]


def _spacing(is_isolated: np.ndarray, is_separator: np.ndarray) -> np.ndarray:
    """Return a mask of the separators between three or more evenly spaced isolated letters.

    A gap wider than an adjacent gap is a boundary between two spaced-out words and is excluded.
    """
    starts = np.flatnonzero(is_isolated) + 1
    widths = np.diff(starts, append=len(is_isolated) + 1) - 1
    is_gap = widths <= MAX_SPACING
    for offset in range(MAX_SPACING):
        is_gap &= (offset >= widths) | is_separator.take(starts + offset, mode="clip")
    widths[~is_gap] = MAX_SPACING + 1
    is_uniform = is_gap & (widths == np.minimum(_lag(widths), _lead(widths)))
    mask = np.zeros(len(is_isolated), bool)
    mask[concat_ranges(starts[is_uniform], widths[is_uniform])] = True
    return mask


def _lag(values: np.ndarray) -> np.ndarray:
    """Shift right by one. The text's trailing whitespace wraps around to the first position."""
    return np.roll(values, 1)


def _lead(values: np.ndarray) -> np.ndarray:
    return np.roll(values, -1)
