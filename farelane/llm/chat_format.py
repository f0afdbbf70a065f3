"""Render conversations with a chat template and round-trip validation, entirely in the JVM.

    conversation := turn*
    turn         := start role "\\n" text end "\\n"

Roles and texts must not contain special tokens. Each turn is rendered verbatim, parsed back, and
compared with its source. On a mismatch it is rendered again at the next escape level, so only turns
that conflict with the template are modified.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    forall,
    instr,
    length,
    lit,
    raise_error,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from farelane.llm.corpus import text_or_empty
from farelane.llm.expressions import let, prefix_scan, slices, span
from farelane.operators.reuse import with_columns_evaluated_once

VERBATIM, CONTROL_STRINGS, EVERYTHING = ESCAPE_LEVELS = range(3)

_SPECIAL_TOKEN_PATTERN = re.compile(r"<\|\w+\|>")
_AMPERSAND, _OPENING, _LINE_BREAK = ("&", "&amp;"), ("<|", "&lt;|"), ("\n", "&#10;")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and other reserved special tokens, all of the form <|name|>."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        tokens = (self.start, self.end, *self.reserved)
        if len(set(tokens)) < len(tokens) or not all(
            map(_SPECIAL_TOKEN_PATTERN.fullmatch, tokens)
        ):
            raise ValueError("Control strings must differ and have the form <|name|>.")

    def render(self, turn: Column, level: int) -> Column:
        """Render a (role, text) turn at one of the `ESCAPE_LEVELS`."""
        escapes = ([], [_OPENING], [_AMPERSAND, _OPENING])[level]
        role = _replace_all(turn["role"], escapes and [*escapes, _LINE_BREAK])
        text = _replace_all(turn["text"], escapes)
        return concat(lit(self.start), role, lit("\n"), text, lit(f"{self.end}\n"))

    def render_faithfully(self, turn: Column, level: int = VERBATIM) -> Column:
        """Return a (rendered, level) struct for the lowest escape level that round-trips."""

        def accept_or_escalate(rendered: Column) -> Column:
            accepted = struct(rendered.alias("rendered"), lit(level).alias("level"))
            return when(self.parse(rendered) == array(turn), accepted).otherwise(
                self.render_faithfully(turn, level + 1)
                if level < EVERYTHING
                else raise_error(
                    "A fully escaped turn does not parse back to its source."
                )
            )

        return let(self.render(turn, level), accept_or_escalate)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into (role, text) turns, or return null if it is malformed."""

        def parse_turns(parts: Column) -> Column:
            bodies = F.slice(parts, 2, size(parts))
            is_valid = (parts[0] == "") & forall(bodies, self._is_turn)
            return when(is_valid, transform(bodies, self._parse_turn))

        return let(split(formatted, re.escape(self.start)), parse_turns)

    def text_under(self, formatted: Column, spans: Column) -> Column:
        """Extract, unescape and concatenate the given spans of a formatted text."""
        return array_join(transform(slices(formatted, spans), _unescape), "")

    def _is_turn(self, body: Column) -> Column:
        end_pos = instr(body, self.end)
        conditions = [
            body.endswith(f"{self.end}\n"),
            end_pos == length(body) - len(self.end),
            instr(body, "\n") < end_pos,
            *[~body.contains(token) for token in self.reserved],
        ]
        return reduce(operator.and_, conditions)

    def _parse_turn(self, body: Column) -> Column:
        role = substring_index(body, "\n", 1)
        text = substr(substring_index(body, self.end, 1), length(role) + 2)
        return struct(_unescape(role).alias("role"), _unescape(text).alias("text"))


CHATML = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, formatted, loss_spans, n_escaped).

    `loss_spans` are the code point ranges of `formatted` that contain text from `loss_roles`, and
    `n_escaped` counts the turns that needed escaping. Turns are rendered and validated before the
    shuffle. By default each conversation becomes one row, with part 0. For conversations that may
    be too long for one row, `turns_per_part` splits them by turn number into parts that concatenate
    to the full conversation.

    Null roles and texts are treated as empty, and null conv_ids form one conversation. Null turn
    numbers sort last, ties are broken by role and then text, and duplicate rows are preserved.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    source = struct(role.alias("role"), text_or_empty().alias("text"))
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    part = (
        floor(turn_number / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    rendered = with_columns_evaluated_once(
        turns.select(
            "conv_id",
            part.alias("part"),
            turn_number.alias("number"),
            source.alias("source"),
        ),
        result=let(col("source"), lambda turn: template.render_faithfully(turn)),
    )
    # Only escaped turns need their source text as a tiebreaker; the others contain it verbatim.
    original_text = when(col("result.level") > VERBATIM, col("source.text")).alias(
        "altered"
    )
    entry = struct("number", "source.role", original_text, "result.rendered")
    grouped = rendered.groupBy("conv_id", "part").agg(
        collect_list(entry).alias("entries"), count(original_text).alias("n_escaped")
    )
    ordered = with_columns_evaluated_once(
        grouped, turns=_sort_turns(col("entries"), template)
    )
    return ordered.select(
        "conv_id",
        "part",
        array_join("turns.rendered", "").alias("formatted"),
        _compute_loss_spans(col("turns"), template, loss_roles).alias("loss_spans"),
        "n_escaped",
    )


def _sort_turns(entries: Column, template: ChatTemplate) -> Column:
    def to_sort_key(entry: Column) -> Column:
        before_end = substring_index(entry["rendered"], template.end, 1)
        text = coalesce(
            entry["altered"], substr(before_end, instr(before_end, "\n") + 1)
        )
        return struct(
            entry["number"].alias("number"),
            entry["role"].alias("role"),
            text.alias("text"),
            entry["rendered"].alias("rendered"),
        )

    return sort_array(transform(entries, to_sort_key))


def _compute_loss_spans(
    turns: Column, template: ChatTemplate, loss_roles: Sequence[str]
) -> Column:
    def get_loss_span(turn: Column, end: Column) -> Column:
        start = end - length(turn["rendered"]) + instr(turn["rendered"], "\n")
        return when(
            turn["role"].isin(*loss_roles), span(start, end - len(template.end) - 1)
        )

    end_offsets = prefix_scan(
        transform(turns, lambda turn: length(turn["rendered"])), operator.add
    )
    return array_compact(zip_with(turns, end_offsets, get_loss_span))


def _replace_all(text: Column, replacements: Sequence[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _unescape(text: Column) -> Column:
    return _replace_all(
        text, [(new, old) for old, new in (_LINE_BREAK, _OPENING, _AMPERSAND)]
    )
