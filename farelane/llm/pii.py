"""PII detection and masking using weak supervision, with all text processing in the JVM.

Patterns generate candidate spans, and regex, gazetteer and context labeling functions vote on each.
Expectation-maximisation estimates each function's reliability from vote agreement across the
corpus, and the combined labels train the final classifier. Each document is processed within its
own row, so detection requires no shuffle of the text.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from farelane.llm.corpus import repartition_if_small, text_or_empty
from farelane.llm.expressions import let, prefix_scan, slices, span
from farelane.llm.pii_kinds import (
    DIGIT_PATTERN,
    FAMILY_NAMES,
    IMPERSONAL_CUES,
    ENTITY_TYPES,
    EntityType,
    regex_alternation,
)
from farelane.llm.weak_supervision import (
    estimate_reliabilities,
    logit,
    train_classifier,
)

PII_THRESHOLD = 0.75
CONTEXT_CHARS = 40

LABELING_FUNCTIONS = (
    "usual_form",
    "check",
    "filler",
    "listed",
    "family_name",
    "cue",
    "impersonal_cue",
    "glued",
)
# Shape features of a value, used by the classifier alongside its entity type and votes.
SHAPE_PATTERNS = {
    "digits": "[0-9]",
    "capitals": r"\p{Lu}",
    "parts": "[ ./-]",
    "long": "^.{16}",
}

# Allow up to two short words between a cue and its value, as in "card number is".
_CUE_GAP_PATTERN = r"""(?:[ :="'.#]++\p{L}{1,7}+){0,2}[ :="'.#]*+$"""


@dataclass(frozen=True)
class SpanClassifier:
    """Labeling function reliabilities, and logistic weights for votes, shapes and entity types."""

    reliabilities: dict[str, float]
    weights: dict[str, float]
    kind_weights: list[float]

    @classmethod
    def fit(cls, docs: DataFrame) -> SpanClassifier:
        """Fit on all candidates in `docs`; with none, fall back to the labeling function priors.

        Only distinct combinations of entity type, votes and shapes are collected, with their counts.
        """
        feature_cols = [*LABELING_FUNCTIONS, *SHAPE_PATTERNS]
        candidates = repartition_if_small(docs).select(
            inline(_find_candidates(text_or_empty()))
        )
        count_rows = sorted(candidates.groupBy("kind", *feature_cols).count().collect())
        table = np.array(count_rows, np.int64).reshape(-1, len(feature_cols) + 2)
        type_ids, votes, shapes, counts = np.split(
            table, [1, 1 + len(LABELING_FUNCTIONS), -1], axis=1
        )
        features = np.hstack([shapes, type_ids == np.arange(len(ENTITY_TYPES))])
        reliability = estimate_reliabilities(votes, counts.ravel())
        weights = (
            train_classifier(votes, features, counts.ravel(), reliability)
            .round(6)
            .tolist()
        )
        return cls(
            dict(zip(LABELING_FUNCTIONS, reliability.tolist())),
            dict(zip(feature_cols, weights)),
            weights[len(feature_cols) :],
        )

    def spans(self, text: Column, threshold: float = PII_THRESHOLD) -> Column:
        """Return a text's PII spans as (start, end, kind, base), ordered by start and entity type.

        Base spans are always kept and may overlap. Other spans need a probability of at least
        `threshold`, and are dropped if contained in an earlier span. A base entity type match that
        fails validation is never reported; it is only used as a negative example during fitting.
        """

        def is_accepted(candidate: Column) -> Column:
            terms = [candidate[name] * weight for name, weight in self.weights.items()]
            prior = get(lit(self.kind_weights), candidate["kind"])
            meets_threshold = sum(terms, prior) >= float(logit(threshold))
            return when(_is_base_entity_type(candidate), candidate["base"]).otherwise(
                meets_threshold
            )

        def to_output_span(candidate: Column, prev_max_end: Column) -> Column:
            type_name = get(
                lit([entity_type.name for entity_type in ENTITY_TYPES]),
                candidate["kind"],
            )
            pii_span = span(candidate["start"], candidate["end"]).withField(
                "kind", type_name
            )
            should_keep = candidate["base"] | (candidate["end"] > prev_max_end)
            return when(should_keep, pii_span.withField("base", candidate["base"]))

        accepted = sort_array(F.filter(_find_candidates(text), is_accepted))
        return let(
            accepted,
            lambda spans: array_compact(
                zip_with(spans, _running_max_end(spans), to_output_span)
            ),
        )


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = PII_THRESHOLD,
) -> DataFrame:
    """Add a `spans` column from `SpanClassifier.spans` to every row, including duplicates.

    Offsets are in code points. If no classifier is given, one is fitted on `docs`. Null and empty
    texts have no spans.
    """
    classifier = classifier or SpanClassifier.fit(docs)
    return repartition_if_small(docs).withColumn(
        "spans", classifier.spans(text_or_empty(), threshold)
    )


def mask_pii(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = PII_THRESHOLD,
) -> DataFrame:
    """Replace each PII span in `text` with its entity type, such as [EMAIL], keeping all rows.

    Overlapping spans are merged into one mask with the first span's type. Texts without spans,
    including nulls, are left unchanged.
    """
    classifier = classifier or SpanClassifier.fit(docs)
    text = col("text").cast("string")
    masked = let(
        classifier.spans(text_or_empty(), threshold),
        lambda spans: when(size(spans) > 0, _mask_spans(text, spans)).otherwise(text),
    )
    return repartition_if_small(docs).withColumn("text", masked)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans before each span, then the overall maximum."""
    return prefix_scan(array_prepend(spans["end"], 0), greatest)


def _mask_spans(text: Column, spans: Column) -> Column:
    def get_preceding_gap(found: Column, prev_max_end: Column) -> Column:
        return span(prev_max_end, coalesce(found["start"], length(text)))

    def format_mask(found: Column, prev_max_end: Column) -> Column:
        return when(
            found["start"] >= prev_max_end, format_string("[%s]", upper(found["kind"]))
        )

    def build_masked_text(max_ends: Column) -> Column:
        gaps = slices(text, zip_with(spans, max_ends, get_preceding_gap))
        masks = zip_with(spans, max_ends, format_mask)
        return array_join(zip_with(gaps, masks, lambda a, b: concat_ws("", a, b)), "")

    return let(_running_max_end(spans), build_masked_text)


def _find_candidates(text: Column) -> Column:
    """Return the matches for all `ENTITY_TYPES`, with their offsets, votes and shape features."""

    def find_all_matches(has_digit: Column) -> Column:
        matches_by_type = [
            when(
                (
                    has_digit
                    if entity_type.needs == DIGIT_PATTERN
                    else text.contains(entity_type.needs)
                ),
                _matches_and_gaps(text, type_id, entity_type),
            )
            for type_id, entity_type in enumerate(ENTITY_TYPES)
        ]
        return flatten(
            transform(array_compact(array(*matches_by_type)), _add_match_offsets)
        )

    return transform(
        let(text.rlike(DIGIT_PATTERN), find_all_matches), _add_votes_and_shapes
    )


def _matches_and_gaps(text: Column, type_id: int, entity_type: EntityType) -> Column:
    """Return a type's leftmost non-overlapping matches and the text around them; null if none."""

    def add_gaps(values: Column) -> Column:
        gaps = split(text, entity_type.pattern)
        matches = struct(
            lit(type_id).alias("kind"), values.alias("values"), gaps.alias("gaps")
        )
        return when(size(values) > 0, matches)

    return let(regexp_extract_all(text, lit(entity_type.pattern), 0), add_gaps)


def _add_match_offsets(found: Column) -> Column:
    """Derive match offsets from cumulative lengths, since Spark returns only the matched text."""
    values, gaps = found["values"], found["gaps"]
    lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
    return transform(
        prefix_scan(lengths, operator.add),
        lambda end, i: struct(
            end.alias("end"),
            found["kind"].alias("kind"),
            values[i].alias("value"),
            substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
            substring(gaps[i + 1], 1, 2).alias("after"),
        ),
    )


def _is_base_entity_type(match: Column) -> Column:
    return match["kind"].isin(
        [
            type_id
            for type_id, entity_type in enumerate(ENTITY_TYPES)
            if entity_type.base
        ]
    )


def _to_vote(label: Column) -> Column:
    return coalesce(2 * label.cast("int") - 1, lit(0))


def _add_votes_and_shapes(match: Column) -> Column:
    """Annotate a match with its `LABELING_FUNCTIONS` votes and `SHAPE_PATTERNS` features."""
    value = match["value"]

    def dispatch_by_type(build_expr: Callable[[EntityType], Column | None]) -> Column:
        """Build a CASE expression on entity type; null for types where `build_expr` returns None."""
        exprs = [
            (type_id, build_expr(entity_type))
            for type_id, entity_type in enumerate(ENTITY_TYPES)
        ]
        cases = [
            (match["kind"] == type_id, expr)
            for type_id, expr in exprs
            if expr is not None
        ]
        return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))

    def to_label(entity_type: EntityType, name: str, found: Column) -> Column:
        return found if entity_type.expects == name else when(found, True)

    def is_preceded_by(cues: str) -> Column:
        return match["before"].rlike(
            rf"(?iu)(?<!\p{{L}}){regex_alternation(cues)}{_CUE_GAP_PATTERN}"
        )

    is_placeholder = value.rlike(r"(\w)\1{5}|1234567|(?i:xxxx)|^(\p{L}+) \2\b")
    is_partial_token = match["before"].rlike(r"[\p{L}\p{N}]\z") | match["after"].rlike(
        r"^(?:\w|[.-]\d)"
    )
    has_family_name = value.rlike(f"(?iu) {regex_alternation(FAMILY_NAMES)}$")
    labels = {
        "usual_form": dispatch_by_type(
            lambda t: t.usual_form and value.rlike(t.usual_form)
        ),
        "check": dispatch_by_type(lambda t: t.check and t.check(value)),
        "filler": when(is_placeholder, False),
        "listed": dispatch_by_type(
            lambda t: t.listed and to_label(t, "listed", value.rlike(t.listed))
        ),
        "family_name": when(has_family_name, True),
        "cue": dispatch_by_type(
            lambda t: t.cue and to_label(t, "cue", is_preceded_by(t.cue))
        ),
        "impersonal_cue": when(is_preceded_by(IMPERSONAL_CUES), False),
        "glued": when(is_partial_token, False),
    }
    return struct(
        (match["end"] - length(value)).alias("start"),
        match["kind"].alias("kind"),
        match["end"].alias("end"),
        (_is_base_entity_type(match) & coalesce(labels["check"], lit(True))).alias(
            "base"
        ),
        *[_to_vote(labels[name]).alias(name) for name in LABELING_FUNCTIONS],
        *[
            value.rlike(pattern).cast("int").alias(name)
            for name, pattern in SHAPE_PATTERNS.items()
        ],
    )
