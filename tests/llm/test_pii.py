"""Tests for PII detection and masking. All names, addresses, numbers and credentials are fake."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from farelane.llm.pii import SpanClassifier, detect_pii, mask_pii
from farelane.llm.queries import personal_data_spans
from farelane.llm.weak_supervision import estimate_reliabilities, train_classifier
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    get_physical_plan,
    runs_python,
    count_row_occurrences,
)
from tests.support import read_table


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}

MASKING_CASES = {
    "🙂 mail a.b@example.com, or 10.0.0.1": "🙂 mail [EMAIL], or [IP]",
    "+1 (212) 555-0147 and 4111 1111 1111 1111": "[PHONE] and [CARD]",
    "4111111111111111@example.com!": "[EMAIL]!",
    "Dear Mary Smith, call 212-555-0147.": "Dear [NAME], call [LOCAL_PHONE].",
    "write to jo [at] example [dot] com": "write to [SPELLED_EMAIL]",
    "ssn 219-09-9999, born on 1980-02-03": "ssn [NATIONAL_ID], born on [BIRTH_DATE]",
    "IBAN DE89 3704 0044 0532 0130 00": "IBAN [IBAN]",
    "she lives at 12 Maple Street now": "she lives at [ADDRESS] now",
    'password = "q7w8e9r0t1y2u3"': 'password = "[CREDENTIAL]"',
}
PII_FREE_TEXTS = [
    "Apache License, Version 2.0, released 2004-01-15 in New York",
    "parcel 4539148803436460 and 9436346619525194",
    "commit 9fceb02d0ae598e95dc970b74767f19372d61af8",
    "order 4539 1488 0343 6460 has 12 Large Boxes, version 1.2.3.400",
]


def reference_spans(text):
    matches = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple((kind, start, end) for start, _, end, kind in sorted(matches))


@pytest.fixture(scope="module")
def classifier(spark):
    return SpanClassifier.fit(
        make_corpus(spark, enumerate([*MASKING_CASES, *PII_FREE_TEXTS] * 20))
    )


def test_base_spans_match_reference_rules(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "25",
        "256",
        "0",
        "(",
        ")",
        "é",
        "🙂",
        "\n",
        "1.2.3.4",
        "4111111111111111",
        "+44 20 7946 0958",
        "000.00.0255.1",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2000)
    ]
    rows = [
        *edge_case_rows(),
        *enumerate([*fuzz_texts, "é a@b.cd 1.2.3.4," * 3000], 100),
    ]
    detections = detect_pii(make_corpus(spark, rows))
    actual = Counter(
        (
            row.doc_id,
            tuple((span.kind, span.start, span.end) for span in row.spans if span.base),
        )
        for row in detections.collect()
    )
    assert actual == Counter((doc_id, reference_spans(text)) for doc_id, text in rows)
    assert not runs_python(detections) and "Exchange" not in get_physical_plan(
        detections
    )


def test_regexes_do_not_hang_or_overflow_on_long_repetitive_input(spark, classifier):
    texts = [
        "a" * 300_000 + " @ dot 1",
        "1 " * 150_000,
        "7" * 300_000,
        "+1" + " " * 300_000,
    ]
    texts += [
        "+" + "1 " * 100_000,
        "0" * 200_000 + ".1.1.999",
        "x@" + "a." * 100_000 + "b",
    ]
    detections = detect_pii(make_corpus(spark, enumerate(texts)), classifier).orderBy(
        "doc_id"
    )
    assert [len(row.spans) for row in detections.collect()] == [0, 0, 0, 0, 0, 0, 1]


def test_masks_pii_and_preserves_other_text(spark, classifier):
    rows = [*edge_case_rows(), *enumerate([*MASKING_CASES, *PII_FREE_TEXTS], 100)]
    docs = make_corpus(spark, rows)
    masked = mask_pii(docs, classifier)
    assert masked.columns == docs.columns
    assert count_row_occurrences(masked, "doc_id", "text") == Counter(
        (i, MASKING_CASES.get(t, t)) for i, t in rows
    )


def test_reliabilities_and_feature_weights_are_learned_without_labels():
    rng = np.random.default_rng(0)
    true_reliability = np.array([0.95, 0.85, 0.7, 0.55])
    y_true = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((len(y_true), 4)) < true_reliability, y_true, -y_true)
    votes *= rng.random(votes.shape) < 0.7
    features = np.hstack([y_true, rng.choice([-1, 1], y_true.shape)])
    rows, counts = np.unique(np.hstack([votes, features]), axis=0, return_counts=True)
    reliability = estimate_reliabilities(rows[:, :4], counts)
    assert reliability == pytest.approx(true_reliability, abs=0.02)
    signal_weight, noise_weight = train_classifier(
        rows[:, :4], rows[:, 4:], counts, reliability
    )[4:]
    assert signal_weight > 0.05 and abs(noise_weight) < signal_weight / 3


def test_empty_input_returns_no_rows(spark):
    assert mask_pii(make_corpus(spark, [])).collect() == []


def test_report_matches_reference_rules(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")}
    report = personal_data_spans(spark, sample_dir).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert all(
            row[f"n_{kind}"] == [s[0] for s in spans].count(kind)
            for kind in REFERENCE_RULES
        )
