import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from farelane.llm.previous_factors import longest_previous_factors
from farelane.llm.queries import repeated_passages
from farelane.llm.substring_dedup import remove_duplicate_substrings
from farelane.operators import joins
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    random_text,
    count_row_occurrences,
)
from tests.support import read_table


def brute_force_dedup(rows, min_length, keep_first):
    """Yield the expected (doc_id, size in bytes, removed spans, retained bytes) for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen, occurrences = {}, Counter()
    for doc_id, data in sorted(texts, key=lambda row: (row[0] is None, row[0])):
        for start in range(len(data) - min_length + 1):
            window_hash = hash(data[start : start + min_length])
            first_seen.setdefault(window_hash, (doc_id, start))
            occurrences[window_hash] += 1
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            window_hash = hash(data[start : start + min_length])
            if (
                first_seen[window_hash] != (doc_id, start)
                if keep_first
                else occurrences[window_hash] > 1
            ):
                mask[start : start + min_length] = b"x" * min_length
        retained = bytes(byte for byte, is_removed in zip(data, mask) if not is_removed)
        yield doc_id, len(data), tuple(
            match.span() for match in re.finditer(b"x+", mask)
        ), retained


def collect_results(df):
    return Counter(
        (doc_id, size, tuple(map(tuple, spans)), bytes(retained))
        for doc_id, size, spans, retained in df.collect()
    )


def test_longest_previous_factors_point_to_matching_earlier_windows():
    data = np.random.default_rng(0).integers(0, 2, 3000, np.uint8)
    windows = [data[start : start + 10].tobytes() for start in range(2991)]
    factors, sources = longest_previous_factors(data, np.arange(len(windows)), 10)
    for start, window in enumerate(windows):
        assert factors[start] == (10 if windows.index(window) < start else 0)
        assert not factors[start] or (
            sources[start] < start and windows[sources[start]] == window
        )


@pytest.mark.parametrize(
    ("length", "keep_first", "max_bucket_runs"),
    [(400, False, 256), (400, True, 3), (50, False, 2)],
)
def test_dedup_matches_brute_force(spark, length, keep_first, max_bucket_runs):
    passage = random_text(300, seed=1)
    rng = random.Random(0)
    exact = random_text(200, seed=2)[:length]
    short = random_text(200, seed=3)[: length - 1]
    texts = [f"<{exact}>", f"[{exact}]", f"<{short}>", f"[{short}]", exact]
    texts += [
        "é" + exact + "é",
        "a" * 900,
        random_text(120_000, seed=99)[131_000:131_600],
    ]
    texts += [
        "ũ" + exact + "è",
        "abc" * 150,
        "xy" * (length // 2),
        passage[:-9] + passage[9:],
    ]
    texts += [passage[: length // 2], passage[length // 2 :]]
    for seed in range(10, 50):
        start = rng.randrange(600)
        texts.append(
            random_text(20, seed)
            + passage[start : start + 900]
            + random_text(90, seed + 100)
        )
    rows = [
        *enumerate(texts),
        *edge_case_rows(100),
        (None, passage),
        *[(200, random_text(99, seed=200))] * 2,
    ]
    deduplicated = remove_duplicate_substrings(
        make_corpus(spark, rows), length, keep_first, max_bucket_runs
    )
    assert collect_results(deduplicated) == Counter(
        brute_force_dedup(rows, length, keep_first)
    )


def test_deduplicates_short_small_alphabet_strings_without_broadcast_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices("abcd", k=rng.randrange(60)))) for i in range(60)]
    deduplicated = remove_duplicate_substrings(
        make_corpus(spark, rows), min_length=6, max_bucket_runs=2
    )
    assert collect_results(deduplicated) == Counter(
        brute_force_dedup(rows, 6, keep_first=True)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).count() == 0


def test_report_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_dedup(
            rows, 400, keep_first=False
        )
    )
    assert count_row_occurrences(repeated_passages(spark, sample_dir)) == expected
