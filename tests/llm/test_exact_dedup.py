import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from farelane.llm import exact_dedup
from farelane.llm.exact_dedup import drop_exact_copies, exact_copies
from farelane.llm.queries import exact_copy_groups, get_reference_sql
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    get_physical_plan,
    random_text,
    runs_python,
    count_row_occurrences,
)
from tests.support import assert_same_rows, query_duckdb


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for content, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(content.encode()).hexdigest()
        expected.update(
            (i, ids[0], len(ids), rank == 0, digest) for rank, i in enumerate(ids)
        )
    return expected


def test_exact_copies_matches_brute_force_on_edge_cases(spark):
    long_text = random_text(100_000)
    rows = [
        *edge_case_rows(),
        (50, long_text),
        (51, long_text.replace(" ", "\n ")),
        (52, long_text + "!"),
    ]
    rows.append((None, "one"))
    rows += [
        (-3, "Two words\t"),
        (60, "Two words"),
        (61, "two words "),
        (62, "Two\xa0words "),
    ]
    assert count_row_occurrences(
        exact_copies(make_corpus(spark, rows))
    ) == brute_force_dedup(rows)


def test_skewed_duplicate_group_is_split_and_merged(spark, monkeypatch):
    rows = [(i, "the  same" if i % 3 == 1 else f"text {i % 700}") for i in range(6000)]
    materialized = {}
    original_materialize = exact_dedup.materialize

    def spy_materialize(frame, purpose):
        materialized[purpose] = frame
        return original_materialize(frame, purpose)

    monkeypatch.setattr(exact_dedup, "materialize", spy_materialize)
    assert count_row_occurrences(
        exact_copies(make_corpus(spark, rows + [rows[1]]))
    ) == brute_force_dedup(rows + [rows[1]])
    assert materialized["sorted-texts"].agg(F.max("group_size")).first()[0] < 600
    assert (
        len(
            re.findall(
                "Exchange rangepartitioning",
                get_physical_plan(materialized["sorted-texts"]),
            )
        )
        == 1
    )
    assert not any(map(runs_python, materialized.values()))


def test_distinguishes_texts_with_shared_prefix_and_hash_collision(spark, monkeypatch):
    original_xxhash64 = xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: original_xxhash64(*columns) % 2)
    rows = [(i, "x" * 100 + str(i % 7)) for i in range(3000)]
    assert count_row_occurrences(
        exact_copies(make_corpus(spark, rows))
    ) == brute_force_dedup(rows)


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [
        (2, "a b"),
        (1, "a\nb"),
        (1, "a\nb"),
        (3, None),
        (4, ""),
        (None, "a b"),
        (5, "c"),
    ]
    docs = make_corpus(spark, rows).selectExpr(
        "*", "map('cannot be', 'sorted') AS details"
    )
    deduplicated = drop_exact_copies(docs)
    assert deduplicated.columns == docs.columns
    assert count_row_occurrences(deduplicated, "doc_id", "text") == Counter(
        [(1, "a\nb"), (3, None), (5, "c")]
    )


@pytest.mark.parametrize("operator", [exact_copies, drop_exact_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_corpus(spark, [])).count() == 0


def test_exact_copy_groups_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, get_reference_sql("exact_copy_groups"))
    assert_same_rows(exact_copy_groups(spark, sample_dir), expected)
