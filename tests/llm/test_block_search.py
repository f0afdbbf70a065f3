import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from farelane.llm import block_search
from farelane.llm.block_search import BlockIndex, quantize, top_inner_products
from farelane.llm.queries import nearest_embeddings, get_reference_sql
from tests.llm.support import table, count_row_occurrences
from tests.support import assert_same_rows, query_duckdb


def make_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), vector=pa.list_(pa.int64()))


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scored = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("tile_values", [125, 2**20])
def test_top_k_matches_brute_force_on_ties_negatives_and_edge_cases(spark, tile_values):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-2, 3, (300, 4)).tolist(), -100)
    )
    vectors |= {500: [], 505: [9], 510: [0, 0, 0, 0, 7, 7]}
    vectors |= dict.fromkeys(range(600, 750), [2] * 4)
    ignored_rows = [
        (None, [9] * 4),
        (900, None),
        (905, [9, None]),
        (505, [9]),
        (505, [9, 9]),
    ]
    candidates = make_vectors_df(spark, [*vectors.items(), *ignored_rows])
    queries = candidates.where("vec_id % 5 = 0")
    actual = top_inner_products(
        queries, candidates, 5, block_rows=4, tile_values=tile_values
    )
    assert count_row_occurrences(actual) == Counter(
        brute_force_top_k(vectors, [i for i in vectors if i % 5 == 0], 5)
    )


def test_search_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (4000, 32))
    vectors[np.arange(4000), rng.integers(0, 32, 4000)] = rng.choice([-100, 100], 4000)
    index = BlockIndex(np.arange(4000), vectors, block_rows=16)
    actual = index.search(np.arange(20), vectors[:20], 5, exclude_own_id=False)
    expected_ids = np.argsort(-vectors[:20] @ vectors.T, kind="stable")[:, :5]
    assert actual[:, 1].tolist() == expected_ids.ravel().tolist()
    assert index.blocks_scored < 0.1 * 20 * 4000 / 16


@pytest.mark.parametrize("offset", [0, 2**20, 2**29])
@pytest.mark.parametrize("k", [1, 5, 500])
def test_batched_queries_are_ranked_exactly_beyond_double_precision(
    monkeypatch, offset, k
):
    monkeypatch.setattr(block_search, "LOT_BOUNDS", 200)
    ids = np.arange(-40, 61)
    vectors = np.random.default_rng(k).integers(-3, 4, (len(ids), 3)) + [
        offset,
        -offset,
        0,
    ]
    actual = BlockIndex(ids, vectors, block_rows=4).search(
        ids, vectors, k, exclude_own_id=True
    )
    expected = brute_force_top_k(
        dict(zip(ids.tolist(), vectors.tolist())), ids.tolist(), k
    )
    assert actual.tolist() == [
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(0, [1])], []),
        ([(0, [1]), (1, [-2])], [(0, 1, 1, -2), (1, 1, 0, -2)]),
    ],
)
def test_top_k_handles_fewer_than_k_candidates(spark, rows, expected):
    vectors = make_vectors_df(spark, rows)
    assert count_row_occurrences(top_inner_products(vectors, vectors, 5)) == Counter(
        expected
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    invalid_vectors = [None, [None], [math.nan], [1.0, math.inf], [-math.inf], [3e38]]
    vectors = [[0.5, -0.001], [], *invalid_vectors]
    df = table(spark, enumerate(vectors), id=pa.int64(), vector=pa.list_(pa.float32()))
    actual = df.orderBy("id").select(quantize(col("vector"), 256)).collect()
    assert [vector for (vector,) in actual] == [
        [128, -1],
        [],
        *[None] * len(invalid_vectors),
    ]


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, get_reference_sql("nearest_embeddings"))
    assert_same_rows(nearest_embeddings(spark, sample_dir), expected)
