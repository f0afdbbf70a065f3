"""Exact top-k search by inner product, with block-at-a-time pruning."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from farelane.llm.ragged import RaggedArray
from farelane.llm.workers import prepare_workers
from farelane.operators.reuse import materialize

BLOCK_ROWS = 16
# A task holds about this many vector components of the queries, and as many of the index.
TILE_VALUES = 2**20
# While both vectors stay below this squared length, their inner product fits 64 bits.
MAX_SQUARED_LENGTH = 2.0**62
# Queries are searched in lots that have about this many bounds, one for each query and block.
LOT_BOUNDS = 2**22

# Whole numbers below this are exact as doubles.
_MAX_EXACT_DOUBLE_INT = 2**53
# Below every score: it marks a place in a ranking that no row has taken.
_EMPTY_SLOT = -np.iinfo(np.int64).max


def quantize(vector: Column, scale: int) -> Column:
    """floor(scale * x) for each component x.

    Null for a null vector, one with a null or non-finite component, or one too long to be scored.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_length = aggregate(scaled, lit(0.0), lambda total, x: total + x * x)
    # NaN counts as larger than every number.
    return when(
        squared_length < MAX_SQUARED_LENGTH, transform(scaled, lambda x: floor(x))
    )


class TopKResults:
    """For each of several queries, the `ids` and `scores` of its best `k` rows so far."""

    def __init__(self, query_ids: np.ndarray, k: int, exclude_own_id: bool):
        self._query_ids = query_ids
        self._k = k
        self._exclude_own_id = exclude_own_id
        self.ids = np.zeros((len(query_ids), k), np.int64)
        self.scores = np.full((len(query_ids), k), _EMPTY_SLOT)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Rank the rows `ids` for the `queries` at some positions. Ties go to the smaller id."""
        contested = scores.max(axis=1) >= self.scores[queries, -1]
        if not contested.any():
            return
        queries = queries[contested]
        scores = scores[contested].astype(np.int64)
        if self._exclude_own_id:
            scores[self._query_ids[queries, None] == ids] = _EMPTY_SLOT
        ids = np.hstack([self.ids[queries], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[queries], scores])
        best = np.lexsort((ids, -scores))[:, : self._k]
        self.ids[queries] = np.take_along_axis(ids, best, axis=1)
        self.scores[queries] = np.take_along_axis(scores, best, axis=1)

    def matches(self) -> np.ndarray:
        """One row of query id, vector id and score for each place that is taken."""
        taken = self.scores != _EMPTY_SLOT
        query_ids = np.repeat(self._query_ids, taken.sum(axis=1))
        return np.column_stack([query_ids, self.ids[taken], self.scores[taken]])


class BlockIndex:
    """Vectors in blocks of consecutive rows, with each block's term maxima and forward index.

    A term is a dimension together with a sign, so that bounds hold for signed weights too. Rows are
    ordered by their strongest term, which keeps the maxima of the other terms low.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, block_rows: int = BLOCK_ROWS
    ):
        terms = np.hstack([vectors, -vectors])
        order = np.lexsort((ids, terms.argmax(axis=1)))
        self._ids = ids[order]
        self._forward = vectors[order]
        starts = np.arange(0, len(ids), block_rows)
        self._blocks = [slice(start, start + block_rows) for start in starts]
        self._largest = int(terms.max())
        self._maxima = np.maximum.reduceat(terms[order], starts).astype(np.float64)
        # Bounds are summed in floating point, where they can't overflow but must not round down.
        self._maxima += np.abs(self._maxima) * 1e-9
        self.blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, exclude_own_id: bool
    ) -> np.ndarray:
        """The `Rankings.matches` of all queries, each one's best first."""
        k = min(k, len(self._ids))
        at_once = max(1, LOT_BOUNDS // len(self._blocks))
        found = []
        for first in range(0, len(queries), at_once):
            lot = slice(first, first + at_once)
            rankings = TopKResults(query_ids[lot], k, exclude_own_id)
            self._rank(queries[lot], rankings)
            found.append(rankings.matches())
        return np.vstack(found)

    def _rank(self, queries: np.ndarray, rankings: TopKResults) -> None:
        """Each query takes its blocks from the highest bound down, in ever larger steps.

        It stops where the bounds fall below its kth score; a block whose bound equals that score
        may still win a tie. The queries that reach a block in one step share one matrix product.
        """
        bounds = self._maxima @ np.maximum(np.hstack([queries, -queries]), 0).T
        falling = np.sort(bounds, axis=0)[::-1]
        forward, queries = self._as_fastest_exact_type(queries)
        waiting, reach = np.ones(bounds.shape, bool), 1
        while waiting.any():
            due = waiting & (bounds >= falling[reach - 1])
            self.blocks_scored += np.count_nonzero(due)
            for block in np.flatnonzero(due.any(axis=1)):
                rows = self._blocks[block]
                asking = np.flatnonzero(due[block])
                rankings.offer(
                    asking, self._ids[rows], (forward[rows] @ queries[asking].T).T
                )
            waiting &= ~due & (bounds >= rankings.scores[:, -1])
            reach = min(4 * reach, len(bounds))

    def _as_fastest_exact_type(
        self, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Index and queries as doubles, which multiply far faster, if no sum can then round."""
        largest_sum = self._largest * int(np.abs(queries).sum(axis=1).max())
        number = np.float64 if largest_sum < _MAX_EXACT_DOUBLE_INT else np.int64
        return self._forward.astype(number, copy=False), queries.astype(
            number, copy=False
        )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Each query's `k` best matches, or all if there are fewer: query_id, rank, vec_id, score.

    Both tables have a `vec_id` and a whole-number `vector`; see `quantized`. They are cut into
    groups of about `tile_values` components, and each group of queries meets each group of vectors
    in a task that builds a `BlockIndex`. Nothing is broadcast, and a task returns `k` rows a query.

    Ties go to the smaller vec_id. Rows with a null id, vector or component take no part, and of
    rows that share an id only the smallest vector does. Shorter vectors count as padded with zeros.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    prepare_workers(vectors.sparkSession)
    queries, query_groups = _assign_hash_groups(queries, "query_group", tile_values)
    vectors, shards = _assign_hash_groups(vectors, "shard", tile_values)
    tile = ("query_group", "shard")
    asked = queries.withColumn("shard", _explode_range(shards)).groupBy(*tile)
    indexed = vectors.withColumn("query_group", _explode_range(query_groups)).groupBy(
        *tile
    )
    search = partial(_search_tile, k, exclude_own_id, block_rows)
    found = asked.cogroup(indexed).applyInArrow(
        lambda left, right: search(left, right),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _assign_hash_groups(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    is_complete = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    by_id = rows.where(is_complete).groupBy(col("vec_id").cast("long").alias("vec_id"))
    usable = materialize(
        by_id.agg(F.min("vector").cast("array<long>").alias("vector")), "vectors"
    )
    values = usable.agg(F.sum(F.size("vector") + 1)).first()[0]
    groups = math.ceil((values or 1) / size)
    return usable.withColumn(name, pmod(F.hash("vec_id"), lit(groups))), groups


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _search_tile(
    k: int, exclude_own_id: bool, block_rows: int, queries: pa.Table, vectors: pa.Table
) -> pa.Table:
    found = np.zeros((0, 3), np.int64)
    if len(queries) and len(vectors):
        asked, indexed = _to_padded_matrices(queries["vector"], vectors["vector"])
        index = BlockIndex(vectors["vec_id"].to_numpy(), indexed, block_rows)
        found = index.search(queries["vec_id"].to_numpy(), asked, k, exclude_own_id)
    return pa.table(list(found.T), ["query_id", "vec_id", "score"])


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Columns of lists as matrices of one width."""
    sides = [RaggedArray.of_lists(column.combine_chunks()) for column in columns]
    width = max(side.counts.max(initial=1) for side in sides)
    matrices = [np.zeros((len(side.counts), width), np.int64) for side in sides]
    for matrix, side in zip(matrices, sides):
        matrix[np.arange(width) < side.counts[:, None]] = side.values
    return matrices
