"""Run an aggregation and a subsequent window in a single skew-resistant shuffle.

Spark shuffles by the grouping key and again by the window's partition key, so with mostly unique
keys nearly every row is shuffled twice. Here only frequent keys go through the first shuffle:
`estimate_key_stats` detects them, and `pre_aggregate_where` aggregates them.
`aggregate_for_window` completes the aggregation within the window's shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    pmod,
    row_number,
    xxhash64,
)

# Above this many rows per key, shuffling the aggregate twice is cheaper than the raw rows once.
MAX_ROWS_PER_KEY = 2
BUCKETS_PER_PARTITION = 4
MAX_BUCKETS = 4096
MIN_ROWS_PER_TASK = 20_000


class KeyStats(NamedTuple):
    """A predicate for the rows to pre-aggregate, and the task count for the subsequent shuffle."""

    is_frequent: Column
    tasks: int | None


def estimate_key_stats(
    df: DataFrame, partition_by: Sequence[str | Column], order_by: Sequence[str] = ()
) -> KeyStats:
    """Eagerly scan the keys to estimate rows per key in each hash bucket of `partition_by`.

    The estimate only affects how rows are routed, so `df` may be the input before any joins.

    The session's shuffle partition count is scaled by the remaining duplication factor, so that
    duplicates don't increase task size. Only tiny inputs are left to adaptive query execution,
    which sizes tasks by shuffle bytes, giving them more rows to sort when the data compresses well.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(BUCKETS_PER_PARTITION * num_partitions, MAX_BUCKETS)
    bucket = pmod(xxhash64(*partition_by), lit(num_buckets))
    distinct_keys = approx_count_distinct(xxhash64(*partition_by, *order_by), rsd=0.1)
    counts = df.groupBy(bucket).agg(count("*"), distinct_keys).collect()
    rows_per_key = {
        bucket_id: num_rows / num_keys for bucket_id, num_rows, num_keys in counts
    }
    hot_buckets = [
        bucket_id
        for bucket_id, ratio in rows_per_key.items()
        if ratio > MAX_ROWS_PER_KEY
    ]
    duplication_factor = max(
        [1, *(ratio for ratio in rows_per_key.values() if ratio <= MAX_ROWS_PER_KEY)]
    )
    total_rows = sum(num_rows for _, num_rows, _ in counts)
    num_tasks = min(
        math.ceil(num_partitions * duplication_factor), total_rows // MIN_ROWS_PER_TASK
    )
    # If all rows take the same branch, a literal lets Spark skip the other branch's scan.
    is_frequent = (
        bucket.isin(hot_buckets)
        if 0 < len(hot_buckets) < len(counts)
        else lit(bool(hot_buckets))
    )
    return KeyStats(is_frequent, num_tasks if num_tasks > 1 else None)


def pre_aggregate_where(
    df: DataFrame,
    condition: Column,
    key: Sequence[str],
    aggregates: Sequence[Column],
    alone: Sequence[str | Column],
) -> DataFrame:
    """Compute `aggregates` per `key` for rows matching `condition`, which must never be null.

    Other rows are not shuffled. They are projected to `alone`, the single-row equivalents of
    `aggregates`.
    """
    aggregated = df.where(condition).groupBy(*key).agg(*aggregates)
    return df.where(~condition).select(*key, *alone).unionByName(aggregated)


def aggregate_for_window(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Column],
    num_tasks: int | None = None,
) -> DataFrame:
    """Like `groupBy(*partition_by, *order_by).agg(...)`, but partitioned and sorted for a window.

    Aggregation reuses the window's sort, avoiding the extra memory of a hash aggregate.
    """
    key = [*partition_by, *order_by]
    repartitioned = (
        df.repartition(num_tasks, *partition_by)
        if num_tasks
        else df.repartition(*partition_by)
    )
    group_window = Window.partitionBy(*key).orderBy(*order_by)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_cols = [
        expr.over(unbounded_window).alias(name) for name, expr in aggregates.items()
    ]
    numbered = repartitioned.select(
        *key, *agg_cols, row_number().over(group_window).alias("_row")
    )
    return numbered.where(col("_row") == 1).drop("_row")
