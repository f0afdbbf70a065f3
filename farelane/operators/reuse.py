"""Avoid recomputation within a row, within a query, or across queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from farelane.session import new_scratch_dir


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns like `withColumns`, but evaluate each exactly once per row.

    Catalyst's predicate pushdown inlines projected expressions into filters, so a document would be
    re-parsed for every predicate on it. Wrapping the expressions in a generator prevents this.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select("*", inline(array(values)))


def enable_exchange_reuse(aggregated: DataFrame) -> DataFrame:
    """Let several branches of one query share an aggregate's scan and shuffle.

    Spark only reuses an exchange between identical subplans. Passing the rows through a generator
    stops each branch's predicate pushdown and column pruning from reaching the aggregate.
    """
    return aggregated.select(inline(array(struct(*aggregated.columns))))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to Parquet in the cluster's shared checkpoint directory and read them back.

    The result survives executor loss and gives downstream joins accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
