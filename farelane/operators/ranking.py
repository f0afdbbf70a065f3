"""Top-N selection, ranking and shares of group totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc


def top_n_with_row_number(
    df: DataFrame, order_by: Sequence[Column], n: int, row_number_col: str
) -> DataFrame:
    """Return the top `n` rows by `order_by`, numbered from 1. Each task keeps only its local top N."""
    top_rows = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return top_rows.select(row_number.alias(row_number_col), "*")


def rank_by_size(
    counts: DataFrame, group_col: str, size_col: str, rank_col: str
) -> DataFrame:
    """Add each row's `share` of its group's total size, and its rank by descending size.

    The window runs over distinct sizes rather than rows, so it scales to large groups: sizes that
    sum to n have fewer than sqrt(2n) distinct values.
    """
    size_counts = counts.groupBy(group_col, size_col).agg(count("*").alias("_tied"))
    group_window = Window.partitionBy(group_col)
    cumulative_count = F.sum("_tied").over(group_window.orderBy(desc(size_col)))
    ranks = size_counts.select(
        group_col,
        size_col,
        (col(size_col) / F.sum(col(size_col) * col("_tied")).over(group_window)).alias(
            "share"
        ),
        (cumulative_count - col("_tied") + 1).alias(rank_col),
    )
    return counts.join(ranks, [group_col, size_col]).select(
        *counts.columns, "share", rank_col
    )
