"""Filter out rows with unique keys in a single shuffle, salted to avoid skew from hot keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count

from farelane.llm.ragged import concat_ranges, is_run_start

KEY_COLUMNS = "key long, salt int, repeated boolean"


def build_key_columns(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Build the `KEY_COLUMNS` for a batch of 64-bit keys.

    The salt is the row number per key within the batch. Only the first row must be co-located with
    other batches to check uniqueness, so each batch adds at most one row to any (key, salt) group.
    Batch order must be deterministic so that a retried task partitions its rows the same way.
    """
    order = np.argsort(keys, kind="stable")
    counts = np.diff(np.flatnonzero(is_run_start(keys[order])), append=len(keys))
    salt = np.empty(len(keys), np.int32)
    is_duplicate = np.empty(len(keys), bool)
    salt[order], is_duplicate[order] = concat_ranges(0, counts), np.repeat(
        counts > 1, counts
    )
    return {"key": keys.view(np.int64), "salt": salt, "repeated": is_duplicate}


def filter_duplicate_keys(df: DataFrame) -> DataFrame:
    """Keep only rows whose key occurs more than once. `df` must contain the `KEY_COLUMNS`."""
    with_counts = df.withColumn(
        "met", count("*").over(Window.partitionBy("key", "salt"))
    )
    return with_counts.where("repeated OR met > 1").drop("salt", "repeated", "met")
