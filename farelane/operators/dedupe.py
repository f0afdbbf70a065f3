"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64


def first_per_key(
    df: DataFrame,
    key: Sequence[str | Column],
    order_by: Sequence[str],
    nulls_last: bool = False,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the first row per key by `order_by`, breaking ties on the remaining columns.

    Partial aggregation reduces each partition to one row per key before the shuffle, however many
    duplicates a key has. `also` lists additional aggregates to compute over each key's rows.
    """
    key_names = [key_col for key_col in key if isinstance(key_col, str)]
    group_cols = [
        key_col if isinstance(key_col, str) else key_col.alias(f"_key{position}")
        for position, key_col in enumerate(key)
    ]
    tiebreak_cols = [name for name in df.columns if name not in (*order_by, *key_names)]
    sort_fields: list[Column] = []
    for name in (*order_by, *tiebreak_cols):
        if nulls_last:
            sort_fields.append(col(name).isNull().alias(f"_no_{name}"))
        sort_fields.append(col(name))
    first_rows = df.groupBy(*group_cols).agg(
        F.min(struct(*sort_fields)).alias("_first"), *also
    )
    output_cols = [
        name if name in key_names else col(f"_first.{name}") for name in df.columns
    ]
    return first_rows.select(*output_cols, *first_rows.columns[len(group_cols) + 1 :])


def last_per_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest value of the numeric `order_col` for each key."""
    negated = {order_col: -col(order_col)}
    return first_per_key(df.withColumns(negated), key, [order_col]).withColumns(negated)


def fingerprint(columns: Sequence[str], *extra_cols: Column) -> Column:
    """Return a 64-bit hash of the columns that, unlike plain `xxhash64`, reflects null positions."""
    hash_inputs = [expr for name in columns for expr in (col(name).isNull(), col(name))]
    return xxhash64(*hash_inputs, *extra_cols)
