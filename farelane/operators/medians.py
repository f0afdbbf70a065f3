"""Compute exact medians without shuffling all of a group's values to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, shiftright, struct, when

from farelane.operators.reuse import enable_exchange_reuse

# Bands are log-scale histogram buckets. Values in one band differ by less than 0.07%.
BANDS_PER_DOUBLING = 1024
# Shifts log2 of the smallest double above zero, so bands sort in the same order as their values.
LOG2_OFFSET = 1100


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute `value_count`, `lower_median` and `median` over each group's non-null values.

    For even counts, `median` averages the two middle values. Groups with only nulls are omitted.
    Duplicate values are pre-aggregated before the shuffle. A histogram over narrow bands then
    locates the band containing the median rank, and only that band's distinct values are sorted.
    """
    # Wrap the keys in a struct to make the self-join null-safe.
    group_key = struct(lit(0).alias("_all"), *keys).alias("_group")
    value_counts = enable_exchange_reuse(
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, col(value_col).alias("_value"))
        .agg(F.count("*").alias("_copies"))
        .select(group_key, _band(col("_value")).alias("_band"), "_value", "_copies")
    )
    band_counts = value_counts.groupBy("_group", "_band").agg(
        F.sum("_copies").alias("_in_band")
    )
    group_window = Window.partitionBy("_group")
    ranked_bands = band_counts.withColumns(
        {
            "value_count": F.sum("_in_band").over(group_window),
            "_before": F.sum("_in_band").over(group_window.orderBy("_band"))
            - col("_in_band"),
        }
    )
    contains_lower, contains_upper = _contains_median_ranks(
        col("_before"), col("_in_band")
    )
    median_bands = ranked_bands.where(contains_lower | contains_upper)

    band_window = Window.partitionBy("_group", "_band").orderBy("_value")
    rank_offset = col("_before") + F.sum("_copies").over(band_window) - col("_copies")
    candidates = value_counts.join(median_bands, ["_group", "_band"]).withColumn(
        "_before", rank_offset
    )
    is_lower, is_upper = _contains_median_ranks(col("_before"), col("_copies"))
    lower, upper = (
        F.max(when(condition, col("_value"))) for condition in (is_lower, is_upper)
    )
    key_cols = [col(f"_group.{key}").alias(key) for key in keys]
    return candidates.groupBy(*key_cols, "value_count").agg(
        lower.alias("lower_median"), (lower / 2 + upper / 2).alias("median")
    )


def _band(value: Column) -> Column:
    band_index = floor((log2(F.abs(value)) + LOG2_OFFSET) * BANDS_PER_DOUBLING)
    return when(value == 0, 0).when(value > 0, band_index).otherwise(-band_index)


def _contains_median_ranks(offset: Column, size: Column) -> tuple[Column, Column]:
    """Return whether the lower and upper median ranks each fall in `(offset, offset + size]`."""
    count = col("value_count")
    lower = shiftright(count + 1, 1)
    upper = shiftright(count, 1) + 1
    return lower.between(offset + 1, offset + size), upper.between(
        offset + 1, offset + size
    )
