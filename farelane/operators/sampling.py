"""Deterministic, hash-based random sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from farelane.operators.dedupe import fingerprint
from farelane.operators.joins import lookup_join
from farelane.operators.reuse import materialize

BUCKETS = 2**14


def exponential_draw(*seed_cols: Column | str) -> Column:
    """Return an exponentially distributed value with mean 1, determined only by `seed_cols`."""
    uniform = (shiftrightunsigned(xxhash64(*seed_cols), 12) + 0.5) / float(2**52)
    return -log(uniform)


def sample_per_group(
    df: DataFrame,
    group_col: str,
    sample_size: int,
    seed: int = 0,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Sample up to `sample_size` rows per non-null group, adding its row count as `group_rows`.

    Sampling is uniform and without replacement, and duplicates count as separate rows. Randomness
    comes from a row hash, so neither row order nor task retries change the sample.

    The first pass counts rows per hash bucket and allocates sample quotas to buckets. The second
    samples only within the few buckets that have a quota, so most rows are never shuffled.
    """
    hashed = df.withColumn("_hash", fingerprint(df.columns, lit(seed)))
    hashed = hashed.withColumn("_bucket", pmod("_hash", lit(buckets)))
    row_count = count("*").alias("_copies")

    bucket_sizes = hashed.groupBy(group_col, "_bucket").agg(row_count)
    bucket_sizes = bucket_sizes.withColumns(
        {
            "_hash": xxhash64(group_col, "_bucket", lit(seed)),
            "_quota": lit(sample_size),
            "group_rows": F.sum("_copies").over(Window.partitionBy(group_col)),
        }
    )
    draws_by_bucket = _sample_without_replacement(
        bucket_sizes, [group_col], sample_size
    ).groupBy(group_col, "_bucket", "group_rows")
    quotas = materialize(draws_by_bucket.agg(count("*").alias("_quota")), "quotas")

    candidates = lookup_join(hashed, quotas, [group_col, "_bucket"])
    sampled = _sample_without_replacement(
        candidates.groupBy(*candidates.columns).agg(row_count),
        [group_col, "_bucket"],
        sample_size,
    )
    return sampled.select(*df.columns, "group_rows")


def _sample_without_replacement(
    items: DataFrame, group_cols: list[str], max_quota: int
) -> DataFrame:
    """Sample `_quota` rows per group, where each input row represents `_copies` duplicates.

    Each duplicate gets an exponential arrival time, and the earliest arrivals are selected. An
    item's arrival times are generated in ascending order, so at most `_quota` of them are needed.
    """

    def keep_earliest_arrivals(df: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*group_cols).orderBy("_wait", "_hash")
        )
        # A constant limit lets each task keep only its local top rows before the shuffle.
        top_rows = df.withColumn("_place", rank).where(col("_place") <= max_quota)
        return top_rows.where(col("_place") <= col("_quota"))

    candidates = keep_earliest_arrivals(
        items.withColumn("_wait", _interarrival_time(lit(1).cast("long")))
    )
    arrival_numbers = explode(sequence(lit(1).cast("long"), least("_copies", "_quota")))
    arrival_time = F.sum(_interarrival_time(col("_turn"))).over(
        Window.partitionBy(*group_cols, "_hash").orderBy("_turn")
    )
    return keep_earliest_arrivals(
        candidates.withColumn("_turn", arrival_numbers).withColumn(
            "_wait", arrival_time
        )
    )


def _interarrival_time(arrival_number: Column) -> Column:
    """Return an exponential interarrival time whose rate is the number of remaining duplicates."""
    return exponential_draw("_hash", arrival_number) / (
        col("_copies") - arrival_number + 1
    )
