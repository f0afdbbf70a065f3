"""Skew-resistant joins that broadcast only inputs known to be small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, lit, sequence, spark_partition_id

BROADCAST_LIMIT_BYTES = 16 * 2**20
MAX_SALTS = 32


def source_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files or cached data that `df` reads.

    Unlike the optimizer's estimate, this ignores filter selectivity and column pruning.
    """
    sources = df._jdf.queryExecution().withCachedData().collectLeaves()
    sizes = (
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )
    return sum(int(str(size)) for size in sizes)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join batch or streaming `facts` to a lookup table with an inner, left, semi or anti join.

    A lookup within `BROADCAST_LIMIT_BYTES` is broadcast, which avoids shuffling `facts`. Larger
    lookups fall back to `salted_join`.

    An aggregated lookup is sized by its input, so call `materialize` on it first.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if source_bytes(lookup) <= BROADCAST_LIMIT_BYTES:
        return facts.join(broadcast(lookup), join_keys, how)
    return salted_join(facts, lookup, join_keys, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a `lookup_join` as a sort-merge join, salting each key across several partitions.

    Adaptive query execution splits those partitions further where needed.
    """
    num_salts = MAX_SALTS
    if not facts.isStreaming:
        # The replicated lookup shouldn't be larger than the fact table.
        num_salts = max(
            2, min(num_salts, source_bytes(facts) // max(source_bytes(lookup), 1))
        )
    # Salting by input partition also spreads out exact duplicate rows.
    salted_facts = facts.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def prefilter_by_keys(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return a superset of the `existing` rows whose key is in `incoming`, without a shuffle.

    If `incoming` is small, a broadcast semi join filters during the scan, so a later join needn't
    shuffle the whole table. Otherwise that shuffle is unavoidable, and all rows are returned.
    """
    if source_bytes(incoming) > BROADCAST_LIMIT_BYTES:
        return existing
    return existing.join(broadcast(incoming.select(key)), key, "left_semi")


def exclude_existing_keys(
    incoming: DataFrame, existing: DataFrame, key: str
) -> DataFrame:
    """Return the `incoming` rows whose key is not in `existing`.

    Keys are expected to be unique in `incoming`, but may be duplicated in `existing`.
    """
    existing_keys = prefilter_by_keys(existing.select(key), incoming, key).distinct()
    return incoming.join(existing_keys, key, "left_anti")
