"""Sort-based exact deduplication on full document content, entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    least,
    lit,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from farelane.llm.corpus import select_id_and_text, filter_documents
from farelane.operators.joins import lookup_join
from farelane.operators.reuse import materialize

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"

# Range partitioning collects a sample of keys on the driver, so keys hold only a text's prefix and
# hash. Full texts are sorted and compared within each partition.
PREFIX_BYTES = 24

# Skewed duplicate groups are detected by sampling and salted into slices of about this many rows.
# Groups outside the largest hold less than 1 / MAX_SLICED_GROUPS of the rows each and need no salt.
SLICE_ROWS = 256
SAMPLE_FRACTION = 1 / 32
MAX_SLICED_GROUPS = 100_000


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space and return the UTF-8 bytes."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ").cast("binary")


def exact_copies(docs: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Find exact duplicates, returning (doc_id, keep_id, group_size, kept, text_sha256) per row.

    Normalised texts are range partitioned, ordered by Spark's external sort, and compared in full
    with the adjacent row. Equality never relies on a hash alone. Large groups are salted across
    partitions, then merged by a second, much smaller sort over the first text of each slice.
    `text_sha256` is the digest of the normalised text.

    Exactly one row per group is kept, even if its smallest id is duplicated. Null ids sort last.
    Null and empty texts form one group, and texts are never truncated for comparison.
    """
    normalized = select_id_and_text(docs).select(
        "doc_id", normalize_whitespace(col("text")).alias("content")
    )
    keyed = normalized.withColumns(
        {"lead": substring("content", 1, PREFIX_BYTES), "hash": xxhash64("content")}
    )
    salt = xxhash64("doc_id", spark_partition_id())
    salted = keyed.join(
        broadcast(_find_skewed_groups(keyed, slice_rows)), "hash", "left"
    ).select(
        *keyed.columns, pmod(salt, "slices").alias("slice"), lit(1).alias("group_size")
    )
    is_slice_representative = col("kept") & col("slice").isNotNull()
    runs = _aggregate_duplicate_runs(salted, "lead", "hash", "slice").withColumns(
        {
            "text_sha256": sha2("content", 256),
            "content": when(is_slice_representative, col("content")),
        }
    )
    runs = materialize(runs, "sorted-texts")

    join_keys = ["lead", "hash", "slice", "slice_run"]
    runs = runs.withColumnRenamed("run", "slice_run")
    merged_groups = _aggregate_duplicate_runs(
        runs.where(is_slice_representative), "lead", "hash"
    ).select(*join_keys, struct("keep_id", "group_size", "kept").alias("whole"))
    joined = lookup_join(
        runs, materialize(merged_groups, "large-groups"), join_keys, "left"
    )
    return joined.select(
        "doc_id",
        coalesce("whole.keep_id", "keep_id").alias("keep_id"),
        coalesce("whole.group_size", "group_size").alias("group_size"),
        (col("kept") & coalesce("whole.kept", lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Return the rows `exact_copies` keeps, unchanged. See `filter_documents` for duplicate ids."""
    return filter_documents(docs, exact_copies(docs))


def _find_skewed_groups(keyed: DataFrame, slice_rows: int) -> DataFrame:
    """Estimate the number of `slices` per skewed hash. Affects the plan, never the result."""
    num_partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_counts = keyed.sample(SAMPLE_FRACTION, seed=0).groupBy("hash").count()
    num_slices = least(
        ceil(col("count") / SAMPLE_FRACTION / slice_rows), lit(4 * num_partitions)
    )
    skewed = (
        sample_counts.where(num_slices > 1)
        .orderBy(desc("count"), "hash")
        .limit(MAX_SLICED_GROUPS)
    )
    return skewed.select("hash", num_slices.alias("slices"))


def _aggregate_duplicate_runs(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Sort by content within `partition_cols` and aggregate over each `run` of equal content.

    Range partitioning already co-locates rows with the same key, so the windows add no shuffle.
    """
    # The rank increments whenever the content differs from the previous row's.
    run_id = dense_rank().over(Window.partitionBy(*partition_cols).orderBy("content"))
    run_window = Window.partitionBy(*partition_cols, "run").orderBy(
        asc_nulls_last("doc_id"), "slice"
    )
    full_run_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.repartitionByRange(*partition_cols).withColumn("run", run_id)
    return ranked.withColumns(
        {
            "keep_id": F.min("doc_id").over(full_run_window),
            "group_size": F.sum("group_size").over(full_run_window),
            "kept": row_number().over(run_window) == 1,
        }
    )
