"""Helpers for reading corpus tables and filtering their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, crc32, lit, min_by, struct

from farelane.operators.joins import lookup_join, source_bytes
from farelane.operators.reuse import materialize
from farelane.session import configure_session

NUM_FOLDS = 5
MIN_TASK_BYTES = 2**20
SMALL_TASK_BYTES = 8 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def is_held_out() -> Column:
    """Check if a document is in the 20% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table only if it is too small for its scan to use all cores."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    size_bytes = source_bytes(docs)
    num_partitions = min(cores, size_bytes // MIN_TASK_BYTES)
    is_small = num_partitions > 1 and size_bytes < cores * SMALL_TASK_BYTES
    return docs.repartition(num_partitions, "doc_id") if is_small else docs


def filter_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter `docs` by `keep_flags`, which has one (doc_id, kept) row per input row.

    Rows with the same id, including null, are retained if any of them is marked as kept. They are
    then deduplicated by text, keeping the row that sorts first when cast to a string.
    """
    # Wrap the id in a struct to make the join null-safe.
    join_key = struct(col("doc_id").cast("long").alias("doc_id")).alias("key")
    flags_by_id = keep_flags.groupBy(join_key).agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    affected_ids = materialize(flags_by_id.where("NOT kept OR rows > 1"), "verdicts")
    joined = lookup_join(
        docs.select(join_key, struct("*").alias("row")), affected_ids, "key", "left"
    )
    retained = joined.where(col("kept").isNull()).select("row")
    if not affected_ids.where("kept").isEmpty():
        first_row = min_by("row", col("row").cast("string")).alias("row")
        deduplicated = joined.where("kept").groupBy("key", "row.text").agg(first_row)
        retained = retained.union(deduplicated.select("row"))
    return retained.select("row.*")
