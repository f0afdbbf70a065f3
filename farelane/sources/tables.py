"""Parquet output tables. Every write can be retried after an interruption.

* `Table` is overwritten in full.
* `PartitionedTable` supports upserts, which rewrite only the affected partitions.
* `BatchTable` appends one numbered directory per load or micro-batch, and supports compaction.
* `DailyLog` also appends batches, partitioned by day, for streams that read their recent output.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    to_date,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.types import StructType

from farelane.schemas import TEXT, WHOLE, build_schema
from farelane.sources.files import Files

# A directory is considered committed once its success marker exists.
SUCCESS_MARKER = "_SUCCESS"
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}

SECONDS_PER_HOUR = 3600


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` that the optimizer recognizes as empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0, 0, 1, 1).select(*columns).limit(0)


class Table:
    """A single Parquet directory. If `schema` is omitted, it is inferred from the files."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(self.path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return a DataFrame over the written files."""
        df.write.options(**WRITE_OPTIONS).parquet(self.path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        df.write.options(**WRITE_OPTIONS).parquet(self.path, mode="append")

    def truncate(self) -> None:
        """Remove all rows, preserving the schema."""
        self.replace(empty_frame(self.spark, self.read().schema))


class Partitioning(NamedTuple):
    """The name of a low-cardinality partition column and the expression that computes it."""

    name: str
    value: Column


def partition_by_day(time_column: str) -> Partitioning:
    """Partition by calendar day. Rows with a null timestamp go to a sentinel date."""
    day = to_date(time_column).cast("string")
    return Partitioning("day", coalesce(day, lit("0001-01-01")))


def partition_by_hash(column: str, num_buckets: int) -> Partitioning:
    """Hash-partition into a fixed number of buckets, for tables without a natural date column."""
    return Partitioning(
        "bucket", pmod(xxhash64(column), lit(num_buckets)).cast("string")
    )


class PartitionedTable:
    """A table whose updates rewrite only the affected partitions.

    The new partitions are first staged in full and recorded in a pending manifest. If a job is
    interrupted while copying them into place, it completes the copy the next time it accesses the
    table. Assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partitioning: Partitioning,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._column, self._value = partitioning
        self._files = Files(spark)
        self._staging = f"{path}.staging"
        self._pending_note = f"{path}.pending.json"

    def exists(self) -> bool:
        return self._files.exists(f"{self.path}/{SUCCESS_MARKER}")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self.exists():
            return empty_frame(self.spark, self.schema)
        self._finish_pending()
        df = self._scan(self.path)
        if partitions is not None:
            df = df.where(col(self._column).isin(sorted(partitions)))
        return df.drop(self._column)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values for the rows in `df`."""
        return {value for (value,) in df.select(self._value).distinct().collect()}

    def replace(self, df: DataFrame) -> None:
        self._finish_pending()
        self._write(df, self.path)

    def replace_partitions(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite `partitions` with `df`, which may be derived from this table."""
        if not partitions:
            return
        if not self.exists():
            self.replace(df)
            return
        self._finish_pending()
        self._write(df, self._staging)
        self._files.write_json(self._pending_note, sorted(partitions))
        self._finish_pending()

    def upsert(self, updates: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert `updates` on `key_columns`. The key must determine the partition."""
        if not self.exists():
            self.replace(updates)
            return
        # Materialize `updates` first so that an upstream stateful stream is evaluated only once.
        updates = Table(self.spark, f"{self.path}.changes").replace(updates)
        affected_partitions = self.partitions_of(updates)
        unchanged = self.read(affected_partitions).join(
            updates, list(key_columns), "left_anti"
        )
        self.replace_partitions(affected_partitions, unchanged.unionByName(updates))

    def _scan(self, path: str) -> DataFrame:
        return self.spark.read.schema(
            build_schema(self.schema, **{self._column: TEXT})
        ).parquet(path)

    def _write(self, df: DataFrame, path: str) -> None:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        output_df = df.select(*self.schema.names, self._value.alias(self._column))
        writer = output_df.hint("rebalance", self._column).write.options(
            **WRITE_OPTIONS
        )
        writer.parquet(path, mode="overwrite", partitionBy=self._column)

    def _finish_pending(self) -> None:
        pending = self._files.read_json(self._pending_note)
        if not pending:
            return
        writer = self._scan(self._staging).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=self._column)
        staged_paths = self._files.glob(f"{self._staging}/{self._column}=*")
        for empty_partition in set(pending) - {
            path.rpartition("=")[2] for path in staged_paths
        }:
            partition = Table(
                self.spark, f"{self.path}/{self._column}={empty_partition}"
            )
            partition.replace(empty_frame(self.spark, self.schema))
        self._files.write_json(self._pending_note, [])


class BatchTable:
    """An append-only table with one directory per `batch_id`.

    Batches are written sequentially, numbered from zero. A committed batch is never rewritten,
    which makes micro-batch replays idempotent. Readers see only committed batches and find them by
    probing for success markers, which avoids listing the table directory.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = Files(spark)
        self._numbered = build_schema(schema, batch_id=WHOLE)

    def batch(self, batch_id: int) -> Table:
        return Table(self.spark, f"{self.path}/batch_id={batch_id}", self.schema)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self._files.exists(self._marker(batch_id))

    def written_at(self, batch_id: int) -> float:
        """Return the batch's commit time in epoch seconds."""
        return self._files.modified_at(self._marker(batch_id))

    def next_batch_id(self) -> int:
        """Return the number of committed batches, using O(log n) existence checks."""
        upper = 0
        while self.has(upper):
            upper = 2 * upper + 1
        return bisect_left(
            range(upper), True, upper // 2, key=lambda n: not self.has(n)
        )

    def batch_ids(self, written_since: float | None = None) -> range:
        """Return committed batch IDs, optionally from `written_since` (epoch seconds) onward."""
        committed_ids = range(self.next_batch_id())
        if written_since is None:
            return committed_ids
        return committed_ids[
            bisect_left(committed_ids, written_since, key=self.written_at) :
        ]

    def create(self) -> DataFrame:
        """Persist the schema of a table that has no batches yet, and read the table back."""
        self.batch(-1).replace(empty_frame(self.spark, self.schema))
        return self.spark.read.parquet(self.path).drop("batch_id")

    def append(self, df: DataFrame | None, batch_id: int) -> None:
        """Write a batch unless it is already committed. If `df` is None, no Spark job runs."""
        if self.has(batch_id):
            return
        if df is None:
            self._files.write_bytes(self._marker(batch_id), b"")
        else:
            self.batch(batch_id).replace(df.select(*self.schema.names))

    def append_batches(self, df: DataFrame, num_batches: int) -> None:
        """Backfill the table up to `num_batches` in one job. `df` must have a `batch_id` column."""
        missing_ids = range(self.next_batch_id(), num_batches)
        output_df = df.where(
            col("batch_id").between(missing_ids.start, missing_ids.stop - 1)
        )
        writer = (
            output_df.select(*self._numbered.names).hint("rebalance", "batch_id").write
        )
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy="batch_id")
        for batch_id in missing_ids:
            self.append(None, batch_id)

    def read(self, batch_ids: range | None = None) -> DataFrame:
        """Read all committed batches, or a contiguous range, including the `batch_id` column."""
        read_ids = self.batch_ids() if batch_ids is None else batch_ids
        # If only recent batches are requested, reading their directories directly is cheaper.
        if read_ids.start > 0 or not (manifest := self._compaction())["batches"]:
            return self._scan_batches(read_ids)
        compacted = self._scan(manifest["days"].values()).where(
            col("batch_id") < read_ids.stop
        )
        return compacted.unionByName(
            self._scan_batches(read_ids[manifest["batches"] :])
        )

    def compact(self, time: str) -> int:
        """Compact the batches added since the last compaction into a few files per day of `time`.

        Days without new rows keep their files. Affected days are written to a new directory, and a
        manifest then switches readers over atomically, so an interrupted compaction has no effect.
        Safe to run concurrently with the table's writer. Returns the number of days written.
        """
        manifest = self._compaction()
        new_batch_ids = range(manifest["batches"], self.next_batch_id())
        if not new_batch_ids:
            return 0
        new_df = self._scan_batches(new_batch_ids)
        day = partition_by_day(time).value.alias("day")
        affected_days = {d for (d,) in new_df.select(day).distinct().collect()}
        old_df = self._scan(
            manifest["days"][d] for d in affected_days & manifest["days"].keys()
        )
        output_dir = f"_compacted/{uuid.uuid4().hex[:12]}"
        merged_df = old_df.unionByName(new_df).select("*", day).hint("rebalance", "day")
        writer = merged_df.sortWithinPartitions("day", time).write
        writer.parquet(f"{self.path}/{output_dir}", partitionBy="day")
        day_dirs = manifest["days"] | {
            d: f"{output_dir}/day={d}" for d in affected_days
        }
        manifest_path = f"{self.path}/_compactions/{new_batch_ids.stop:012d}.json"
        self._files.write_json(
            manifest_path, {"batches": new_batch_ids.stop, "days": day_dirs}
        )
        return len(affected_days)

    def _compaction(self) -> dict:
        """Return the latest manifest: the compacted batch count and each day's directory."""
        return self._files.newest_json(f"{self.path}/_compactions") or {
            "batches": 0,
            "days": {},
        }

    def _scan_batches(self, batch_ids: range) -> DataFrame:
        return self._scan(
            (f"batch_id={batch_id}" for batch_id in batch_ids), basePath=self.path
        )

    def _scan(self, subdirs: Iterable[str], **options: str) -> DataFrame:
        paths = [f"{self.path}/{subdir}" for subdir in subdirs]
        if not paths:
            return empty_frame(self.spark, self._numbered)
        return self.spark.read.schema(self._numbered).options(**options).parquet(*paths)

    def _marker(self, batch_id: int) -> str:
        return f"{self.batch(batch_id).path}/{SUCCESS_MARKER}"


class DailyLog:
    """An append-only table partitioned by the day of its `time` column, then by batch.

    Reading a set of hours lists only the matching days, so the cost doesn't grow with the log.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, time: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._time = time

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. A replayed batch overwrites its previous output."""
        partition_cols = {
            "day": partition_by_day(self._time).value,
            "batch_id": lit(batch_id),
        }
        output_df = (
            df.select(*self.schema.names)
            .withColumns(partition_cols)
            .hint("rebalance", "day")
        )
        writer = output_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=list(partition_cols))

    def read(self) -> DataFrame:
        """Read all rows, including the `batch_id` column."""
        return self._scan([self.path])

    def read_around(self, df: DataFrame, margin_hours: int = 0) -> DataFrame:
        """Read logged rows for the clock hours present in `df`, plus or minus `margin_hours`."""
        epoch_hour = floor(unix_seconds(self._time) / SECONDS_PER_HOUR)
        window = sequence(col("own") - margin_hours, col("own") + margin_hours)
        hours = (
            df.select(epoch_hour.alias("own"))
            .distinct()
            .select(explode(window).alias("hour"))
        )
        hour_starts = hours.withColumn(
            "start", timestamp_seconds(col("hour") * SECONDS_PER_HOUR)
        )
        day_by_hour = dict(
            hour_starts.select("hour", partition_by_day("start").value).collect()
        )
        paths = [f"{self.path}/day={day}" for day in set(day_by_hour.values())]
        return self._scan(paths).where(_in_hours(self._time, day_by_hour.keys()))

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        schema = build_schema(self.schema, day=TEXT, batch_id=WHOLE)
        existing_paths = list(filter(Files(self.spark).exists, paths))
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = (
            reader.parquet(*existing_paths)
            if existing_paths
            else empty_frame(self.spark, schema)
        )
        return df.drop("day")


def _in_hours(time: str, epoch_hours: Iterable[int]) -> Column:
    """Build a filter for `epoch_hours` as contiguous ranges, for Parquet predicate pushdown."""
    predicates = []
    for _, group in groupby(
        enumerate(sorted(epoch_hours)), lambda pair: pair[1] - pair[0]
    ):
        hour_starts = [hour * SECONDS_PER_HOUR for _, hour in group]
        predicates.append(
            f"`{time}` >= timestamp_seconds({hour_starts[0]})"
            f" AND `{time}` < timestamp_seconds({hour_starts[-1] + SECONDS_PER_HOUR})"
        )
    return expr(" OR ".join(predicates) or "false")
