"""Helpers for starting streaming queries, tracking state and writing to sinks."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelane.operators.dedupe import first_per_key
from farelane.session import temporary_settings
from farelane.sources.tables import Partitioning
from farelane.workspace import Workspace

BatchWriter = Callable[[DataFrame, int], None]

# Number of state store partitions, fixed when a stream first starts. Each partition writes files
# in every batch, so the default is capped at the cluster's core count.
STATE_PARTITIONS_SETTING = "spark.farelane.statePartitions"

_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Without an `interval`, the query processes the available data and terminates. With one, such
    as '30 seconds', it keeps running. `files_per_batch` limits the size of a micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def trigger(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)


AVAILABLE_NOW = Pace()


def start_batches(
    stream: DataFrame,
    write: BatchWriter,
    checkpoint: str,
    pace: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query. `write` must be idempotent: the last batch may be replayed."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write)
    return pace.trigger(writer).option("checkpointLocation", checkpoint).start()


def start_update_stream(
    aggregate: DataFrame, write: BatchWriter, checkpoint: str, pace: Pace
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch's changed groups to `write`.

    `write` must consume every row, even on replay, because Spark saves state as rows are read.
    """
    spark = aggregate.sparkSession
    config_key = "spark.sql.shuffle.partitions"
    # This setting can only be passed through the session config, which a query copies at startup.
    with _start_lock:
        default = min(
            int(spark.conf.get(config_key)), spark.sparkContext.defaultParallelism
        )
        num_partitions = spark.conf.get(STATE_PARTITIONS_SETTING, str(default))
        with temporary_settings(spark, {config_key: num_partitions}):
            return start_batches(
                aggregate, write, checkpoint, pace, output_mode="update"
            )


def track_first_row_per_key(
    stream: DataFrame, key: Sequence[str | Column], order_by: Sequence[str]
) -> DataFrame:
    """For each key in a micro-batch, emit its first row by `order_by` across all batches.

    Use with `start_update_stream`. Adds `stored_at` (when that row was stored), `deliveries` (the
    key's row count so far), `is_new` (the row arrived in this batch) and `was_known` (the key
    appeared in an earlier batch). Each batch reads state only for its own keys, and duplicates
    are partially aggregated before the shuffle.
    """
    # The timestamp is constant within a batch and across its replays, so it identifies the batch.
    batch_time = current_timestamp()
    first_rows = first_per_key(
        stream.withColumn("stored_at", batch_time),
        key,
        [*order_by, "stored_at"],
        also=[count("*").alias("deliveries"), F.min("stored_at").alias("known_since")],
    )
    flags = {
        "is_new": col("stored_at") == batch_time,
        "was_known": col("known_since") != batch_time,
    }
    return first_rows.withColumns(flags).drop("known_since")


def append_stream_to_table(
    stream: DataFrame, workspace: Workspace, name: str, pace: Pace
) -> DataFrame:
    """Append a stream to the table `name`, and return the table once the query terminates.

    Spark's file sink logs the files of each committed batch, so a restart creates no duplicates.
    """
    writer = stream.writeStream.format("parquet")
    writer = writer.option("checkpointLocation", workspace.checkpoint(name))
    output_path = workspace.live_path(name)
    pace.trigger(writer).start(output_path).awaitTermination()
    return workspace.spark.read.schema(stream.schema).parquet(output_path)


def upsert_aggregate(
    aggregate: DataFrame,
    workspace: Workspace,
    name: str,
    key: Sequence[str],
    partitioning: Partitioning,
    pace: Pace,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into the table `name`, and return it.

    Each changed row holds its group's full totals, so the upsert is idempotent.
    """
    table = workspace.summary_table(name, aggregate.schema, partitioning)
    checkpoint = workspace.checkpoint(name)
    query = start_update_stream(
        aggregate, lambda batch, _: table.upsert(batch, key), checkpoint, pace
    )
    query.awaitTermination()
    return table.read()
