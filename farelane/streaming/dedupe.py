"""Deduplicate redelivered rides in an unbounded stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farelane.operators.dedupe import first_per_key
from farelane.schemas import LIVE_RIDES_SCHEMA
from farelane.streaming.runner import AVAILABLE_NOW, Pace, start_batches
from farelane.workspace import Workspace


def stream_ride_dedupe(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    memory_hours: int = 1,
) -> DataFrame:
    """Append rides to `deduped_rides`, dropping IDs already seen within `memory_hours`.

    Rides with a null ID are always kept. A watermark would also drop late rides that aren't
    duplicates, so the output table serves as the deduplication state: each batch is anti-joined
    with the rides stored in the surrounding hours. Older IDs expire because their partitions are
    no longer read, and recent IDs survive a restart.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    sink = workspace.daily_log("deduped_rides", LIVE_RIDES_SCHEMA, time="stored_at")
    has_id = col("ride_id").isNotNull()

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = first_per_key(batch_df.where(has_id), ["ride_id"], ["stored_at"])
        if batch_id > 0:
            recent_df = sink.read_around(batch_df, memory_hours).where(
                col("batch_id") < batch_id
            )
            deduped_df = deduped_df.join(
                recent_df.select("ride_id"), "ride_id", "left_anti"
            )
        sink.append(deduped_df.unionByName(batch_df.where(~has_id)), batch_id)

    rides = workspace.read_stream("live_rides", pace.files_per_batch)
    start_batches(
        rides, deduplicate_batch, workspace.checkpoint("deduped_rides"), pace
    ).awaitTermination()
    return sink.read().drop("batch_id")
