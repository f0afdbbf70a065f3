"""Streaming queries that each maintain a small summary table.

None of them uses a watermark, so a late ride still updates its window. State is stored on disk,
and each micro-batch accesses only the keys it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct, window

from farelane.functions.measures import (
    average_surge,
    high_surge_rides,
    hour_start,
    revenue,
    ride_count,
)
from farelane.functions.quality import (
    SHORT_TAG,
    accuracy_counts,
    distance_tag,
    has_missing_data,
)
from farelane.functions.weather import weather
from farelane.models.price_rules import with_rule_price
from farelane.models.published import get_or_build_models
from farelane.operators.enrich import join_known_locations
from farelane.operators.reuse import cached
from farelane.schemas import BOOLEAN, NUMBER, TIME, WHOLE, build_schema
from farelane.serving import score, get_or_build_serving_models
from farelane.sources.messages import MALFORMED_JSON, UNDECODABLE, validate_messages
from farelane.sources.tables import partition_by_day, partition_by_hash
from farelane.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    track_first_row_per_key,
    start_update_stream,
    upsert_aggregate,
)
from farelane.workspace import Workspace

# Expected error rates as 1 in N: 2% of rides have missing data and 0.5% of messages are rejected.
RIDES_PER_MISSING = 50
MESSAGES_PER_REJECT = 200

LOCATION_BUCKETS = 4
REJECTION_RATES_SCHEMA = build_schema(
    hour_start=TIME,
    messages=WHOLE,
    rejected=WHOLE,
    unreadable=WHOLE,
    rejected_rate=NUMBER,
    above_expected=BOOLEAN,
    last_batch=WHOLE,
)


def _stream_rides_at_known_locations(workspace: Workspace, pace: Pace) -> DataFrame:
    rides = workspace.read_stream("live_rides", pace.files_per_batch)
    return join_known_locations(rides, workspace.read("locations"))


def stream_live_kpis(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ride count, revenue and average surge per 15-minute window in `live_kpis`."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    rules = get_or_build_models(workspace, price_rules=True).price_rules()
    kpis = (
        with_rule_price(_stream_rides_at_known_locations(workspace, pace), rules)
        .groupBy(window("event_time", "15 minutes")["start"].alias("window_start"))
        .agg(ride_count(), revenue().alias("revenue"), average_surge())
    )
    key = ["window_start"]
    partitioning = partition_by_day("window_start")
    return upsert_aggregate(kpis, workspace, "live_kpis", key, partitioning, pace)


def stream_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the fare model's hourly error against the rule-based price in `model_accuracy`."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    rides = workspace.read_stream("live_rides", pace.files_per_batch)
    error_metrics = (
        score(rides, get_or_build_serving_models(workspace))
        .dropna(subset="actual_price")
        .groupBy(hour_start())
        .agg(
            count("*").alias("priced_rides"),
            avg("abs_error").alias("mae"),
            (avg("mape") * 100).alias("mape_pct"),
            *accuracy_counts(col("accuracy_status")),
        )
    )
    key = ["hour_start"]
    partitioning = partition_by_day("hour_start")
    return upsert_aggregate(
        error_metrics, workspace, "model_accuracy", key, partitioning, pace
    )


def stream_surge_by_source(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain surge metrics per location (1-hour window, 15-minute slide) in `surge_by_source`."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    window_start = window("event_time", "1 hour", "15 minutes")["start"].alias(
        "window_start"
    )
    surge_metrics = (
        _stream_rides_at_known_locations(workspace, pace)
        .dropna(subset="surge_multiplier")
        .groupBy("source", window_start)
        .agg(
            ride_count(),
            average_surge(),
            F.max("surge_multiplier").alias("max_surge"),
            high_surge_rides(),
        )
    )
    key = ["source", "window_start"]
    partitioning = partition_by_day("window_start")
    return upsert_aggregate(
        surge_metrics, workspace, "surge_by_source", key, partitioning, pace
    )


def stream_current_conditions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one row per location in `current_conditions`, from its latest ride by event time."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    reading_columns = ("temperature", "precip_intensity", "surge_multiplier")
    latest = F.max(struct("event_time", "stored_at", *reading_columns)).alias("latest")
    conditions = (
        _stream_rides_at_known_locations(workspace, pace)
        .groupBy("source")
        .agg(ride_count(), latest)
        .select("source", "rides", "latest.*")
        .select(
            "source",
            "rides",
            "event_time",
            *reading_columns,
            weather().alias("weather"),
        )
    )
    key = ["source"]
    partitioning = partition_by_hash("source", LOCATION_BUCKETS)
    return upsert_aggregate(
        conditions, workspace, "current_conditions", key, partitioning, pace
    )


def stream_missing_data_rate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the hourly missing-data rate and count of too-short rides in `missing_data_rate`."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    total_count = count("*")
    missing_count = count_if(has_missing_data())
    rates = (
        workspace.read_stream("live_rides", pace.files_per_batch)
        .dropna(subset="event_time")
        .groupBy(hour_start())
        .agg(
            ride_count(),
            missing_count.alias("missing"),
            count_if(distance_tag() == SHORT_TAG).alias("too_short"),
            (missing_count / total_count).alias("missing_rate"),
            (missing_count * RIDES_PER_MISSING > total_count).alias("above_expected"),
        )
    )
    key = ["hour_start"]
    partitioning = partition_by_day("hour_start")
    return upsert_aggregate(
        rates, workspace, "missing_data_rate", key, partitioning, pace
    )


def stream_malformed_rate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the hourly rate of queue messages that fail validation in `malformed_rate`.

    Each message is counted once, no matter how late it is redelivered: message IDs are
    deduplicated against the streaming state, and each batch adds counts only for new IDs.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    table = workspace.summary_table(
        "malformed_rate", REJECTION_RATES_SCHEMA, partition_by_day("hour_start")
    )

    def merge_batch_counts(batch: DataFrame, batch_id: int) -> None:
        new_messages_by_hour = batch.where("is_new").groupBy(hour_start("publish_time"))
        counts = new_messages_by_hour.agg(
            count("*").alias("messages"),
            count("reason").alias("rejected"),
            count_if(col("reason").isin(UNDECODABLE, MALFORMED_JSON)).alias(
                "unreadable"
            ),
            lit(batch_id).cast("long").alias("last_batch"),
        )
        with cached(counts):
            partitions = table.partitions_of(counts)
            existing = table.read(partitions).select(*counts.columns)
            # Keep replays idempotent: hours this batch has already updated carry its batch ID.
            increments = counts.join(
                existing, ["hour_start", "last_batch"], "left_anti"
            )
            table.replace_partitions(
                partitions, _rejection_rates(existing.unionByName(increments))
            )

    validated = validate_messages(
        workspace.read_stream("ride_messages", pace.files_per_batch)
    )
    messages = track_first_row_per_key(
        validated["message_id", "publish_time", "reason"], ["message_id"], []
    )
    checkpoint = workspace.checkpoint("malformed_rate")
    start_update_stream(
        messages, merge_batch_counts, checkpoint, pace
    ).awaitTermination()
    return table.read().drop("last_batch")


def _rejection_rates(counts: DataFrame) -> DataFrame:
    message_count = F.sum("messages")
    rejected_count = F.sum("rejected")
    return counts.groupBy("hour_start").agg(
        message_count.alias("messages"),
        rejected_count.alias("rejected"),
        F.sum("unreadable").alias("unreadable"),
        (rejected_count / message_count).alias("rejected_rate"),
        (rejected_count * MESSAGES_PER_REJECT > message_count).alias("above_expected"),
        F.max("last_batch").alias("last_batch"),
    )
