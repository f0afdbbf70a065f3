"""Batch jobs over queue messages: backlog ingestion and validation audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    size,
    to_date,
    when,
)

from farelane.operators.dedupe import first_per_key
from farelane.operators.joins import exclude_existing_keys
from farelane.operators.reuse import cached, materialize
from farelane.schemas import LIVE_RIDES_SCHEMA, RIDE_MESSAGES_SCHEMA
from farelane.sources.messages import is_accepted, missing_fields, validate_messages
from farelane.workspace import Workspace

INITIAL_RIDES_BATCH_ID = 0


def ingest_merge_new_rides(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the queue backlog into the live table, inserting only rides with a new id.

    The warehouse's `merged_rides` starts as a copy of `live_rides`. Each merge appends one batch,
    never updates existing rows and is idempotent. New rides are deduplicated by keeping the
    earliest message. Rejected messages and those without a ride id go to `backlog_quarantine`.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    table = workspace.batch_table("merged_rides", LIVE_RIDES_SCHEMA)
    table.append(workspace.read("live_rides"), INITIAL_RIDES_BATCH_ID)

    reason = coalesce("reason", when(col("ride_id").isNull(), "missing_ride_id"))
    validated = validate_messages(workspace.read("ride_messages")).withColumn(
        "reason", reason
    )
    with cached(
        validated.withColumn("body", when(~is_accepted(), col("body")))
    ) as messages:
        rejected = messages.where(~is_accepted()).select(
            *RIDE_MESSAGES_SCHEMA.names, "reason"
        )
        workspace.table("backlog_quarantine").replace(rejected.distinct())

        accepted = messages.where(is_accepted()).withColumnRenamed(
            "publish_time", "stored_at"
        )
        accepted = accepted.select("message_id", *LIVE_RIDES_SCHEMA.names)
        deduped = first_per_key(accepted, ["ride_id"], ["stored_at", "message_id"])
        deduped = materialize(deduped, "backlog")

    table.append(
        exclude_existing_keys(deduped, table.read(), "ride_id"), table.next_batch_id()
    )
    is_new = col("batch_id") != INITIAL_RIDES_BATCH_ID
    return table.read().select(*LIVE_RIDES_SCHEMA.names, is_new.alias("is_new"))


def ingest_essential_fields(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find accepted messages in which a required field is missing, null or empty.

    Only strict validation rejects these messages. This job writes them to `incomplete_messages`,
    including their bodies.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    accepted = validate_messages(workspace.read("ride_messages")).where(is_accepted())
    incomplete = accepted.where(size(missing_fields()) > 0).select(
        *RIDE_MESSAGES_SCHEMA.names, "ride_id", missing_fields().alias("missing_fields")
    )
    return (
        workspace.table("incomplete_messages")
        .replace(incomplete.distinct())
        .drop("body")
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily deliveries into redelivered, dead-lettered, duplicate and stored counts.

    A ride counts as stored on the day of its earliest message.
    """
    validated = validate_messages(
        Workspace(spark, data_dir).read("ride_messages")
    ).select(
        "message_id",
        "publish_time",
        is_accepted().alias("accepted"),
        when(is_accepted(), col("ride_id")).alias("ride_id"),
        col("ride_id").isNull().alias("nameless"),
    )
    # Grouping sets produce one row per message and one per ride id with a single scan and shuffle.
    grouped = validated.groupingSets(
        [["message_id"], ["ride_id"]], "message_id", "ride_id"
    ).agg(
        F.min("publish_time").alias("publish_time"),
        count("*").alias("deliveries"),
        bool_and("accepted").alias("accepted"),
        bool_and("nameless").alias("nameless"),
    )
    is_message = col("message_id").isNotNull()
    delivery_count = F.sum(when(is_message, col("deliveries")))
    accepted_count = count_if(is_message & col("accepted"))
    stored_count = count_if(
        when(is_message, col("accepted") & col("nameless")).otherwise(
            col("ride_id").isNotNull()
        )
    )
    return grouped.groupBy(to_date("publish_time").alias("publish_date")).agg(
        delivery_count.alias("deliveries"),
        (delivery_count - count_if(is_message)).alias("redeliveries"),
        (count_if(is_message) - accepted_count).alias("dead_letters"),
        (accepted_count - stored_count).alias("duplicate_rides"),
        stored_count.alias("stored_rides"),
    )


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize why and when messages were rejected, for follow-up with the producers.

    Returns one row per reason and `faulty_key`, which is a message's first unknown key or else its
    first key with an invalid value. It is null for messages that cannot be parsed.
    """
    rejected = validate_messages(
        Workspace(spark, data_dir).read("ride_messages")
    ).where(~is_accepted())
    faulty_key = coalesce(get("unknown_keys", 0), "bad_key").alias("faulty_key")
    return rejected.groupBy("reason", faulty_key).agg(
        count_distinct("message_id").alias("messages"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
        F.min("message_id").alias("example_message_id"),
    )
