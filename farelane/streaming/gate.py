"""Ingest pipeline that validates queue messages and writes rides, dead letters and alerts.

Rides are deduplicated to the earliest message by publish time, then message ID. Any accepted
message takes precedence over one recovered from a dead letter. The top-ranked message per ride is
kept in keyed streaming state, so the cost of a batch doesn't grow with the number of stored rides.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from farelane.functions.alerts import alert_priority, is_alerting, severity_columns
from farelane.operators.joins import lookup_join
from farelane.operators.reuse import cached, materialize
from farelane.schemas import (
    RIDE_SCHEMA,
    RIDE_MESSAGES_SCHEMA,
    TEXT,
    TIME,
    WHOLE,
    build_schema,
)
from farelane.sources.files import Files
from farelane.sources.inputs import ParquetInput
from farelane.sources.messages import (
    MISSING_FIELD,
    UNKNOWN_FIELD,
    is_accepted,
    missing_fields,
    validate_messages,
)
from farelane.sources.stored_rides import PARSED_MESSAGE_SCHEMA, StoredRides
from farelane.sources.tables import BatchTable, Table
from farelane.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    track_first_row_per_key,
    start_update_stream,
)
from farelane.workspace import Workspace

log = logging.getLogger(__name__)

MESSAGE_ORDER = ("recovered", "publish_time", "message_id")
REJECTIONS_SCHEMA = build_schema(RIDE_MESSAGES_SCHEMA, reason=TEXT, deliveries=WHOLE)
RECEIPTS_SCHEMA = build_schema(
    message_id=WHOLE,
    publish_time=TIME,
    ride_id=TEXT,
    reason=TEXT,
    missing_fields=ArrayType(TEXT),
)
ALERTS_SCHEMA = build_schema(
    PARSED_MESSAGE_SCHEMA, priority=WHOLE, color=WHOLE, title=TEXT
)


class DerivedTable(NamedTuple):
    """A downstream table built incrementally from each batch of stored rides."""

    table: BatchTable
    derive: Callable[[DataFrame], DataFrame]


def raise_alerts(rides: DataFrame) -> DataFrame:
    """Return the rides that trigger an alert, with priority and severity columns."""
    alerts = rides.where(is_alerting()).withColumn("priority", alert_priority())
    return alerts.withColumns(severity_columns(col("priority")))


class IngestPipeline:
    """Manages a warehouse's ingest tables and the streaming query that populates them.

    `strict` also rejects rides that lack a required field. `receipts` keeps an audit row for every
    message so that `outcomes` can report on each. Once a pipeline has run with either option, it
    stays enabled for all pipelines on the same tables until the warehouse is reinitialized.
    """

    def __init__(
        self,
        workspace: Workspace,
        derived_tables: Sequence[DerivedTable] = (),
        strict: bool = False,
        receipts: bool = False,
    ):
        self.workspace = workspace
        self._files = Files(workspace.spark)
        self._options_note = workspace.live_path("gate.json")
        saved_options = self._files.read_json(self._options_note) or {}
        self._strict = strict or saved_options.get("strict", False)
        self._keeps_receipts = receipts or saved_options.get("receipts", False)
        self._rides = StoredRides(workspace.spark, workspace.warehouse_dir)
        self._rejections = workspace.batch_table("dead_letters", REJECTIONS_SCHEMA)
        self._receipts = workspace.batch_table("receipts", RECEIPTS_SCHEMA)
        self._replays = Table(
            workspace.spark, workspace.live_path("replays"), RIDE_MESSAGES_SCHEMA
        )
        self._alerts = workspace.batch_table("alerts", ALERTS_SCHEMA)
        self._followers = [DerivedTable(self._alerts, raise_alerts), *derived_tables]
        self._checkpoint = workspace.checkpoint("gate")

    def start(self, messages: DataFrame, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
        """Start or resume ingestion from any stream of (message_id, publish_time, body)."""
        spark = self.workspace.spark
        options = {"strict": self._strict, "receipts": self._keeps_receipts}
        if options != self._files.read_json(self._options_note):
            self._files.write_json(self._options_note, options)
        self._files.make_folder(self._replays.path)
        replays = ParquetInput(spark, self._replays.path, RIDE_MESSAGES_SCHEMA)
        incoming = messages.select(
            *RIDE_MESSAGES_SCHEMA.names, lit(False).alias("recovered")
        ).union(
            replays.read_stream(spark.readStream).withColumn("recovered", lit(True))
        )
        # Key rides by ride_id. Rides without one, and validation results, are keyed by message_id.
        has_id = col("is_ride") & col("ride_id").isNotNull()
        dedupe_key = ["is_ride", "ride_id", when(~has_id, col("message_id"))]
        deduped = track_first_row_per_key(
            self._entries(self._judge(incoming)), dedupe_key, MESSAGE_ORDER
        )
        return start_update_stream(deduped, self._route, self._checkpoint, pace)

    def run(self, pace: Pace = AVAILABLE_NOW) -> IngestPipeline:
        """Ingest the workspace's `ride_messages` until the stream terminates."""
        messages = self.workspace.read_stream("ride_messages", pace.files_per_batch)
        self.start(messages, pace).awaitTermination()
        self.update_followers()
        return self

    def rides(self) -> DataFrame:
        """Return all stored rides, deduplicated."""
        return self._rides.read()

    def alerts(self, written_since: float | None = None) -> DataFrame:
        """Return stored rides' alerts, optionally from `written_since` (epoch seconds) onward."""
        return self._rides.current(self._alerts, written_since)

    def current(self, table: BatchTable) -> DataFrame:
        """Read a derived table, excluding rows from superseded messages."""
        return self._rides.current(table)

    def dead_letters(self) -> DataFrame:
        """Return one row per rejected, unrecovered message, with its `deliveries` count."""
        rejections = self._rejections.read()
        if self._files.glob(f"{self._replays.path}/*.parquet"):
            recovered_ids = materialize(
                self.recovered_rides().select("message_id"), "recovered"
            )
            rejections = lookup_join(
                rejections, recovered_ids, "message_id", "left_anti"
            )
        grouped = rejections.groupBy(*RIDE_MESSAGES_SCHEMA.names, "reason")
        return grouped.agg(F.max("deliveries").alias("deliveries"))

    def recovered_rides(self) -> DataFrame:
        """Return the stored rides that were recovered by replaying dead letters."""
        return self.rides().where(col("dropped_keys").isNotNull())

    def outcomes(self) -> DataFrame:
        """Return receipts with their outcome (stored, duplicate or rejected) and `alerted` flag."""
        stored = self.rides().select("message_id", lit("stored").alias("outcome"))
        alerted = self.alerts().select("message_id", lit(True).alias("alerted"))
        fallback = when(is_accepted(), "duplicate").otherwise("rejected")
        receipts = self._receipts.read().join(stored, "message_id", "left")
        return receipts.join(alerted, "message_id", "left").withColumns(
            {
                "outcome": coalesce("outcome", fallback),
                "alerted": col("alerted").isNotNull(),
            }
        )

    def tables_by_time(self) -> list[tuple[BatchTable, str]]:
        """Return every batch table, paired with the timestamp column it is queried by."""
        return [
            (self._rides.table, "event_time"),
            (self._rides.corrections, "stored_at"),
            (self._rejections, "publish_time"),
            (self._receipts, "publish_time"),
            *[(derived.table, "event_time") for derived in self._followers],
        ]

    def update_followers(self) -> None:
        """Backfill missing batches in derived tables. Unlike in the stream, errors propagate."""
        for derived in self._followers:
            self._update(derived)

    def replay_dead_letters(self) -> None:
        """Requeue dead letters rejected only for unknown keys, to be revalidated without them.

        The stream picks them up in its next micro-batch, whether it is running or started later.
        """
        candidates = self.dead_letters().where(col("reason") == UNKNOWN_FIELD)
        candidates = candidates.select(
            *RIDE_MESSAGES_SCHEMA.names, lit(True).alias("recovered")
        )
        self._replays.append(
            self._judge(candidates)
            .where(is_accepted())
            .select(*RIDE_MESSAGES_SCHEMA.names)
        )

    def _judge(self, messages: DataFrame) -> DataFrame:
        is_repaired = col("recovered") & col("bad_key").isNull()
        validated = validate_messages(messages).withColumn(
            "reason", when(~is_repaired, col("reason"))
        )
        is_incomplete = lit(self._strict) & is_accepted() & (size(missing_fields()) > 0)
        return validated.withColumns(
            {
                "reason": when(is_incomplete, MISSING_FIELD).otherwise(col("reason")),
                "ride_id": when(is_accepted(), col("ride_id")),
                "missing_fields": when(is_incomplete, missing_fields()),
                "dropped_keys": when(is_repaired, col("unknown_keys")),
            }
        )

    def _entries(self, validated: DataFrame) -> DataFrame:
        """Explode messages into state rows: the ride if `is_ride`, else the validation result."""
        needs_audit = ~col("recovered") & (~is_accepted() | lit(self._keeps_receipts))
        is_ride_flags = array_compact(
            array(when(is_accepted(), True), when(needs_audit, False))
        )
        ride_columns = [
            name for name in (*RIDE_SCHEMA.names, "dropped_keys") if name != "ride_id"
        ]
        return validated.withColumn("is_ride", explode(is_ride_flags)).select(
            "is_ride",
            *MESSAGE_ORDER,
            "ride_id",
            "reason",
            "missing_fields",
            *[_null_unless(col("is_ride"), name) for name in ride_columns],
            _null_unless(~is_accepted(), "body"),
        )

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Rides are written last and mark the batch as committed."""
        should_store = col("is_ride") & col("is_new")
        with cached(batch_df):
            counts = batch_df.agg(
                count("reason"), count_if(should_store & col("was_known"))
            )
            num_rejected, num_corrected = counts.first()
            self._rejections.append(
                batch_df.where(~is_accepted()) if num_rejected else None, batch_id
            )
            receipts = batch_df.where("is_new AND NOT is_ride")
            self._receipts.append(receipts if self._keeps_receipts else None, batch_id)
            rides = batch_df.where(should_store).withColumnRenamed(
                "was_known", "is_correction"
            )
            self._rides.append(rides, batch_id, has_corrections=num_corrected > 0)
        log.info("Stored batch %d in %s", batch_id, self._rides.table.path)
        for derived in self._followers:
            try:
                self._update(derived)
            except Exception:
                log.exception(
                    "%s is behind; the next batch retries it", derived.table.path
                )

    def _update(self, derived: DerivedTable) -> None:
        rides = self._rides.table
        for batch_id in range(derived.table.next_batch_id(), rides.next_batch_id()):
            derived.table.append(derived.derive(rides.batch(batch_id).read()), batch_id)


def _null_unless(condition: Column, name: str) -> Column:
    return when(condition, col(name)).alias(name)


def ride_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    strict: bool = False,
) -> DataFrame:
    """Run ingestion and return the stored rides, flagging those that triggered an alert."""
    rides = (
        IngestPipeline(Workspace(spark, data_dir, warehouse_dir), strict=strict)
        .run(pace)
        .rides()
    )
    return rides.select(
        "message_id", *RIDE_SCHEMA.names, is_alerting().alias("alerted")
    )


def strict_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Run ingestion, also rejecting incomplete rides, and return the outcome of every message.

    ID, timestamp, pickup location and car class are required. A rejected message never supersedes
    a complete copy of the ride, and `ride_id` is null if the payload fails schema validation.
    """
    pipeline = IngestPipeline(
        Workspace(spark, data_dir, warehouse_dir), strict=True, receipts=True
    ).run(pace)
    return pipeline.outcomes().select(
        "message_id", "ride_id", "outcome", "reason", "missing_fields", "alerted"
    )


def ingest_dead_letters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Run ingestion and return each dead letter with its original body and rejection reason."""
    return (
        IngestPipeline(Workspace(spark, data_dir, warehouse_dir))
        .run(pace)
        .dead_letters()
    )


def ingest_alert_dispatch(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Run ingestion and return one alert per stored ride with a high surge or an alert keyword."""
    alerts = (
        IngestPipeline(Workspace(spark, data_dir, warehouse_dir)).run(pace).alerts()
    )
    return alerts.select(
        "message_id",
        "ride_id",
        "event_time",
        "source",
        "surge_multiplier",
        "alert_trigger",
        "priority",
        "color",
        "title",
    )


def dead_letter_replay(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process the message backlog, then replay dead letters rejected only for unknown keys.

    Returns the recovered rides that have no accepted message, either earlier or later. Other dead
    letters are left in place, and the replay is idempotent.
    """
    pipeline = IngestPipeline(Workspace(spark, data_dir, warehouse_dir)).run()
    pipeline.replay_dead_letters()
    return (
        pipeline.run()
        .recovered_rides()
        .select("message_id", *RIDE_SCHEMA.names, "dropped_keys")
    )
