"""Deliver the ingest pipeline's alerts to the operations chat channel.

Delivery reads the alerts table and is decoupled from ingestion, so a slow or unavailable webhook
can't block ride processing.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from farelane.functions.alerts import build_webhook_payload
from farelane.operators.dedupe import last_per_key
from farelane.operators.reuse import cached
from farelane.schemas import TEXT, WHOLE, build_schema
from farelane.sources.tables import BatchTable
from farelane.sources.webhook import (
    POST_RESULT_SCHEMA,
    REJECTED,
    SENT,
    SKIPPED,
    Poster,
    http_poster,
    post_all,
)
from farelane.streaming.gate import IngestPipeline
from farelane.streaming.runner import AVAILABLE_NOW, Pace, start_batches
from farelane.workspace import Workspace

log = logging.getLogger(__name__)

# The webhook URL is sensitive, and Spark redacts settings with 'secret' in their name.
WEBHOOK_SETTING = "spark.farelane.webhook.secretUrl"
DELIVERY_LOG_SCHEMA = build_schema(
    build_schema(message_id=WHOLE, ride_id=TEXT, priority=WHOLE, payload=TEXT),
    POST_RESULT_SCHEMA,
)

# Maximum tolerated clock skew between the driver and the file system.
CLOCK_TOLERANCE_SECONDS = 900


def configured_channel(spark: SparkSession) -> Poster | None:
    """Return a `Poster` for the URL in `WEBHOOK_SETTING`, or None if it is unset."""
    url = spark.conf.get(WEBHOOK_SETTING, None)
    return http_poster(url) if url else None


def _is_terminal_status() -> Column:
    return col("status").isin(SENT, REJECTED)


class AlertDelivery:
    """Delivers a pipeline's alerts at least once and logs the results in `alert_deliveries`.

    Alerts that failed, or were skipped because no webhook was available, are retried on the next
    run, after new alerts. Rejected alerts are not retried. The log survives a reset of the ingest
    tables, so reprocessing the queue sends no duplicates.
    """

    def __init__(self, pipeline: IngestPipeline, post: Poster | None):
        self._gate, self._post = pipeline, post
        self._log = BatchTable(
            pipeline.workspace.spark,
            pipeline.workspace.path("alert_deliveries"),
            DELIVERY_LOG_SCHEMA,
        )
        self._all_settled_before: float | None = None

    def run_with_gate(self, pace: Pace = AVAILABLE_NOW) -> AlertDelivery:
        """Run ingestion until it ends and deliver alerts, concurrently if `pace` is periodic."""
        delivery_query = self.start(pace) if pace.interval and self._post else None
        try:
            self._gate.run(pace)
        finally:
            if delivery_query:
                delivery_query.stop()
        self.deliver_pending()
        return self

    def start(self, pace: Pace) -> StreamingQuery:
        """Start a separate streaming query that delivers alerts at each trigger interval."""
        workspace = self._gate.workspace
        rate_stream = workspace.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        return start_batches(
            rate_stream, self._tick, workspace.checkpoint("alert_delivery"), pace
        )

    def deliver_pending(self) -> None:
        """Post pending alerts. Once none remain, advance the cutoff so old ones aren't reread."""
        start_time = time.time()
        batch_id = self._log.next_batch_id()
        with cached(self._unsent()) as pending_alerts:
            num_pending = pending_alerts.count()
            if num_pending:
                should_log = col("first_try") | (col("status") != SKIPPED)
                self._log.append(self._send(pending_alerts).where(should_log), batch_id)
                num_pending -= (
                    self._log.batch(batch_id)
                    .read()
                    .where(_is_terminal_status())
                    .count()
                )
        if num_pending:
            log.warning(
                "%d alerts were not posted; see %s", num_pending, self._log.path
            )
        else:
            self._all_settled_before = start_time - CLOCK_TOLERANCE_SECONDS

    def outcomes(self) -> DataFrame:
        """Return each alert's payload with its latest delivery result."""
        return last_per_key(self._log.read(), ["message_id"], "batch_id").drop(
            "batch_id"
        )

    def _unsent(self) -> DataFrame:
        attempts = self._log.read(self._log.batch_ids(self._all_settled_before))
        statuses = attempts.groupBy("message_id").agg(
            bool_or(_is_terminal_status()).alias("settled")
        )
        alerts = self._gate.alerts(self._all_settled_before).join(
            statuses, "message_id", "left"
        )
        is_first_attempt = col("settled").isNull()
        return alerts.where(is_first_attempt | ~col("settled")).select(
            "message_id",
            "ride_id",
            "priority",
            build_webhook_payload().alias("payload"),
            is_first_attempt.alias("first_try"),
        )

    def _send(self, alerts: DataFrame) -> DataFrame:
        if self._post:
            return post_all(
                alerts, self._post, order_by=[desc("first_try"), "priority"]
            )
        return alerts.withColumns(
            {
                "status": lit(SKIPPED),
                "attempts": lit(0).cast("long"),
                "error": lit(f"{WEBHOOK_SETTING} is not set."),
            }
        )

    def _tick(self, *_) -> None:
        try:
            self.deliver_pending()
        except Exception:
            log.exception("Alert delivery is behind; the next interval retries it")


def alert_webhook_delivery(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    post: Poster | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Run ingestion, post its alerts to the chat webhook, and return each delivery result.

    Uses `post` if given, falling back to the URL in `WEBHOOK_SETTING`. If neither is set, the
    rendered payloads are logged as 'skipped'.
    """
    pipeline = IngestPipeline(Workspace(spark, data_dir, warehouse_dir))
    return (
        AlertDelivery(pipeline, post or configured_channel(spark))
        .run_with_gate(pace)
        .outcomes()
    )
