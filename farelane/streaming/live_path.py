"""End-to-end streaming pipeline: ingestion, zone assignment, rule-based pricing and prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from farelane.functions.numbers import round_cents
from farelane.models.published import PublishedModels, day_after_history, retrain_all
from farelane.models.registry import ModelRegistry
from farelane.schemas import WHOLE, build_schema
from farelane.serving import (
    DASHBOARD_SCHEMA,
    build_dashboard_rows,
    get_or_build_serving_models,
)
from farelane.streaming.alert_delivery import AlertDelivery, configured_channel
from farelane.streaming.gate import DerivedTable, IngestPipeline
from farelane.streaming.runner import AVAILABLE_NOW, Pace
from farelane.workspace import Workspace

DASHBOARD_TABLE_SCHEMA = build_schema(
    build_schema(message_id=WHOLE, model_version=WHOLE), DASHBOARD_SCHEMA
)


class LiveScoringPipeline:
    """An ingest pipeline that also writes enriched, scored rides to the `dashboard` table.

    Every micro-batch uses the registry's current release and records its version as
    `model_version`, so a running stream picks up a newly published release automatically.
    """

    def __init__(
        self, workspace: Workspace, registry: ModelRegistry, strict: bool = False
    ):
        self._registry = registry
        self._table = workspace.batch_table("dashboard", DASHBOARD_TABLE_SCHEMA)
        self.gate = IngestPipeline(
            workspace, [DerivedTable(self._table, self._score)], strict
        )

    def dashboard(self) -> DataFrame:
        """Return the rides scored so far."""
        return self.gate.current(self._table)

    def _score(self, rides: DataFrame) -> DataFrame:
        release = self._registry.current()
        scored = build_dashboard_rows(
            rides, PublishedModels(self._registry.spark, release)
        )
        return scored.withColumn("model_version", lit(release.version).cast("long"))


def speed_layer_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    strict: bool = False,
) -> DataFrame:
    """Ingest queue messages, score them with the saved models and write the dashboard table.

    If a chat channel is configured, alerts are also posted to it.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    get_or_build_serving_models(workspace)
    pipeline = LiveScoringPipeline(workspace, workspace.registry, strict)
    if channel := configured_channel(spark):
        AlertDelivery(pipeline.gate, channel).run_with_gate(pace)
    else:
        pipeline.gate.run(pace)
    return pipeline.dashboard().select(
        "message_id",
        "ride_id",
        "event_time",
        "source",
        "name",
        "distance",
        "surge_multiplier",
        "cluster_id",
        "actual_price",
        "predicted_price",
    )


def stream_model_replacement(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cut: date | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Retrain and hot-swap the zones, price rules and fare model while the stream keeps scoring.

    The new models are trained on the history before `cut` (default: the full history). Rides that
    arrive before publication use the old release and later rides use the new one; no ride is
    delayed or scored twice. With a trigger interval, the stream then runs until stopped. Without
    one, it terminates after also processing the messages that arrived during training.

    Returns each ride's original prediction alongside the new release's prediction, to show the
    price impact of the replacement.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    registry = workspace.own_registry
    history = workspace.read("ride_history")
    active_release = get_or_build_serving_models(workspace).release
    if not registry.current().version:
        registry.publish(**active_release.folders())

    pipeline = LiveScoringPipeline(workspace, registry)
    query = pipeline.gate.start(
        workspace.read_stream("ride_messages", pace.files_per_batch), pace
    )
    try:
        locations = workspace.read("locations")
        training_table = workspace.table("training_data")
        cut = cut or day_after_history(history)
        models = retrain_all(registry, history, locations, training_table, cut)
        query.awaitTermination()
    finally:
        query.stop()
    pipeline.gate.run(Pace(files_per_batch=pace.files_per_batch))

    original_scores = pipeline.dashboard().withColumnRenamed(
        "predicted_price", "price_on_arrival"
    )
    rescored = models.fare_model().predict(original_scores)
    return rescored.select(
        "message_id",
        "ride_id",
        "event_time",
        "source",
        "name",
        "cluster_id",
        "actual_price",
        "model_version",
        col("price_on_arrival").alias("predicted_price"),
        lit(models.release.version).cast("long").alias("new_model_version"),
        round_cents(col("predicted_price")).alias("new_predicted_price"),
    )
