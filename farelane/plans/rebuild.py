"""End-to-end rebuild of the batch layer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelane.models.fares import CUTOFF_DATE
from farelane.models.price_rules import with_rule
from farelane.models.published import retrain_all
from farelane.operators.enrich import join_known_locations
from farelane.operators.reuse import cached
from farelane.plans.history import (
    open_export,
    quarantine_malformed_lines,
    filter_by_outcome,
)
from farelane.plans.training import holdout_figures
from farelane.schemas import RIDE_HISTORY_SCHEMA
from farelane.sources.history_csv import KEPT
from farelane.workspace import Workspace


def batch_layer_rebuild(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cut: date = CUTOFF_DATE,
) -> DataFrame:
    """Clean and load the raw CSV, fit rules and zones, then train and evaluate the fare model.

    Returns the holdout rides with their price rule, zone and predicted price. Each stage
    overwrites its table and the three models are published together, so an interrupted run is safe
    to retry. Readers use the previous models until the new ones are published.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    with cached(open_export(workspace).typed()) as lines:
        quarantine_malformed_lines(lines, workspace.table("broken_lines"))
        rides = filter_by_outcome(lines, KEPT).select(
            "line_id", *RIDE_HISTORY_SCHEMA.names
        )
        history = workspace.table("typed_history").replace(rides)

    locations = workspace.read("locations")
    training_table = workspace.table("training_data")
    models = retrain_all(
        workspace.own_registry, history, locations, training_table, cut
    )
    workspace.table("model_feature_importance").replace(models.feature_importance())

    predictions = with_rule(models.predict_holdout(history), models.price_rules())
    holdout = workspace.table("holdout_predictions").replace(
        join_known_locations(
            predictions, models.zoned_locations(), "cluster_id"
        ).select(
            "line_id",
            "id",
            "event_time",
            "source",
            "name",
            "price",
            "rate_per_mile",
            "base_fare",
            "cluster_id",
            "predicted_price",
        )
    )
    workspace.table("holdout_report").replace(holdout_figures(holdout))
    return holdout
