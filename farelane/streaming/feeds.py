"""Stateless streaming jobs that enrich incoming rides and append them to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.functions.quality import dq_status
from farelane.models.price_rules import with_rule_price
from farelane.models.published import get_or_build_models
from farelane.operators.enrich import join_known_locations
from farelane.serving import score, get_or_build_serving_models
from farelane.streaming.runner import AVAILABLE_NOW, Pace, append_stream_to_table
from farelane.workspace import Workspace


def stream_priced_rides(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append rides to `priced_feed` with coordinates, rule-based price and data quality status."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    rides = workspace.read_stream("live_rides", pace.files_per_batch)
    enriched_rides = join_known_locations(
        rides, workspace.read("locations"), "lat", "lon"
    )
    priced_rides = with_rule_price(
        enriched_rides, get_or_build_models(workspace, price_rules=True).price_rules()
    ).select(
        "ride_id",
        "event_time",
        "source",
        "name",
        "lat",
        "lon",
        "distance",
        "surge_multiplier",
        "actual_price",
        dq_status().alias("dq_status"),
    )
    return append_stream_to_table(priced_rides, workspace, "priced_feed", pace)


def stream_fare_scoring(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score incoming rides with the saved fare model and append them to `fare_predictions`.

    Rides with missing values or an unknown car class are also scored.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    rides = workspace.read_stream("live_rides", pace.files_per_batch)
    predictions = score(rides, get_or_build_serving_models(workspace)).select(
        "ride_id",
        "event_time",
        "source",
        "name",
        "distance",
        "surge_multiplier",
        "actual_price",
        "predicted_price",
    )
    return append_stream_to_table(predictions, workspace, "fare_predictions", pace)
