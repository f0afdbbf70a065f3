"""Weather timelines per pickup location, derived from the readings on live rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from farelane.functions.measures import single_ride_totals, ride_totals
from farelane.functions.weather import CLEAR, onset_tag, weather_name, weather_severity
from farelane.operators.shuffles import pre_aggregate_where
from farelane.operators.timelines import estimate_reading_stats, runs
from farelane.serving import NO_SLICERS, listed_rides
from farelane.workspace import Workspace


def _weather_periods(workspace: Workspace) -> DataFrame:
    """Group rides into weather periods, using the maximum severity per location and timestamp."""
    rides = (
        listed_rides(workspace, NO_SLICERS)
        .withColumn("severity", weather_severity())
        .dropna(subset="severity")
    )
    is_hot_key, num_tasks = estimate_reading_stats(
        workspace.read("live_rides"), "source", "event_time"
    )
    readings = pre_aggregate_where(
        rides,
        is_hot_key,
        key=["source", "event_time"],
        aggregates=[F.max("severity").alias("severity"), *ride_totals()],
        alone=["severity", *single_ride_totals()],
    )
    sum_cols = ["rides", "surge_sum", "surge_count"]
    return runs(readings, "source", "event_time", "severity", sum_cols, tasks=num_tasks)


def weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of unchanged weather per location, with time range, demand and mean surge."""
    return _weather_periods(Workspace(spark, data_dir)).select(
        "source",
        "first_time",
        "last_time",
        "next_time",
        weather_name(col("severity")).alias("weather"),
        "rides",
        try_divide("surge_sum", "surge_count").alias("avg_surge"),
    )


def weather_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return storm and freeze onsets, assuming clear weather before a location's first reading."""
    previous_severity = coalesce("previous_state", lit(CLEAR))
    transitions = _weather_periods(Workspace(spark, data_dir)).select(
        "source",
        col("first_time").alias("event_time"),
        weather_name(previous_severity).alias("previous_weather"),
        onset_tag(previous_severity, col("severity")).alias("tag"),
    )
    return transitions.dropna(subset="tag")
