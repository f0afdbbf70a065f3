"""Enrich batch or streaming rides with manually maintained dimensions. Names must match exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from farelane.operators.joins import lookup_join

DEFAULT_SERVICE_TIER = "Other"


def join_known_locations(
    rides: DataFrame, locations: DataFrame, *location_cols: str | Column
) -> DataFrame:
    """Keep rides with an event time and a known source location, and add its `location_cols`."""
    location_lookup = locations.select(
        col("location_name").alias("source"), *location_cols
    )
    timestamped_rides = rides.where(col("event_time").isNotNull())
    return lookup_join(
        timestamped_rides,
        location_lookup,
        "source",
        "inner" if location_cols else "left_semi",
    )


def with_service_tier(rides: DataFrame, car_classes: DataFrame) -> DataFrame:
    """Add the `service_tier` of each ride's car class."""
    enriched = lookup_join(
        rides, car_classes.select("name", "service_tier"), "name", "left"
    )
    return enriched.withColumn(
        "service_tier", coalesce("service_tier", lit(DEFAULT_SERVICE_TIER))
    )
