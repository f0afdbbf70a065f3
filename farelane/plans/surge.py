"""Reports on surge multiplier trends and drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_trunc, lit, try_divide

from farelane.functions.measures import (
    average_surge,
    high_surge_rides,
    hour_start,
    revenue,
    ride_count,
    ride_date,
    surge_min_max,
)
from farelane.functions.quality import SURGE_RANGE
from farelane.functions.times import is_rush_hour
from farelane.functions.weather import weather_name, weather_severity
from farelane.models.price_rules import fare_cents
from farelane.operators.enrich import with_service_tier
from farelane.operators.timelines import with_rolling_24h_totals
from farelane.serving import NO_SLICERS, Slicers, listed_rides, priced_rides
from farelane.workspace import Workspace


def surge_trend(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Compute hourly citywide surge statistics with a rush hour flag."""
    return (
        listed_rides(Workspace(spark, data_dir), slicers)
        .groupBy(hour_start())
        .agg(ride_count(), average_surge(), *surge_min_max(), high_surge_rides())
        .withColumn("is_rush_hour", is_rush_hour(col("hour_start")))
    )


def surge_heartbeat(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Compute per-minute surge statistics with a ride-weighted 24-hour rolling average."""
    minute_stats = (
        listed_rides(Workspace(spark, data_dir), slicers)
        .dropna(subset="surge_multiplier")
        .groupBy(date_trunc("minute", "event_time").alias("minute_start"))
        .agg(ride_count(), F.sum("surge_multiplier").alias("surge"), *surge_min_max())
    )
    return with_rolling_24h_totals(
        minute_stats, "minute_start", ["rides", "surge"]
    ).select(
        "minute_start",
        "rides",
        (col("surge") / col("rides")).alias("avg_surge"),
        "min_surge",
        "max_surge",
        (col("surge_24h") / col("rides_24h")).alias("trend_24h"),
    )


def surge_driver_breakdown(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Compute surge and lift over the overall mean by rush hour, pickup demand and weather."""
    segments = (
        listed_rides(Workspace(spark, data_dir), slicers, "demand_level")
        .dropna(subset="surge_multiplier")
        .groupBy(
            is_rush_hour(col("event_time")).alias("is_rush_hour"),
            "demand_level",
            weather_severity().alias("weather"),
        )
        .agg(ride_count(), F.sum("surge_multiplier").alias("surge"), high_surge_rides())
    )
    # An unpartitioned window is safe here: there is one row per segment, a few dozen at most.
    global_window = Window.partitionBy()
    overall_mean = F.sum("surge").over(global_window) / F.sum("rides").over(
        global_window
    )
    segment_mean = col("surge") / col("rides")
    return segments.select(
        "is_rush_hour",
        "demand_level",
        weather_name(col("weather")).alias("weather"),
        "rides",
        segment_mean.alias("avg_surge"),
        "high_surge_rides",
        try_divide(segment_mean, overall_mean).alias("lift"),
    )


def surge_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, in-range and out-of-range surge values per day across all live rides."""
    surge, (lower_bound, upper_bound) = col("surge_multiplier"), SURGE_RANGE
    rides = Workspace(spark, data_dir).read("live_rides")
    return rides.groupBy(ride_date()).agg(
        ride_count(),
        count_if(surge.isNull()).alias("missing"),
        count_if(surge < lower_bound).alias("below_range"),
        count_if(surge.between(lower_bound, upper_bound)).alias("in_range"),
        count_if(surge > upper_bound).alias("above_range"),
        *surge_min_max(),
    )


def surge_revenue_uplift(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Compute revenue uplift from surge pricing by service tier and rush hour flag.

    `uplift` is revenue minus what the same rides would have cost at a surge multiplier of 1.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    rides = priced_rides(workspace, slicers).dropna(subset="fare_cents")
    uplift_cents = F.sum(col("fare_cents") - fare_cents(surge=lit(1.0)))
    return (
        with_service_tier(rides, workspace.read("car_classes"))
        .groupBy("service_tier", is_rush_hour(col("event_time")).alias("is_rush_hour"))
        .agg(
            count("*").alias("priced_rides"),
            count_if(col("surge_multiplier") > 1).alias("surged_rides"),
            revenue().alias("revenue"),
            (uplift_cents / 100).alias("uplift"),
            try_divide(uplift_cents, F.sum("fare_cents")).alias("uplift_share"),
        )
    )
