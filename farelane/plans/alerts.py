"""Alert and trigger tag reports for the stored live rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    nullif,
    to_date,
    when,
)

from farelane.functions.alerts import (
    alert_priority,
    is_alerting,
    is_high_surge,
    render_messages,
    tag_group,
    parse_trigger_tags,
)
from farelane.functions.measures import ride_count
from farelane.functions.quality import distance_tag
from farelane.functions.times import is_rush_hour
from farelane.functions.weather import CLEAR, weather, weather_severity
from farelane.serving import NO_SLICERS, Slicers, listed_rides
from farelane.sources.messages import TAG_SEPARATOR
from farelane.workspace import Workspace

HOT_ZONE_DEMAND = "high"


def alert_message_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the chat message fields for each live ride that triggers an alert."""
    alerting_rides = Workspace(spark, data_dir).read("live_rides").where(is_alerting())
    message_cols = [expr.alias(name) for name, expr in render_messages().items()]
    return alerting_rides.select("ride_id", "stored_at", *message_cols)


def alert_volume_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per day and priority, and compute their share of that day's rides."""
    rides = Workspace(spark, data_dir).read("live_rides")
    alert_counts = rides.groupBy(
        to_date("event_time").alias("alert_date"), alert_priority().alias("priority")
    ).agg(
        count("*").alias("alerts"),
        count_if(is_high_surge()).alias("high_surge"),
        count_distinct("source").alias("sources"),
    )
    # Drop the null-priority group last, so that the daily total includes rides without an alert.
    share = col("alerts") / F.sum("alerts").over(Window.partitionBy("alert_date"))
    return alert_counts.withColumn("share", share).dropna(subset="priority")


def alert_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live rides per trigger tag, and classify tags as data quality, weather or business."""
    rides = Workspace(spark, data_dir).read("live_rides")
    # Pre-aggregate by trigger string so that each distinct value is parsed only once.
    counts = (
        rides.dropna(subset="alert_trigger").groupBy("alert_trigger").agg(ride_count())
    )
    tags = counts.select(
        explode(parse_trigger_tags(col("alert_trigger"))).alias("tag"), "rides"
    )
    return (
        tags.groupBy("tag")
        .agg(F.sum("rides").alias("rides"))
        .select(
            "tag",
            tag_group(col("tag")).alias("tag_group"),
            "rides",
            (col("rides") / rides.agg(count("*")).scalar()).alias("share"),
        )
    )


def ride_context_tags(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Derive trigger tags from each ride's column values, ignoring the tags set by the producer."""
    in_rush_hour = is_rush_hour(col("event_time"))
    tags = concat_ws(
        TAG_SEPARATOR,
        when(in_rush_hour, "RUSH HOUR"),
        when(weather_severity() != CLEAR, "WEATHER"),
        when(col("demand_level") == HOT_ZONE_DEMAND, "HOT ZONE"),
        distance_tag(),
    )
    return listed_rides(Workspace(spark, data_dir), slicers, "demand_level").select(
        "ride_id",
        "event_time",
        "source",
        "demand_level",
        in_rush_hour.alias("is_rush_hour"),
        weather().alias("weather"),
        nullif(tags, lit("")).alias("context_tags"),
    )
