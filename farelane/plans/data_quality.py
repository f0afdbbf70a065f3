"""Reports and audits for the data-quality dashboard page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    inline,
    lit,
    struct,
    to_date,
    unix_micros,
    when,
)

from farelane.functions.measures import approx_quantiles, ride_count, ride_date
from farelane.functions.quality import (
    DISTANCE_TAGS,
    LONG_TRIP_MILES,
    SHORT_TRIP_MILES,
    trigger_contains,
    distance_tag,
    dq_status,
    extended_dq_status,
)
from farelane.functions.weather import ONSET_TAGS, weather_severity
from farelane.models.published import get_or_build_models
from farelane.operators.joins import lookup_join
from farelane.operators.medians import exact_medians
from farelane.operators.reuse import materialize
from farelane.operators.timelines import gaps
from farelane.serving import NO_SLICERS, Slicers, listed_rides
from farelane.workspace import Workspace

# A distance is an outlier if it is above or below its route's median by more than this factor.
SUSPECT_DISTANCE_FACTOR = 2
LATE_AFTER_SECONDS = 3600
NOTABLE_GAP_SECONDS = 600


def dq_status_share(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Compute the percentage of live rides that pass, have missing data or have a DQ tag."""
    rides = listed_rides(Workspace(spark, data_dir), slicers)
    counts = rides.groupBy(dq_status().alias("dq_status")).agg(ride_count())
    total = F.sum("rides").over(Window.partitionBy())
    return counts.withColumn("pct", col("rides") * 100 / total)


def dq_status_extended(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Compute the daily percentage of rides in each of the five extended data-quality statuses.

    The extended rule also flags zero distance and maximum surge.
    """
    rides = listed_rides(Workspace(spark, data_dir), slicers)
    counts = rides.groupBy(ride_date(), extended_dq_status().alias("dq_status")).agg(
        ride_count()
    )
    daily_total = F.sum("rides").over(Window.partitionBy("ride_date"))
    return counts.withColumn("pct", col("rides") * 100 / daily_total)


def dimension_miss_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find sources and car classes missing from lookup tables, and count the affected live rides.

    A 'location' miss drops the ride from the dashboard. A 'service_tier' or 'price_rule' miss
    falls back to the default.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    rules = (
        get_or_build_models(workspace, price_rules=True)
        .price_rules()
        .dropna(subset="rate_per_mile")
    )

    def select_keys(lookup_name: str, df: DataFrame, key_col: str) -> DataFrame:
        return df.select(
            lit(lookup_name).alias("lookup"), col(key_col).alias("missed_value")
        )

    lookup_keys = (
        select_keys("location", workspace.read("locations"), "location_name")
        .unionByName(select_keys("service_tier", workspace.read("car_classes"), "name"))
        .unionByName(select_keys("price_rule", rules, "name"))
    )
    lookup_names = when(grouping("source") == 0, lit(["location"])).otherwise(
        lit(["service_tier", "price_rule"])
    )
    observed_keys = (
        workspace.read("live_rides")
        .groupingSets([["source"], ["name"]], "source", "name")
        .agg(
            lookup_names.alias("lookups"),
            ride_count(),
            F.min("stored_at").alias("first_seen"),
            F.max("stored_at").alias("last_seen"),
        )
        .select(
            explode("lookups").alias("lookup"),
            coalesce("source", "name").alias("missed_value"),
            "rides",
            "first_seen",
            "last_seen",
        )
    )
    return lookup_join(
        observed_keys, lookup_keys, ["lookup", "missed_value"], "left_anti"
    )


def distance_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, too short and long distances per source to locate positioning failures.

    Long trips are informational and don't count towards `fault_rate`.
    """
    distance = col("distance")
    null_count = count_if(distance.isNull())
    short_count = count_if(distance <= SHORT_TRIP_MILES)
    rides = Workspace(spark, data_dir).read("live_rides")
    return rides.groupBy("source").agg(
        ride_count(),
        null_count.alias("missing"),
        short_count.alias("too_short"),
        count_if(distance >= LONG_TRIP_MILES).alias("long_trips"),
        count_if((distance > SHORT_TRIP_MILES) & (distance < LONG_TRIP_MILES)).alias(
            "normal"
        ),
        ((null_count + short_count) / count("*")).alias("fault_rate"),
    )


def trigger_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix per distance tag, comparing producer tags with the expected tag."""

    def count_outcomes(tag: str) -> Column:
        is_expected = col("deserved").eqNullSafe(tag)
        is_tagged = trigger_contains(tag)
        return struct(
            lit(tag).alias("tag"),
            count_if(is_expected & is_tagged).alias("agreed"),
            count_if(is_expected & ~is_tagged).alias("untagged"),
            count_if(~is_expected & is_tagged).alias("falsely_tagged"),
            count_if(~is_expected & ~is_tagged).alias("unaffected"),
        )

    rides = (
        Workspace(spark, data_dir)
        .read("live_rides")
        .withColumn("deserved", distance_tag())
    )
    return rides.agg(array(*map(count_outcomes, DISTANCE_TAGS)).alias("tags")).select(
        inline("tags")
    )


def weather_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check storm and freeze tags against each ride's own weather readings.

    These tags raise the highest-severity alerts, so a `contradicted` tag is a false positive.
    """

    def count_outcomes(severity: int, tag: str) -> Column:
        is_tagged = trigger_contains(tag)
        measured = col("measured")
        return struct(
            lit(tag).alias("tag"),
            count_if(is_tagged).alias("rides"),
            count_if(is_tagged & (measured == severity)).alias("confirmed"),
            count_if(is_tagged & (measured != severity)).alias("contradicted"),
            count_if(is_tagged & measured.isNull()).alias("unmeasured"),
        )

    rides = (
        Workspace(spark, data_dir)
        .read("live_rides")
        .withColumn("measured", weather_severity())
    )
    tag_counts = array(
        *[count_outcomes(severity, tag) for severity, tag in ONSET_TAGS.items()]
    )
    return rides.agg(tag_counts.alias("tags")).select(inline("tags"))


def feed_gaps(
    spark: SparkSession, data_dir: str, min_seconds: int = NOTABLE_GAP_SECONDS
) -> DataFrame:
    """Find gaps of at least `min_seconds` in the ride feed, which likely indicate outages."""
    return gaps(
        Workspace(spark, data_dir).read("live_rides"), "event_time", min_seconds
    )


def route_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live rides whose distance is under half or over twice the route's historical median.

    These outliers indicate positioning drift.
    """
    workspace = Workspace(spark, data_dir)
    route_key = ["source", "destination"]
    history = (
        workspace.read("ride_history")
        .dropna(subset=route_key)
        .where(col("distance") > 0)
    )
    medians = exact_medians(history, route_key, "distance").select(
        *route_key,
        col("lower_median").alias("usual_distance"),
        col("value_count").alias("history_rides"),
    )
    rides = lookup_join(
        workspace.read("live_rides"), materialize(medians, "routes"), route_key
    )
    distance = col("distance")
    median_distance = col("usual_distance")
    outlier_type = when(
        distance < median_distance / SUSPECT_DISTANCE_FACTOR, "short"
    ).when(distance > median_distance * SUSPECT_DISTANCE_FACTOR, "long")
    return rides.select(
        "ride_id",
        "event_time",
        *route_key,
        "distance",
        "usual_distance",
        "history_rides",
        outlier_type.alias("finding"),
    ).dropna(subset="finding")


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily ingestion lag in seconds, with approximate quantiles and exact counts."""
    lag = col("lag")
    lag_seconds = (unix_micros("stored_at") - unix_micros("event_time")) / 1e6
    return (
        Workspace(spark, data_dir)
        .read("live_rides")
        .dropna(subset="event_time")
        .select(to_date("stored_at").alias("stored_date"), lag_seconds.alias("lag"))
        .groupBy("stored_date")
        .agg(
            ride_count(),
            count_if(lag > LATE_AFTER_SECONDS).alias("late_rides"),
            count_if(lag < 0).alias("early_rides"),
            *approx_quantiles(lag, percents=(50, 95, 99)),
            F.max(lag).alias("max_lag"),
        )
    )
