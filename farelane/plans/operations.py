"""Operations dashboard: revenue, demand and current conditions.

Like all dashboard pages, it uses live rides with an event time and a known pickup location,
without deduplication. Revenue is the sum of the rule prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count_distinct,
    date_add,
    desc,
    desc_nulls_last,
    explode,
    lit,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from farelane.functions.measures import (
    average_fare,
    average_surge,
    revenue,
    ride_count,
    ride_date,
)
from farelane.functions.weather import weather
from farelane.models.published import get_or_build_models
from farelane.operators.enrich import with_service_tier
from farelane.operators.joins import lookup_join
from farelane.operators.ranking import top_n_with_row_number
from farelane.operators.reuse import enable_exchange_reuse
from farelane.serving import NO_SLICERS, Slicers, listed_rides, priced_rides
from farelane.workspace import Workspace

TRAILING_DAYS = 3
# A sketch retains 2**14 IDs: counts are exact up to that size, with a 0.8% standard error above it.
SKETCH_SIZE_BITS = 14
NOTABLE_ROUTE_SHARE = 0.0015


def ops_kpi_cards(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Compute the KPIs: ride counts, distinct ride IDs, total revenue and average surge."""
    return priced_rides(Workspace(spark, data_dir, warehouse_dir), slicers).agg(
        ride_count(),
        count_distinct("ride_id").alias("active_rides"),
        F.count("fare_cents").alias("priced_rides"),
        revenue().alias("total_revenue"),
        average_surge(),
    )


def revenue_by_source(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Rank pickup locations by revenue, with ride counts and coordinates for the map."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    totals = (
        priced_rides(workspace, slicers)
        .groupBy("source")
        .agg(ride_count(), revenue().alias("revenue"), average_fare().alias("avg_fare"))
    )
    locations = workspace.read("locations").withColumnRenamed("location_name", "source")
    # An unpartitioned window is safe here: there is only one row per known location.
    rank = F.rank().over(Window.orderBy(desc_nulls_last("revenue"))).cast("long")
    return lookup_join(totals, locations, "source").select(
        *locations.columns,
        "rides",
        "revenue",
        "avg_fare",
        when(col("revenue").isNotNull(), rank).alias("revenue_rank"),
    )


def revenue_by_zone(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Aggregate revenue per operating zone, with its locations and centroid for the bubble map."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    totals = (
        priced_rides(workspace, slicers)
        .groupBy(col("source").alias("location_name"))
        .agg(ride_count(), F.sum("fare_cents").alias("fare_cents"))
    )
    locations = get_or_build_models(workspace, zones=True).zoned_locations()
    return (
        locations.join(totals, "location_name", "left")
        .groupBy("cluster_id")
        .agg(
            sort_array(collect_list("location_name")).alias("members"),
            avg("lat").alias("lat"),
            avg("lon").alias("lon"),
            F.sum("rides").alias("rides"),
            revenue().alias("revenue"),
        )
        .fillna(0, subset=["rides", "revenue"])
    )


def zone_flows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Aggregate rides and revenue by origin and destination zone to track vehicle movement.

    `to_zone` is null for unknown destinations. `share` is the fraction of the origin zone's rides.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    zones = (
        get_or_build_models(workspace, zones=True)
        .zoned_locations()
        .select("location_name", "cluster_id")
    )
    rides = priced_rides(workspace, slicers)
    rides = lookup_join(rides, zones.toDF("source", "from_zone"), "source")
    rides = lookup_join(
        rides, zones.toDF("destination", "to_zone"), "destination", "left"
    )
    flows = rides.groupBy("from_zone", "to_zone").agg(
        ride_count(), revenue().alias("revenue")
    )
    departures = F.sum("rides").over(Window.partitionBy("from_zone"))
    return flows.withColumn("share", col("rides") / departures)


def tier_price_ladder(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Compare average fares per car class and service tier to validate the pricing hierarchy."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    class_totals = (
        priced_rides(workspace, slicers)
        .groupBy("name")
        .agg(
            ride_count(),
            F.count("fare_cents").alias("fares"),
            F.sum("fare_cents").alias("cents"),
        )
    )
    classes = with_service_tier(
        enable_exchange_reuse(class_totals), workspace.read("car_classes")
    )
    # Use a join instead of a window: one tier can contain any number of unknown car classes.
    tier_averages = classes.groupBy("service_tier").agg(
        try_divide(F.sum("cents"), F.sum("fares") * 100).alias("tier_avg_fare")
    )
    return classes.join(tier_averages, "service_tier").select(
        "name",
        "service_tier",
        "rides",
        (col("cents") / 100).alias("revenue"),
        try_divide("cents", col("fares") * 100).alias("avg_fare"),
        "tier_avg_fare",
    )


def _has_trigger() -> Column:
    return col("alert_trigger") != ""


def last_alert_triggers(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS, count: int = 5
) -> DataFrame:
    """Return the latest rides with a non-empty `alert_trigger`, for the live alert feed."""
    tiebreakers = [
        asc_nulls_last(name) for name in ("ride_id", "source", "alert_trigger")
    ]
    alerts = listed_rides(Workspace(spark, data_dir), slicers).where(_has_trigger())
    latest_alerts = top_n_with_row_number(
        alerts.select("ride_id", "event_time", "source", "alert_trigger", "stored_at"),
        [desc("event_time"), desc("stored_at"), *tiebreakers],
        count,
        "feed_position",
    )
    return latest_alerts.drop("stored_at")


def current_conditions(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return the latest known weather state and alert trigger, each with its event time."""

    def latest_non_null(value: Column) -> Column:
        """Negate timestamps so `min` picks the latest row, breaking ties by the smallest value."""
        sort_keys = [
            (-unix_micros(name)).alias(name) for name in ("event_time", "stored_at")
        ]
        return F.min(when(value.isNotNull(), struct(*sort_keys, value.alias("text"))))

    latest_values = listed_rides(Workspace(spark, data_dir), slicers).agg(
        latest_non_null(weather()).alias("sky"),
        latest_non_null(when(_has_trigger(), col("alert_trigger"))).alias("alert"),
    )
    return latest_values.select(
        col("sky.text").alias("weather"),
        timestamp_micros(-col("sky.event_time")).alias("weather_time"),
        col("alert.text").alias("alert_trigger"),
        timestamp_micros(-col("alert.event_time")).alias("alert_time"),
    )


def approx_active_rides(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Estimate daily and rolling three-day distinct ride counts without shuffling ride IDs.

    Daily theta sketches are merged for the rolling count. They retain the smallest hashes, so
    duplicates and row order do not affect the estimates.
    """
    # Hash IDs first: the sketch would otherwise skip the empty string, which is a valid ID.
    id_hash = when(col("ride_id").isNotNull(), xxhash64("ride_id"))
    daily_sketches = (
        listed_rides(Workspace(spark, data_dir), slicers)
        .groupBy(ride_date())
        .agg(
            ride_count(), theta_sketch_agg(id_hash, lit(SKETCH_SIZE_BITS)).alias("ids")
        )
        .withColumn("days_ago", explode(lit(list(range(TRAILING_DAYS)))))
    )
    is_same_day = col("days_ago") == 0

    def estimate_distinct(sketches: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketches, lit(SKETCH_SIZE_BITS)))

    counts = daily_sketches.groupBy(
        date_add("ride_date", "days_ago").alias("ride_date")
    ).agg(
        F.sum(when(is_same_day, col("rides"))).alias("rides"),
        estimate_distinct(when(is_same_day, col("ids"))).alias("active_rides"),
        estimate_distinct(col("ids")).alias("active_rides_3d"),
    )
    return counts.where(col("rides").isNotNull())


def approx_busiest_routes(
    spark: SparkSession, data_dir: str, min_share: float = NOTABLE_ROUTE_SHARE
) -> DataFrame:
    """Return routes that account for at least `min_share` of live rides with a non-null route.

    The counts are exact in this implementation: partial aggregation before the shuffle costs no
    more than merging frequent-item sketches and avoids a single-task merge.
    """
    rides = (
        Workspace(spark, data_dir)
        .read("live_rides")
        .dropna(subset=["source", "destination"])
    )
    routes = rides.groupBy("source", "destination").agg(ride_count())
    routes_with_total = routes.withColumn(
        "total_rides", routes.agg(F.sum("rides")).scalar()
    )
    return routes_with_total.where(col("rides") >= col("total_rides") * min_share)
