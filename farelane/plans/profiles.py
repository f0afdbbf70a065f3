"""Data profiling for the ride history used to train the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, floor, get, lit, struct, try_divide

from farelane.functions.measures import average_surge, approx_quantiles, ride_count
from farelane.functions.times import is_rush_slot
from farelane.models.features import time_features
from farelane.models.price_rules import filter_paid_trips
from farelane.operators.enrich import with_service_tier
from farelane.operators.medians import exact_medians
from farelane.operators.ranking import rank_by_size
from farelane.operators.reuse import enable_exchange_reuse
from farelane.operators.sampling import sample_per_group
from farelane.workspace import Workspace

# 16 half-mile bins starting at 0.02 miles. Dividing integer hundredths gives the nearest doubles.
DISTANCE_EDGES = [(2 + 50 * step) / 100 for step in range(17)]
MIX_DIMENSIONS = ("cab_type", "name", "source", "destination")
SCATTER_POINTS_PER_TIER = 200


def _paid_trips_by_tier(workspace: Workspace) -> DataFrame:
    trips = filter_paid_trips(workspace.read("ride_history"))
    return with_service_tier(trips, workspace.read("car_classes"))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical rides in 16 half-mile distance bins, plus underflow and overflow bins.

    Bins include their lower edge, and the last bounded bin also includes its upper edge.
    """
    distance = col("distance")
    *lower_edges, max_edge = DISTANCE_EDGES
    edge_conditions = [distance >= edge for edge in lower_edges] + [distance > max_edge]
    bin_number = sum(condition.cast("long") for condition in edge_conditions).alias(
        "bin_number"
    )
    rides = Workspace(spark, data_dir).read("ride_history").dropna(subset="distance")
    counts = rides.groupBy(bin_number).agg(ride_count())
    edges = lit(DISTANCE_EDGES)
    index = col("id").cast("int")
    bins = spark.range(len(DISTANCE_EDGES) + 1, numPartitions=1).select(
        col("id").alias("bin_number"),
        get(edges, index - 1).alias("lower_edge"),
        get(edges, index).alias("upper_edge"),
    )
    share = try_divide("rides", F.sum("rides").over(Window.partitionBy()))
    return (
        bins.join(counts, "bin_number", "left")
        .fillna({"rides": 0})
        .withColumn("share", share)
    )


def ride_mix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers, car classes, pickup locations and destinations by historical ride count."""
    history = Workspace(spark, data_dir).read("ride_history")
    categories = history.unpivot([], list(MIX_DIMENSIONS), "dimension", "category")
    counts = categories.groupBy("dimension", "category").agg(ride_count())
    return rank_by_size(counts, "dimension", "rides", "popularity_rank")


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical demand, price and surge for all 168 hours of the week (Sunday = 1)."""
    time_keys = ["day_of_week", "hour_of_day"]
    demand = (
        Workspace(spark, data_dir)
        .read("ride_history")
        .dropna(subset="event_time")
        .withColumns(time_features())
        .groupBy(*time_keys)
        .agg(ride_count(), avg("price").alias("avg_price"), average_surge())
    )
    day = floor(col("id") / 24) + 1
    hour = col("id") % 24
    time_spine = spark.range(7 * 24, numPartitions=1).select(
        day, hour, is_rush_slot(day, hour)
    )
    return (
        time_spine.toDF(*time_keys, "is_rush_hour")
        .join(demand, time_keys, "left")
        .fillna({"rides": 0})
    )


def provider_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare provider prices by tier. `price_index` is the provider-to-tier per-mile ratio."""
    trips = _paid_trips_by_tier(Workspace(spark, data_dir))
    aggregates = (
        ride_count(),
        F.sum("price").alias("paid"),
        F.sum("distance").alias("miles"),
    )
    totals = enable_exchange_reuse(
        trips.groupBy("service_tier", "cab_type").agg(*aggregates)
    )
    tier_rates = totals.groupBy("service_tier").agg(
        (F.sum("paid") / F.sum("miles")).alias("tier_rate")
    )
    medians = exact_medians(trips, ["service_tier", "cab_type"], "price").select(
        struct("service_tier", "cab_type").alias("provider"), "median"
    )
    price_per_mile = col("paid") / col("miles")
    return (
        totals.join(tier_rates, "service_tier")
        .join(medians, struct("service_tier", "cab_type") == col("provider"))
        .select(
            "service_tier",
            "cab_type",
            "rides",
            (col("paid") / col("rides")).alias("avg_price"),
            col("median").alias("median_price"),
            price_per_mile.alias("price_per_mile"),
            (price_per_mile / col("tier_rate")).alias("price_index"),
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of positive historical prices per service tier."""
    workspace = Workspace(spark, data_dir)
    price = col("price")
    paid_rides = workspace.read("ride_history").where(price > 0)
    return (
        with_service_tier(paid_rides, workspace.read("car_classes"))
        .groupBy("service_tier")
        .agg(
            ride_count(),
            F.min(price).alias("min_price"),
            *approx_quantiles(price, percents=(10, 50, 90, 99)),
            F.max(price).alias("max_price"),
        )
    )


def tier_scatter_sample(
    spark: SparkSession, data_dir: str, size: int = SCATTER_POINTS_PER_TIER
) -> DataFrame:
    """Sample historical rides reproducibly, stratified by tier, for the price vs. distance plot."""
    output_cols = ("id", "event_time", "name", "distance", "surge_multiplier", "price")
    trips = _paid_trips_by_tier(Workspace(spark, data_dir)).select(
        "service_tier", *output_cols
    )
    sample = sample_per_group(trips, "service_tier", size)
    return sample.select(
        "service_tier", col("group_rows").alias("tier_rides"), *output_cols
    )
