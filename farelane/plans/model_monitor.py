"""Model monitoring dashboard: compare fare predictions with rule prices on live rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    grouping,
    lit,
    rint,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from farelane.functions.measures import hour_start, ride_count
from farelane.functions.quality import accuracy_counts
from farelane.functions.weather import weather_severity
from farelane.operators.enrich import with_service_tier
from farelane.operators.ranking import top_n_with_row_number
from farelane.serving import NO_SLICERS, Slicers, scored_rides
from farelane.workspace import Workspace

PARITY_BIN_DOLLARS = 5
DRIFT_FEATURES = ("name", "source", "weather", "distance")


def _comparable_rides(workspace: Workspace, slicers: Slicers) -> DataFrame:
    """Return scored rides with a non-null rule price to compare the prediction against."""
    return scored_rides(workspace, slicers).dropna(subset="actual_price")


def _comparison_aggregates() -> list[Column]:
    has_fare = col("actual_price").isNotNull()
    return [
        F.count("actual_price").alias("priced_rides"),
        avg("actual_price").alias("avg_actual"),
        avg(when(has_fare, col("predicted_price"))).alias("avg_predicted"),
        avg("abs_error").alias("mae"),
    ]


def live_model_scorecard(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Compute the model KPIs, including MAE (in dollars) and MAPE against the rule price."""
    rides = scored_rides(Workspace(spark, data_dir, warehouse_dir), slicers)
    return rides.agg(
        ride_count(), *_comparison_aggregates(), (avg("mape") * 100).alias("mape_pct")
    )


def actual_vs_predicted_trend(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Compare predicted prices with rule prices by hour."""
    rides = _comparable_rides(Workspace(spark, data_dir, warehouse_dir), slicers)
    return rides.groupBy(hour_start()).agg(*_comparison_aggregates())


def parity_grid(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Count rides in $5 bins of rule price and predicted price, for a scalable parity plot.

    Returns one row per tier and rule price bin, with arrays of prediction bins and ride counts.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    rides = with_service_tier(
        _comparable_rides(workspace, slicers), workspace.read("car_classes")
    )
    bin_counts = rides.groupBy(
        "service_tier",
        floor(col("actual_price") / PARITY_BIN_DOLLARS).alias("actual_bin"),
        floor(col("predicted_price") / PARITY_BIN_DOLLARS).alias("predicted_bin"),
    ).agg(ride_count())
    # Tree models predict within a fixed range, so the collected array is bounded in size.
    sorted_bins = sort_array(collect_list(struct("predicted_bin", "rides")))
    return bin_counts.groupBy("service_tier", "actual_bin").agg(
        F.sum("rides").alias("rides"),
        sorted_bins["predicted_bin"].alias("predicted_bins"),
        sorted_bins["rides"].alias("predicted_rides"),
    )


def model_residuals_by_tier(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Compute residual statistics (rule price minus prediction) per service tier."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    rides = with_service_tier(
        _comparable_rides(workspace, slicers), workspace.read("car_classes")
    )
    residual = col("actual_price") - col("predicted_price")
    return rides.groupBy("service_tier").agg(
        F.count("*").alias("priced_rides"),
        avg("actual_price").alias("avg_actual"),
        avg(residual).alias("mean_residual"),
        stddev_samp(residual).alias("stddev_residual"),
        avg("abs_error").alias("mae"),
    )


def accuracy_by_dq_status(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Count rides by accuracy class and data quality status, to relate errors to data issues."""
    rides = scored_rides(Workspace(spark, data_dir, warehouse_dir), slicers)
    return rides.groupBy("dq_status").agg(
        ride_count(),
        count_if(col("actual_price").isNull()).alias("unpriced"),
        *accuracy_counts(col("accuracy_status")),
    )


def largest_prediction_errors(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
    count: int = 20,
) -> DataFrame:
    """Return the top rides by absolute error, with columns for diagnosing the outliers."""
    rides = _comparable_rides(
        Workspace(spark, data_dir, warehouse_dir), slicers
    ).select(
        "ride_id",
        "event_time",
        "source",
        "name",
        "distance",
        "surge_multiplier",
        "dq_status",
        "actual_price",
        "predicted_price",
        "abs_error",
    )
    sort_order = [desc("abs_error"), *map(asc_nulls_last, rides.columns)]
    return top_n_with_row_number(rides, sort_order, count, "error_rank")


def live_history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure live vs. historical drift in car class, pickup, weather and distance (whole miles).

    `total_variation` ranges from 0 for identical distributions to 1 for disjoint ones.
    """
    workspace = Workspace(spark, data_dir)
    live = workspace.read("live_rides")
    history = workspace.read("ride_history")
    rounded_miles = rint("distance")
    floored_miles = rounded_miles - (rounded_miles > col("distance")).cast("int")

    def select_features(rides: DataFrame, is_live: bool) -> DataFrame:
        derived_cols = weather_severity().alias("weather"), floored_miles.alias(
            "distance"
        )
        return rides.select(
            "name", "source", *derived_cols, lit(is_live).alias("is_live")
        )

    feature = coalesce(*[when(grouping(name) == 0, name) for name in DRIFT_FEATURES])
    counts = (
        select_features(live, True)
        .unionByName(select_features(history, False))
        .groupingSets([[name] for name in DRIFT_FEATURES], *DRIFT_FEATURES)
        .agg(
            feature.alias("feature"),
            count_if("is_live").alias("live"),
            count_if(~col("is_live")).alias("past"),
        )
    )
    live_count, history_count = (
        rides.agg(F.count("*")).scalar() for rides in (live, history)
    )
    share_diff = F.abs(
        try_divide("live", live_count) - try_divide("past", history_count)
    )
    drift = (
        counts.withColumn("gap", share_diff)
        .groupBy("feature")
        .agg(
            F.count("*").alias("categories"),
            count_if(col("past") == 0).alias("new_categories"),
            (F.sum("gap") / 2).alias("total_variation"),
            F.max("gap").alias("largest_gap"),
        )
    )
    features = spark.range(1, numPartitions=1).select(
        explode(lit(list(DRIFT_FEATURES))).alias("feature")
    )
    return features.join(drift, "feature", "left").fillna(
        0, ["categories", "new_categories"]
    )
