"""Jobs that cluster pickup locations into operating zones and evaluate the clusters."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    get,
    size,
    sort_array,
    substring_index,
    try_divide,
)

from farelane.models.published import PublishedModels, build_zones, get_or_build_models
from farelane.models.zones import (
    ZONE_COUNT,
    fit_zones,
    fit_zones_from_hubs,
    score_zones,
    assign_zones_per_model,
)
from farelane.operators.dedupe import first_per_key
from farelane.operators.metrics import cluster_quality
from farelane.operators.reuse import materialize
from farelane.workspace import Workspace

log = logging.getLogger(__name__)

SWEPT_ZONE_COUNTS = (3, 4, 5, 6, 7)
EMBEDDING_DIMENSIONS = 64
DEMAND_ZONE_COLUMNS = (
    "location_name",
    "rides",
    "cluster_id",
    "centre_lat",
    "centre_lon",
)


def zone_count_sweep(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    zone_counts: Sequence[int] = SWEPT_ZONE_COUNTS,
) -> DataFrame:
    """Fit, save and score a zone model for each zone count. Lower scores are better."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    locations = workspace.read("locations")
    models = {
        f"k={k}": model
        for k, model in zip(zone_counts, fit_zones(locations, zone_counts))
    }
    for name, model in models.items():
        model.save(spark, workspace.path(f"zone_sweep/{name}"))
    members = sort_array(collect_list("location_name")).alias("members")
    zones = (
        assign_zones_per_model(models, locations)
        .groupBy("model_name", "cluster_id")
        .agg(members)
        .groupBy("model_name")
        .agg(sort_array(collect_list("members")).alias("zones"))
    )
    k = substring_index("model_name", "=", -1).cast("long").alias("k")
    scores = score_zones(models, locations)
    return (
        zones.select("model_name", k, "zones")
        .join(scores, "model_name")
        .orderBy("model_name")
    )


def zone_model_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    zones: int = ZONE_COUNT,
) -> DataFrame:
    """Cluster pickup locations, then publish the model and the locations with their zone IDs."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    model_dir = build_zones(workspace.registry, workspace.read("locations"), zones)
    models = PublishedModels(spark, workspace.registry.publish(zones=model_dir))
    scores = workspace.table("zone_model_scores").replace(_saved_model_scores(models))
    log.info("Published the zone model: %s", scores.first().asDict())
    return models.zoned_locations()


def zone_model_evaluate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved zone model's cluster quality and demand balance on known locations.

    Returns one row per zone. A high `worst_ratio` indicates poor separation from a neighbouring
    zone, and a high `ride_share` indicates a disproportionate share of live demand.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    model = get_or_build_models(workspace, zones=True).zone_model()
    demand = _demand_per_location(
        workspace.read("locations"), workspace.read("live_rides")
    )
    points = model.assign(demand).withColumn("point", model.standardized())
    by_zone = points.groupBy("cluster_id", "centre_lat", "centre_lon")
    ride_share = try_divide("rides", F.sum("rides").over(Window.partitionBy()))
    zone_demand = by_zone.agg(F.sum("rides").alias("rides")).withColumn(
        "ride_share", ride_share
    )
    quality = cluster_quality(points, "cluster_id", "point", dimensions=2)
    return zone_demand.join(
        quality.withColumnRenamed("points", "locations"), "cluster_id"
    )


def _saved_model_scores(models: PublishedModels) -> DataFrame:
    return score_zones({"zone_model": models.zone_model()}, models.zoned_locations())


def demand_weighted_zones(
    spark: SparkSession, data_dir: str, zones: int = ZONE_COUNT
) -> DataFrame:
    """Cluster locations weighted by historical ride count, shifting centroids towards demand."""
    workspace = Workspace(spark, data_dir)
    demand = _demand_per_location(
        workspace.read("locations"), workspace.read("ride_history")
    )
    (model,) = fit_zones(demand, [zones], weight="rides")
    return model.assign(demand).select(*DEMAND_ZONE_COLUMNS)


def zone_refresh_from_hubs(
    spark: SparkSession, data_dir: str, zones: int = ZONE_COUNT
) -> DataFrame:
    """Refit zones on live demand, initializing zone n at the n-th busiest location.

    Initialization is deterministic, so the same demand always produces the same zones and IDs.
    """
    workspace = Workspace(spark, data_dir)
    demand = _demand_per_location(
        workspace.read("locations"), workspace.read("live_rides")
    )
    sort_columns = ["fewer_rides", "location_name"]
    ranked = demand.select(
        "location_name", "lat", "lon", (-col("rides")).alias("fewer_rides")
    )
    hubs = (
        first_per_key(ranked, ["lat", "lon"], sort_columns)
        .orderBy(*sort_columns)
        .limit(zones)
    )
    return (
        fit_zones_from_hubs(demand, hubs, "rides")
        .assign(demand)
        .select(*DEMAND_ZONE_COLUMNS)
    )


def _demand_per_location(locations: DataFrame, rides: DataFrame) -> DataFrame:
    """Count rides per location. The result is materialized so clustering doesn't rescan rides."""
    counts = rides.groupBy(col("source").alias("location_name")).agg(
        count("*").alias("rides")
    )
    demand = locations.join(counts, "location_name", "left").fillna({"rides": 0})
    return materialize(demand, "demand")


def cluster_quality_given_labels(
    spark: SparkSession, data_dir: str, dimensions: int = EMBEDDING_DIMENSIONS
) -> DataFrame:
    """Score the labelled clusters in `embeddings` with the two metrics used for zone models.

    Excludes vectors with no label, the wrong dimension, or a null or non-finite element.
    """
    vector = col("embedding")
    # Sorting puts nulls first, and the infinities and NaN at the ends.
    sorted_vector = sort_array(vector)
    is_finite = (get(sorted_vector, 0) > float("-inf")) & (
        array_max(vector) < float("inf")
    )
    is_valid = col("label").isNotNull() & (size(vector) == dimensions) & is_finite
    points = Workspace(spark, data_dir).read("embeddings").where(is_valid)
    return cluster_quality(points, "label", "embedding", dimensions)
