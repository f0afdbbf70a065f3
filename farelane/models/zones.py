"""Operating zones: k-means clusters of pickup locations on standardized coordinates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    stddev_pop,
    struct,
)

from farelane.operators.kmeans import Centres, Point, fit_kmeans, run_until_converged
from farelane.operators.metrics import cluster_quality
from farelane.operators.reuse import cached
from farelane.sources.files import Files

ZONE_COUNT = 6


@dataclass(frozen=True)
class ZoneModel:
    """A k-means model in which zone n has the centroid `centres[n - 1]`.

    Centroids and distances are in standardized space: (lat, lon) in degrees, minus `mean`, divided
    by the standard deviation `spread`.
    """

    mean: Point
    spread: Point
    centres: Centres = ()

    @classmethod
    def scaled_for(cls, locations: DataFrame) -> ZoneModel:
        """Fit the scaling parameters on the locations and return a model with no centroids."""
        mean_lat, mean_lon, *stddevs = locations.agg(
            avg("lat"), avg("lon"), stddev_pop("lat"), stddev_pop("lon")
        ).first()
        if mean_lat is None:
            raise ValueError("There are no locations to divide into zones.")
        return cls((mean_lat, mean_lon), tuple(stddev or 1.0 for stddev in stddevs))

    def standardized(self) -> Column:
        """Return the standardized `lat` and `lon` as an array column."""
        return array(*map(expr, self._axes()))

    def zone(self) -> Column:
        """Return the zone whose centroid is nearest to `lat` and `lon`; the lowest ID on ties."""
        lat, lon = self._axes()
        squared = [
            f"pow({lat} - {x!r}D, 2) + pow({lon} - {y!r}D, 2)" for x, y in self.centres
        ]
        distances = expr(f"array({', '.join(squared)})")
        return array_position(distances, array_min(distances))

    def assign(self, locations: DataFrame) -> DataFrame:
        """Add each location's `cluster_id`, and its zone's `centre_lat` and `centre_lon`."""
        index = col("cluster_id").cast("int") - 1
        lat, lon = (
            get(lit(list(values)), index) * stddev + mean
            for values, mean, stddev in zip(zip(*self.centres), self.mean, self.spread)
        )
        zoned = locations.withColumn("cluster_id", self.zone())
        return zoned.withColumns({"centre_lat": lat, "centre_lon": lon})

    def _axes(self) -> list[str]:
        axis_stats = zip(("lat", "lon"), self.mean, self.spread)
        return [
            f"({axis} - {mean!r}D) / {stddev!r}D" for axis, mean, stddev in axis_stats
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        Files(spark).write_json(f"{folder}/zone_model.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ZoneModel:
        params = Files(spark).read_json(f"{folder}/zone_model.json")
        if params is None:
            raise FileNotFoundError(f"There is no zone model in {folder}.")
        centroids = tuple(map(tuple, params["centres"]))
        return cls(tuple(params["mean"]), tuple(params["spread"]), centroids)


def fit_zones(
    locations: DataFrame,
    zone_counts: Sequence[int] = (ZONE_COUNT,),
    weight: str | None = None,
) -> list[ZoneModel]:
    """Return the best k-means model found for each zone count, optionally weighting the locations.

    Zones are numbered from south to north, so that identical clusterings get identical IDs.
    """
    scaler = ZoneModel.scaled_for(locations)
    with cached(_build_weighted_points(scaler, locations, weight)) as points:
        centroid_sets = fit_kmeans(points, zone_counts)
    if not all(centroid_sets):
        raise ValueError(f"No location has a positive {weight}.")
    return [
        replace(scaler, centres=tuple(sorted(centroids))) for centroids in centroid_sets
    ]


def fit_zones_from_hubs(
    locations: DataFrame, hubs: DataFrame, weight: str
) -> ZoneModel:
    """Fit weighted k-means, initializing zone n from row n of the small, ordered `hubs` table."""
    scaler = ZoneModel.scaled_for(locations)
    seeds = tuple(
        tuple(point) for (point,) in hubs.select(scaler.standardized()).collect()
    )
    with cached(_build_weighted_points(scaler, locations, weight)) as points:
        (centroids,) = run_until_converged(points, [seeds])
    return replace(scaler, centres=centroids)


def _build_weighted_points(
    scaler: ZoneModel, locations: DataFrame, weight: str | None
) -> DataFrame:
    point = scaler.standardized()
    total_weight = F.sum(weight) if weight else count("*")
    grouped = locations.groupBy(point[0].alias("x"), point[1].alias("y"))
    return grouped.agg(total_weight.alias("weight")).where(col("weight") > 0)


def score_zones(models: dict[str, ZoneModel], locations: DataFrame) -> DataFrame:
    """Compute each model's Davies-Bouldin index and mean squared distance on the locations."""
    scores = cluster_quality(
        assign_zones_per_model(models, locations),
        "cluster_id",
        "point",
        dimensions=2,
        per=["model_name"],
    )
    metrics = ("davies_bouldin_index", "mean_squared_distance")
    return scores.groupBy("model_name").agg(
        *[F.max(name).alias(name) for name in metrics]
    )


def assign_zones_per_model(
    models: dict[str, ZoneModel], locations: DataFrame
) -> DataFrame:
    """Return one row per model and location, with its `cluster_id` and standardized `point`."""
    assignments = [
        struct(
            lit(name).alias("model_name"),
            model.zone().alias("cluster_id"),
            model.standardized().alias("point"),
        )
        for name, model in models.items()
    ]
    return locations.select("location_name", inline(array(*assignments)))
