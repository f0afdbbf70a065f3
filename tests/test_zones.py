"""Test zone clustering against a NumPy reference implementation of k-means."""

from collections import Counter

import numpy as np
import pytest

from farelane.models.published import get_or_build_models
from farelane.models.zones import ZoneModel, fit_zones
from farelane.plans import zoning
from farelane.schemas import LOCATIONS_SCHEMA
from farelane.workspace import Workspace
from tests.support import assert_same_rows, read_table, collect_rows


class LocationData:
    def __init__(self, data_dir):
        rows = read_table(data_dir, "locations")
        self.names = [row["location_name"] for row in rows]
        self.degrees = np.array([[row["lat"], row["lon"]] for row in rows])
        self.points = self.standardized(self.degrees)
        self.equal_weights = np.ones(len(rows))
        self._data_dir = data_dir

    def standardized(self, coords):
        return (coords - self.degrees.mean(axis=0)) / self.degrees.std(axis=0)

    def rides_in(self, table):
        counts = Counter(row["source"] for row in read_table(self._data_dir, table))
        return np.array([counts[name] for name in self.names])

    def column(self, rows, name):
        assert sorted(row["location_name"] for row in rows) == sorted(self.names)
        values = {row["location_name"]: row[name] for row in rows}
        return np.array([values[location] for location in self.names])


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def run_lloyd(points, weights, centroids):
    labels = None
    while True:
        new_labels = squared_distances(points, centroids).argmin(axis=1)
        if labels is not None and (new_labels == labels).all():
            return labels, centroids
        labels, centroids = new_labels, centroids.copy()
        for zone in set(labels[weights > 0]):
            centroids[zone] = np.average(
                points[labels == zone], 0, weights[labels == zone]
            )


def cost(points, weights, labels, centroids):
    return np.average(((points - centroids[labels]) ** 2).sum(axis=1), weights=weights)


def lowest_cost(points, weights, k):
    rng = np.random.default_rng(0)
    initializations = (
        points[rng.choice(len(points), k, replace=False)] for _ in range(400)
    )
    return min(
        cost(points, weights, *run_lloyd(points, weights, init))
        for init in initializations
    )


def assert_good_zoning(points, weights, labels, k):
    """Assert non-empty zones, nearest-centroid labels and a cost within 1.5x of the best found."""
    assert set(labels[weights > 0]) == set(labels) == set(range(k))
    zone_masks = [labels == zone for zone in range(k)]
    centroids = np.array(
        [np.average(points[mask], 0, weights[mask]) for mask in zone_masks]
    )
    distances = squared_distances(points, centroids)
    assert (
        distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 1e-9
    ).all()
    best_cost = lowest_cost(points, weights, k)
    assert cost(points, weights, labels, centroids) <= 1.5 * best_cost + 1e-12
    return centroids


def davies_bouldin(points, labels, centroids):
    zones = range(len(centroids))
    scatter = [
        np.linalg.norm(points[labels == z] - centroids[z], axis=1).mean() for z in zones
    ]
    dists = np.sqrt(squared_distances(centroids, centroids))
    scores = [
        max((scatter[a] + scatter[b]) / dists[a, b] for b in zones if b != a)
        for a in zones
    ]
    return np.mean(scores)


def test_sweep_fits_and_scores_a_model_for_each_k(spark, data_dir, warehouse):
    locations = LocationData(data_dir)
    rows = collect_rows(zoning.zone_count_sweep(spark, data_dir, warehouse))
    assert [(row["model_name"], row["k"]) for row in rows] == [
        (f"k={k}", k) for k in range(3, 8)
    ]
    for row in rows:
        assignments = [
            {"location_name": name, "zone": zone}
            for zone, names in enumerate(row["zones"])
            for name in names
        ]
        labels = locations.column(assignments, "zone")
        centroids = assert_good_zoning(
            locations.points, locations.equal_weights, labels, row["k"]
        )
        expected_cost = cost(
            locations.points, locations.equal_weights, labels, centroids
        )
        assert row["mean_squared_distance"] == pytest.approx(expected_cost)
        expected_score = davies_bouldin(locations.points, labels, centroids)
        assert row["davies_bouldin_index"] == pytest.approx(expected_score)
        saved_model = ZoneModel.load(
            spark, f"{warehouse}/zone_sweep/{row['model_name']}"
        )
        assert len(saved_model.centres) == row["k"]


def test_published_zone_model_is_valid_deterministic_and_scored(
    spark, data_dir, warehouse
):
    locations = LocationData(data_dir)
    rows = collect_rows(zoning.zone_model_build(spark, data_dir, warehouse))
    labels = locations.column(rows, "cluster_id") - 1
    centroids = assert_good_zoning(locations.points, locations.equal_weights, labels, 6)
    assert_same_rows(zoning.zone_model_build(spark, data_dir, warehouse), rows)

    workspace = Workspace(spark, data_dir, warehouse)
    models = get_or_build_models(workspace)
    assert models.release.version == 2
    reassigned_rows = collect_rows(
        models.zone_model().assign(workspace.read("locations"))
    )
    assert (locations.column(reassigned_rows, "cluster_id") - 1 == labels).all()

    expected_score = pytest.approx(davies_bouldin(locations.points, labels, centroids))
    assert (
        workspace.table("zone_model_scores").read().first().davies_bouldin_index
        == expected_score
    )
    zones = collect_rows(zoning.zone_model_evaluate(spark, data_dir, warehouse))
    assert {zone["cluster_id"] - 1: zone["locations"] for zone in zones} == Counter(
        labels
    )
    ride_counts = locations.rides_in("live_rides")
    for zone in zones:
        assert zone["davies_bouldin_index"] == expected_score
        assert zone["rides"] == ride_counts[labels == zone["cluster_id"] - 1].sum()
        assert zone["ride_share"] == pytest.approx(zone["rides"] / ride_counts.sum())


def standardized_centres(locations, rows):
    coords = np.stack(
        [locations.column(rows, f"centre_{axis}") for axis in ("lat", "lon")], 1
    )
    return locations.standardized(coords)


def test_centroids_are_weighted_by_ride_count(spark, data_dir):
    locations = LocationData(data_dir)
    rows = collect_rows(zoning.demand_weighted_zones(spark, data_dir))
    ride_counts = locations.rides_in("ride_history")
    labels = locations.column(rows, "cluster_id") - 1
    assert (locations.column(rows, "rides") == ride_counts).all() and (
        ride_counts == 0
    ).any()
    centroids = assert_good_zoning(locations.points, ride_counts, labels, 6)
    assert standardized_centres(locations, rows) == pytest.approx(
        centroids[labels], abs=1e-8
    )


@pytest.mark.parametrize("heavy_every", [20, 27, 150])
def test_fit_zones_handles_skewed_weights(spark, sample_dir, heavy_every):
    locations = LocationData(sample_dir)
    ride_counts = np.where(np.arange(len(locations.names)) % heavy_every == 0, 1000, 1)
    rows = [
        (*coords, count)
        for coords, count in zip(locations.degrees.tolist(), ride_counts.tolist())
    ]
    demand_df = spark.createDataFrame(rows, "lat double, lon double, rides long")
    (model,) = fit_zones(demand_df, weight="rides")
    labels = np.array([row.cluster_id - 1 for row in model.assign(demand_df).collect()])
    assert_good_zoning(locations.points, ride_counts, labels, 6)


def test_demand_weighted_zones_raises_on_zero_demand(spark, empty_dir):
    with pytest.raises(ValueError, match="positive rides"):
        zoning.demand_weighted_zones(spark, empty_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_zone_refresh_initializes_centroids_from_busiest_locations(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    locations = LocationData(data_dir)
    rows = collect_rows(zoning.zone_refresh_from_hubs(spark, data_dir))
    ride_counts = locations.rides_in("live_rides")
    ranked_indices = sorted(
        range(len(ride_counts)), key=lambda i: (-ride_counts[i], locations.names[i])
    )
    initial_centroids = list(
        dict.fromkeys(tuple(locations.points[i]) for i in ranked_indices)
    )[:6]
    labels, centroids = run_lloyd(
        locations.points, ride_counts, np.array(initial_centroids)
    )
    assert (locations.column(rows, "rides") == ride_counts).all()
    assert (locations.column(rows, "cluster_id") - 1 == labels).all()
    assert standardized_centres(locations, rows) == pytest.approx(
        centroids[labels], abs=1e-8
    )


def test_fit_zones_handles_constant_longitude_and_fewer_locations_than_zones(spark):
    rows = [("a", 1.0, 5.0, "low"), ("b", 1.0, 5.0, "low"), ("c", 2.0, 5.0, "low")]
    locations_df = spark.createDataFrame(rows, LOCATIONS_SCHEMA)
    (model,) = fit_zones(locations_df)
    assert [row.cluster_id for row in model.assign(locations_df).collect()] == [1, 1, 2]
