"""Weighted k-means on a table of distinct points (`x`, `y`) with a positive `weight`.

MLlib's KMeans ignores weights during initialization, which can leave a few high-weight points far
from any centre, and it doesn't accept initial centres. Here each iteration is one aggregation over
the points that updates many runs at once and collects only their centres.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    size,
    struct,
    try_divide,
)

from farelane.operators.sampling import exponential_draw

# k-means only finds a local optimum, so try many initializations briefly and continue with the best.
NUM_INITIALIZATIONS = 32
TRIAL_ITERATIONS = 4

POINTS_PER_TASK = 5_000

MAX_ITERATIONS = 300
# Centre shifts below this are floating-point noise from summation order.
CONVERGENCE_TOLERANCE = 1e-10

Point = tuple[float, float]
Centres = tuple[Point, ...]


class KMeansRun(NamedTuple):
    """State of a run after one iteration.

    `cost` is the weighted sum of squared distances before the update, and `move` is the largest
    centre shift.
    """

    centres: Centres
    empty_clusters: int
    cost: float
    move: float


def fit_kmeans(points: DataFrame, k_values: Sequence[int]) -> list[Centres]:
    """Return the best k centres found for each k, or fewer if there are fewer than k points."""
    points = _coalesce_points(points)
    initial_centres = _init_centres(points, max(k_values))
    centres_by_run = [centres[:k] for k in k_values for centres in initial_centres]
    for _ in range(TRIAL_ITERATIONS):
        runs = _run_lloyd_iteration(points, centres_by_run)
        centres_by_run = [run.centres for run in runs]
    runs_by_k = (
        runs[offset : offset + NUM_INITIALIZATIONS]
        for offset in range(0, len(runs), NUM_INITIALIZATIONS)
    )
    best_runs = [
        min(candidates, key=lambda run: (run.empty_clusters, run.cost))
        for candidates in runs_by_k
    ]
    return run_until_converged(points, [run.centres for run in best_runs])


def run_until_converged(
    points: DataFrame, centres_by_run: Sequence[Centres]
) -> list[Centres]:
    """Run Lloyd's algorithm from the given centres until every run converges.

    Centre order is preserved, ties go to the first centre, and empty clusters keep their centre.
    """
    for _ in range(MAX_ITERATIONS):
        runs = _run_lloyd_iteration(points, centres_by_run)
        centres_by_run = [run.centres for run in runs]
        if all(run.move < CONVERGENCE_TOLERANCE for run in runs):
            return centres_by_run
    raise RuntimeError(f"The centres did not settle within {MAX_ITERATIONS} passes.")


def _coalesce_points(points: DataFrame) -> DataFrame:
    """Coalesce to avoid undersized tasks. With a single partition, iterations need no shuffle."""
    return points.coalesce(max(1, math.ceil(points.count() / POINTS_PER_TASK)))


def _init_centres(points: DataFrame, k: int) -> list[Centres]:
    """Return `NUM_INITIALIZATIONS` k-means++ initializations. Any prefix is valid for a smaller k.

    Each point is sampled in proportion to its weight times its squared distance to the nearest
    chosen centre. Sampling is hash-based, so the result is deterministic for the same points.
    """
    rate = col("weight") * coalesce("squared", lit(1.0))
    arrival_time = try_divide(exponential_draw("place", "run", size("centres")), rate)
    next_centre = min_by(struct("x", "y"), arrival_time)
    # Round so that floating-point noise in computed coordinates doesn't change the sample.
    points = points.withColumn("place", array(F.round("x", 8), F.round("y", 8)))
    centres_by_run: list[Centres] = [()] * NUM_INITIALIZATIONS
    for _ in range(k):
        for run, point in (
            _with_nearest_centre(points, centres_by_run)
            .groupBy("run")
            .agg(next_centre)
            .collect()
        ):
            if point:
                centres_by_run[run] += (tuple(point),)
    return centres_by_run


def _run_lloyd_iteration(
    points: DataFrame, centres_by_run: Sequence[Centres]
) -> list[KMeansRun]:
    """Perform one iteration of Lloyd's algorithm for all runs."""
    clusters = (
        _with_nearest_centre(points, centres_by_run)
        .groupBy("run", "nearest")
        .agg(
            expr(
                "array(sum(weight * x) / sum(weight), sum(weight * y) / sum(weight)) AS mean"
            ),
            expr("sum(weight * squared) AS cost"),
        )
    )
    clusters_by_run: list[dict[int, Row]] = [{} for _ in centres_by_run]
    for row in clusters.collect():
        clusters_by_run[row.run][row.nearest] = row
    return list(map(_update_centres, centres_by_run, clusters_by_run))


def _update_centres(before: Centres, occupied: dict[int, Row]) -> KMeansRun:
    means = {index: tuple(row.mean) for index, row in occupied.items()}
    after = tuple(means.get(index, centre) for index, centre in enumerate(before))
    return KMeansRun(
        centres=after,
        empty_clusters=len(before) - len(occupied),
        cost=math.fsum(row.cost for row in occupied.values()),
        move=max(map(math.dist, before, after), default=0.0),
    )


def _with_nearest_centre(
    points: DataFrame, centres_by_run: Sequence[Centres]
) -> DataFrame:
    """Return a row per point and `run`, with the `nearest` centre's index and `squared` distance."""
    return points.selectExpr(
        "*",
        f"posexplode(from_json('{json.dumps(centres_by_run)}', 'array<array<array<double>>>'))"
        " AS (run, centres)",
    ).selectExpr(
        "*",
        "transform(centres, centre -> pow(x - centre[0], 2) + pow(y - centre[1], 2)) AS distances",
        "array_min(distances) AS squared",
        "array_position(distances, squared) - 1 AS nearest",
    )
