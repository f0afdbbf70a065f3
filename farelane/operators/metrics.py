"""Evaluation metrics for regression and clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    log1p,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    xxhash64,
    zip_with,
)

from farelane.operators.joins import lookup_join
from farelane.operators.medians import exact_medians
from farelane.operators.reuse import materialize, enable_exchange_reuse

# Centres are compared in blocks of about this many coordinates, a few megabytes each.
COORDINATES_PER_BLOCK = 250_000


def regression_metrics(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row of standard regression metrics. Undefined metrics are null.

    The exact median scans `predictions` again, so materialize it first if it is costly to compute.
    """
    actual = col(label_col)
    predicted = col(prediction_col)
    error = actual - predicted
    absolute_errors = predictions.select(F.abs(error).alias("error"))
    median = exact_medians(absolute_errors, [], "error").agg(F.max("median")).scalar()
    variance = var_pop(actual)
    mse = avg(error * error)
    return predictions.agg(
        count("*").alias("test_rows"),
        variance.alias("price_variance"),
        avg(F.abs(error)).alias("mean_absolute_error"),
        mse.alias("mean_squared_error"),
        avg(F.pow(log1p(actual) - log1p(predicted), 2)).alias("mean_squared_log_error"),
        (avg(F.abs(try_divide(error, actual))) * 100).alias("mape_pct"),
        (1 - try_divide(mse, variance)).alias("r2_score"),
        (1 - try_divide(var_pop(error), variance)).alias("explained_variance"),
    ).withColumn("median_absolute_error", median)


def cluster_quality(
    points: DataFrame,
    cluster_col: str,
    vector_col: str,
    dimensions: int,
    per: Sequence[str] = (),
    coordinates_per_block: int = COORDINATES_PER_BLOCK,
) -> DataFrame:
    """Evaluate a clustering of the arrays in `vector_col`, or one clustering for each `per` group.

    Returns one row per cluster with its `points` count, `scatter` (mean distance to its centre) and
    `worst_ratio` (highest Davies-Bouldin similarity to another cluster), plus the
    `davies_bouldin_index` and `mean_squared_distance` of the whole clustering.
    """
    cluster_keys = [*per, cluster_col]
    means_sql = ", ".join(
        f"avg(double(`{vector_col}`[{axis}]))" for axis in range(dimensions)
    )
    centres = materialize(
        points.groupBy(*cluster_keys).agg(expr(f"array({means_sql})").alias("centre")),
        "centres",
    )
    offsets = [
        f"(double(`{vector_col}`[{axis}]) - centre[{axis}])"
        for axis in range(dimensions)
    ]
    squared_distance = expr(" + ".join(f"{offset} * {offset}" for offset in offsets))
    clusters = (
        lookup_join(points, centres, cluster_keys)
        .select(*cluster_keys, squared_distance.alias("squared"))
        .groupBy(*cluster_keys)
        .agg(
            count("*").alias("points"),
            avg(sqrt("squared")).alias("scatter"),
            F.sum("squared").alias("squared"),
        )
    )
    clusters = lookup_join(enable_exchange_reuse(clusters), centres, cluster_keys)
    num_blocks = 1 + centres.count() * dimensions // coordinates_per_block
    clustering_window = Window.partitionBy(*per)
    return _with_worst_ratio(clusters, cluster_col, per, num_blocks).select(
        *cluster_keys,
        "points",
        "scatter",
        "worst_ratio",
        avg("worst_ratio").over(clustering_window).alias("davies_bouldin_index"),
        (
            F.sum("squared").over(clustering_window)
            / F.sum("points").over(clustering_window)
        ).alias("mean_squared_distance"),
    )


def _with_worst_ratio(
    clusters: DataFrame, cluster_col: str, per: Sequence[str], num_blocks: int
) -> DataFrame:
    """Add each cluster's `worst_ratio`, comparing in blocks to avoid producing a row per pair."""
    blocks = clusters.groupBy(
        *per, pmod(xxhash64(cluster_col), lit(num_blocks)).alias("_block")
    ).agg(collect_list(struct("centre", "scatter")).alias("_rivals"))

    def compute_similarity(other: Column) -> Column:
        squared_diffs = zip_with(
            "centre", other["centre"], lambda a, b: F.pow(a - b, 2)
        )
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return try_divide(col("scatter") + other["scatter"], distance)

    block_ids = explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))
    return (
        clusters.withColumn("_block", block_ids)
        .join(blocks, [*per, "_block"])
        .groupBy(*per, cluster_col, "points", "scatter", "squared")
        .agg(
            F.max(array_max(transform("_rivals", compute_similarity))).alias(
                "worst_ratio"
            )
        )
    )
