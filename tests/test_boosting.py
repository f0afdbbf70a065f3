"""Check gradient-boosted tree training against MLlib's GBTRegressor."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import array, expr

from farelane.operators import boosting

FEATURES = ["length", "kind", "rain", "constant"]


def make_examples_df(spark, num_rows, num_partitions):
    rng = np.random.default_rng(num_rows)
    length = rng.normal(2, 3, num_rows)
    kind = rng.integers(0, 12, num_rows) * 1.0
    rain = np.maximum(0, rng.normal(-0.2, 0.5, num_rows))
    label = length * (1 + kind % 5) + 4 * rain + rng.normal(0, 1, num_rows)
    pdf = pd.DataFrame(
        dict(zip([*FEATURES, "label"], [length, kind, rain, 7.0, label]))
    )
    return (
        spark.createDataFrame(pdf)
        .repartition(num_partitions, "label")
        .sortWithinPartitions("label")
    )


@pytest.mark.parametrize(
    ("rows", "tasks", "direct_tasks"),
    [(3, 4, 64), (90, 1, 64), (50_000, 1, 64), (20_000, 8, 2)],
)
def test_trees_match_mllib(spark, monkeypatch, rows, tasks, direct_tasks):
    monkeypatch.setattr(boosting, "TREES_PER_CACHE", 2)
    monkeypatch.setattr(boosting, "MAX_DIRECT_TASKS", direct_tasks)
    estimator = GBTRegressor(
        maxIter=4, stepSize=0.3, maxDepth=3, maxBins=128, minInstancesPerNode=5, seed=42
    )
    examples = make_examples_df(spark, rows, tasks)
    vectors = examples.select(
        array_to_vector(array(*FEATURES)).alias("features"), "label"
    )
    models = boosting.fit_boosted_trees(examples, estimator), estimator.fit(vectors)
    actual, expected = (
        model.transform(vectors).select("prediction").toPandas() for model in models
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)
    assert models[0].totalNumNodes == models[1].totalNumNodes
    np.testing.assert_allclose(
        *[model.featureImportances.toArray() for model in models]
    )


@pytest.mark.parametrize("label", [None, float("nan"), float("inf")])
def test_rejects_null_and_non_finite_labels(spark, label):
    examples = spark.createDataFrame(
        [(1.0, 2.0), (2.0, label)], "length double, label double"
    )
    with pytest.raises(Exception, match="must be finite"):
        boosting.fit_boosted_trees(examples, GBTRegressor(maxIter=1))


def collect_predictions(model, examples):
    vectors = examples.select(array_to_vector(array(*FEATURES)).alias("features"))
    return model.transform(vectors).select("prediction").toPandas()


@pytest.mark.parametrize(
    ("label", "share_summed"),
    [("label", 0.45), ("if(kind = 3, label + 1e5, label)", 0.6)],
)
def test_histogram_subtraction_aggregates_fewer_rows_without_changing_predictions(
    spark, monkeypatch, label, share_summed
):
    row_counts = []
    aggregate_histograms = boosting._summed

    def aggregate_and_count(*args):
        histograms = aggregate_histograms(*args)
        row_counts[-1] += sum(
            histogram[0, 0].sum() for histogram in histograms.values()
        )
        return histograms

    monkeypatch.setattr(boosting, "_summed", aggregate_and_count)
    estimator = GBTRegressor(
        maxIter=12, stepSize=0.3, maxDepth=2, minInstancesPerNode=5, seed=42
    )
    examples = make_examples_df(spark, 60_000, 2).withColumn("label", expr(label))
    models = []
    for min_examples in (boosting.MIN_DERIVED_EXAMPLES, float("inf")):
        monkeypatch.setattr(boosting, "MIN_DERIVED_EXAMPLES", min_examples)
        row_counts.append(0)
        models.append(boosting.fit_boosted_trees(examples, estimator))
    assert row_counts[0] < share_summed * row_counts[1]
    actual, expected = (collect_predictions(model, examples) for model in models)
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)


@pytest.fixture
def passes(monkeypatch):
    """Record the input RDD of each aggregation pass and its storage level at call time."""
    calls, aggregate_histograms = [], boosting._summed

    def record_and_aggregate(blocks, *args):
        calls.append((blocks, blocks.getStorageLevel()))
        return aggregate_histograms(blocks, *args)

    monkeypatch.setattr(boosting, "_summed", record_and_aggregate)
    return calls


@pytest.mark.parametrize("tasks_per_core", [1, 2])
def test_training_passes_use_no_more_partitions_than_needed(
    spark, monkeypatch, passes, tasks_per_core
):
    monkeypatch.setattr(
        boosting, "MAX_CACHED_EXAMPLES_PER_TASK", 3000 // tasks_per_core
    )
    cores = spark.sparkContext.defaultParallelism
    estimator = GBTRegressor(
        maxIter=3, stepSize=0.3, maxDepth=2, minInstancesPerNode=5, seed=42
    )
    examples = make_examples_df(spark, 3000 * cores, 2 * cores + 1)
    model = boosting.fit_boosted_trees(examples, estimator)
    assert {blocks.getNumPartitions() for blocks, _ in passes} == {
        tasks_per_core * cores
    }
    vectors = examples.select(
        array_to_vector(array(*FEATURES)).alias("features"), "label"
    )
    actual, expected = (
        collect_predictions(gbt_model, examples)
        for gbt_model in (model, estimator.fit(vectors))
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)


def test_training_blocks_are_cached_deserialized_and_can_spill_to_disk(
    spark, monkeypatch, passes
):
    monkeypatch.setattr(boosting, "TREES_PER_CACHE", 1)
    boosting.fit_boosted_trees(
        make_examples_df(spark, 90, 1), GBTRegressor(maxIter=2, maxDepth=1)
    )
    assert [(level.deserialized, level.useDisk) for _, level in passes] == [
        (True, True)
    ] * 2
