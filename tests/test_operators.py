"""Test the skew-resistant operators against simple single-machine reference implementations."""

import random
import statistics
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5, timestamp_seconds, when

from farelane.operators import joins
from farelane.operators.dedupe import first_per_key
from farelane.operators.medians import exact_medians
from farelane.operators.metrics import cluster_quality, regression_metrics
from farelane.operators.reuse import materialize
from farelane.operators.sampling import sample_per_group
from farelane.operators.timelines import (
    estimate_reading_stats,
    gaps,
    runs,
    with_following_min,
)
from tests.support import assert_same_rows, at, collect_rows


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_falls_back_to_salting_above_broadcast_limit(
    spark, monkeypatch, how
):
    key = (
        when(col("id") % 3 == 0, 0).when(col("id") % 7 > 0, col("id") % 20).alias("key")
    )
    facts = spark.range(600, numPartitions=6).select("id", key)
    lookup = materialize(
        spark.range(10).select(col("id").alias("key"), lit("x")), "lookup"
    )
    broadcast_df = joins.lookup_join(facts, lookup, "key", how)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    salted_df = joins.lookup_join(facts, lookup, "key", how)
    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast_df
    ) and "hashpartitioning" not in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(
        salted_df
    ) and "_salt" in get_physical_plan(salted_df)
    assert_same_rows(broadcast_df, facts.join(lookup, "key", how))
    assert_same_rows(salted_df, broadcast_df)


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_exclude_existing_keys_handles_duplicate_keys(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    existing_df = spark.createDataFrame([(1,)] * 50 + [(None,), (3,), (9,)], "id long")
    new_df = joins.exclude_existing_keys(spark.range(5), existing_df, "id")
    assert sorted(row.id for row in new_df.collect()) == [0, 2, 4]


def test_source_bytes_ignores_projections_and_filters(spark):
    df = materialize(spark.range(5000).withColumn("text", md5(F.bin("id"))), "wide")
    assert joins.source_bytes(df.select("id").where("id < 5")) == joins.source_bytes(df)


def test_first_per_key_keeps_whole_rows_and_supports_nulls_last(spark):
    rows = [("a", 1, None, 5), ("a", 1, "z", 9), ("a", 2, "b", 1), (None, None, "n", 0)]
    df = spark.createDataFrame(rows, "key string, time int, text string, number int")
    assert set(first_per_key(df, ["key"], ["time"]).collect()) == {rows[0], rows[3]}
    with_counts = first_per_key(
        df, ["key"], ["time"], nulls_last=True, also=[count("*")]
    )
    assert set(with_counts.collect()) == {(*rows[1], 3), (*rows[3], 1)}


def test_medians_are_exact(spark):
    rng = random.Random(5)
    groups = {
        "single": [3.0],
        "far apart": [-1e300, 1e300],
        "around zero": [-5e-324, -0.0, 0.0, 5e-324, 1.0],
        "one band": [1 + rng.random() * 1e-9 for _ in range(200)],
        "mostly equal": [7.5] * 300 + [rng.random() for _ in range(300)],
        "negative": [-rng.expovariate(1) for _ in range(501)],
        None: [rng.gauss(0, 100) for _ in range(500)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(
        [*rows, ("only null", None)], "name string, value double"
    )
    actual = {
        row[0]: tuple(row[1:]) for row in exact_medians(df, ["name"], "value").collect()
    }
    assert actual == {
        name: (len(values), statistics.median_low(values), statistics.median(values))
        for name, values in groups.items()
    }


@pytest.mark.parametrize("slice_seconds", [1, 7, 60, 100_000])
def test_runs_are_independent_of_slice_length(spark, slice_seconds):
    rng = random.Random(6)
    readings = [
        (key, at(seconds=second), rng.choices([0, 1, 2], weights)[0], 1)
        for key, weights in [
            ("calm", [30, 1, 0]),
            ("restless", [1, 1, 1]),
            ("steady", [0, 0, 1]),
        ]
        for second in sorted(rng.sample(range(900), 250))
    ]
    expected = []
    for key, timeline in groupby(readings, lambda reading: reading[0]):
        key_runs = [
            list(run) for _, run in groupby(timeline, lambda reading: reading[2])
        ]
        for previous_run, run, next_run in zip(
            [None, *key_runs], key_runs, [*key_runs[1:], None]
        ):
            expected.append(
                {
                    "key": key,
                    "state": run[0][2],
                    "first_time": run[0][1],
                    "last_time": run[-1][1],
                    "previous_state": previous_run and previous_run[0][2],
                    "next_time": next_run and next_run[0][1],
                    "rides": len(run),
                }
            )
    df = spark.createDataFrame(
        readings, "key string, time timestamp, state int, rides long"
    )
    assert_same_rows(
        runs(df, "key", "time", "state", ["rides"], slice_seconds), expected
    )


def test_slice_with_many_duplicate_timestamps_is_flagged_as_frequent(spark):
    in_burst = col("id") % 5 == 0
    epoch_seconds = when(in_burst, col("id") % 599).otherwise(col("id") * 60)
    readings = spark.range(50_000).withColumns(
        {"key": lit("busy"), "time": timestamp_seconds(epoch_seconds)}
    )
    frequent_df = readings.where(
        estimate_reading_stats(readings, "key", "time").is_frequent
    )
    assert frequent_df.where(in_burst).count() == 10_000
    assert frequent_df.where(~in_burst).count() < 4000


@pytest.mark.parametrize("slice_seconds", [1, 30, 100_000])
def test_with_following_min_spans_slice_boundaries(spark, slice_seconds):
    rng = random.Random(7)
    rows = [
        (key, at(seconds=second), rng.random() + second / 100)
        for key in "ab"
        for second in rng.sample(range(200), 150)
    ]
    df = spark.createDataFrame(rows, "key string, time timestamp, value double")
    actual = with_following_min(
        df, ["key"], "time", col("value"), "least", slice_seconds
    )
    assert {row.value: row.least for row in actual.collect()} == {
        value: min(
            (row[2] for row in rows if row[0] == key and row[1] > time), default=None
        )
        for key, time, value in rows
    }


@pytest.mark.parametrize("min_seconds", [1, 600, 200_000])
def test_gaps_are_found_within_and_across_days(spark, min_seconds):
    rng = random.Random(10)
    seconds = [0, 0, 600, 1199.5, 900_000] + [
        rng.randrange(3000, 250_000) for _ in range(400)
    ]
    times = sorted(at(seconds=second) for second in seconds)
    df = spark.createDataFrame([(time,) for time in [*times, None]], "time timestamp")
    expected = [
        {"gap_start": start, "gap_end": end, "seconds": (end - start).total_seconds()}
        for start, end in pairwise(times)
        if (end - start).total_seconds() >= min_seconds
    ]
    assert_same_rows(gaps(df, "time", min_seconds), expected)


@pytest.mark.parametrize("buckets", [1, 7, 2**14])
def test_sample_per_group_treats_duplicates_as_separate_rows(spark, buckets):
    value = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("value")
    large_df = spark.range(30_000).select(lit("large").alias("group"), value)
    small_rows = [("small", 1), ("small", 1), ("small", None)]
    small_df = spark.createDataFrame(small_rows, "group string, value long")
    df = large_df.unionByName(small_df)
    sample, repartitioned_sample = (
        Counter(sample_per_group(input_df, "group", 600, buckets=buckets).collect())
        for input_df in (df, df.repartition(5))
    )
    assert repartitioned_sample == sample
    assert sample.total() == 603 and sample.pop(("small", 1, 3)) == 2
    # Duplicates should make up a third of the 600 sampled rows, within four standard deviations.
    assert 154 <= sample.pop(("large", -1, 30_000)) <= 246
    assert set(sample.values()) == {1}


def test_regression_metrics_match_numpy_reference(spark):
    y_true = np.array([10.0, 0.0, -5.0, 20.0, 8.0, 9.0])
    y_pred = np.array([12.0, 1.0, 3.0, 15.0, -2.0, 9.0])
    df = spark.createDataFrame(
        zip(y_true.tolist(), y_pred.tolist()), "truth double, guess double"
    )
    error = y_true - y_pred
    log_mask = (y_true > -1) & (y_pred > -1)
    log_error = np.log1p(y_true[log_mask]) - np.log1p(y_pred[log_mask])
    assert collect_rows(regression_metrics(df, "truth", "guess"))[0] == pytest.approx(
        {
            "test_rows": 6,
            "price_variance": y_true.var(),
            "mean_absolute_error": abs(error).mean(),
            "mean_squared_error": (error**2).mean(),
            "median_absolute_error": np.median(abs(error)),
            "mean_squared_log_error": (log_error**2).mean(),
            "mape_pct": 100 * abs(error[y_true != 0] / y_true[y_true != 0]).mean(),
            "r2_score": 1 - (error**2).mean() / y_true.var(),
            "explained_variance": 1 - error.var() / y_true.var(),
        }
    )


def test_cluster_quality_is_independent_of_block_size(spark):
    rng = random.Random(8)
    rows = [(i % 25, [rng.gauss(i % 25, 2), rng.random()]) for i in range(200)]
    points = spark.createDataFrame(rows, "label int, point array<double>")
    multi_block_df = cluster_quality(
        points, "label", "point", 2, coordinates_per_block=6
    )
    assert_same_rows(multi_block_df, cluster_quality(points, "label", "point", 2))
