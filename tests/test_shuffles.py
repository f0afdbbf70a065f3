"""Test that aggregating within a window's shuffle matches a plain groupBy and handles key skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from farelane.operators.shuffles import (
    pre_aggregate_where,
    estimate_key_stats,
    aggregate_for_window,
)
from tests.support import assert_same_rows


def table(spark, size, key_expr, step_expr):
    columns = [f"{key_expr} AS key", f"{step_expr} AS step", "nullif(id % 4, 0) AS n"]
    return spark.range(size).selectExpr(*columns)


def pre_aggregate_counts(df, condition):
    return pre_aggregate_where(
        df, condition, ["key", "step"], [F.sum("n").alias("n")], ["n"]
    )


def merged(df, num_tasks=None):
    return aggregate_for_window(df, ["key"], ["step"], {"n": F.sum("n")}, num_tasks)


@pytest.mark.parametrize("size", [0, 600])
@pytest.mark.parametrize("condition", ["false", "true", "n <=> 1"])
def test_result_is_independent_of_pre_aggregation_condition(spark, size, condition):
    df = table(spark, size, "nullif(id % 50, 7)", "nullif(id % 3, 1)")
    expected = df.groupBy("key", "step").agg(F.sum("n").alias("n"))
    assert_same_rows(merged(pre_aggregate_counts(df, expr(condition))), expected)


@pytest.mark.parametrize("size", [0, 20_000])
def test_infrequent_keys_skip_pre_aggregation_shuffle(spark, size):
    df = table(spark, size, "id % 19000", "0")
    partial_df = pre_aggregate_counts(
        df, estimate_key_stats(df, ["key"], ["step"]).is_frequent
    )
    assert "Exchange" not in partial_df._jdf.queryExecution().executedPlan().toString()
    assert partial_df.count() == size


def test_pre_aggregation_skips_union_when_all_keys_are_frequent(spark):
    df = table(spark, 20_000, "id % 4000", "0")
    partial_df = pre_aggregate_counts(
        df, estimate_key_stats(df, ["key"], ["step"]).is_frequent
    )
    assert "Union" not in partial_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("key", "step", "largest"),
    [
        ("if(id % 5 = 0, -1, id)", "0", 1),
        ("if(id % 5 = 0, NULL, id)", "0", 1),
        ("if(id % 5 = 0, -1, id)", "id % 101", 101),
        ("id % 4000", "0", 1),
    ],
)
def test_frequent_keys_are_pre_aggregated_before_window_shuffle(
    spark, key, step, largest
):
    df = table(spark, 20_000, key, step)
    partial_df = pre_aggregate_counts(
        df, estimate_key_stats(df, ["key"], ["step"]).is_frequent
    )
    assert partial_df.groupBy("key").count().agg(F.max("count")).first()[0] == largest


@pytest.mark.parametrize("size", [200_000, 300_000, 400_000, 1_000_000])
def test_duplicate_keys_do_not_increase_rows_per_task(spark, size):
    distinct_keys = 200_000
    df = table(spark, size, f"id % {distinct_keys}", "0")
    is_frequent, num_tasks = estimate_key_stats(df, ["key"], ["step"])
    partial_df = pre_aggregate_counts(df, is_frequent)
    assert merged(partial_df, num_tasks).rdd.getNumPartitions() == num_tasks
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert partial_df.count() / num_tasks <= distinct_keys / shuffle_partitions
