"""Tests that sketches and samples stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, timestamp_add

from farelane.plans.data_quality import approx_arrival_lag
from farelane.plans.operations import approx_active_rides
from farelane.plans.profiles import approx_price_quantiles, tier_scatter_sample
from farelane.schemas import LIVE_RIDES_SCHEMA
from tests.support import (
    assert_same_rows,
    at,
    copy_tables,
    query_duckdb,
    query_with_shared_relations,
    read_table,
    ride,
    collect_rows,
    write_table,
)

ACTIVE_RIDES_SQL = """
    SELECT ride_date, count(*) AS rides, count(DISTINCT ride_id) AS active_rides, (
        SELECT count(DISTINCT ride_id) FROM listed_rides AS recent
        WHERE recent.ride_date BETWEEN day.ride_date - 2 AND day.ride_date
    ) AS active_rides_3d
    FROM listed_rides AS day GROUP BY ride_date"""


def assert_quantiles(row, sorted_values, percentiles):
    for percentile in percentiles:
        estimate = row[f"p{percentile}"]
        quantile = percentile / 100
        lower_rank = bisect_left(sorted_values, estimate)
        upper_rank = bisect_right(sorted_values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + 0.002) * len(sorted_values) + 1
        assert upper_rank >= (quantile - 0.002) * len(sorted_values) - 1


def empirical_cdf(sorted_values, value):
    return bisect_right(sorted_values, value) / len(sorted_values)


def ks_distance(sample, population):
    sample, population = sorted(sample), sorted(population)
    return max(
        abs(empirical_cdf(sample, value) - empirical_cdf(population, value))
        for value in population
    )


def count_row_occurrences(rows):
    return Counter(tuple(row.values()) for row in rows)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_approx_active_rides_is_exact_at_low_cardinality(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        approx_active_rides(spark, data_dir),
        query_with_shared_relations(data_dir, ACTIVE_RIDES_SQL),
    )


def test_approx_active_rides_estimates_high_cardinality_and_ignores_duplicates(
    spark, odd_dir, tmp_path
):
    template_df = spark.createDataFrame([ride()], LIVE_RIDES_SCHEMA)
    row_numbers = explode(sequence(lit(1), lit(200_000)))
    rides_df = template_df.withColumn("number", row_numbers).withColumns(
        {
            "ride_id": (col("number") % 150_001).cast("string"),
            "event_time": timestamp_add("day", col("number") % 4, lit(at())),
        }
    )
    estimates = []
    for name, df in {
        "once": rides_df,
        "twice": rides_df.union(rides_df).repartition(7),
    }.items():
        copy_tables(odd_dir, tmp_path / name, "locations")
        df.write.parquet(str(tmp_path / name / "live_rides.parquet"))
        estimates.append(
            collect_rows(approx_active_rides(spark, str(tmp_path / name)).drop("rides"))
        )
    assert_same_rows(*estimates)
    exact_by_date = {
        row["ride_date"]: row
        for row in query_with_shared_relations(tmp_path / "once", ACTIVE_RIDES_SQL)
    }
    for row in estimates[0]:
        for column in ("active_rides", "active_rides_3d"):
            assert row[column] == pytest.approx(
                exact_by_date[row["ride_date"]][column], rel=0.05
            )


def test_approx_price_quantiles_within_error_bounds(spark, data_dir):
    statement = """
        SELECT service_tier, list(price ORDER BY price) AS prices
        FROM tiered_history WHERE price > 0 GROUP BY ALL"""
    prices_by_tier = {
        row["service_tier"]: row["prices"]
        for row in query_with_shared_relations(data_dir, statement)
    }
    for row in collect_rows(approx_price_quantiles(spark, data_dir)):
        sorted_prices = prices_by_tier.pop(row["service_tier"])
        assert row["rides"] == len(sorted_prices)
        assert (row["min_price"], row["max_price"]) == (
            sorted_prices[0],
            sorted_prices[-1],
        )
        assert_quantiles(row, sorted_prices, (10, 50, 90, 99))
    assert not prices_by_tier


def test_approx_arrival_lag_within_error_bounds(spark, data_dir):
    statement = """
        SELECT stored_at::DATE AS day,
            list_sort(list((epoch_us(stored_at) - epoch_us(event_time)) / 1e6)) AS lags
        FROM live_rides WHERE event_time IS NOT NULL GROUP BY day"""
    lags_by_date = {
        row["day"]: row["lags"] for row in query_duckdb(data_dir, statement)
    }
    for row in collect_rows(approx_arrival_lag(spark, data_dir)):
        sorted_lags = lags_by_date.pop(row["stored_date"])
        assert (row["rides"], row["max_lag"]) == (len(sorted_lags), sorted_lags[-1])
        assert row["late_rides"] == sum(lag > 3600 for lag in sorted_lags)
        assert row["early_rides"] == sum(lag < 0 for lag in sorted_lags)
        assert_quantiles(row, sorted_lags, (50, 95, 99))
    assert not lags_by_date


def test_scatter_sample_is_stratified_unbiased_and_order_independent(
    spark, data_dir, tmp_path
):
    statement = """
        SELECT service_tier, count(*) OVER (PARTITION BY service_tier) AS tier_rides,
            id, event_time, name, distance, surge_multiplier, price
        FROM tiered_history WHERE price > 0 AND distance > 0"""
    population = query_with_shared_relations(data_dir, statement)
    sample = collect_rows(tier_scatter_sample(spark, data_dir))
    assert count_row_occurrences(sample) <= count_row_occurrences(population)
    for tier in {row["service_tier"] for row in population}:
        tier_sample = [row for row in sample if row["service_tier"] == tier]
        tier_population = [row for row in population if row["service_tier"] == tier]
        assert len(tier_sample) == min(200, len(tier_population))
        for column in ("price", "event_time"):
            values = (
                [row[column] for row in rows if row[column]]
                for rows in (tier_sample, tier_population)
            )
            assert ks_distance(*values) <= 0.2

    copy_tables(data_dir, tmp_path, "car_classes")
    write_table(
        tmp_path, "ride_history", reversed(read_table(data_dir, "ride_history"))
    )
    assert_same_rows(tier_scatter_sample(spark, str(tmp_path)), sample)
