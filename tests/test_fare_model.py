"""Tests for the fare model: holdout accuracy, and each report recomputed from the predictions."""

import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, var_pop

from farelane.models import fares
from farelane.models.features import FEATURES
from farelane.models.published import get_or_build_models
from farelane.plans import training
from farelane.plans.rebuild import batch_layer_rebuild
from farelane.workspace import Workspace
from tests.support import (
    assert_same_rows,
    copy_tables,
    append_file,
    query_duckdb,
    query_with_shared_relations,
    read_table,
    collect_rows,
    write_table,
)

CUTOFF = datetime(2018, 12, 14, tzinfo=timezone.utc)
KNOWN_LOCATION_HISTORY_SQL = (
    "(FROM ride_history SEMI JOIN locations ON source = location_name)"
)


def class_mean_errors(data_dir, test_start="2018-12-14", test_end="9999-01-01"):
    """Return error metrics for a baseline that predicts each car class's mean training price."""
    (metrics,) = query_duckdb(
        data_dir,
        f"""
        WITH training AS (FROM {KNOWN_LOCATION_HISTORY_SQL} WHERE event_time < '{test_start}')
        SELECT (SELECT count(*) FROM training) AS train_rows, count(*) AS test_rows,
            avg(error) AS mae, 100 * avg(abs(error / nullif(price, 0))) AS mape
        FROM (
            SELECT price, abs(price - coalesce(mean, (SELECT avg(price) FROM training))) AS error
            FROM {KNOWN_LOCATION_HISTORY_SQL}
            LEFT JOIN (SELECT name, avg(price) AS mean FROM training GROUP BY name) USING (name)
            WHERE event_time >= '{test_start}' AND event_time < '{test_end}'
        )""",
    )
    return metrics


def importance_by_feature(spark, data_dir):
    rows = collect_rows(training.fare_feature_importance(spark, data_dir))
    return {row["feature"]: row for row in rows}


@pytest.fixture(scope="module")
def holdout(spark, sample_dir, trained):
    return trained.predict_holdout(Workspace(spark, sample_dir).read("ride_history"))


@pytest.fixture
def few_trees(monkeypatch):
    """Limit the model to three trees for pipeline tests where accuracy doesn't matter."""
    monkeypatch.setitem(fares.GBT_PARAMS, "maxIter", 3)


def test_training_table_contains_pre_cutoff_rides_with_zones(
    spark, data_dir, warehouse
):
    training_df = training.training_table_build(spark, data_dir, warehouse)
    zoned_df = get_or_build_models(
        Workspace(spark, data_dir, warehouse)
    ).zoned_locations()
    statement = """
        SELECT price, distance, surge_multiplier, cab_type, name, temperature, precip_intensity,
            cluster_id, hour(event_time) AS hour_of_day, dayofweek(event_time) + 1 AS day_of_week,
            event_time, source
        FROM ride_history JOIN zoned ON source = location_name
        WHERE event_time < '2018-12-14'"""
    assert_same_rows(training_df, query_duckdb(data_dir, statement, zoned=zoned_df))


def test_model_has_fifty_trees_and_beats_class_mean_baseline(
    spark, sample_dir, trained
):
    trees = trained.fare_model().trees
    assert (trees.getNumTrees, trees.getStepSize(), trees.numFeatures) == (50, 0.3, 9)
    (report,) = collect_rows(training.fare_holdout_report(spark, sample_dir))
    baseline = class_mean_errors(sample_dir)
    assert report["total_test_rows"] == baseline["test_rows"]
    assert report["mae"] <= 0.75 * baseline["mae"] and report["mape"] < baseline["mape"]


def test_report_metrics_match_holdout_predictions(spark, sample_dir, holdout):
    statement = """
        SELECT count(*) AS test_rows, var_pop(price) AS price_variance,
            avg(abs(error)) AS mean_absolute_error, avg(error ** 2) AS mean_squared_error,
            median(abs(error)) AS median_absolute_error,
            avg(try((ln(1 + price) - ln(1 + predicted_price)) ** 2)) AS mean_squared_log_error,
            1 - mean_squared_error / price_variance AS r2_score,
            1 - var_pop(error) / price_variance AS explained_variance,
            100 * avg(abs(error / nullif(price, 0))) AS mape
        FROM (SELECT *, price - predicted_price AS error FROM holdout)"""
    (metrics,) = query_duckdb(sample_dir, statement, holdout=holdout)
    summary = {
        "total_test_rows": metrics["test_rows"],
        "mae": round(metrics["mean_absolute_error"], 2),
        "mape": round(metrics.pop("mape"), 2),
    }
    assert_same_rows(training.fare_model_evaluate(spark, sample_dir), [metrics])
    assert_same_rows(training.fare_holdout_report(spark, sample_dir), [summary])


def test_feature_gains_sum_to_training_error_reduction(spark, sample_dir, trained):
    importances = importance_by_feature(spark, sample_dir)
    assert set(importances) == set(FEATURES)
    total_gains = {
        name: row["importance_weight"] * row["importance_gain"]
        for name, row in importances.items()
    }
    assert total_gains["name"] + total_gains["distance"] > sum(total_gains.values()) / 2

    model = trained.fare_model()
    history_df = Workspace(spark, sample_dir).read("ride_history")
    training_df = history_df.where(fares.is_before_cutoff(model.cut)).join(
        trained.zoned_locations(), col("source") == col("location_name")
    )
    error = col("price") - col("predicted_price")
    stats_df = model.predict(training_df).agg(
        F.count("*"), var_pop("price"), avg(error**2)
    )
    row_count, baseline_mse, model_mse = stats_df.first()
    assert sum(total_gains.values()) == pytest.approx(
        row_count * (baseline_mse - model_mse), rel=1e-6
    )
    split_count = (model.trees.totalNumNodes - model.trees.getNumTrees) // 2
    assert sum(row["importance_weight"] for row in importances.values()) == split_count
    assert all(
        0 <= row["importance_cover"] <= row_count for row in importances.values()
    )


def test_predicts_all_edge_case_rides_without_holdout_leakage(
    spark, odd_dir, tmp_path, warehouse, few_trees
):
    predictions_df = training.fare_model_train(spark, odd_dir, warehouse)
    statement = f"""
        SELECT id, event_time, source, cab_type, name, distance, surge_multiplier, temperature,
            precip_intensity, price
        FROM {KNOWN_LOCATION_HISTORY_SQL} WHERE event_time >= '2018-12-14'"""
    assert_same_rows(
        predictions_df.drop("predicted_price"), query_duckdb(odd_dir, statement)
    )
    assert all(
        math.isfinite(row["predicted_price"]) for row in collect_rows(predictions_df)
    )

    repriced_history = [
        (
            row | {"price": 999.0}
            if row["event_time"] and row["event_time"] >= CUTOFF
            else row
        )
        for row in read_table(odd_dir, "ride_history")
    ]
    write_table(tmp_path, "ride_history", repriced_history)
    copy_tables(odd_dir, tmp_path, "locations")
    retrained_df = training.fare_model_train(spark, str(tmp_path), warehouse)
    assert_same_rows(retrained_df.drop("price"), predictions_df.drop("price"))


@pytest.mark.parametrize("rides", [1, 400])
def test_training_handles_all_null_features_and_unique_class_names(
    spark, odd_dir, tmp_path, few_trees, rides
):
    train_time = CUTOFF.replace(day=1)
    holdout_time = CUTOFF.replace(day=20)
    history = [
        {
            "event_time": event_time,
            "source": "Quay",
            "name": f"class {i}",
            "price": 5.0 + i % 3,
        }
        for i, event_time in enumerate([train_time] * rides + [holdout_time])
    ]
    write_table(tmp_path, "ride_history", history)
    copy_tables(odd_dir, tmp_path, "locations")
    (row,) = collect_rows(training.fare_model_train(spark, str(tmp_path)))
    assert 4 < row["predicted_price"] < 8
    importances = importance_by_feature(spark, str(tmp_path))
    assert list(importances["distance"].values()) == ["distance", 0, 0.0, 0.0]


def test_model_learns_per_class_prices_at_high_cardinality(spark, odd_dir, tmp_path):
    history = [
        {
            "event_time": CUTOFF.replace(day=1 if ride_index < 40 else 20),
            "source": "Quay",
            "name": f"class {class_index}",
            "distance": (distance := 0.5 + ride_index * 7 % 40 / 8),
            "price": 5 + class_index * 37 % 300 / 5 + 2.5 * distance,
        }
        for class_index in range(300)
        for ride_index in range(45)
    ]
    write_table(tmp_path, "ride_history", history)
    copy_tables(odd_dir, tmp_path, "locations")
    predictions = collect_rows(training.fare_model_train(spark, str(tmp_path)))
    mean_distance = sum(row["distance"] for row in history[:40]) / 40
    baseline_error = sum(
        2.5 * abs(row["distance"] - mean_distance) for row in predictions
    )
    assert (
        sum(abs(row["price"] - row["predicted_price"]) for row in predictions)
        < baseline_error / 4
    )


def test_model_learns_small_feature_differences(spark, odd_dir, tmp_path, few_trees):
    history = [
        {
            "event_time": CUTOFF.replace(day=day),
            "source": "Quay",
            "temperature": temperature,
            "price": price,
        }
        for temperature, price in ((33.01, 10.0), (33.02, 20.0))
        for day in [1] * 20 + [22]
    ]
    write_table(tmp_path, "ride_history", history)
    copy_tables(odd_dir, tmp_path, "locations")
    predictions_df = training.fare_model_train(spark, str(tmp_path)).orderBy(
        "temperature"
    )
    assert [row.predicted_price for row in predictions_df.collect()] == pytest.approx(
        [10.0, 20.0]
    )


def test_training_is_independent_of_row_order(spark, odd_dir, tmp_path, few_trees):
    history = read_table(odd_dir, "ride_history")
    predictions = []
    for name, files in {
        "whole": [history],
        "dealt": [history[::-2], history[::2]],
    }.items():
        copy_tables(odd_dir, tmp_path / name, "locations")
        for rows in files:
            append_file(tmp_path / name, "ride_history", rows)
        predictions.append(training.fare_model_train(spark, str(tmp_path / name)))
    assert_same_rows(*predictions)


def test_training_counts_every_duplicate_ride(spark, odd_dir, tmp_path, few_trees):
    def make_rides(count, day, distance, price):
        base_row = {"event_time": CUTOFF.replace(day=day), "source": "Quay"}
        return [base_row | {"distance": distance, "price": price}] * count

    train_rows = (
        make_rides(300, 1, 1.0, 10.0)
        + make_rides(100, 1, 1.0, 14.0)
        + make_rides(50, 1, 5.0, 30.0)
    )
    write_table(
        tmp_path,
        "ride_history",
        train_rows + make_rides(1, 22, 1.0, 0.0) + make_rides(1, 22, 5.0, 0.0),
    )
    copy_tables(odd_dir, tmp_path, "locations")
    predictions_df = training.fare_model_train(spark, str(tmp_path)).orderBy("distance")
    assert [row.predicted_price for row in predictions_df.collect()] == pytest.approx(
        [11.0, 30.0]
    )
    assert (
        importance_by_feature(spark, str(tmp_path))["distance"]["importance_cover"]
        == 450
    )


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no rides to train"):
        training.fare_model_train(spark, empty_dir)


def test_each_backtest_model_beats_class_mean_baseline(spark, sample_dir):
    cutoffs = [date(2018, 1, 1), *training.BACKTEST_CUTOFFS]
    rows = collect_rows(
        training.fare_model_rolling_backtest(spark, sample_dir, cuts=cutoffs)
    )
    assert [row["cut_date"] for row in rows] == cutoffs
    assert list(rows[0].values())[1:] == [0, 0, None, None]
    for row in rows[1:]:
        cutoff = row["cut_date"]
        baseline = class_mean_errors(sample_dir, cutoff, cutoff + training.TEST_PERIOD)
        assert all(
            row[column] == baseline[column] for column in ("train_rows", "test_rows")
        )
        assert row["baseline_mae"] == pytest.approx(baseline["mae"])
        assert row["mae"] <= 0.75 * baseline["mae"]


def test_backtest_computes_all_baselines_in_single_scan(
    spark, odd_dir, tmp_path, monkeypatch, few_trees
):
    scan_flags = []
    original_materialize = training.materialize

    def materialize_spy(df, purpose):
        scan_flags.append(any("/backtest-" in file for file in df.inputFiles()))
        return original_materialize(df, purpose)

    rides = [
        (1, "A", 10.0),
        (1, "A", 10.0),
        (2, "A", 16.0),
        (2, None, 4.0),
        (7, "A", 20.0),
    ]
    rides += [(8, "B", 30.0), (14, "A", 15.0), (15, None, 18.0)]
    history = [
        {
            "event_time": CUTOFF.replace(day=day),
            "source": "Quay",
            "name": name,
            "price": price,
        }
        for day, name, price in rides
    ]
    write_table(tmp_path, "ride_history", history)
    copy_tables(odd_dir, tmp_path, "locations")
    monkeypatch.setattr(training, "materialize", materialize_spy)
    rows = collect_rows(training.fare_model_rolling_backtest(spark, str(tmp_path)))
    metrics = [
        (row["train_rows"], row["test_rows"], row["baseline_mae"]) for row in rows
    ]
    assert metrics == [(0, 4, None), (4, 2, 14.0), (6, 2, 2.0)]
    assert sum(scan_flags) == 1


def test_failed_rebuild_publishes_nothing_and_can_be_retried(
    spark, sample_dir, warehouse, monkeypatch
):
    def inject_failure(*_):
        raise RuntimeError("stopped")

    workspace = Workspace(spark, sample_dir, warehouse)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(fares.FareModel, "fit", inject_failure)
        batch_layer_rebuild(spark, sample_dir, warehouse)
    assert workspace.registry.current().version == 0

    result_df = batch_layer_rebuild(spark, sample_dir, warehouse)
    zoned_df = get_or_build_models(workspace).zoned_locations()
    statement = """
        SELECT line_id, id, event_time, source, name, price,
            round(slope * 100) / 100 AS rate_per_mile, round(intercept * 100) / 100 AS base_fare,
            cluster_id
        FROM export_rides
        JOIN zoned ON source = location_name
        LEFT JOIN (
            SELECT name, regr_slope(price, distance) AS slope,
                regr_intercept(price, distance) AS intercept
            FROM export_rides WHERE price > 0 AND distance > 0
            GROUP BY name HAVING count(DISTINCT distance) > 1
        ) USING (name)
        WHERE event_time >= '2018-12-14'"""
    expected = query_with_shared_relations(sample_dir, statement, zoned=zoned_df)
    assert_same_rows(result_df.drop("predicted_price"), expected)

    mean_price = workspace.table("training_data").read().agg(avg("price")).first()[0]
    report = workspace.table("holdout_report").read().first()
    assert report.total_test_rows == result_df.count()
    assert (
        report.mae
        <= 0.75 * result_df.agg(avg(F.abs(col("price") - mean_price))).first()[0]
    )
    assert workspace.table("model_feature_importance").read().count() == 9
    assert workspace.table("broken_lines").read().count() > 0
