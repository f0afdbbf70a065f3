"""Jobs to train and evaluate the fare model using a time-based train/test split."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_trunc,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from farelane.functions.measures import ride_count
from farelane.functions.numbers import round_cents
from farelane.models.fares import CUTOFF_DATE, FareModel, is_before_cutoff
from farelane.models.published import (
    PublishedModels,
    build_fare_model,
    get_or_build_models,
)
from farelane.models.zones import ZoneModel
from farelane.operators.enrich import join_known_locations
from farelane.operators.joins import lookup_join
from farelane.operators.metrics import regression_metrics
from farelane.operators.reuse import materialize
from farelane.parallel import map_concurrently
from farelane.workspace import Workspace

TEST_PERIOD = timedelta(days=7)
BACKTEST_CUTOFFS = (
    CUTOFF_DATE - 2 * TEST_PERIOD,
    CUTOFF_DATE - TEST_PERIOD,
    CUTOFF_DATE,
)
SPLITS = ("no_time", "unknown_source", "train", "test")


def training_table_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cut: date = CUTOFF_DATE,
) -> DataFrame:
    """Write `training_data`: rides before `cut` at known locations, with zone, hour and weekday."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    train_df = get_or_build_models(workspace, zones=True).training_rows(
        workspace.read("ride_history"), cut
    )
    return workspace.table("training_data").replace(train_df)


def fare_model_train(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cut: date = CUTOFF_DATE,
) -> DataFrame:
    """Train and publish the fare model, then score the holdout set with the saved model."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    history = workspace.read("ride_history")
    zones = get_or_build_models(workspace, zones=True).release.zones
    training_table = workspace.table("training_data")
    model_dir = build_fare_model(
        workspace.registry, zones, history, training_table, cut
    )
    models = PublishedModels(spark, workspace.registry.publish(fare_model=model_dir))
    return models.predict_holdout(history).select(
        "id",
        "event_time",
        "source",
        "cab_type",
        "name",
        "distance",
        "surge_multiplier",
        "temperature",
        "precip_intensity",
        "price",
        "predicted_price",
    )


def _holdout_predictions(workspace: Workspace) -> DataFrame:
    models = get_or_build_models(workspace, fare_model=True)
    return models.predict_holdout(workspace.read("ride_history")).select(
        "price", "predicted_price"
    )


def fare_model_evaluate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute regression metrics for the saved fare model on the holdout set."""
    predictions = _holdout_predictions(Workspace(spark, data_dir, warehouse_dir))
    metrics = regression_metrics(
        materialize(predictions, "holdout"), "price", "predicted_price"
    )
    return metrics.select(
        "test_rows",
        "price_variance",
        "mean_absolute_error",
        "mean_squared_error",
        "median_absolute_error",
        "mean_squared_log_error",
        "r2_score",
        "explained_variance",
    )


def fare_holdout_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return summary metrics for the saved fare model on the holdout set."""
    return holdout_figures(
        _holdout_predictions(Workspace(spark, data_dir, warehouse_dir))
    )


def holdout_figures(predictions: DataFrame) -> DataFrame:
    """Return the test row count, MAE (in dollars) and MAPE (over nonzero prices)."""
    return regression_metrics(predictions, "price", "predicted_price").select(
        col("test_rows").alias("total_test_rows"),
        round_cents(col("mean_absolute_error")).alias("mae"),
        round_cents(col("mape_pct")).alias("mape"),
    )


def fare_feature_importance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the saved fare model's feature importances to `model_feature_importance`.

    Weight is the number of splits on the feature, gain is their mean reduction in the sum of
    squared training errors, and cover is the mean number of training rows that reach them.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    importance = get_or_build_models(workspace, fare_model=True).feature_importance()
    return workspace.table("model_feature_importance").replace(importance)


def fare_model_rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cuts: Sequence[date] = BACKTEST_CUTOFFS,
) -> DataFrame:
    """For each cutoff date, train a model on all earlier rides and test it on the following week.

    `baseline_mae` is the error of predicting each car class's mean price. No model is published.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    models = get_or_build_models(workspace, zones=True)
    features_df = models.training_rows(
        workspace.read("ride_history"), max(cuts) + TEST_PERIOD
    )
    rides = materialize(features_df, "backtest")
    totals = materialize(_daily_class_totals(rides), "class_totals")
    run_backtest = partial(
        _backtest, rides, totals, models.zoned_locations(), models.zone_model()
    )
    return reduce(DataFrame.unionByName, map_concurrently(spark, run_backtest, cuts))


def _daily_class_totals(rides: DataFrame) -> DataFrame:
    """Pre-aggregate by day and car class so the baselines for all cutoffs share a single scan."""
    daily_groups = rides.groupBy(
        date_trunc("day", "event_time").alias("event_time"), "name"
    )
    return daily_groups.agg(ride_count(), F.sum("price").alias("paid"))


def _backtest(
    rides: DataFrame,
    totals: DataFrame,
    locations: DataFrame,
    zones: ZoneModel,
    cut: date,
) -> DataFrame:
    train_df = rides.where(is_before_cutoff(cut))
    train_totals = totals.where(is_before_cutoff(cut))
    test_df = rides.where(~is_before_cutoff(cut) & is_before_cutoff(cut + TEST_PERIOD))
    mean_expr = F.sum("paid") / F.sum("rides")
    train_count, mean_price = train_totals.agg(
        zeroifnull(F.sum("rides")), mean_expr
    ).first()
    baseline = prediction = lit(None).cast("double")
    if train_count:
        class_means = train_totals.groupBy("name").agg(mean_expr.alias("class_mean"))
        test_df = lookup_join(
            test_df, materialize(class_means, "class_means"), "name", "left"
        )
        model = FareModel.fit(train_df, zones, cut)
        test_df = model.predict(join_known_locations(test_df, locations, "lat", "lon"))
        baseline = coalesce("class_mean", lit(mean_price))
        prediction = col("predicted_price")
    return test_df.agg(
        lit(cut.isoformat()).cast("date").alias("cut_date"),
        lit(train_count).cast("long").alias("train_rows"),
        count("*").alias("test_rows"),
        avg(F.abs(col("price") - baseline)).alias("baseline_mae"),
        avg(F.abs(col("price") - prediction)).alias("mae"),
    )


def time_split_report(
    spark: SparkSession, data_dir: str, cut: date = CUTOFF_DATE
) -> DataFrame:
    """Audit the time-based split: split sizes, excluded rows and train/test ID leakage."""
    workspace = Workspace(spark, data_dir)
    known_locations = workspace.read("locations").select(
        col("location_name").alias("source"), lit(True).alias("listed")
    )
    split = (
        when(col("event_time").isNull(), "no_time")
        .when(col("listed").isNull(), "unknown_source")
        .when(is_before_cutoff(cut), "train")
        .otherwise("test")
    )
    rides = lookup_join(
        workspace.read("ride_history"), known_locations, "source", "left"
    )
    rides = rides.withColumn("split_name", split)
    split_stats = rides.groupBy("split_name").agg(
        ride_count(),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        avg("price").alias("avg_price"),
    )
    split_flags = [bool_or(col("split_name") == name).alias(name) for name in SPLITS]
    id_membership = rides.where(col("id").isNotNull()).groupBy("id").agg(*split_flags)
    id_counts = [
        struct(
            lit(name).alias("split_name"),
            count_if(col(name)).alias("distinct_ids"),
            count_if(col(name) & col("train") & col("test")).alias("leaked_ids"),
        )
        for name in SPLITS
    ]
    id_stats = id_membership.agg(array(*id_counts).alias("splits")).select(
        inline("splits")
    )
    share = col("rides") / F.sum("rides").over(Window.partitionBy())
    return split_stats.join(id_stats, "split_name").select(
        "split_name",
        "rides",
        share.alias("share"),
        "first_time",
        "last_time",
        "avg_price",
        "distinct_ids",
        "leaked_ids",
    )
