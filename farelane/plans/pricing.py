"""Jobs to fit price rules and evaluate them against historical prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_samp, try_divide

from farelane.functions.measures import ride_count
from farelane.functions.quality import accuracy_counts, accuracy_status
from farelane.models.fares import CUTOFF_DATE, is_before_cutoff
from farelane.models.price_rules import fit_price_rules, with_rule_price
from farelane.models.published import (
    PublishedModels,
    build_price_rules,
    get_or_build_models,
)
from farelane.operators.enrich import with_service_tier
from farelane.operators.metrics import regression_metrics
from farelane.operators.reuse import materialize
from farelane.workspace import Workspace


def price_rules_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit a base fare and a rate per mile for each car class, and publish them."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    model_dir = build_price_rules(workspace.registry, workspace.read("ride_history"))
    return PublishedModels(
        spark, workspace.registry.publish(price_rules=model_dir)
    ).price_rules()


def price_rule_backtest(
    spark: SparkSession, data_dir: str, cut: date = CUTOFF_DATE
) -> DataFrame:
    """Fit rules on rides before `cut` and evaluate on the rest, as the fare model's baseline."""
    history = Workspace(spark, data_dir).read("ride_history")
    rules = materialize(
        fit_price_rules(history.where(is_before_cutoff(cut))), "price_rules"
    )
    holdout = with_rule_price(history.where(~is_before_cutoff(cut)), rules).dropna(
        subset="actual_price"
    )
    return regression_metrics(holdout, "price", "actual_price").select(
        "test_rows",
        col("mean_absolute_error").alias("mae"),
        col("mean_squared_error").alias("mse"),
        col("median_absolute_error").alias("median_abs_error"),
        "mape_pct",
        "r2_score",
        "explained_variance",
    )


def rule_residuals_by_tier(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize residuals (paid price minus rule price) and accuracy classes per service tier."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    rules = get_or_build_models(workspace, price_rules=True).price_rules()
    rides = with_rule_price(workspace.read("ride_history"), rules).dropna(
        subset="actual_price"
    )
    residual = col("price") - col("actual_price")
    status = accuracy_status(try_divide(F.abs(residual), "price"))
    return (
        with_service_tier(rides, workspace.read("car_classes"))
        .select("service_tier", residual.alias("residual"), status.alias("status"))
        .groupBy("service_tier")
        .agg(
            ride_count(),
            avg("residual").alias("mean_residual"),
            stddev_samp("residual").alias("stddev_residual"),
            *accuracy_counts(col("status")),
        )
    )
