"""Dashboard jobs: the serving view, the row-level feed and the aggregates used by the slicers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide, when
from pyspark.sql.types import DateType

from farelane.functions.measures import (
    average_surge,
    single_ride_totals,
    revenue,
    ride_count,
    ride_date,
    ride_totals,
)
from farelane.functions.quality import dq_status
from farelane.functions.times import is_rush_hour, start_of_day, rush_window
from farelane.models.price_rules import with_rule_price
from farelane.models.published import get_or_build_models
from farelane.operators.enrich import join_known_locations, with_service_tier
from farelane.operators.reuse import cached
from farelane.operators.shuffles import (
    pre_aggregate_where,
    estimate_key_stats,
    aggregate_for_window,
)
from farelane.schemas import NUMBER, TEXT, WHOLE, build_schema
from farelane.serving import NO_SLICERS, Slicers, priced_rides
from farelane.sources.tables import partition_by_day
from farelane.streaming.runner import AVAILABLE_NOW, Pace, start_update_stream
from farelane.views import DASHBOARD_VIEW, ServingView
from farelane.workspace import Workspace

DAILY_REVENUE_SCHEMA = build_schema(
    ride_date=DateType(),
    source=TEXT,
    rides=WHOLE,
    first_load_rides=WHOLE,
    revenue=NUMBER,
)


def dashboard_view(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    name: str = DASHBOARD_VIEW,
) -> DataFrame:
    """Publish the serving view: live rides with zone, rule price, prediction, error and status.

    Replaces any existing view with that name in the warehouse and in this session. The view is not
    materialized, so it reflects appended rides and retrained models; see `ServingView`.
    """
    return ServingView.publish(
        Workspace(spark, data_dir, warehouse_dir), name
    ).register()


def priced_ride_feed(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Return live rides with service tier, rule price and data-quality status; needs no model."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    rides = with_service_tier(
        priced_rides(workspace, slicers), workspace.read("car_classes")
    )
    return rides.select(
        "ride_id",
        "event_time",
        "source",
        "name",
        "service_tier",
        "distance",
        "surge_multiplier",
        "alert_trigger",
        "actual_price",
        dq_status().alias("dq_status"),
    )


def sliced_dashboard(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Compute daily KPIs for the selected dates, service tier and pickup location."""
    rides = priced_rides(Workspace(spark, data_dir, warehouse_dir), slicers)
    return rides.groupBy(ride_date()).agg(
        ride_count(), revenue().alias("revenue"), average_surge()
    )


def rush_window_dashboard(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Compute KPIs per service tier for each weekday's morning and evening rush-hour windows."""
    workspace = Workspace(spark, data_dir, warehouse_dir)
    ts = col("event_time")
    rides = priced_rides(workspace, slicers).where(is_rush_hour(ts))
    bounds = [
        rush_window(ts)[bound].alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return (
        with_service_tier(rides, workspace.read("car_classes"))
        .groupBy(*bounds, "service_tier")
        .agg(
            ride_count(),
            count_distinct("ride_id").alias("active_rides"),
            revenue().alias("revenue"),
            average_surge(),
        )
    )


def slicer_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write `slicer_summary`: KPIs for every combination of slicer values, where null means all.

    A plain cube would shuffle every ride id eight times for the distinct count. Counts are
    additive for ids that occur in only one cell (date, tier and source), so only the few ids that
    span multiple cells need a distinct count. A single shuffle by id separates the two cases.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    dims = ("ride_date", "service_tier", "source")
    measures = ("rides", "fare_cents", "surge_sum", "surge_count")
    rides = with_service_tier(
        priced_rides(workspace, NO_SLICERS), workspace.read("car_classes")
    )
    is_hot_key, num_tasks = estimate_key_stats(
        workspace.read("live_rides"), ["ride_id"]
    )
    partial_aggs = pre_aggregate_where(
        rides.select("*", ride_date()),
        is_hot_key,
        key=[*dims, "ride_id"],
        aggregates=[*ride_totals(), F.sum("fare_cents").alias("fare_cents")],
        alone=[*single_ride_totals(), "fare_cents"],
    )
    id_totals = aggregate_for_window(
        partial_aggs, ["ride_id"], dims, {c: F.sum(c) for c in measures}, num_tasks
    )
    cell_count = count("ride_id").over(Window.partitionBy("ride_id"))
    cell_totals = (
        id_totals.withColumn("cells", cell_count)
        .groupBy(*dims, when(col("cells") > 1, col("ride_id")).alias("shared_id"))
        .agg(
            count_if(col("cells") == 1).alias("own_ids"),
            *[F.sum(c).alias(c) for c in measures],
        )
    )
    summary = cell_totals.cube(*dims).agg(
        F.sum("rides").alias("rides"),
        (F.sum("own_ids") + count_distinct("shared_id")).alias("active_rides"),
        revenue().alias("revenue"),
        try_divide(F.sum("surge_sum"), F.sum("surge_count")).alias("avg_surge"),
    )
    return workspace.table("slicer_summary").replace(summary.where(col("rides") > 0))


def daily_revenue_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    first_load_until: date | None = None,
) -> DataFrame:
    """Incrementally refresh `daily_revenue` per pickup location, including late-arriving rides.

    The checkpoint tracks processed files, so each run reads only new files regardless of event
    time, and restarting an interrupted run does not double count. If `first_load_until` is set,
    rides stored before that date form the table's initial version and are also counted separately.
    """
    workspace = Workspace(spark, data_dir, warehouse_dir)
    key = ["ride_date", "source"]
    table = workspace.summary_table(
        "daily_revenue", DAILY_REVENUE_SCHEMA, partition_by_day("ride_date")
    )
    ride_stream = workspace.read_stream("live_rides", pace.files_per_batch)
    rides = with_rule_price(
        join_known_locations(ride_stream, workspace.read("locations")),
        get_or_build_models(workspace, price_rules=True).price_rules(),
    )
    in_first_load = col("stored_at") < start_of_day(first_load_until or date.min)
    totals = rides.groupBy(ride_date(), "source").agg(
        ride_count(),
        count_if(in_first_load).alias("first_load_rides"),
        revenue().alias("revenue"),
        (F.sum(when(in_first_load, col("fare_cents"))) / 100).alias(
            "first_load_revenue"
        ),
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            if first_load_until and not table.exists():
                initial_cols = {
                    name: col(f"first_load_{name}") for name in ("rides", "revenue")
                }
                table.replace(batch_df.withColumns(initial_cols).where("rides > 0"))
            table.upsert(batch_df.select(*DAILY_REVENUE_SCHEMA.names), key)

    start_update_stream(
        totals, upsert_batch, workspace.checkpoint("daily_revenue"), pace
    ).awaitTermination()
    return table.read()
