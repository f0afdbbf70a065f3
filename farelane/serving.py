"""Serving layer: enrich and score live rides with models trained on historical data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, transform, try_divide

from farelane.functions.numbers import plain_decimal, round_cents
from farelane.functions.quality import accuracy_status, dq_status
from farelane.functions.times import timestamp_literal, start_of_day
from farelane.models.features import time_features
from farelane.models.price_rules import with_rule_price
from farelane.models.published import PublishedModels, get_or_build_models
from farelane.operators.enrich import join_known_locations, with_service_tier
from farelane.schemas import NUMBER, TEXT, TIME, WHOLE, build_schema
from farelane.workspace import Workspace

DASHBOARD_SCHEMA = build_schema(
    ride_id=TEXT,
    event_time=TIME,
    source=TEXT,
    destination=TEXT,
    cab_type=TEXT,
    name=TEXT,
    surge_multiplier=NUMBER,
    distance=NUMBER,
    temperature=NUMBER,
    precip_intensity=NUMBER,
    alert_trigger=TEXT,
    lat=NUMBER,
    lon=NUMBER,
    cluster_id=WHOLE,
    coordinates=TEXT,
    base_fare=NUMBER,
    rate_per_mile=NUMBER,
    hour_of_day=WHOLE,
    day_of_week=WHOLE,
    actual_price=NUMBER,
    dq_status=TEXT,
    predicted_price=NUMBER,
    abs_error=NUMBER,
    mape=NUMBER,
    accuracy_status=TEXT,
)


@dataclass(frozen=True)
class Slicers:
    """Filters available on every dashboard page. An unset filter matches all rows.

    Both dates are inclusive. `since` is inclusive and `until` is exclusive; naive datetimes are
    treated as UTC. Filters are combined with AND.
    """

    first_date: date | None = None
    last_date: date | None = None
    service_tier: str | None = None
    source: str | None = None
    since: datetime | None = None
    until: datetime | None = None

    def apply(self, rides: DataFrame, workspace: Workspace) -> DataFrame:
        """Filter rides. Dates become `event_time` bounds to allow Parquet predicate pushdown."""
        if self.first_date:
            rides = rides.where(col("event_time") >= start_of_day(self.first_date))
        if self.last_date:
            rides = rides.where(
                col("event_time") < start_of_day(self.last_date + timedelta(days=1))
            )
        if self.since:
            rides = rides.where(col("event_time") >= timestamp_literal(self.since))
        if self.until:
            rides = rides.where(col("event_time") < timestamp_literal(self.until))
        if self.source is not None:
            rides = rides.where(col("source") == self.source)
        if self.service_tier is not None:
            tiered = with_service_tier(rides, workspace.read("car_classes"))
            rides = tiered.where(col("service_tier") == self.service_tier).select(
                *rides.columns
            )
        return rides


NO_SLICERS = Slicers()


def score(
    rides: DataFrame, models: PublishedModels, *location_columns: Column
) -> DataFrame:
    """Add zone, rule price, prediction, error and status columns to batch or streaming rides.

    Requires no shuffle. Drops rides without an event time or a known pickup location. `mape` is
    the per-ride absolute error as a fraction of the rule price.
    """
    locations = models.zoned_locations()
    enriched = join_known_locations(
        rides, locations, "lat", "lon", "cluster_id", *location_columns
    )
    predictions = models.fare_model().predict(
        with_rule_price(enriched, models.price_rules())
    )
    return (
        predictions.withColumn("predicted_price", round_cents(col("predicted_price")))
        .withColumn("abs_error", F.abs(col("actual_price") - col("predicted_price")))
        .withColumn("mape", try_divide("abs_error", "actual_price"))
        .withColumns(
            {"dq_status": dq_status(), "accuracy_status": accuracy_status(col("mape"))}
        )
    )


def build_dashboard_rows(rides: DataFrame, models: PublishedModels) -> DataFrame:
    """Score rides and add the remaining `DASHBOARD_SCHEMA` columns."""
    coordinates = concat_ws(",", transform(array("lat", "lon"), plain_decimal))
    return score(rides, models, coordinates.alias("coordinates")).withColumns(
        time_features()
    )


def listed_rides(
    workspace: Workspace, slicers: Slicers, *location_columns: str
) -> DataFrame:
    """Return the filtered live rides that have an event time and a known pickup location."""
    rides = slicers.apply(workspace.read("live_rides"), workspace)
    return join_known_locations(rides, workspace.read("locations"), *location_columns)


def priced_rides(workspace: Workspace, slicers: Slicers) -> DataFrame:
    """Return `listed_rides` with rule prices, for dashboard pages that don't need a model."""
    rules = get_or_build_models(workspace, price_rules=True).price_rules()
    return with_rule_price(listed_rides(workspace, slicers), rules)


def scored_rides(workspace: Workspace, slicers: Slicers) -> DataFrame:
    """Return the filtered live rides with the columns added by `score`."""
    rides = slicers.apply(workspace.read("live_rides"), workspace)
    return score(rides, get_or_build_serving_models(workspace))


def get_or_build_serving_models(workspace: Workspace) -> PublishedModels:
    """Return the published zones, price rules and fare model, building any that are missing."""
    return get_or_build_models(workspace, zones=True, price_rules=True, fare_model=True)
