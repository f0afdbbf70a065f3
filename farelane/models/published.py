"""Build models, publish them to a registry and load published releases."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, to_date

from farelane.models.fares import (
    CUTOFF_DATE,
    FareModel,
    feature_importance,
    is_before_cutoff,
)
from farelane.models.features import FEATURES, time_features
from farelane.models.price_rules import fit_price_rules
from farelane.models.registry import ModelRegistry, Release
from farelane.models.zones import ZONE_COUNT, ZoneModel, fit_zones
from farelane.operators.enrich import join_known_locations
from farelane.schemas import PRICE_RULES_SCHEMA, ZONED_LOCATIONS_SCHEMA
from farelane.sources.tables import Table
from farelane.workspace import Workspace

log = logging.getLogger(__name__)

# One lock per model type, so that concurrent threads build a missing model only once.
_BUILD_LOCKS = {name: threading.Lock() for name in Release().folders()}


class PublishedModels:
    """Provides access to the models and dimension tables of a release."""

    def __init__(self, spark: SparkSession, release: Release):
        self.spark, self.release = spark, release

    def zone_model(self) -> ZoneModel:
        return ZoneModel.load(self.spark, self.release.zones)

    def zoned_locations(self) -> DataFrame:
        """Read the location dimension, enriched with `cluster_id`."""
        return _get_zoned_locations_table(self.spark, self.release.zones).read()

    def price_rules(self) -> DataFrame:
        return Table(self.spark, self.release.price_rules, PRICE_RULES_SCHEMA).read()

    def fare_model(self) -> FareModel:
        return _load_fare_model(self.spark, self.release.fare_model)

    def feature_importance(self) -> DataFrame:
        learning_rate = self.fare_model().trees.getStepSize()
        return feature_importance(self.spark, self.release.fare_model, learning_rate)

    def training_rows(self, history: DataFrame, cutoff: date) -> DataFrame:
        """Return rides before `cutoff` from known pickup locations, with fare model features."""
        train_df = history.where(is_before_cutoff(cutoff))
        rides = join_known_locations(train_df, self.zoned_locations(), "cluster_id")
        return rides.withColumns(time_features()).select(
            "price", *FEATURES, "event_time", "source"
        )

    def predict_holdout(self, history: DataFrame) -> DataFrame:
        """Return holdout rides at known locations, with the fare model's predictions."""
        model = self.fare_model()
        holdout_df = history.where(~is_before_cutoff(model.cut))
        return model.predict(
            join_known_locations(holdout_df, self.zoned_locations(), "lat", "lon")
        )


@lru_cache(maxsize=4)
def _load_fare_model(spark: SparkSession, folder: str) -> FareModel:
    """Load and cache a model. Published folders are immutable, so micro-batches can reuse it."""
    return FareModel.load(spark, folder)


def _get_zoned_locations_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/dim_locations_enriched", ZONED_LOCATIONS_SCHEMA)


def build_zones(
    registry: ModelRegistry, locations: DataFrame, zones: int = ZONE_COUNT
) -> str:
    """Fit a zone model, save it with the enriched locations and return the unpublished folder."""
    spark = registry.spark
    folder = registry.new_folder("zones")
    (model,) = fit_zones(locations, [zones])
    model.save(spark, folder)
    zoned = ZoneModel.load(spark, folder).assign(locations)
    _get_zoned_locations_table(spark, folder).replace(
        zoned.select(*ZONED_LOCATIONS_SCHEMA.names)
    )
    return folder


def build_price_rules(registry: ModelRegistry, history: DataFrame) -> str:
    """Write a price rules table and return the unpublished folder."""
    folder = registry.new_folder("price_rules")
    Table(registry.spark, folder).replace(fit_price_rules(history))
    return folder


def build_fare_model(
    registry: ModelRegistry,
    zones: str,
    history: DataFrame,
    training_table: Table,
    cutoff: date,
) -> str:
    """Write the training table, save a model trained on it and return the unpublished folder."""
    spark = registry.spark
    folder = registry.new_folder("fare_model")
    zone_release = PublishedModels(spark, Release(zones=zones))
    train_df = training_table.replace(zone_release.training_rows(history, cutoff))
    model = FareModel.fit(train_df, zone_release.zone_model(), cutoff)
    model.save(spark, folder)
    log.info(
        "Trained the fare model on %d rides before %s",
        model.encoding.training_rows,
        cutoff,
    )
    return folder


def retrain_all(
    registry: ModelRegistry,
    history: DataFrame,
    locations: DataFrame,
    training_table: Table,
    cutoff: date,
) -> PublishedModels:
    """Rebuild the zones, price rules and fare model, and publish them atomically."""
    zones_folder = build_zones(registry, locations)
    release = registry.publish(
        zones=zones_folder,
        price_rules=build_price_rules(registry, history),
        fare_model=build_fare_model(
            registry, zones_folder, history, training_table, cutoff
        ),
    )
    return PublishedModels(registry.spark, release)


def get_or_build_models(
    workspace: Workspace,
    zones: bool = False,
    price_rules: bool = False,
    fare_model: bool = False,
) -> PublishedModels:
    """Return the workspace's current models, first building any requested ones that are missing."""
    registry = workspace.registry

    def build_if_missing(name: str, build: Callable[[], str]) -> None:
        with _BUILD_LOCKS[name]:
            if not registry.current().folders()[name]:
                registry.publish(**{name: build()})

    def train_fare_model() -> str:
        history = workspace.read("ride_history")
        table = workspace.table("training_data")
        return build_fare_model(
            registry, registry.current().zones, history, table, CUTOFF_DATE
        )

    release = registry.current()
    if (zones or fare_model) and not release.zones:
        build_if_missing(
            "zones", lambda: build_zones(registry, workspace.read("locations"))
        )
    if price_rules and not release.price_rules:
        build_if_missing(
            "price_rules",
            lambda: build_price_rules(registry, workspace.read("ride_history")),
        )
    if fare_model and not release.fare_model:
        build_if_missing("fare_model", train_fare_model)
    return PublishedModels(workspace.spark, registry.current())


def day_after_history(history: DataFrame) -> date:
    """Return the day after the last ride, which is the cutoff for training on the full history."""
    cutoff = history.agg(date_add(to_date(F.max("event_time")), 1)).first()[0]
    return cutoff or CUTOFF_DATE
