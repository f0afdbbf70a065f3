"""Feature definitions and encoding for the fare model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, grouping, lit, when

from farelane.functions.times import day_of_week, hour_of_day
from farelane.operators.joins import lookup_join
from farelane.operators.reuse import materialize
from farelane.schemas import NUMBER, TEXT, build_schema
from farelane.sources.files import Files
from farelane.sources.tables import Table

FEATURES = (
    "distance",
    "surge_multiplier",
    "cab_type",
    "name",
    "temperature",
    "precip_intensity",
    "cluster_id",
    "hour_of_day",
    "day_of_week",
)
CATEGORICAL_FEATURES = ("cab_type", "name")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)

TARGET_ENCODING_SCHEMA = build_schema(feature=TEXT, value=TEXT, price=NUMBER)


def time_features() -> dict[str, Column]:
    """Return the features derived from `event_time`."""
    event_time = col("event_time")
    return {
        "hour_of_day": hour_of_day(event_time),
        "day_of_week": day_of_week(event_time),
    }


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes features as numbers, handling nulls and unseen categories.

    Numeric features pass through, with nulls imputed to the training mean. Categories are target
    encoded as their mean training price, or the global mean if null or unseen. The encodings are
    stored in a table with `TARGET_ENCODING_SCHEMA`, so there is no limit on their cardinality.
    """

    training_rows: int
    mean_price: float
    means: dict[str, float]
    text_prices: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> FeatureEncoder:
        """Compute all means in a single pass over a table with `FEATURES` and `price`."""
        groups = train_df.groupingSets(
            [[], *[[name] for name in CATEGORICAL_FEATURES]], *CATEGORICAL_FEATURES
        )
        feature = coalesce(
            *[when(grouping(name) == 0, name) for name in CATEGORICAL_FEATURES]
        )
        means = [_rounded_mean(name) for name in ("price", *NUMERIC_FEATURES)]
        summary = groups.agg(
            feature.alias("feature"), count("*").alias("rides"), *means
        )
        summary = materialize(
            summary.withColumn("value", coalesce(*CATEGORICAL_FEATURES)), "encoding"
        )
        global_stats = summary.where(col("feature").isNull()).first()
        if not global_stats or not global_stats.rides:
            raise ValueError("There are no rides to train the fare model on.")
        return cls(
            training_rows=global_stats.rides,
            mean_price=global_stats.price,
            means={name: global_stats[name] or 0.0 for name in NUMERIC_FEATURES},
            text_prices=summary.dropna(subset="value").select(
                *TARGET_ENCODING_SCHEMA.names
            ),
        )

    def encode(
        self, rides: DataFrame, derived: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add the encoded `FEATURES` as `_numbers`, preferring `derived` over input columns."""
        feature_cols = {name: col(name) for name in NUMERIC_FEATURES} | dict(
            derived or {}
        )
        joined_df = rides
        for name in CATEGORICAL_FEATURES:
            lookup_df = self.text_prices.where(col("feature") == name).select(
                "value", "price"
            )
            joined_df = lookup_join(
                joined_df, lookup_df.toDF(name, f"_{name}_price"), name, "left"
            )
            feature_cols[name] = col(f"_{name}_price")
        imputed_cols = [
            coalesce(
                feature_cols[name].cast("double"),
                lit(self.means.get(name, self.mean_price)),
            )
            for name in FEATURES
        ]
        return joined_df.select(*rides.columns, array(*imputed_cols).alias("_numbers"))

    def save(self, spark: SparkSession, folder: str) -> None:
        Table(spark, f"{folder}/text_prices").replace(self.text_prices)
        metadata = {"training_rows": self.training_rows, "mean_price": self.mean_price}
        Files(spark).write_json(
            f"{folder}/encoding.json", metadata | {"means": self.means}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureEncoder:
        encodings_df = Table(
            spark, f"{folder}/text_prices", TARGET_ENCODING_SCHEMA
        ).read()
        return cls(
            text_prices=encodings_df,
            **Files(spark).read_json(f"{folder}/encoding.json"),
        )


def _rounded_mean(column: str) -> Column:
    """Return the column mean, rounded so that summation order does not affect the model."""
    return F.round(avg(column), 6).alias(column)
