"""The fare model: gradient-boosted regression trees that predict a ride's price."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    get,
    least,
    lit,
    sequence,
    when,
)

from farelane.functions.times import start_of_day
from farelane.models.features import FEATURES, FeatureEncoder, time_features
from farelane.models.zones import ZoneModel
from farelane.operators.boosting import fit_boosted_trees
from farelane.sources.files import Files

# Rides before this date form the training set; the rest are held out for testing.
CUTOFF_DATE = date(2018, 12, 14)

GBT_PARAMS = {"maxIter": 50, "stepSize": 0.3, "maxDepth": 4, "maxBins": 128, "seed": 42}
MIN_RIDES_PER_LEAF = 5

# Each tree level scans the training examples. Partitions should be large enough to amortize task
# startup overhead, and small enough to fit in memory.
MIN_EXAMPLES_PER_TASK = 15_000
MAX_EXAMPLES_PER_TASK = 1_000_000
COPIES_PER_BUNDLE = 256


def is_before_cutoff(cutoff: date) -> Column:
    """Return whether a ride precedes the training cutoff, or null if `event_time` is null."""
    return col("event_time") < start_of_day(cutoff)


@dataclass(frozen=True)
class FareModel:
    """Gradient-boosted trees together with the preprocessing needed for inference.

    The model stores the zones it was trained with, so refitting the published zones does not
    change how it interprets zone IDs.
    """

    trees: GBTRegressionModel
    encoding: FeatureEncoder
    zones: ZoneModel
    cut: date

    @classmethod
    def fit(cls, train_df: DataFrame, zones: ZoneModel, cutoff: date) -> FareModel:
        """Train on the rows before `cutoff` in a stored table with `FEATURES` and `price`."""
        train_df = train_df.where(is_before_cutoff(cutoff))
        encoder = FeatureEncoder.fit(train_df)
        gbt = GBTRegressor(
            featuresCol="_features",
            labelCol="price",
            predictionCol="predicted_price",
            minInstancesPerNode=MIN_RIDES_PER_LEAF,
            **GBT_PARAMS,
        )
        return cls(
            fit_boosted_trees(_build_training_examples(train_df, encoder), gbt),
            encoder,
            zones,
            cutoff,
        )

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add a non-null `predicted_price` to batch or streaming rides with `lat` and `lon`."""
        encoded = self.encoding.encode(
            rides, {"cluster_id": self.zones.zone(), **time_features()}
        )
        features_df = encoded.withColumn("_features", array_to_vector(col("_numbers")))
        return self.trees.transform(features_df).drop("_numbers", "_features")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the trees, zones and encoder to a new folder that `load` can read."""
        self.trees.write().save(f"{folder}/trees")
        self.zones.save(spark, folder)
        self.encoding.save(spark, folder)
        Files(spark).write_json(
            f"{folder}/fare_model.json", {"cut": self.cut.isoformat()}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FareModel:
        metadata = Files(spark).read_json(f"{folder}/fare_model.json")
        if metadata is None:
            raise FileNotFoundError(f"There is no fare model in {folder}.")
        return cls(
            GBTRegressionModel.load(f"{folder}/trees"),
            FeatureEncoder.load(spark, folder),
            ZoneModel.load(spark, folder),
            date.fromisoformat(metadata["cut"]),
        )


def _build_training_examples(train_df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    """Encode all training rides in a deterministic order, so that training is reproducible."""
    row_count = encoder.training_rows
    cores = train_df.sparkSession.sparkContext.defaultParallelism
    partitions = max(
        min(cores, row_count // MIN_EXAMPLES_PER_TASK),
        math.ceil(row_count / MAX_EXAMPLES_PER_TASK),
    )
    feature_cols = [
        col("_numbers")[index].alias(name) for index, name in enumerate(FEATURES)
    ]
    # Duplicates would all hash to one partition, so shuffle them as salted counts to avoid skew.
    counts_df = encoder.encode(train_df).groupBy(*feature_cols, "price").count()
    chunk_starts = sequence(
        lit(1).cast("long"), "count", lit(COPIES_PER_BUNDLE).cast("long")
    )
    salted = counts_df.withColumn("first", explode(chunk_starts))
    ordered = salted.repartition(partitions, *salted.columns).sortWithinPartitions(
        *salted.columns
    )
    copy_ids = sequence("first", least("count", col("first") + (COPIES_PER_BUNDLE - 1)))
    return ordered.withColumn("copy", explode(copy_ids)).select(*FEATURES, "price")


def feature_importance(
    spark: SparkSession, folder: str, learning_rate: float
) -> DataFrame:
    """Return the split count, mean gain and mean cover for each feature of a saved model."""
    splits = spark.read.parquet(f"{folder}/trees/data").where(
        col("nodeData.leftChild") >= 0
    )
    # The first impurity statistic is the node's sample count.
    cover = col("nodeData.impurityStats")[0]
    # Node gain is per sample, in units of the tree's own target. The first tree fits the price.
    # Later trees fit twice the residual and are added with learning rate w, so they reduce the
    # sum of squared errors by w(1 - w) times their gain.
    gain_scale = when(col("treeID") == 0, 1.0).otherwise(
        learning_rate * (1 - learning_rate)
    )
    split_stats = splits.groupBy(col("nodeData.split.featureIndex").alias("id")).agg(
        count("*").alias("importance_weight"),
        avg(col("nodeData.gain") * cover * gain_scale).alias("importance_gain"),
        avg(cover).alias("importance_cover"),
    )
    feature_name = get(lit(list(FEATURES)), col("id").cast("int")).alias("feature")
    importance_df = spark.range(len(FEATURES), numPartitions=1).join(
        split_stats, "id", "left"
    )
    return importance_df.select(feature_name, *split_stats.columns[1:]).fillna(0)
