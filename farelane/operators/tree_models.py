"""Convert regression trees to an MLlib model for JVM-side prediction and standard persistence."""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession

from farelane.session import new_scratch_dir
from farelane.sources.files import Files

TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
NODE_DATA_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
>"""


@dataclass
class Node:
    """A regression tree node. Feature values <= `threshold` go to the left child.

    `moments` holds the count, sum and sum of squares of the node's target values.
    """

    moments: list[float]
    prediction: float
    impurity: float
    gain: float = -1.0
    feature: int = -1
    threshold: float | None = None
    children: tuple[Node, ...] = ()


def build_gbt_model(
    spark: SparkSession,
    trees: Sequence[Node],
    weights: Sequence[float],
    num_features: int,
    estimator: GBTRegressor,
) -> GBTRegressionModel:
    """Build a model that predicts the weighted sum of the trees' predictions.

    MLlib only accepts prebuilt trees in its persistence format, so they are saved and then loaded.
    """
    model_dir = new_scratch_dir(spark, "trees")
    model_metadata = _metadata(
        spark,
        "GBTRegressionModel",
        estimator,
        numFeatures=num_features,
        numTrees=len(trees),
    )
    Files(spark).write_bytes(
        f"{model_dir}/metadata/part-00000", model_metadata.encode()
    )
    tree_metadata = _metadata(
        spark, "DecisionTreeRegressionModel", estimator, paramMap={}
    )
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    node_rows = [
        (tree_id, row)
        for tree_id, tree in enumerate(trees)
        for row in _flatten_tree(_prune_redundant_splits(tree))
    ]
    for name, rows, schema in (
        ("treesMetadata", tree_rows, TREE_METADATA_SCHEMA),
        ("data", node_rows, NODE_DATA_SCHEMA),
    ):
        df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)
        df.write.parquet(f"{model_dir}/{name}")
    return GBTRegressionModel.load(model_dir)


def _metadata(
    spark: SparkSession, class_name: str, estimator: GBTRegressor, **extra: object
) -> str:
    params = [estimator.impurity, *filter(estimator.isSet, estimator.params)]
    metadata = {
        "class": f"org.apache.spark.ml.regression.{class_name}",
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": estimator.uid,
        "paramMap": {param.name: estimator.getOrDefault(param) for param in params},
        "defaultParamMap": {},
    }
    return json.dumps(metadata | extra)


def _prune_redundant_splits(node: Node) -> Node:
    """Recursively collapse splits whose children are leaves with the same prediction."""
    if not node.children:
        return node
    left, right = map(_prune_redundant_splits, node.children)
    if not left.children and not right.children and left.prediction == right.prediction:
        return Node(node.moments, left.prediction, node.impurity)
    return replace(node, children=(left, right))


def _flatten_tree(node: Node, node_id: int = 0) -> list[tuple]:
    """Return the `nodeData` rows for a node and its descendants, with ids assigned in preorder."""
    fields = (
        node_id,
        node.prediction,
        node.impurity,
        node.moments,
        int(node.moments[0]),
        node.gain,
    )
    if not node.children:
        return [(*fields, -1, -1, (-1, [], -1))]
    left = _flatten_tree(node.children[0], node_id + 1)
    right = _flatten_tree(node.children[1], node_id + 1 + len(left))
    return [
        (*fields, left[0][0], right[0][0], (node.feature, [node.threshold], -1)),
        *left,
        *right,
    ]
