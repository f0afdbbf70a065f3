"""Gradient-boosted regression trees for squared error, trained on histograms of binned examples.

MLlib's GBTRegressor holds several JVM objects per example, and caches new ones for every tree. Here
the executors hold columnar blocks, with a byte per feature and two doubles per example. Each tree
level is one aggregation over all blocks, whose result size is independent of the example count.
Binning and splitting follow MLlib's rules, so the resulting trees match MLlib's.

For large splits, each pass aggregates only the smaller child. Its sibling is derived by histogram
subtraction from the parent, and the next tree's root histogram is derived from this tree's leaves.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, spark_partition_id

from farelane.operators.tree_models import Node, build_gbt_model

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_EDGE_SAMPLE = 10_000
BATCHES_PER_BLOCK = 4
MAX_CACHED_EXAMPLES_PER_TASK = 5_000_000
# Tasks apply the latest trees on the fly, so blocks are only re-cached after this many trees.
TREES_PER_CACHE = 10
# Above this many tasks, use treeReduce to merge histograms on the executors first.
MAX_DIRECT_TASKS = 64
# Deriving a histogram from others saves nothing for small nodes, and loses too much precision if
# the node holds only a tiny fraction of the originally aggregated sum of squares.
MIN_DERIVED_EXAMPLES = 10_000
MIN_DERIVED_FRACTION = 1e-4

BINNED_BATCH_SCHEMA = "number int, bins binary, labels binary"

# Bin indices (one row per feature), labels and current predictions for a block of examples.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# Node ID -> (feature, last bin of the left child), with parents first. The root is node 1, and the
# children of node n are 2n and 2n + 1.
Splits = dict[int, tuple[int, int]]
# One boosting step: a tree's splits and its prediction update for each node.
Step = tuple[Splits, np.ndarray]
# Node ID -> count, sum and sum of squares of the targets, by feature and bin.
Histograms = dict[int, np.ndarray]


def fit_boosted_trees(
    examples: DataFrame, settings: GBTRegressor
) -> GBTRegressionModel:
    """Train on all rows of `examples`, which holds finite doubles: the features, then the label.

    Uses maxIter, stepSize, maxDepth, maxBins, minInstancesPerNode and seed from `settings`, which
    also supplies the model's column names.
    """
    try:
        count = examples.persist().count()
        edges = _compute_bin_edges(examples, count, settings)
        binned = examples.mapInArrow(partial(_bin_batches, edges), BINNED_BATCH_SCHEMA)
        blocks = _stored(
            _consolidate_partitions(binned, count).rdd.mapPartitions(
                partial(_blocks, edges)
            )
        )
    finally:
        examples.unpersist()

    weights = [1.0] + [settings.getStepSize()] * (settings.getMaxIter() - 1)
    trees: list[Node] = []
    pending: list[Step] = []
    width = max(map(len, edges)) + 1
    root_histogram, root_sum_squares = None, 0.0
    try:
        for weight in weights:
            if len(pending) == TREES_PER_CACHE:
                previous_blocks, blocks = blocks, _stored(
                    blocks.map(partial(_apply_steps, pending))
                )
                previous_blocks.unpersist()
                pending = []
            # The first tree fits the label. Later trees fit the negative gradient (2 * residual).
            aggregate_histograms = partial(
                _summed, blocks, pending, width, 2.0 if trees else 1.0
            )
            if root_histogram is None or not _is_derivable(
                _histogram_totals(root_histogram), root_sum_squares
            ):
                root_histogram = aggregate_histograms({}, [1])[1]
                root_sum_squares = _histogram_totals(root_histogram)[2]
            splits, nodes, leaves = _grow_tree(
                root_histogram, aggregate_histograms, root_sum_squares, edges, settings
            )
            updates = np.zeros(max(nodes) + 1)
            updates[list(nodes)] = [node.prediction * weight for node in nodes.values()]
            pending = [*pending, (splits, updates)]
            root_histogram = (
                _next_root_histogram(leaves, 2.0 * updates)
                if trees and leaves
                else None
            )
            trees.append(nodes[1])
    finally:
        blocks.unpersist()
    return build_gbt_model(examples.sparkSession, trees, weights, len(edges), settings)


def _stored(blocks: RDD) -> RDD:
    """Eagerly cache the blocks deserialized, to avoid decompressing them on every pass."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).count()
    return blocks


def _consolidate_partitions(batches: DataFrame, num_examples: int) -> DataFrame:
    """Limit the batches to as few partitions per core as their size needs, in deterministic order.

    Launching a task costs about as much as aggregating a million examples, and recurs on every pass.
    """
    num_cores = batches.sparkSession.sparkContext.defaultParallelism
    num_tasks = num_cores * math.ceil(
        num_examples / (num_cores * MAX_CACHED_EXAMPLES_PER_TASK)
    )
    if batches.rdd.getNumPartitions() <= num_tasks:
        return batches
    with_origin = batches.withColumn("origin", spark_partition_id())
    repartitioned = with_origin.repartitionById(
        num_tasks, (col("origin") + col("number")) % num_tasks
    )
    return repartitioned.sortWithinPartitions("origin", "number")


def _compute_bin_edges(
    examples: DataFrame, count: int, settings: GBTRegressor
) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds from the same bounded sample as MLlib."""
    spark = examples.sparkSession
    bins = min(settings.getMaxBins(), count)
    fraction = min(1.0, max(bins**2, MIN_EDGE_SAMPLE) / count)
    if fraction < 1:
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            settings.getSeed()
        ).nextInt()
        sample_rdd = examples._jdf.javaRDD().sample(False, fraction, seed)
        sample_jdf = spark._jsparkSession.createDataFrame(
            sample_rdd, examples._jdf.schema()
        )
        examples = DataFrame(sample_jdf, spark)
    features = np.array(examples.collect()).T[:-1]
    return [
        _compute_quantile_edges(values, fraction * count, bins) for values in features
    ]


def _compute_quantile_edges(
    sample: np.ndarray, expected_size: float, bins: int
) -> np.ndarray:
    """Return midpoints of adjacent values that split a sample into roughly equal-frequency bins."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    # Infer the zero count as the expected sample size minus the non-zero count.
    zero_count = expected_size - counts.sum()
    if zero_count > 100 * sys.float_info.epsilon * counts.sum():
        zero_index = np.searchsorted(values, 0.0)
        values = np.insert(values, zero_index, 0.0)
        counts = np.insert(counts * 1.0, zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    edges, cumulative_counts = [], counts.cumsum()
    target = stride = expected_size / bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += stride
    return np.array(edges)


def _bin_dtype(edges: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges)))


def _bin_batches(
    edges: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch, with its index in the partition and its serialized bins and labels."""
    for batch_index, batch in enumerate(batches):
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        if not np.isfinite(values).all():
            raise ValueError("Features and labels must be finite numbers.")
        bins = np.array(list(map(np.searchsorted, edges, values)), _bin_dtype(edges))
        payload = {"bins": [bins.tobytes()], "labels": [values[-1].tobytes()]}
        yield pa.record_batch({"number": pa.array([batch_index], pa.int32())} | payload)


def _blocks(edges: Sequence[np.ndarray], batches: Iterator[Row]) -> Iterator[Block]:
    while chunk := list(islice(batches, BATCHES_PER_BLOCK)):
        bins = [
            np.frombuffer(row.bins, _bin_dtype(edges)).reshape(len(edges), -1)
            for row in chunk
        ]
        labels = np.hstack([np.frombuffer(row.labels) for row in chunk])
        yield np.hstack(bins), labels, np.zeros(len(labels))


def _grow_tree(
    root_histogram: np.ndarray,
    aggregate_histograms: Callable[[Splits, list[int]], Histograms],
    root_sum_squares: float,
    edges: Sequence[np.ndarray],
    settings: GBTRegressor,
) -> tuple[Splits, dict[int, Node], Histograms]:
    """Grow a tree level by level. Include leaf histograms if the next root can be derived from them."""
    splits: Splits = {}
    nodes = {1: _make_node(_histogram_totals(root_histogram))}
    level, leaves = {1: root_histogram}, {}
    keep_leaves = _is_derivable(nodes[1].moments, root_sum_squares)

    def can_split(node_id: int) -> bool:
        is_impure = (
            node_id == 1 or abs(nodes[node_id].impurity) >= sys.float_info.epsilon
        )
        return is_impure and node_id.bit_length() <= settings.getMaxDepth()

    while level:
        to_aggregate, to_derive = [], []
        for node_id, histogram in level.items():
            node, left = nodes[node_id], histogram.cumsum(axis=2)
            right = left[:, :, -1:] - left
            gains = _compute_split_gains(
                node.impurity, left, right, settings.getMinInstancesPerNode()
            )
            if gains.max() <= 0 or not can_split(node_id):
                leaves[node_id] = histogram
                continue
            splits[node_id] = feature, last_bin = divmod(
                int(gains.argmax()), gains.shape[1]
            )
            node.feature, node.threshold = feature, float(edges[feature][last_bin])
            node.gain = float(gains.max())
            node.children = tuple(
                _make_node(side[:, feature, last_bin]) for side in (left, right)
            )
            children = dict(enumerate(node.children, 2 * node_id))
            nodes |= children
            smaller, larger = sorted(
                children, key=lambda child: nodes[child].moments[0]
            )
            if _is_derivable(nodes[larger].moments, root_sum_squares):
                to_aggregate.append(smaller)
                to_derive.append((larger, histogram, smaller))
            else:
                to_aggregate += [
                    child for child in children if keep_leaves or can_split(child)
                ]
        level = aggregate_histograms(dict(splits), to_aggregate) if to_aggregate else {}
        for larger, parent_histogram, smaller in to_derive:
            difference = parent_histogram - level[smaller]
            # Zero out empty bins so rounding error can't break ties between equal splits.
            level[larger] = np.where(difference[0] > 0, difference, 0.0)
    return splits, nodes, leaves if keep_leaves else {}


def _is_derivable(moments: Sequence[float], root_sum_squares: float) -> bool:
    count, _, sum_squares = moments
    return (
        count >= MIN_DERIVED_EXAMPLES
        and sum_squares > MIN_DERIVED_FRACTION * root_sum_squares
    )


def _histogram_totals(histogram: np.ndarray) -> np.ndarray:
    return histogram[:, 0].cumsum(axis=1)[:, -1]


def _next_root_histogram(leaves: Histograms, target_shifts: np.ndarray) -> np.ndarray:
    """Sum the leaf histograms after subtracting each leaf's shift from its targets."""
    shifted_histograms = []
    for node_id, (count, total, sum_squares) in leaves.items():
        new_total = total - target_shifts[node_id] * count
        shifted_histograms.append(
            [
                count,
                new_total,
                sum_squares - target_shifts[node_id] * (total + new_total),
            ]
        )
    return np.sum(shifted_histograms, axis=0)


def _summed(
    blocks: RDD,
    pending: Sequence[Step],
    width: int,
    factor: float,
    splits: Splits,
    numbers: list[int],
) -> Histograms:
    """Aggregate histograms for the node IDs in `numbers` in one pass.

    Targets are `factor` times the residuals after applying the `pending` steps.
    """
    histograms = blocks.map(
        partial(_compute_histograms, pending, splits, numbers, width, factor)
    )
    use_tree_reduce = histograms.getNumPartitions() > MAX_DIRECT_TASKS
    return dict(
        zip(
            numbers,
            (
                histograms.treeReduce(np.add)
                if use_tree_reduce
                else histograms.reduce(np.add)
            ),
        )
    )


def _apply_steps(steps: Sequence[Step], block: Block) -> Block:
    bins, labels, predictions = block
    for splits, updates in steps:
        predictions = predictions + updates.take(_assign_nodes(bins, splits))
    return bins, labels, predictions


def _assign_nodes(bins: np.ndarray, splits: Splits) -> np.ndarray:
    assignments = np.ones(
        bins.shape[1], np.min_scalar_type(2 * max(splits, default=0) + 1)
    )
    for node_id, (feature, last_bin) in splits.items():
        in_node = assignments == node_id
        goes_right = bins[feature] > last_bin
        assignments += in_node.view(np.uint8) * (
            goes_right.view(np.uint8) + assignments.dtype.type(node_id)
        )
    return assignments


def _compute_histograms(
    pending: Sequence[Step],
    splits: Splits,
    numbers: list[int],
    width: int,
    factor: float,
    block: Block,
) -> np.ndarray:
    """Filter a block to the node IDs in `numbers` and compute those nodes' histograms."""
    assignments = _assign_nodes(block[0], splits)
    indices = np.flatnonzero(
        np.any([assignments == node_id for node_id in numbers], axis=0)
    )
    bins, labels, predictions = _apply_steps(
        pending, tuple(array.take(indices, -1) for array in block)
    )
    targets = factor * (labels - predictions)
    moment_weights = (None, targets, targets * targets)
    node_slots = np.zeros(max(numbers) + 1, int)
    node_slots[numbers] = range(len(numbers))
    offsets = (node_slots * width).take(assignments.take(indices))
    histograms = np.empty((len(numbers), len(moment_weights), len(bins), width))
    for feature, feature_bins in enumerate(bins):
        flat_indices = offsets + feature_bins
        for moment, weights in enumerate(moment_weights):
            bin_totals = np.bincount(flat_indices, weights, len(histograms) * width)
            histograms[:, moment, feature] = bin_totals.reshape(-1, width)
    return histograms


def _compute_split_gains(
    impurity: float, left: np.ndarray, right: np.ndarray, min_count: int
) -> np.ndarray:
    """Return each split's variance reduction, or 0 if a child has fewer than `min_count` examples."""
    count = left[0] + right[0]
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            impurity
            - left[0] / count * _variance(left)
            - right[0] / count * _variance(right)
        )
    return np.where(np.minimum(left[0], right[0]) >= min_count, gains, 0.0)


def _variance(moments: np.ndarray) -> np.ndarray:
    count, total, sum_squares = moments
    return (sum_squares - total * total / count) / count


def _make_node(moments: np.ndarray) -> Node:
    return Node(
        moments.tolist(), float(moments[1] / moments[0]), float(_variance(moments))
    )
