"""Gradient boosting on blocks of binned samples, cached on the executors with their margins.

The algorithm follows MLlib's ``GBTClassifier``. The first tree fits labels of -1 and 1, and each
later tree fits the logistic loss gradient; splits maximise variance reduction, and leaves predict
the mean. One pass grows a level of every ensemble's next tree, and executors return only
histograms. Ensemble ``i`` predicts whether the label exceeds ``i``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel

from assetlife.learning.growing import BinnedDataset, unpack_arrays
from assetlife.learning.subtrees import TreeConfig

# Maximum bin combinations when bundling adjacent features into one joint histogram.
_JOINT_BINS = 1 << 10

# Maximum histogram cells (nodes x features x bins) per pass, and maximum treeReduce fan-in.
_PASS_CELLS, _MERGED_TASKS = 1 << 17, 32

# Target samples per task. Training runs many short passes, so overhead would dominate smaller tasks.
_TASK_SAMPLES = 500_000

# Checkpoint interval in boosting iterations, to truncate the lineage of the cached blocks.
_CHECKPOINT_STEPS = 25


class Tree(NamedTuple):
    """A regression tree whose splits are ``(node, feature, split_bin)`` tuples.

    Split ``i`` routes samples to node ``2i + 1``, or to ``2i + 2`` if their bin exceeds
    ``split_bin``. ``values`` holds each node's contribution to the margin if it is a leaf.
    """

    splits: list[tuple[int, int, int]]
    values: list[float]


class _Block(NamedTuple):
    """Binned samples, with a row of ``keys`` per feature bundle and of ``margins`` per ensemble."""

    bins: np.ndarray
    keys: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    margins: np.ndarray


def fit_boosted_trees(
    binned: BinnedDataset, max_iter: int, learning_rate: float
) -> list[list[Tree]]:
    """Fit boosted trees on all samples and return them indexed by iteration, then ensemble."""
    rules = binned.rules
    packed_rdd = binned.blocks.coalesce(math.ceil(binned.count / _TASK_SAMPLES)).rdd
    cached_rdds = [packed_rdd.map(lambda row: _unpack_block(row.samples, rules))]
    reduce_depth = math.ceil(math.log(packed_rdd.getNumPartitions() + 1, _MERGED_TASKS))

    def aggregate_histograms(
        trees: list[Tree], nodes: list[tuple[int, int]]
    ) -> np.ndarray:
        return (
            cached_rdds[-1]
            .map(partial(_compute_histograms, rules, trees, nodes))
            .treeReduce(np.add, reduce_depth)
        )

    trees_by_iteration = []
    try:
        for iteration in range(max_iter):
            if iteration:
                cached_rdds.append(
                    cached_rdds[-1].map(
                        partial(_update_margins, trees_by_iteration[-1])
                    )
                )
            cached_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK)
            if iteration and iteration % _CHECKPOINT_STEPS == 0:
                cached_rdds[-1].checkpoint()
            # At a margin of 0 the gradient is twice the label, so scale the first tree by 0.5.
            trees_by_iteration.append(
                _grow_next_trees(
                    aggregate_histograms, rules, learning_rate if iteration else 0.5
                )
            )
            if iteration:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees_by_iteration


def chances(
    trees_by_iteration: Sequence[Sequence[Tree]], bins: np.ndarray
) -> np.ndarray:
    """Return the probability ``P(label > i)`` for each ensemble ``i`` and sample."""
    return (
        1
        + np.tanh(
            sum(_predict_leaf_values(trees, bins) for trees in trees_by_iteration)
        )
    ) / 2


def _grow_next_trees(
    count: Callable[..., np.ndarray], rules: TreeConfig, learning_rate: float
) -> list[Tree]:
    """Grow the next tree of each ensemble.

    Uses histogram subtraction: only the child with the lower total weight is aggregated, and its
    histogram is subtracted from the parent's to get the sibling's.
    """
    trees = [Tree([], [0.0]) for _ in range(rules.classes - 1)]
    pending_nodes = [(ensemble, 0, 0, None) for ensemble in range(len(trees))]
    nodes_per_pass = max(_PASS_CELLS // (rules.features * rules.bins), 1)

    def split_node(ensemble: int, node: int, depth: int, histogram: np.ndarray) -> None:
        (splits, values), left_sums = trees[ensemble], histogram.cumsum(axis=-1)
        values[node] = float(learning_rate * left_sums[1, 0, -1] / left_sums[0, 0, -1])
        weights, gradients = np.stack(
            [left_sums, left_sums[..., -1:] - left_sums], axis=1
        )
        means = gradients / np.maximum(weights, 1)
        gains = weights[0] * weights[1] * (means[0] - means[1]) ** 2
        feature, split_bin = divmod(int(gains.argmax()), rules.bins)
        if depth < rules.max_depth and gains[feature, split_bin] > 0:
            smaller_child = len(values) + int(weights[:, feature, split_bin].argmin())
            splits.append((node, feature, split_bin))
            values.extend((learning_rate * means[:, feature, split_bin]).tolist())
            if depth + 1 < rules.max_depth:
                pending_nodes.append((ensemble, smaller_child, depth + 1, histogram))

    while pending_nodes:
        node_batch, pending_nodes = (
            pending_nodes[-nodes_per_pass:],
            pending_nodes[:-nodes_per_pass],
        )
        histograms = count(trees, [entry[:2] for entry in node_batch])
        for (ensemble, node, depth, parent_histogram), histogram in zip(
            node_batch, histograms
        ):
            split_node(ensemble, node, depth, histogram)
            if node:
                split_node(
                    ensemble,
                    node + 1 if node % 2 else node - 1,
                    depth,
                    parent_histogram - histogram,
                )
    return trees


def _compute_histograms(
    rules: TreeConfig, trees: list[Tree], nodes: list[tuple[int, int]], block: _Block
) -> np.ndarray:
    """Sum the weights and weighted gradients by feature and bin for each (ensemble, node) pair.

    Both are integer-valued, so their sums do not depend on sample order.
    """
    leaves = [_assign_leaves(tree.splits, block.bins) for tree in trees]
    histograms = np.zeros((len(nodes), 2, rules.features, rules.bins))
    node_samples = []
    for ensemble, node in nodes:
        row_indices = leaves[ensemble][node]
        weights = block.weights.take(row_indices).astype(float)
        is_positive = block.labels.take(row_indices) > ensemble
        gradients = (
            4.0 * is_positive
            - 2
            - 2 * np.tanh(block.margins[ensemble].take(row_indices))
        )
        node_samples.append((row_indices, weights, np.rint(weights * gradients)))

    for bundle_keys, bundle in zip(block.keys, _bundle_features(rules.sizes)):
        joint_histograms = np.empty((len(nodes), 2, math.prod(rules.sizes[bundle])))
        for node_histogram, (row_indices, *summands) in zip(
            joint_histograms, node_samples
        ):
            node_keys = bundle_keys.take(row_indices).astype(np.intp)
            node_histogram[:] = [
                np.bincount(node_keys, values, node_histogram.shape[1])
                for values in summands
            ]
        for feature, num_bins in enumerate(rules.sizes[bundle], bundle.start):
            joint_histograms = joint_histograms.reshape(len(nodes), 2, num_bins, -1)
            histograms[:, :, feature, :num_bins], joint_histograms = (
                joint_histograms.sum(axis=3),
                joint_histograms.sum(axis=2),
            )
    return histograms


def _bundle_features(sizes: Sequence[int]) -> list[slice]:
    """Group adjacent features into slices that each share one joint histogram."""
    starts, combinations = [], math.inf
    for feature, num_bins in enumerate(sizes):
        combinations *= num_bins
        if combinations > _JOINT_BINS:
            starts.append(feature)
            combinations = num_bins
    return list(map(slice, starts, [*starts[1:], len(sizes)]))


def _unpack_block(samples: bytes, rules: TreeConfig) -> _Block:
    bins, labels, weights = unpack_arrays(pa.scalar(bytes(samples)))
    bundles = _bundle_features(rules.sizes)
    keys = np.zeros((len(bundles), len(labels)), np.uint16)
    for bundle_keys, bundle in zip(keys, bundles):
        for feature_bins, num_bins in zip(bins[bundle], rules.sizes[bundle]):
            bundle_keys[:] = bundle_keys * num_bins + feature_bins
    return _Block(
        bins, keys, labels, weights, np.zeros((rules.classes - 1, len(labels)))
    )


def _update_margins(trees: Sequence[Tree], block: _Block) -> _Block:
    return block._replace(
        margins=block.margins + _predict_leaf_values(trees, block.bins)
    )


def _predict_leaf_values(trees: Sequence[Tree], bins: np.ndarray) -> np.ndarray:
    """Return the predicted leaf value for each tree and sample."""
    predictions = np.empty((len(trees), bins.shape[1]))
    for tree_predictions, (splits, values) in zip(predictions, trees):
        for node, row_indices in _assign_leaves(splits, bins).items():
            tree_predictions[row_indices] = values[node]
    return predictions


def _assign_leaves(
    splits: Sequence[Sequence[int]], bins: np.ndarray
) -> dict[int, np.ndarray]:
    """Map each leaf node to the indices of the samples routed to it."""
    indices_by_node = {0: np.arange(bins.shape[1])}
    for split_index, (node, feature, split_bin) in enumerate(splits):
        row_indices = indices_by_node.pop(node)
        right_mask = bins[feature].take(row_indices) > split_bin
        indices_by_node |= {
            2 * split_index + 1: row_indices.compress(~right_mask),
            2 * split_index + 2: row_indices.compress(right_mask),
        }
    return indices_by_node
