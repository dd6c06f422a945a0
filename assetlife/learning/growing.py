"""Distributed random forest training, with no process holding all samples or the whole forest.

1. Features are binned, and the samples are stored in blocks.
2. Nodes too large for a single task are split using histograms that Spark aggregates over all
   blocks. Each pass processes one level of every tree.
3. The samples of each smaller node are shuffled to one task, which grows the full subtree and
   writes it to a table. Trees are processed in rounds to bound shuffle disk usage.
"""

from __future__ import annotations

import io
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from assetlife.functions.values import column
from assetlife.learning.features import FEATURES
from assetlife.learning.subtrees import (
    BinPacker,
    TreeConfig,
    Samples,
    find_best_cuts,
    grow_packed_subtree,
    purity_of,
)
from assetlife.settings import SUBTREE_SAMPLES
from assetlife.workspace import (
    limit_codegen_method_size,
    materialize,
    eager_shuffle_cleanup,
)

SUBTREES_SCHEMA = (
    "tree long, path array<array<long>>, subtree binary, gains array<double>"
)

# Weights are quantized to integers, with this many bits for the largest.
_WEIGHT_BITS = 24

# Minimum sample size for computing bin thresholds, as in MLlib. Trees train on all samples.
_THRESHOLD_SAMPLES = 10_000

# Up to this many thresholds, a linear scan is faster than a binary search.
_MAX_LINEAR_SEARCH_THRESHOLDS = 64

# Maximum cells (samples x features) per block, per subtree, and per round of subtrees.
# Each (block, branch) pair has a fixed overhead, so avoid small blocks.
_BLOCK_CELLS = 1 << 24
_SUBTREE_CELLS = 1 << 26
_TURN_CELLS = 1 << 31

# Lookup table from 16 random bits to a sample's bootstrap count, distributed as Poisson(1).
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
_POISSON_LOOKUP = _POISSON_CDF.searchsorted(
    (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)

# The (feature, cut, side) splits from the root to a node. Side is 1 above the cut, otherwise 0.
Path = tuple[tuple[int, int, int], ...]


class Branch(NamedTuple):
    """A node near the root of a tree.

    Attributes:
        size: The number of bootstrap samples in the node.
        gains: The (feature, gain) pairs of ancestor splits not attributed to any other branch.
        tried: The number of features already evaluated without finding a valid split.
    """

    tree: int
    path: Path
    size: int
    gains: tuple[tuple[int, float], ...] = ()
    tried: int = 0
    is_leaf: bool = False

    def chance(self, config: TreeConfig) -> np.random.Generator:
        sides = [side + 1 for _, _, side in self.path]
        return np.random.default_rng([config.seed, self.tree, 1, *sides])

    def candidates(self, config: TreeConfig) -> np.ndarray:
        return (
            self.chance(config)
            .permutation(config.features)[self.tried :][: config.tried]
            .copy()
        )


class BinnedDataset(NamedTuple):
    """``count`` binned samples stored in ``blocks``, with the bin thresholds of each feature."""

    blocks: DataFrame
    count: int
    thresholds: list[list[float]]
    rules: TreeConfig


def bin_samples(
    samples: DataFrame,
    weight_col: str | None,
    max_bins: int,
    max_depth: int,
    min_leaf: int,
    seed: int,
) -> BinnedDataset:
    """Validate ``label`` and the optional weights, bin ``features``, and store them in blocks."""
    df = samples.select(
        vector_to_array(col(FEATURES)).alias("features"),
        col("label").cast("double"),
        (column(weight_col) if weight_col else lit(1)).cast("double").alias("weight"),
    )
    is_valid = expr(
        "label >= 0 AND label % 1 = 0 AND weight >= 0 AND weight < double('inf')"
    )
    aggregates = F.count("*"), count_if(is_valid), F.max("label"), F.max("weight")
    num_samples, num_valid, max_label, max_weight = df.agg(*aggregates).first()
    if num_valid < num_samples:
        raise ValueError(
            "labels must be whole numbers and weights finite, and none negative"
        )
    if not max_weight:
        raise ValueError("there are no samples with any weight to learn from")

    step = 2.0 ** (math.frexp(max_weight)[1] - _WEIGHT_BITS)
    quantized_df = df.withColumn("weight", ceil(col("weight") / step))
    with limit_codegen_method_size(samples.sparkSession):
        num_features = df.select(F.size("features")).first()[0]
        config = TreeConfig(
            num_features,
            max_bins,
            int(max_label) + 1,
            max_depth,
            min_leaf,
            seed % (1 << 63),
        )
        thresholds = find_thresholds(df, num_samples, config)
        config = replace(config, sizes=tuple(len(edges) + 1 for edges in thresholds))
        return BinnedDataset(
            store_blocks(quantized_df, thresholds, config),
            num_samples,
            thresholds,
            config,
        )


def find_thresholds(
    df: DataFrame, num_samples: int, config: TreeConfig
) -> list[list[float]]:
    """Compute each feature's bin thresholds from a random subset of the ``num_samples`` rows."""
    fraction = min(max(config.bins**2, _THRESHOLD_SAMPLES) / num_samples, 1.0)
    sampled_df = df.sample(fraction, config.seed).select(posexplode("features"))

    def compute_thresholds(value_counts: pa.Table) -> pa.Table:
        value_counts = value_counts.sort_by("col")
        edges = _equal_frequency_thresholds(
            value_counts["col"].to_numpy(),
            value_counts["count"].to_numpy(),
            config.bins,
        )
        return pa.table({"pos": value_counts["pos"][:1], "thresholds": [edges]})

    counts_by_feature = sampled_df.groupBy("pos", "col").count().groupBy("pos")
    thresholds_df = counts_by_feature.applyInArrow(
        compute_thresholds, "pos int, thresholds array<double>"
    )
    return [row.thresholds for row in sorted(thresholds_df.collect())]


def to_bins(features: pa.Array, thresholds: Sequence[Sequence[float]]) -> np.ndarray:
    """Return bin indices (the number of thresholds exceeded) with shape (features, samples)."""
    values = features.flatten().to_numpy().reshape(len(features), len(thresholds)).T
    bins = np.empty(values.shape, np.min_scalar_type(max(map(len, thresholds))))
    for feature, edges in enumerate(thresholds):
        feature_values = np.ascontiguousarray(values[feature])
        if len(edges) > _MAX_LINEAR_SEARCH_THRESHOLDS:
            bins[feature] = np.searchsorted(edges, feature_values)
        else:
            at_or_below = feature_values <= np.array(edges)[:, None]
            bins[feature] = len(edges) - at_or_below.view(np.uint8).sum(
                axis=0, dtype=np.uint8
            )
    return bins


def gathered(
    parts: Iterable[Sequence[np.ndarray]], min_cells: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive parts along the last axis into batches.

    The first array of every batch except the last has at least ``min_cells`` elements.
    """
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += part[0].size
        if size >= min_cells:
            yield _concatenate_parts(buffer)
            buffer, size = [], 0
    if buffer:
        yield _concatenate_parts(buffer)


def store_blocks(
    df: DataFrame, thresholds: list[list[float]], config: TreeConfig
) -> DataFrame:
    """Bin ``features`` and materialize them with ``label`` and ``weight`` as packed blocks."""

    def bin_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        labels = batch["label"].to_numpy().astype(np.min_scalar_type(config.classes))
        weights = batch["weight"].to_numpy().astype(np.float32)
        row_ids = batch["number"].to_numpy().copy()
        return to_bins(batch["features"], thresholds), labels, weights, row_ids

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *arrays, row_ids in gathered(map(bin_batch, batches), _BLOCK_CELLS):
            yield pa.record_batch(
                {"first": row_ids[:1], "samples": [pack_arrays(arrays)]}
            )

    indexed_df = df.withColumn("number", monotonically_increasing_id())
    return materialize(indexed_df.mapInArrow(pack_blocks, "first long, samples binary"))


def write_trees(
    blocks: DataFrame, num_samples: int, trees: int, config: TreeConfig, folder: str
) -> None:
    """Train ``trees`` trees on the blocks and write them to ``folder`` with ``SUBTREES_SCHEMA``."""
    spark = blocks.sparkSession
    max_samples = min(SUBTREE_SAMPLES.get(spark), _SUBTREE_CELLS // config.features)
    branches = [Branch(tree, (), num_samples) for tree in range(trees)]
    subtree_roots = []
    while branches:
        oversized = []
        for branch in branches:
            if len(branch.path) == config.max_depth or branch.tried >= config.features:
                branch = branch._replace(is_leaf=True)
            (
                subtree_roots
                if branch.is_leaf or branch.size <= max_samples
                else oversized
            ).append(branch)
        branches = oversized and _split_branches(blocks, oversized, config, trees > 1)

    cores = spark.sparkContext.defaultParallelism
    num_rounds = min(
        trees
        * num_samples
        // max(_TURN_CELLS // config.features, 4 * cores * max_samples)
        + 1,
        trees,
    )
    for round_index in range(num_rounds):
        round_roots = sorted(
            branch
            for branch in subtree_roots
            if branch.tree % num_rounds == round_index
        )
        with eager_shuffle_cleanup(spark):
            _grow_subtrees(blocks, round_roots, config, trees > 1).write.mode(
                "append"
            ).parquet(folder)


def pack_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize and compress the arrays into a single binary value."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.tell().to_bytes(8) + pa.compress(
        buffer.getbuffer(), "zstd", asbytes=True
    )


def unpack_arrays(packed: pa.Scalar) -> list[np.ndarray]:
    """Decompress and deserialize the output of ``pack_arrays``."""
    packed, arrays = packed.as_buffer(), []
    size = int.from_bytes(packed[:8].to_pybytes())
    buffer = io.BytesIO(pa.decompress(packed[8:], size, "zstd", asbytes=True))
    while buffer.tell() < size:
        arrays.append(np.load(buffer))
    return arrays


def _concatenate_parts(parts: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(arrays, axis=-1) for arrays in zip(*parts)]


def _equal_frequency_thresholds(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints that split sorted values, weighted by count, into equal-frequency bins."""
    if len(values) == 1:
        # Unsampled values are rare, like an infrequent category's indicator, but may still matter.
        return np.array([np.nextafter(values[0], -np.inf), values[0]])[1 - max_bins :]
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= max_bins:
        return midpoints
    # Cap the counts, since even a very frequent value needs only one bin.
    for _ in range(max_bins):
        counts = np.minimum(counts, counts.sum() / max_bins)
    bin_indices = np.floor((counts.cumsum() - counts / 2) * max_bins / counts.sum())
    return midpoints[bin_indices[1:] > bin_indices[:-1]]


def _iter_branch_samples(
    batches: Iterable[pa.RecordBatch],
    branches: Sequence[Branch],
    config: TreeConfig,
    bootstrap: bool,
) -> Iterator[tuple[int, Samples, np.ndarray]]:
    """Yield (branch index, block samples, row indices in the branch) for each block and branch.

    The samples carry the bootstrap counts of the branch's tree. Consecutive branches of a tree
    reuse the work done for their common path prefix.
    """
    for first_row_id, packed in (
        block for batch in batches for block in zip(*batch.columns)
    ):
        bins, labels, weights = unpack_arrays(packed)
        for tree, tree_branches in groupby(
            enumerate(branches), lambda entry: entry[1].tree
        ):
            draws = np.ones(len(labels), np.uint8)
            if bootstrap:
                rng = np.random.PCG64([config.seed, tree]).advance(first_row_id.as_py())
                draws = _POISSON_LOOKUP.take(
                    (rng.random_raw(len(labels)) >> 48).view(np.int64)
                )
            samples = Samples(bins, labels, weights, draws)
            prefix = ()
            row_stack = [np.flatnonzero((draws > 0) & (weights > 0))]
            split_masks = {}
            for branch_index, branch in tree_branches:
                while prefix != branch.path[: len(prefix)]:
                    prefix, row_stack = prefix[:-1], row_stack[:-1]
                for feature, cut, side in branch.path[len(prefix) :]:
                    if prefix not in split_masks:
                        split_masks[prefix] = bins[feature].take(row_stack[-1]) > cut
                    row_stack.append(
                        row_stack[-1].compress(
                            split_masks[prefix] if side else ~split_masks[prefix]
                        )
                    )
                    prefix = (*prefix, (feature, cut, side))
                if len(row_stack[-1]):
                    yield branch_index, samples, row_stack[-1]


def _class_weights(samples: Samples, config: TreeConfig) -> np.ndarray | None:
    """Return the weight of each class, or None if sample weights vary within a class."""
    weights = np.zeros(config.classes)
    weights[samples.labels] = samples.weights
    return weights if (weights.take(samples.labels) == samples.weights).all() else None


def _add_histograms(
    histograms: np.ndarray,
    samples: Samples,
    rows: np.ndarray,
    features: np.ndarray,
    class_weights: np.ndarray | None,
) -> None:
    """Accumulate row weights per class, feature and bin. ``histograms[-1]`` holds bootstrap counts.

    With ``class_weights``, a single bincount gives both weights and counts. It also covers two
    features at once when there are more rows than cells in their joint histogram.
    """
    num_classes = len(histograms) - 1
    num_bins = histograms.shape[-1]
    draws = samples.draws.take(rows).astype(float)
    labels = samples.labels.take(rows)
    columns = [samples.bins[feature].take(rows) for feature in features]
    if class_weights is None:
        weights = samples.weights.take(rows) * draws
        offsets = labels.astype(np.intp) * num_bins
        for slot, bins in enumerate(columns):
            histograms[:-1, slot] += np.bincount(
                offsets + bins, weights, num_classes * num_bins
            ).reshape(-1, num_bins)
            histograms[-1, slot] += np.bincount(bins, draws, num_bins)
        return

    counts = np.empty((len(columns), num_classes, num_bins))
    joint_size = num_classes * num_bins * num_bins
    offsets = labels.astype(np.min_scalar_type(-joint_size - 1)) * num_bins
    ones = np.ones(num_bins)
    num_paired = len(columns) // 2 * 2 if len(rows) > joint_size else 0
    for slot in range(0, num_paired, 2):
        joint_counts = np.bincount(
            (offsets + columns[slot]) * num_bins + columns[slot + 1], draws, joint_size
        )
        joint_counts = joint_counts.reshape(num_classes, num_bins, num_bins)
        counts[slot], counts[slot + 1] = joint_counts @ ones, ones @ joint_counts
    for slot in range(num_paired, len(columns)):
        counts[slot] = np.bincount(
            offsets + columns[slot], draws, num_classes * num_bins
        ).reshape(-1, num_bins)
    histograms[:-1, : len(columns)] += (
        counts.swapaxes(0, 1) * class_weights[:, None, None]
    )
    histograms[-1, : len(columns)] += counts.sum(axis=1)


def _split_branches(
    blocks: DataFrame, branches: list[Branch], config: TreeConfig, bootstrap: bool
) -> list[Branch]:
    """Return each branch's children or, if no split is found, the branch to retry on other features."""

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = [branch.candidates(config) for branch in branches]
        branch_histograms = defaultdict(
            lambda: np.zeros((config.classes + 1, config.tried, config.bins))
        )
        block = class_weights = None
        for branch_index, samples, rows in _iter_branch_samples(
            batches, branches, config, bootstrap
        ):
            if samples.bins is not block:
                block = samples.bins
                class_weights = _class_weights(samples, config)
            _add_histograms(
                branch_histograms[branch_index],
                samples,
                rows,
                candidates[branch_index],
                class_weights,
            )
        for branch_index, histograms in branch_histograms.items():
            yield pa.record_batch(
                {"branch": [branch_index], "sums": [pack_arrays([histograms])]}
            )

    def find_best_split(parts: pa.Table) -> pa.Table:
        histograms = sum(unpack_arrays(packed)[0] for packed in parts["sums"])
        flat = histograms.reshape(len(histograms), -1)
        offsets = np.arange(config.tried) * config.bins
        purity, cut_indices = find_best_cuts(
            flat[:-1], flat[-1], offsets, config.min_leaf
        )
        slot, cut = divmod(cut_indices[purity.argmax()], config.bins)
        child_totals = [
            side.sum(axis=1).tolist()
            for side in np.split(histograms[:, slot], [cut + 1], axis=1)
        ]
        best_split = {
            "purity": [purity.max()],
            "slot": [slot],
            "cut": [cut],
            "sides": [child_totals],
        }
        return pa.table({"branch": parts["branch"][:1], **best_split})

    schema = (
        "branch long, purity double, slot long, cut long, sides array<array<double>>"
    )
    grouped_histograms = blocks.mapInArrow(
        build_histograms, "branch long, sums binary"
    ).groupBy("branch")
    with eager_shuffle_cleanup(blocks.sparkSession):
        splits = sorted(
            grouped_histograms.applyInArrow(find_best_split, schema).collect()
        )

    next_branches = []
    for branch_index, purity, slot, cut, child_totals in splits:
        branch = branches[branch_index]
        if not purity:
            next_branches.append(branch._replace(tried=branch.tried + config.tried))
            continue
        feature = int(branch.candidates(config)[slot])
        gain = max(purity - purity_of(np.add(*child_totals)[:-1, None]).item(), 0)
        for side, (*weights, size) in enumerate(child_totals):
            path = (*branch.path, (feature, cut, side))
            gains = () if side else (*branch.gains, (feature, gain))
            is_pure = sum(weight > 0 for weight in weights) == 1
            next_branches.append(
                Branch(branch.tree, path, int(size), gains, is_leaf=is_pure)
            )
    return next_branches


def _grow_subtrees(
    blocks: DataFrame, branches: list[Branch], config: TreeConfig, bootstrap: bool
) -> DataFrame:
    """Grow each branch's subtree. Partitions are balanced by sample count, largest branches first."""
    sizes = np.array([1 if branch.is_leaf else branch.size for branch in branches])
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    order = np.argsort(-sizes)
    partition_size = min(sizes.sum() // (2 * cores) + 1, SUBTREE_SAMPLES.default)
    partition_ids = np.empty(len(sizes), np.int32)
    partition_ids[order] = (sizes[order].cumsum() - sizes[order]) // partition_size
    packer = BinPacker(config)

    def aggregate_by_class(samples: Samples, rows: np.ndarray) -> Samples:
        weights = samples.weights.take(rows).astype(float) * samples.draws.take(rows)
        totals = np.bincount(samples.labels.take(rows), weights, config.classes)
        zero_bins = np.zeros((len(samples.bins), config.classes), samples.bins.dtype)
        return Samples(
            zero_bins,
            np.arange(config.classes),
            totals,
            np.ones(config.classes, np.uint8),
        )

    def route_samples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = packed_bins = None
        for branch_index, samples, rows in _iter_branch_samples(
            batches, branches, config, bootstrap
        ):
            if samples.bins is not block:
                block = samples.bins
                packed_bins = packer.pack(samples.bins)
            samples = samples._replace(bins=packed_bins)
            # A leaf can be arbitrarily large, but only needs the total weight of each class.
            part = (
                aggregate_by_class(samples, rows)
                if branches[branch_index].is_leaf
                else samples.take(rows)
            )
            group_keys = {
                "task": [partition_ids[branch_index]],
                "branch": [branch_index],
            }
            yield pa.record_batch({**group_keys, "samples": [pack_arrays(part)]})

    def build_subtree(parts: pa.Table) -> pa.Table:
        branch = branches[parts["branch"][0].as_py()]
        samples = Samples(*_concatenate_parts(map(unpack_arrays, parts["samples"])))
        remaining_depth = config.max_depth - len(branch.path)
        subtree, gains = grow_packed_subtree(
            samples, config, remaining_depth, branch.chance(config)
        )
        for feature, gain in branch.gains:
            gains[feature] += gain
        path = pa.array([branch.path], pa.list_(pa.list_(pa.int64())))
        subtree_columns = {"subtree": [pack_arrays(subtree)], "gains": [gains]}
        return pa.table({"tree": [branch.tree], "path": path, **subtree_columns})

    routed_df = blocks.mapInArrow(
        route_samples, "task int, branch long, samples binary"
    )
    routed_df = routed_df.repartitionById(int(partition_ids.max()) + 1, "task")
    return routed_df.groupBy("task", "branch").applyInArrow(
        build_subtree, SUBTREES_SCHEMA
    )
