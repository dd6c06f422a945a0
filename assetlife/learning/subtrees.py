"""Task-level random forest routines: grow a subtree on binned samples and predict with it."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class TreeConfig:
    """Training data dimensions and tree hyperparameters.

    ``sizes`` holds the number of bins per feature. If empty, every feature may use all ``bins``.
    """

    features: int
    bins: int
    classes: int
    max_depth: int
    min_leaf: int
    seed: int
    sizes: tuple[int, ...] = ()

    @property
    def tried(self) -> int:
        """The number of candidate features considered at each node."""
        return math.ceil(math.sqrt(self.features))


class Samples(NamedTuple):
    """Samples along the last axis, with one ``bins`` row per feature and bootstrap ``draws``.

    The ``weights`` are integer-valued so that their sums do not depend on sample order.
    """

    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    draws: np.ndarray

    def take(self, rows: np.ndarray) -> Samples:
        return Samples(*(values.take(rows, axis=-1) for values in self))


class BinPacker:
    """Bit-packs each sample's bins into 64-bit words to reduce memory traffic per tree level.

    Each word is divided into cells. Low-cardinality features, such as indicators, fill the bits
    that wider features leave unused in their cells.
    """

    def __init__(self, config: TreeConfig) -> None:
        sizes = config.sizes or [config.bins] * config.features
        bits = [max(size - 1, 1).bit_length() for size in sizes]
        self.cell_type = np.min_scalar_type(max(sizes) - 1)
        self.per_word, cell_bits = (
            8 // self.cell_type.itemsize,
            8 * self.cell_type.itemsize,
        )
        cells = np.zeros(len(bits), np.intp)
        self.shifts = np.zeros(len(bits), self.cell_type)
        pending = deque(np.argsort(bits, kind="stable"))
        cell = -1
        used_bits = cell_bits
        while pending:
            if used_bits + bits[pending[0]] <= cell_bits:
                feature = pending.popleft()
            else:
                feature = pending.pop()
                cell = cell + 1
                used_bits = 0
            cells[feature], self.shifts[feature] = cell, used_bits
            used_bits += bits[feature]
        self.words, self.cells = np.divmod(cells, self.per_word)
        self.masks = (
            np.array([(1 << count) - 1 for count in bits], self.cell_type)
            << self.shifts
        )

    def pack(self, bins: np.ndarray) -> np.ndarray:
        """Pack ``bins`` from one row per feature into one row per 64-bit word."""
        cells = np.zeros(
            (self.words.max() + 1, self.per_word, bins.shape[1]), self.cell_type
        )
        for values, word, cell, shift in zip(bins, self.words, self.cells, self.shifts):
            cells[word, cell] |= values << shift
        return np.ascontiguousarray(cells.swapaxes(1, 2)).view(np.uint64)[..., 0]

    def reader(
        self, words: np.ndarray, sizes: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that unpacks each sample's bin, given one feature per node.

        Samples must be grouped into consecutive nodes of the given ``sizes``.
        """
        cells = words.view(self.cell_type)
        sample_offsets = np.arange(0, cells.shape[1], self.per_word)
        feature_offsets = self.words * cells.shape[1] + self.cells

        def read_bins(features: np.ndarray) -> np.ndarray:
            bins = cells.take(
                feature_offsets.take(features).repeat(sizes) + sample_offsets
            )
            bins &= self.masks.take(features).repeat(sizes)
            return bins >> self.shifts.take(features).repeat(sizes)

        return read_bins

    def varies(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a mask of non-constant features per node, given the nodes' start offsets."""
        any_set = np.bitwise_or.reduceat(words, starts, axis=1)
        differing_bits = any_set ^ np.bitwise_and.reduceat(words, starts, axis=1)
        cells = np.ascontiguousarray(differing_bits.T).view(self.cell_type)
        return (
            cells.take(self.words * self.per_word + self.cells, axis=1) & self.masks > 0
        )


class Subtree(NamedTuple):
    """A decision subtree stored as flat arrays.

    Split ``i`` routes the samples of ``nodes[i]`` to node ``2i + 1``, or to ``2i + 2`` if their bin
    exceeds ``cuts[i]``. ``shares`` has one row of class probabilities per leaf, ordered by node ID.
    """

    nodes: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    shares: np.ndarray

    def votes(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the class probabilities of the leaf that each of the ``rows`` reaches."""
        size = 2 * len(self.nodes) + 1
        is_leaf = np.ones(size, bool)
        child = np.arange(size)
        offset = np.zeros(size, np.intp)
        cut = np.full(size, np.iinfo(bins.dtype).max, bins.dtype)
        is_leaf[self.nodes], child[self.nodes] = False, np.arange(1, size, 2)
        offset[self.nodes], cut[self.nodes] = (
            self.features * np.intp(bins.shape[1]),
            self.cuts,
        )

        leaf_ids = np.zeros(len(rows), np.intp)
        active = np.arange(len(rows))
        node = np.zeros_like(leaf_ids)
        while len(active):
            # Leaves point to themselves, so finished rows need not be filtered out at every step.
            for _ in range(4):
                node = child.take(node) + (
                    bins.take(offset.take(node) + rows) > cut.take(node)
                )
            leaf_ids[active] = node
            internal = np.flatnonzero(~is_leaf.take(node))
            active = active.take(internal)
            node = node.take(internal)
            rows = rows.take(internal)
        return self.shares.take(is_leaf.cumsum().take(leaf_ids) - 1, axis=0)


def grow_subtree(
    samples: Samples, config: TreeConfig, depth: int, rng: np.random.Generator
) -> tuple[Subtree, np.ndarray]:
    """Return a subtree of at most ``depth`` levels and its impurity decrease per feature."""
    packed = samples._replace(bins=BinPacker(config).pack(samples.bins))
    return grow_packed_subtree(packed, config, depth, rng)


def grow_packed_subtree(
    samples: Samples, config: TreeConfig, depth: int, rng: np.random.Generator
) -> tuple[Subtree, np.ndarray]:
    """Like ``grow_subtree``, for samples whose ``bins`` were packed by ``BinPacker.pack``."""
    packer, words = BinPacker(config), samples.bins
    labels, draws = samples.labels.astype(np.intp), samples.draws
    weights = samples.weights.astype(float) * draws

    node_idx, level_start, width = np.zeros(len(labels), np.intp), 0, 1
    splits = [np.empty((3, 0), np.intp)]
    totals = []
    gains = np.zeros(config.features)
    for level in range(depth + 1):
        total = np.bincount(
            node_idx * config.classes + labels, weights, (width + 2) * config.classes
        )
        totals.append(total := total.reshape(-1, config.classes)[:width])
        is_impure = np.append(np.count_nonzero(total, axis=1) > 1, [False, False])
        if level == depth or not is_impure.any():
            break
        side = (
            np.where(is_impure, np.arange(len(is_impure)) % 2, -1)
            .astype(np.int8)
            .take(node_idx)
        )
        order = np.append(np.flatnonzero(side == 0), np.flatnonzero(side == 1))
        words, labels, weights, draws, node_idx = (
            values.take(order, axis=-1)
            for values in (words, labels, weights, draws, node_idx)
        )
        starts = np.flatnonzero(np.append(True, node_idx[1:] != node_idx[:-1]))
        sizes = np.diff(starts, append=len(node_idx))
        read_bins = packer.reader(words, sizes)
        varies = packer.varies(words, starts)
        purity, feature, cut = _find_best_splits(
            read_bins, varies, labels, weights, draws, sizes, config, rng
        )

        can_split = purity > 0
        nodes = node_idx[starts[can_split]]
        splits.append(
            np.stack([level_start + nodes, feature[can_split], cut[can_split]])
        )
        split_gains = np.maximum(purity[can_split] - purity_of(total[nodes].T), 0)
        gains += np.bincount(feature[can_split], split_gains, config.features)

        # Samples of unsplittable nodes go to two sentinel slots past the end of the next level.
        level_start = level_start + width
        width = 2 * len(nodes)
        left = np.where(can_split, 2 * can_split.cumsum() - 2, width)
        node_idx = left.repeat(sizes) + (
            read_bins(feature) > cut.astype(packer.cell_type).repeat(sizes)
        )

    nodes, features, cuts = np.concatenate(splits, axis=1)
    leaf_weights = np.delete(np.concatenate(totals), nodes, axis=0)
    probs = (leaf_weights / leaf_weights.sum(axis=1, keepdims=True)).astype(np.float32)
    features = features.astype(np.min_scalar_type(config.features))
    return (
        Subtree(nodes.astype(np.int32), features, cuts.astype(packer.cell_type), probs),
        gains,
    )


def purity_of(weights: np.ndarray) -> np.ndarray:
    """Return ``total weight * (1 - Gini impurity)`` for each column of class weights."""
    return np.einsum("ij,ij->j", weights, weights) / np.maximum(weights.sum(axis=0), 1)


def find_best_cuts(
    weights: np.ndarray, draws: np.ndarray | None, starts: np.ndarray, min_leaf: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the purity of each histogram's best cut (0 if none) and the last bin before it.

    The histograms are concatenated at offsets ``starts``, with one row of ``weights`` per class.
    If ``draws`` is None, every bin is assumed to hold enough samples for a leaf.
    """
    sizes = np.diff(starts, append=weights.shape[1])

    def sum_left_right(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        totals = np.add.reduceat(values, starts, axis=-1)
        left = values.copy()
        left[..., starts[1:]] -= totals[..., :-1]
        left.cumsum(axis=-1, out=left)
        return left, totals.repeat(sizes, axis=-1) - left

    purity = np.add(*map(purity_of, sum_left_right(weights)))
    purity[starts + sizes - 1] = 0
    if draws is not None:
        purity *= np.minimum(*sum_left_right(draws)) >= min_leaf
    best_purity = np.maximum.reduceat(purity, starts)
    best_bins = np.flatnonzero(purity == best_purity.repeat(sizes))
    return best_purity, best_bins[best_bins.searchsorted(starts)]


def _find_best_splits(
    read_bins: Callable[[np.ndarray], np.ndarray],
    varies: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    draws: np.ndarray,
    sizes: np.ndarray,
    config: TreeConfig,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the purity, feature and cut of the best split for each node.

    Samples are grouped into consecutive nodes of the given ``sizes``. Candidate features are
    sampled from those that are not constant within the node.
    """
    num_candidates = min(config.tried, varies.sum(axis=1).max())
    candidates = np.argsort(rng.random(varies.shape) - varies, axis=1)[
        :, :num_candidates
    ]

    node_keys = np.arange(len(sizes)) * config.bins
    width = len(sizes) * config.bins
    row_keys = node_keys.repeat(sizes)
    class_keys = labels * width + row_keys
    compact_idx = np.empty(width, np.intp)

    def build_dense_hist(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = np.bincount(class_keys + bins, weights, config.classes * width).reshape(
            -1, width
        )
        nonempty = np.flatnonzero(sums.sum(axis=0) > 0)
        return nonempty, sums.take(nonempty, axis=1)

    def build_sparse_hist(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = row_keys + bins
        is_nonempty = np.zeros(width, bool)
        is_nonempty[keys] = True
        nonempty = np.flatnonzero(is_nonempty)
        compact_idx[nonempty] = np.arange(size := len(nonempty))
        sums = np.bincount(
            labels * size + compact_idx.take(keys), weights, config.classes * size
        )
        return nonempty, sums.reshape(-1, size)

    # Both give the same result. The sparse version is faster for small nodes, which use few bins.
    build_hist = (
        build_dense_hist
        if config.classes * width < 2 * len(labels)
        else build_sparse_hist
    )
    best, (features, cuts) = np.zeros(len(sizes)), np.zeros((2, len(sizes)), np.intp)
    for feature in candidates.T:
        bins = read_bins(feature)
        nonempty, sums = build_hist(bins)
        counts = (
            np.bincount(row_keys + bins, draws).take(nonempty)
            if config.min_leaf > 1
            else None
        )
        purity, last = find_best_cuts(
            sums, counts, nonempty.searchsorted(node_keys), config.min_leaf
        )
        improved = np.flatnonzero(purity > best)
        best[improved], features[improved], last = (
            purity[improved],
            feature[improved],
            last[improved],
        )
        cuts[improved] = (nonempty[last] + nonempty[last + 1] - 1) // 2 - node_keys[
            improved
        ]
    return best, features, cuts
