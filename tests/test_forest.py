"""Tests for the random forest, including brute-force split checks and the subtree table."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, expr, lit

from assetlife.learning import growing
from assetlife.learning.subtrees import BinPacker, TreeConfig, Samples, grow_subtree
from assetlife.learning.training import random_forest
from assetlife.settings import SUBTREE_SAMPLES
from tests.helpers import configured

SMALL_SUBTREE_CONF = {SUBTREE_SAMPLES.key: "300"}


@pytest.fixture(scope="module")
def grid(spark):
    """Return a 30x30 grid of points labelled by their first coordinate, with some label noise."""
    point = expr("array(double(id % 30), double(id div 30), 1D)")
    label = expr("int(IF(pmod(hash(id), 20) = 0, id % 3, id % 30 div 10))")
    return spark.range(900).withColumns(
        {"features": array_to_vector(point), "label": label}
    )


@pytest.fixture(scope="module")
def forest(spark, grid):
    with configured(spark, SMALL_SUBTREE_CONF):
        return random_forest(4).fit(grid)


@pytest.mark.parametrize("min_leaf", [1, 25])
@pytest.mark.parametrize("size", [8, 16, 32, 64, 256])
def test_split_gain_matches_brute_force(size, min_leaf):
    rng = np.random.default_rng(size)
    bins = rng.integers(0, size, (2, 60), np.uint8)
    labels = rng.integers(0, 3, 60)
    weights, draws = rng.integers(1, 4, (2, 60))

    def impurity(mask) -> float:
        totals = np.bincount(labels[mask], (weights * draws)[mask])
        return totals.sum() - (totals**2).sum() / totals.sum()

    masks = [feature <= threshold for feature in bins for threshold in range(size)]
    valid_masks = [
        mask for mask in masks if min(draws[mask].sum(), draws[~mask].sum()) >= min_leaf
    ]
    best_gain = impurity(draws > 0) - min(
        impurity(mask) + impurity(~mask) for mask in valid_masks
    )
    config = TreeConfig(
        features=2, bins=size, classes=3, max_depth=1, min_leaf=min_leaf, seed=0
    )
    _, gains = grow_subtree(Samples(bins, labels, weights, draws), config, 1, rng)
    assert gains.sum() == pytest.approx(best_gain)


def test_trees_are_stored_as_subtree_rows(forest):
    subtree_counts = dict(forest.subtrees().groupBy("tree").count().collect())
    assert sorted(subtree_counts) == [0, 1, 2, 3] and min(subtree_counts.values()) >= 3


def test_tree_built_from_subtrees_fits_all_training_samples(spark, grid):
    with configured(spark, SMALL_SUBTREE_CONF):
        tree = random_forest(1).fit(grid)
    assert tree.subtrees().count() >= 3
    assert tree.transform(grid).filter("label <> prediction").isEmpty()


def test_identical_features_yield_single_leaf_with_weighted_probabilities(spark, grid):
    constant_vector = array_to_vector(array(*[lit(1.0)] * 3))
    label = expr("int(id % 2)")
    weight = expr("1 + id % 2 * 2")
    constant_df = grid.withColumns(
        {"features": constant_vector, "label": label, "weight": weight}
    )
    estimator = random_forest(1)
    with configured(spark, SMALL_SUBTREE_CONF):
        tree = estimator.copy({estimator.weightCol: "weight"}).fit(constant_df)
    assert tree.subtrees().count() == 1
    assert list(tree.transform(constant_df).first().probability) == [0.25, 0.75]


def test_each_tree_votes_once_per_row(forest, grid):
    for row in forest.transform(grid).collect():
        assert sum(row.rawPrediction) == pytest.approx(4)
        assert row.prediction == np.argmax(row.probability)


@pytest.mark.parametrize("label", ["NULL", "-1", "0.5"])
def test_fit_rejects_invalid_labels(grid, label):
    with pytest.raises(ValueError, match="labels"):
        random_forest(1).fit(
            grid.withColumn("label", expr(f"IF(id = 7, {label}, label)"))
        )


@pytest.mark.parametrize(
    ("size", "width", "by_class", "passes"),
    [(20, 4, True, 5), (7000, 32, True, 3), (900, 300, True, 5), (7000, 32, False, 10)],
)
def test_node_histograms_are_exact_and_use_few_passes(
    monkeypatch, size, width, by_class, passes
):
    rng = np.random.default_rng(size)
    bins = rng.integers(0, width, (5, size), np.min_scalar_type(width - 1))
    labels, draws, weight_indices = rng.integers(0, 3, (3, size), np.uint8)
    weights = np.float32([5, 1 << 24, 77])[labels if by_class else weight_indices]
    samples = Samples(bins, labels, weights, draws)
    rows = np.arange(0, size, 2)
    histograms, expected = np.zeros((2, 4, 5, width))
    for row in rows:
        expected[labels[row], range(5), bins[:, row]] += float(weights[row]) * int(
            draws[row]
        )
        expected[-1, range(5), bins[:, row]] += draws[row]

    calls, real_bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: calls.append(1) or real_bincount(*args)
    )
    config = TreeConfig(
        features=5, bins=width, classes=3, max_depth=1, min_leaf=1, seed=0
    )
    growing._add_histograms(
        histograms, samples, rows, range(5), growing._class_weights(samples, config)
    )
    assert (histograms == expected).all() and len(calls) == passes


@pytest.mark.parametrize(
    ("sizes", "words"), [((32,) * 31 + (2,) * 74, 4), ((300, 1, 2, 3, 40), 1)]
)
def test_bit_packing_binary_and_numeric_features_preserves_tree(sizes, words):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, sizes, (500, len(sizes)), np.min_scalar_type(max(sizes))).T
    samples = Samples(bins, bins.sum(axis=0) % 3, *rng.integers(1, 4, (2, 500)))
    base_config = TreeConfig(
        len(sizes), max(sizes), classes=3, max_depth=30, min_leaf=1, seed=0
    )
    compact_config = replace(base_config, sizes=sizes)
    assert BinPacker(compact_config).pack(bins).shape == (words, 500)

    base_tree, compact_tree = (
        grow_subtree(samples, config, 30, np.random.default_rng(1))[0]
        for config in (base_config, compact_config)
    )
    assert all(map(np.array_equal, base_tree, compact_tree))
    assert (
        compact_tree.votes(bins, np.arange(500)).argmax(axis=1) == samples.labels
    ).all()


@pytest.mark.parametrize(("count", "searches"), [(0, 0), (1, 0), (31, 0), (300, 1)])
def test_to_bins_matches_searchsorted_and_skips_it_for_few_thresholds(
    monkeypatch, count, searches
):
    thresholds = [*map(float, range(count))]
    values = [-np.inf, 0, 0.5, 30, 299, 1e9, np.inf, np.nan]
    calls, real_searchsorted = [], np.searchsorted
    monkeypatch.setattr(
        np, "searchsorted", lambda *args: calls.append(1) or real_searchsorted(*args)
    )
    bins = growing.to_bins(pa.array([[value] for value in values]), [thresholds])
    assert (
        bins.tolist() == [real_searchsorted(thresholds, values).tolist()]
        and len(calls) == searches
    )
