"""Distributed connected components over an edge list, with no limit on component size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlife.llm.tables import Store
from assetlife.operators.joins import skew_aware_join

# Number of Arrow batches of edges that a task contracts at a time.
_BATCHES_PER_CHUNK = 100


def connected_components(links: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the minimum reachable id.

    ``links`` is an edge list with two id columns. Each component's minimum node has no output row.

    In each iteration, tasks contract their local edges into star graphs. Every node then takes its
    minimum neighbour as its parent, and edge endpoints are replaced by their parents, which halves
    path lengths. The loop converges when every component is a single star.
    """
    while True:
        oriented = links.toDF("a", "b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS other"
        )
        edges = store(
            oriented.distinct().mapInArrow(_contract_to_stars, "node long, other long")
        )
        parents = store(edges.groupBy("node").agg(F.min("other").alias("parent")))
        edges = skew_aware_join(edges, parents, "node")
        edges = skew_aware_join(edges, parents.toDF("other", "above"), "other", "left")
        if edges.filter("other <> parent OR above IS NOT NULL").isEmpty():
            return parents.toDF("node", "component")
        links = edges.selectExpr(
            "IF(other = parent, node, parent)", "coalesce(above, other)"
        )


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the minimum node reachable from each."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = indices[: len(left)], indices[len(left) :]
    roots = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return nodes, nodes[roots]


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        nodes, roots = find_component_roots(
            *(c.to_numpy() for c in pa.Table.from_batches(chunk))
        )
        yield pa.record_batch({"node": nodes, "other": roots}).filter(nodes != roots)
