"""Inverted file index with product quantisation (IVF-PQ; Jégou, Douze and Schmid, 2011).

Each unit vector is assigned to the inverted list of its nearest centroid. Its residual is split
into subvectors, each encoded as the index of the nearest codeword in that subspace's codebook.
"""

from __future__ import annotations

import math

import numpy as np

SUBSPACE_WIDTH = 8
_CODEWORDS = 256
_KMEANS_PASSES = 8

# Approximate number of distances computed per block, to bound memory usage.
BLOCK_CELLS = 1 << 20


def fit_quantiser(
    sample: np.ndarray, num_lists: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the inverted list centroids and a residual codebook for each subspace."""
    centroids = _kmeans(sample, num_lists, rng)
    residuals = _split_subspaces(
        sample - centroids[find_nearest_centroids(sample, centroids)[:, 0]]
    )
    return centroids, np.stack(
        [_kmeans(subspace, _CODEWORDS, rng) for subspace in residuals]
    )


def estimate_probe_count(
    sample: np.ndarray,
    centroids: np.ndarray,
    cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate how many lists to probe to reach ``recall`` at the given cosine similarity.

    Synthetic neighbours are generated by rotating sampled vectors by the corresponding angle in
    random directions.
    """
    queries = sample[
        rng.integers(len(sample), size=math.ceil(20 / max(1 - recall, 0.001)))
    ]
    orthogonal = rng.standard_normal(queries.shape, np.float32)
    orthogonal -= queries * (orthogonal * queries).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True) + 1e-20
    neighbour_lists = find_nearest_centroids(
        cosine * queries + math.sqrt(1 - cosine**2) * orthogonal, centroids
    )
    probe_ranks = (
        find_nearest_centroids(queries, centroids, len(centroids)) == neighbour_lists
    ).argmax(axis=1)
    return (
        len(centroids)
        if recall >= 1
        else int(np.quantile(probe_ranks, recall, method="higher")) + 1
    )


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest centroids, nearest first."""
    indices = np.empty((len(vectors), k), np.int32)
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    block_size = max(BLOCK_CELLS // len(centroids), 1)
    for start in range(0, len(vectors), block_size):
        costs = half_sq_norms - vectors[start : start + block_size] @ centroids.T
        if k == 1:
            indices[start : start + block_size, 0] = costs.argmin(axis=1)
            continue
        top_k = np.argpartition(costs, k - 1, axis=1)[:, :k]
        order = np.take_along_axis(costs, top_k, 1).argsort(axis=1)
        indices[start : start + block_size] = np.take_along_axis(top_k, order, 1)
    return indices


def encode(
    residuals: np.ndarray, codebooks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each residual's PQ code (one byte per subspace) and L2 reconstruction error."""
    subspaces = _split_subspaces(residuals)
    codes = np.stack(
        [
            find_nearest_centroids(subspace, codebook)[:, 0]
            for subspace, codebook in zip(subspaces, codebooks)
        ]
    )
    errors = subspaces - np.take_along_axis(codebooks, codes[:, :, None], 1)
    return codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))


def asymmetric_distances(
    residuals: np.ndarray, codes: np.ndarray, codebooks: np.ndarray
) -> np.ndarray:
    """Compute squared distances from encoded vectors (rows) to exact residuals by table lookup."""
    distances = np.zeros((len(codes), len(residuals)), np.float32)
    for subspace, codebook, subspace_codes in zip(
        _split_subspaces(residuals), codebooks, codes.T
    ):
        lookup_table = (
            (codebook**2).sum(axis=1)[:, None]
            - 2 * codebook @ subspace.T
            + (subspace**2).sum(axis=1)
        )
        distances += lookup_table[subspace_codes]
    return distances


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into subspaces, zero-padding the last one."""
    padded = np.pad(
        vectors.astype(np.float32), ((0, 0), (0, -vectors.shape[1] % SUBSPACE_WIDTH))
    )
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit up to ``k`` centroids with Lloyd's algorithm. Empty clusters keep their last centroid."""
    centroids = points[rng.permutation(len(points))[:k]]
    for _ in range(_KMEANS_PASSES):
        assignments = find_nearest_centroids(points, centroids)[:, 0]
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, coords, len(centroids)) for coords in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
