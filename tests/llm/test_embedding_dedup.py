from __future__ import annotations

import numpy as np

from assetlife.llm import quantisation
from assetlife.llm.embedding_dedup import embedding_components
from tests.helpers import INF, NAN, assert_same_rows, table
from tests.llm.corpora import min_component_ids, add_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = units(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def brute_force(vectors: np.ndarray) -> np.ndarray:
    return (units(vectors) @ units(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    originals = units(rng.standard_normal((2000, 64)))
    neighbours = rotate_vectors(rng, originals, rng.uniform(0.94, 0.96, 2000))
    vectors = np.vstack([originals, 7 * neighbours])
    result_df = embedding_components(
        table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    )
    link_counts = np.array([row.n_links for row in sorted(result_df.collect())])
    expected_counts = brute_force(vectors).sum(axis=1)
    assert (
        link_counts <= expected_counts
    ).all() and link_counts.sum() >= 0.97 * expected_counts.sum()


def test_dense_cluster_split_across_tiles_matches_brute_force(spark, as_if_large):
    rng = np.random.default_rng(1)
    originals = units(rng.standard_normal((100, 20)))
    cluster = rotate_vectors(rng, originals[[0] * 200], rng.uniform(0.93, 1, 200))
    vectors = rng.permutation(
        np.vstack([originals, cluster, cluster[:30], originals[[5] * 40]])
    )
    embeddings_df = table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    adjacency = brute_force(vectors)
    components = min_component_ids(len(vectors), zip(*adjacency.nonzero()))
    expected = zip(range(len(vectors)), adjacency.sum(axis=1).tolist(), components)
    result_df = embedding_components(
        embeddings_df, recall=1, sample_vectors=32, tile_vectors=60
    )
    assert_same_rows(result_df, expected)


def test_asymmetric_distance_error_is_bounded_by_quantisation_error():
    rng = np.random.default_rng(2)
    vectors = units(rng.standard_normal((600, 30))).astype(np.float32)
    centroids, codewords = quantisation.fit_quantiser(vectors, 1, rng)
    codes, errors = quantisation.encode(vectors - centroids, codewords)
    estimates = quantisation.asymmetric_distances(vectors - centroids, codes, codewords)
    exact = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (abs(np.sqrt(estimates.clip(0)) - exact) <= errors[:, None] + 1e-3).all()
    assert errors.mean() < 0.6


def test_handles_edge_case_vectors_duplicate_rows_conflicting_columns_and_empty_input(
    spark,
):
    invalid = [None, [], [0, 0], [1, None], [1, NAN], [INF, 1]] * 2
    valid = [
        [1, 2],
        [1e300, 2e300],
        [1e-310, 2e-310],
        [1, 2, 0],
        [-1, -2],
        [3],
        [3],
        [4],
    ]
    embeddings_df = table(
        spark,
        [*enumerate(invalid + valid), (12, [1, 2]), (None, [1, 2])],
        EMBEDDING_SCHEMA,
    )
    expected = [(vec_id, 0, vec_id) for vec_id in (*range(12), 15, 16)]
    expected += [
        (min_id + offset, 2, min_id) for min_id in (12, 17) for offset in range(3)
    ]
    result_df = embedding_components(
        add_conflicting_columns(embeddings_df, "digest", "list", "n_links")
    )
    assert_same_rows(result_df, expected)
    assert embedding_components(embeddings_df.limit(0)).collect() == []
