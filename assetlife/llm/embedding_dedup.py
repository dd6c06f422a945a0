"""Find near-duplicate embeddings with a self-join over a product-quantised index.

1. Assign each vector to its nearest inverted list. It probes that list and the next nearest ones.
2. Within each list, select candidate members and probes using distance table lookups on the codes.
   Only the codes and int8-quantised probes are shuffled. Each carries its quantisation error, so
   this filter has no false negatives: only the choice of probed lists can reduce recall.
3. Rerank the few candidates exactly, comparing each probe with the members that have a greater id.

Lists are processed in tiles of bounded size, and each tile emits counts and a spanning forest
instead of pairs, so a large cluster of near duplicates neither overloads a single task nor
produces a quadratic number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    exists,
    explode,
    forall,
    lit,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from assetlife.llm import quantisation
from assetlife.llm.batches import binary_array, list_array, text_bytes
from assetlife.llm.components import connected_components, find_component_roots
from assetlife.llm.ranking import sample_rows
from assetlife.llm.tables import Store, deduplicate_by_key, scratch_tables
from assetlife.operators.frames import (
    require_columns,
    create_small_dataframe,
    union_all,
)
from assetlife.operators.joins import skew_aware_join
from assetlife.workspace import materialize

# Inverted list centroids, codewords per subspace, and the number of lists to probe.
Index = tuple[np.ndarray, np.ndarray, int]

_ENCODED_SCHEMA = (
    "vec_id long, lists array<int>, code binary, code_error float, "
    "rounded binary, scale float, rounding_error float"
)
_CANDIDATES_SCHEMA = "vec_id long, list int, member boolean"
_LINKS_SCHEMA = "vec_id long, n_links long, root long"
_SAMPLES_PER_LIST = 8

# Margin for float32 rounding error in distances between unit vectors.
_TOLERANCE = 2e-3


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    sample_vectors: int = 32_768,
    tile_vectors: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors by linking pairs whose float64 cosine similarity is at least ``threshold``.

    Identical vectors are always linked. Vectors that are null, empty or zero, or contain a null or
    non-finite value, are never linked, nor are vectors of different dimensions. The result has one
    row per non-null ``vec_id``, even if the input has duplicates. Extra columns are ignored, and
    empty input returns no rows.

    Args:
        recall: Target recall for pairs exactly at the threshold, used to choose the probe count.
            Closer pairs have higher recall. A value of 1 probes all lists.
        sample_vectors: Maximum number of vectors used to fit the index. The number of lists is
            twice the square root of the row count, capped at one per eight sampled vectors.
        tile_vectors: Approximate number of list members, and of probes, a task loads at once.

    Returns:
        ``vec_id``, ``n_links`` to other vectors, and ``component_id``, the minimum reachable id.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    require_columns(embeddings, ["vec_id", "embedding"])
    input_df = embeddings.selectExpr(
        "bigint(vec_id)", "CAST(embedding AS array<double>)"
    )
    input_df = deduplicate_by_key(input_df.toDF("vec_id", "embedding"), "vec_id")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = input_df.filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )
    hashes = [xxhash64(lit(salt), "embedding") for salt in range(2)]
    digest = struct(size("embedding").alias("width"), *hashes).alias("digest")

    with scratch_tables(embeddings.sparkSession) as store:
        digests = store(valid_df.select("vec_id", digest))
        min_id = F.min("vec_id").alias("vec_id")
        copies = F.count("*").alias("copies")
        digest_groups = store(digests.groupBy("digest").agg(min_id, copies))
        duplicate_groups = digest_groups.filter("copies > 1").withColumnRenamed(
            "vec_id", "first"
        )
        weights = skew_aware_join(digests, duplicate_groups, "digest").selectExpr(
            "vec_id", "IF(vec_id = first, copies, 0) AS copies"
        )
        distinct_df = (
            skew_aware_join(valid_df, store(weights), "vec_id", "left")
            .fillna(1)
            .filter("copies > 0")
        )

        link_dfs = [create_small_dataframe(embeddings.sparkSession, [], _LINKS_SCHEMA)]
        for dim, count in (
            digest_groups.groupBy("digest.width").count().filter("count > 1").collect()
        ):
            vectors = distinct_df.filter(size("embedding") == dim)
            index = _fit_index(vectors, count, sample_vectors, threshold, recall, seed)
            candidates = store(
                _find_candidates(vectors, index, threshold, tile_vectors, store)
            )
            link_dfs.append(
                _rerank(vectors, candidates, threshold, tile_vectors, store)
            )

        linked = store(
            _aggregate_by_digest(digest_groups, store(union_all(link_dfs)), store)
        )
        labelled = input_df.join(
            skew_aware_join(digests, linked, "digest"), "vec_id", "left"
        )
        n_links = zeroifnull("n_links").alias("n_links")
        component = coalesce("component", "vec_id").alias("component_id")
        return materialize(labelled.select("vec_id", n_links, component))


def _fit_index(
    vectors: DataFrame,
    count: int,
    max_samples: int,
    threshold: float,
    recall: float,
    seed: int,
) -> Index:
    sample_table = (
        sample_rows(vectors, "vec_id", count, max_samples, seed)
        .select("embedding")
        .toArrow()
    )
    sample = _to_unit_vectors(sample_table["embedding"].combine_chunks())
    rng = np.random.default_rng(seed)
    n_lists = math.ceil(min(2 * math.sqrt(count), len(sample) / _SAMPLES_PER_LIST))
    centroids, codewords = quantisation.fit_quantiser(sample, n_lists, rng)
    n_probes = quantisation.estimate_probe_count(
        sample, centroids, threshold, recall, rng
    )
    return centroids, codewords, n_probes


def _find_candidates(
    vectors: DataFrame, index: Index, threshold: float, tile_size: int, store: Store
) -> DataFrame:
    """Return the lists in which each vector may have a match, as a ``member`` or as a probe."""
    broadcast_index = vectors.sparkSession.sparkContext.broadcast(index)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _encode(batch, *broadcast_index.value)

    def filter_candidates(members: pa.RecordBatch, probes: pa.RecordBatch) -> pa.Table:
        centroids, codewords, _ = broadcast_index.value
        codes = text_bytes(members["code"])[0].reshape(len(members), -1)
        quantised = (
            text_bytes(probes["rounded"])[0].view(np.int8).reshape(len(probes), -1)
        )
        residuals = quantised * probes["scale"].to_numpy()[:, None]
        residuals -= centroids[members["list"][0].as_py()]
        radius = (
            math.sqrt(2 - 2 * threshold)
            + probes["rounding_error"].to_numpy().max()
            + _TOLERANCE
        )
        max_sq_distances = (radius + members["code_error"].to_numpy()[:, None]) ** 2

        is_candidate = np.zeros(len(members) + len(probes), bool)
        for block, pair_mask in _iter_probe_blocks(members, probes):
            sq_distances = quantisation.asymmetric_distances(
                residuals[block], codes, codewords
            )
            in_range = pair_mask & (sq_distances <= max_sq_distances)
            is_candidate[: len(members)] |= in_range.any(axis=1)
            is_candidate[len(members) :][block] = in_range.any(axis=0)
        columns = {
            name: np.append(members[name], probes[name]) for name in ("vec_id", "list")
        }
        return pa.table(
            {**columns, "member": np.arange(len(is_candidate)) < len(members)}
        ).filter(is_candidate)

    encoded = store(
        vectors.select("vec_id", "embedding").mapInArrow(encode, _ENCODED_SCHEMA)
    )
    members = encoded.selectExpr("vec_id", "lists[0] AS list", "code", "code_error")
    probes = encoded.withColumn("list", explode("lists")).drop(
        "lists", "code", "code_error"
    )
    return _apply_in_tiles(
        members, probes, filter_candidates, _CANDIDATES_SCHEMA, tile_size, store
    ).distinct()


def _encode(
    batch: pa.RecordBatch, centroids: np.ndarray, codewords: np.ndarray, n_probes: int
) -> pa.RecordBatch:
    unit_vectors = _to_unit_vectors(batch["embedding"])
    row_offsets = np.arange(len(batch) + 1)
    list_ids = quantisation.find_nearest_centroids(unit_vectors, centroids, n_probes)
    codes, errors = quantisation.encode(
        unit_vectors - centroids[list_ids[:, 0]], codewords
    )
    scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / 127
    quantised = np.rint(unit_vectors / scales).astype(np.int8)
    return pa.record_batch(
        {
            "vec_id": batch["vec_id"],
            "lists": list_array(list_ids.ravel(), row_offsets * n_probes),
            "code": binary_array(codes.ravel(), row_offsets * codes.shape[1]),
            "code_error": errors,
            "rounded": binary_array(
                quantised.ravel(), row_offsets * unit_vectors.shape[1]
            ),
            "scale": scales.ravel(),
            "rounding_error": np.linalg.norm(quantised * scales - unit_vectors, axis=1),
        }
    )


def _rerank(
    vectors: DataFrame,
    candidates: DataFrame,
    threshold: float,
    tile_size: int,
    store: Store,
) -> DataFrame:
    """Compare candidates by exact cosine similarity, returning a row per tile and linked vector.

    ``n_links`` counts every copy of each matched vector; ``root`` is the tile-local component root.
    """

    def compare_tile(members: pa.RecordBatch, probes: pa.RecordBatch) -> pa.Table:
        ids, copies = (
            np.append(members[name], probes[name]) for name in ("vec_id", "copies")
        )
        member_vecs = _to_scaled_matrix(members["embedding"])
        probe_vecs = _to_scaled_matrix(probes["embedding"])
        member_sq_norms = (member_vecs**2).sum(axis=1)
        probe_sq_norms = (probe_vecs**2).sum(axis=1)
        n_links = np.zeros(len(ids), np.int64)
        roots = np.arange(len(ids))
        for block, pair_mask in _iter_probe_blocks(members, probes):
            cosines = (
                member_vecs
                @ probe_vecs[block].T
                / np.sqrt(np.outer(member_sq_norms, probe_sq_norms[block]))
            )
            left, right = np.nonzero(pair_mask & (cosines >= threshold))
            right += len(members) + block.start
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            unmerged = roots[left] != roots[right]
            old_roots, new_roots = find_component_roots(
                roots[left[unmerged]], roots[right[unmerged]]
            )
            roots[old_roots] = new_roots
            roots = roots[roots]
        return pa.table({"vec_id": ids, "n_links": n_links, "root": ids[roots]}).filter(
            n_links > 0
        )

    candidate_vectors = skew_aware_join(
        vectors, candidates.select("vec_id").distinct(), "vec_id", "left_semi"
    )
    assignments = store(candidate_vectors.join(candidates, "vec_id"))
    members = assignments.filter("member")
    probes = assignments.filter("NOT member")
    return _apply_in_tiles(
        members, probes, compare_tile, _LINKS_SCHEMA, tile_size, store
    )


def _apply_in_tiles(
    members: DataFrame,
    probes: DataFrame,
    tile_func: Callable[[pa.RecordBatch, pa.RecordBatch], pa.Table],
    schema: str,
    tile_size: int,
    store: Store,
) -> DataFrame:
    """Apply ``tile_func`` to tiles that cover each list's member-probe pairs exactly once.

    Each tile has about ``tile_size`` rows from each side.
    """

    def count_slices(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("list").agg(ceil(F.count("*") / tile_size).alias(name))

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        assigned = skew_aware_join(df.toDF(*df.columns), grid_sizes, "list").selectExpr(
            *df.columns,
            f"pmod(xxhash64(vec_id), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0, {replicate_axis}s - 1)) AS {replicate_axis}",
        )
        return assigned.groupBy("list", "row", "column")

    def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({})
        return tile_func(
            pa.concat_batches(left.to_batches()), pa.concat_batches(right.to_batches())
        )

    grid_sizes = store(
        count_slices(members, "rows").join(count_slices(probes, "columns"), "list")
    )
    tiles = group_by_tile(members, "row", "column").cogroup(
        group_by_tile(probes, "column", "row")
    )
    return tiles.applyInArrow(process_tile, schema)


def _iter_probe_blocks(
    members: pa.RecordBatch, probes: pa.RecordBatch
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of the probes, each with a mask of the pairs where the member id is greater."""
    member_ids = members["vec_id"].to_numpy()
    probe_ids = probes["vec_id"].to_numpy()
    block_size = max(quantisation.BLOCK_CELLS // len(members), 1)
    for start in range(0, len(probes), block_size):
        block = slice(start, start + block_size)
        yield block, member_ids[:, None] > probe_ids[block]


def _aggregate_by_digest(
    digest_groups: DataFrame, links: DataFrame, store: Store
) -> DataFrame:
    """Return the link count and component per ``digest``, omitting digests with no links."""
    components = connected_components(links.select("vec_id", "root"), store)
    link_counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    joined = digest_groups.join(link_counts, "vec_id", "left")
    labelled = joined.join(
        components.toDF("vec_id", "component"), "vec_id", "left"
    ).selectExpr(
        "digest",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(component, vec_id) AS component",
    )
    return labelled.filter("n_links > 0")


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Return the vectors as matrix rows, scaled by powers of two to avoid overflow when squared."""
    matrix = embeddings.flatten().to_numpy().reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings)
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
