"""Match each seed to its first occurrence in the corpus.

There can be one seed per word, and most are unique, so seeds are shuffled as packed binary rows,
bucketed by seed hash. The resulting matches are also shuffled packed, bucketed by document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from assetlife.llm.batches import (
    binary_array,
    list_array,
    splitmix64,
    sizes_to_offsets,
    release_memory,
    run_bounds,
    text_bytes,
)

PACKED_SEEDS_SCHEMA = (
    "bucket long, repeats boolean, seed binary, doc_id binary, at binary"
)

# A task keeps the distinct seeds of one bucket in memory at a time.
SEEDS_PER_BUCKET = 1 << 20

_MATCHES_SCHEMA = "doc_id long, at int, source long, source_at int"
_SEED_DTYPES = {"seed": np.int64, "doc_id": np.int64, "at": np.int32}

_PACKED_MATCHES_SCHEMA = (
    "bucket long, doc_id binary, at binary, source binary, source_at binary"
)
_MATCH_DTYPES = {
    "doc_id": np.int64,
    "at": np.int32,
    "source": np.int64,
    "source_at": np.int32,
}
_MATCH_RECORD_DTYPE = np.dtype([("at", "<i4"), ("source_at", "<i4"), ("source", "<i8")])


def pack_seeds(seeds: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    """Pack each bucket's seeds into one row of first occurrences and one row of ``repeats``."""
    seed, doc_id, at = (seeds[name].to_numpy() for name in _SEED_DTYPES)
    doc_bounds = run_bounds(doc_id)
    doc_ranks = np.repeat(
        np.unique(doc_id[doc_bounds[:-1]], return_inverse=True)[1], np.diff(doc_bounds)
    )
    order = np.argsort(doc_ranks << 32 | at, kind="stable")
    seed = seed.take(order)
    group_keys = (
        2 * (seed - seed // buckets * buckets) + pd.Series(seed).duplicated().to_numpy()
    )
    group_order = np.argsort(
        group_keys.astype(np.min_scalar_type(2 * buckets)), kind="stable"
    )
    order, group_keys = order[group_order], group_keys[group_order]
    bounds = run_bounds(group_keys)
    packed = {
        name: _pack(seeds[name].to_numpy()[order], bounds) for name in _SEED_DTYPES
    }
    bucket, is_repeat = np.divmod(group_keys[bounds[:-1]], 2)
    return pa.record_batch({"bucket": bucket, "repeats": is_repeat > 0, **packed})


def first_holders(packed_seeds: DataFrame, buckets: int) -> DataFrame:
    """Return packed matches linking each repeated seed to its first occurrence.

    ``doc_id`` and ``at`` locate the repeat; ``source`` and ``source_at`` locate the original.
    """

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_match_batches(_match_seeds(batches), buckets)

    partitioned = _repartition_by_bucket(packed_seeds, buckets).sortWithinPartitions(
        "bucket", "repeats"
    )
    return partitioned.mapInArrow(match_partition, _PACKED_MATCHES_SCHEMA)


def pack_matches(matches: DataFrame, buckets: int) -> DataFrame:
    """Pack match rows into the format returned by ``first_holders``."""
    return matches.mapInArrow(
        partial(_pack_match_batches, buckets=buckets), _PACKED_MATCHES_SCHEMA
    )


def unpack_matches(packed_matches: DataFrame) -> DataFrame:
    """Expand packed matches into one row per match."""

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(_unpack_match_arrays(batch)) for batch in batches)

    return packed_matches.mapInArrow(unpack, _MATCHES_SCHEMA)


def group_matches_by_document(packed_matches: DataFrame, buckets: int) -> DataFrame:
    """Return each document's ``bucket`` and sorted ``matches``, encoded as fixed-width records."""

    def group_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for (bucket,), group in groupby(
            _iter_key_slices(batches, "bucket"), itemgetter(0)
        ):
            matches = _unpack_match_arrays(
                pa.concat_batches([part for _, part in group])
            )
            yield _build_document_batch(bucket, **matches)

    partitioned = _repartition_by_bucket(packed_matches, buckets).sortWithinPartitions(
        "bucket"
    )
    return partitioned.mapInArrow(
        group_partition, "bucket long, doc_id long, matches binary"
    )


def listed_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each document's matches into a flat list of ``at``, ``source`` and ``source_at``."""
    for batch in batches:
        data, offsets = text_bytes(batch["matches"])
        records = data.view(_MATCH_RECORD_DTYPE)
        flat = np.column_stack(
            [records[name] for name in ("at", "source", "source_at")]
        ).ravel()
        matches = list_array(flat, offsets // _MATCH_RECORD_DTYPE.itemsize * 3)
        yield pa.record_batch({"doc_id": batch["doc_id"], "matches": matches})


def _repartition_by_bucket(df: DataFrame, buckets: int) -> DataFrame:
    n_partitions = max(buckets // 8, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(n_partitions, "bucket")


def _pack_match_batches(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        columns = {
            name: np.asarray(batch[name], dtype)
            for name, dtype in _MATCH_DTYPES.items()
        }
        bucket = (splitmix64(columns["doc_id"].view(np.uint64)) % buckets).view(
            np.int64
        )
        order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
        bounds = run_bounds(bucket.take(order))
        packed = {
            name: _pack(column.take(order), bounds) for name, column in columns.items()
        }
        yield pa.record_batch({"bucket": bucket[order[bounds[:-1]]], **packed})


def _unpack_match_arrays(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {name: _unpack(batch[name], dtype) for name, dtype in _MATCH_DTYPES.items()}


def _build_document_batch(
    bucket: int,
    doc_id: np.ndarray,
    at: np.ndarray,
    source: np.ndarray,
    source_at: np.ndarray,
) -> pa.RecordBatch:
    doc_indices, ids = pd.factorize(doc_id)
    sort_keys = doc_indices << 32 | at
    order = np.argsort(sort_keys)
    run_lengths = np.diff(run_bounds(sort_keys.take(order)))
    is_tied = np.repeat(run_lengths > 1, run_lengths)
    tied = order[is_tied]
    order[is_tied] = tied[np.lexsort((source_at[tied], source[tied], sort_keys[tied]))]
    records = np.empty(len(order), _MATCH_RECORD_DTYPE)
    records["at"], records["source"], records["source_at"] = at, source, source_at
    offsets = sizes_to_offsets(np.bincount(doc_indices)) * _MATCH_RECORD_DTYPE.itemsize
    matches = binary_array(records.take(order).view(np.uint8), offsets)
    return pa.record_batch(
        {"bucket": np.full(len(ids), bucket), "doc_id": ids, "matches": matches}
    )


def _match_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match seeds to their first occurrence, streaming repeats to bound memory for hot seeds."""
    release_memory()
    for (_, is_repeat), group in groupby(
        _iter_key_slices(batches, "bucket", "repeats"), itemgetter(0)
    ):
        parts = (part for _, part in group)
        for part in parts if is_repeat else [pa.concat_batches(list(parts))]:
            seed, doc_id, at = (
                _unpack(part[name], dtype) for name, dtype in _SEED_DTYPES.items()
            )
            if not is_repeat:
                first_rows, seed_indices = _find_first_occurrences(seed, doc_id)
                unique_seeds = seed[first_rows]
                sources = doc_id[first_rows]
                positions = at[first_rows]
            else:
                seed_indices = unique_seeds.searchsorted(seed)
            source = sources[seed_indices]
            source_at = positions[seed_indices]
            matches = {
                "doc_id": doc_id,
                "at": at,
                "source": source,
                "source_at": source_at,
            }
            yield pa.record_batch(matches).filter(
                (source != doc_id) | (source_at != at)
            )


def _find_first_occurrences(
    seed: np.ndarray, doc_id: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's row index with the lowest ``doc_id``, in seed order, and inverse indices."""
    # Sorting values is much faster than argsort, so pack each row index into its seed's low bits.
    # The result is almost sorted, which keeps the second sort cheap.
    index_mask = (1 << len(seed).bit_length()) - 1
    rows = np.sort(seed & ~index_mask | np.arange(len(seed))) & index_mask
    sorted_seeds = seed.take(rows)
    if (sorted_seeds[1:] < sorted_seeds[:-1]).any():
        order = np.argsort(sorted_seeds, kind="stable")
        rows = rows.take(order)
        sorted_seeds = sorted_seeds.take(order)
    is_start = np.append(True, sorted_seeds[1:] != sorted_seeds[:-1])
    run_ids = is_start.cumsum() - 1
    sorted_docs = doc_id.take(rows)
    inverse = np.empty(len(seed), np.intp)
    inverse[rows] = run_ids
    first_rows = rows[is_start]
    min_doc_ids = sorted_docs[is_start]
    duplicates = np.flatnonzero(~is_start)
    np.minimum.at(min_doc_ids, run_ids[duplicates], sorted_docs[duplicates])
    min_indices = duplicates[
        sorted_docs[duplicates] == min_doc_ids[run_ids[duplicates]]
    ]
    first_rows[run_ids[min_indices]] = rows[min_indices]
    return first_rows, inverse


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each segment as binary in byte-stream-split layout, which compresses well."""
    width = values.itemsize
    planes = values.view(np.uint8).reshape(-1, width).T.ravel()
    return binary_array(
        _to_column_major(planes, np.tile(np.diff(bounds), (width, 1))), bounds * width
    )


def _unpack(column: pa.Array, dtype: type) -> np.ndarray:
    packed, offsets = text_bytes(column)
    width = np.dtype(dtype).itemsize
    values = np.empty_like(packed)
    planes = _to_column_major(packed, np.tile(np.diff(offsets) // width, (width, 1)).T)
    for byte_index, plane in enumerate(planes.reshape(width, -1)):
        values[byte_index::width] = plane
    return values.view(dtype)


def _to_column_major(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Reorder byte segments from row-major to column-major, given a matrix of their sizes."""
    order = np.arange(sizes.size).reshape(sizes.shape).T.ravel()
    return text_bytes(binary_array(data, sizes_to_offsets(sizes.ravel())).take(order))[
        0
    ]


def _iter_key_slices(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        keys = [np.asarray(batch[name]) for name in key_cols]
        for start, end in pairwise(run_bounds(*keys)):
            yield tuple(key[start] for key in keys), batch.slice(start, end - start)
