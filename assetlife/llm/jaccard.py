"""Exact Jaccard self-join of shingle sets using PartEnum signatures, as connected components.

Only the components are needed, so a pair is skipped once its two sets are known to be connected.
This keeps the cost of a large duplicate cluster linear in its size.

1. Deduplicate identical sets by digest, keeping one representative of each.
2. Compute signatures and prune sets that share too few with other sets to have a match.
3. Compare each remaining set with one likely match, which connects most duplicate clusters.
4. Compare sets in different components that share one of their rarer signatures. This step has no
   false negatives, regardless of what step 3 found. Signatures with the same largest component are
   merged into one blocking key, and blocks with many outside sets are pruned by prefix filtering.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from assetlife.llm.batches import (
    binary_array,
    list_array,
    splitmix64,
    run_bounds,
    text_bytes,
    text_chunks,
)
from assetlife.llm.components import connected_components
from assetlife.llm.partenum import BAND_STEPS, PartEnum, shingle_sets
from assetlife.llm.tables import (
    Store,
    select_id_and_text,
    deduplicate_by_key,
    scratch_tables,
)
from assetlife.operators.joins import skew_aware_join
from assetlife.workspace import materialize

# Approximate number of signatures per task when searching for shared signatures.
_SIGNATURES_PER_BUCKET = 1_000_000

# Number of signatures per band used to probe for a set's likely match.
_PROBES = 24

# Blocks with at most this many sets from outside their largest component skip prefix filtering.
_FEW_VISITORS = 4

# Sets with the same blocking key are salted across tasks in sub-blocks of about this size.
_BLOCK_SETS = 2048

# Parity sketch size in 64-bit words. The Hamming distance between two sketches is a lower bound
# on the size of the sets' symmetric difference.
_SKETCH_WORDS = 8


def jaccard_components(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than one shingle
    yields a single shingle. Shingles are compared by 64-bit hash; nothing else is approximate.

    A null, empty or blank text has no shingles and matches nothing. The result has one row per
    non-null ``doc_id``, even if the input has duplicate rows. Other columns are ignored, and empty
    input returns no rows.

    Returns:
        ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component.
    """
    scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
    texts = deduplicate_by_key(select_id_and_text(documents), "doc_id")
    with scratch_tables(documents.sparkSession) as store:
        summary = store(_summarise_sets(texts, scheme, shingle_words))
        exact_duplicates = store(_find_exact_duplicates(summary, store))

        distinct_texts = skew_aware_join(texts, exact_duplicates, "doc_id", "left_anti")
        candidates = store(
            _filter_by_shared_signatures(distinct_texts, summary, scheme, shingle_words)
        )
        sets = store(
            _compute_set_features(
                skew_aware_join(texts, candidates, "doc_id"), scheme, shingle_words
            )
        )

        likely_pairs = store(_likely_pairs(sets, store))
        known_components = connected_components(
            _similar(likely_pairs, sets, scheme), store
        )
        remaining_edges = _similar(
            store(_cross_component_candidates(sets, known_components, scheme, store)),
            sets,
            scheme,
        )
        components = connected_components(
            exact_duplicates.union(known_components).union(remaining_edges), store
        )

        labelled = summary.join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        )
        component_id = coalesce("component", "doc_id").alias("component_id")
        return materialize(labelled.select("doc_id", "n_shingles", component_id))


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per component: the document with the smallest id, with all its columns."""
    documents = deduplicate_by_key(documents, "doc_id")
    duplicates = jaccard_components(documents, threshold, shingle_words).where(
        "doc_id > component_id"
    )
    return skew_aware_join(
        documents, duplicates.select("doc_id"), "doc_id", "left_anti"
    )


def _summarise_sets(
    texts: DataFrame, scheme: PartEnum, shingle_words: int
) -> DataFrame:
    """Compute each set's size, digest, signature count and per-band ``least_shared``."""

    def summarise_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingles, offsets = shingle_sets(chunk["text"], shingle_words)
            sizes = np.diff(offsets)
            prefix_sums = [
                np.insert(hashes.cumsum(), 0, 0)
                for hashes in (shingles, splitmix64(shingles))
            ]
            hash_sums = [np.diff(totals[offsets]) for totals in prefix_sums]
            least_shared = [scheme.least_shared(sizes, step) for step in BAND_STEPS]
            pair_offsets = 2 * np.arange(len(chunk) + 1)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sizes,
                    "digest": binary_array(
                        np.column_stack(hash_sums).ravel(), pair_offsets
                    ),
                    "n_signatures": sum(
                        scheme.signature_counts(sizes, step) for step in BAND_STEPS
                    ),
                    "least_shared": list_array(
                        np.column_stack(least_shared).ravel(), pair_offsets
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, n_signatures long"
    return texts.mapInArrow(summarise_batches, f"{schema}, least_shared array<long>")


def _find_exact_duplicates(summary: DataFrame, store: Store) -> DataFrame:
    """Map each duplicate ``doc_id`` to ``first``, the smallest id with the same shingle set."""
    non_empty = summary.where("n_shingles > 0").select("doc_id", "digest")
    digest_groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    digest_groups = store(digest_groups.where("n > 1").drop("n"))
    return (
        skew_aware_join(non_empty, digest_groups, "digest")
        .where("doc_id > first")
        .select("doc_id", "first")
    )


def _filter_by_shared_signatures(
    texts: DataFrame, summary: DataFrame, scheme: PartEnum, shingle_words: int
) -> DataFrame:
    """Keep sets that share enough signatures with others, adding ``own``, the unshared fraction.

    This is the only shuffle of all signatures, so each is packed into a bucket number, 31 hash bits
    and one bit for its band. Hash collisions can only cause false positives.
    """
    total_signatures = summary.agg(F.sum("n_signatures")).first()[0] or 1
    buckets = math.ceil(total_signatures / _SIGNATURES_PER_BUCKET)

    def bucket_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            sets = shingle_sets(chunk["text"], shingle_words)
            for step in BAND_STEPS:
                signatures, offsets = scheme.sign(*sets, step)
                ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(offsets))
                yield _pack_signatures(ids, signatures, step, buckets)

    def count_shared(bucket: pa.Table) -> pa.Table:
        ids = text_bytes(bucket["ids"].combine_chunks())[0].view(np.int64)
        codes = text_bytes(bucket["codes"].combine_chunks())[0].view(np.uint32)
        is_shared = pd.Index(codes >> 1).duplicated(keep=False) | (codes < 2)
        ids = ids[is_shared]
        steps = (codes[is_shared] & 1).astype(np.int32)
        bounds = run_bounds(ids, steps)
        return pa.table(
            {
                "doc_id": ids[bounds[:-1]],
                "step": steps[bounds[:-1]],
                "n": np.diff(bounds),
            }
        )

    packed = texts.mapInArrow(
        bucket_signatures, "bucket long, ids binary, codes binary"
    )
    bucket_counts = packed.groupBy("bucket").applyInArrow(
        count_shared, "doc_id long, step int, n long"
    )
    band_sums = [F.sum(when(col("step") == step, col("n"))) for step in BAND_STEPS]
    shared_counts = bucket_counts.groupBy("doc_id").agg(
        array(*band_sums).alias("shared"), F.sum("n").alias("n")
    )
    has_enough_shared = array_contains(
        zip_with("shared", "least_shared", lambda a, b: a >= b), True
    )
    candidates = shared_counts.join(summary, "doc_id").where(has_enough_shared)
    return candidates.selectExpr(
        "doc_id", "least_shared", "1 - n / n_signatures AS own"
    )


def _pack_signatures(
    ids: np.ndarray, signatures: np.ndarray, step: int, buckets: int
) -> pa.RecordBatch:
    """Pack a batch of signatures into one row per bucket.

    Two occurrences are enough to show that a signature is shared. The rest are flagged as shared
    with code 0 and bucketed by document id, so a frequent signature cannot skew one bucket.
    """
    index = pd.Index(signatures)
    is_redundant = index.duplicated("first") & index.duplicated("last")
    keys = signatures.copy()
    keys[is_redundant] = splitmix64(ids[is_redundant].view(np.uint64)) << 32
    bucket_ids = ((keys >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_bounds(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int64),
            "ids": binary_array(ids[order], bounds),
            "codes": binary_array((keys.astype(np.uint32) << 1 | step)[order], bounds),
        }
    )


def _compute_set_features(
    texts: DataFrame, scheme: PartEnum, shingle_words: int
) -> DataFrame:
    """Replace each text with its ``size``, ``shingles``, ``sketch`` and per-band ``signatures``."""
    sketch_bits = 64 * _SKETCH_WORDS

    def compute_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            shingles, offsets = shingle_sets(chunk["text"], shingle_words)
            row_indices = np.arange(len(chunk) + 1)
            bit_indices = np.repeat(
                row_indices[:-1] * sketch_bits, np.diff(offsets)
            ) + (shingles % sketch_bits).view(np.int64)
            sketches = np.packbits(
                np.bincount(bit_indices, minlength=len(chunk) * sketch_bits) & 1
            )
            array_columns = {
                "shingles": (shingles, offsets),
                "sketch": (sketches, row_indices * _SKETCH_WORDS),
            }
            for step in BAND_STEPS:
                array_columns[f"signatures_{step}"] = scheme.sign(
                    shingles, offsets, step
                )
            chunk = chunk.drop_columns("text").append_column(
                "size", pa.array(np.diff(offsets))
            )
            for name, (values, bounds) in array_columns.items():
                chunk = chunk.append_column(
                    name, list_array(values.view(np.int64), bounds)
                )
            yield chunk

    column_names = [
        "shingles",
        "sketch",
        *(f"signatures_{step}" for step in BAND_STEPS),
    ]
    schema = ", ".join(f"{name} array<long>" for name in column_names)
    return texts.select("doc_id", "own", "least_shared", "text").mapInArrow(
        compute_features,
        f"doc_id long, own double, least_shared array<long>, size long, {schema}",
    )


def _likely_pairs(sets: DataFrame, store: Store) -> DataFrame:
    """Pair each set with the most frequent representative of its first few signatures.

    A signature's representative is the set with the lowest fraction of unshared signatures, which
    is typically the original in a cluster of near-duplicates.
    """
    probe_signatures = concat(
        *(F.slice(f"signatures_{step}", 1, _PROBES) for step in BAND_STEPS)
    )
    probes = sets.select("doc_id", "own", explode(probe_signatures).alias("signature"))
    representative = F.min(struct("own", "doc_id"))["doc_id"].alias("other")
    representatives = (
        probes.groupBy("signature")
        .agg(representative, count("*").alias("n"))
        .where("n > 1")
    )
    matches = skew_aware_join(
        probes, store(representatives.drop("n")), "signature"
    ).where("doc_id <> other")
    votes = matches.groupBy("doc_id", "other").count()
    return votes.groupBy("doc_id").agg(
        F.max(struct("count", "other"))["other"].alias("other")
    )


def _cross_component_candidates(
    sets: DataFrame, known: DataFrame, scheme: PartEnum, store: Store
) -> DataFrame:
    """Generate candidate pairs of sets that are in different components but may be similar.

    Within a block, sets in the largest component are flagged ``settled`` and are paired only with
    sets outside it.
    """
    keyed_sets = _assign_blocking_keys(
        _rare_signatures(sets, known, store), sets, scheme, store
    )
    keyed_sets = skew_aware_join(
        keyed_sets, sets.select("doc_id", "size", "sketch"), "doc_id"
    )

    n_salts = ceil(col("holders") / _BLOCK_SETS)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    replicated = (
        keyed_sets.where("NOT settled").withColumn("block", all_salts).alias("a")
    )
    salted = keyed_sets.withColumn("block", pmod(xxhash64("doc_id"), n_salts)).alias(
        "b"
    )
    same_block = expr("a.signature = b.signature AND a.block = b.block")
    needs_comparison = expr(
        "a.component <> b.component AND (b.settled OR a.doc_id < b.doc_id)"
    )
    size_filter = expr("(a.size > b.room OR b.size > a.room) IS NOT TRUE")
    hamming_terms = [
        f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(_SKETCH_WORDS)
    ]
    min_distance = expr(f"greatest({' + '.join(hamming_terms)}, abs(a.size - b.size))")
    sketch_filter = _meets_threshold(scheme, expr("a.size + b.size"), min_distance)
    pairs = replicated.join(
        salted, same_block & needs_comparison & size_filter & sketch_filter
    )
    return pairs.selectExpr("b.doc_id", "a.doc_id AS other").distinct()


def _rare_signatures(sets: DataFrame, known: DataFrame, store: Store) -> DataFrame:
    """Select each set's rarer cross-component signatures, with the ``largest`` component of each.

    A similar pair shares at least ``least_shared`` signatures that span multiple components, so
    each set can safely drop its ``least_shared - 1`` most frequent ones.
    """
    weights = store(known.groupBy("component").agg(count("*").alias("weight")))
    labelled = skew_aware_join(
        sets, known.toDF("doc_id", "component"), "doc_id", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
    labelled = skew_aware_join(labelled, weights, "component", "left").fillna(
        0, "weight"
    )
    bands = posexplode(array(*(f"signatures_{step}" for step in BAND_STEPS)))
    postings = labelled.select("*", bands.alias("step", "signatures")).selectExpr(
        "doc_id",
        "component",
        "weight",
        "step",
        "least_shared[step] AS least_shared",
        "explode(signatures) AS signature",
    )
    frequency_window = Window.partitionBy("doc_id", "step").orderBy(
        desc("holders"), "signature"
    )
    rare = _cross_component_signatures(postings, store).withColumn(
        "place", row_number().over(frequency_window)
    )
    rare = rare.where("place >= least_shared").drop(
        "step", "least_shared", "holders", "place"
    )
    return _deduplicate_signatures(store(rare), store)


def _cross_component_signatures(postings: DataFrame, store: Store) -> DataFrame:
    """Keep signatures that span components, flagging rows in the ``largest`` one as ``settled``."""
    precedence = shiftleft("weight", 24) + shiftrightunsigned(xxhash64("component"), 40)
    signature_stats = postings.groupBy("signature").agg(
        count("*").alias("holders"),
        max_by("component", precedence).alias("largest"),
        (F.min("component") < F.max("component")).alias("contested"),
    )
    postings = skew_aware_join(
        postings,
        store(signature_stats.where("contested").drop("contested")),
        "signature",
    )
    return postings.withColumn("settled", expr("component = largest"))


def _assign_blocking_keys(
    rare: DataFrame, sets: DataFrame, scheme: PartEnum, store: Store
) -> DataFrame:
    """Return a row per set and blocking key (``signature``), with its max match size (``room``).

    Near-duplicates share hundreds of signatures, each occurring in slightly different sets.
    Signatures with the same largest component are merged into one key, so their sets are paired
    only once. Blocks with few sets from outside that component yield only a few pairs per set.
    All other blocks are pruned by prefix filtering first.
    """
    member_columns = ["doc_id", "component", "weight"]
    block_members = store(
        rare.selectExpr(*member_columns, "settled", "largest AS signature").distinct()
    )
    counts = count("*").alias("holders"), count_if(~col("settled")).alias("visitors")
    block_members = skew_aware_join(
        block_members,
        store(block_members.groupBy("signature").agg(*counts)),
        "signature",
    )

    sparse_blocks = block_members.where(col("visitors").between(1, _FEW_VISITORS))
    sparse_blocks = sparse_blocks.selectExpr(
        *member_columns, "signature", "settled", "holders", "bigint(NULL) AS room"
    )
    dense_members = block_members.where(col("visitors") > _FEW_VISITORS).select(
        *member_columns
    )
    if dense_members.isEmpty():
        return sparse_blocks
    dense_sets = skew_aware_join(
        sets.select("doc_id", "size", "shingles"),
        store(dense_members.distinct()),
        "doc_id",
    )
    return sparse_blocks.union(
        _apply_prefix_filter(dense_sets, scheme, store).select(sparse_blocks.columns)
    )


def _apply_prefix_filter(sets: DataFrame, scheme: PartEnum, store: Store) -> DataFrame:
    """Key each set by every shingle that could be the rarest one it shares with a match.

    The pair then shares no rarer shingle, which gives an upper bound on the size of the match
    (``room``). A row is dropped if no set on the other side of the join is that small. Texts that
    overlap heavily but have too much unique content are therefore never paired.
    """
    numerator, denominator = scheme.threshold.as_integer_ratio()
    postings = sets.withColumn("shingle", explode("shingles")).drop("shingles")
    shared_shingles = store(postings.groupBy("shingle").count().where("count > 1"))
    # Rarer shingles sort first, so deduplication keeps the one with the largest size bound.
    rarity_key = expr(
        "shiftleft(floor(log2(count)), 57) | shiftrightunsigned(shingle, 7)"
    )
    postings = skew_aware_join(postings, shared_shingles, "shingle").withColumn(
        "signature", rarity_key
    )
    max_overlap = count("*").over(
        Window.partitionBy("doc_id").orderBy(desc("signature"))
    )
    postings = postings.drop("shingle", "count").withColumn("shared", max_overlap)
    postings = postings.where(f"shared * {denominator} >= size * {numerator}")
    postings = postings.withColumn(
        "room", expr(f"shared * {numerator + denominator} div {numerator} - size")
    )
    postings = _cross_component_signatures(store(postings.drop("shared")), store)

    size_bounds = postings.groupBy("signature").agg(
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
        expr("min(size) FILTER (WHERE NOT settled) AS least_visitor_size"),
        expr("max(room) FILTER (WHERE NOT settled) AS most_visitor_room"),
    )
    postings = skew_aware_join(postings, store(size_bounds), "signature")
    postings = postings.where("room >= IF(settled, least_visitor_size, least_size)")
    postings = postings.where("size <= IF(settled, most_visitor_room, most_room)")
    return _deduplicate_signatures(postings, store)


def _deduplicate_signatures(postings: DataFrame, store: Store) -> DataFrame:
    """Keep one signature per distinct posting list, since identical lists yield the same pairs.

    Long overlapping texts share hundreds of signatures. Posting lists are compared by digest.
    """
    digest_parts = (
        bit_xor(xxhash64(lit(seed), "doc_id", "settled")) for seed in range(2)
    )
    digests = postings.groupBy("signature").agg(
        array(*digest_parts).alias("digest"), expr("count(*) n")
    )
    representatives = (
        digests.where("n > 1")
        .groupBy("digest")
        .agg(F.min("signature").alias("signature"))
    )
    return skew_aware_join(
        postings, store(representatives.select("signature")), "signature", "left_semi"
    )


def _similar(pairs: DataFrame, sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Keep the (``doc_id``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""
    shingles = sets.select("doc_id", "shingles")
    left_shingles = skew_aware_join(
        shingles, pairs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    right_shingles = shingles.toDF("other", "theirs")
    right_shingles = skew_aware_join(
        right_shingles, pairs.select("other").distinct(), "other", "left_semi"
    )
    total = size("shingles").cast("long") + size("theirs")
    distance = total - 2 * size(array_intersect("shingles", "theirs"))
    joined = pairs.join(right_shingles, "other").join(left_shingles, "doc_id")
    return joined.where(_meets_threshold(scheme, total, distance)).select(
        "doc_id", "other"
    )


def _meets_threshold(scheme: PartEnum, total: Column, distance: Column) -> Column:
    """Check the Jaccard threshold given two sets' ``total`` size and Hamming ``distance``."""
    numerator, denominator = scheme.threshold.as_integer_ratio()
    return distance * (denominator + numerator) <= total * (denominator - numerator)
