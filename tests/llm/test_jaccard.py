from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from assetlife.llm import jaccard
from assetlife.llm.components import connected_components
from assetlife.llm.jaccard import (
    _deduplicate_signatures,
    drop_near_duplicates,
    jaccard_components,
)
from assetlife.llm.partenum import BAND_STEPS, PartEnum
from assetlife.llm.tables import scratch_tables
from tests.helpers import assert_same_rows, configured, table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    edited,
    min_component_ids,
    add_conflicting_columns,
    words,
)


def brute_force(texts: list[str | None], percent: int = 80) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - 4, bool(tokens)))
        shingle_sets.append({tuple(tokens[start : start + 5]) for start in starts})
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            min_component_ids(len(shingle_sets), edges),
        )
    )


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate texts of varying length with chained variants above and below the threshold."""
    rng, texts = random.Random(seed), []
    boilerplate = words(rng, 25)
    for size in [*range(1, 30), 40, 60, 90, 130, 200, 400]:
        variants = [words(rng, size)]
        for _ in range(8):
            parent = rng.choice(variants)
            extended = parent + words(rng, rng.randrange(size // 3 + 2))
            variants.append(rng.choice([extended, edited(rng, parent, 1 + size // 60)]))
        texts += [*variants, boilerplate + words(rng, size % 9)]
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    "percent, parts, left_out", [(80, 3, 1), (80, 5, 2), (50, 3, 1), (95, 4, 1)]
)
def test_sets_at_threshold_share_minimum_signature_count(percent, parts, left_out):
    scheme = PartEnum(Fraction(percent, 100), parts, left_out)
    rng = np.random.default_rng(0)
    for union_size in range(100 // (100 - percent), 400):
        hamming_distance = union_size * (100 - percent) // 100
        num_left_only = rng.choice(
            [0, hamming_distance // 2, rng.integers(hamming_distance + 1)]
        )
        elements = rng.integers(1 << 64, size=union_size, dtype=np.uint64)
        signatures = [
            [
                (
                    set(scheme.sign(subset, np.array([0, len(subset)]), step)[0]),
                    step,
                    len(subset),
                )
                for step in BAND_STEPS
            ]
            for subset in (
                elements[: union_size - hamming_distance + num_left_only],
                elements[num_left_only:],
            )
        ]
        assert any(
            all(
                len(a[0] & b[0]) >= scheme.least_shared(np.array([n]), s)[0]
                for _, s, n in (a, b)
            )
            for a in signatures[0]
            for b in signatures[1]
        )


@pytest.mark.parametrize("percent", [80, 60])
def test_components_match_brute_force(spark, percent):
    texts = make_near_duplicate_texts(percent)
    result_df = jaccard_components(documents(spark, texts), percent / 100)
    assert_same_rows(result_df, brute_force(texts, percent))


def test_handles_large_clusters_and_edge_case_texts_with_shuffle_joins(
    spark, as_if_large
):
    rng = random.Random(3)
    original = words(rng, 80)
    long_doc = words(rng, 50_000)
    texts = [edited(rng, original, rng.randrange(4)) for _ in range(300)]
    texts = [
        " ".join(text)
        for text in [*texts, long_doc, edited(rng, long_doc, 50), long_doc[:30_000]]
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "A\tb",
        "a  B ",
        "É",
        "é",
        "a b",
        "x " * 9,
        "x " * 90,
    ]
    assert_same_rows(jaccard_components(documents(spark, texts)), brute_force(texts))


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        (-5, "a b"),
        (-5, "a b"),
        (1 << 62, "A B"),
        (2, None),
        (3, None),
        (None, "a b"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "component_id", "size", "own", "row"
    )
    docs_df = docs_df.selectExpr("*", "map('a', 1) AS `a.map`")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "own"),
        [(doc_id, "own own") for doc_id in (-5, 2, 3)],
    )
    assert jaccard_components(docs_df.limit(0)).collect() == []


def test_long_path_across_partitions_forms_one_component(spark):
    path = random.Random(0).sample(range(200), 200)
    edges_df = table(
        spark, [*zip(path, path[1:]), (300, 301), (302, 302)], "a long, b long"
    )
    no_coalesce_config = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, no_coalesce_config), scratch_tables(spark) as store:
        components = connected_components(edges_df, store).collect()
    assert_same_rows(components, [*((node, 0) for node in range(1, 200)), (301, 300)])


def test_deduplicates_signatures_with_identical_posting_lists(spark):
    posting_lists = dict.fromkeys(range(100), (1, 2)) | {
        100: (1, 2, 3),
        101: (2, 3),
        102: (4,),
    }
    rows = [
        (signature, doc_id, False)
        for signature, ids in posting_lists.items()
        for doc_id in ids
    ]
    signatures_df = table(spark, rows, "signature long, doc_id long, settled boolean")
    with scratch_tables(spark) as store:
        deduplicated_df = _deduplicate_signatures(signatures_df, store)
        assert_same_rows(
            deduplicated_df, [row for row in rows if row[0] in (0, 100, 101)]
        )


def test_avoids_all_pairs_comparison_for_cluster_just_below_threshold(
    spark, monkeypatch
):
    boilerplate = " ".join(words(random.Random(5), 180))
    pair_counts = []
    original_similar = jaccard._similar
    texts = [
        " ".join([boilerplate, *(f"own{doc_id}x{i}" for i in range(23))])
        for doc_id in range(150)
    ]

    def similar_spy(pairs, sets, scheme):
        pair_counts.append(pairs.count())
        return original_similar(pairs, sets, scheme)

    monkeypatch.setattr(jaccard, "_similar", similar_spy)
    assert_same_rows(jaccard_components(documents(spark, texts)), brute_force(texts))
    assert sum(pair_counts) <= len(texts)


def test_candidate_pruning_keeps_all_similar_cross_component_pairs(spark):
    rng = random.Random(6)
    scheme = PartEnum(Fraction(4, 5))
    originals = [words(rng, size) for size in (30, 60, 120)]
    texts = [edited(rng, rng.choice(originals), rng.randrange(4)) for _ in range(240)]
    texts = sorted({" ".join(text[rng.randrange(8) :]) for text in texts})
    docs_df = documents(spark, texts).selectExpr("doc_id", "text", "0D AS own")
    with scratch_tables(spark) as store:
        summary_df = jaccard._summarise_sets(docs_df, scheme, 5)
        sets_df = store(
            jaccard._compute_set_features(
                docs_df.join(store(summary_df), "doc_id"), scheme, 5
            )
        )
        component_ids = [
            min(doc_id, doc_id % 7 or doc_id) for doc_id in range(len(texts))
        ]
        edges = [edge for edge in enumerate(component_ids) if edge[0] != edge[1]]
        components_df = table(spark, edges, "node long, component long")
        candidate_pairs = set(
            map(
                frozenset,
                jaccard._cross_component_candidates(
                    sets_df, components_df, scheme, store
                ).collect(),
            )
        )
        shingles = {row.doc_id: set(row.shingles) for row in sets_df.collect()}
    similar_pairs = {
        frozenset((i, j))
        for (i, a), (j, b) in combinations(shingles.items(), 2)
        if component_ids[i] != component_ids[j] and 5 * len(a & b) >= 4 * len(a | b)
    }
    assert len(similar_pairs) > 100 and similar_pairs <= candidate_pairs
