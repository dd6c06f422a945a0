from __future__ import annotations

import random

import numpy as np
import pytest
from assetlife.llm.quality import (
    CoTrainingConfig,
    fit_logistic,
    filter_by_quality,
    score_quality,
)
from tests.helpers import assert_same_rows, collect_rows, table
from tests.llm.corpora import add_conflicting_columns, words

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, quality int"


def test_fit_logistic_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((5000, 2))
    targets = rng.random(5000) < 1 / (1 + np.exp(-(features @ [2, -1] + 0.5)))
    assert fit_logistic(features, targets, 0.01) == pytest.approx(
        [2, -1, 0.5], abs=0.15
    )


def test_co_training_generalizes_to_unlabelled_noise_pattern(spark):
    # Synthetic noise: the labelled pattern appends "###" to each word, the unlabelled one "@@@".
    rng, suffixes = random.Random(0), ["", "###", "@@@"]
    texts = [
        " ".join(word + suffixes[n % 3] for word in words(rng, 80)) for n in range(240)
    ]
    corpus = table(
        spark, [(n, text, "web") for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    ).coalesce(1)
    labels_df = table(
        spark, [(n, 1 - n % 3) for n in range(60) if n % 3 < 2], LABELS_SCHEMA
    )

    def score_unlabelled_noise(exchanges: int) -> float:
        scores_df = score_quality(
            corpus, labels_df, CoTrainingConfig(exchanges=exchanges)
        )
        return np.mean(
            collect_rows(scores_df.filter("doc_id % 3 = 2"), "content_score")
        )

    assert score_unlabelled_noise(1) < 0.1 < 0.3 < score_unlabelled_noise(0)


def test_filter_handles_edge_case_rows_invalid_labels_and_conflicting_columns(
    spark, as_if_large
):
    # Synthetic low-quality documents have "!!" after each word.
    rng = random.Random(1)
    rows = [
        (n, ("!! " if n % 2 else " ").join(words(rng, 60)), None) for n in range(30)
    ]
    rows += [rows[0], (40, None, "a"), (41, " \n", "a"), (None, rows[0][1], "a")]
    rows.append((43, "!! ".join(words(rng, 100_000)), "a"))
    df = add_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "label", "score", "blank", "content"
    )
    labels = [(n, 1 - n % 2) for n in range(20)] + [
        (0, 0),
        (21, None),
        (22, 7),
        (40, 1),
        (None, 0),
    ]
    filtered_df = filter_by_quality(
        df, table(spark, labels, LABELS_SCHEMA), CoTrainingConfig(exchanges=1)
    )
    assert filtered_df.columns == df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, *range(0, 30, 2)]


def test_single_class_labels_give_neutral_score_and_keep_non_empty_texts(spark):
    df = table(spark, [(1, "a", "x"), (2, "", "x")], DOCUMENTS_SCHEMA)
    labels_df = table(spark, [(1, 0)], LABELS_SCHEMA)
    scores_df = score_quality(df, labels_df).select("doc_id", "score", "kept")
    assert_same_rows(scores_df, [(1, 0.5, True), (2, 0.0, False)])
    assert score_quality(df.limit(0), labels_df.limit(0)).collect() == []
