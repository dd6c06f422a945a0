"""Semi-supervised document quality classifier using co-training (Blum and Mitchell, 1998).

One logistic regression is trained on content features and another on metadata features. In each
round, both score all unlabelled documents, and each adds a sample of its high-confidence
predictions to the other's training set as pseudo-labels. Finally, each view is calibrated on
held-out ground-truth labels, and their log-odds are combined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    exp,
    lit,
    pmod,
    when,
    xxhash64,
)

from assetlife.functions.values import column
from assetlife.llm import quality_views
from assetlife.llm.batches import binary_array, text_bytes, text_chunks
from assetlife.llm.ranking import sample_rows
from assetlife.llm.tables import (
    Store,
    select_id_and_text,
    deduplicate_by_key,
    scratch_tables,
)
from assetlife.operators.frames import require_columns
from assetlife.operators.joins import skew_aware_join
from assetlife.workspace import materialize

VIEWS = ("content", "metadata")

_VIEW_DIMENSIONS = {
    "content": quality_views.CONTENT_FEATURES,
    "metadata": quality_views.METADATA_FEATURES,
}
_L2_PENALTY = 0.02
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class CoTrainingConfig:
    """Configuration for the co-training classifier.

    Attributes:
        categories: Categorical metadata columns. Columns missing from the input are skipped.
        max_labelled: Maximum number of labelled documents sampled for training.
        exchanges: Number of rounds in which the views exchange pseudo-labels.
        per_exchange: Maximum pseudo-labels per view and round, sampled from confident predictions.
        confidence: Minimum predicted class probability for a pseudo-label.
    """

    categories: Sequence[str] = ("source", "lang")
    max_labelled: int = 20_000
    exchanges: int = 3
    per_exchange: int = 1000
    confidence: float = 0.95
    seed: int = 0


@dataclass(frozen=True)
class _TrainingSet:
    """Training features and labels for one view."""

    features: np.ndarray
    labels: np.ndarray

    def __add__(self, other: _TrainingSet) -> _TrainingSet:
        features = np.concatenate([self.features, other.features])
        return _TrainingSet(features, np.concatenate([self.labels, other.labels]))

    def fit(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        return fit_logistic(self.features[rows], self.labels[rows], _L2_PENALTY)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Train on the ``labels`` whose ``quality`` is 1 or 0, then score every document.

    Null or blank texts score 0. Other label values and labels for unknown or blank documents are
    ignored; conflicting labels resolve to the maximum. If either class has no labels, no model is
    trained and all non-blank texts score 0.5. The output is deduplicated to one row per non-null
    ``doc_id``. Null is treated as its own category, other columns are ignored, and empty input
    returns no rows.

    Returns:
        ``doc_id``; the calibrated probabilities of good quality ``content_score``,
        ``metadata_score`` and the combined ``score``; and ``kept``, true when ``score >= 0.5``.
    """
    require_columns(labels, ["doc_id", "quality"])
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("quality").try_cast("double")
    )
    valid_labels = (
        valid_labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("label"))
    )
    with scratch_tables(documents.sparkSession) as store:
        features = store(_extract_features(documents, config.categories))
        weights, prior_log_odds = _co_train(
            features.filter("NOT blank"), store(valid_labels), config, store
        )
        log_odds_cols = {f"{view}_score": col(view) for view in VIEWS}
        log_odds_cols["score"] = col("content") + col("metadata") - prior_log_odds
        score_cols = [
            when(col("blank"), 0.0).otherwise(1 / (1 + exp(-log_odds))).alias(name)
            for name, log_odds in log_odds_cols.items()
        ]
        scored = _score_views(features, weights).select("doc_id", *score_cols)
        return materialize(scored.withColumn("kept", col("score") >= 0.5))


def filter_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return the document rows that ``score_quality`` marks as ``kept``, with all columns."""
    accepted_ids = (
        score_quality(documents, labels, config).filter("kept").select("doc_id")
    )
    return skew_aware_join(documents, accepted_ids, "doc_id", "left_semi")


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method and return the weights, intercept last."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])

    def loss(candidate: np.ndarray) -> float:
        log_odds = design @ candidate
        return (
            np.logaddexp(0, log_odds) - targets * log_odds
        ).sum() + penalty * candidate @ candidate / 2

    while True:
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probabilities - targets) + penalty * weights
        scaled = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(weights)), gradient
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if gradient @ step < 1e-4:
            return weights


def _extract_features(documents: DataFrame, category_cols: Sequence[str]) -> DataFrame:
    """Extract each document's content and metadata features as packed float16 vectors."""
    buckets = [
        pmod(
            xxhash64(lit(name), column(name).cast("string")),
            quality_views.CATEGORY_BUCKETS,
        )
        for name in category_cols
        if name in documents.columns
    ]
    buckets = array(*buckets).cast("array<long>").alias("categories")
    unique_docs = deduplicate_by_key(select_id_and_text(documents, buckets), "doc_id")
    unique_docs = unique_docs.withColumn("blank", ~col("text").rlike(r"\S"))

    def compute_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            content = quality_views.extract_content_features(chunk["text"])
            metadata = quality_views.extract_metadata_features(
                chunk["text"], chunk["categories"]
            )
            feature_batch = chunk.select(["doc_id", "blank"])
            for view, features in zip(VIEWS, (content, metadata)):
                offsets = np.arange(len(features) + 1) * features.shape[1]
                packed = binary_array(features.astype(np.float16).ravel(), offsets)
                feature_batch = feature_batch.append_column(view, packed)
            yield feature_batch

    return unique_docs.mapInArrow(
        compute_features, "doc_id long, blank boolean, content binary, metadata binary"
    )


def _co_train(
    features: DataFrame, labels: DataFrame, config: CoTrainingConfig, store: Store
) -> tuple[dict[str, np.ndarray], float]:
    """Co-train both views and return their calibrated weights and the prior log-odds."""
    labelled = store(labels.join(features, "doc_id", "left_semi"))
    sampled = sample_rows(
        labelled, "doc_id", labelled.count(), config.max_labelled, config.seed
    )
    training_sets = _collect_training_sets(features, store(sampled))
    true_labels = training_sets["content"].labels
    if len(np.unique(true_labels)) < 2:
        return {view: np.zeros(_VIEW_DIMENSIONS[view] + 1) for view in VIEWS}, 0.0

    threshold = float(np.log(config.confidence / (1 - config.confidence)))
    labelled_ids = labels.select("doc_id")
    for round_idx in range(config.exchanges):
        log_odds = _score_views(
            features, {view: training_sets[view].fit() for view in VIEWS}
        )
        log_odds = store(log_odds.join(labelled_ids, "doc_id", "left_anti"))
        confident_counts = log_odds.agg(
            *(count_if(F.abs(view) >= threshold).alias(view) for view in VIEWS)
        ).first()
        for teacher, student in (VIEWS, VIEWS[::-1]):
            label = (col(teacher) > 0).cast("double").alias("label")
            candidates = log_odds.filter(F.abs(teacher) >= threshold).select(
                "doc_id", label
            )
            seed = config.seed + 2 * round_idx + VIEWS.index(teacher) + 1
            sampled = sample_rows(
                candidates,
                "doc_id",
                confident_counts[teacher],
                config.per_exchange,
                seed,
            )
            pseudo_labels = store(sampled)
            training_sets[student] += _collect_training_sets(features, pseudo_labels)[
                student
            ]
            labelled_ids = labelled_ids.union(pseudo_labels.select("doc_id"))

    prior_log_odds = float(np.log(true_labels.mean() / (1 - true_labels.mean())))
    return {
        view: _fit_calibrated_weights(training_sets[view], len(true_labels))
        for view in VIEWS
    }, prior_log_odds


def _fit_calibrated_weights(
    training_set: _TrainingSet, num_true_labels: int
) -> np.ndarray:
    """Fit a view's final weights and calibrate them with Platt scaling.

    Calibration uses out-of-fold predictions for the first ``num_true_labels`` rows.
    """
    true_labels = training_set.labels[:num_true_labels]
    folds = np.full(len(training_set.labels), -1)
    folds[np.argsort(true_labels, kind="stable")] = (
        np.arange(num_true_labels) % _CALIBRATION_FOLDS
    )
    held_out_log_odds = np.empty(len(folds))
    for fold in range(_CALIBRATION_FOLDS):
        in_fold = folds == fold
        held_out_log_odds[in_fold] = _predict_log_odds(
            training_set.features[in_fold], training_set.fit(~in_fold)
        )

    num_positive = true_labels.sum()
    num_negative = num_true_labels - true_labels.sum()
    targets = np.where(
        true_labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    slope, intercept = fit_logistic(
        held_out_log_odds[:num_true_labels], targets, _L2_PENALTY
    )
    weights = slope * training_set.fit()
    weights[-1] += intercept
    return weights


def _collect_training_sets(
    features: DataFrame, sampled_labels: DataFrame
) -> dict[str, _TrainingSet]:
    """Collect each view's features and labels to the driver for a bounded sample of documents."""
    table = (
        features.join(broadcast(sampled_labels), "doc_id").toArrow().sort_by("doc_id")
    )
    labels = table["label"].to_numpy()
    return {
        view: _TrainingSet(_unpack_features(table[view].combine_chunks(), view), labels)
        for view in VIEWS
    }


def _score_views(features: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """Replace each view's features with its predicted log-odds."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_odds = {
                view: _predict_log_odds(
                    _unpack_features(batch[view], view), weights[view]
                )
                for view in VIEWS
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "blank": batch["blank"], **log_odds}
            )

    return features.mapInArrow(
        score_batches, "doc_id long, blank boolean, content double, metadata double"
    )


def _predict_log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features @ weights[:-1] + weights[-1]


def _unpack_features(packed: pa.Array, view: str) -> np.ndarray:
    return text_bytes(packed)[0].view(np.float16).reshape(-1, _VIEW_DIMENSIONS[view])
