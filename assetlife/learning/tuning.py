"""Model selection and hyperparameter tuning by cross-validated cost."""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from assetlife.concurrency import map_concurrently
from assetlife.fleets import Fleet, get_fleet
from assetlife.functions.values import column
from assetlife.learning.features import FEATURES, FeatureEncoder
from assetlife.learning.params import Persistable, declare_param
from assetlife.learning.training import predict, train
from assetlife.operators.columns import FOLD, feature_columns
from assetlife.operators.frames import union_all
from assetlife.operators.metrics import add_cost, predict_constant, total_cost
from assetlife.workspace import limit_codegen_method_size, materialize

Hyperparameters = dict[str, object]


class FoldScore(NamedTuple):
    """The costs of one candidate, by index, on the ``held_out`` samples of one fold."""

    candidate: int
    fold: int
    held_out: int
    total_cost: int
    baseline_cost: int


@dataclass(frozen=True)
class SearchResult:
    """Cross-validation results, the ``best`` candidate's index and its refitted ``model``."""

    predictions: DataFrame
    scores: list[FoldScore]
    best: int
    model: PipelineModel


class CostEvaluator(Evaluator, Persistable):
    """Evaluates the total cost of predictions, for use with MLlib's ``CrossValidator``."""

    costs = declare_param("costs", "the cost matrix, whose rows are true classes")

    def __init__(self, fleet: str | Fleet | None = None) -> None:
        super().__init__()
        if fleet is not None:
            self._set(costs=get_fleet(fleet).costs)

    def _evaluate(self, dataset: DataFrame) -> float:
        return float(total_cost(dataset, self.getOrDefault(self.costs)))

    def isLargerBetter(self) -> bool:
        return False


def build_param_grid(options: Mapping[str, Sequence]) -> list[Hyperparameters]:
    """Return every hyperparameter combination, with the last option varying fastest."""
    return [
        dict(zip(options, values)) for values in itertools.product(*options.values())
    ]


def draw(
    options: Mapping[str, Sequence], count: int, seed: int = 0
) -> list[Hyperparameters]:
    """Sample ``count`` distinct hyperparameter combinations, deterministically for a given seed."""
    if count > math.prod(len(set(values)) for values in options.values()):
        raise ValueError(f"the options have fewer than {count} combinations")
    rng = random.Random(seed)
    sampled: list[Hyperparameters] = []
    while len(sampled) < count:
        params = {name: rng.choice(values) for name, values in options.items()}
        if params not in sampled:
            sampled.append(params)
    return sampled


def search(
    samples: DataFrame, fleet: Fleet, candidates: Sequence[Estimator]
) -> SearchResult:
    """Cross-validate the candidates and refit the lowest-cost one on all samples.

    Ties go to the first candidate. The samples need a ``FOLD`` column and should come from
    ``materialize_samples``.
    """
    predictions = predict_out_of_fold(samples, fleet, candidates)
    agg_exprs = F.count("cost"), F.sum("cost"), F.sum("baseline_cost")
    per_fold = predictions.groupBy("candidate", FOLD).agg(*agg_exprs)
    scores = sorted(FoldScore(*row) for row in per_fold.collect())
    costs = [0] * len(candidates)
    for fold_score in scores:
        costs[fold_score.candidate] += fold_score.total_cost
    best_idx = costs.index(min(costs))
    return SearchResult(
        predictions, scores, best_idx, train(samples, fleet, candidates[best_idx])
    )


def predict_out_of_fold(
    samples: DataFrame, fleet: Fleet, candidates: Sequence[Estimator]
) -> DataFrame:
    """Return the out-of-fold ``prediction`` for each sample and ``candidate`` index.

    Preprocessing is fitted on the training folds only and shared by all candidates. With a single
    fold there is no training data, so the baseline prediction is used. Each row also has the
    sample's keys, ``FOLD`` and ``label``, and the ``cost`` and ``baseline_cost``.
    """
    spark = samples.sparkSession
    folds = sorted(
        fold for (fold,) in samples.select(FOLD).dropna().distinct().collect()
    )
    encoder = FeatureEncoder.for_fleet(fleet, feature_columns(samples, fleet))
    keys = [name for name in (fleet.asset, *fleet.order) if name in samples.columns]
    base_cols = [column(name) for name in (*keys, FOLD, "label")]

    def encode_fold(fold: int) -> DataFrame:
        encoder_model = encoder.fit(samples.filter(col(FOLD) != fold))
        return materialize(
            encoder_model.transform(samples).select(*base_cols, FEATURES)
        )

    trainable_folds = folds if len(folds) > 1 else []
    with limit_codegen_method_size(spark):
        encoded = dict(
            zip(trainable_folds, map_concurrently(spark, encode_fold, trainable_folds))
        )

    def run_trial(trial: tuple[int, int]) -> DataFrame:
        candidate, fold = trial
        is_held_out = col(FOLD) == fold
        predictions = predict_constant(samples.filter(is_held_out))
        if fold in encoded:
            model = candidates[candidate].copy().fit(encoded[fold].filter(~is_held_out))
            predictions = predict(model, encoded[fold].filter(is_held_out))
        result = predictions.select(
            lit(candidate).alias("candidate"), *base_cols, "prediction"
        )
        return materialize(result)

    trials = itertools.product(range(len(candidates)), folds)
    with limit_codegen_method_size(spark):
        return add_cost(union_all(map_concurrently(spark, run_trial, trials)), fleet)
