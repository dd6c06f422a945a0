"""Tests for distributed boosting: probability parity with MLlib, pass count and cache cleanup."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, expr

from assetlife.learning import ensembles
from assetlife.learning.boosting import BoostedEnsemblesModel, OrdinalBoostedTrees
from assetlife.settings import BOOSTED_SAMPLES
from tests.helpers import configured

MODEL_PARAMS = {"maxIter": 3, "maxDepth": 3, "weightCol": "weight"}


@pytest.fixture(scope="module")
def samples(spark):
    """Return noisy classes 0, 2 and 4 with low-cardinality features, so binning is lossless."""
    sizes = {"a": 20, "b": 7, "c": 2, "d": 30, "e": 3}
    features = [
        f"double(pmod(hash(id, '{name}'), {size})) AS {name}"
        for name, size in sizes.items()
    ]
    label = expr("2 * least(int((a + b * c * 2 + d / 3 + pmod(hash(id), 15)) / 16), 2)")
    extra_columns = {
        "features": array_to_vector(array(*sizes)),
        "weight": expr("1 + id % 4"),
    }
    df = spark.range(0, 3000, 1, 2).selectExpr("id", *features)
    return df.withColumns({**extra_columns, "label": label})


@pytest.fixture(scope="module")
def model(samples):
    return fit_distributed(samples)


def fit_distributed(samples, **overrides):
    with configured(samples.sparkSession, {BOOSTED_SAMPLES.key: "0"}):
        return OrdinalBoostedTrees(**MODEL_PARAMS | overrides).fit(samples)


def chances(model, df) -> np.ndarray:
    predictions = sorted(PipelineModel(model.stages[:-1]).transform(df).collect())
    return np.array([[*row["_at_least_2"], *row["_at_least_4"]] for row in predictions])


def test_distributed_probabilities_match_mllib(samples, model):
    mllib_model = OrdinalBoostedTrees(**MODEL_PARAMS).fit(samples)
    assert isinstance(model.stages[0], BoostedEnsemblesModel)
    assert not isinstance(mllib_model.stages[0], BoostedEnsemblesModel)
    assert np.abs(chances(model, samples) - chances(mllib_model, samples)).max() < 1e-6


def test_ensembles_share_one_pass_per_tree_level_and_unpersist_rdds(
    samples, monkeypatch
):
    passes = []
    cached = []
    reduce = RDD.treeReduce
    persist = RDD.persist
    monkeypatch.setattr(
        RDD, "treeReduce", lambda *args: passes.append(1) or reduce(*args)
    )
    monkeypatch.setattr(
        RDD, "persist", lambda *args: cached.append(args[0]) or persist(*args)
    )
    fit_distributed(samples, maxIter=2)
    assert len(passes) == 2 * 3
    assert cached and not any(rdd.is_cached for rdd in cached)


def test_model_is_independent_of_task_size_pass_size_and_checkpointing(
    samples, model, monkeypatch
):
    for name in ("_TASK_SAMPLES", "_PASS_CELLS", "_CHECKPOINT_STEPS"):
        monkeypatch.setattr(ensembles, name, 1)
    assert (chances(fit_distributed(samples), samples) == chances(model, samples)).all()


def test_distributed_model_save_load_round_trip(samples, model, tmp_path):
    model.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert (chances(loaded, samples) == chances(model, samples)).all()
    assert {row.prediction for row in loaded.transform(samples).collect()} == {0, 2, 4}


@pytest.mark.parametrize(
    "settings", [{"maxIter": 0}, {"maxDepth": -1}, {"stepSize": 0.0}]
)
def test_rejects_invalid_hyperparameters(samples, settings):
    with pytest.raises(ValueError, match="boosting needs"):
        fit_distributed(samples, **settings)
