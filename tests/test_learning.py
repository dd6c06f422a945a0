"""Tests for training, boosting and hyperparameter tuning on small separable datasets."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql.functions import col, expr, floor, lit

from assetlife import DRIVE, VEHICLE
from assetlife.learning import tuning
from assetlife.learning.boosting import OrdinalBoostedTrees
from assetlife.learning.linear import logistic_coefficients
from assetlife.learning.training import (
    build_pipeline,
    predict_with_decisions,
    get_feature_encoder,
    predict,
    random_forest,
    materialize_samples,
    train,
)
from assetlife.operators.columns import FOLD, feature_columns
from assetlife.settings import TRAINING_PARTITIONS
from tests.helpers import assert_same_rows, configured, collect_rows


@pytest.fixture(scope="module")
def samples(spark):
    """Return 90 samples whose classes (0 to 2) are separable by ``wear`` alone."""
    df = spark.range(90).selectExpr(
        "id AS seq",
        "int(id % 3) AS label",
        f"int(id / 30) AS {FOLD}",
        "id % 3 * 10 + id / 100 AS wear",
        "IF(id % 7 = 0, double('nan'), hash(id)) AS noise",
        "nullif(string(id % 4), '0') AS kind",
    )
    return materialize_samples(df, DRIVE)


@pytest.mark.parametrize(
    "make", [lambda: random_forest(20), lambda: OrdinalBoostedTrees(maxIter=2)]
)
@pytest.mark.parametrize("classes", [(0, 1, 2), (0, 2), (0,), (2,)])
def test_classifiers_fit_subsets_of_separable_classes(samples, make, classes):
    subset_df = samples.filter(col("label").isin(*classes))
    predictions = predict(train(subset_df, DRIVE, make(), balanced=True), subset_df)
    assert set(collect_rows(predictions, "label", "prediction")) == {
        (label, label) for label in classes
    }


def test_boosted_trees_save_load_round_trip(samples, tmp_path):
    model = train(samples, DRIVE, OrdinalBoostedTrees(maxIter=2))
    model.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert_same_rows(predict(loaded, samples), predict(model, samples).collect())


def test_forest_is_independent_of_input_partitioning(samples):
    def fit_and_predict(df):
        noise_df = materialize_samples(df.drop("wear"), VEHICLE)
        return predict_with_decisions(
            train(noise_df, VEHICLE, random_forest(5)), noise_df, VEHICLE
        ).collect()

    expected = fit_and_predict(samples)
    assert_same_rows(fit_and_predict(samples.repartition(7)), expected)
    assert all(row.p3 == row.p4 == 0 for row in expected)


def test_forest_learns_rule_requiring_deep_trees(spark):
    columns = ["id AS seq", "int(id % 2) AS label", "string(id % 40) AS kind"]
    df = materialize_samples(spark.range(1600).selectExpr(*columns), DRIVE)

    def count_errors(forest) -> int:
        return (
            predict(train(df, DRIVE, forest), df).filter("label <> prediction").count()
        )

    assert (
        count_errors(random_forest(1))
        == 0
        < count_errors(random_forest(1, max_depth=8))
    )


def test_training_partitions_use_default_parallelism_unless_configured(spark, samples):
    assert samples.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    with configured(spark, {TRAINING_PARTITIONS.key: "3"}):
        assert materialize_samples(samples, DRIVE).rdd.getNumPartitions() == 3


def test_columns_named_weight_fold_and_action_are_features(samples):
    renamed = samples.withColumnsRenamed(
        {"wear": "weight", "noise": "fold", "kind": "action"}
    )
    renamed = renamed.withColumn("weight", floor("weight"))
    result = tuning.search(renamed, DRIVE, [DecisionTreeClassifier()])
    assert all(score.total_cost == 0 for score in result.scores)
    for model in (
        result.model,
        train(renamed, DRIVE, DecisionTreeClassifier(), balanced=True),
    ):
        assert set(get_feature_encoder(model).sources) == {"weight", "fold", "action"}
        assert predict(model, renamed).filter("label <> prediction").isEmpty()


def test_empty_training_set_raises(samples):
    with pytest.raises(ValueError, match="no drive samples"):
        materialize_samples(samples.limit(0), DRIVE)


def test_logistic_intercepts_equal_log_odds_without_features(samples):
    null_feature_df = samples.withColumns(
        {"wear": lit(None), "label": expr("IF(seq < 30, 1, 4)")}
    )
    result = logistic_coefficients(null_feature_df, VEHICLE, ["wear"], 0.005)
    intercepts = dict(collect_rows(result, "label", "coefficient"))
    assert result.count() == 2 and intercepts[4] - intercepts[1] == pytest.approx(
        math.log(2)
    )


def test_single_class_yields_zero_coefficients(samples):
    result = logistic_coefficients(
        samples.filter("label = 2"), VEHICLE, ["wear"], 0.005
    )
    assert_same_rows(result, [(2, "intercept", 0), (2, "wear", 0)])


def test_search_selects_lowest_cost_and_breaks_ties_by_order(samples):
    candidates = [DecisionTreeClassifier(maxDepth=depth) for depth in (0, 2, 3)]
    binned_df = samples.withColumn("wear", floor("wear"))
    result = tuning.search(binned_df, DRIVE, candidates)
    assert [score.total_cost for score in result.scores] == [190] * 3 + [0] * 6
    assert result.best == 1 and result.model.stages[-1].getMaxDepth() == 2
    assert [(score.held_out, score.baseline_cost) for score in result.scores] == [
        (30, 190)
    ] * 9


def test_held_out_fold_is_excluded_from_training(samples):
    class_per_fold = samples.withColumn(FOLD, col("label"))
    scores = tuning.search(class_per_fold, DRIVE, [DecisionTreeClassifier()]).scores
    assert all(score.total_cost >= score.held_out for score in scores)


def test_single_fold_falls_back_to_baseline_score(samples):
    [score] = tuning.search(
        samples.filter(col(FOLD) == 1), DRIVE, [random_forest(2)]
    ).scores
    assert score == (0, 1, 30, 190, 190)


def test_param_sampling_is_deterministic_and_without_replacement():
    search_space = {"trees": range(3), "depth": range(2)}
    sampled = tuning.draw(search_space, 6, seed=1)
    assert sampled == tuning.draw(search_space, 6, seed=1)
    assert sorted(map(str, sampled)) == sorted(
        map(str, tuning.build_param_grid(search_space))
    )
    with pytest.raises(ValueError, match="fewer"):
        tuning.draw(search_space, 7)


def test_pipeline_and_cost_evaluator_work_with_mllib_cross_validator(samples):
    tree = DecisionTreeClassifier()
    validator = CrossValidator(
        estimator=build_pipeline(tree, " Drive", feature_columns(samples, DRIVE)),
        estimatorParamMaps=ParamGridBuilder().addGrid(tree.maxDepth, [0, 2]).build(),
        evaluator=tuning.CostEvaluator("drive"),
        numFolds=2,
        seed=0,
    )
    assert validator.fit(samples).bestModel.stages[-1].getMaxDepth() == 2
