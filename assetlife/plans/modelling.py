"""End-to-end training and prediction pipeline over either fleet's readout histories."""

from __future__ import annotations

import contextlib
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assetlife.concurrency import map_concurrently, run_concurrently
from assetlife.fleets import DRIVE, RESULT_ASSET, VEHICLE, FailureFlag, Fleet
from assetlife.functions.values import column
from assetlife.learning.categorical import MAX_CATEGORIES
from assetlife.learning.recipes import HistoryFeatures, FeatureRecipe, split_recipe
from assetlife.learning.training import (
    DEFAULT_BINS,
    DEFAULT_DEPTH,
    describe_fit,
    predict,
    random_forest,
    materialize_samples,
    train,
)
from assetlife.operators import metrics
from assetlife.operators.datasets import join_side_tables, label_snapshot
from assetlife.operators.frames import union_tagged
from assetlife.operators.history import latest_readouts
from assetlife.operators.joins import join_within_split
from assetlife.operators.labels import (
    DEFAULT_HORIZON_DAYS,
    filter_failed_assets,
    horizon_samples,
)
from assetlife.operators.trends import DEFAULT_WINDOW
from assetlife.plans._shared import (
    SMALL_FOREST,
    columns_or_nulls,
    run_for_both_fleets,
    save_model_if_requested,
)
from assetlife.sources.exports import write_submission
from assetlife.sources.reports import write_reports
from assetlife.sources.schemas import TEST, TRAIN, VALIDATION
from assetlife.sources.stored import ModelStore
from assetlife.sources.tables import FleetTables
from assetlife.workspace import limit_codegen_method_size, materialize, output_folder

_RECIPES = {
    "plain": {"trends": False},
    "trends": {},
    "filled": {"window": 7, "forward_fill": True},
}


class FleetModel(NamedTuple):
    """Result of ``train_and_predict``.

    Attributes:
        model: Fitted pipeline containing the feature recipe, preprocessing and classifier.
        predictions: The keys, ``label`` and ``prediction`` of each training sample.
        scored: Training samples and any labelled validation assets, with features and
            ``prediction``.
    """

    model: PipelineModel
    predictions: DataFrame
    scored: DataFrame


def train_and_predict(
    spark: SparkSession,
    folder: str,
    fleet: str | Fleet,
    *,
    classifier: Estimator | None = None,
    recipe: FeatureRecipe = FeatureRecipe(),
    horizon_days: int | None = None,
    max_categories: int = MAX_CATEGORIES,
    output: str | None = None,
) -> FleetModel:
    """Fit a classifier (default: 50-tree random forest) on each training asset's latest snapshot.

    Features are derived by the recipe, then imputed, robust-scaled and encoded. The ``fit`` report
    counts samples, features and dropped columns. The ``scores`` report contains cost, accuracy and
    macro F1 for the training samples, and for the validation assets if ``folder`` has their labels.

    Args:
        fleet: A fleet profile, or the case-insensitive name of a built-in one.
        horizon_days: For a fleet with a failure flag, train instead on all readouts within this
            many days before a failure. Only these cover the classes between safe and failed.
        output: Directory for the model and reports. If set, the classifier must be ``MLWritable``.
    """
    tables = FleetTables(spark, folder, fleet)
    fleet = tables.fleet
    classifier = classifier or random_forest(SMALL_FOREST)
    if output and not isinstance(classifier, MLWritable):
        raise ValueError(
            f"{type(classifier).__name__} cannot be saved, so it takes no output"
        )

    feature_stage = recipe.fit(tables.readouts(TRAIN), fleet)
    samples = materialize_samples(
        _training_samples(tables, feature_stage, horizon_days), fleet
    )
    classifier_pipeline = train(
        samples, fleet, classifier, max_categories=max_categories
    )
    model = PipelineModel([feature_stage, *classifier_pipeline.stages])

    labelled = samples
    with contextlib.suppress(FileNotFoundError):
        labels = tables.asset_labels().drop(*{"id"} - {fleet.asset})
        validation_assets = materialize(
            _latest_snapshot(tables, feature_stage, VALIDATION)
        )
        validation_samples = join_within_split(labels, validation_assets, fleet.asset)
        labelled = samples.unionByName(validation_samples, allowMissingColumns=True)
    with limit_codegen_method_size(spark):
        scored = materialize(predict(classifier_pipeline, labelled))

    fit_report = describe_fit(model, samples)
    scores = metrics.score(scored, fleet, ["split"])
    run_concurrently(
        spark,
        lambda: save_model_if_requested(spark, model, output),
        lambda: write_reports(
            spark, output_folder(spark, output), fit=fit_report, scores=scores
        ),
    )
    predictions = scored.filter(col("split") == TRAIN).select(
        column(fleet.asset).alias(RESULT_ASSET),
        *map(column, fleet.tiebreak),
        "label",
        "prediction",
    )
    return FleetModel(model, predictions, scored)


def vehicle_train_and_predict(
    spark: SparkSession,
    sf_dir: str,
    *,
    sensors: Sequence[str] | None = None,
    window: int = DEFAULT_WINDOW,
    forward_fill: bool = False,
    max_depth: int = DEFAULT_DEPTH,
    max_bins: int = DEFAULT_BINS,
    max_categories: int = MAX_CATEGORIES,
    output: str | None = None,
) -> DataFrame:
    """Train a random forest on the vehicle trend snapshot and predict each vehicle's class.

    Writes the ``fit`` and per-split ``scores`` reports. Saves the model to ``output`` if set.
    """
    return train_and_predict(
        spark,
        sf_dir,
        VEHICLE,
        classifier=random_forest(SMALL_FOREST, max_depth, max_bins),
        recipe=FeatureRecipe(sensors=sensors, window=window, forward_fill=forward_fill),
        max_categories=max_categories,
        output=output,
    ).predictions


def drive_train_and_predict(
    spark: SparkSession,
    sf_dir: str,
    *,
    sensors: Sequence[str] | None = None,
    window: int = DEFAULT_WINDOW,
    forward_fill: bool = False,
    horizon_days: int | None = None,
    max_depth: int = DEFAULT_DEPTH,
    max_bins: int = DEFAULT_BINS,
    max_categories: int = MAX_CATEGORIES,
    output: str | None = None,
) -> DataFrame:
    """Train a random forest on the drive trend snapshot and predict each drive's class.

    If ``horizon_days`` is set, uses the readouts within that many days before a failure instead.
    Writes the ``fit`` and per-split ``scores`` reports. Saves the model to ``output`` if set.
    """
    return train_and_predict(
        spark,
        sf_dir,
        DRIVE,
        classifier=random_forest(SMALL_FOREST, max_depth, max_bins),
        recipe=FeatureRecipe(sensors=sensors, window=window, forward_fill=forward_fill),
        horizon_days=horizon_days,
        max_categories=max_categories,
        output=output,
    ).predictions


def score_fleet(
    spark: SparkSession,
    sf_dir: str,
    *,
    fleet: str | Fleet = VEHICLE.name,
    split: str = TEST,
    trained: str | None = None,
    max_depth: int = DEFAULT_DEPTH,
    max_bins: int = DEFAULT_BINS,
    output: str | None = None,
) -> DataFrame:
    """Predict a class for every case in a split and export to ``<output>/submission`` as CSV.

    ``trained`` is the output directory of a previous job. Its saved model derives the features it
    was fitted on, so no training data is needed. If omitted, ``train_and_predict`` runs first,
    using the default failure horizon for drives. The ``id`` column holds the vehicle ID for
    vehicles and the ID from ``drive_ids`` for drives.
    """
    tables = FleetTables(spark, sf_dir, fleet)
    output_dir = output_folder(spark, output)
    if trained:
        model = ModelStore(spark, trained).load()
    else:
        forest = random_forest(SMALL_FOREST, max_depth, max_bins)
        horizon_days = (
            DEFAULT_HORIZON_DAYS
            if isinstance(tables.fleet.outcome, FailureFlag)
            else None
        )
        model = train_and_predict(
            spark,
            sf_dir,
            fleet,
            classifier=forest,
            horizon_days=horizon_days,
            output=output,
        ).model
    feature_stage, classifier_pipeline = split_recipe(model)
    predictions = predict(
        classifier_pipeline, _latest_snapshot(tables, feature_stage, split)
    )
    submission = tables.as_cases(
        predictions.select("split", column(tables.fleet.asset), "prediction")
    )
    with limit_codegen_method_size(spark):
        return write_submission(submission, "id", f"{output_dir}/submission")


def vehicle_feature_ablation(
    spark: SparkSession,
    sf_dir: str,
    *,
    recipes: Mapping[str, Mapping] = _RECIPES,
    shown: Sequence[str] = ("sensor_837_0_rolling_mean",),
    max_depth: int = DEFAULT_DEPTH,
    max_bins: int = DEFAULT_BINS,
    output: str | None = None,
) -> DataFrame:
    """Measure the effect of trend features and forward filling by training one model per recipe.

    ``recipes`` maps names to ``FeatureRecipe`` arguments. Returns the cost of each training and
    validation vehicle per recipe, along with the feature columns in ``shown``. Writes a ``scores``
    report by recipe and split. If ``output`` is set, each model is saved with its recipe to
    ``<output>/<name>``.
    """

    def run_recipe(name: str) -> DataFrame:
        scored = train_and_predict(
            spark,
            sf_dir,
            VEHICLE,
            classifier=random_forest(SMALL_FOREST, max_depth, max_bins),
            recipe=FeatureRecipe(**recipes[name]),
            output=output and f"{output}/{name}",
        ).scored
        feature_cols = columns_or_nulls(scored, shown, "double")
        return scored.select(
            "split", VEHICLE.asset, "seq", *feature_cols, "label", "prediction"
        )

    pairs = union_tagged(
        "recipe", dict(zip(recipes, map_concurrently(spark, run_recipe, recipes)))
    )
    scores = metrics.score(pairs, VEHICLE, ["recipe", "split"])
    write_reports(spark, output_folder(spark, output), scores=scores)
    return metrics.add_cost(pairs, VEHICLE).drop("baseline_cost")


def plugin_classifier_fit(
    spark: SparkSession,
    sf_dir: str,
    *,
    classifier: Estimator | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train and predict for both fleets with a custom classifier (default: a decision tree).

    The classifier must read ``features`` and ``label`` and write ``prediction``. If ``output``
    is set, each fleet's model and reports are saved to ``<output>/<fleet>``.
    """
    classifier = classifier or DecisionTreeClassifier(maxDepth=DEFAULT_DEPTH, seed=0)

    def fit_and_predict(tables: FleetTables) -> DataFrame:
        output_dir = output and f"{output}/{tables.fleet.name}"
        result = train_and_predict(
            spark, sf_dir, tables.fleet, classifier=classifier.copy(), output=output_dir
        )
        return result.predictions.withColumn(
            RESULT_ASSET, col(RESULT_ASSET).cast("string")
        )

    return run_for_both_fleets(spark, sf_dir, fit_and_predict)


def _training_samples(
    tables: FleetTables, feature_stage: HistoryFeatures, horizon_days: int | None
) -> DataFrame:
    readouts = tables.readouts(TRAIN)
    fleet = tables.fleet
    if horizon_days is not None:
        failed_histories = materialize(filter_failed_assets(readouts, fleet))
        return horizon_samples(
            feature_stage.every_readout(failed_histories), fleet, horizon_days
        )
    latest = join_side_tables(
        feature_stage.transform(readouts), fleet, tables.training_sides()
    )
    return label_snapshot(latest, readouts, fleet)


def _latest_snapshot(
    tables: FleetTables, feature_stage: HistoryFeatures | None, split: str
) -> DataFrame:
    """Return the latest readout per asset in a split, with attributes and any derived features."""
    fleet = tables.fleet
    readouts = tables.readouts(split).filter(column(fleet.asset).isNotNull())
    latest = (
        feature_stage.transform(readouts)
        if feature_stage
        else latest_readouts(readouts, fleet)
    )
    return join_side_tables(latest, fleet, tables.feature_sides())
