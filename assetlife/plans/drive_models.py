"""Jobs for training, evaluating and tuning drive models.

Models are trained on the daily readouts shortly before a failure, because only those cover all
three classes: a drive's latest readout represents either a failure or a surviving drive.

Jobs given an ``output`` directory save their model there, where ``ModelStore`` can load it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from assetlife.fleets import DRIVE
from assetlife.learning import tuning
from assetlife.learning.alarms import count_alarms, replay_alarms
from assetlife.learning.backtest import monthly_backtest
from assetlife.learning.boosting import OrdinalBoostedTrees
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
from assetlife.operators.columns import FOLD
from assetlife.operators.folds import add_asset_folds
from assetlife.operators.frames import create_small_dataframe
from assetlife.operators.history import latest_readouts
from assetlife.operators.labels import DEFAULT_HORIZON_DAYS, class_counts
from assetlife.plans._shared import (
    LARGE_FOREST,
    SMALL_FOREST,
    drive_cases,
    drive_samples,
    save_model_if_requested,
)
from assetlife.sources.exports import write_submission
from assetlife.sources.reports import write_reports
from assetlife.sources.schemas import TEST, TRAIN
from assetlife.sources.stored import ModelStore
from assetlife.sources.tables import FleetTables
from assetlife.workspace import materialize, output_folder

_SEARCH_SPACE = {
    "trees": range(10, 51),
    "max_depth": range(3, 13),
    "min_leaf": range(1, 21),
}


def drive_horizon_train_and_evaluate(
    spark: SparkSession,
    sf_dir: str,
    *,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
    max_depth: int = DEFAULT_DEPTH,
    max_bins: int = DEFAULT_BINS,
    output: str | None = None,
) -> DataFrame:
    """Train a class-balanced forest on pre-failure readouts; evaluate validation and test cost.

    Reports ``fit`` and ``class_counts``, plus ``scores``, ``classes`` and ``confusion`` per split.
    """
    tables = FleetTables(spark, sf_dir, DRIVE)
    samples = materialize_samples(drive_samples(tables, horizon_days), DRIVE)
    forest = random_forest(LARGE_FOREST, max_depth, max_bins)
    model = train(samples, DRIVE, forest, scale=False, balanced=True)
    save_model_if_requested(spark, model, output)
    return _evaluate(model, samples, drive_cases(tables), output)


def drive_boosted_trees(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train gradient-boosted trees instead of a forest and evaluate their cost on held-out drives.

    Reports ``fit`` and ``class_counts``, plus ``scores``, ``classes`` and ``confusion`` per split.
    """
    tables = FleetTables(spark, sf_dir, DRIVE)
    samples = materialize_samples(drive_samples(tables), DRIVE)
    model = train(samples, DRIVE, OrdinalBoostedTrees(), scale=False)
    save_model_if_requested(spark, model, output)
    return _evaluate(model, samples, drive_cases(tables), output)


def drive_random_search(
    spark: SparkSession,
    sf_dir: str,
    *,
    trials: int = 4,
    folds: int = 3,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Tune the random forest by random search, using cross-validation grouped by drive.

    The best candidate is refit on all samples and saved to ``output``.
    """
    labelled_df = drive_samples(FleetTables(spark, sf_dir, DRIVE))
    samples = materialize_samples(
        add_asset_folds(labelled_df, DRIVE.asset, folds), DRIVE
    )
    candidates = tuning.draw(_SEARCH_SPACE, trials, seed)
    result = tuning.search(
        samples, DRIVE, [random_forest(**params) for params in candidates]
    )
    ModelStore(spark, output_folder(spark, output)).save(result.model)

    rows = []
    for index, params in enumerate(candidates):
        fold_scores = [score for score in result.scores if score.candidate == index]
        stats = [
            (score.held_out, score.total_cost, score.baseline_cost)
            for score in fold_scores
        ]
        rows.append(
            (index + 1, *params.values(), *map(sum, zip(*stats)), index == result.best)
        )
    schema = (
        "trial int, trees int, max_depth int, min_leaf int, samples bigint, total_cost bigint, "
        "baseline_cost bigint, best boolean"
    )
    return create_small_dataframe(spark, rows, schema)


def drive_model_selection(
    spark: SparkSession,
    sf_dir: str,
    *,
    classifiers: Mapping[str, Estimator] | None = None,
    trees: int = SMALL_FOREST,
    boosting_steps: int = 20,
    boosting_depths: Sequence[int] = (3, 6),
    folds: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Select a random forest or boosted trees by cost, using cross-validation grouped by drive.

    ``classifiers`` overrides the default candidates. Returns each candidate's out-of-fold
    prediction for every sample. Cost ties are broken by name in ascending order. The best
    candidate is refit on all samples and produces the same reports as ``drive_boosted_trees``.
    Its test predictions are written to ``<output>/submission`` as CSV.
    """
    classifiers = classifiers or {"forest": random_forest(trees)} | {
        f"boosted_{depth}": OrdinalBoostedTrees(maxIter=boosting_steps, maxDepth=depth)
        for depth in boosting_depths
    }
    names = sorted(classifiers)
    output_dir = output_folder(spark, output)
    tables = FleetTables(spark, sf_dir, DRIVE)
    samples = materialize_samples(
        add_asset_folds(drive_samples(tables), DRIVE.asset, folds), DRIVE
    )
    result = tuning.search(samples, DRIVE, [classifiers[name] for name in names])

    save_model_if_requested(spark, result.model, output)
    _evaluate(result.model, samples, drive_cases(tables), output_dir)
    test_predictions = predict(
        result.model, latest_readouts(tables.readouts(TEST), DRIVE)
    )
    cases = tables.as_cases(test_predictions.select("split", DRIVE.asset, "prediction"))
    write_submission(cases, "id", f"{output_dir}/submission")

    return result.predictions.select(
        get(lit(names), "candidate").alias("candidate"),
        "seq",
        DRIVE.asset,
        col(FOLD).alias("fold"),
        "label",
        "prediction",
        "cost",
        (col("candidate") == result.best).alias("best"),
    )


def drive_alarm_lead_times(
    spark: SparkSession,
    sf_dir: str,
    *,
    folds: int = 3,
    max_depth: int = DEFAULT_DEPTH,
    max_bins: int = DEFAULT_BINS,
    output: str | None = None,
) -> DataFrame:
    """Measure alarm lead times and false alarms per drive using out-of-fold forest predictions.

    Reports ``alarms``: detected and missed failures, and surviving drives with and without alarms.
    """
    readouts = FleetTables(spark, sf_dir, DRIVE).readouts(TRAIN)
    alarms = replay_alarms(
        readouts, DRIVE, random_forest(SMALL_FOREST, max_depth, max_bins), folds
    )
    write_reports(spark, output_folder(spark, output), alarms=count_alarms(alarms))
    return alarms


def drive_rolling_backtest(
    spark: SparkSession,
    sf_dir: str,
    *,
    max_depth: int = DEFAULT_DEPTH,
    max_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Retrain the drive forest at the start of each month and evaluate its cost on that month."""
    readouts = FleetTables(spark, sf_dir, DRIVE).readouts(TRAIN)
    return monthly_backtest(
        readouts, DRIVE, random_forest(SMALL_FOREST, max_depth, max_bins)
    )


def _evaluate(
    model: PipelineModel, samples: DataFrame, cases: DataFrame, output: str | None
) -> DataFrame:
    spark = samples.sparkSession
    cost_df = metrics.add_cost(predict(model, cases), DRIVE)
    scored_df = materialize(
        cost_df.select("split", "id", DRIVE.asset, "label", "prediction", "cost")
    )
    labels = samples.select("split", "label").unionByName(
        scored_df.select("split", "label")
    )
    write_reports(
        spark,
        output_folder(spark, output),
        fit=describe_fit(model, samples),
        class_counts=class_counts(labels, ["split"]),
        scores=metrics.score(scored_df, DRIVE, ["split"]),
        classes=metrics.class_report(scored_df, DRIVE, ["split"]),
        confusion=metrics.confusion_matrix(scored_df, DRIVE, ["split"]),
    )
    return scored_df
