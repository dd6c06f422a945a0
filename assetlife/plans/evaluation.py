"""Evaluation of predictions submitted by external models.

Predictions are joined to ground truth labels on id. Unmatched predictions are dropped, and
duplicates are retained. Pairs with a null or unknown class are excluded from scoring: a job either
counts them in its result or logs a warning and writes them to the ``rejected_pairs`` report.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from assetlife.fleets import DRIVE, VEHICLE, Fleet
from assetlife.operators import metrics
from assetlife.operators.joins import skew_aware_join
from assetlife.plans._shared import run_for_both_fleets
from assetlife.sources.reports import write_reports
from assetlife.sources.tables import FleetTables, read_table
from assetlife.workspace import output_folder

log = logging.getLogger(__name__)

_MODEL = ["model_name"]
_MODEL_AND_SPLIT = ["model_name", "split"]


def vehicle_cost_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute total cost, mean cost, accuracy and macro F1 for each vehicle model."""
    pairs = _prediction_label_pairs(FleetTables(spark, sf_dir, VEHICLE))
    return metrics.score(pairs, VEHICLE, _MODEL).filter(col("scored") > 0)


def drive_split_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute total cost, accuracy and macro F1 per drive model on the validation and test sets."""
    scores = metrics.score(
        _prediction_label_pairs(FleetTables(spark, sf_dir, DRIVE)),
        DRIVE,
        _MODEL_AND_SPLIT,
    )
    return scores.filter(col("scored") > 0).drop("mean_cost")


def vehicle_confusion_matrix(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build a confusion matrix with per-cell costs for each vehicle model."""
    pairs = _prediction_label_pairs(FleetTables(spark, sf_dir, VEHICLE))
    _report_rejected(pairs, VEHICLE, _MODEL, output)
    return metrics.confusion_matrix(pairs, VEHICLE, _MODEL)


def drive_confusion_matrix(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build a confusion matrix with per-cell costs for each drive model and split."""
    pairs = _prediction_label_pairs(FleetTables(spark, sf_dir, DRIVE))
    _report_rejected(pairs, DRIVE, _MODEL_AND_SPLIT, output)
    return metrics.confusion_matrix(pairs, DRIVE, _MODEL_AND_SPLIT)


def drive_class_report(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report per-class and average precision, recall, F1 and support by drive model and split."""
    pairs = _prediction_label_pairs(FleetTables(spark, sf_dir, DRIVE))
    _report_rejected(pairs, DRIVE, _MODEL_AND_SPLIT, output)
    return metrics.class_report(pairs, DRIVE, _MODEL_AND_SPLIT)


def vehicle_baseline_comparison(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rank vehicle models by cost savings over a baseline that always predicts class 0."""
    pairs = _prediction_label_pairs(FleetTables(spark, sf_dir, VEHICLE))
    _report_rejected(pairs, VEHICLE, _MODEL, output)
    return metrics.add_rank(
        metrics.compare_to_baseline(pairs, VEHICLE, _MODEL), "saving"
    )


def vehicle_cost_by_specification(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Break down cost into misses and false alarms per vehicle model and attribute value."""
    tables = FleetTables(spark, sf_dir, VEHICLE)
    pairs = _prediction_label_pairs(tables)
    _report_rejected(pairs, VEHICLE, _MODEL, output)
    pairs_with_specs = skew_aware_join(
        pairs, tables.specifications().withColumnRenamed(VEHICLE.asset, "id"), "id"
    )
    id_cols = [*_MODEL, "label", "prediction"]
    long_df = pairs_with_specs.unpivot(
        id_cols, tables.attributes(), "feature", "category"
    )
    return metrics.cost_breakdown(long_df, VEHICLE, [*_MODEL, "feature", "category"])


def cost_under_given_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's cost under every user-supplied cost matrix, for both fleets."""
    pairs = run_for_both_fleets(
        spark,
        sf_dir,
        lambda tables: _prediction_label_pairs(tables).select(
            *_MODEL, "label", "prediction"
        ),
    )
    return metrics.compute_costs_by_matrix(
        pairs, read_table(spark, sf_dir, "cost_matrices"), _MODEL
    )


def constant_baseline_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cost of each constant prediction as a baseline for model comparison."""

    def compute_costs(tables: FleetTables) -> DataFrame:
        return metrics.constant_prediction_costs(tables.case_labels(), tables.fleet)

    return run_for_both_fleets(spark, sf_dir, compute_costs)


def plugin_evaluator_report(
    spark: SparkSession,
    sf_dir: str,
    *,
    evaluator: metrics.MetricFunction = metrics.standard_metrics,
) -> DataFrame:
    """Compute custom metrics for every model in both fleets.

    ``evaluator`` takes the label column, the prediction column and the fleet name. It returns
    aggregate expressions keyed by name, so evaluation is distributed like the built-in metrics.
    """

    def evaluate(tables: FleetTables) -> DataFrame:
        return metrics.compute_custom_metrics(
            _prediction_label_pairs(tables), tables.fleet, evaluator, _MODEL
        )

    return run_for_both_fleets(spark, sf_dir, evaluate)


def _prediction_label_pairs(tables: FleetTables) -> DataFrame:
    return metrics.join_ground_truth(tables.submissions(), tables.case_labels())


def _report_rejected(
    pairs: DataFrame, fleet: Fleet, group_cols: Sequence[str], output: str | None
) -> None:
    spark = pairs.sparkSession
    output_dir = output_folder(spark, output)
    reports = write_reports(
        spark,
        output_dir,
        rejected_pairs=metrics.rejected_pairs(pairs, fleet, group_cols),
    )
    if rejected_count := reports["rejected_pairs"].agg(F.sum("cases")).first()[0]:
        log.warning(
            "%d pairs with an invalid class are not scored; see %s/reports",
            rejected_count,
            output_dir,
        )
