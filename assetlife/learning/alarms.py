"""Evaluate alarm timing using out-of-fold predictions over full asset histories."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from assetlife.concurrency import map_concurrently
from assetlife.fleets import Fleet
from assetlife.functions.life import days_between
from assetlife.functions.values import column
from assetlife.learning.training import predict, materialize_samples, train
from assetlife.operators.columns import FOLD
from assetlife.operators.folds import add_asset_folds
from assetlife.operators.frames import union_all
from assetlife.operators.labels import (
    DEFAULT_HORIZON_DAYS,
    label_by_failure,
    filter_within_horizon,
)
from assetlife.operators.metrics import predict_constant
from assetlife.workspace import limit_codegen_method_size, materialize


def replay_alarms(
    readouts_df: DataFrame,
    fleet: Fleet,
    classifier: Estimator,
    num_folds: int,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
) -> DataFrame:
    """Aggregate each asset's alarms from a class-balanced model trained on the other folds.

    An alarm is a prediction of the most urgent class. Readouts after the failure are not scored,
    and a fold with an empty training set raises no alarms.

    Returns:
        One row per asset with ``fold``, ``failure_date``, the counts of ``scored`` readouts and
        ``alarms``, the ``first_alarm`` time and the ``lead_days`` from that alarm to the failure.
    """
    time_col = column(fleet.time)
    valid_df = readouts_df.filter(
        column(fleet.asset).isNotNull() & time_col.isNotNull()
    )
    history_df = add_asset_folds(
        label_by_failure(valid_df, fleet), fleet.asset, num_folds
    )
    in_service_df = history_df.filter(coalesce(col("days_to_failure") >= 0, lit(True)))
    samples_df = materialize_samples(
        filter_within_horizon(in_service_df, horizon_days), fleet, allow_empty=True
    )
    is_alarm = col("prediction") == fleet.classes[-1]

    def evaluate_fold(fold: int) -> DataFrame:
        test_df = in_service_df.filter(col(FOLD) == fold)
        train_df = samples_df.filter(col(FOLD) != fold)
        predictions_df = predict_constant(test_df)
        if not train_df.isEmpty():
            model = train(
                train_df, fleet, classifier.copy(), scale=False, balanced=True
            )
            predictions_df = predict(model, test_df)
        by_asset = predictions_df.groupBy(
            column(fleet.asset), col(FOLD).alias("fold"), "failure_date"
        )
        return materialize(
            by_asset.agg(
                count("*").alias("scored"),
                count_if(is_alarm).alias("alarms"),
                F.min(when(is_alarm, time_col)).alias("first_alarm"),
            )
        )

    with limit_codegen_method_size(readouts_df.sparkSession):
        alarms_df = union_all(
            map_concurrently(readouts_df.sparkSession, evaluate_fold, range(num_folds))
        )
    time_type = readouts_df.schema[fleet.time].dataType
    lead_days = days_between(col("first_alarm"), col("failure_date"), time_type)
    return alarms_df.withColumn("lead_days", lead_days)


def count_alarms(alarms_df: DataFrame) -> DataFrame:
    """Count detected and missed failures, and surviving assets with and without alarms.

    Returns a single row. A failure is detected if an alarm preceded it by at least one day.
    """
    has_failed = col("failure_date").isNotNull()
    detected_count = count_if(col("lead_days") >= 1)
    return alarms_df.agg(
        detected_count.alias("announced_failures"),
        (count_if(has_failed) - detected_count).alias("missed_failures"),
        count_if(~has_failed & (col("alarms") > 0)).alias("survivors_with_alarm"),
        count_if(~has_failed & (col("alarms") == 0)).alias("quiet_survivors"),
    )
