"""Monthly walk-forward backtesting, training only on data available at the start of each month."""

from __future__ import annotations

import datetime

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trunc

from assetlife.concurrency import map_concurrently
from assetlife.fleets import Fleet
from assetlife.functions.values import column
from assetlife.learning.training import predict, materialize_samples, train
from assetlife.operators.frames import create_small_dataframe
from assetlife.operators.labels import (
    DEFAULT_HORIZON_DAYS,
    filter_failed_assets,
    failure_events,
    horizon_samples,
)
from assetlife.operators.metrics import add_cost
from assetlife.workspace import limit_codegen_method_size, materialize

_RESULT_SCHEMA = (
    "cutoff date, train_samples bigint, test_samples bigint, total_cost bigint, "
    "baseline_cost bigint"
)


def monthly_backtest(
    readouts_df: DataFrame,
    fleet: Fleet,
    classifier: Estimator,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
) -> DataFrame:
    """Retrain at each month's ``cutoff`` and compute the prediction cost on that month's samples.

    Training uses only readouts dated before the cutoff, and so only the failures known by then.
    Test labels come from the full history. Months with no training or no test samples are skipped.
    """
    time_col = column(fleet.time)
    month_start = trunc(time_col, "month")
    history_df = materialize(filter_failed_assets(readouts_df, fleet))
    samples_df = horizon_samples(history_df, fleet, horizon_days)
    # A failure readout is itself a sample, so training is possible from the first failure onwards.
    first_failure = failure_events(history_df, fleet).agg(F.min(time_col)).first()[0]
    cutoffs = (
        samples_df.filter(month_start > first_failure)
        .select(month_start)
        .distinct()
        .collect()
    )

    def evaluate_month(cutoff: datetime.date) -> tuple:
        train_df = materialize_samples(
            horizon_samples(history_df.filter(time_col < cutoff), fleet, horizon_days),
            fleet,
        )
        model = train(train_df, fleet, classifier.copy(), scale=False)
        costs_df = add_cost(
            predict(model, samples_df.filter(month_start == cutoff)), fleet
        )
        totals = costs_df.agg(count("*"), F.sum("cost"), F.sum("baseline_cost")).first()
        return (cutoff, train_df.count(), *totals)

    spark = readouts_df.sparkSession
    with limit_codegen_method_size(spark):
        monthly_results = map_concurrently(
            spark, evaluate_month, sorted(row[0] for row in cutoffs)
        )
    return create_small_dataframe(spark, monthly_results, _RESULT_SCHEMA)
