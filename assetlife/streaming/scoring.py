"""Streaming inference and cost-based evaluation of predictions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, zeroifnull

from assetlife.fleets import Fleet
from assetlife.functions.values import column
from assetlife.learning.training import predict
from assetlife.operators.metrics import add_cost, join_ground_truth
from assetlife.sources.stored import KeyedTable
from assetlife.streaming.live import LiveTable, checkpointed_writer, upsert_stream


def live_predictions(
    readouts: DataFrame, fleet: Fleet, model: PipelineModel, folder: str
) -> LiveTable:
    """Score each readout with a trained model and store its keys and ``prediction``."""
    path = f"{folder}/predictions"
    predictions = predict(model, readouts).select(
        *map(column, (*fleet.tiebreak, fleet.asset, fleet.time)), "prediction"
    )
    # Spark's file sink logs the files of each batch, so readers see every batch exactly once.
    writer = (
        checkpointed_writer(predictions, folder).format("parquet").option("path", path)
    )
    reader = readouts.sparkSession.read.schema(predictions.schema)
    return LiveTable(writer, lambda: reader.parquet(path))


def live_costs(
    predictions: DataFrame,
    labels: DataFrame,
    fleet: Fleet,
    group_cols: list[str],
    folder: str,
) -> LiveTable:
    """Maintain running ``scored`` and ``rejected`` counts, total cost and accuracy per group."""
    totals = KeyedTable(predictions.sparkSession, f"{folder}/scores", group_cols)
    is_valid = col("cost").isNotNull()
    correct_count = count_if(is_valid & (col("label") == col("prediction")))
    grouped = add_cost(join_ground_truth(predictions, labels), fleet).groupBy(
        *group_cols
    )
    metrics = grouped.agg(
        count_if(is_valid).alias("scored"),
        count_if(~is_valid).alias("rejected"),
        zeroifnull(F.sum("cost")).alias("total_cost"),
        try_divide(correct_count, count_if(is_valid)).alias("accuracy"),
    )
    return upsert_stream(metrics, totals, folder)
