"""Streaming jobs that incrementally update a stored result table.

Each call processes the available input and returns the stored table. Calling a job again with the
same ``output`` resumes from its checkpoint. Results are independent of micro-batch boundaries,
arrival order and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assetlife.fleets import DRIVE, LOAD_HISTOGRAM, VEHICLE
from assetlife.learning.training import (
    DEFAULT_BINS,
    DEFAULT_DEPTH,
    random_forest,
    materialize_samples,
    train,
)
from assetlife.operators.datasets import build_case_snapshot
from assetlife.operators.frames import move_to_front
from assetlife.operators.metrics import score
from assetlife.operators.trends import trend_names
from assetlife.plans._shared import SMALL_FOREST, asset_and_time, drive_samples
from assetlife.sources.reports import write_reports
from assetlife.sources.schemas import TRAIN
from assetlife.sources.stored import ModelStore
from assetlife.sources.tables import FleetTables, stream_table
from assetlife.sources.uploads import DRIVE_READOUT_FILES
from assetlife.streaming.failures import live_horizon_samples, live_weekly_failures
from assetlife.streaming.scoring import live_costs, live_predictions
from assetlife.streaming.snapshots import live_latest_readouts, live_trend_snapshot
from assetlife.streaming.uploads import live_upload_ledger
from assetlife.workspace import limit_codegen_method_size, output_folder


def stream_upload_ingest(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest daily drive files exactly once as they arrive, and record them in a ledger."""
    uploads = stream_table(spark, sf_dir, "csv_uploads")
    return live_upload_ledger(
        uploads, DRIVE_READOUT_FILES, output_folder(spark, output)
    ).catch_up()


def stream_drive_latest_readout(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain each drive's latest readout. Late data never overwrites a newer readout."""
    readouts = stream_table(spark, sf_dir, "drive_readouts")
    latest = live_latest_readouts(readouts, DRIVE, output_folder(spark, output))
    return move_to_front(latest.catch_up(), DRIVE.asset, DRIVE.time)


def stream_vehicle_trend_snapshot(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain each vehicle's latest trends and histogram centre, accounting for late data."""
    sensors = dict.fromkeys([*VEHICLE.trend_columns, *LOAD_HISTOGRAM.columns])
    readouts = stream_table(spark, sf_dir, "vehicle_readouts")
    projected = readouts.select(VEHICLE.asset, *VEHICLE.order, *sensors)
    latest = live_trend_snapshot(
        projected, VEHICLE, output_folder(spark, output)
    ).catch_up()
    trends = trend_names(VEHICLE.trend_columns)
    return latest.select(
        *asset_and_time(VEHICLE), "seq", *trends, LOAD_HISTOGRAM.center
    )


def stream_drive_horizon_labels(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Label a drive's past readouts when its failure arrives, and relabel if it fails again."""
    readouts = stream_table(spark, sf_dir, "drive_readouts").filter(
        col("split") == TRAIN
    )
    keys = ["seq", DRIVE.asset, DRIVE.time]
    projected = readouts.select(*keys, *DRIVE.outcome_columns)
    samples = live_horizon_samples(
        projected, DRIVE, output_folder(spark, output)
    ).catch_up()
    return samples.select(*keys, "failure_date", "days_to_failure", "label")


def stream_drive_failure_counts(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain weekly counts of reported drive days and failed drives per drive model."""
    readouts = stream_table(spark, sf_dir, "drive_readouts")
    counts = live_weekly_failures(
        readouts, DRIVE, "model", output_folder(spark, output)
    ).catch_up()
    return counts.withColumnsRenamed(
        {"asset_days": "drive_days", "failed_assets": "failed_drives"}
    )


def stream_submission_cost(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain running cost and accuracy per model and split as drive predictions arrive."""
    submissions = stream_table(spark, sf_dir, "drive_submissions")
    predictions = submissions.withColumnRenamed("label", "prediction")
    labels = FleetTables(spark, sf_dir, DRIVE).case_labels()
    folder = output_folder(spark, output)
    return live_costs(
        predictions, labels, DRIVE, ["model_name", "split"], folder
    ).catch_up()


def stream_drive_scoring(
    spark: SparkSession,
    sf_dir: str,
    *,
    max_depth: int = DEFAULT_DEPTH,
    max_bins: int = DEFAULT_BINS,
    output: str | None = None,
) -> DataFrame:
    """Predict the urgency class of each incoming drive readout outside the training split.

    The first run trains and saves a class-balanced random forest; later runs reuse it. Writes a
    ``scores`` report that evaluates the prediction for each labelled drive's latest readout.
    """
    tables = FleetTables(spark, sf_dir, DRIVE)
    folder = output_folder(spark, output)
    model_store = ModelStore(spark, folder)
    if not model_store.versions():
        samples = materialize_samples(drive_samples(tables), DRIVE)
        forest = random_forest(SMALL_FOREST, max_depth, max_bins)
        model_store.save(train(samples, DRIVE, forest, scale=False, balanced=True))

    readouts = stream_table(spark, sf_dir, "drive_readouts").filter(
        col("split") != TRAIN
    )
    with limit_codegen_method_size(spark):
        predictions = live_predictions(
            readouts, DRIVE, model_store.load(), folder
        ).catch_up()
    latest = build_case_snapshot(predictions, DRIVE, tables.asset_labels())
    write_reports(spark, folder, scores=score(latest, DRIVE))
    return predictions
