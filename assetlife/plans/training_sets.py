"""Jobs that build labelled datasets for training and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count

from assetlife.fleets import DRIVE, VEHICLE
from assetlife.operators.columns import FOLD, WEIGHT, feature_columns
from assetlife.operators.folds import assign_stratified_folds
from assetlife.operators.labels import (
    DEFAULT_HORIZON_DAYS,
    add_balanced_weights,
    class_counts,
)
from assetlife.plans._shared import (
    drive_cases,
    drive_samples,
    vehicle_cases,
    vehicle_samples,
)
from assetlife.sources.reports import write_reports
from assetlife.sources.schemas import TRAIN
from assetlife.sources.tables import FleetTables
from assetlife.workspace import materialize, output_folder


def vehicle_training_set(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Each training vehicle's latest readout, attributes, remaining life and class.

    Reports ``class_counts``.
    """
    samples = materialize(vehicle_samples(FleetTables(spark, sf_dir, VEHICLE)))
    write_reports(
        spark, output_folder(spark, output), class_counts=class_counts(samples)
    )
    features = feature_columns(samples, VEHICLE).in_order_of(samples)
    return samples.select(VEHICLE.asset, VEHICLE.time, *features, "rul", "label")


def vehicle_validation_set(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return each validation vehicle's latest readout, attributes and ground-truth label.

    Writes a ``class_counts`` report.
    """
    cases = materialize(vehicle_cases(FleetTables(spark, sf_dir, VEHICLE)))
    write_reports(spark, output_folder(spark, output), class_counts=class_counts(cases))
    features = feature_columns(cases, VEHICLE).in_order_of(cases)
    return cases.select(VEHICLE.asset, VEHICLE.time, *features, "label")


def drive_horizon_training_set(
    spark: SparkSession, sf_dir: str, *, horizon_days: int = DEFAULT_HORIZON_DAYS
) -> DataFrame:
    """Return one labelled sample per daily readout in the ``horizon_days`` before a drive fails."""
    samples = drive_samples(FleetTables(spark, sf_dir, DRIVE), horizon_days)
    features = feature_columns(samples, DRIVE).in_order_of(samples)
    return samples.select(
        "seq", DRIVE.asset, DRIVE.time, *features, "days_to_failure", "label"
    )


def drive_evaluation_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each validation and test drive's latest readout, with its label joined on case id."""
    cases = drive_cases(FleetTables(spark, sf_dir, DRIVE))
    features = feature_columns(cases.drop("id"), DRIVE).in_order_of(cases)
    return cases.select("split", "id", DRIVE.asset, DRIVE.time, *features, "label")


def drive_balanced_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute sample weights that balance the urgency classes in the drive training set."""
    weighted = add_balanced_weights(
        drive_samples(FleetTables(spark, sf_dir, DRIVE)), DRIVE
    )
    return weighted.select("seq", DRIVE.asset, "label", col(WEIGHT).alias("weight"))


def drive_asset_folds(spark: SparkSession, sf_dir: str, *, folds: int = 5) -> DataFrame:
    """Assign each training drive to a cross-validation fold, stratified by failure status."""
    readouts = FleetTables(spark, sf_dir, DRIVE).readouts(TRAIN)
    drives = (
        readouts.filter(col(DRIVE.asset).isNotNull())
        .groupBy(DRIVE.asset)
        .agg(
            count("*").alias("readouts"),
            bool_or(col(DRIVE.outcome.flag).eqNullSafe(1)).alias("failed"),
        )
    )
    return assign_stratified_folds(
        drives, DRIVE.asset, "failed", folds
    ).withColumnRenamed(FOLD, "fold")
