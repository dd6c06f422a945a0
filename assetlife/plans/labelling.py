"""Labelling jobs: failure dates, remaining useful life (RUL) and urgency classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from assetlife.fleets import DRIVE, FLEETS, VEHICLE, StudyOutcome
from assetlife.functions.values import reading
from assetlife.operators import labels
from assetlife.operators.frames import nullify_non_finite
from assetlife.plans._shared import drive_samples, run_for_both_fleets
from assetlife.sources.schemas import TRAIN
from assetlife.sources.tables import FleetTables


def vehicle_readout_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each vehicle training readout with its RUL and urgency class."""
    tables = FleetTables(spark, sf_dir, VEHICLE)
    labelled = labels.label_by_outcome(
        tables.readouts(TRAIN), tables.outcomes(), VEHICLE
    )
    return labelled.select("seq", VEHICLE.asset, VEHICLE.time, "rul", "label")


def drive_readout_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each drive readout with its failure date, days to failure and urgency class."""
    labelled = labels.label_by_failure(
        FleetTables(spark, sf_dir, DRIVE).readouts(), DRIVE
    )
    return labelled.select(
        "seq", DRIVE.asset, DRIVE.time, "failure_date", "days_to_failure", "label"
    )


def rul_class_from_column(
    spark: SparkSession, sf_dir: str, *, life_column: str = "length_of_study_time_step"
) -> DataFrame:
    """Treat a vehicle outcome column as RUL and bin it into each fleet's urgency classes."""
    outcomes = FleetTables(spark, sf_dir, VEHICLE).raw("outcomes")
    for fleet in FLEETS:
        labelled = labels.add_label(outcomes, fleet, life_column)
        outcomes = labelled.withColumnRenamed("label", f"{fleet.name}_class")
    rul = reading(life_column).alias("rul")
    return outcomes.select(VEHICLE.asset, rul, "vehicle_class", "drive_class")


def drive_failure_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each failed drive's latest failure date with a summary of its failure readouts."""
    return labels.failure_summary(FleetTables(spark, sf_dir, DRIVE).readouts(), DRIVE)


def failed_drive_histories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all readouts for drives with at least one failure."""
    failed = labels.filter_failed_assets(
        FleetTables(spark, sf_dir, DRIVE).readouts(), DRIVE
    )
    return nullify_non_finite(failed)


def label_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each fleet's class distribution over all training readouts."""

    def label_readouts(tables: FleetTables) -> DataFrame:
        fleet = tables.fleet
        readouts = tables.readouts(TRAIN).filter(col(fleet.asset).isNotNull())
        if isinstance(fleet.outcome, StudyOutcome):
            labelled = labels.label_by_outcome(readouts, tables.outcomes(), fleet)
        else:
            labelled = labels.label_by_failure(readouts, fleet)
        return labelled.select(col(fleet.asset).cast("string").alias("asset"), "label")

    all_labels = run_for_both_fleets(spark, sf_dir, label_readouts)
    balance = labels.class_balance(all_labels, "asset", ["fleet"])
    return balance.select(
        "fleet", "label", col("samples").alias("readouts"), "assets", "share"
    )


def drive_horizon_sweep(
    spark: SparkSession, sf_dir: str, *, horizons: Sequence[int] = (15, 30, 60, 90)
) -> DataFrame:
    """Compute the size and class distribution of the drive training set for each horizon."""
    max_horizon_samples = drive_samples(
        FleetTables(spark, sf_dir, DRIVE), max(horizons)
    )
    exploded = max_horizon_samples.withColumn(
        "horizon_days", explode(lit(sorted(set(horizons))))
    )
    samples = exploded.filter(col("days_to_failure") <= col("horizon_days"))
    return labels.class_balance(samples, DRIVE.asset, ["horizon_days"]).select(
        "horizon_days", "label", "samples", col("assets").alias("drives"), "weight"
    )
