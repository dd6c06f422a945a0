"""Asset wear analysis jobs: degradation, sensor spikes, load shifts and survival curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, desc

from assetlife.fleets import DRIVE, LOAD_HISTOGRAM, VEHICLE
from assetlife.learning.numeric import NumericPreprocessor
from assetlife.operators.frames import create_small_dataframe
from assetlife.operators.histograms import recent_center_shift
from assetlife.operators.joins import shuffle_join
from assetlife.operators.labels import DEFAULT_HORIZON_DAYS
from assetlife.operators.quantiles import exact_quantiles
from assetlife.operators.sequences import top_rows
from assetlife.operators.survival import survival_curve
from assetlife.plans._shared import drive_samples, columns_or_nulls
from assetlife.sources.schemas import TRAIN
from assetlife.sources.tables import FleetTables
from assetlife.workspace import materialize

_BODY_TYPE = "spec_0"


def drive_degradation_profile(
    spark: SparkSession, sf_dir: str, *, horizon_days: int = DEFAULT_HORIZON_DAYS
) -> DataFrame:
    """Compute daily statistics for each sensor over the ``horizon_days`` before a drive fails."""
    tables = FleetTables(spark, sf_dir, DRIVE)
    day_column = "days_to_failure"
    sensors = tables.sensors()
    readings = materialize(
        drive_samples(tables, horizon_days).select(day_column, *sensors)
    )
    quantiles = exact_quantiles(readings, sensors, [0.5], by=[day_column])
    medians = create_small_dataframe(
        spark,
        [
            (series.column, *series.group, median)
            for series, (median,) in quantiles.items()
        ],
        f"feature string, {day_column} int, median double",
    )
    daily_stats = (
        readings.unpivot(day_column, sensors, "feature", "value")
        .groupBy("feature", day_column)
        .agg(
            count("value").alias("observed"),
            avg("value").alias("mean"),
            avg((col("value") != 0).cast("int")).alias("nonzero_share"),
        )
    )
    profile = daily_stats.join(medians, ["feature", day_column])
    return profile.select(
        "feature", day_column, "observed", "mean", "median", "nonzero_share"
    )


def vehicle_sensor_spikes(
    spark: SparkSession, sf_dir: str, *, threshold: float = 10
) -> DataFrame:
    """Summarize readings more than ``threshold`` IQRs from the median, per vehicle and sensor."""
    tables = FleetTables(spark, sf_dir, VEHICLE)
    sensors = tables.sensors()
    scaler = NumericPreprocessor(inputCols=sensors).fit(tables.readouts(TRAIN))
    scaled = scaler.transform(tables.readouts().filter(col(VEHICLE.asset).isNotNull()))
    keys = [VEHICLE.asset, "seq"]
    outlier_score = F.abs("scaled")
    return (
        scaled.select(*keys, *columns_or_nulls(scaled, sensors, "double"))
        .unpivot(keys, sensors, "feature", "scaled")
        .filter(outlier_score > threshold)
        .groupBy(VEHICLE.asset, "feature")
        .agg(
            count("*").alias("spikes"),
            F.max(outlier_score).alias("max_score"),
            F.min("seq").alias("first_seq"),
        )
    )


def vehicle_wear_watchlist(
    spark: SparkSession, sf_dir: str, *, size: int = 20, span: int = 4
) -> DataFrame:
    """Return the top ``size`` vehicles per body type by load increase over ``span`` readouts."""
    tables = FleetTables(spark, sf_dir, VEHICLE)
    shifts = recent_center_shift(tables.readouts(), VEHICLE, LOAD_HISTOGRAM, span)
    increases = shuffle_join(
        shifts.filter(col("shift") > 0), tables.specifications(), VEHICLE.asset
    )
    ranked = top_rows(
        increases, [_BODY_TYPE], [desc("shift"), asc(VEHICLE.asset)], size, "place"
    )
    return ranked.select(_BODY_TYPE, "place", VEHICLE.asset, "latest_center", "shift")


def vehicle_survival_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the repair-free survival curve per vehicle body type, accounting for censoring."""
    tables = FleetTables(spark, sf_dir, VEHICLE)
    outcomes_with_specs = shuffle_join(
        tables.outcomes(), tables.specifications(), VEHICLE.asset
    )
    curve = survival_curve(outcomes_with_specs, VEHICLE.outcome, _BODY_TYPE)
    return curve.withColumnRenamed("time", VEHICLE.time)
