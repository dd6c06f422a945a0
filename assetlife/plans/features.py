"""Per-readout feature engineering: rolling trends, histogram centres and gap filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from assetlife.fleets import DRIVE, LOAD_HISTOGRAM, VEHICLE, Fleet
from assetlife.operators.columns import trend_columns
from assetlife.operators.filling import fill_calendar, forward_fill, sensor_means
from assetlife.operators.frames import nullify_non_finite
from assetlife.operators.histograms import add_histogram_centers, add_histogram_drift
from assetlife.operators.history import split_by_arrival
from assetlife.operators.trends import (
    DEFAULT_WINDOW,
    add_trends,
    trend_changes,
    trend_names,
)
from assetlife.plans._shared import asset_and_time
from assetlife.sources.csv_files import is_numbered_by_reader
from assetlife.sources.schemas import TRAIN
from assetlife.sources.stored import KeyedTable
from assetlife.sources.tables import FleetTables
from assetlife.workspace import materialize, output_folder


def vehicle_rolling_trends(
    spark: SparkSession,
    sf_dir: str,
    *,
    sensors: Sequence[str] = VEHICLE.trend_columns,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Compute sensor rolling means, standard deviations and differences per vehicle readout."""
    return _rolling_trends(
        FleetTables(spark, sf_dir, VEHICLE).readouts(), VEHICLE, sensors, window
    )


def drive_rolling_trends(
    spark: SparkSession,
    sf_dir: str,
    *,
    sensors: Sequence[str] = ("smart_1_raw", "smart_5_raw"),
    window: int = 7,
) -> DataFrame:
    """Compute drive trends, by default for read errors and remapped sectors over seven readouts."""
    return _rolling_trends(
        FleetTables(spark, sf_dir, DRIVE).readouts(), DRIVE, sensors, window
    )


def vehicle_histogram_center(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the centre of mass of the ten-bucket load histogram for each vehicle readout."""
    readouts = nullify_non_finite(FleetTables(spark, sf_dir, VEHICLE).readouts())
    with_centers = add_histogram_centers(readouts, LOAD_HISTOGRAM)
    center_cols = [
        name for name in with_centers.columns if name == LOAD_HISTOGRAM.center
    ]
    return with_centers.select("seq", *asset_and_time(VEHICLE), *center_cols)


def vehicle_histogram_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the change in each vehicle's load histogram centre since its previous readout."""
    readouts = FleetTables(spark, sf_dir, VEHICLE).readouts()
    with_drift = add_histogram_drift(readouts, VEHICLE, LOAD_HISTOGRAM)
    return with_drift.select(
        "seq", *asset_and_time(VEHICLE), LOAD_HISTOGRAM.center, "drift"
    )


def vehicle_forward_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward-fill missing vehicle sensor values, falling back to the training mean."""
    tables = FleetTables(spark, sf_dir, VEHICLE)
    sensors = tables.sensors()
    means = sensor_means(tables.readouts(TRAIN), sensors)
    filled = forward_fill(tables.readouts(), VEHICLE, sensors, means)
    return filled.select("seq", VEHICLE.asset, VEHICLE.time, *sensors)


def drive_calendar_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample to one row per drive and day, forward-filling days without a readout."""
    tables = FleetTables(spark, sf_dir, DRIVE)
    return fill_calendar(tables.readouts(), DRIVE, tables.sensors())


def vehicle_trend_refresh(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the ``<output>/trends`` table and return the changed rows.

    The first run builds the table from the oldest 90% of vehicle readouts and upserts the newest
    10%. Later runs upsert new readouts, if any. ``seq`` serves as the high-water mark, so those
    runs reject CSV files that lack their own ``seq`` column.
    """
    sensors = VEHICLE.trend_columns
    readouts = (
        FleetTables(spark, sf_dir, VEHICLE)
        .readouts()
        .filter(col(VEHICLE.asset).isNotNull())
        .select(VEHICLE.asset, *VEHICLE.order, *sensors)
    )
    table = KeyedTable(spark, f"{output_folder(spark, output)}/trends", ["seq"])
    if table.versions():
        if is_numbered_by_reader(readouts, "seq"):
            raise ValueError(
                "new readouts cannot be told from stored ones without their own seq"
            )
        max_seq = table.read().agg(F.max("seq")).first()[0]
        new_readouts = (
            readouts if max_seq is None else readouts.filter(col("seq") > max_seq)
        )
    else:
        initial_readouts, new_readouts = split_by_arrival(readouts, 10)
        table.upsert(add_trends(initial_readouts, VEHICLE))
    changes = materialize(trend_changes(table.read(), new_readouts, VEHICLE))
    table.upsert(changes.drop("action"))
    return changes.select("seq", VEHICLE.asset, "action", *trend_names(sensors))


def _rolling_trends(
    readouts: DataFrame, fleet: Fleet, sensors: Sequence[str], window: int
) -> DataFrame:
    available_sensors = trend_columns(readouts, fleet, sensors)
    trends = add_trends(readouts, fleet, available_sensors, window)
    return trends.select("seq", *asset_and_time(fleet), *trend_names(available_sensors))
