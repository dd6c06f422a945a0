"""Jobs that build latest-state snapshots for each asset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from assetlife.fleets import DRIVE, VEHICLE, Fleet
from assetlife.functions.values import column
from assetlife.operators.datasets import (
    build_labelled_trend_snapshot,
    build_weekly_snapshots,
)
from assetlife.operators.filling import (
    forward_fill,
    prune_for_forward_fill,
    sensor_means,
)
from assetlife.operators.frames import move_to_front
from assetlife.operators.history import latest_readouts
from assetlife.operators.trends import DEFAULT_WINDOW, latest_trends, trend_names
from assetlife.plans._shared import asset_and_time
from assetlife.sources.schemas import TRAIN
from assetlife.sources.tables import FleetTables, read_table
from assetlife.workspace import materialize


def vehicle_latest_readout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest readout row for each vehicle, preserving null values."""
    latest = latest_readouts(FleetTables(spark, sf_dir, VEHICLE).readouts(), VEHICLE)
    return _move_keys_to_front(latest, VEHICLE)


def vehicle_trend_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each training vehicle's latest state with trends, attributes, outcome and urgency class."""
    tables = FleetTables(spark, sf_dir, VEHICLE)
    labelled = build_labelled_trend_snapshot(
        tables.readouts(TRAIN), VEHICLE, *tables.training_sides()
    )
    return _move_keys_to_front(labelled.drop("split"), VEHICLE)


def drive_trend_snapshot(
    spark: SparkSession, sf_dir: str, *, sensors: Sequence[str] | None = None
) -> DataFrame:
    """Return each training drive's latest state with trends, days to failure and label.

    Includes drives that have not failed. ``sensors`` defaults to the first five numeric features.
    """
    readouts = FleetTables(spark, sf_dir, DRIVE).readouts(TRAIN)
    labelled = build_labelled_trend_snapshot(readouts, DRIVE, sensors=sensors)
    reordered = move_to_front(
        labelled, *readouts.columns, "failure_date", "days_to_failure"
    )
    return _move_keys_to_front(reordered.drop("split"), DRIVE)


def vehicle_all_sensor_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vehicle's latest trends for all 16 sensors, after forward-filling nulls."""
    tables = FleetTables(spark, sf_dir, VEHICLE)
    sensors = tables.sensors()
    means = sensor_means(tables.readouts(TRAIN), sensors)
    readouts = tables.readouts().filter(column(VEHICLE.asset).isNotNull())
    pruned = materialize(
        prune_for_forward_fill(readouts, VEHICLE, sensors, DEFAULT_WINDOW)
    )
    latest = latest_trends(
        forward_fill(pruned, VEHICLE, sensors, means), VEHICLE, sensors
    )
    return latest.select(*asset_and_time(VEHICLE), "seq", *trend_names(sensors))


def custom_fleet_trend_snapshot(
    spark: SparkSession,
    sf_dir: str,
    *,
    table: str = "events",
    asset: str = "user_id",
    time: str = "ts",
    arrival: str = "event_id",
    sensors: Sequence[str] = ("value",),
) -> DataFrame:
    """Return the latest trends for any table, given its id, time and sensor column names.

    ``arrival`` breaks ties on time. It need not be unique: sensor values break any remaining ties.
    """
    fleet = Fleet(
        table, asset, time, tiebreak=(arrival, *sensors), trend_columns=tuple(sensors)
    )
    latest = latest_trends(read_table(spark, sf_dir, table), fleet)
    output_columns = (*fleet.tiebreak, *trend_names(sensors))
    return latest.select(*asset_and_time(fleet), *map(column, output_columns))


def drive_point_in_time_snapshots(
    spark: SparkSession,
    sf_dir: str,
    *,
    sensors: Sequence[str] = ("smart_5_raw", "smart_197_raw"),
) -> DataFrame:
    """Return weekly labelled snapshots of working drives, with point-in-time correct trends."""
    weekly = build_weekly_snapshots(
        FleetTables(spark, sf_dir, DRIVE).readouts(TRAIN), DRIVE, sensors
    )
    return weekly.select(
        DRIVE.asset,
        "week_start",
        *DRIVE.order,
        "days_to_failure",
        "label",
        *trend_names(sensors),
    )


def _move_keys_to_front(df: DataFrame, fleet: Fleet) -> DataFrame:
    return df.select(*asset_and_time(fleet), "*").drop(fleet.asset, fleet.time)
