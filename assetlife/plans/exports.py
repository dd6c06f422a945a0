"""Extract and export jobs. Jobs that write files read them back and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date
from pyspark.sql.types import DateType

from assetlife.fleets import CANONICAL_ASSET, CANONICAL_TIME, DRIVE, VEHICLE
from assetlife.functions.values import column
from assetlife.operators.frames import nullify_non_finite, move_to_front
from assetlife.operators.history import first_rows, latest_readouts
from assetlife.operators.joins import shuffle_join
from assetlife.operators.metrics import predict_constant
from assetlife.operators.naming import from_canonical, to_canonical
from assetlife.operators.quality import require_unique
from assetlife.plans._shared import run_for_both_fleets
from assetlife.sources.csv_files import read_written_csv, write_csv
from assetlife.sources.exports import write_sorted_history, write_submission
from assetlife.sources.schemas import TEST
from assetlife.sources.tables import FleetTables
from assetlife.workspace import materialize, output_folder


def canonical_readout_store(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write each fleet's readouts to ``<output>/<fleet>`` with canonical key column names.

    Returns one row per stored readout, with its non-null sensor count in ``readings``. IDs are cast
    to strings and dates to days since the Unix epoch so that both fleets share one result schema.
    """
    output_dir = output_folder(spark, output)

    def write_readouts(tables: FleetTables) -> DataFrame:
        path = f"{output_dir}/{tables.fleet.name}"
        canonical = to_canonical(tables.raw("readouts"), tables.fleet)
        canonical.write.parquet(path)
        stored = nullify_non_finite(spark.read.schema(canonical.schema).parquet(path))
        is_date_type = stored.schema[CANONICAL_TIME].dataType == DateType()
        time_col = unix_date(CANONICAL_TIME) if is_date_type else col(CANONICAL_TIME)
        non_null_count = sum(
            column(name).isNotNull().cast("int") for name in tables.sensors()
        )
        return stored.select(
            "seq",
            "split",
            col(CANONICAL_ASSET).cast("string").alias("asset_id"),
            time_col.cast("double").alias("time"),
            non_null_count.alias("readings"),
        )

    return run_for_both_fleets(spark, sf_dir, write_readouts)


def drive_latest_native_export(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export each drive's latest readout to ``<output>/latest`` as CSV with native column names."""
    path = f"{output_folder(spark, output)}/latest"
    canonical = to_canonical(FleetTables(spark, sf_dir, DRIVE).raw("readouts"), DRIVE)
    latest = materialize(latest_readouts(canonical, DRIVE.canonical()))
    require_unique(latest, [CANONICAL_ASSET])
    native = move_to_front(from_canonical(latest, DRIVE), DRIVE.asset, DRIVE.time)
    write_csv(native, path)
    return read_written_csv(spark, path, native.schema)


def vehicle_sorted_history_export(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the full vehicle history to ``<output>/history``, sorted by vehicle and time."""
    readouts = FleetTables(spark, sf_dir, VEHICLE).readouts()
    written = write_sorted_history(
        readouts, VEHICLE, f"{output_folder(spark, output)}/history"
    )
    return written.select("position", "seq", VEHICLE.asset, VEHICLE.time)


def vehicle_baseline_submission(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a submission to ``<output>/baseline`` that classifies every test vehicle as safe."""
    tables = FleetTables(spark, sf_dir, VEHICLE)
    test_ids = tables.readouts(TEST).select(VEHICLE.asset).distinct()
    vehicles = shuffle_join(
        test_ids, tables.specifications(), VEHICLE.asset, "left_semi"
    )
    path = f"{output_folder(spark, output)}/baseline"
    return write_submission(predict_constant(vehicles), VEHICLE.asset, path)


def drive_first_rows(
    spark: SparkSession, sf_dir: str, *, count: int = 10_000
) -> DataFrame:
    """Return the first ``count`` drive readouts in arrival order as a deterministic sample."""
    readouts = FleetTables(spark, sf_dir, DRIVE).readouts()
    return nullify_non_finite(first_rows(readouts, count))
