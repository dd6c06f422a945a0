"""Data profiling and quality checks for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assetlife.fleets import DRIVE, VEHICLE
from assetlife.functions.values import explode_entries
from assetlife.operators import quality
from assetlife.operators.frames import union_tagged
from assetlife.plans._shared import run_for_both_fleets
from assetlife.sources.schemas import TEST, TRAIN, VALIDATION
from assetlife.sources.tables import FleetTables, read_table

_KEYS = {
    "vehicle_readouts": (["vehicle_id"], ["vehicle_id", "time_step"]),
    "drive_readouts": (["serial_number"], ["serial_number", "date"]),
    "vehicle_specs": (["vehicle_id"],),
    "vehicle_outcomes": (["vehicle_id"],),
    "drive_ids": (["serial_number"],),
}


def readout_table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile row counts, column types and non-missing counts of both readout tables by split."""
    return run_for_both_fleets(
        spark,
        sf_dir,
        lambda tables: quality.profile_columns(tables.readouts(), ["split"]),
    )


def approx_distinct_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each drive column's cardinality, to size encodings and detect constant sensors."""
    readouts = FleetTables(spark, sf_dir, DRIVE).readouts()
    return quality.estimate_distinct(readouts.drop("seq"), ["split"])


def history_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distribution of readout counts per asset for each fleet and split."""

    def count_history_lengths(tables: FleetTables) -> DataFrame:
        return quality.history_length_counts(tables.readouts(), tables.fleet, ["split"])

    return run_for_both_fleets(spark, sf_dir, count_history_lengths)


def key_uniqueness_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether the keys used by snapshots and joins are unique."""

    def check_table(table: str) -> DataFrame:
        df = read_table(spark, sf_dir, table)
        results = {
            ",".join(key): quality.check_key_uniqueness(df, key) for key in _KEYS[table]
        }
        return union_tagged("key_name", results)

    return union_tagged("table_name", {table: check_table(table) for table in _KEYS})


def join_coverage_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find unmatched assets that joins to attributes, outcomes and labels would silently drop."""

    def find_unmatched_assets(tables: FleetTables) -> DataFrame:
        join_key = tables.fleet.asset
        split = col("split")
        assets = (
            tables.readouts()
            .select("split", join_key)
            .filter(col(join_key).isNotNull())
            .distinct()
        )
        side_tables = {"labelled": tables.asset_labels()}
        if tables.fleet == VEHICLE:
            side_tables.update(
                specified=tables.raw("specs"), concluded=tables.outcomes()
            )
            problem_conditions = {
                "no_specification": ~col("specified"),
                "no_outcome": (split == TRAIN) & ~col("concluded"),
                "no_label": (split == VALIDATION) & ~col("labelled"),
            }
        else:
            assets = assets.filter(split.isin(VALIDATION, TEST))
            side_tables.update(bridged=tables.raw("ids"))
            problem_conditions = {
                "no_id": ~col("bridged"),
                "no_label": col("bridged") & ~col("labelled"),
            }
        flagged = quality.add_match_flags(assets, join_key, **side_tables).select(
            "split",
            col(join_key).cast("string").alias("asset_id"),
            explode_entries(
                problem_conditions.items(), "problem string, applies boolean"
            ),
        )
        return flagged.filter("applies").drop("applies")

    return run_for_both_fleets(spark, sf_dir, find_unmatched_assets)


def drive_column_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which drive columns are features, empty in the training split or used for trends."""
    readouts = FleetTables(spark, sf_dir, DRIVE).readouts()
    return quality.column_roles(readouts, DRIVE, col("split") == TRAIN)


def submission_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each vehicle model submitted exactly one valid class per labelled vehicle."""
    tables = FleetTables(spark, sf_dir, VEHICLE)
    return quality.check_submissions(
        tables.submissions(), tables.case_labels(), VEHICLE
    )
