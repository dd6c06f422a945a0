"""Input datasets and helpers shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from assetlife.concurrency import map_concurrently
from assetlife.fleets import CANONICAL_TIME, FLEETS, RESULT_ASSET, Fleet
from assetlife.functions.values import column
from assetlife.operators.datasets import build_case_snapshot, build_snapshot
from assetlife.operators.frames import union_tagged
from assetlife.operators.labels import DEFAULT_HORIZON_DAYS, add_label, horizon_samples
from assetlife.sources.schemas import TEST, TRAIN, VALIDATION
from assetlife.sources.stored import ModelStore
from assetlife.sources.tables import FleetTables

# Tree counts: small for quick or repeated fits, large for production models.
SMALL_FOREST = 50
LARGE_FOREST = 200


def asset_and_time(fleet: Fleet) -> list[Column]:
    """Return the fleet's key columns, aliased to the result names shared by all fleets."""
    return [
        column(fleet.asset).alias(RESULT_ASSET),
        column(fleet.time).alias(CANONICAL_TIME),
    ]


def run_for_both_fleets(
    spark: SparkSession, data_dir: str, job: Callable[[FleetTables], DataFrame]
) -> DataFrame:
    """Run a job on each fleet's tables and union the results, tagged with a ``fleet`` column."""
    results = map_concurrently(
        spark, lambda fleet: job(FleetTables(spark, data_dir, fleet)), FLEETS
    )
    return union_tagged("fleet", {fleet.name: df for fleet, df in zip(FLEETS, results)})


def columns_or_nulls(
    df: DataFrame, names: Sequence[str], data_type: str
) -> list[Column]:
    """Return the named columns, substituting typed nulls for any dropped by preprocessing."""
    existing_cols = df.columns
    null = lit(None).cast(data_type)
    return [
        column(name) if name in existing_cols else null.alias(name) for name in names
    ]


def save_model_if_requested(
    spark: SparkSession, model: PipelineModel, output: str | None
) -> None:
    """Save the model if an ``output`` directory is given."""
    if output:
        ModelStore(spark, output).save(model)


def vehicle_samples(tables: FleetTables) -> DataFrame:
    """Each training vehicle at its last readout, with attributes, outcome and class."""
    snapshot = build_snapshot(
        tables.readouts(TRAIN), tables.fleet, *tables.training_sides()
    )
    return add_label(snapshot, tables.fleet)


def vehicle_cases(tables: FleetTables) -> DataFrame:
    """Return each validation vehicle's latest readout with its attributes and provided label."""
    side_tables = tables.specifications(), tables.asset_labels()
    return build_snapshot(tables.readouts(VALIDATION), tables.fleet, *side_tables)


def vehicles_by_split(tables: FleetTables, *splits: str) -> DataFrame:
    """Return each vehicle's latest readout and attributes per split (all splits by default)."""
    specifications = tables.specifications()
    return build_snapshot(
        tables.readouts(*splits), tables.fleet, specifications, within=["split"]
    )


def drive_samples(
    tables: FleetTables, horizon_days: int = DEFAULT_HORIZON_DAYS
) -> DataFrame:
    """Return labelled training readouts within ``horizon_days`` before each drive's failure."""
    return horizon_samples(tables.readouts(TRAIN), tables.fleet, horizon_days)


def drive_cases(tables: FleetTables) -> DataFrame:
    """Return validation and test cases: ``id``, label and the drive's latest readout per split."""
    holdout_df = tables.readouts(VALIDATION, TEST)
    return build_case_snapshot(
        holdout_df, tables.fleet, tables.asset_labels(), within=["split"]
    )
