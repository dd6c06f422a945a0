"""Imputation, scaling and encoding jobs.

Statistics are fitted on training rows only and applied unchanged to all other rows. Jobs with an
``output`` save the fitted stage there, so ``ModelStore`` can load it for use on other data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assetlife.concurrency import run_concurrently
from assetlife.fleets import DRIVE, VEHICLE
from assetlife.functions.values import reading, explode_entries
from assetlife.learning.categorical import (
    MAX_CATEGORIES,
    CategoryEncoder,
    CategoryImputer,
)
from assetlife.learning.features import FeatureEncoder
from assetlife.learning.numeric import NumericPreprocessor
from assetlife.operators.columns import drop_empty_columns, feature_columns
from assetlife.operators.frames import nullify_non_finite, create_small_dataframe
from assetlife.operators.history import latest_readouts
from assetlife.operators.quantiles import exact_quantiles
from assetlife.operators.statistics import (
    DEFAULT_RANK_ERROR,
    estimate_quantiles,
    most_frequent,
)
from assetlife.plans._shared import drive_samples, columns_or_nulls, vehicles_by_split
from assetlife.sources.schemas import TEST, TRAIN, VALIDATION
from assetlife.sources.stored import ModelStore
from assetlife.sources.tables import FleetTables
from assetlife.workspace import materialize, output_folder

_QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def vehicle_imputer_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each sensor's fill value for median, mean and most-frequent imputation."""
    tables = FleetTables(spark, sf_dir, VEHICLE)
    train_df = tables.readouts(TRAIN)
    sensors = tables.sensors()
    medians, modes = run_concurrently(
        spark,
        lambda: exact_quantiles(train_df, sensors, [0.5]),
        lambda: most_frequent(train_df, {name: reading(name) for name in sensors}),
    )
    rows = [
        (stats.column, stats.observed, median, stats.mean, modes[stats.column])
        for stats, (median,) in medians.items()
    ]
    schema = "feature string, observed bigint, median double, mean double, most_frequent double"
    return create_small_dataframe(spark, rows, schema)


def approx_sensor_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quartiles for every vehicle sensor in a single pass."""
    tables = FleetTables(spark, sf_dir, VEHICLE)
    train_df = tables.readouts(TRAIN)
    sensors = tables.sensors()
    estimates = estimate_quantiles(train_df, sensors, list(_QUARTILES.values()))
    quartiles = [
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUARTILES)
    ]
    return estimates.select("feature", "observed", *quartiles)


def drive_usable_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all drive readouts, dropping columns that are empty in the training split."""
    tables = FleetTables(spark, sf_dir, DRIVE)
    _, pruned = drop_empty_columns(tables.readouts(TRAIN), tables.readouts())
    return nullify_non_finite(pruned)


def drive_median_imputation(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Impute missing numeric values in drive readouts with the training medians."""
    readouts = FleetTables(spark, sf_dir, DRIVE).readouts()
    numeric_cols = feature_columns(readouts, DRIVE).numeric
    imputer = NumericPreprocessor(inputCols=numeric_cols, scale=False)
    imputed = _fit_and_save(imputer, readouts, output).transform(readouts)
    return imputed.select(
        "seq", "split", *columns_or_nulls(imputed, numeric_cols, "double")
    )


def vehicle_robust_scaling(
    spark: SparkSession,
    sf_dir: str,
    *,
    quantile_range: Sequence[float] = VEHICLE.quantile_range,
    output: str | None = None,
) -> DataFrame:
    """Scale each sensor by its training median and interquartile range, preserving outliers."""
    tables = FleetTables(spark, sf_dir, VEHICLE)
    readouts = tables.readouts()
    sensors = tables.sensors()
    scaler = NumericPreprocessor(inputCols=sensors, quantileRange=[*quantile_range])
    scaled = _fit_and_save(scaler, readouts, output).transform(readouts)
    return scaled.select("seq", "split", *columns_or_nulls(scaled, sensors, "double"))


def approx_drive_robust_scaling(
    spark: SparkSession,
    sf_dir: str,
    *,
    counters: Sequence[str] = ("smart_1_raw", "smart_9_raw", "smart_241_raw"),
    output: str | None = None,
) -> DataFrame:
    """Impute and scale high-cardinality drive counters by approximate quantiles, in long format."""
    readouts = FleetTables(spark, sf_dir, DRIVE).readouts()
    scaler = NumericPreprocessor(inputCols=list(counters), rankError=DEFAULT_RANK_ERROR)
    entries = [
        (stats.column, stats.lower, stats.median, stats.upper, stats.prepared())
        for stats in _fit_and_save(scaler, readouts, output).statistics
    ]
    entry_schema = (
        "feature string, q25 double, median double, q75 double, scaled double"
    )
    long_df = readouts.select("seq", "split", explode_entries(entries, entry_schema))
    return long_df.select("seq", "feature", "split", *_QUARTILES, "scaled")


def vehicle_category_imputation(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Impute missing vehicle attributes with the most frequent training category."""
    tables = FleetTables(spark, sf_dir, VEHICLE)
    vehicles = tables.specifications(with_split=True)
    attributes = tables.attributes()
    imputer = CategoryImputer(inputCols=attributes)
    imputed = _fit_and_save(imputer, vehicles, output).transform(vehicles)
    return imputed.select(
        VEHICLE.asset, "split", *columns_or_nulls(imputed, attributes, "string")
    )


def vehicle_one_hot(
    spark: SparkSession,
    sf_dir: str,
    *,
    max_categories: int = MAX_CATEGORIES,
    output: str | None = None,
) -> DataFrame:
    """One-hot encode vehicle attributes using the training categories, in long format."""
    tables = FleetTables(spark, sf_dir, VEHICLE)
    vehicles = tables.specifications(with_split=True)
    attributes = tables.attributes()
    encoder = CategoryEncoder(inputCols=attributes, maxCategories=max_categories)
    return _fit_and_save(encoder, vehicles, output).indicator_rows(
        vehicles, [VEHICLE.asset]
    )


def vehicle_feature_matrix(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Impute, scale and encode each vehicle's latest readout into a long-format feature matrix."""
    vehicles = materialize(vehicles_by_split(FleetTables(spark, sf_dir, VEHICLE)))
    encoder = FeatureEncoder.for_fleet(VEHICLE, feature_columns(vehicles, VEHICLE))
    return _fit_and_save(encoder, vehicles, output).cells(
        vehicles, ["split", VEHICLE.asset]
    )


def drive_feature_matrix(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Impute and encode drive samples and snapshots into an unscaled long-format feature matrix."""
    tables = FleetTables(spark, sf_dir, DRIVE)
    held_out = tables.readouts(VALIDATION, TEST).filter(col(DRIVE.asset).isNotNull())
    latest = latest_readouts(held_out, DRIVE, within=["split"])
    samples = materialize(
        drive_samples(tables).drop("failure_date", "days_to_failure", "label")
    )
    encoder = FeatureEncoder.for_fleet(
        DRIVE, feature_columns(samples, DRIVE), scale=False
    )
    encoder_model = _fit_and_save(encoder, samples, output)
    long_df = encoder_model.cells(samples.unionByName(latest), ["seq", "split"])
    return long_df.select("seq", "position", "split", "feature", "value")


def _fit_and_save(estimator: Estimator, df: DataFrame, output: str | None) -> Model:
    spark = df.sparkSession
    model = estimator.fit(df.filter(col("split") == TRAIN))
    ModelStore(spark, output_folder(spark, output)).save(model)
    return model
