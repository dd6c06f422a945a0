"""Cross-validation folds grouped by asset to prevent leakage between training and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from assetlife.functions.values import column
from assetlife.operators.columns import FOLD
from assetlife.operators.joins import skew_aware_join
from assetlife.operators.sequences import SUM, add_running_aggregates
from assetlife.workspace import materialize


def assign_stratified_folds(
    assets: DataFrame, asset_key: str, stratum: str, num_folds: int
) -> DataFrame:
    """Add ``FOLD`` to a table with one row per asset. Fold sizes per stratum differ by at most 1.

    Assets are assigned round-robin, ordered by a hash of their ID, so the result is independent
    of row order and file layout.
    """
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {num_folds}")
    hashed_df = materialize(assets.withColumn("_hash", xxhash64(column(asset_key))))
    ranked_df = add_running_aggregates(
        hashed_df, stratum, ["_hash", asset_key], SUM, {"_turn": lit(1)}
    )
    fold = ((col("_turn") - 1) % num_folds).cast("int")
    return ranked_df.withColumn(FOLD, fold).drop("_hash", "_turn")


def add_asset_folds(df: DataFrame, asset_key: str, num_folds: int) -> DataFrame:
    """Assign all rows of an asset to the same ``FOLD``. Fold sizes differ by at most one asset."""
    assets = df.select(column(asset_key)).distinct().withColumn("_stratum", lit(0))
    folds_df = assign_stratified_folds(assets, asset_key, "_stratum", num_folds).drop(
        "_stratum"
    )
    return skew_aware_join(df, materialize(folds_df), asset_key)
