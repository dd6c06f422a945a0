"""Column classification and selection.

The schema is open: any column that is not a key or an outcome is a feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from assetlife.fleets import Fleet, StudyOutcome
from assetlife.functions.values import column
from assetlife.operators.frames import nullify_non_finite, require_columns

# Internal training columns are prefixed with an underscore to avoid collisions with feature names.
WEIGHT, FOLD = "_weight", "_fold"

DEFAULT_TREND_COUNT = 5
SUPPLIED_LABEL_COLUMN = "class_label"


@dataclass(frozen=True)
class FeatureColumns:
    """A model's numeric and categorical feature names, each in schema order."""

    numeric: list[str]
    categorical: list[str]

    def in_order_of(self, df: DataFrame) -> list[Column]:
        """Return the numeric and categorical features in the column order of ``df``."""
        return [
            column(name)
            for name in df.columns
            if name in self.numeric + self.categorical
        ]


def key_columns(fleet: Fleet) -> list[str]:
    """Return the columns that identify a readout."""
    return [fleet.asset, *fleet.order, "split"]


def outcome_columns(fleet: Fleet) -> list[str]:
    """Return the raw and derived outcome columns, which would leak the target as features."""
    is_study = isinstance(fleet.outcome, StudyOutcome)
    life_columns = ["rul"] if is_study else ["failure_date", "days_to_failure"]
    return [*fleet.outcome_columns, *life_columns, "label"]


def feature_columns(df: DataFrame, fleet: Fleet) -> FeatureColumns:
    """Classify features as numeric or categorical. Raise on unsupported types, such as dates."""
    features = FeatureColumns([], [])
    for field in _feature_fields(df, fleet):
        if isinstance(field.dataType, (NumericType, BooleanType)):
            features.numeric.append(field.name)
        elif isinstance(field.dataType, StringType):
            features.categorical.append(field.name)
        else:
            raise ValueError(
                f"{field.simpleString()} cannot be a feature; drop or convert it"
            )
    return features


def sensor_columns(df: DataFrame, fleet: Fleet) -> list[str]:
    """Return the non-static numeric features in schema order."""
    return [
        name
        for name in _numeric_features(df, fleet)
        if name not in fleet.static_columns
    ]


def trend_columns(
    df: DataFrame, fleet: Fleet, requested: Sequence[str] | None = None
) -> list[str]:
    """Return the columns to compute trends for, skipping any missing from ``df``.

    ``requested`` defaults to the fleet's trend columns, then to the first five numeric features.
    """
    if requested is None:
        requested = (
            fleet.trend_columns or _numeric_features(df, fleet)[:DEFAULT_TREND_COUNT]
        )
    return [name for name in requested if name in df.columns]


def empty_columns(df: DataFrame) -> list[str]:
    """Return the columns that contain only null or non-finite values."""
    counts = (
        nullify_non_finite(df)
        .agg(*(F.count(column(name)) for name in df.columns))
        .first()
    )
    return [name for name, count in zip(df.columns, counts) if count == 0]


def drop_empty_columns(train_df: DataFrame, *other_dfs: DataFrame) -> list[DataFrame]:
    """Drop the columns that are empty in ``train_df`` from all the DataFrames."""
    columns_to_drop = empty_columns(train_df)
    return [df.drop(*columns_to_drop) for df in (train_df, *other_dfs)]


def select_supplied_labels(
    labels: DataFrame,
    key: str,
    preferred: str = SUPPLIED_LABEL_COLUMN,
    within: Sequence[str] = (),
) -> DataFrame:
    """Select the keys and ``label``, read from ``preferred`` if present or else the last column."""
    require_columns(labels, [key])
    label_column = (
        preferred if preferred in labels.columns else labels.drop(*within).columns[-1]
    )
    return labels.select(
        column(key), column(label_column).cast("int").alias("label"), *within
    )


def _feature_fields(df: DataFrame, fleet: Fleet) -> list[StructField]:
    excluded = {*key_columns(fleet), *outcome_columns(fleet), WEIGHT, FOLD}
    return [field for field in df.schema if field.name not in excluded]


def _numeric_features(df: DataFrame, fleet: Fleet) -> list[str]:
    fields = _feature_fields(df, fleet)
    return [field.name for field in fields if isinstance(field.dataType, NumericType)]
