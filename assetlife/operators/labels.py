"""Derive remaining life and urgency class labels from failures and study outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, get, lit, struct, when

from assetlife.fleets import FailureFlag, Fleet, StudyOutcome
from assetlife.functions.life import (
    censored_remaining_life,
    days_between,
    urgency_class,
)
from assetlife.functions.values import column
from assetlife.operators.columns import WEIGHT
from assetlife.operators.frames import (
    nullify_non_finite,
    move_to_front,
    require_columns,
)
from assetlife.operators.joins import skew_aware_join
from assetlife.workspace import materialize

DEFAULT_HORIZON_DAYS = 60
MAX_CLASSES = 100


def failure_events(readouts: DataFrame, fleet: Fleet) -> DataFrame:
    """Return the asset ID and time of each failure readout with a non-null asset ID."""
    if not isinstance(fleet.outcome, FailureFlag):
        raise ValueError(f"the readouts of fleet {fleet.name!r} have no failure flag")
    require_columns(readouts, [fleet.asset, fleet.time, fleet.outcome.flag])
    is_failure = (column(fleet.outcome.flag) == 1) & column(fleet.asset).isNotNull()
    return readouts.filter(is_failure).select(column(fleet.asset), column(fleet.time))


def failure_summary(readouts: DataFrame, fleet: Fleet) -> DataFrame:
    """Return each failed asset's latest ``failure_date``, ``failure_rows`` and ``failure_days``."""
    day = column(fleet.time)
    return (
        failure_events(readouts, fleet)
        .groupBy(column(fleet.asset))
        .agg(
            F.max(day).alias("failure_date"),
            F.count("*").alias("failure_rows"),
            count_distinct(day).alias("failure_days"),
        )
    )


def failure_dates(readouts: DataFrame, fleet: Fleet) -> DataFrame:
    """Return the latest ``failure_date`` per failed asset, regardless of arrival order."""
    return failure_summary(readouts, fleet).select(column(fleet.asset), "failure_date")


def filter_failed_assets(readouts: DataFrame, fleet: Fleet) -> DataFrame:
    """Return all readouts of assets that failed at least once."""
    failed_assets = (
        failure_events(readouts, fleet).select(column(fleet.asset)).distinct()
    )
    filtered_df = skew_aware_join(
        readouts, materialize(failed_assets), fleet.asset, "left_semi"
    )
    return move_to_front(filtered_df, *readouts.columns)


def add_label(df: DataFrame, fleet: Fleet, life_column: str | None = None) -> DataFrame:
    """Add the urgency class as ``label``.

    Remaining life is read from ``life_column`` if given. Otherwise it is derived and added as
    ``rul`` from a study outcome, or as ``days_to_failure`` from ``failure_date``.
    """
    if life_column is None and isinstance(fleet.outcome, StudyOutcome):
        input_columns = [fleet.time, fleet.outcome.length, fleet.outcome.repaired]
        require_columns(df, input_columns)
        life_column = "rul"
        df = df.withColumn(
            life_column, censored_remaining_life(*map(column, input_columns))
        )
    elif life_column is None:
        life_column = "days_to_failure"
        if "failure_date" in df.columns:
            require_columns(df, [fleet.time])
            time_type = df.schema[fleet.time].dataType
            days_to_failure = days_between(
                column(fleet.time), col("failure_date"), time_type
            )
            df = df.withColumn(life_column, days_to_failure)
    require_columns(df, [life_column])
    return df.withColumn(
        "label", urgency_class(column(life_column), fleet.class_bounds)
    )


def label_by_outcome(
    readouts: DataFrame, outcomes: DataFrame, fleet: Fleet
) -> DataFrame:
    """Inner-join readouts to their asset's study outcome and add ``rul`` and ``label``."""
    return add_label(
        nullify_non_finite(skew_aware_join(readouts, outcomes, fleet.asset)), fleet
    )


def label_by_failure(readouts: DataFrame, fleet: Fleet) -> DataFrame:
    """Add ``failure_date``, ``days_to_failure`` and ``label`` (0 for assets that never failed)."""
    failures = materialize(failure_dates(readouts, fleet))
    return add_label(
        nullify_non_finite(skew_aware_join(readouts, failures, fleet.asset, "left")),
        fleet,
    )


def filter_within_horizon(labelled_df: DataFrame, horizon_days: int) -> DataFrame:
    """Keep readouts from ``horizon_days`` before their asset's failure through the failure date."""
    return labelled_df.filter(col("days_to_failure").between(0, horizon_days))


def horizon_samples(
    readouts: DataFrame, fleet: Fleet, horizon_days: int = DEFAULT_HORIZON_DAYS
) -> DataFrame:
    """Return labelled readouts within the pre-failure horizon, for failed assets only."""
    failures = materialize(failure_dates(readouts, fleet))
    labelled_df = add_label(
        nullify_non_finite(skew_aware_join(readouts, failures, fleet.asset)), fleet
    )
    return filter_within_horizon(labelled_df, horizon_days)


def label_changes(
    readouts: DataFrame, outcomes: DataFrame, revised_outcomes: DataFrame, fleet: Fleet
) -> DataFrame:
    """Return the readouts whose label differs between ``outcomes`` and ``revised_outcomes``.

    Adds ``old_label`` (null if the asset had no previous outcome) and ``new_label``.
    """

    def to_struct(df: DataFrame, name: str) -> DataFrame:
        outcome = struct(*map(column, fleet.outcome_columns))
        return df.select(column(fleet.asset), outcome.alias(name))

    joined_df = to_struct(revised_outcomes, "new").join(
        to_struct(outcomes, "old"), fleet.asset, "left"
    )
    label_exprs = {}
    for version in ("old", "new"):
        outcome = col(version)
        rul = censored_remaining_life(
            column(fleet.time), *(outcome[name] for name in fleet.outcome_columns)
        )
        label = urgency_class(rul, fleet.class_bounds)
        label_exprs[f"{version}_label"] = when(outcome.isNotNull(), label)
    return (
        skew_aware_join(readouts, materialize(joined_df), fleet.asset)
        .withColumns(label_exprs)
        .filter(~col("old_label").eqNullSafe(col("new_label")))
        .drop("old", "new")
    )


def distinct_classes(labelled_df: DataFrame) -> list[int]:
    """Return the distinct labels in ascending order. Raise if there are over ``MAX_CLASSES``."""
    label_rows = (
        labelled_df.select("label").dropna().distinct().limit(MAX_CLASSES + 1).collect()
    )
    if len(label_rows) > MAX_CLASSES:
        raise ValueError(
            f"the label has more than {MAX_CLASSES} values, so it is not a class"
        )
    return sorted(int(row.label) for row in label_rows)


def class_counts(labelled_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``samples`` in each observed class."""
    return labelled_df.groupBy(*by, "label").agg(F.count("*").alias("samples"))


def class_balance(
    labelled_df: DataFrame, asset_key: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``samples``, distinct ``assets``, ``share`` and ``weight`` per group and class."""
    counts_df = labelled_df.groupBy(*by, "label").agg(
        F.count("*").alias("samples"), count_distinct(column(asset_key)).alias("assets")
    )
    group_window = Window.partitionBy(*by)
    total = F.sum("samples").over(group_window)
    return counts_df.select(
        "*",
        (col("samples") / total).alias("share"),
        (total / (F.count("*").over(group_window) * col("samples"))).alias("weight"),
    )


def add_balanced_weights(samples: DataFrame, fleet: Fleet) -> DataFrame:
    """Add a ``WEIGHT`` column with mean 1 that gives each observed class equal total weight."""
    label = col("label")
    counts = samples.agg(
        *(count_if(label == class_id) for class_id in fleet.classes)
    ).first()
    num_observed_classes = sum(count > 0 for count in counts)
    weights = [
        sum(counts) / (num_observed_classes * count) if count else 0.0
        for count in counts
    ]
    return samples.withColumn(WEIGHT, get(lit(weights), label))
