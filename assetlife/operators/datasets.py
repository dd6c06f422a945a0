"""Build labelled training and evaluation datasets from readouts and side tables.

Histories are reduced to their latest row before any join, so joins process one row per asset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from assetlife.fleets import FailureFlag, Fleet
from assetlife.functions.life import week_start
from assetlife.functions.values import column
from assetlife.operators.frames import nullify_non_finite
from assetlife.operators.histograms import add_histogram_centers
from assetlife.operators.history import latest_readouts
from assetlife.operators.joins import shuffle_join, skew_aware_join, join_within_split
from assetlife.operators.labels import add_label, failure_dates
from assetlife.operators.sequences import last_row
from assetlife.operators.trends import DEFAULT_WINDOW, add_trends, latest_trends
from assetlife.workspace import materialize


def build_snapshot(
    readouts: DataFrame, fleet: Fleet, *side_dfs: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest readout per asset, inner-joined to each side table."""
    return join_side_tables(latest_readouts(readouts, fleet, within), fleet, side_dfs)


def build_trend_snapshot(
    readouts: DataFrame,
    fleet: Fleet,
    *side_dfs: DataFrame,
    sensors: Sequence[str] | None = None,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Like ``build_snapshot``, but add per-asset trends and the fleet's histogram centres."""
    latest_df = latest_trends(readouts, fleet, sensors, window)
    return join_side_tables(
        add_histogram_centers(latest_df, *fleet.histograms), fleet, side_dfs
    )


def build_labelled_trend_snapshot(
    readouts: DataFrame,
    fleet: Fleet,
    *side_dfs: DataFrame,
    sensors: Sequence[str] | None = None,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Like ``build_trend_snapshot``, but add remaining life and the class label.

    For a fleet with study outcomes, ``side_dfs`` must include them. A fleet with a failure flag is
    labelled from its own readouts, and assets that never failed are kept.
    """
    snapshot_df = build_trend_snapshot(
        readouts, fleet, *side_dfs, sensors=sensors, window=window
    )
    return label_snapshot(snapshot_df, readouts, fleet)


def label_snapshot(
    snapshot_df: DataFrame, readouts: DataFrame, fleet: Fleet
) -> DataFrame:
    """Add remaining life and label from outcomes in ``snapshot_df`` or failures in ``readouts``."""
    if isinstance(fleet.outcome, FailureFlag):
        snapshot_df = shuffle_join(
            snapshot_df, failure_dates(readouts, fleet), fleet.asset, "left"
        )
    return add_label(snapshot_df, fleet)


def build_trend_history(
    readouts: DataFrame, fleet: Fleet, side_df: DataFrame
) -> DataFrame:
    """Return all readouts of assets in ``side_df``, with the ``build_trend_snapshot`` columns."""
    enriched_df = add_histogram_centers(add_trends(readouts, fleet), *fleet.histograms)
    return skew_aware_join(enriched_df, nullify_non_finite(side_df), fleet.asset)


def map_labels_to_assets(id_mapping: DataFrame, labels: DataFrame) -> DataFrame:
    """Map evaluation case labels to assets, returning one row per labelled ``id`` and split."""
    return join_within_split(id_mapping, labels, "id")


def build_case_snapshot(
    readouts: DataFrame, fleet: Fleet, cases: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Join each evaluation case to its asset's latest readout. Many cases may share an asset."""
    latest_df = materialize(latest_readouts(readouts, fleet, within))
    return join_within_split(cases, latest_df, fleet.asset)


def build_weekly_snapshots(
    readouts: DataFrame, fleet: Fleet, sensors: Sequence[str]
) -> DataFrame:
    """Return the last readout per asset and week before any failure, with trends and labels.

    An asset's final readout is either a failure or right-censored, so a single snapshot never
    contains the intermediate classes. Weekly snapshots include them.
    """
    valid_df = readouts.filter(
        column(fleet.asset).isNotNull() & column(fleet.time).isNotNull()
    )
    failures = materialize(failure_dates(valid_df, fleet))
    # Trends use trailing windows, so truncating a history at its failure does not change them.
    joined_df = skew_aware_join(
        add_trends(valid_df, fleet, sensors), failures, fleet.asset, "left"
    )
    days_left = col("days_to_failure")
    active_df = add_label(joined_df, fleet).filter(days_left.isNull() | (days_left > 0))
    with_week_df = active_df.withColumn("week_start", week_start(column(fleet.time)))
    return last_row(with_week_df, [fleet.asset, "week_start"], fleet.order)


def join_side_tables(
    snapshot_df: DataFrame, fleet: Fleet, side_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Inner-join each side table to a snapshot with one row per asset."""
    for side_df in side_dfs:
        snapshot_df = shuffle_join(
            snapshot_df, nullify_non_finite(side_df), fleet.asset
        )
    return snapshot_df
