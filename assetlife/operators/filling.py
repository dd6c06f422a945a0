"""Forward-fill missing values per asset, assuming that unmeasured values are unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    last,
    lead,
    lit,
    sequence,
    when,
    xxhash64,
)

from assetlife.fleets import Fleet
from assetlife.functions.values import column
from assetlife.operators.history import RECENCY, clean_history, deduplicate_readouts
from assetlife.operators.quantiles import summarize
from assetlife.operators.sequences import (
    LAST_NON_NULL,
    add_running_aggregates,
    last_rows,
    ordered_window,
)


def sensor_means(readouts: DataFrame, sensors: Sequence[str]) -> dict[str, float]:
    """Return the mean of each sensor that has at least one non-missing value."""
    return {summary.column: summary.mean for summary in summarize(readouts, sensors)}


def forward_fill(
    readouts: DataFrame,
    fleet: Fleet,
    sensors: Sequence[str],
    fallback: Mapping[str, float],
) -> DataFrame:
    """Fill missing values with the asset's last non-null value, with unbounded lookback.

    If there is no earlier value or the asset ID is null, use the sensor's ``fallback``, if any.
    """
    ffill_columns = {name: f"_carried_{index}" for index, name in enumerate(sensors)}
    history_df = add_running_aggregates(
        clean_history(readouts, fleet),
        fleet.asset,
        fleet.order,
        LAST_NON_NULL,
        {ffill_columns[name]: column(name) for name in sensors},
    )
    has_asset_id = column(fleet.asset).isNotNull()
    fill_exprs = {
        name: coalesce(
            column(name),
            when(has_asset_id, col(ffill_columns[name])),
            lit(fallback.get(name)),
        )
        for name in sensors
    }
    return history_df.withColumns(fill_exprs).drop(*ffill_columns.values())


def prune_for_forward_fill(
    readouts: DataFrame, fleet: Fleet, sensors: Sequence[str], count: int
) -> DataFrame:
    """Prune readouts without changing the last ``count`` rows per asset after ``forward_fill``.

    Those rows depend on each sensor's last ``count`` non-null readouts. Keeping the last ``count``
    rows per null pattern retains them all, and tasks can select these before the shuffle.
    """
    null_mask = array(*(column(name).isNull() for name in sensors))
    hashed_df = clean_history(readouts, fleet).withColumn("_gaps", xxhash64(null_mask))
    pruned_df = last_rows(
        hashed_df, [fleet.asset, "_gaps"], fleet.order, count, RECENCY
    )
    return pruned_df.drop("_gaps", RECENCY)


def fill_calendar(
    readouts: DataFrame, fleet: Fleet, sensors: Sequence[str]
) -> DataFrame:
    """Resample each asset to daily rows from its first date to its last, forward-filling values.

    ``reported`` flags days with a readout; ``days_since_report`` counts days since the latest one.
    """
    day = column(fleet.time)
    # Deduplication leaves one readout per day, so the date range bounds each window partition.
    asset_window = ordered_window([fleet.asset], [fleet.time])
    running_window = asset_window.rowsBetween(Window.unboundedPreceding, 0)
    filled_df = deduplicate_readouts(readouts, fleet).select(
        column(fleet.asset),
        day,
        coalesce(datediff(lead(day).over(asset_window), day), lit(1)).alias(
            "_days_valid"
        ),
        *(
            last(column(name), ignorenulls=True).over(running_window).alias(name)
            for name in sensors
        ),
    )
    days_since_report = col("days_since_report")
    day_offsets = explode(sequence(lit(0), col("_days_valid") - 1))
    return filled_df.withColumn("days_since_report", day_offsets).select(
        column(fleet.asset),
        date_add(day, days_since_report).alias(fleet.time),
        (days_since_report == 0).alias("reported"),
        days_since_report,
        *map(column, sensors),
    )
