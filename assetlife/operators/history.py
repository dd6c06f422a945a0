"""Sort, deduplicate and select readouts per asset.

An asset's history is ordered by time, then by the fleet's tiebreak columns. Null times sort last,
so those readouts count as the latest. Readouts with a null asset ID are treated as one history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from assetlife.fleets import Fleet
from assetlife.functions.values import column, sort_key
from assetlife.operators.frames import (
    nullify_non_finite,
    move_to_front,
    require_columns,
)
from assetlife.operators.quantiles import integer_at_rank
from assetlife.operators.sequences import last_row, last_rows

RECENCY = "_recency"


def clean_history(readouts: DataFrame, fleet: Fleet) -> DataFrame:
    """Validate that the fleet's key columns exist and replace non-finite values with null."""
    require_columns(readouts, [fleet.asset, *fleet.order])
    return nullify_non_finite(readouts)


def latest_readouts(
    readouts: DataFrame, fleet: Fleet, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest readout per asset and ``within`` group as a whole row, including nulls.

    Uses an aggregation, which reduces rows before the shuffle and also supports streaming input.
    """
    keys = [fleet.asset, *within]
    payload = struct(*(column(name) for name in readouts.columns if name not in keys))
    grouped = clean_history(readouts, fleet).groupBy(*map(column, keys))
    latest_df = grouped.agg(max_by(payload, sort_key(*fleet.order)).alias("_rest"))
    return move_to_front(
        latest_df.select(*map(column, keys), "_rest.*"), *readouts.columns
    )


def recent_readouts(readouts: DataFrame, fleet: Fleet, count: int) -> DataFrame:
    """Return the last ``count`` readouts per asset, ranked by ``RECENCY`` (1 is the latest)."""
    return last_rows(
        clean_history(readouts, fleet), [fleet.asset], fleet.order, count, RECENCY
    )


def deduplicate_readouts(readouts: DataFrame, fleet: Fleet) -> DataFrame:
    """Keep the latest version of each readout by asset and time, dropping rows with a null key."""
    valid_df = clean_history(readouts, fleet).filter(
        column(fleet.asset).isNotNull() & column(fleet.time).isNotNull()
    )
    # Put time first in the key so that output files are sorted by time and support range scans.
    return last_row(valid_df, [fleet.time, fleet.asset], fleet.order)


def sort_history(
    readouts: DataFrame, fleet: Fleet, num_partitions: int | None = None
) -> DataFrame:
    """Sort all readouts by asset and time. A long history may span multiple partitions."""
    sort_columns = [
        column(name).asc_nulls_last() for name in (fleet.asset, *fleet.order)
    ]
    cleaned_df = clean_history(readouts, fleet)
    if num_partitions is None:
        return cleaned_df.orderBy(*sort_columns)
    return cleaned_df.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)


def first_rows(df: DataFrame, count: int, seq_column: str = "seq") -> DataFrame:
    """Return the first ``count`` rows to arrive. ``seq_column`` must hold unique integers.

    A sort with a limit would send ``count`` full rows from every task to a single task. Computing
    the cutoff instead reads only one column and lets the filter be pushed down to the scan.
    """
    if count < 1:
        raise ValueError(f"count must be at least 1, got {count}")
    cutoff = integer_at_rank(df, seq_column, lambda size: min(size, count) - 1)
    return df.filter(column(seq_column) <= cutoff)


def split_by_arrival(
    df: DataFrame, num_parts: int, seq_column: str = "seq"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the older rows and the newest ``1 / num_parts`` of rows, rounded up."""
    cutoff = integer_at_rank(
        df, seq_column, lambda size: size * (num_parts - 1) // num_parts
    )
    return df.filter(column(seq_column) < cutoff), df.filter(
        column(seq_column) >= cutoff
    )
