"""Streaming jobs that maintain the latest snapshot of each asset."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from assetlife.fleets import Fleet
from assetlife.functions.values import column
from assetlife.operators.datasets import build_trend_snapshot
from assetlife.operators.history import clean_history, latest_readouts
from assetlife.operators.trends import DEFAULT_WINDOW, trend_depth
from assetlife.sources.stored import KeyedTable
from assetlife.streaming.live import LiveTable, upsert_stream

# JSON options that preserve full timestamp precision and make timestamps sort lexicographically.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def live_latest_readouts(readouts: DataFrame, fleet: Fleet, folder: str) -> LiveTable:
    """Maintain each asset's latest readout, with all columns. State holds one row per asset."""
    table = KeyedTable(readouts.sparkSession, f"{folder}/latest", [fleet.asset])
    return upsert_stream(latest_readouts(readouts, fleet), table, folder)


def live_trend_snapshot(
    readouts: DataFrame, fleet: Fleet, folder: str, window: int = DEFAULT_WINDOW
) -> LiveTable:
    """Maintain each asset's latest readout with its trend features and histogram centres.

    State holds the last ``window`` readouts per asset. Evicted readouts are never needed again, and
    a late readout is either inserted in order or discarded if it is older than the window.
    """
    table = KeyedTable(readouts.sparkSession, f"{folder}/snapshot", [fleet.asset])
    valid_readouts = clean_history(readouts, fleet).where(
        column(fleet.asset).isNotNull()
    )
    recent = _recent_readouts(valid_readouts, fleet, trend_depth(window) + 1)
    return upsert_stream(
        recent, table, folder, lambda df: build_trend_snapshot(df, fleet, window=window)
    )


def _recent_readouts(readouts: DataFrame, fleet: Fleet, limit: int) -> DataFrame:
    """Emit the latest ``limit`` readouts seen so far for each asset in the micro-batch."""
    asset_col, order_cols = fleet.asset, fleet.order

    def prune_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep each asset's latest ``limit`` rows per Arrow batch to reduce shuffle skew."""
        for batch in batches:
            batch = batch.sort_by(
                [(name, "ascending") for name in (asset_col, *order_cols)]
            )
            keep_mask = np.ones(len(batch), bool)
            asset_ids = batch[asset_col]
            if len(batch) > limit:
                keep_mask[:-limit] = pc.not_equal(asset_ids[:-limit], asset_ids[limit:])
            yield batch.filter(keep_mask)

    def sort_key(readout_json: str) -> list[tuple]:
        fields = json.loads(readout_json)
        return [(name not in fields, fields.get(name)) for name in order_cols]

    def update_state(
        key: tuple, new_readouts: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        recent = state.get[0] if state.exists else []
        for pdf in new_readouts:
            recent = sorted([*recent, *pdf["readout"]], key=sort_key)[-limit:]
        state.update((recent,))
        yield pd.DataFrame({"readout": recent})

    serialized = readouts.mapInArrow(prune_batches, readouts.schema).select(
        column(asset_col).alias("asset"),
        to_json(struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS).alias("readout"),
    )
    recent_json = serialized.groupBy("asset").applyInPandasWithState(
        update_state,
        "readout string",
        "recent array<string>",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    parsed = from_json(
        "readout", readouts.schema, _MICROSECOND_TIMESTAMP_OPTIONS
    ).alias("readout")
    return recent_json.select(parsed).select("readout.*")
