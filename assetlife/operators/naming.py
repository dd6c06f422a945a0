"""Convert between fleet-specific key column names and the canonical ``Asset_ID`` and ``time``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from assetlife.fleets import CANONICAL_ASSET, CANONICAL_TIME, RESULT_ASSET, Fleet
from assetlife.operators.frames import require_columns


def to_canonical(
    df: DataFrame, fleet: Fleet, *, asset: str | None = None, time: str | None = None
) -> DataFrame:
    """Rename the fleet's key columns, or the given overrides, to the canonical names.

    Keys that are already canonical are unchanged. Raises ``ValueError`` if neither name exists.
    """
    renames = {
        asset or fleet.asset: CANONICAL_ASSET,
        time or fleet.time: CANONICAL_TIME,
    }
    return _rename_if_needed(df, renames)


def from_canonical(df: DataFrame, fleet: Fleet) -> DataFrame:
    """Restore the fleet's native key column names. Both canonical keys must be present."""
    require_columns(df, [CANONICAL_ASSET, CANONICAL_TIME])
    return ensure_native(df, fleet)


def ensure_native(df: DataFrame, fleet: Fleet) -> DataFrame:
    """Rename canonical or result key columns to the fleet's native names where needed."""
    asset_col = CANONICAL_ASSET if RESULT_ASSET not in df.columns else RESULT_ASSET
    return _rename_if_needed(df, {asset_col: fleet.asset, CANONICAL_TIME: fleet.time})


def _rename_if_needed(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    columns = df.columns
    pending = {old: new for old, new in renames.items() if new not in columns}
    for old, new in pending.items():
        if old not in columns:
            raise ValueError(
                f"the table lacks a column {old!r} or {new!r}; it has {columns}"
            )
    return df.withColumnsRenamed(pending) if pending else df
