"""Joins to side tables, which have one or very few rows per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, DateType, NumericType

from assetlife.functions.values import column
from assetlife.operators.frames import require_columns
from assetlife.operators.skew import find_hot_keys
from assetlife.settings import MAX_BROADCAST_BYTES

_SALT = "_salt"
_SALT_BUCKETS = "_shares"

# Estimated hash table row size: fixed overhead plus one slot per column, excluding string data.
_ROW_BYTES = 32
_SLOT_BYTES = 8


def shuffle_join(
    snapshot_df: DataFrame, side_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join a side table to a DataFrame with few rows per key. Null keys never match.

    Both sides grow with the fleet, so neither is broadcast. Spark would decide based on file size,
    but a few megabytes of compressed attributes can expand to hundreds on the driver.
    """
    _check_join_columns(snapshot_df, side_df, key, how)
    return snapshot_df.join(side_df.hint("merge"), key, how)


def skew_aware_join(
    df: DataFrame, side_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a side table to a DataFrame whose join key may be heavily skewed.

    A side table estimated at up to ``MAX_BROADCAST_BYTES`` is broadcast to avoid shuffling ``df``.
    Otherwise both sides are shuffled, with each hot key salted across several tasks. Streaming
    input cannot be sampled for hot keys and is not salted.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    _check_join_columns(df, side_df, key, how)
    if _fits_broadcast(side_df):
        return df.join(broadcast(side_df), key, how)
    hot_keys = None if df.isStreaming else find_hot_keys(df, key)
    if hot_keys is None:
        return df.join(side_df, key, how)

    # Salt by partition ID, which, unlike a random salt, is stable across task retries.
    num_buckets = col(_SALT_BUCKETS)
    salted_df = _add_salt_buckets(df, hot_keys, key).withColumn(
        _SALT, spark_partition_id() % num_buckets
    )
    salts = explode(sequence(lit(0), num_buckets - 1))
    replicated_df = (
        _add_salt_buckets(side_df, hot_keys, key)
        .withColumn(_SALT, salts)
        .drop(_SALT_BUCKETS)
    )
    return salted_df.join(replicated_df, [key, _SALT], how).drop(_SALT, _SALT_BUCKETS)


def join_within_split(df: DataFrame, side_df: DataFrame, key: str) -> DataFrame:
    """Run an inner ``skew_aware_join`` on ``key``, and also on ``split`` if both sides have it."""
    if "split" not in set(df.columns) & set(side_df.columns):
        return skew_aware_join(df, side_df, key)
    require_columns(df, [key])
    require_columns(side_df, [key])
    composite_key = when(column(key).isNotNull(), struct("split", column(key)))
    side_df = side_df.withColumn("_scoped", composite_key).drop("split", key)
    return skew_aware_join(
        df.withColumn("_scoped", composite_key), side_df, "_scoped"
    ).drop("_scoped")


def semi_join_on_keys(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key appears in ``changes_df``. Both have one row per key.

    The join is null-safe. Changed keys estimated at up to ``MAX_BROADCAST_BYTES`` are broadcast,
    so a small change never shuffles a large table. Date keys are also filtered to the changed
    range, so the scan can skip data outside it.
    """
    for name in keys:
        if changes_df.schema[name].dataType == DateType():
            min_date, max_date = changes_df.agg(
                F.min(column(name)), F.max(column(name))
            ).first()
            target_df = target_df.filter(
                column(name).between(min_date, max_date) | column(name).isNull()
            )
    aliases = [f"_key_{index}" for index in range(len(keys))]
    changed_keys = changes_df.select(*map(column, keys)).toDF(*aliases)
    if _fits_broadcast(changed_keys):
        changed_keys = broadcast(changed_keys)
    join_conditions = [
        column(name).eqNullSafe(col(alias)) for name, alias in zip(keys, aliases)
    ]
    return target_df.join(changed_keys, join_conditions, "left_semi")


def _add_salt_buckets(df: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    """Add the number of salt buckets for each row's key, defaulting to 1."""
    buckets_df = broadcast(hot_keys.toDF("_heavy_key", _SALT_BUCKETS))
    joined_df = df.join(buckets_df, column(key).eqNullSafe(col("_heavy_key")), "left")
    return joined_df.withColumn(_SALT_BUCKETS, coalesce(_SALT_BUCKETS, lit(1))).drop(
        "_heavy_key"
    )


def _fits_broadcast(df: DataFrame) -> bool:
    row_bytes = lit(_ROW_BYTES + _SLOT_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, DateType, BooleanType)):
            row_bytes += coalesce(
                octet_length(column(field.name).cast("string")), lit(0)
            )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES.get(
        df.sparkSession
    )


def _check_join_columns(df: DataFrame, side_df: DataFrame, key: str, how: str) -> None:
    require_columns(df, [key])
    require_columns(side_df, [key])
    duplicate_columns = sorted((set(df.columns) & set(side_df.columns)) - {key})
    if duplicate_columns and how not in ("left_semi", "left_anti"):
        raise ValueError(f"both sides of the join have the columns {duplicate_columns}")
