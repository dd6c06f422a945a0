"""Detect skewed keys that have too many rows for a single task.

A *share* is the row budget for one key in one task: a quarter of the average shuffle partition
size or ``MIN_SHARE_ROWS``, whichever is larger. A table of any size has at most four shares per
partition, which bounds the sample size and the data collected to the driver.

Sampling only affects how the work is partitioned. Results are the same for any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    desc,
    from_json,
    get,
    lit,
    sort_array,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from assetlife.functions.values import column, sort_key
from assetlife.operators.frames import create_small_dataframe
from assetlife.settings import MIN_SHARE_ROWS, SHUFFLE_PARTITIONS

_SHARES_PER_PARTITION = 4
_SAMPLES_PER_SHARE = 64


@dataclass(frozen=True)
class Segmentation:
    """A partitioning of ordered groups into consecutive segments of about one share each.

    Attributes:
        is_cut: True for rows whose group is split into multiple segments.
        segment: The row's segment index, non-decreasing in the group's sort order.
    """

    is_cut: Column
    segment: Column


@dataclass(frozen=True)
class _Sample:
    rows: DataFrame
    rows_per_share: int
    max_shares: int


def find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return a small ``key``, ``shares`` table of keys exceeding one share, or None if none do."""
    sample = _sample(df.select(column(key).alias("key")))
    if sample is None:
        return None
    shares = ceil(F.count("*") / sample.rows_per_share).cast("int")
    hot_keys_df = (
        sample.rows.groupBy("key").agg(shares.alias("shares")).filter(col("shares") > 1)
    )
    rows = hot_keys_df.orderBy(desc("shares")).limit(sample.max_shares).collect()
    return (
        create_small_dataframe(df.sparkSession, rows, hot_keys_df.schema)
        if rows
        else None
    )


def find_cuts(df: DataFrame, key: str, order: Sequence[str]) -> Segmentation | None:
    """Choose segment boundaries for groups exceeding one share, or return None if none do.

    Boundaries use the full sort key, so even rows with the same timestamp can be split.
    """
    position = sort_key(key, *order)
    sample = _sample(df.select(column(key).alias("key"), position.alias("position")))
    if sample is None:
        return None
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("position"))
    boundaries = (
        sample.rows.withColumn("place", row_number)
        .filter(col("place") % sample.rows_per_share == 0)
        .orderBy("position")
        .limit(sample.max_shares)
        .select("key", to_json("position").alias("position"))
        .collect()
    )
    if not boundaries:
        return None

    hot_keys = {boundary.key for boundary in boundaries}
    is_hot_key = coalesce(column(key).isin(hot_keys - {None}), lit(False))
    if None in hot_keys:
        is_hot_key = is_hot_key | column(key).isNull()
    boundary_positions = from_json(
        lit("[" + ",".join(boundary.position for boundary in boundaries) + "]"),
        ArrayType(sample.rows.schema["position"].dataType),
    )
    segment_index = _count_below(
        sort_array(boundary_positions), len(boundaries), position
    )
    return Segmentation(is_hot_key, when(is_hot_key, segment_index).otherwise(0))


def _count_below(sorted_array: Column, size: int, value: Column) -> Column:
    """Count elements less than ``value`` in a sorted array of length ``size`` by binary search."""
    steps = lit([1 << bit for bit in reversed(range(size.bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)


def _sample(df: DataFrame) -> _Sample | None:
    """Sample a fixed expected number of rows per share; return None if the table fits in one."""
    spark = df.sparkSession
    num_shares = _SHARES_PER_PARTITION * SHUFFLE_PARTITIONS.get(spark)
    row_count = df.count()
    share_size = max(MIN_SHARE_ROWS.get(spark), row_count // num_shares + 1)
    if row_count <= share_size:
        return None
    rows_per_share = min(_SAMPLES_PER_SHARE, share_size)
    # Allow twice the expected number of shares to account for sampling variance.
    return _Sample(
        df.sample(rows_per_share / share_size, seed=0), rows_per_share, 2 * num_shares
    )
