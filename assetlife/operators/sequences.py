"""Skew-resistant window operations over ordered groups of any size.

A standard window sends all rows of a group to one task. This module splits large groups into
segments that run in parallel. Each segment receives only what it needs from preceding segments:
their last few rows or their totals. The full table is still shuffled only once.

In all functions, ``order`` sorts ascending with nulls last, and null keys form a single group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    last,
    lit,
    max_by,
    product,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from assetlife.functions.values import column, sort_key
from assetlife.operators.skew import find_cuts
from assetlife.settings import Setting
from assetlife.workspace import materialize

_SEGMENT = "_segment"
_ROW_NUMBER = "_place"
_IS_OVERLAP = "_borrowed"

_GROUP_LIMIT_THRESHOLD = Setting("spark.sql.optimizer.windowGroupLimitThreshold", 1000)


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be merged across consecutive segments.

    Attributes:
        running: The aggregate function to apply over an ordered window.
        total: Aggregates a whole segment in any row order, given the value and its sort key.
        resume: Merges the total of preceding segments with the current segment's running value.
            Either may be null.
    """

    running: Callable[[Column], Column]
    total: Callable[[Column, Column], Column]
    resume: Callable[[Column, Column], Column]


SUM = RunningAggregate(
    running=F.sum,
    total=lambda value, position: F.sum(value),
    resume=lambda previous, current: coalesce(previous + current, current, previous),
)
PRODUCT = RunningAggregate(
    running=product,
    total=lambda value, position: product(value),
    resume=lambda previous, current: coalesce(previous * current, current, previous),
)
LAST_NON_NULL = RunningAggregate(
    running=lambda value: last(value, ignorenulls=True),
    total=lambda value, position: max_by(value, when(value.isNotNull(), position)),
    resume=lambda previous, current: coalesce(current, previous),
)


def ordered_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Build an ordered window without skew handling, for groups of known bounded size."""
    sort_cols = [column(name).asc_nulls_last() for name in order]
    return Window.partitionBy(*map(column, keys)).orderBy(*sort_cols)


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows per group by ``sort_cols``, numbered from 1 in ``rank_col``.

    Each task applies the limit before the shuffle, so no task receives all of a large group.
    Spark does this automatically for small counts; larger ones use a salted pre-filtering pass.
    """

    def limit_per_group(
        candidates: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*map(column, partition_cols)).orderBy(*sort_cols)
        ranked_df = candidates.withColumn(rank_col, row_number().over(window))
        return ranked_df.filter(col(rank_col) <= count)

    if count > _GROUP_LIMIT_THRESHOLD.get(df.sparkSession):
        salted_df = df.withColumn("_salt", spark_partition_id())
        df = limit_per_group(salted_df, [*keys, "_salt"]).drop("_salt", rank_col)
    return limit_per_group(df, keys)


def last_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: int, rank_col: str
) -> DataFrame:
    """Return the last ``count`` rows per group, numbered in reverse from 1 in ``rank_col``."""
    return top_rows(
        df, keys, [column(name).desc_nulls_first() for name in order], count, rank_col
    )


def last_row(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row of each group, with all of its columns."""
    return last_rows(df, keys, order, 1, _ROW_NUMBER).drop(_ROW_NUMBER)


def add_lookback_columns(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    depth: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that depend on the current row and at most ``depth`` preceding rows.

    ``build_columns`` takes the ordered window and returns the new columns keyed by name.
    """
    segmentation = find_cuts(df, key, order)
    if segmentation is None:
        return df.withColumns(build_columns(ordered_window([key], order)))

    segmented_df = df.withColumn(_SEGMENT, segmentation.segment)
    overlap_df = _overlap_rows(
        segmented_df.filter(segmentation.is_cut), key, order, depth
    )
    return (
        segmented_df.withColumn(_IS_OVERLAP, lit(False))
        .unionByName(overlap_df.withColumn(_IS_OVERLAP, lit(True)))
        .withColumns(build_columns(ordered_window([key, _SEGMENT], order)))
        .filter(~col(_IS_OVERLAP))
        .drop(_SEGMENT, _IS_OVERLAP)
    )


def _overlap_rows(
    segmented_df: DataFrame, key: str, order: Sequence[str], depth: int
) -> DataFrame:
    """Return copies of the ``depth`` rows preceding each segment, assigned to that segment.

    Only the last ``depth`` rows of each segment are considered. Each is replicated to the segments
    of the next ``depth`` such rows, so the overlap can span segments shorter than ``depth``.
    """
    tail_df = last_rows(segmented_df, [key, _SEGMENT], order, depth, _ROW_NUMBER).drop(
        _ROW_NUMBER
    )
    next_segments = collect_set(_SEGMENT).over(
        ordered_window([key], order).rowsBetween(1, depth)
    )
    return tail_df.withColumn(
        _SEGMENT, array_remove(next_segments, col(_SEGMENT))
    ).withColumn(_SEGMENT, explode(_SEGMENT))


def add_running_aggregates(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    aggregate: RunningAggregate,
    values: Mapping[str, Column],
) -> DataFrame:
    """Set each named column to the running aggregate of its expression through the current row."""

    def build_running_columns(keys: Sequence[str]) -> dict[str, Column]:
        window = ordered_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
        return {
            name: aggregate.running(value).over(window)
            for name, value in values.items()
        }

    segmentation = find_cuts(df, key, order)
    if segmentation is None:
        return df.withColumns(build_running_columns([key]))

    segmented_df = df.withColumn(_SEGMENT, segmentation.segment)
    partial_df = segmented_df.withColumns(build_running_columns([key, _SEGMENT]))
    # Safe to broadcast: one row per segment of a split group, bounded by the number of boundaries.
    totals_df = _preceding_segment_totals(
        segmented_df.filter(segmentation.is_cut), key, order, aggregate, values
    )
    same_segment = column(key).eqNullSafe(col("_key")) & (
        col(_SEGMENT) == col("_before")
    )
    merged_cols = {
        name: aggregate.resume(col("_totals")[name], column(name)) for name in values
    }
    return (
        partial_df.join(broadcast(totals_df), same_segment, "left")
        .withColumns(merged_cols)
        .drop(_SEGMENT, *totals_df.columns)
    )


def add_exclusive_prefix_sum(
    df: DataFrame, order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add a column ``name`` with the sum of ``value`` over all preceding rows in the table."""
    keyed_df = materialize(df.withColumn("_table", lit(0)))
    cumulative_df = add_running_aggregates(
        keyed_df, "_table", order, SUM, {name: column(value)}
    )
    return cumulative_df.withColumn(name, column(name) - column(value)).drop("_table")


def _preceding_segment_totals(
    segmented_df: DataFrame,
    key: str,
    order: Sequence[str],
    aggregate: RunningAggregate,
    values: Mapping[str, Column],
) -> DataFrame:
    """Return the ``_totals`` of preceding segments per group ``_key`` and segment ``_before``."""
    position = sort_key(*order)
    totals_df = segmented_df.groupBy(
        column(key).alias("_key"), col(_SEGMENT).alias("_before")
    ).agg(
        *(
            aggregate.total(value, position).alias(name)
            for name, value in values.items()
        )
    )
    window = ordered_window(["_key"], ["_before"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_totals = [
        aggregate.running(column(name)).over(window).alias(name) for name in values
    ]
    return totals_df.select(
        "_key", "_before", struct(*preceding_totals).alias("_totals")
    )
