"""Exact quantiles for columns too large to process in a single task.

Spark's ``percentile`` collects every distinct value of a column in a single task. This module
finds the value at a rank by iterative histogram refinement instead. Each pass bins the values in
a range, using map-side partial aggregation, and keeps only the bin containing the target rank.
The search converges to one value in a few passes. All columns, groups and ranks share the same
passes, and each pass collects at most one row per rank to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, expr, get, posexplode

from assetlife.functions.values import column, constant, finite_or_null_sql, quoted
from assetlife.operators.frames import create_small_dataframe
from assetlife.settings import QUANTILE_BINS

MAX_GROUPS = 10_000

# Offset that makes the natural logarithm of any positive double positive.
_LOG_OFFSET = 746


@dataclass(frozen=True)
class SeriesSummary:
    """Summary statistics for the finite values of one column within one group."""

    column: str
    group: tuple
    observed: int
    missing: int
    mean: float
    low: float
    high: float


class _Range(NamedTuple):
    """A search range of ``size`` values in ``[low, high]``, preceded by ``below`` smaller ones."""

    series: int
    low: float
    high: float
    below: int
    size: int
    ranks: list[int]

    def part(
        self, low: float, high: float, start: int, size: int, offsets: list[int]
    ) -> _Range:
        """Return a subrange. ``start`` and the rank ``offsets`` are relative to this range."""
        ranks = [self.below + offset for offset in offsets]
        return _Range(self.series, low, high, self.below + start, size, ranks)


def summarize(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> list[SeriesSummary]:
    """Summarize each column per ``by`` group in one pass, omitting series with no finite values.

    ``by`` is intended for low-cardinality columns, such as splits or days. Raises ``ValueError``
    if there are more than ``MAX_GROUPS`` groups.
    """
    if not columns:
        return []
    # Unpivot to keep the aggregation narrow. A wide one with fields per column is much slower.
    casts_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    group_cols = [f"group_{index}" for index in range(len(by))]
    long_df = df.selectExpr(*map(quoted, by), f"posexplode(array({casts_sql}))")
    agg_exprs = [
        expr(f"{func}({finite_or_null_sql('value')})")
        for func in ("count", "avg", "min", "max")
    ]
    grouped = long_df.toDF(*group_cols, "place", "value").groupBy(*group_cols, "place")
    max_rows = MAX_GROUPS * len(columns)
    summary_rows = grouped.agg(count("*"), *agg_exprs).limit(max_rows + 1).collect()
    if len(summary_rows) > max_rows:
        raise ValueError(f"{list(by)} form more than {MAX_GROUPS} groups")

    summaries = []
    for row in sorted(summary_rows, key=lambda row: row.place):
        group, (pos, total, observed, mean, low, high) = row[: len(by)], row[len(by) :]
        if observed:
            summaries.append(
                SeriesSummary(
                    columns[pos], group, observed, total - observed, mean, low, high
                )
            )
    return summaries


def quantile_ranks(size: int, probability: float) -> tuple[int, int]:
    """Return the two zero-based ranks that bracket a quantile of ``size`` values."""
    position = probability * (size - 1)
    return math.floor(position), math.ceil(position)


def interpolate(
    value_at: Callable[[int], float], size: int, probability: float
) -> float:
    """Compute a quantile of ``size`` values by linear interpolation between adjacent ranks."""
    lower_rank, upper_rank = quantile_ranks(size, probability)
    fraction = probability * (size - 1) - lower_rank
    low = value_at(lower_rank)
    high = value_at(upper_rank)
    return low if low == high else low * (1 - fraction) + high * fraction


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> dict[SeriesSummary, list[float]]:
    """Compute linearly interpolated quantiles of each column's finite values per ``by`` group."""
    target_ranks = {
        series: [
            rank for p in probabilities for rank in quantile_ranks(series.observed, p)
        ]
        for series in summarize(df, columns, by)
    }
    return {
        series: [interpolate(values.get, series.observed, p) for p in probabilities]
        for series, values in values_at_ranks(df, target_ranks, by).items()
    }


def values_at_ranks(
    df: DataFrame,
    target_ranks: Mapping[SeriesSummary, Iterable[int]],
    by: Sequence[str] = (),
) -> dict[SeriesSummary, dict[int, float]]:
    """Return the values at the zero-based target ranks of each series summarized from ``df``."""
    if not target_ranks:
        return {}
    columns = list(dict.fromkeys(series.column for series in target_ranks))
    # Null and non-finite values need no masking because they fall outside every range.
    cast_exprs = [f"double({quoted(name)})" for name in columns]
    group_exprs = [f"{quoted(name)} AS group_{index}" for index, name in enumerate(by)]

    def unpivot_columns(column_indices: list[int]) -> DataFrame:
        explode_sql = (
            f"posexplode(array({', '.join(cast_exprs[i] for i in column_indices)}))"
        )
        long_df = df.selectExpr(*group_exprs, f"{explode_sql} AS (column, value)")
        return long_df.withColumn(
            "column", constant(column_indices, "array<int>")[col("column")]
        )

    keys = [(*series.group, columns.index(series.column)) for series in target_ranks]
    ranges = [
        _Range(index, series.low, series.high, 0, series.observed, sorted(set(ranks)))
        for index, (series, ranks) in enumerate(target_ranks.items())
    ]
    return dict(zip(target_ranks, _search_ranks(unpivot_columns, keys, ranges)))


def integer_at_rank(
    df: DataFrame, name: str, rank_fn: Callable[[int], int]
) -> int | None:
    """Return the integer at a rank with full 64-bit precision, or None if there are no values.

    ``rank_fn`` takes the column's non-null count and returns the zero-based target rank.
    """
    long_df = df.select(
        posexplode(array(column(name).cast("long"))).alias("column", "value")
    )
    size, low, high = long_df.agg(
        count("value"), F.min("value"), F.max("value")
    ).first()
    if not size:
        return None
    rank = rank_fn(size)
    return _search_ranks(
        lambda _: long_df, [(0,)], [_Range(0, low, high, 0, size, [rank])]
    )[0][rank]


def _search_ranks(
    unpivot_columns: Callable[[list[int]], DataFrame],
    keys: list[tuple],
    ranges: list[_Range],
) -> list[dict[int, float]]:
    """Narrow the ranges until each converges to a single value.

    ``unpivot_columns`` returns the grouping columns, ``column`` and ``value`` for the given column
    indices, so each pass reads only unresolved columns. ``keys[i]`` holds the group values and
    column index of series ``i``.
    """
    results: list[dict[int, float]] = [{} for _ in keys]
    while True:
        for converged in (r for r in ranges if r.low == r.high):
            results[converged.series].update(
                dict.fromkeys(converged.ranks, converged.low)
            )
        ranges = [r for r in ranges if r.low < r.high and r.ranks]
        if not ranges:
            return results
        unresolved_columns = sorted({keys[r.series][-1] for r in ranges})
        ranges = _narrow_ranges(unpivot_columns(unresolved_columns), keys, ranges)


def _narrow_ranges(
    long_df: DataFrame, keys: list[tuple], ranges: list[_Range]
) -> list[_Range]:
    """Run one refinement pass: bin each range and return the bins containing a target rank."""
    spark = long_df.sparkSession
    *key_types, (_, value_type) = long_df.dtypes
    schema = ", ".join(f"{name} {data_type}" for name, data_type in key_types)
    schema += f", span int, low {value_type}, high {value_type}, size long"
    # Small enough to broadcast: at most one row per target rank.
    range_rows = [
        (*keys[r.series], index, r.low, r.high, r.size)
        for index, r in enumerate(ranges)
    ]
    conditions = [expr(f"v.{name} <=> r.{name}") for name, _ in key_types[:-1]]
    conditions.append(expr("v.column = r.column AND value >= low AND value <= high"))
    bins = (
        long_df.alias("v")
        .join(
            broadcast(create_small_dataframe(spark, range_rows, schema)).alias("r"),
            conditions,
        )
        .groupBy("span", _bin_index(QUANTILE_BINS.get(spark)).alias("bin"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("size"),
        )
    )
    # Window partitions stay small: a range has a bounded number of bins regardless of its size.
    bin_start = expr("sum(size) OVER (PARTITION BY span ORDER BY bin) - size")
    offsets = constant(
        [[rank - r.below for rank in r.ranks] for r in ranges], "array<array<long>>"
    )
    bin_offsets = expr(
        "filter(offsets, offset -> offset >= passed AND offset < passed + size)"
    )
    target_bins = (
        bins.withColumns({"passed": bin_start, "offsets": get(offsets, col("span"))})
        .select("span", "low", "high", "passed", "size", bin_offsets.alias("held"))
        .filter(F.size("held") > 0)
    )
    subranges = [
        ranges[index].part(*bin_stats) for index, *bin_stats in target_bins.collect()
    ]
    if sum(len(subrange.ranks) for subrange in subranges) != sum(
        len(r.ranks) for r in ranges
    ):
        raise RuntimeError("the rows changed between two passes; checkpoint them first")
    return subranges


def _bin_index(num_bins: int) -> Column:
    """Return a bin index that is non-decreasing in the value and separates the range's endpoints.

    Ranges with few values use one bin per value, and narrow ranges use equal-width bins. Wide
    ranges use logarithmic bins, so an extreme outlier cannot push all other values into one bin.
    """
    is_narrow = "try_divide(double(high), double(low)) BETWEEN 0.5D AND 2.0D"
    log_bin = (
        f"ceil((ln(abs(double(value))) + {_LOG_OFFSET}) * {max(num_bins // 64, 2)})"
    )
    return expr(f"""CASE
            WHEN size <= {num_bins} THEN double(IF({is_narrow}, value - low, value))
            WHEN {is_narrow} THEN floor((value - low) / (high - low) * {num_bins})
            WHEN value = 0 THEN 0.0D
            ELSE signum(value) * {log_bin}
        END""")
