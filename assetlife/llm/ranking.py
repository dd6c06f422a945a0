"""Rank and sample rows within groups that may be heavily skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from assetlife.operators.joins import skew_aware_join
from assetlife.workspace import materialize

_MERGING_TASKS = 64


def add_rank(
    df: DataFrame, group_col: Column, block_col: Column, *order_by: Column | str
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group, and the group size as ``group_rows``.

    Rows are ordered by ``block_col``, then ``order_by``. Blocks are sorted independently, so no
    task has to sort a whole group. Block offsets come from cumulative block row counts.
    """
    keyed = df.withColumn(
        "_cell", struct(group_col.alias("group"), block_col.alias("block"))
    )
    group_window = Window.partitionBy("_cell.group")
    block_offsets = (
        keyed.groupBy("_cell")
        .count()
        .select(
            "_cell",
            (
                F.sum("count").over(group_window.orderBy("_cell.block")) - col("count")
            ).alias("_before"),
            F.sum("count").over(group_window).alias("group_rows"),
        )
    )
    rank_in_block = (
        F.row_number().over(Window.partitionBy("_cell").orderBy(*order_by)) - 1
    )
    joined = skew_aware_join(keyed, materialize(block_offsets), "_cell")
    return joined.withColumn("rank", col("_before") + rank_in_block).drop(
        "_cell", "_before"
    )


def first_per_group(
    df: DataFrame, group_col: str, limit: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``limit`` rows per group, merging per-partition results in two stages."""
    df = df.withColumn("_merger", spark_partition_id() % _MERGING_TASKS)
    for partition_keys in ([group_col, "_merger"], [group_col]):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        df = df.withColumn("_place", row_number).filter(col("_place") <= limit)
    return df.drop("_merger", "_place")


def sample_rows(
    df: DataFrame, key: str, total_rows: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows deterministically, ordered by a seeded hash of ``key``.

    Prefiltering to about twice the sample size limits the rows that tasks send to the final merge.
    """
    random_value = uniform(seed, col(key))
    return (
        df.filter(random_value * total_rows < 2 * sample_size + 100)
        .orderBy(random_value, key)
        .limit(sample_size)
    )


def uniform(seed: int, value: Column) -> Column:
    """Hash the seed and value to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), value), 11) / float(1 << 53)
