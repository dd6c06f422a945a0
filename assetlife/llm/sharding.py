"""Sharding that preserves the corpus's source mixture, using proportional stratified interleaving.

The rows of each source are shuffled with a seed and ranked. A row of rank ``r`` among ``n`` gets
the fractional rank ``(r + phase) / n``, so every source is spread evenly from 0 to 1. Sorting by
that fraction interleaves the sources, so any contiguous range has the same mixture as the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, lit, struct

from assetlife.functions.values import column
from assetlife.llm.ranking import add_rank, uniform
from assetlife.operators.frames import require_columns
from assetlife.settings import SHUFFLE_PARTITIONS

_BLOCKS_PER_PARTITION = 8


def assign_shards(
    documents: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based read position within its shard.

    Shard row counts differ by at most one. The result depends on ``doc_id``, the stratum and
    the seed, and is independent of input partitioning.

    Every row is assigned exactly once, regardless of its text. Duplicate rows and rows without an
    ID each get their own slot. Null is treated as a regular stratum. Existing ``shard`` or ``slot``
    columns are replaced, and all other columns pass through. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    require_columns(documents, ["doc_id", stratum_col])
    num_blocks = _BLOCKS_PER_PARTITION * SHUFFLE_PARTITIONS.get(documents.sparkSession)
    keyed_df = documents.select(
        struct("*").alias("row"),
        column(stratum_col).alias("stratum"),
        "doc_id",
        uniform(seed, col("doc_id")).alias("draw"),
    )
    shuffled_df = add_rank(
        keyed_df, col("stratum"), floor(col("draw") * num_blocks), "draw", "doc_id"
    )

    # Use a per-stratum phase; a shared one would put every single-row source in the middle shard.
    fractional_rank = (col("rank") + uniform(seed, col("stratum"))) / col("group_rows")
    ranked_df = shuffled_df.select("row", "stratum", fractional_rank.alias("fraction"))
    interleaved_df = add_rank(
        ranked_df, lit(0), floor(col("fraction") * num_blocks), "fraction", "stratum"
    )

    shard = expr(f"int(rank * {num_shards} div group_rows)")
    slot = expr(f"rank - (shard * group_rows + {num_shards - 1}) div {num_shards}")
    passthrough_cols = [
        name for name in documents.columns if name.lower() not in ("shard", "slot")
    ]
    return interleaved_df.withColumn("shard", shard).select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        slot.alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard, with file name order matching slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
