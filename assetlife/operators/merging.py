"""Upsert uploaded lines into a table with one row per key.

Each merged row records its source upload and line number. Only a newer line can replace it, so
merges are idempotent and uploads can be applied out of order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from assetlife.operators.joins import semi_join_on_keys
from assetlife.operators.sequences import last_row
from assetlife.workspace import materialize

LINEAGE_COLUMNS = ("upload_id", "line_no")


def as_merge_base(df: DataFrame) -> DataFrame:
    """Mark rows as ``kept`` with null lineage, so any matching uploaded line replaces them."""
    return df.select(
        "*",
        lit(None).cast("long").alias("upload_id"),
        lit(None).cast("int").alias("line_no"),
        lit("kept").alias("action"),
    )


def delivered_changes(
    current: DataFrame, lines: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows from ``lines`` to upsert into ``current``, with the columns of ``current``.

    For each key, the last line of the latest upload replaces the whole row, including nulls. Its
    ``action`` is ``updated`` or ``inserted``. Only keys and merge metadata are read from ``current``.
    """
    lineage = struct(*LINEAGE_COLUMNS)
    latest_df = materialize(last_row(lines, key, LINEAGE_COLUMNS))
    matched_df = semi_join_on_keys(current, latest_df, key)
    existing_df = matched_df.select(
        *key, lineage.alias("_origin"), col("action").alias("_action")
    )
    is_new = col("_action").isNull()
    action = when(is_new, "inserted").otherwise("updated")
    return (
        latest_df.join(existing_df, list(key), "left")
        .filter(is_new | (lineage > col("_origin")))
        .withColumn("action", action)
        .select(*current.columns)
    )
