"""Utilities for Hadoop-compatible file systems and for numbering rows in file order."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from assetlife.operators.joins import skew_aware_join
from assetlife.operators.sequences import add_exclusive_prefix_sum


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_directory(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getFileStatus(path).isDirectory()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.create(path, False).close()


def add_parquet_row_positions(scan: DataFrame) -> DataFrame:
    """Add each row's Parquet file path and row index, for use by ``number_rows``."""
    return scan.selectExpr(
        "*", "_metadata.file_path AS _block", "_metadata.row_index AS _row"
    )


def add_text_row_positions(scan: DataFrame) -> DataFrame:
    """Add each row's text file block and row id, for use by ``number_rows``.

    Input splits can change with the number of executors, so the positions are only valid for a
    single scan. Checkpoint the DataFrame before numbering its rows.
    """
    block_expr = "struct(_metadata.file_path, _metadata.file_block_start) AS _block"
    return scan.selectExpr("*", block_expr, "monotonically_increasing_id() AS _row")


def number_rows(df: DataFrame, output_column: str) -> DataFrame:
    """Replace the position columns with a leading 1-based row number, ordering files by name.

    Positions are consecutive within a block, so per-block offsets avoid a global sort.
    """
    blocks = df.groupBy("_block").agg(
        F.min("_row").alias("first"), count("*").alias("size")
    )
    offset = (col("before") - col("first") + 1).alias("_offset")
    offsets = add_exclusive_prefix_sum(blocks, ["_block"], "size", "before").select(
        "_block", offset
    )
    row_number = (col("_row") + col("_offset")).alias(output_column)
    with_offsets = skew_aware_join(df, offsets, "_block")
    return with_offsets.select(row_number, "*").drop("_block", "_row", "_offset")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
