"""Export results to CSV and Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from assetlife.fleets import Fleet
from assetlife.functions.values import column
from assetlife.operators.history import sort_history
from assetlife.settings import SHUFFLE_PARTITIONS
from assetlife.sources.csv_files import read_written_csv, write_csv
from assetlife.sources.files import add_parquet_row_positions, number_rows

# Spark pads part file numbers to five digits; beyond that, names no longer sort in partition order.
_MAX_ORDERED_FILES = 100_000


def write_submission(
    predictions: DataFrame,
    id_column: str,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
) -> DataFrame:
    """Write predictions as CSV with the header ``id,label``, and read them back as a DataFrame."""
    submission = predictions.select(
        column(id_column).alias("id"),
        col("prediction").cast("int").alias("label"),
        *partition_by,
    )
    write_csv(submission, path, partition_by=partition_by, single_file=single_file)
    return read_written_csv(submission.sparkSession, path, submission.schema)


def write_sorted_history(readouts: DataFrame, fleet: Fleet, path: str) -> DataFrame:
    """Write readouts to Parquet, globally sorted by asset and time in file name order.

    Returns the written rows with their 1-based ``position`` across all files.
    """
    spark = readouts.sparkSession
    num_partitions = min(SHUFFLE_PARTITIONS.get(spark), _MAX_ORDERED_FILES)
    sorted_df = sort_history(readouts, fleet, num_partitions)
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(path)
    written_df = spark.read.schema(sorted_df.schema).parquet(path)
    return number_rows(add_parquet_row_positions(written_df), "position")
