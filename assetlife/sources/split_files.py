"""Read fleet data in its commonly published layout: one CSV file per table and split.

These files have no ``split`` or ``seq`` column, and vehicle sensors lack the ``sensor_`` prefix.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType

from assetlife.sources.csv_files import scan_csv, union_and_cast_scans
from assetlife.sources.files import exists
from assetlife.sources.schemas import TABLE_TYPES, TEST, TRAIN, VALIDATION

# Source file names for each table, by split.
FILE_NAMES = {
    "vehicle_readouts": {
        TRAIN: "train_operational_readouts.csv",
        VALIDATION: "validation_operational_readouts.csv",
        TEST: "test_operational_readouts.csv",
    },
    "vehicle_specs": {
        TRAIN: "train_specifications.csv",
        VALIDATION: "validation_specifications.csv",
        TEST: "test_specifications.csv",
    },
    "vehicle_outcomes": {TRAIN: "train_tte.csv"},
    "vehicle_labels": {VALIDATION: "validation_labels.csv"},
    "drive_readouts": {
        TRAIN: "train_set.csv",
        VALIDATION: "val_set.csv",
        TEST: "test_set.csv",
    },
    "drive_ids": {
        VALIDATION: "val_serial_number_id.csv",
        TEST: "test_serial_number_id.csv",
    },
    "drive_labels": {VALIDATION: "val_label.csv", TEST: "test_label.csv"},
}

_UNPREFIXED_SENSOR_PATTERN = re.compile(r"[0-9]+_[0-9]+$")


def read_split_files(
    spark: SparkSession, folder: str, table_name: str, arrival: str | None = None
) -> DataFrame | None:
    """Read and union a table's split files in ``folder``, or return None if none exist."""
    scans = []
    for split, file_name in FILE_NAMES.get(table_name, {}).items():
        if exists(spark, f"{folder}/{file_name}"):
            scan = scan_csv(spark, f"{folder}/{file_name}")
            renames = {
                name: f"sensor_{name}"
                for name in scan.columns
                if _UNPREFIXED_SENSOR_PATTERN.match(name)
            }
            scans.append(
                scan.withColumnsRenamed(renames).withColumn("split", lit(split))
            )
    if not scans:
        return None
    types = TABLE_TYPES[table_name]
    df = union_and_cast_scans(scans, {"split": StringType(), **types}, arrival)
    return df if "split" in types else df.drop("split")
