"""Schemas of the built-in tables. Input data may contain additional columns."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from assetlife.fleets import LOAD_HISTOGRAM

ColumnTypes = dict[str, DataType]

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

VEHICLE_SENSORS = (
    "sensor_171_0",
    "sensor_666_0",
    "sensor_427_0",
    "sensor_837_0",
    *LOAD_HISTOGRAM.columns,
    "sensor_520_0",
    "sensor_903_0",
)
SPEC_COLUMNS = ("spec_0", "spec_1", "spec_2", "spec_3", "spec_4")
SMART_COLUMNS = (
    "smart_1_normalized",
    "smart_1_raw",
    "smart_2_raw",
    "smart_5_raw",
    "smart_9_raw",
    "smart_22_raw",
    "smart_187_raw",
    "smart_194_raw",
    "smart_197_raw",
    "smart_241_raw",
)

VEHICLE_READOUT: ColumnTypes = {
    "vehicle_id": LongType(),
    "time_step": DoubleType(),
    **dict.fromkeys(VEHICLE_SENSORS, DoubleType()),
}
VEHICLE_SPECIFICATION: ColumnTypes = {
    "vehicle_id": LongType(),
    **dict.fromkeys(SPEC_COLUMNS, StringType()),
}
VEHICLE_OUTCOME: ColumnTypes = {
    "vehicle_id": LongType(),
    "length_of_study_time_step": DoubleType(),
    "in_study_repair": IntegerType(),
}
DRIVE_READOUT: ColumnTypes = {
    "serial_number": StringType(),
    "date": DateType(),
    "model": StringType(),
    "capacity_bytes": LongType(),
    "failure": IntegerType(),
    **dict.fromkeys(SMART_COLUMNS, DoubleType()),
}
DRIVE_ID: ColumnTypes = {"id": LongType(), "serial_number": StringType()}
CASE_LABEL: ColumnTypes = {"id": LongType(), "label": IntegerType()}

_ARRIVAL: ColumnTypes = {"seq": LongType(), "split": StringType()}
_SUBMISSION: ColumnTypes = {
    "model_name": StringType(),
    "split": StringType(),
    **CASE_LABEL,
}

TABLE_TYPES: dict[str, ColumnTypes] = {
    "vehicle_readouts": {**_ARRIVAL, **VEHICLE_READOUT},
    "vehicle_specs": {"split": StringType(), **VEHICLE_SPECIFICATION},
    "vehicle_outcomes": VEHICLE_OUTCOME,
    "vehicle_labels": {"vehicle_id": LongType(), "class_label": IntegerType()},
    "vehicle_submissions": _SUBMISSION,
    "drive_readouts": {**_ARRIVAL, **DRIVE_READOUT},
    # Case ids may repeat across splits, so split is part of these two tables' keys when present.
    "drive_ids": {"split": StringType(), **DRIVE_ID},
    "drive_labels": {"split": StringType(), **CASE_LABEL},
    "drive_submissions": _SUBMISSION,
}
