"""Remaining-useful-life analytics for fleets of assets, on Apache Spark."""

from assetlife.fleets import (
    DRIVE,
    VEHICLE,
    FailureFlag,
    Fleet,
    Histogram,
    StudyOutcome,
    get_fleet,
)

__all__ = [
    "DRIVE",
    "VEHICLE",
    "FailureFlag",
    "Fleet",
    "Histogram",
    "StudyOutcome",
    "get_fleet",
]
