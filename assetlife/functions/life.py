"""Expressions for remaining useful life and urgency classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    datediff,
    floor,
    lit,
    timestamp_diff,
    trunc,
    when,
)
from pyspark.sql.types import DataType, DateType

from assetlife.functions.values import finite_or_null

_MICROSECONDS_PER_DAY = 86_400_000_000


def censored_remaining_life(
    time: Column, study_length: Column, repaired: Column
) -> Column:
    """Return the time remaining until repair, clamped to a minimum of 0.

    The result is null for censored assets (not repaired during the study) and for missing times.
    """
    remaining_life = finite_or_null(study_length.cast("double") - time.cast("double"))
    return when(repaired == 1, when(remaining_life < 0, 0.0).otherwise(remaining_life))


def days_between(
    start: Column, end: Column, time_type: DataType = DateType()
) -> Column:
    """Return the whole days from ``start`` to ``end``, flooring partial days for timestamps."""
    if isinstance(time_type, DateType):
        return datediff(end, start)
    return floor(
        timestamp_diff("MICROSECOND", start, end) / _MICROSECONDS_PER_DAY
    ).cast("int")


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return trunc(day, "week")


def urgency_class(remaining_life: Column, bounds: Sequence[float]) -> Column:
    """Bucket remaining life into an urgency class using ascending, inclusive upper ``bounds``.

    Values up to the first bound, including negative ones, map to the highest class. Values that
    are missing or above the last bound map to class 0.
    """
    finite_life = finite_or_null(remaining_life.cast("double"))
    cases = [
        when(finite_life <= bound, len(bounds) - index)
        for index, bound in enumerate(bounds)
    ]
    return coalesce(*cases, lit(0))
