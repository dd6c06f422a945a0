"""Test trends, latest rows, histogram centres and gap filling against hand-computed results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from assetlife import DRIVE, Fleet
from assetlife.operators.filling import fill_calendar, forward_fill, sensor_means
from assetlife.operators.history import (
    first_rows,
    latest_readouts,
    sort_history,
    split_by_arrival,
)
from tests.helpers import INF, NAN, assert_same_rows, table, collect_column

PUMP_FLEET = Fleet("pump", asset="pump", time="hours")
SCHEMA = "seq long, pump string, hours double, x double"


def history(spark, values):
    return table(
        spark, [(i, "p", float(i), value) for i, value in enumerate(values)], SCHEMA
    )


def test_latest_readouts_returns_full_rows_and_treats_missing_time_as_latest(spark):
    rows = [
        (1, "a", 1, 5),
        (2, "a", 2, 6),
        (3, "a", 2, None),
        (4, "b", -INF, 7),
        (5, "b", 9, 8),
    ]
    rows += [(6, None, 2, 1), (7, None, 1, 2)]
    latest_df = latest_readouts(table(spark, rows, SCHEMA), PUMP_FLEET)
    assert_same_rows(latest_df, [(3, "a", 2, None), (4, "b", None, 7), (6, None, 2, 1)])
    assert_same_rows(latest_readouts(latest_df, PUMP_FLEET), latest_df.collect())


def test_sorting_puts_missing_keys_last(spark):
    rows = [
        (0, None, 1, 0),
        (1, "b", NAN, 0),
        (3, "b", 2, 0),
        (2, "b", 2, 0),
        (4, "a", 9, 0),
    ]
    sorted_df = sort_history(table(spark, rows, SCHEMA), PUMP_FLEET)
    assert [row.seq for row in sorted_df.collect()] == [4, 2, 3, 1, 0]


@pytest.mark.parametrize(
    ("size", "first", "newest"), [(0, 0, 0), (1, 1, 1), (30, 7, 3), (31, 7, 4)]
)
def test_first_rows_and_split_by_arrival(spark, size, first, newest):
    df = spark.range(size).toDF("seq")
    assert collect_column(first_rows(df, 7), "seq") == list(range(first))
    older_df, newer_df = split_by_arrival(df, 10)
    assert collect_column(older_df, "seq") == list(range(size - newest))
    assert collect_column(newer_df, "seq") == list(range(size - newest, size))


def test_forward_fill_falls_back_to_mean(spark):
    values = [
        ("a", None),
        ("a", 2),
        ("a", NAN),
        ("a", 4),
        ("b", None),
        (None, 9),
        (None, None),
    ]
    readouts_df = table(
        spark, [(i, pump, i, x) for i, (pump, x) in enumerate(values)], SCHEMA
    )
    means = sensor_means(readouts_df, ["x"])
    assert collect_column(forward_fill(readouts_df, PUMP_FLEET, ["x"], means), "x") == [
        5,
        2,
        2,
        4,
        5,
        9,
        5,
    ]
    no_fallback_df = forward_fill(readouts_df, PUMP_FLEET, ["x"], {})
    assert collect_column(no_fallback_df, "x") == [None, 2, 2, 4, None, 9, None]


def test_calendar_fill_uses_only_last_report_per_day(spark):
    start = date(2024, 2, 28)
    leap_day = date(2024, 2, 29)
    end = date(2024, 3, 1)
    rows = [
        (1, "d", start, 1),
        (2, "d", end, 5),
        (3, "d", end, None),
        (4, "d", None, 9),
    ]
    readouts_df = table(
        spark, rows, "seq long, serial_number string, date date, x double"
    )
    expected = [
        ("d", start, True, 0, 1),
        ("d", leap_day, False, 1, 1),
        ("d", end, True, 0, 1),
    ]
    assert_same_rows(fill_calendar(readouts_df, DRIVE, ["x"]), expected)
