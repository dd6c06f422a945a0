"""Tests for remaining useful life (RUL), labels, class weights, folds and survival curves."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest

from assetlife import DRIVE, VEHICLE
from assetlife.operators import labels
from assetlife.operators.columns import FOLD, WEIGHT
from assetlife.operators.folds import add_asset_folds, assign_stratified_folds
from assetlife.operators.survival import survival_curve
from assetlife.plans.training_sets import drive_asset_folds
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    configured,
    run_sql,
    table,
    collect_column,
)

REPORTS_SCHEMA = "seq long, serial_number string, date date, failure int"
OUTCOME_SCHEMA = "length_of_study_time_step double, in_study_repair int"


@pytest.mark.parametrize(
    ("fleet", "lives", "classes"),
    [
        (
            VEHICLE,
            [-1, 6, 6.1, 12, 12.1, 24, 24.1, 48, 48.1],
            [4, 4, 3, 3, 2, 2, 1, 1, 0],
        ),
        (DRIVE, [-3, 10, 11, 20, 21], [2, 2, 1, 1, 0]),
        (DRIVE, [None, NAN, INF, -INF], [0, 0, 0, 0]),
    ],
)
def test_class_bounds_are_inclusive_and_missing_rul_is_class_zero(
    spark, fleet, lives, classes
):
    df = table(spark, enumerate(lives), "seq long, life double")
    assert collect_column(labels.add_label(df, fleet, "life"), "label") == classes


@pytest.mark.parametrize(
    ("fleet", "life"), [(DRIVE, "typo"), (DRIVE, None), (VEHICLE, None)]
)
def test_add_label_raises_without_rul_source_columns(spark, fleet, life):
    with pytest.raises(ValueError, match="lacks"):
        labels.add_label(spark.range(1), fleet, life)


def test_censored_or_unknown_rul_is_class_zero(spark):
    cases = [
        (94, 100, 1),
        (105, 100, 1),
        (99, 100, 0),
        (99, 100, None),
        (5, None, 1),
        (INF, 9, 1),
    ]
    rows = [(seq, *case) for seq, case in enumerate(cases)]
    readouts = table(spark, rows, f"seq long, time_step double, {OUTCOME_SCHEMA}")
    labelled = labels.add_label(readouts, VEHICLE)
    assert collect_column(labelled, "rul") == [6, 0, None, None, None, None]
    assert collect_column(labelled, "label") == [4, 4, 0, 0, 0, 0]


def test_labels_use_latest_failure_regardless_of_arrival_order(spark):
    reports = [("d", 9, 1), ("d", 5, 1), ("d", 10, 0), ("D", 5, 2), (None, 5, 1)]
    rows = [
        (i, serial, date(2024, 1, day), flag)
        for i, (serial, day, flag) in enumerate(reports)
    ]
    labelled = labels.label_by_failure(table(spark, rows, REPORTS_SCHEMA), DRIVE)
    assert collect_column(labelled, "days_to_failure") == [0, 4, -1, None, None]
    assert collect_column(labelled, "label") == [2, 2, 2, 0, 0]


def test_days_to_failure_is_floored_for_timestamps(spark):
    timestamps = [
        datetime(2024, 1, 1, 23),
        datetime(2024, 1, 2, 1),
        datetime(2024, 1, 2, 2),
    ]
    rows = [(i, "d", timestamp, int(i == 1)) for i, timestamp in enumerate(timestamps)]
    readouts = table(
        spark, rows, REPORTS_SCHEMA.replace("date date", "date timestamp_ntz")
    )
    assert collect_column(
        labels.label_by_failure(readouts, DRIVE), "days_to_failure"
    ) == [0, 0, -1]


def test_horizon_bounds_are_inclusive(spark):
    rows = [(day, "d", date(2024, 1, day), int(day == 20)) for day in (14, 15, 20, 21)]
    readouts = table(
        spark,
        [*rows, (1, "d", None, 0), (2, "ok", date(2024, 1, 20), 0)],
        REPORTS_SCHEMA,
    )
    assert collect_column(
        labels.horizon_samples(readouts, DRIVE, horizon_days=5), "seq"
    ) == [15, 20]


def test_balanced_weights_use_only_observed_classes(spark):
    samples = table(spark, enumerate([0, 0, 0, 1, 4, 4]), "seq long, label int")
    weights = collect_column(labels.add_balanced_weights(samples, VEHICLE), WEIGHT)
    assert weights == pytest.approx([2 / 3, 2 / 3, 2 / 3, 2, 1, 1])


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_drive_folds_are_stratified_by_failure(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    drives = drive_asset_folds(spark, data_dir).collect()
    _, expected = run_sql(
        data_dir,
        "SELECT serial_number, count(*), count(*) FILTER (failure = 1) > 0 FROM drive_readouts "
        "WHERE split = 'train' AND serial_number IS NOT NULL GROUP BY ALL",
    )
    assert_same_rows([row[:3] for row in drives], expected)
    for failed in (True, False):
        sizes = Counter(row.fold for row in drives if row.failed == failed)
        assert set(sizes) <= set(range(5))
        assert (
            max(sizes[fold] for fold in range(5))
            - min(sizes[fold] for fold in range(5))
            <= 1
        )


def test_folds_are_independent_of_partitioning_and_parallelism(spark):
    assets = spark.range(2_000).selectExpr("id", "id % 7 = 0 AS failed")
    expected = assign_stratified_folds(assets, "id", "failed", 5).collect()
    with configured(spark, {"spark.assetlife.minShareRows": "1"}):
        assert_same_rows(
            assign_stratified_folds(assets.repartition(3), "id", "failed", 5), expected
        )


def test_all_samples_of_an_asset_share_a_fold(spark):
    samples = spark.range(300).selectExpr("id % 30 AS asset", "int(id % 4) AS label")
    with_folds = add_asset_folds(samples, "asset", 3)
    assert with_folds.count() == 300
    assert with_folds.select("asset", FOLD).distinct().count() == 30


def test_censored_asset_stays_in_risk_set_until_censoring_time(spark):
    observations = [(1, 1), (2, 0), (3, 1), (3, None), (4, 1), (NAN, 1)]
    outcomes = table(
        spark,
        [(None, *outcome) for outcome in observations],
        f"body string, {OUTCOME_SCHEMA}",
    )
    expected = [(None, 1, 5, 1, 4 / 5), (None, 3, 3, 1, 8 / 15), (None, 4, 1, 1, 0)]
    assert_same_rows(survival_curve(outcomes, VEHICLE.outcome, "body"), expected)
