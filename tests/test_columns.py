"""Tests for fleet profiles, key column naming and column roles."""

from __future__ import annotations

import pytest

from assetlife import DRIVE, VEHICLE, Fleet, get_fleet
from assetlife.operators.columns import (
    FeatureColumns,
    drop_empty_columns,
    feature_columns,
    select_supplied_labels,
    trend_columns,
)
from assetlife.operators.naming import from_canonical, to_canonical
from assetlife.operators.quality import require_unique
from assetlife.plans.snapshots import custom_fleet_trend_snapshot
from tests.helpers import NAN, collect_rows, table


def make_df_with_columns(spark, *names: str):
    return spark.range(1).selectExpr(*(f"id AS {name}" for name in names))


def test_get_fleet_ignores_case_and_surrounding_whitespace():
    assert get_fleet("  Vehicle ") is VEHICLE and get_fleet(DRIVE) is DRIVE
    with pytest.raises(ValueError, match="turbine"):
        get_fleet("turbine")


def test_rejects_inconsistent_fleet_profile():
    with pytest.raises(ValueError, match="rise"):
        Fleet("pump", "pump", "hours", class_bounds=(20, 10))
    with pytest.raises(ValueError, match="cost matrix"):
        Fleet("pump", "pump", "hours", class_bounds=(10,), costs=DRIVE.costs)


@pytest.mark.parametrize("asset", ["vehicle_id", "Asset_ID"])
@pytest.mark.parametrize("time", ["time_step", "time"])
def test_renames_key_columns_to_and_from_canonical_names(spark, asset, time):
    canonical_df = to_canonical(make_df_with_columns(spark, asset, time, "x"), VEHICLE)
    assert canonical_df.columns == ["Asset_ID", "time", "x"]
    assert from_canonical(canonical_df, VEHICLE).columns == [
        "vehicle_id",
        "time_step",
        "x",
    ]


def test_to_canonical_accepts_custom_key_columns(spark):
    renamed_df = to_canonical(
        make_df_with_columns(spark, "unit", "at"), DRIVE, asset="unit", time="at"
    )
    assert renamed_df.columns == ["Asset_ID", "time"]


def test_rejects_missing_key_columns(spark, tiny_tables):
    with pytest.raises(ValueError, match="time_step"):
        to_canonical(make_df_with_columns(spark, "vehicle_id", "date"), VEHICLE)
    with pytest.raises(ValueError, match="Asset_ID"):
        from_canonical(make_df_with_columns(spark, "vehicle_id", "time"), VEHICLE)
    with pytest.raises(ValueError, match="machine"):
        custom_fleet_trend_snapshot(spark, tiny_tables, asset="machine")


def test_features_include_extra_columns_and_exclude_keys_and_targets(spark):
    reserved = [
        "seq",
        "split",
        "serial_number",
        "date",
        "failure",
        "days_to_failure",
        "label",
    ]
    extra = ["weight", "action", "fold", "id"]
    df = make_df_with_columns(spark, *reserved, *extra).selectExpr(
        "*", "'x' AS rack", "true AS sealed"
    )
    assert feature_columns(df, DRIVE) == FeatureColumns([*extra, "sealed"], ["rack"])
    with pytest.raises(ValueError, match="bought"):
        feature_columns(df.selectExpr("*", "current_date() AS bought"), DRIVE)


def test_trend_columns_default_to_first_five_numeric_features(spark):
    df = make_df_with_columns(spark, "seq", "a", "failure", *"bcdef").selectExpr(
        "'m' AS model", "*"
    )
    assert trend_columns(df, DRIVE) == list("abcde")


def test_columns_empty_in_training_are_dropped_from_all_splits(spark):
    schema = "empty double, text string, number double"
    train_df = table(spark, [(NAN, "", 0)], schema)
    test_df = table(spark, [(1, None, None)], schema)
    assert [df.columns for df in drop_empty_columns(train_df, test_df)] == [
        ["text", "number"]
    ] * 2


def test_supplied_labels_use_class_label_or_fall_back_to_last_column(spark):
    labels_df = table(
        spark, [(7, 2.0, 3.9)], "vehicle_id long, class_label double, y double"
    )
    assert collect_rows(select_supplied_labels(labels_df, "vehicle_id")) == [(7, 2)]
    assert collect_rows(
        select_supplied_labels(labels_df.drop("class_label"), "vehicle_id")
    ) == [(7, 3)]


def test_require_unique_rejects_duplicate_keys(spark):
    require_unique(spark.range(3), ["id"])
    with pytest.raises(ValueError, match="more than one row"):
        require_unique(spark.range(3).union(spark.range(1)), ["id"])
