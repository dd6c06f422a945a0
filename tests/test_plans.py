"""Verify the scans and shuffles in physical plans when lookup tables are too large to broadcast."""

from __future__ import annotations

import re

import pytest

from assetlife import VEHICLE
from assetlife.operators.filling import prune_for_forward_fill
from assetlife.plans import features, labelling, snapshots
from assetlife.sources.tables import FleetTables
from tests.helpers import configured, get_physical_plan


@pytest.fixture
def plan(spark, tiny_tables):
    config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with configured(spark, config):
        yield lambda job: get_physical_plan(job(spark, tiny_tables))


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        (snapshots.vehicle_latest_readout, 1),
        (snapshots.vehicle_trend_snapshot, 3),
        (snapshots.drive_trend_snapshot, 2),
        (features.vehicle_rolling_trends, 1),
        (features.vehicle_forward_fill, 1),
    ],
)
def test_each_input_is_shuffled_once(plan, job, inputs):
    plan_text = plan(job)
    assert (
        plan_text.count("FileScan")
        == plan_text.count("Exchange hashpartitioning")
        == inputs
    )


@pytest.mark.parametrize(
    "job", [features.vehicle_histogram_center, labelling.drive_readout_labels]
)
def test_row_wise_jobs_do_not_shuffle_readouts(plan, job):
    assert "Exchange hashpartitioning" not in plan(job)


def test_scan_prunes_unused_columns(plan):
    [schema] = re.findall(
        r"ReadSchema: struct<(.*)>", plan(features.drive_rolling_trends)
    )
    column_names = re.findall(r"(\w+):", schema)
    assert column_names == [
        "seq",
        "date",
        "serial_number",
        "smart_1_raw",
        "smart_5_raw",
    ]


def test_split_and_failure_filters_are_pushed_down(plan):
    plan_text = plan(snapshots.drive_trend_snapshot)
    history_filters, failure_filters = re.findall(
        r"PushedFilters: \[(.*?)\]", plan_text
    )
    assert (
        "EqualTo(split,train)" in history_filters
        and "EqualTo(failure,1)" in failure_filters
    )


def test_latest_readouts_are_partially_aggregated_before_shuffle(plan):
    _, before_shuffle = plan(snapshots.vehicle_latest_readout).split("Exchange")
    assert "partial_max_by" in before_shuffle


def test_forward_fill_input_is_pruned_before_single_shuffle(plan):
    def prune_readouts(spark, data_dir):
        tables = FleetTables(spark, data_dir, VEHICLE)
        pruned_df = prune_for_forward_fill(
            tables.readouts(), VEHICLE, tables.sensors(), 5
        )
        assert pruned_df.count() < tables.readouts().count() / 2
        return pruned_df

    _, before_shuffle = plan(prune_readouts).split("Exchange")
    assert re.search(r"WindowGroupLimit .*, 5, Partial", before_shuffle)


@pytest.mark.parametrize(
    "job", [features.vehicle_rolling_trends, features.vehicle_forward_fill]
)
def test_segmented_histories_use_single_full_shuffle_by_segment(plan, as_if_large, job):
    scan_shuffle_pattern = (
        r"Exchange hashpartitioning([^\n]*)((?:(?!Exchange).)*?)FileScan"
    )
    shuffles = re.findall(scan_shuffle_pattern, plan(job), re.DOTALL)
    [keys] = [
        keys for keys, subplan in shuffles if not re.search("Partial|partial_", subplan)
    ]
    assert "_segment" in keys


def test_attributes_are_not_broadcast_even_when_files_are_small(spark, tiny_tables):
    vehicles_df = snapshots.vehicle_trend_snapshot(spark, tiny_tables)
    assert vehicles_df.collect()
    assert "Broadcast" not in get_physical_plan(vehicles_df)
