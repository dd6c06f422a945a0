"""Test data quality checks, reports and wear jobs on small inputs with hand-computed results."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from assetlife import DRIVE, VEHICLE
from assetlife.operators import datasets, labels, metrics, quality
from assetlife.plans import ingestion, snapshots, wear
from assetlife.sources.uploads import check_headers, infer_schemas
from tests.helpers import INF, NAN, assert_same_rows, table

REPORTS_SCHEMA = "seq long, serial_number string, date date, failure int, heat double"
READOUTS_SCHEMA = (
    "seq long, split string, vehicle_id long, time_step double, load double"
)
UPLOADS_SCHEMA = (
    "upload_id long, dataset string, kind string, split string, body string"
)


def make_january_date(day: int) -> date:
    return date(2024, 1, day)


@pytest.fixture
def folder_with(tmp_path):
    def write_tables(**tables) -> str:
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


def make_uploads(spark, *files: tuple):
    """Build an uploads DataFrame from synthetic files, which may be deliberately malformed."""
    rows = [
        (n, dataset, kind, "train", body)
        for n, (dataset, kind, body) in enumerate(files)
    ]
    return table(spark, rows, UPLOADS_SCHEMA)


def test_profile_counts_empty_strings_and_excludes_non_finite_numbers(spark):
    df = table(spark, [("", 1), (None, NAN), ("a", INF)], "note string, load double")
    expected = [("note", 1, "string", 3, 2), ("load", 2, "double", 3, 1)]
    assert_same_rows(quality.profile_columns(df), expected)


def test_history_lengths_exclude_null_asset_ids(spark):
    rows = [
        ("train", vehicle_id) for vehicle_id in (1, 1, 1, 2, 3, None, None, None, None)
    ]
    df = table(spark, rows, "split string, vehicle_id long")
    lengths_df = quality.history_length_counts(df, VEHICLE, ["split"])
    assert_same_rows(lengths_df, [("train", 1, 2, False), ("train", 3, 1, True)])


def test_column_roles(spark):
    schema = (
        "seq long, split string, failure int, weight double, action string, fold int"
    )
    df = table(
        spark, [(1, "train", 0, 2, "", None), (2, "test", 1, NAN, "x", 7)], schema
    )
    assert_same_rows(
        quality.column_roles(df, DRIVE, col("split") == "train"),
        [
            ("seq", 1, "key", False, 1, 1),
            ("split", 2, "key", False, 1, 1),
            ("failure", 3, "outcome", False, 1, 1),
            ("weight", 4, "numeric", True, 1, 0),
            ("action", 5, "categorical", False, 1, 1),
            ("fold", 6, "empty", True, 0, 1),
        ],
    )


def test_match_flags_do_not_duplicate_rows_or_match_null_keys(spark):
    assets_df, lookup_df = (
        table(spark, zip(ids), "id long") for ids in ([1, 2, None], [1, 1, 3, None])
    )
    flagged_df = quality.add_match_flags(assets_df, "id", known=lookup_df)
    assert_same_rows(flagged_df, [(1, True), (2, False), (None, False)])


def test_submission_validation_allows_unknown_ids_but_fails_on_other_errors(spark):
    predictions = [("good", 1, 0), ("good", 2, 4), ("good", 9, 1)]
    predictions += [("bad", 1, 5), ("bad", 1, 0), ("bad", None, None)]
    submissions_df = table(
        spark, predictions, "model_name string, id long, prediction int"
    )
    result_df = quality.check_submissions(submissions_df, spark.range(1, 3), VEHICLE)
    assert_same_rows(
        result_df, [("good", 3, 0, 1, 0, 0, 0, True), ("bad", 3, 1, 0, 2, 1, 1, False)]
    )


def test_total_cost_is_null_when_matrix_lacks_required_entry(spark):
    predictions = [("drive", "m", 2, 0), ("drive", "m", 2, 0), ("drive", "m", 0, 1)]
    predictions_df = table(
        spark, predictions, "fleet string, model string, label int, prediction int"
    )
    entries = [
        ("full", "drive", 2, 0, 50),
        ("full", "drive", 0, 1, 3),
        ("full", "drive", 0, 2, 999),
    ]
    entries += [("draft", "drive", 0, 1, 7), ("other", "vehicle", 0, 1, 1)]
    schema = "matrix_name string, fleet string, true_class int, predicted_class int, cost long"
    costs_df = metrics.compute_costs_by_matrix(
        predictions_df, table(spark, entries, schema), ["model"]
    )
    expected = [("m", "full", 3, 0, 103, 103), ("m", "draft", 1, 2, 7, None)]
    assert_same_rows(costs_df.drop("fleet"), expected)


def test_lowest_cost_constant_prediction_can_differ_from_majority_class(spark):
    labels_df = table(spark, zip([0, 0, 0, 2, None, 9]), "label int")
    expected = [
        (0, 4, 3, 15, False),
        (1, 4, 0, 3 * 1 + 5, True),
        (2, 4, 1, 3 * 3, False),
    ]
    assert_same_rows(metrics.constant_prediction_costs(labels_df, DRIVE), expected)


def test_cost_breakdown_separates_misses_and_false_alarms(spark):
    predictions_df = table(
        spark, [(4, 0), (2, 1), (0, 3), (1, 1), (1, 7)], "label int, prediction int"
    )
    assert_same_rows(
        metrics.cost_breakdown(predictions_df, VEHICLE, []), [(4, 500 + 200, 40)]
    )


def test_ties_share_rank_and_next_rank_is_skipped(spark):
    ranked_df = metrics.add_rank(
        table(spark, zip([5, 9, 9, -1]), "saving long"), "saving"
    )
    assert_same_rows(ranked_df, [(9, 1), (9, 1), (5, 3), (-1, 4)])


def test_class_balance(spark):
    rows = [("x", 1, 0), ("x", 1, 0), ("x", 2, 0), ("x", 2, 4)]
    labelled_df = table(spark, rows, "set string, id long, label int")
    balance_df = labels.class_balance(labelled_df, "id", ["set"])
    assert_same_rows(
        balance_df, [("x", 0, 3, 2, 0.75, 4 / 6), ("x", 4, 1, 1, 0.25, 2.0)]
    )


def test_label_changes_returns_only_relabelled_readouts(spark):
    schema = "vehicle_id long, length_of_study_time_step double, in_study_repair int"
    old_outcomes_df = table(spark, [(1, 100, 1)], schema)
    new_outcomes_df = table(spark, [(1, 110, 1), (2, 5, 0)], schema)
    rows = [(1, 1, 10), (2, 1, 95), (3, 2, 1), (4, 3, 1)]
    readouts_df = table(spark, rows, "seq long, vehicle_id long, time_step double")
    changes_df = labels.label_changes(
        readouts_df, old_outcomes_df, new_outcomes_df, VEHICLE
    )
    assert_same_rows(
        changes_df.select("seq", "old_label", "new_label"), [(2, 4, 2), (3, None, 0)]
    )


def test_repeated_drive_failures_do_not_duplicate_reports(spark):
    failure_flags = [("a", 0), ("a", 1), ("a", 1), ("b", 2), ("A", 0), (None, 1)]
    rows = [
        (seq, serial, None, flag, 0) for seq, (serial, flag) in enumerate(failure_flags)
    ]
    assert_same_rows(
        labels.filter_failed_assets(table(spark, rows, REPORTS_SCHEMA), DRIVE), rows[:3]
    )


def test_weekly_snapshots_stop_before_failure(spark):
    reports = [(1, 0, 10), (7, 0, 20), (8, 0, 60), (18, 1, 99), (19, 0, 99)]
    reports_df = table(
        spark,
        [(day, "a", make_january_date(day), *rest) for day, *rest in reports],
        REPORTS_SCHEMA,
    )
    weekly_df = datasets.build_weekly_snapshots(reports_df, DRIVE, ["heat"])
    actual_df = weekly_df.select(
        "week_start", "seq", "days_to_failure", "label", "heat_rolling_mean"
    )
    assert_same_rows(
        actual_df,
        [
            (make_january_date(1), 7, 11, 1, 15.0),
            (make_january_date(8), 8, 10, 2, 30.0),
        ],
    )


def test_drive_with_two_labelled_ids_gets_both_labels(spark):
    ids_df = table(
        spark, [(1, "a"), (2, "a"), (3, "b")], "id long, serial_number string"
    )
    labels_df = table(spark, [(1, 0), (2, 2), (4, 1)], "id long, label int")
    assert_same_rows(
        datasets.map_labels_to_assets(ids_df, labels_df), [(1, "a", 0), (2, "a", 2)]
    )


def test_header_validation_reports_first_error(spark):
    uploads_df = make_uploads(
        spark,
        (
            " Drive\t",
            "readouts",
            "\N{BYTE ORDER MARK}date,serial_number\r\nx,y\r\n\r\nx,y",
        ),
        ("pump", "readouts", None),
        ("drive", "ids", ""),
        ("drive", "labels", "serial_number,label\na,1\n"),
        ("vehicle", "readouts", "vehicle_id,Time_Step"),
        ("vehicle", "outcomes", "vehicle_id,in_study_repair"),
    )
    expected = [("drive", "ok", 2), (None, "unknown_dataset", 0), ("drive", "empty", 0)]
    expected += [("drive", "missing_id", 1), ("vehicle", "missing_time", 0)]
    expected += [("vehicle", "missing_outcome", 0)]
    assert_same_rows(
        check_headers(uploads_df), [(n, *row) for n, row in enumerate(expected)]
    )


def test_single_value_in_any_file_widens_inferred_column_type(spark):
    uploads_df = make_uploads(
        spark,
        ("drive", "readouts", "a,b,c,d\n1,2,3,NA\nx,x,x,x,surplus\n"),
        ("drive", "readouts", "c,b\n 4,2.5\n"),
    )
    expected = [("a", 1, 1, "bigint"), ("b", 2, 2, "double"), ("c", 2, 2, "string")]
    assert_same_rows(
        infer_schemas(uploads_df).drop("fleet", "kind"),
        [*expected, ("d", 1, 0, "double")],
    )


def test_supplied_labels_use_named_column_or_fall_back_to_last(spark, folder_with):
    uploads_df = make_uploads(
        spark,
        ("vehicle", "labels", "class_label,vehicle_id,y\n2.9,7,0\n\nNA,8,0\n1,9,0"),
        ("vehicle", "labels", "vehicle_id,batch,y\n7,5,3\n7,5,3,3"),
        ("vehicle", "labels", "id,y\n7,1"),
    )
    loaded_df = ingestion.ingest_supplied_labels(
        spark, folder_with(csv_uploads=uploads_df)
    )
    expected = [
        (0, 2, 7, "class_label", 2),
        (0, 5, 9, "class_label", 1),
        (1, 2, 7, "y", 3),
    ]
    assert_same_rows(loaded_df, expected)


def test_degradation_profile_has_one_row_per_day_with_observed_values(
    spark, folder_with
):
    reports = [(9, 0, 0), (9, 0, 2), (9, 0, 4), (9, 0, 10), (10, 1, NAN), (11, 0, 5)]
    rows = [
        (seq, "a", make_january_date(day), *rest)
        for seq, (day, *rest) in enumerate(reports)
    ]
    reports_df = table(spark, rows, REPORTS_SCHEMA).withColumn("split", lit("train"))
    profile_df = wear.drive_degradation_profile(
        spark, folder_with(drive_readouts=reports_df)
    )
    assert_same_rows(profile_df, [("heat", 1, 4, 4.0, 3.0, 0.75)])


def test_detects_spikes_over_ten_training_iqrs_from_median(spark, folder_with):
    # After median imputation, the training values are 0, 2, 3, 4, 6, so Q1 = 2 and Q3 = 4.
    rows = [(seq, "train", 1, seq, load) for seq, load in enumerate([0, 2, None, 4, 6])]
    rows += [
        (seq, "test", 2, seq, load) for seq, load in enumerate([23, 25, -27, INF], 10)
    ]
    data_dir = folder_with(vehicle_readouts=table(spark, rows, READOUTS_SCHEMA))
    assert_same_rows(
        wear.vehicle_sensor_spikes(spark, data_dir), [(2, "load", 2, 15.0, 11)]
    )


def test_sensor_trends_forward_fill_long_gaps_and_fall_back_to_mean(spark, folder_with):
    rows = [
        (seq, "train", 1, seq, load) for seq, load in enumerate([9, 2, *[None] * 20, 7])
    ]
    rows += [(30, "test", 2, 0, NAN), (31, "test", 2, 1, 10)]
    data_dir = folder_with(vehicle_readouts=table(spark, rows, READOUTS_SCHEMA))
    expected = [
        (1, 22.0, 22, 3.0, math.sqrt(5), 5.0),
        (2, 1.0, 31, 8.0, math.sqrt(8), 4.0),
    ]
    assert_same_rows(snapshots.vehicle_all_sensor_trends(spark, data_dir), expected)
