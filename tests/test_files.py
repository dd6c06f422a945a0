"""Tests for CSV ingestion and file exports."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.types import DateType, IntegerType

from assetlife import VEHICLE
from assetlife.plans import (
    evaluation,
    exports,
    features,
    labelling,
    modelling,
    snapshots,
    training_sets,
)
from assetlife.sources.csv_files import (
    PARSE_ERROR,
    MULTILINE_SETTING,
    read_csv,
    read_written_csv,
    read_csv_permissive,
    write_csv,
)
from assetlife.sources.exports import write_submission
from assetlife.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    configured,
    collect_rows,
    table,
    collect_column,
)

EDGE_CASE_STRINGS = ["NA", '""', '"\0']


@pytest.fixture(scope="module")
def csv_tables(tiny_tables, tmp_path_factory) -> str:
    csv_dir = tmp_path_factory.mktemp("csv")
    for pattern in ("vehicle_*.parquet", "drive_*.parquet"):
        for path in Path(tiny_tables).glob(pattern):
            pyarrow.csv.write_csv(pq.read_table(path), csv_dir / f"{path.stem}.csv")
    return str(csv_dir)


def test_read_csv_infers_schema_from_all_rows_and_parses_null_tokens(spark, tmp_path):
    path = tmp_path / "readouts.csv"
    path.write_text(
        "\N{BYTE ORDER MARK}day,flag,whole,171.0,empty,text\r\n"
        '2024-02-29,1.0,7,1,,"a, ""b"""\r\n'
        "NA,null,N/A,.5,NaN, 8\r\n"
    )
    df = read_csv(spark, str(path), {"day": DateType(), "flag": IntegerType()})
    assert [
        dtype for _, dtype in df.dtypes
    ] == "date int bigint double double string".split()
    assert collect_rows(df) == [
        (date(2024, 2, 29), 1, 7, 1.0, None, 'a, "b"'),
        (None, None, None, 0.5, None, " 8"),
    ]


def test_read_csv_raises_on_invalid_value_for_declared_type(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("day\n2024-02-30\n")
    with pytest.raises(
        PySparkException, match="day cannot be read as date: 2024-02-30"
    ):
        read_csv(spark, str(tmp_path / "bad.csv"), {"day": DateType()}).collect()


def test_common_null_tokens_keep_column_numeric(spark, tmp_path):
    tokens = ["None", "#N/A", "n/a", "<NA>", "-nan", "1.#IND", "5"]
    (tmp_path / "gaps.csv").write_text("a,b\n" + "".join(f"{s},{s}\n" for s in tokens))
    df = read_csv(spark, str(tmp_path), {"a": IntegerType()})
    assert collect_rows(df) == [(None, None)] * 6 + [(5, 5)]


@pytest.mark.parametrize("multiline", ["false", "true"])
@pytest.mark.parametrize("last_field", ["7", ""])
def test_extra_fields_raise_despite_column_pruning(
    spark, tmp_path, multiline, last_field
):
    # Synthetic file in which a healthy drive's capacity has an unquoted thousands separator.
    path = tmp_path / "drive_readouts.csv"
    path.write_text(
        "seq,split,date,serial_number,capacity_bytes,failure,smart_5_raw\n"
        f"1,train,2024-01-01,A,4000\n2,train,2024-01-01,B,4,001,0,{last_field}\n"
    )
    with configured(spark, {MULTILINE_SETTING: multiline}):
        readouts = read_table(spark, str(tmp_path), "drive_readouts")
        failures = labelling.drive_failure_dates(spark, str(tmp_path))
        for action in (
            failures.collect,
            readouts.select("failure").collect,
            readouts.count,
        ):
            with pytest.raises(
                PySparkException, match="more fields than the header.*B,4,001"
            ):
                action()


def test_permissive_read_flags_malformed_files_and_rows(spark, tmp_path):
    # Synthetic files that are deliberately malformed.
    contents = [
        'id,x\n1,2\n3\n4,5,\n"6,",7\n',
        "note,id\n8,9\n",
        "ID,x\n1,text\n",
        "id,x\n",
    ]
    paths = [str(tmp_path / f"{i}.csv") for i in range(len(contents))]
    for path, text in zip(paths, contents):
        Path(path).write_text(text)
    df = read_csv_permissive(spark, paths, {"id": IntegerType()}, ["id"], "seq")
    errors = [
        None,
        None,
        "more fields than the header",
        "unreadable id",
        None,
        "no column id",
    ]
    assert collect_column(df, PARSE_ERROR) == errors
    valid_df = df.filter(f"{PARSE_ERROR} IS NULL").select("id", "x", "note")
    assert_same_rows(valid_df, [(1, 2, None), (3, None, None), (9, None, 8)])


def test_case_ids_reused_across_splits_do_not_collide(spark, tmp_path):
    files = {
        "val_set": "date,serial_number,failure\n2024-01-01,A,0\n2024-01-01,B,0\n",
        "test_set": "date,serial_number,failure\n2024-02-01,B,0\n2024-02-01,C,0\n",
        "val_serial_number_id": "serial_number,id\nA,0\nB,1\n",
        "test_serial_number_id": "serial_number,id\nB,0\nC,1\n",
        "val_label": "id,class\n0,0\n1,1\n",
        "test_label": "id,class\n0,2\n1,0\n",
        "drive_submissions": "model_name,split,id,label\nm,test,0,0\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    cases = training_sets.drive_evaluation_set(spark, str(tmp_path)).drop("date")
    expected = [("validation", 0, "A", 0), ("validation", 1, "B", 1)]
    assert_same_rows(cases, [*expected, ("test", 0, "B", 2), ("test", 1, "C", 0)])
    scores = evaluation.drive_split_evaluation(spark, str(tmp_path))
    assert collect_rows(scores, "scored", "total_cost") == [(1, 15)]


def test_second_refresh_rejects_files_without_seq_column(spark, tmp_path):
    header = ",".join(["vehicle_id", "time_step", *VEHICLE.trend_columns])
    (tmp_path / "train_operational_readouts.csv").write_text(
        f"{header}\n1,1,5\n1,2,6\n"
    )
    output = str(tmp_path / "output")
    assert (
        features.vehicle_trend_refresh(spark, str(tmp_path), output=output).count() == 1
    )
    with pytest.raises(ValueError, match="their own seq"):
        features.vehicle_trend_refresh(spark, str(tmp_path), output=output)


def test_latest_readout_is_idempotent(spark, awkward_tables, tmp_path):
    first = snapshots.vehicle_latest_readout(spark, awkward_tables)
    first.write.parquet(str(tmp_path / "vehicle_readouts.parquet"))
    second = snapshots.vehicle_latest_readout(spark, str(tmp_path))
    assert second.columns == first.columns
    assert_same_rows(second, first.collect())


def test_multiline_setting_allows_quoted_newlines(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('note,n\n"two\nlines",7\n')
    with configured(spark, {MULTILINE_SETTING: "true"}):
        assert collect_rows(read_csv(spark, str(tmp_path), arrival="seq")) == [
            (1, "two\nlines", 7)
        ]


def test_seq_follows_file_order_regardless_of_partitioning(spark, tmp_path):
    for name, lines in {
        "a": range(1, 40),
        "b": range(40, 900),
        "c": range(900, 1_000),
    }.items():
        (tmp_path / f"{name}.csv").write_text(
            "line\n" + "".join(f"{n}\n" for n in lines)
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered = read_csv(spark, str(tmp_path), arrival="seq")
        assert_same_rows(numbered, [(n, n) for n in range(1, 1_000)])


@pytest.mark.parametrize(
    "job",
    [
        snapshots.vehicle_trend_snapshot,
        snapshots.drive_trend_snapshot,
        training_sets.vehicle_validation_set,
        training_sets.drive_horizon_training_set,
        training_sets.drive_evaluation_set,
        modelling.drive_train_and_predict,
    ],
)
def test_job_results_match_for_csv_and_parquet(spark, tiny_tables, csv_tables, job):
    # Empty CSV fields are read as null, so empty strings and nulls are indistinguishable.
    assert_same_rows(
        job(spark, csv_tables), job(spark, tiny_tables).replace("", None).collect()
    )


def test_jobs_read_per_split_files_with_different_schemas(spark, tmp_path):
    files = {
        "train_operational_readouts": "vehicle_id,time_step,171_0,9_9\n1,2,5,\n1,2,7,\n1,1,0,\n",
        "validation_operational_readouts": "time_step,vehicle_id,9_9\n3,2,4\n",
        "train_specifications": "vehicle_id,Cab\n1,low\n",
        "validation_specifications": "vehicle_id,Cab\n2,\n",
        "train_tte": "vehicle_id,length_of_study_time_step,in_study_repair\n1,12,1\n",
        "validation_labels": "vehicle_id,target\n2,3\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    latest = snapshots.vehicle_trend_snapshot(spark, str(tmp_path))
    columns = [
        "sensor_171_0",
        "sensor_171_0_rolling_mean",
        "sensor_9_9",
        "Cab",
        "label",
    ]
    assert collect_rows(latest, *columns) == [(7, 4, None, "low", 3)]
    cases = training_sets.vehicle_validation_set(spark, str(tmp_path))
    assert collect_rows(cases) == [(2, 3, None, 4, None, 3)]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="drive_readouts"):
        snapshots.drive_trend_snapshot(spark, str(tmp_path))


@pytest.mark.parametrize("absent", ["serial_number", "date", "failure"])
def test_missing_key_or_outcome_column_raises(spark, tiny_tables, tmp_path, absent):
    readouts = pq.read_table(f"{tiny_tables}/drive_readouts.parquet")
    pq.write_table(readouts.drop_columns(absent), tmp_path / "drive_readouts.parquet")
    with pytest.raises(ValueError, match=absent):
        modelling.train_and_predict(spark, str(tmp_path), " DRIVE ")


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.none()
            | st.text(' \0\t\r\n,"\\#aé\N{DELIVERY TRUCK}')
            | st.sampled_from(EDGE_CASE_STRINGS),
            st.none() | st.floats(allow_nan=False, allow_infinity=False),
            st.none() | st.dates(date(1600, 1, 1)),
        ),
        min_size=20,
    )
)
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("export") / "rows")
    df = table(spark, rows, "text string, number double, day date")
    write_csv(df, path)
    actual = collect_rows(read_written_csv(spark, path, df.schema))
    assert sorted(actual, key=repr) == sorted(rows, key=repr)


def test_write_submission_writes_integer_labels_to_single_file(spark, tmp_path):
    predictions = spark.range(2).selectExpr("id AS vehicle_id", "4.0D AS prediction")
    write_submission(predictions, "vehicle_id", str(tmp_path / "out"), single_file=True)
    [csv_path] = (tmp_path / "out").glob("*.csv")
    assert sorted(csv_path.read_text().splitlines()) == ["0,4", "1,4", "id,label"]


def test_export_does_not_overwrite_existing_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(PySparkException, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_sorted_export_is_globally_ordered_across_files(
    spark, awkward_tables, tmp_path
):
    result = exports.vehicle_sorted_history_export(
        spark, awkward_tables, output=str(tmp_path)
    )
    files = [
        pq.read_table(path) for path in sorted((tmp_path / "history").glob("*.parquet"))
    ]
    source = pq.read_table(f"{awkward_tables}/vehicle_readouts.parquet")
    assert [seq for file in files for seq in file["seq"].to_pylist()] == collect_column(
        result, "seq", order="position"
    )
    assert all(file.column_names == source.column_names for file in files)
    assert max(map(len, files)) < len(source) / 4
