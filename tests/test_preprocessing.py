"""Tests for imputation, scaling and encoding."""

from __future__ import annotations

import numpy as np
import pytest

from assetlife import VEHICLE
from assetlife.learning.categorical import CategoryEncoder, CategoryImputer
from assetlife.learning.features import FeatureEncoder
from assetlife.learning.numeric import NumericPreprocessor, NumericPreprocessorModel
from assetlife.operators.columns import FeatureColumns
from assetlife.plans import sql
from assetlife.plans.preprocessing import drive_usable_columns, vehicle_robust_scaling
from assetlife.sources.stored import ModelStore
from assetlife.sources.tables import FleetTables
from tests.helpers import INF, NAN, assert_same_rows, run_sql, table, collect_column


def numbers(spark, values):
    return table(spark, enumerate(values), "seq long, x double")


def texts(spark, values):
    return table(spark, enumerate(values), "seq long, x string")


def prepared(df, **settings):
    model = NumericPreprocessor(inputCols=["x"], **settings).fit(df)
    return collect_column(model.transform(df), "x")


def test_quartiles_are_computed_after_imputation(spark):
    assert prepared(numbers(spark, [1, 2, 3, 10, None]), scale=False) == [
        1,
        2,
        3,
        10,
        2.5,
    ]
    assert prepared(numbers(spark, [1, 2, 3, 10, NAN])) == [-1.5, -0.5, 0.5, 7.5, 0]


def test_scaling_preserves_outlier_when_iqr_is_zero(spark):
    assert prepared(numbers(spark, [5, 5, 5, 5, 9])) == [0, 0, 0, 0, 4]


@pytest.mark.parametrize("gaps", [1, 4, 30])
@pytest.mark.parametrize(
    ("strategy", "fill"),
    [("median", 5), ("mean", 12), ("most_frequent", 2), ("constant", 99)],
)
def test_scaling_uses_imputed_values_for_every_strategy(spark, strategy, fill, gaps):
    observed = [-3, 2, 2, 4, 6, 7, 7, 71]
    df = numbers(spark, observed + [None] * gaps)
    imputed = np.array(observed + [fill] * gaps)
    low, median, high = np.percentile(imputed, [10, 50, 80])
    actual = prepared(df, strategy=strategy, fillValue=99, quantileRange=[10, 80])
    assert actual == pytest.approx((imputed - median) / (high - low or 1))


@pytest.mark.parametrize(
    "settings", [{"strategy": "guess"}, {"quantileRange": [75, 25]}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        prepared(numbers(spark, [1]), **settings)


@pytest.mark.parametrize(
    ("stage", "make", "empty", "value"),
    [
        (NumericPreprocessor, numbers, [None, INF], 1),
        (CategoryImputer, texts, [None], "a"),
        (CategoryEncoder, texts, [None], "a"),
    ],
)
def test_transform_drops_column_with_no_training_values(
    spark, stage, make, empty, value
):
    model = stage(inputCols=["x"]).fit(make(spark, empty))
    assert model.transform(make(spark, [value])).columns == ["seq"]


def test_category_imputer_fills_nulls_with_smallest_mode(spark):
    df = texts(spark, ["b", "a", "b", "a", "", None, None, None])
    imputed_df = CategoryImputer(inputCols=["x"]).fit(df).transform(df)
    assert collect_column(imputed_df, "x") == ["b", "a", "b", "a", "", "a", "a", "a"]


def test_one_hot_keeps_empty_string_and_encodes_unseen_category_as_zeros(spark):
    encoder = CategoryEncoder(inputCols=["x"]).fit(texts(spark, ["y", "", "y"]))
    vectors = collect_column(encoder.transform(texts(spark, ["", "y", "z", None])), "x")
    assert [list(vector.toArray()) for vector in vectors] == [
        [1, 0],
        [0, 1],
        [0, 0],
        [0, 1],
    ]


def test_category_encoder_rejects_high_cardinality_columns(spark):
    with pytest.raises(ValueError, match="more than 2 categories"):
        CategoryEncoder(inputCols=["x"], maxCategories=2).fit(texts(spark, "abc"))


def test_feature_vector_puts_numeric_features_first_and_matches_long_format(
    spark, tmp_path
):
    schema = "seq long, c string, a double, b boolean, d string, empty double"
    train_rows = [
        (0, "x", 1, False, "p", None),
        (1, "y", 2, True, "q", None),
        (2, "x", 3, False, "r", NAN),
    ]
    columns = FeatureColumns(["a", "b", "empty"], ["c", "d"])
    model = FeatureEncoder.for_fleet(VEHICLE, columns).fit(
        table(spark, train_rows * 20, schema)
    )
    model.save(str(tmp_path / "encoder"))
    encoder = type(model).load(str(tmp_path / "encoder"))

    df = table(spark, [*train_rows, (3, "new", None, None, None, 5)], schema)
    expected = [
        [-0.5, 0, 1, 0, 1, 0, 0],
        [0, 1, 0, 1, 0, 1, 0],
        [0.5, 0, 1, 0, 0, 0, 1],
        [0, 0, 0, 0, 1, 0, 0],
    ]
    vectors = collect_column(encoder.transform(df), "features")
    assert [list(vector.toArray()) for vector in vectors] == expected
    assert encoder.sources == list("abccddd") and encoder.dropped == ["empty"]
    expected_cells = [
        (seq, position, encoder.sources[position], value)
        for seq, vector in enumerate(expected)
        for position, value in enumerate(vector)
        if position < 2 or value
    ]
    assert_same_rows(encoder.cells(df, ["seq"]), expected_cells)


def test_scaling_job_saves_reusable_model(spark, tiny_tables, tmp_path):
    output_dir = str(tmp_path)
    scaled_df = vehicle_robust_scaling(
        spark, tiny_tables, quantile_range=(5, 95), output=output_dir
    )
    scaler = ModelStore(spark, output_dir).load(NumericPreprocessorModel)
    actual_df = scaler.transform(FleetTables(spark, tiny_tables, VEHICLE).readouts())
    columns = ["seq", "sensor_171_0", "sensor_520_0"]
    assert_same_rows(actual_df.select(columns), scaled_df.select(columns).collect())


def test_drive_columns_with_no_training_values_are_dropped_from_all_splits(
    spark, awkward_tables
):
    all_reports_sql = sql.get_statement("drive_first_rows")
    usable_columns_sql = (
        f"SELECT * EXCLUDE (smart_2_raw, smart_22_raw) FROM ({all_reports_sql})"
    )
    _, expected = run_sql(awkward_tables, usable_columns_sql)
    assert_same_rows(drive_usable_columns(spark, awkward_tables), expected)
