"""Compare exact quantiles with NumPy and check approximations against their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from assetlife.operators.quantiles import exact_quantiles, integer_at_rank, summarize
from assetlife.plans.preprocessing import (
    approx_drive_robust_scaling,
    approx_sensor_quantiles,
)
from assetlife.plans.quality import approx_distinct_profile
from tests.helpers import INF, NAN, run_sql, table

PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.75, 1]
HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def test_median_is_interpolated_for_even_count(spark):
    df = table(
        spark, [(x, None) for x in (10, 1, NAN, 3, 2, None, -INF)], "x double, y double"
    )
    ((series, quantiles),) = exact_quantiles(df, ["x", "y"], [0.25, 0.5, 0.75]).items()
    assert (series.column, series.observed, series.missing) == ("x", 4, 3)
    assert quantiles == [1.75, 2.5, 4.75]


def test_exact_quantiles_match_numpy_on_pathological_distributions(spark, as_if_large):
    rng = np.random.default_rng(0)
    size = 3_000
    columns = {
        "any_magnitude": rng.choice([-1, 1], size)
        * 10.0 ** rng.uniform(-320, 300, size),
        "neighbours": 1 + rng.integers(0, 900, size) * 2.0**-52,
        "mostly_zero": np.where(rng.random(size) < 0.8, -0.0, rng.normal(size=size)),
        "spiked": np.append(rng.normal(40, 1, size - 1), 1e300),
        "constant": np.full(size, 7.0),
    }
    df = table(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    actual = exact_quantiles(df, list(columns), PROBABILITIES)
    assert [series.column for series in actual] == list(columns)
    for series, quantiles in actual.items():
        expected = np.quantile(columns[series.column], PROBABILITIES)
        assert quantiles == pytest.approx(expected, rel=1e-14, abs=0)


def test_grouped_quantiles_include_null_group(spark, as_if_large):
    df = spark.range(600).selectExpr("nullif(id % 3, 0) AS day", "id AS x")
    medians = {
        s.group: values
        for s, values in exact_quantiles(df, ["x"], [0.5], ["day"]).items()
    }
    assert medians == {(None,): [298.5], (1,): [299.5], (2,): [300.5]}


def test_summarize_rejects_too_many_groups(spark):
    with pytest.raises(ValueError, match="groups"):
        summarize(spark.range(10_001).selectExpr("id", "id AS x"), ["x"], ["id"])


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=20, max_size=60))
def test_integer_at_rank_supports_full_int64_range(spark, as_if_large, numbers):
    df = table(spark, [(number,) for number in numbers], "n long")
    assert (
        integer_at_rank(df, "n", lambda size: size // 3)
        == sorted(numbers)[len(numbers) // 3]
    )


def is_close_in_rank(
    estimate: float, sorted_values: list[float], probability: float
) -> bool:
    size = len(sorted_values)
    min_rank = max(math.floor((probability - 0.001) * size), 1)
    max_rank = min(math.ceil((probability + 0.001) * size) + 1, size)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def train_values(data_dir: str, table_name: str, column: str) -> list[float | None]:
    expr = f"CASE WHEN isfinite({column}) THEN {column} END"
    _, rows = run_sql(
        data_dir, f"SELECT {expr} FROM {table_name} WHERE split = 'train' ORDER BY 1"
    )
    return [value for (value,) in rows]


def test_approx_sensor_quartiles_are_within_rank_tolerance(spark, small_tables):
    estimates = approx_sensor_quantiles(spark, small_tables).collect()
    assert len(estimates) == 15
    for row in estimates:
        values = train_values(small_tables, "vehicle_readouts", row.feature)
        observed = [value for value in values if value is not None]
        assert row.observed == len(observed)
        for estimate, probability in (
            (row.q25, 0.25),
            (row["median"], 0.5),
            (row.q75, 0.75),
        ):
            assert is_close_in_rank(estimate, observed, probability)


def test_robust_scaling_with_approx_quartiles(spark, small_tables):
    pdf = approx_drive_robust_scaling(spark, small_tables).toArrow().to_pandas()
    assert pdf.feature.nunique() == 3
    for (feature, q25, median, q75), group_pdf in pdf.groupby(
        ["feature", "q25", "median", "q75"]
    ):
        values = train_values(small_tables, "drive_readouts", feature)
        assert is_close_in_rank(
            median, [value for value in values if value is not None], 0.5
        )
        imputed = sorted(median if value is None else value for value in values)
        assert is_close_in_rank(q25, imputed, 0.25) and is_close_in_rank(
            q75, imputed, 0.75
        )

        _, raw_rows = run_sql(
            small_tables, f"SELECT {feature} FROM drive_readouts ORDER BY seq"
        )
        scaled = (np.array(raw_rows, dtype=float).ravel() - median) / (q75 - q25)
        expected = np.where(np.isfinite(scaled), scaled, 0)
        assert np.array_equal(group_pdf.sort_values("seq").scaled, expected)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    profile = approx_distinct_profile(spark, data_dir).collect()
    assert len(profile) == 15 * len({row.split for row in profile})
    for split, column, observed, estimate in profile:
        predicate = f"isfinite({column})" if column.startswith("smart") else "true"
        query = f"SELECT count({column}), count(DISTINCT {column}) FROM drive_readouts"
        _, [(count, distinct_count)] = run_sql(
            data_dir, f"{query} WHERE split = '{split}' AND {predicate}"
        )
        assert observed == count >= estimate and (estimate == 0) == (count == 0)
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)
