"""Test helpers for creating small DataFrames and comparing results."""

from __future__ import annotations

import contextlib
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from assetlife import settings
from assetlife.operators.frames import create_small_dataframe

NAN, INF = math.nan, math.inf

# Force small inputs through the large-scale code paths: partitioning, salting, multi-pass search.
LARGE_SCALE_CONFIG = {
    settings.MIN_SHARE_ROWS.key: "1",
    settings.MAX_BROADCAST_BYTES.key: "-1",
    settings.QUANTILE_BINS.key: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from the given rows. Integers are accepted in double columns."""
    return create_small_dataframe(spark, rows, schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in the order Spark returns them, optionally selecting columns."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_column(df: DataFrame, column: str, order: str = "seq") -> list:
    """Collect the values of one column, sorted by the ``order`` column."""
    return [row[column] for row in df.orderBy(order).collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a 1e-9 tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.collect()
    actual_rows = sorted(map(tuple, actual), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory of Parquet tables and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        cursor = connection.execute(query)
        return [entry[0] for entry in cursor.description], cursor.fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def configured(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring the previous values on exit."""
    previous_config = {key: spark.conf.get(key, None) for key in config}
    for key, value in config.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _row_sort_key(row: tuple) -> list:
    def value_sort_key(value) -> tuple:
        if isinstance(value, float) and not math.isnan(value):
            return (0, float(f"{value:.8g}"))
        return (0, value) if isinstance(value, int) else (1, repr(value))

    return [value_sort_key(value) for value in row]
