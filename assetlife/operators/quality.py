"""Data quality checks and column profiling."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructField

from assetlife.fleets import Fleet
from assetlife.functions.values import column
from assetlife.operators.columns import key_columns, outcome_columns, trend_columns
from assetlife.operators.frames import (
    limit_partitions,
    nullify_non_finite,
    require_columns,
)

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each column's position, data type, ``row_count`` and ``observed`` count per group."""

    def build_stats(field: StructField) -> list[Column]:
        return [
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count(column(field.name)).alias("observed"),
        ]

    return _aggregate_per_column(df, by, build_stats)


def estimate_distinct(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``observed`` and approximate distinct counts per group and non-grouping column."""

    def build_stats(field: StructField) -> list[Column]:
        value = column(field.name)
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)
        estimate = least(hll_sketch_estimate(sketch), count(value))
        return [count(value).alias("observed"), estimate.alias("distinct_values")]

    estimates = _aggregate_per_column(limit_partitions(df), by, build_stats)
    return estimates.filter(~col("column_name").isin(*by)).drop("position")


def column_roles(readouts: DataFrame, fleet: Fleet, is_train: Column) -> DataFrame:
    """Return each column's model role and its non-missing counts in training and other rows."""

    def build_stats(field: StructField) -> list[Column]:
        value = column(field.name)
        train_count = count_if(is_train & value.isNotNull())
        return [
            lit(field.dataType.typeName()).alias("data_type"),
            train_count.alias("train_values"),
            (count(value) - train_count).alias("other_values"),
        ]

    name = col("column_name")
    role = (
        when(name.isin(key_columns(fleet)), "key")
        .when(name.isin(outcome_columns(fleet)), "outcome")
        .when(col("train_values") == 0, "empty")
        .when(col("data_type") == "string", "categorical")
        .otherwise("numeric")
    )
    return _aggregate_per_column(readouts, (), build_stats).select(
        name,
        "position",
        role.alias("role"),
        name.isin(trend_columns(readouts, fleet)).alias("gets_trends"),
        "train_values",
        "other_values",
    )


def check_key_uniqueness(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a one-row uniqueness summary for ``key``. Incomplete keys are counted separately."""
    require_columns(df, key)
    key_counts = (
        nullify_non_finite(df).groupBy(*map(column, key)).agg(count("*").alias("_rows"))
    )
    row_count = col("_rows")
    has_null_key = reduce(or_, (column(name).isNull() for name in key))
    max_rows = zeroifnull(F.max(when(~has_null_key, row_count)))
    return key_counts.agg(
        zeroifnull(F.sum(row_count)).alias("row_count"),
        zeroifnull(F.sum(when(has_null_key, row_count))).alias("missing_key_rows"),
        count_if(~has_null_key).alias("distinct_keys"),
        count_if(~has_null_key & (row_count > 1)).alias("repeated_keys"),
        max_rows.alias("max_rows"),
        (max_rows <= 1).alias("is_unique"),
    )


def require_unique(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``ValueError`` if the DataFrame contains duplicate keys."""
    summary = check_key_uniqueness(df, key).first()
    if not summary.is_unique:
        raise ValueError(
            f"{summary.repeated_keys} values of {list(key)} have more than one row"
        )


def history_length_counts(
    readouts: DataFrame, fleet: Fleet, by: Sequence[str]
) -> DataFrame:
    """Count ``assets`` by group and ``history_length``, flagging each group's ``longest``."""
    length_counts = (
        readouts.filter(column(fleet.asset).isNotNull())
        .groupBy(*by, column(fleet.asset))
        .agg(count("*").alias("history_length"))
        .groupBy(*by, "history_length")
        .agg(count("*").alias("assets"))
    )
    # Window partitions stay small: n readouts yield fewer than sqrt(2n) distinct lengths.
    max_length = F.max("history_length").over(Window.partitionBy(*by))
    return length_counts.withColumn("longest", col("history_length") == max_length)


def add_match_flags(assets: DataFrame, key: str, **sides: DataFrame) -> DataFrame:
    """Add a boolean column per named side table, true if it contains the asset's join key."""
    for name, side_df in sides.items():
        side_keys = side_df.select(column(key)).distinct().withColumn(name, lit(True))
        assets = assets.join(side_keys, key, "left").withColumn(
            name, col(name).isNotNull()
        )
    return assets


def check_submissions(
    submissions: DataFrame, labels: DataFrame, fleet: Fleet
) -> DataFrame:
    """Count null, unknown, duplicate and missing ids and invalid predicted classes per model.

    ``submissions`` has ``model_name``, ``id`` and ``prediction``; ``labels`` has a row per ``id``.
    """
    id_counts = submissions.groupBy("model_name", "id").agg(
        count("*").alias("rows"),
        count_if(col("prediction").isin(*fleet.classes)).alias("valid_rows"),
    )
    expected_ids = labels.select("id", lit(True).alias("expected"))
    has_id = col("id").isNotNull()
    is_expected = col("expected").isNotNull()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    model_counts = (
        id_counts.join(expected_ids, "id", "left")
        .groupBy("model_name")
        .agg(
            F.sum("rows").alias("submitted"),
            count_rows_where(~has_id).alias("null_ids"),
            count_rows_where(has_id & ~is_expected).alias("unknown_ids"),
            (F.sum("rows") - F.sum("valid_rows")).alias("bad_labels"),
            count_if(has_id & (col("rows") > 1)).alias("repeated_ids"),
            (labels.count() - count_if(is_expected)).alias("missing_ids"),
        )
    )
    max_error_count = greatest("null_ids", "bad_labels", "repeated_ids", "missing_ids")
    return model_counts.withColumn("clean", max_error_count == 0)


def _aggregate_per_column(
    df: DataFrame, by: Sequence[str], build_stats: Callable[[StructField], list[Column]]
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot to one row per group and column."""
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(pos).alias("position"),
            *build_stats(field),
        )
        for pos, field in enumerate(df.schema, start=1)
    ]
    wide_df = (
        nullify_non_finite(df).groupBy(*by).agg(array(*column_stats).alias("_entries"))
    )
    return wide_df.select(*by, inline("_entries"))
