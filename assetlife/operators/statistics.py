"""Compute modes and approximate quantiles for multiple columns at once."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from assetlife.functions.values import reading
from assetlife.operators.frames import limit_partitions

DEFAULT_RANK_ERROR = 0.0002


def value_counts(df: DataFrame, exprs: Sequence[Column]) -> DataFrame:
    """Count ``rows`` per non-null ``value`` of each expression, identified by its ``index``."""
    return (
        df.select(posexplode(array(*exprs)).alias("index", "value"))
        .filter(col("value").isNotNull())
        .groupBy("index", "value")
        .agg(count("*").alias("rows"))
    )


def most_frequent(df: DataFrame, exprs: Mapping[str, Column]) -> dict:
    """Return the mode of each expression with non-null values, breaking ties by smallest value.

    Spark's ``mode`` holds all distinct values in one task, whereas this keeps them distributed.
    """
    if not exprs:
        return {}
    names = list(exprs)
    mode_expr = F.min(struct(-col("rows"), "value"))["value"]
    modes = value_counts(df, list(exprs.values())).groupBy("index").agg(mode_expr)
    return {names[index]: value for index, value in sorted(modes.collect())}


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Compute the ``observed`` count and approximate ``quantiles`` per ``feature`` in one pass.

    Features with no observed values are omitted. The rank of each estimate is off by at most
    ``rank_error`` times the count.
    """
    accuracy = math.ceil(1 / rank_error)
    feature_stats = [
        struct(
            lit(name).alias("feature"),
            count(value).alias("observed"),
            percentile_approx(value, list(probabilities), accuracy).alias("quantiles"),
        )
        for name, value in zip(columns, map(reading, columns))
    ]
    wide_df = limit_partitions(df).agg(array(*feature_stats).alias("entries"))
    return wide_df.select(inline("entries")).filter(col("observed") > 0)
