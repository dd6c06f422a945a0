"""Verify that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, spark_partition_id

from assetlife.operators import sequences
from assetlife.operators.joins import shuffle_join, skew_aware_join, semi_join_on_keys
from assetlife.operators.sequences import (
    LAST_NON_NULL,
    PRODUCT,
    SUM,
    add_running_aggregates,
    last_rows,
    add_lookback_columns,
    ordered_window,
)
from assetlife.operators.skew import Segmentation, find_cuts, find_hot_keys
from tests.helpers import (
    assert_same_rows,
    configured,
    get_physical_plan,
    collect_rows,
    table,
)

NUM_ROWS = 9_000
ORDER_COLUMNS = ["time", "seq"]


@pytest.fixture(scope="module")
def rows(spark):
    """Key 0 and the null key each hold a third of the rows, and most rows share one time value."""
    return spark.range(0, NUM_ROWS, numPartitions=12).selectExpr(
        "id AS seq",
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 200 + 1 END AS key",
        "CASE WHEN id % 5 < 3 THEN 1.0D WHEN id % 5 = 3 THEN pmod(hash(id), 99) / 7 END AS time",
        "IF(id % 701 < 3, 1 + id / 1e4, NULL) AS rare",
    )


def lagged(window):
    frame = window.rowsBetween(-4, 0)
    return {"lag": lag("seq", 4).over(window), "sum": F.sum("seq").over(frame)}


def test_hot_keys_are_split_into_bounded_segments(rows, as_if_large):
    segmentation = find_cuts(rows, "key", ORDER_COLUMNS)
    max_rows = (
        rows.groupBy("key", segmentation.segment).count().agg(F.max("count")).first()[0]
    )
    assert max_rows < 2 * NUM_ROWS / 32
    assert set(collect_rows(rows.filter(segmentation.is_cut), "key")) == {(0,), (None,)}


def test_skew_handling_skips_small_or_uniform_tables(spark, rows):
    assert find_cuts(rows, "key", ORDER_COLUMNS) is None
    with configured(spark, {"spark.assetlife.minShareRows": "1"}):
        uniform_df = rows.filter("key > 0")
        assert find_cuts(uniform_df, "key", ORDER_COLUMNS) is None
        assert find_hot_keys(uniform_df, "key") is None


@pytest.mark.parametrize(
    "time",
    [
        "time",
        "timestamp_micros(seq % 1500)",
        "date_add(DATE'2024-01-01', int(seq % 9))",
    ],
)
def test_lookback_matches_unsegmented_window(rows, as_if_large, time):
    rows = rows.withColumn("time", expr(time))
    expected = rows.withColumns(
        lagged(ordered_window(["key"], ORDER_COLUMNS))
    ).collect()
    assert_same_rows(
        add_lookback_columns(rows, "key", ORDER_COLUMNS, 4, lagged), expected
    )


def test_lookback_spans_multiple_short_segments(spark, monkeypatch):
    df = spark.range(40).selectExpr("id AS seq", "0 AS key", "0 AS time")
    short_segment_id = expr("int(floor(pow(seq, 0.8)) * 3)")
    monkeypatch.setattr(
        sequences, "find_cuts", lambda *_: Segmentation(lit(True), short_segment_id)
    )
    expected = df.withColumns(lagged(ordered_window(["key"], ORDER_COLUMNS))).collect()
    assert_same_rows(
        add_lookback_columns(df, "key", ORDER_COLUMNS, 4, lagged), expected
    )


@pytest.mark.parametrize("accumulation", [SUM, PRODUCT, LAST_NON_NULL])
def test_running_aggregates_match_unsegmented_window(rows, as_if_large, accumulation):
    window = ordered_window(["key"], ORDER_COLUMNS).rowsBetween(
        Window.unboundedPreceding, 0
    )
    expected_df = rows.withColumn(
        "result", accumulation.running(col("rare")).over(window)
    )
    actual_df = add_running_aggregates(
        rows, "key", ORDER_COLUMNS, accumulation, {"result": col("rare")}
    )
    assert_same_rows(actual_df, expected_df.collect())


def test_last_rows_applies_group_limit_before_shuffle(rows):
    plan = get_physical_plan(last_rows(rows, ["key"], ORDER_COLUMNS, 5, "n"))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle


def test_last_rows_uses_salting_above_group_limit_threshold(spark, rows):
    expected = last_rows(rows, ["key"], ORDER_COLUMNS, 5, "n").collect()
    with configured(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        salted_df = last_rows(rows, ["key"], ORDER_COLUMNS, 5, "n")
        assert "_salt" in get_physical_plan(salted_df)
        assert_same_rows(salted_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, as_if_large, how):
    lookup_df = spark.range(100).selectExpr("id AS key", "id * 2 AS twice")
    salted_df = skew_aware_join(rows, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, rows.join(lookup_df, "key", how).collect())


def test_salted_join_distributes_hot_keys_across_partitions(spark, rows, as_if_large):
    lookup_df = spark.range(100).selectExpr("id AS key", "id * 2 AS twice")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_aware_join(rows, lookup_df, "key", "left").withColumn(
            "task", spark_partition_id()
        )
        max_rows = (
            joined_df.groupBy("key", "task").count().agg(F.max("count")).first()[0]
        )
    assert max_rows <= NUM_ROWS / 6


def test_small_lookup_table_is_broadcast(spark, rows):
    plan = get_physical_plan(
        skew_aware_join(rows, table(spark, [(0, "a")], "key long, name string"), "key")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_semi_join_on_small_key_set_avoids_shuffle(spark):
    day_expr = "date_add(DATE'2024-01-01', nullif(int(id / 10), 0)) AS day"
    stored_df = spark.range(100).selectExpr("id", "nullif(id % 10, 0) AS key", day_expr)
    matched_df = semi_join_on_keys(
        stored_df, stored_df.filter("id IN (0, 3, 40, 57)"), ["key", "day"]
    )
    assert "hashpartitioning" not in get_physical_plan(matched_df)
    assert_same_rows(matched_df.select("id"), [(0,), (3,), (40,), (57,)])


def test_join_rejects_conflicting_column_names(rows):
    with pytest.raises(ValueError, match="rare"):
        shuffle_join(rows, rows.select("key", "rare"), "key")
