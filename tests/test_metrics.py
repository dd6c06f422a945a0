"""Tests for costs and classification metrics, computed by hand for six label/prediction pairs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from assetlife import DRIVE, VEHICLE
from assetlife.functions.costs import min_cost_class, most_likely_class
from assetlife.operators import metrics
from assetlife.plans.evaluation import plugin_evaluator_report, vehicle_confusion_matrix
from assetlife.sources.reports import read_reports
from tests.helpers import assert_same_rows, collect_rows, run_sql, table

VALID_PAIRS = [(0, 0), (0, 0), (0, 1), (1, 1), (2, 0), (2, 1)]
INVALID_PAIRS = [(0, None), (None, 0), (-1, 0), (0, 9), (0, 9)]


def pairs(spark, rows):
    return table(spark, rows, "label int, prediction int")


def test_score_counts_invalid_pairs_but_excludes_them_from_metrics(spark):
    scores = metrics.score(pairs(spark, VALID_PAIRS + INVALID_PAIRS), DRIVE)
    assert_same_rows(scores, [(6, 5, 21, 3.5, 0.5, 7 / 18)])


def test_macro_f1_uses_only_observed_classes(spark):
    scores = metrics.score(pairs(spark, VALID_PAIRS), VEHICLE)
    assert_same_rows(scores.select("total_cost", "macro_f1"), [(520, 7 / 18)])


def test_metrics_with_no_valid_pairs(spark):
    assert collect_rows(metrics.score(pairs(spark, INVALID_PAIRS), DRIVE)) == [
        (0, 5, 0, None, None, None)
    ]
    assert metrics.class_report(pairs(spark, INVALID_PAIRS), DRIVE).isEmpty()
    assert metrics.confusion_matrix(pairs(spark, []), DRIVE).isEmpty()


def test_custom_cost_matrix_overrides_fleet_default(spark):
    costs = [[0, 1, 1], [1, 0, 1], [2**40, 1, 0]]
    assert (
        metrics.score(pairs(spark, VALID_PAIRS), DRIVE, costs=costs).first().total_cost
        == 2**40 + 2
    )
    assert metrics.total_cost(pairs(spark, VALID_PAIRS), costs) == 2**40 + 2


def test_total_cost_rejects_invalid_pairs(spark):
    with pytest.raises(ValueError, match="5 pairs"):
        metrics.total_cost(pairs(spark, VALID_PAIRS + INVALID_PAIRS), DRIVE.costs)


def test_confusion_matrix_includes_zero_counts_but_omits_unobserved_classes(spark):
    cells = sorted(
        collect_rows(
            metrics.confusion_matrix(pairs(spark, VALID_PAIRS + INVALID_PAIRS), VEHICLE)
        )
    )
    assert [count for _, _, count, _ in cells] == [2, 1, 0, 0, 1, 0, 1, 1, 0]
    assert [cost for *_, cost in cells] == [0, 20, 0, 0, 0, 0, 300, 200, 0]


def test_class_report(spark):
    expected = [
        ("0", 2 / 3, 2 / 3, 2 / 3, 3),
        ("1", 1 / 3, 1, 0.5, 1),
        ("2", 0, 0, 0, 2),
        ("accuracy", 0.5, 0.5, 0.5, 6),
        ("macro avg", 1 / 3, 5 / 9, 7 / 18, 6),
        ("weighted avg", 7 / 18, 0.5, 5 / 12, 6),
    ]
    assert_same_rows(
        metrics.class_report(pairs(spark, VALID_PAIRS + INVALID_PAIRS), DRIVE), expected
    )


def test_baseline_is_scored_on_same_pairs(spark):
    comparison = metrics.compare_to_baseline(
        pairs(spark, VALID_PAIRS + INVALID_PAIRS), DRIVE
    )
    assert_same_rows(comparison, [(21, 0.5, 7 / 18, 34, 0.5, 2 / 9, 13)])


@pytest.mark.parametrize(
    ("chances", "likeliest", "cheapest"),
    [
        ((1, 0, 0), 0, 0),
        ((0.5, 0, 0.5), 0, 2),
        ((0.8, 0.2, 0), 0, 0),
        ((0.7, 0.3, 0), 0, 1),
    ],
)
def test_min_cost_prefers_urgent_classes_and_ties_pick_lowest(
    spark, chances, likeliest, cheapest
):
    columns = [lit(probability) for probability in chances]
    result = spark.range(1).select(
        most_likely_class(columns), min_cost_class(columns, DRIVE.costs)
    )
    assert collect_rows(result) == [(likeliest, cheapest)]


def test_rejected_pairs_are_reported(spark, awkward_tables, tmp_path, caplog):
    vehicle_confusion_matrix(spark, awkward_tables, output=str(tmp_path))
    _, expected = run_sql(
        awkward_tables,
        "SELECT model_name, class_label, label, count(*) "
        "FROM vehicle_submissions JOIN vehicle_labels ON id = vehicle_id "
        "WHERE (label BETWEEN 0 AND 4 AND class_label BETWEEN 0 AND 4) IS NOT TRUE GROUP BY ALL",
    )
    assert_same_rows(read_reports(spark, str(tmp_path))["rejected_pairs"], expected)
    assert (
        f"{sum(count for *_, count in expected)} pairs with an invalid class"
        in caplog.text
    )


def test_custom_evaluator_receives_fleet(spark, tiny_tables):
    def max_underprediction(truth, prediction, fleet):
        return {f"worst {fleet} miss": F.max(truth - prediction)}

    report = plugin_evaluator_report(spark, tiny_tables, evaluator=max_underprediction)
    _, expected = run_sql(
        tiny_tables,
        "SELECT 'vehicle', model_name, 'worst vehicle miss', max(class_label - label) "
        "FROM vehicle_submissions JOIN vehicle_labels ON id = vehicle_id "
        "WHERE label BETWEEN 0 AND 4 GROUP BY ALL",
    )
    assert_same_rows(report.filter("metric = 'worst vehicle miss'"), expected)
    assert not report.filter("metric = 'worst drive miss'").isEmpty()
