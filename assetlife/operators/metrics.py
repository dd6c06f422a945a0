"""Evaluate predictions against ground-truth labels.

The operators take *pairs*: rows with the true class in ``label`` and the predicted class in
``prediction``. A pair is valid if both are classes of the fleet, and only valid pairs are scored.
All metrics use counts that are partially aggregated before the shuffle, so skew is not an issue.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from assetlife.fleets import Fleet, get_fleet
from assetlife.functions.costs import CostMatrix, matrix_cell_index, prediction_cost
from assetlife.functions.values import column
from assetlife.operators.joins import skew_aware_join, join_within_split
from assetlife.operators.sequences import SUM, add_running_aggregates
from assetlife.workspace import materialize

# Takes the true class, the prediction and the fleet's name; returns aggregates by metric name.
MetricFunction = Callable[[Column, Column, str], Mapping[str, Column]]

BASELINE_CLASS = 0


def join_ground_truth(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join predictions to their ``label`` on ``id``, dropping unmatched predictions."""
    return join_within_split(predictions, labels, "id")


def predict_constant(df: DataFrame, prediction: int = BASELINE_CLASS) -> DataFrame:
    """Predict the same class for every row. Defaults to the baseline "safe" class."""
    return df.withColumn("prediction", lit(prediction))


def add_cost(pairs: DataFrame, fleet: Fleet) -> DataFrame:
    """Add the ``cost`` of each prediction and the ``baseline_cost``; null for an invalid pair."""
    truth = col("label")
    return pairs.select(
        "*",
        prediction_cost(truth, col("prediction"), fleet.costs).alias("cost"),
        prediction_cost(truth, lit(BASELINE_CLASS), fleet.costs).alias("baseline_cost"),
    )


def standard_metrics(
    truth: Column, prediction: Column, fleet: str | Fleet
) -> dict[str, Column]:
    """Return aggregate expressions for the count, cost, accuracy and macro F1 of valid pairs.

    Macro F1 is the unweighted mean over classes observed in either the labels or the predictions.
    """
    fleet = get_fleet(fleet)
    cost = prediction_cost(truth, prediction, fleet.costs)
    num_scored = count(cost)
    class_counts = _class_counts(truth, prediction, fleet)
    return {
        "scored": num_scored,
        "total_cost": zeroifnull(F.sum(cost)),
        "mean_cost": try_divide(F.sum(cost), num_scored),
        "accuracy": try_divide(
            _sum_over(class_counts, lambda tally: tally["correct"]), num_scored
        ),
        "macro_f1": try_divide(_sum_over(class_counts, _f1), F.size(class_counts)),
    }


def score(
    pairs: DataFrame,
    fleet: Fleet,
    by: Sequence[str] = (),
    costs: CostMatrix | None = None,
) -> DataFrame:
    """Compute ``standard_metrics`` and the number of invalid (``rejected``) pairs per group.

    If given, ``costs`` overrides the fleet's cost matrix.
    """
    if costs is not None:
        fleet = replace(fleet, costs=tuple(map(tuple, costs)))
    metrics = standard_metrics(col("label"), col("prediction"), fleet)
    counts = {"scored": metrics["scored"], "rejected": count("*") - metrics["scored"]}
    agg_exprs = {**counts, **metrics}
    return pairs.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def total_cost(pairs: DataFrame, costs: CostMatrix) -> int:
    """Return the total cost of all pairs. Raise if any pair has no entry in the cost matrix."""
    cost = prediction_cost(col("label"), col("prediction"), costs)
    total, num_invalid = pairs.agg(F.sum(cost), count_if(cost.isNull())).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pairs have a class outside 0 to {len(costs) - 1}"
        )
    return total or 0


def compute_custom_metrics(
    pairs: DataFrame, fleet: Fleet, evaluator: MetricFunction, by: Sequence[str] = ()
) -> DataFrame:
    """Compute custom metrics over the valid pairs, in long format (``metric``, ``value``).

    Groups that contain invalid pairs also get an ``invalid_pairs`` metric with their count.
    """
    metrics = evaluator(col("label"), col("prediction"), fleet.name)
    agg_exprs = [expr.cast("double").alias(name) for name, expr in metrics.items()]
    wide_df = pairs.filter(_is_valid(fleet)).groupBy(*by).agg(*agg_exprs)
    invalid_df = (
        pairs.filter(~_is_valid(fleet))
        .groupBy(*by, lit("invalid_pairs").alias("metric"))
        .agg(count("*").cast("double").alias("value"))
    )
    return wide_df.unpivot(
        [*by], [*map(column, metrics)], "metric", "value"
    ).unionByName(invalid_df)


def compare_to_baseline(
    pairs: DataFrame, fleet: Fleet, by: Sequence[str] = ()
) -> DataFrame:
    """Compute cost, accuracy and macro F1 for the model and baseline, plus the cost ``saving``."""
    model = standard_metrics(col("label"), col("prediction"), fleet)
    baseline = standard_metrics(col("label"), lit(BASELINE_CLASS), fleet)
    grouped = pairs.filter(_is_valid(fleet)).groupBy(*by)
    return grouped.agg(
        model["total_cost"].alias("total_cost"),
        model["accuracy"].alias("accuracy"),
        model["macro_f1"].alias("macro_f1"),
        baseline["total_cost"].alias("baseline_cost"),
        baseline["accuracy"].alias("baseline_accuracy"),
        baseline["macro_f1"].alias("baseline_macro_f1"),
        (baseline["total_cost"] - model["total_cost"]).alias("saving"),
    )


def add_rank(scores: DataFrame, score_column: str) -> DataFrame:
    """Add ``place``, the rank by descending ``score_column``. Ties share a rank, leaving gaps."""
    scores = materialize(scores.withColumn("_level", -column(score_column)))
    counts_df = scores.groupBy("_level").agg(
        count("*").alias("tied"), lit(0).alias("table")
    )
    cumulative_df = add_running_aggregates(
        counts_df, "table", ["_level"], SUM, {"reached": col("tied")}
    )
    ranks_df = cumulative_df.selectExpr("_level", "int(reached - tied + 1) AS place")
    return skew_aware_join(scores, ranks_df, "_level").drop("_level")


def rejected_pairs(pairs: DataFrame, fleet: Fleet, by: Sequence[str] = ()) -> DataFrame:
    """Count ``cases`` per label and prediction where either class is null or out of range."""
    invalid_df = pairs.filter(~_is_valid(fleet))
    return invalid_df.groupBy(*by, "label", "prediction").agg(count("*").alias("cases"))


def confusion_matrix(
    pairs: DataFrame, fleet: Fleet, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``cases`` and ``cost`` per cell, even if empty, over each group's observed classes."""
    truth = col("label")
    prediction = col("prediction")
    size = len(fleet.classes)
    cell_index = matrix_cell_index(truth, prediction, size)
    counts_df = pairs.groupBy(*by).agg(
        array(*(count_if(cell_index == index) for index in range(size * size))).alias(
            "cells"
        ),
        _class_counts(truth, prediction, fleet)["class"].alias("seen"),
    )
    true_class = floor(col("cell") / size).cast("int")
    predicted_class = col("cell") % size
    unit_cost = prediction_cost(true_class, predicted_class, fleet.costs)
    return (
        counts_df.select(*by, "seen", posexplode("cells").alias("cell", "cases"))
        .filter(
            array_contains("seen", true_class) & array_contains("seen", predicted_class)
        )
        .select(
            *by,
            true_class.alias("true_class"),
            predicted_class.alias("predicted_class"),
            "cases",
            (col("cases") * unit_cost).alias("cost"),
        )
    )


def class_report(pairs: DataFrame, fleet: Fleet, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support per group and observed class, treating 0/0 as 0.

    Also includes ``accuracy``, ``macro avg`` and ``weighted avg`` summary rows.
    """
    class_counts = col("seen")
    total_support = _sum_over(class_counts, lambda tally: tally["support"])
    metric_fns = {"precision": _precision, "recall": _recall, "f1": _f1}

    def build_entry(
        name: Column, support: Column, evaluate: Callable[[Callable], Column]
    ) -> Column:
        metrics = [
            evaluate(metric_fn).alias(metric)
            for metric, metric_fn in metric_fns.items()
        ]
        return struct(
            name.alias("entry"), *metrics, support.cast("long").alias("support")
        )

    def build_class_entry(tally: Column) -> Column:
        return build_entry(
            tally["class"].cast("string"),
            tally["support"],
            lambda metric_fn: metric_fn(tally),
        )

    def macro_average(metric_fn: Callable) -> Column:
        return _sum_over(class_counts, metric_fn) / F.size(class_counts)

    def weighted_average(metric_fn: Callable) -> Column:
        return (
            _sum_over(class_counts, lambda tally: metric_fn(tally) * tally["support"])
            / total_support
        )

    accuracy = _sum_over(class_counts, lambda tally: tally["correct"]) / total_support
    summaries = array(
        build_entry(lit("accuracy"), total_support, lambda metric_fn: accuracy),
        build_entry(lit("macro avg"), total_support, macro_average),
        build_entry(lit("weighted avg"), total_support, weighted_average),
    )
    entries = when(
        F.size(class_counts) > 0,
        concat(transform(class_counts, build_class_entry), summaries),
    )
    counts_expr = _class_counts(col("label"), col("prediction"), fleet)
    return (
        pairs.groupBy(*by).agg(counts_expr.alias("seen")).select(*by, inline(entries))
    )


def cost_breakdown(pairs: DataFrame, fleet: Fleet, by: Sequence[str]) -> DataFrame:
    """Sum underprediction (``miss_cost``) and overprediction (``alarm_cost``) costs per group."""
    truth = col("label")
    prediction = col("prediction")
    cost = prediction_cost(truth, prediction, fleet.costs)
    grouped = pairs.filter(_is_valid(fleet)).groupBy(*by)
    return grouped.agg(
        count("*").alias("cases"),
        F.sum(when(prediction < truth, cost).otherwise(0)).alias("miss_cost"),
        F.sum(when(prediction > truth, cost).otherwise(0)).alias("alarm_cost"),
    )


def constant_prediction_costs(labels: DataFrame, fleet: Fleet) -> DataFrame:
    """Compute the total cost of always predicting each class, and flag the ``cheapest``."""
    truth = col("label")
    candidates = []
    for prediction in fleet.classes:
        cost = prediction_cost(truth, lit(prediction), fleet.costs)
        candidates.append(
            struct(
                zeroifnull(F.sum(cost)).alias("total_cost"),
                lit(prediction).alias("prediction"),
                count(cost).alias("cases"),
                count_if(truth == prediction).alias("correct"),
            )
        )
    return (
        labels.agg(array(*candidates).alias("options"))
        .select(inline("options"), array_min("options")["prediction"].alias("best"))
        .withColumn("cheapest", col("prediction") == col("best"))
        .select("prediction", "cases", "correct", "total_cost", "cheapest")
    )


def compute_costs_by_matrix(
    pairs: DataFrame, matrices: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each group's cost under every cost matrix defined for its fleet.

    Both inputs have a ``fleet`` column. ``matrices`` has one row per cell, with ``matrix_name``,
    ``true_class``, ``predicted_class`` and ``cost``. ``total_cost`` is null if any pair has no
    matching cell.
    """
    group_keys = ["fleet", *by]
    cell_counts = pairs.groupBy(
        *group_keys,
        col("label").alias("true_class"),
        col("prediction").alias("predicted_class"),
    ).agg(count("*").alias("cases"))
    matched_df = (
        cell_counts.join(matrices, ["fleet", "true_class", "predicted_class"])
        .groupBy(*group_keys, "matrix_name")
        .agg(
            F.sum("cases").alias("priced"),
            F.sum(col("cases") * col("cost")).alias("cost"),
        )
    )
    num_matched = zeroifnull("priced")
    matched_cost = zeroifnull("cost")
    return (
        cell_counts.groupBy(*group_keys)
        .agg(F.sum("cases").alias("cases"))
        .join(matrices.select("fleet", "matrix_name").distinct(), "fleet")
        .join(matched_df, [*group_keys, "matrix_name"], "left")
        .select(
            *group_keys,
            "matrix_name",
            num_matched.alias("priced"),
            (col("cases") - num_matched).alias("unpriced"),
            matched_cost.alias("priced_cost"),
            when(col("cases") == num_matched, matched_cost).alias("total_cost"),
        )
    )


def _is_valid(fleet: Fleet) -> Column:
    return matrix_cell_index(
        col("label"), col("prediction"), len(fleet.classes)
    ).isNotNull()


def _class_counts(truth: Column, prediction: Column, fleet: Fleet) -> Column:
    """Aggregate valid pairs into an array with one struct of counts per observed class."""
    is_valid = truth.isin(*fleet.classes) & prediction.isin(*fleet.classes)
    class_counts = []
    for class_id in fleet.classes:
        is_actual = truth == class_id
        is_predicted = prediction == class_id
        class_counts.append(
            struct(
                lit(class_id).alias("class"),
                count_if(is_valid & is_actual).alias("support"),
                count_if(is_valid & is_predicted).alias("predicted"),
                count_if(is_actual & is_predicted).alias("correct"),
            )
        )
    return F.filter(
        array(*class_counts), lambda tally: tally["support"] + tally["predicted"] > 0
    )


def _sum_over(class_counts: Column, value_fn: Callable[[Column], Column]) -> Column:
    return aggregate(class_counts, lit(0.0), lambda acc, tally: acc + value_fn(tally))


def _precision(tally: Column) -> Column:
    return coalesce(try_divide(tally["correct"], tally["predicted"]), lit(0.0))


def _recall(tally: Column) -> Column:
    return coalesce(try_divide(tally["correct"], tally["support"]), lit(0.0))


def _f1(tally: Column) -> Column:
    return 2 * tally["correct"] / (tally["support"] + tally["predicted"])
