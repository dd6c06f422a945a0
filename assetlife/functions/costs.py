"""Misclassification cost expressions, using a square cost matrix whose rows are true classes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    get,
    lit,
    when,
)

CostMatrix = Sequence[Sequence[int]]


def matrix_cell_index(label: Column, prediction: Column, num_classes: int) -> Column:
    """Return the row-major index of (label, prediction), or null if either class is invalid."""
    is_valid = label.isin(*range(num_classes)) & prediction.isin(*range(num_classes))
    return when(is_valid, (label * num_classes + prediction).cast("int"))


def prediction_cost(label: Column, prediction: Column, costs: CostMatrix) -> Column:
    """Return the cost of a prediction, or null if either class is not in the cost matrix."""
    if len(costs) == 0 or any(len(row) != len(costs) for row in costs):
        raise ValueError("a cost matrix must be square and not empty")
    flat_costs = lit([int(cost) for row in costs for cost in row])
    return get(flat_costs, matrix_cell_index(label, prediction, len(costs))).cast(
        "long"
    )


def most_likely_class(probabilities: Sequence[Column]) -> Column:
    """Return the class with the highest probability. Ties go to the lowest class."""
    probability_array = array(*probabilities)
    return (array_position(probability_array, array_max(probability_array)) - 1).cast(
        "int"
    )


def min_cost_class(probabilities: Sequence[Column], costs: CostMatrix) -> Column:
    """Return the class with the minimum expected cost. Ties go to the lowest class."""

    def expected_cost(prediction: int) -> Column:
        return reduce(
            add, (prob * row[prediction] for prob, row in zip(probabilities, costs))
        )

    expected_costs = array(*map(expected_cost, range(len(costs))))
    return (array_position(expected_costs, array_min(expected_costs)) - 1).cast("int")
