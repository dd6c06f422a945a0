"""Imputation and robust scaling of numeric columns.

MLlib's ``Imputer`` and ``RobustScaler`` do not interpolate quantiles, and the scaler zeroes out a
column whose interquartile range is 0. That would erase the rare spikes of a fault counter, which
are exactly the signal that robust scaling should preserve.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from assetlife.functions.values import reading, reading_sql
from assetlife.learning.params import Persistable, declare_param
from assetlife.operators.frames import require_columns
from assetlife.operators.quantiles import (
    SeriesSummary,
    interpolate,
    quantile_ranks,
    summarize,
    values_at_ranks,
)
from assetlife.operators.statistics import estimate_quantiles, most_frequent

STRATEGIES = ("median", "mean", "most_frequent", "constant")


class NumericStatistics(NamedTuple):
    """A column's fitted statistics. Quantiles are computed after imputation; None if unscaled."""

    column: str
    observed: int
    fill: float
    lower: float | None = None
    median: float | None = None
    upper: float | None = None

    def prepared(self) -> Column:
        """Return the imputed column, scaled if quantiles were fitted. A zero range is treated as 1."""
        imputed_sql = f"coalesce({reading_sql(self.column)}, double('{self.fill!r}'))"
        if self.median is None:
            return expr(imputed_sql)
        quantile_range = self.upper - self.lower or 1.0
        return expr(
            f"({imputed_sql} - double('{self.median!r}')) / double('{quantile_range!r}')"
        )


class NumericParams(HasInputCols):
    """Parameters for numeric imputation and scaling."""

    strategy = declare_param(
        "strategy", f"the fill value: one of {STRATEGIES}", TypeConverters.toString
    )
    fillValue = declare_param(
        "fillValue", "the value of the constant strategy", TypeConverters.toFloat
    )
    scale = declare_param(
        "scale", "whether to centre and scale after filling", TypeConverters.toBoolean
    )
    quantileRange = declare_param(
        "quantileRange",
        "the two percentiles whose distance scales",
        TypeConverters.toListFloat,
    )
    rankError = declare_param(
        "rankError",
        "relative rank error of quantiles; 0 makes them exact",
        TypeConverters.toFloat,
    )

    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._setDefault(
            strategy="median",
            fillValue=0.0,
            scale=True,
            quantileRange=[25.0, 75.0],
            rankError=0.0,
        )
        self._set(**kwargs)


class NumericPreprocessor(NumericParams, Estimator, Persistable):
    """Fits a fill value and post-imputation quantiles for each of ``inputCols``.

    Null, NaN and infinite values are treated as missing. Columns with no observed values are
    dropped.
    """

    def _fit(self, dataset: DataFrame) -> NumericPreprocessorModel:
        columns = self.getInputCols()
        require_columns(dataset, columns)
        low, high = self.getOrDefault(self.quantileRange)
        if not 0 <= low <= high <= 100:
            raise ValueError(
                f"the quantile range must rise within 0 to 100, got {(low, high)}"
            )
        if self.getOrDefault(self.strategy) not in STRATEGIES:
            raise ValueError(f"the strategy must be one of {STRATEGIES}")

        probabilities = (
            [low / 100, 0.5, high / 100] if self.getOrDefault(self.scale) else []
        )
        summaries = summarize(dataset, columns)
        fit = (
            self._fit_estimated
            if self.getOrDefault(self.rankError)
            else self._fit_exact
        )
        statistics = fit(dataset, summaries, probabilities) if summaries else []
        return NumericPreprocessorModel(inputCols=columns, fitted=statistics)

    def _fit_exact(
        self,
        dataset: DataFrame,
        summaries: list[SeriesSummary],
        probabilities: list[float],
    ) -> list[NumericStatistics]:
        """Compute exact medians and post-imputation quantiles from a single rank search."""
        fill_values = self._fills_other_than_median(dataset, summaries)
        required_ranks = {}
        for summary in summaries:
            size = summary.observed + summary.missing
            ranks = [rank for p in probabilities for rank in quantile_ranks(size, p)]
            ranks += [rank - summary.missing for rank in ranks]
            if fill_values is None:
                ranks += quantile_ranks(summary.observed, 0.5)
            required_ranks[summary] = [
                rank for rank in ranks if 0 <= rank < summary.observed
            ]

        statistics = []
        for summary, values in values_at_ranks(dataset, required_ranks).items():
            fill = (
                fill_values[summary.column]
                if fill_values
                else interpolate(values.get, summary.observed, 0.5)
            )
            value_at_rank = partial(_value_after_filling, values, fill, summary.missing)
            size = summary.observed + summary.missing
            quantiles = [interpolate(value_at_rank, size, p) for p in probabilities]
            statistics.append(
                NumericStatistics(summary.column, summary.observed, fill, *quantiles)
            )
        return statistics

    def _fit_estimated(
        self,
        dataset: DataFrame,
        summaries: list[SeriesSummary],
        probabilities: list[float],
    ) -> list[NumericStatistics]:
        columns = [summary.column for summary in summaries]

        def collect_quantiles(
            df: DataFrame, probs: list[float]
        ) -> dict[str, list[float]]:
            quantiles_df = estimate_quantiles(
                df, columns, probs, self.getOrDefault(self.rankError)
            )
            return {row.feature: row.quantiles for row in quantiles_df.collect()}

        non_median_fills = self._fills_other_than_median(dataset, summaries)
        fill_values = non_median_fills or {
            name: values[0]
            for name, values in collect_quantiles(dataset, [0.5]).items()
        }
        unscaled_stats = [
            NumericStatistics(s.column, s.observed, fill_values[s.column])
            for s in summaries
        ]
        if not probabilities:
            return unscaled_stats

        imputed_df = dataset.select(
            *(stats.prepared().alias(stats.column) for stats in unscaled_stats)
        )
        quantiles = collect_quantiles(imputed_df, probabilities)
        statistics = []
        for stats in unscaled_stats:
            lower, median, upper = quantiles[stats.column]
            # Median imputation preserves the median. Reuse it so imputed values scale to exactly 0.
            median = median if non_median_fills else stats.fill
            statistics.append(stats._replace(lower=lower, median=median, upper=upper))
        return statistics

    def _fills_other_than_median(
        self, dataset: DataFrame, summaries: list[SeriesSummary]
    ) -> dict[str, float] | None:
        columns = [summary.column for summary in summaries]
        match self.getOrDefault(self.strategy):
            case "mean":
                return {summary.column: summary.mean for summary in summaries}
            case "most_frequent":
                return most_frequent(dataset, {name: reading(name) for name in columns})
            case "constant":
                return dict.fromkeys(columns, self.getOrDefault(self.fillValue))
        return None


class NumericPreprocessorModel(Model, HasInputCols, Persistable):
    """Replaces ``inputCols`` with preprocessed doubles, dropping those that were empty in training."""

    fitted = declare_param("fitted", "the statistics of each column that had a value")

    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**kwargs)

    @property
    def statistics(self) -> list[NumericStatistics]:
        return [NumericStatistics(*entry) for entry in self.getOrDefault(self.fitted)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column_exprs = {stats.column: stats.prepared() for stats in self.statistics}
        return dataset.withColumns(column_exprs).drop(
            *(set(self.getInputCols()) - set(column_exprs))
        )


def _value_after_filling(
    values: Mapping[int, float], fill: float, gaps: int, rank: int
) -> float:
    """Return the value at ``rank`` after adding ``gaps`` copies of ``fill`` to the observed values.

    Values below ``fill`` keep their rank, and those above it shift up by ``gaps``.
    """
    unshifted = values.get(rank, math.inf)
    shifted = values.get(rank - gaps, -math.inf)
    return max(shifted, min(fill, unshifted))
