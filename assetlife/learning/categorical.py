"""Imputation and one-hot encoding for categorical columns.

Categories are matched exactly and sorted by Unicode code point. The empty string is a valid
category; only null is treated as missing. All-null columns are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, lit, sequence

from assetlife.functions.values import column, quoted, explode_entries
from assetlife.learning.params import Persistable, declare_param
from assetlife.operators.frames import require_columns
from assetlife.operators.statistics import most_frequent, value_counts

MAX_CATEGORIES = 100_000


class CategoryStatistics(NamedTuple):
    """Fitted statistics for one column: its non-null count, mode and sorted categories."""

    column: str
    observed: int
    fill: str
    categories: list[str]


class CategoryImputer(Estimator, HasInputCols, Persistable):
    """Computes the mode of each column in ``inputCols``, with no limit on cardinality."""

    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> CategoryImputerModel:
        input_cols = self.getInputCols()
        require_columns(dataset, input_cols)
        fill_values = most_frequent(
            dataset, {name: column(name) for name in input_cols}
        )
        return CategoryImputerModel(inputCols=input_cols, fills=fill_values)


class CategoryImputerModel(Model, HasInputCols, Persistable):
    """Imputes nulls in ``inputCols`` and drops columns that were all null during fitting."""

    fills = declare_param("fills", "the fill value of each column that had a value")

    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill_values = self.getOrDefault(self.fills)
        imputed_exprs = {
            name: coalesce(column(name), lit(value))
            for name, value in fill_values.items()
        }
        return dataset.withColumns(imputed_exprs).drop(
            *(set(self.getInputCols()) - set(fill_values))
        )


class CategoryEncoder(Estimator, HasInputCols, Persistable):
    """Learns the categories of each column in ``inputCols``, and the mode used to impute nulls.

    Every category becomes a feature and is stored in the model. Fitting therefore fails if the
    total cardinality exceeds ``maxCategories``, which indicates identifiers rather than attributes.
    """

    maxCategories = declare_param(
        "maxCategories", "the most categories over all columns", TypeConverters.toInt
    )

    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._setDefault(maxCategories=MAX_CATEGORIES)
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> CategoryEncoderModel:
        input_cols = self.getInputCols()
        if not input_cols:
            return CategoryEncoderModel(inputCols=[], fitted=[])
        require_columns(dataset, input_cols)
        max_categories = self.getOrDefault(self.maxCategories)
        string_exprs = [column(name).cast("string") for name in input_cols]
        counts = value_counts(dataset, string_exprs).limit(max_categories + 1).collect()
        if len(counts) > max_categories:
            raise ValueError(
                f"the columns {input_cols} have more than {max_categories} categories"
            )

        statistics = []
        for index, rows in groupby(sorted(counts), key=lambda row: row["index"]):
            frequencies = {row["value"]: row["rows"] for row in rows}
            non_null_count = sum(frequencies.values())
            mode = max(frequencies, key=frequencies.get)
            statistics.append(
                CategoryStatistics(
                    input_cols[index], non_null_count, mode, [*frequencies]
                )
            )
        return CategoryEncoderModel(inputCols=input_cols, fitted=statistics)


class CategoryEncoderModel(Model, HasInputCols, Persistable):
    """Replaces ``inputCols`` with sparse one-hot vectors, all zeros for unseen categories."""

    fitted = declare_param("fitted", "the statistics of each column that had a value")

    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**kwargs)

    @property
    def statistics(self) -> list[CategoryStatistics]:
        return [CategoryStatistics(*entry) for entry in self.getOrDefault(self.fitted)]

    def add_codes(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add the category index of each fitted column in ``output_cols``.

        Unseen categories get the index ``len(categories)``, one past the last known category.
        """
        if not output_cols:
            return df
        imputed_exprs, index_cols, code_exprs = {}, [], []
        for name, stats in zip(output_cols, self.statistics, strict=True):
            string_expr = column(stats.column).cast("string")
            imputed_exprs[f"{name}_text"] = coalesce(string_expr, lit(stats.fill))
            index_cols.append(f"{name}_place")
            # The indexer pads all label arrays to the longest, shifting the index of unseen values.
            unseen_index = len(stats.categories)
            code = expr(f"least(int({quoted(index_cols[-1])}), {unseen_index})")
            code_exprs.append(
                code.alias(name, metadata=_nominal_metadata(unseen_index + 1))
            )
        indexer = StringIndexerModel.from_arrays_of_labels(
            [stats.categories for stats in self.statistics],
            list(imputed_exprs),
            index_cols,
            "keep",
        )
        return (
            indexer.transform(df.withColumns(imputed_exprs))
            .select("*", *code_exprs)
            .drop(*imputed_exprs, *index_cols)
        )

    def add_vectors(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add the one-hot vector of each fitted column in ``output_cols``."""
        if not output_cols:
            return df
        code_cols = [f"_code_{index}" for index in range(len(output_cols))]
        indexed_df = self.add_codes(df, code_cols)
        # The encoder takes its sizes from the column metadata, so fitting does not scan the data.
        # dropLast removes the last index, which is reserved for unseen categories.
        encoder = OneHotEncoder(
            inputCols=code_cols, outputCols=list(output_cols), dropLast=True
        )
        return encoder.fit(indexed_df).transform(indexed_df).drop(*code_cols)

    def indicator_rows(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return a row per input row and category, with ``feature``, ``position``, ``indicator``."""
        code_cols = [f"_code_{index}" for index in range(len(self.statistics))]
        entries = [
            (stats.column, len(stats.categories), col(name))
            for name, stats in zip(code_cols, self.statistics)
        ]
        return (
            self.add_codes(df, code_cols)
            .select(
                *key_cols,
                explode_entries(entries, "feature string, size int, code int"),
            )
            .withColumn("position", explode(sequence(lit(0), col("size") - 1)))
            .withColumn("indicator", (col("position") == col("code")).cast("int"))
            .drop("size", "code")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vector_cols = {
            stats.column: f"_vector_{index}"
            for index, stats in enumerate(self.statistics)
        }
        encoded_df = self.add_vectors(dataset, list(vector_cols.values()))
        result_df = encoded_df.withColumns(
            {name: col(vector_col) for name, vector_col in vector_cols.items()}
        )
        return result_df.drop(
            *vector_cols.values(), *(set(self.getInputCols()) - set(vector_cols))
        )


def _nominal_metadata(cardinality: int) -> dict:
    """Build nominal metadata with only the cardinality, as MLlib rejects empty strings as names."""
    return {"ml_attr": {"type": "nominal", "num_vals": cardinality}}
