"""Encode numeric and categorical columns with missing values into a feature vector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from assetlife.concurrency import map_concurrently
from assetlife.fleets import Fleet
from assetlife.functions.values import explode_entries
from assetlife.learning.categorical import (
    MAX_CATEGORIES,
    CategoryEncoder,
    CategoryEncoderModel,
)
from assetlife.learning.numeric import (
    NumericParams,
    NumericPreprocessor,
    NumericStatistics,
)
from assetlife.learning.params import Persistable, declare_param
from assetlife.operators.columns import FeatureColumns

FEATURES = "features"


class FeatureEncoder(NumericParams, Estimator, Persistable):
    """Fits numeric preprocessing on ``inputCols`` and one-hot encoding on ``categoricalCols``."""

    categoricalCols = declare_param(
        "categoricalCols", "the text features", TypeConverters.toListString
    )
    maxCategories = declare_param(
        "maxCategories", "the most categories in all", TypeConverters.toInt
    )

    def __init__(self, **kwargs) -> None:
        super().__init__(**kwargs)
        self._setDefault(categoricalCols=[], maxCategories=MAX_CATEGORIES)

    @classmethod
    def for_fleet(
        cls,
        fleet: Fleet,
        columns: FeatureColumns,
        scale: bool = True,
        max_categories: int = MAX_CATEGORIES,
    ) -> FeatureEncoder:
        """Create an encoder with the fleet's default settings."""
        return cls(
            inputCols=columns.numeric,
            categoricalCols=columns.categorical,
            strategy=fleet.imputer_strategy,
            quantileRange=list(fleet.quantile_range),
            scale=scale,
            maxCategories=max_categories,
        )

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        categorical_cols = self.getOrDefault(self.categoricalCols)
        max_categories = self.getOrDefault(self.maxCategories)
        encoder = CategoryEncoder(
            inputCols=categorical_cols, maxCategories=max_categories
        )
        stages = [self._copyValues(NumericPreprocessor()), encoder]
        numeric_stats, category_stats = map_concurrently(
            dataset.sparkSession, lambda stage: stage.fit(dataset).statistics, stages
        )
        fitted_cols = {stats.column for stats in numeric_stats + category_stats}
        dropped_cols = [
            name
            for name in self.getInputCols() + categorical_cols
            if name not in fitted_cols
        ]
        return FeatureEncoderModel(
            numbers=numeric_stats, texts=category_stats, droppedCols=dropped_cols
        )


class FeatureEncoderModel(Model, Persistable):
    """Adds the ``features`` vector: preprocessed numeric columns, then one-hot encoded categories.

    Input columns are left unchanged. Columns that were empty in training are not required.
    """

    numbers = declare_param("numbers", "the statistics of the numeric features")
    texts = declare_param("texts", "the statistics of the categorical features")
    droppedCols = declare_param(
        "droppedCols", "the features that had no value in training"
    )

    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**kwargs)

    @property
    def numeric(self) -> list[NumericStatistics]:
        return [NumericStatistics(*entry) for entry in self.getOrDefault(self.numbers)]

    @property
    def categories(self) -> CategoryEncoderModel:
        return CategoryEncoderModel(inputCols=[], fitted=self.getOrDefault(self.texts))

    @property
    def dropped(self) -> list[str]:
        return self.getOrDefault(self.droppedCols)

    @property
    def sources(self) -> list[str]:
        """The source column for each position in the feature vector."""
        indicator_sources = [
            stats.column
            for stats in self.categories.statistics
            for _ in stats.categories
        ]
        return [stats.column for stats in self.numeric] + indicator_sources

    def cells(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the feature vectors in long format: ``position``, source ``feature``, ``value``.

        One-hot indicators equal to 0 are omitted.
        """
        entries = [
            (i, stats.column, stats.prepared()) for i, stats in enumerate(self.numeric)
        ]
        category_stats = self.categories.statistics
        code_cols = [f"_code_{index}" for index in range(len(category_stats))]
        offset = len(entries)
        for code, stats in zip(map(col, code_cols), category_stats):
            entries.append(
                (when(code < len(stats.categories), code + offset), stats.column, 1.0)
            )
            offset += len(stats.categories)
        exploded = explode_entries(
            entries, "position int, feature string, value double"
        )
        indexed_df = self.categories.add_codes(df, code_cols)
        return indexed_df.select(*keys, exploded).filter(col("position").isNotNull())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric_exprs = {
            f"_number_{index}": stats.prepared()
            for index, stats in enumerate(self.numeric)
        }
        vector_cols = [
            f"_vector_{index}" for index in range(len(self.categories.statistics))
        ]
        if not numeric_exprs and not vector_cols:
            # MLlib rejects empty vectors. A constant feature lets the model learn the class priors.
            numeric_exprs = {"_constant": lit(0.0)}
        encoded_df = self.categories.add_vectors(dataset, vector_cols).withColumns(
            numeric_exprs
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_exprs, *vector_cols], outputCol=FEATURES
        )
        return assembler.transform(encoded_df).drop(*numeric_exprs, *vector_cols)
