"""Gradient-boosted trees for ordinal multiclass classification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasMaxIter,
    HasOutputCols,
    HasSeed,
    HasStepSize,
    HasWeightCol,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, get, lit

from assetlife.concurrency import map_concurrently
from assetlife.functions.costs import most_likely_class
from assetlife.learning import ensembles, growing
from assetlife.learning.features import FEATURES
from assetlife.learning.params import Persistable, declare_param
from assetlife.operators.labels import distinct_classes
from assetlife.settings import BOOSTED_SAMPLES

# Scoring batch size in cells (rows x features). A task traverses the trees once per batch.
_SCORING_BATCH_CELLS = 1 << 22

_PROBABILITIES_COL = "_chances"


class OrdinalBoostedTrees(
    Estimator, HasMaxIter, HasStepSize, HasSeed, HasWeightCol, Persistable
):
    """Ordinal classifier built from binary gradient-boosted ensembles.

    For each class ``k`` except the lowest, one ensemble estimates ``P(label >= k)``, which takes
    one ensemble fewer than one-vs-rest. MLlib is used for up to ``BOOSTED_SAMPLES`` samples. Larger
    datasets are fitted in blocks with the same algorithm, but with the random forest's binning.
    """

    maxDepth = declare_param("maxDepth", "the depth of each tree", TypeConverters.toInt)

    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._setDefault(maxIter=10, stepSize=0.3, maxDepth=4, seed=0)
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        classes = distinct_classes(dataset)
        spark = dataset.sparkSession
        output_cols = {min_class: f"_at_least_{min_class}" for min_class in classes[1:]}

        def fit_binary_model(min_class: int) -> GBTClassificationModel:
            binary_df = dataset.withColumn(
                "label", (col("label") >= min_class).cast("double")
            )
            model = self._copyValues(GBTClassifier()).fit(binary_df)
            model.setRawPredictionCol("").setPredictionCol("")
            return model.setProbabilityCol(output_cols[min_class])

        if output_cols and dataset.count() > BOOSTED_SAMPLES.get(spark):
            models = [self._fit_in_blocks(dataset, output_cols)]
        else:
            models = map_concurrently(spark, fit_binary_model, output_cols)
        return PipelineModel(
            [
                *models,
                OrdinalPredictor(inputCols=[*output_cols.values()], classes=classes),
            ]
        )

    def _fit_in_blocks(
        self, dataset: DataFrame, output_cols: dict[int, str]
    ) -> BoostedEnsemblesModel:
        max_iter, learning_rate, max_depth = map(
            self.getOrDefault, (self.maxIter, self.stepSize, self.maxDepth)
        )
        if max_iter < 1 or max_depth < 0 or not 0 < learning_rate <= 1:
            raise ValueError(
                "boosting needs a step, a depth from 0 and a step size in (0, 1]"
            )
        class_index = sum(
            (col("label") >= min_class).cast("int") for min_class in output_cols
        )
        weight_col = self.getWeightCol() if self.isDefined(self.weightCol) else None
        tree_params = GBTClassifier().getMaxBins(), max_depth, 1, self.getSeed()
        binned = growing.bin_samples(
            dataset.withColumn("label", class_index), weight_col, *tree_params
        )
        return BoostedEnsemblesModel(
            trees=ensembles.fit_boosted_trees(binned, max_iter, learning_rate),
            thresholds=binned.thresholds,
            outputCols=[*output_cols.values()],
        )


class BoostedEnsemblesModel(Model, HasOutputCols, Persistable):
    """Adds each ensemble's binary probability vector, ``[1 - p, p]``, in ``outputCols``."""

    trees = declare_param(
        "trees", "per step and ensemble, the splits and values of a tree"
    )
    thresholds = declare_param("thresholds", "per feature, the values between its bins")

    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, thresholds = map(self.getOrDefault, (self.trees, self.thresholds))

        def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            binned_batches = (
                [growing.to_bins(features, thresholds)] for features in batches
            )
            for (bins,) in growing.gathered(binned_batches, _SCORING_BATCH_CELLS):
                probabilities = ensembles.chances(trees, bins)
                offsets = np.arange(
                    0, probabilities.size + 1, len(probabilities), dtype=np.int32
                )
                yield pa.ListArray.from_arrays(offsets, probabilities.T.ravel())

        features = vector_to_array(col(FEATURES))
        probs_col = col(_PROBABILITIES_COL)
        output_exprs = {
            name: array_to_vector(array(1 - probs_col[index], probs_col[index]))
            for index, name in enumerate(self.getOutputCols())
        }
        scored_df = dataset.withColumn(
            _PROBABILITIES_COL,
            arrow_udf(predict_probabilities, "array<double>")(features),
        )
        return scored_df.withColumns(output_exprs).drop(_PROBABILITIES_COL)


class OrdinalPredictor(Transformer, HasInputCols, Persistable):
    """Converts the probabilities ``P(label >= k)`` in ``inputCols`` into a ``prediction``."""

    classes = declare_param(
        "classes", "the classes in rising order", TypeConverters.toListInt
    )

    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        positive_probs = [vector_to_array(col(name))[1] for name in self.getInputCols()]
        cumulative_probs = [lit(1.0), *positive_probs, lit(0.0)]
        class_probs = [
            prob - next_prob
            for prob, next_prob in zip(cumulative_probs, cumulative_probs[1:])
        ]
        prediction = get(
            lit(self.getOrDefault(self.classes)), most_likely_class(class_probs)
        )
        predictions_df = dataset.withColumn("prediction", prediction.cast("double"))
        return predictions_df.drop(*self.getInputCols())
