"""A random forest stored as a table, since fully grown trees scale with the training set size."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasSeed, HasWeightCol
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    col,
    greatest,
    lit,
    posexplode,
)

from assetlife.learning import growing
from assetlife.learning.features import FEATURES
from assetlife.learning.params import Persistable, declare_param
from assetlife.learning.subtrees import Subtree
from assetlife.sources.files import escape_glob, glob
from assetlife.workspace import output_folder

# Scoring batch size in cells (rows x features). A task scans the trees once per batch.
_SCORING_BATCH_CELLS = 1 << 23

_SUBTREES_PER_FILE = 32
_VOTES_COL = "_votes"


class ForestParams(HasSeed, HasWeightCol):
    """Random forest hyperparameters, named as in MLlib."""

    numTrees = declare_param("numTrees", "the number of trees", TypeConverters.toInt)
    maxDepth = declare_param(
        "maxDepth", "the most splits above a leaf", TypeConverters.toInt
    )
    maxBins = declare_param(
        "maxBins", "the most bins of a feature", TypeConverters.toInt
    )
    minInstancesPerNode = declare_param(
        "minInstancesPerNode", "the fewest samples in a leaf", TypeConverters.toInt
    )

    def __init__(self, **kwargs) -> None:
        super().__init__()
        self._set(**kwargs)

    def getMaxDepth(self) -> int:
        return self.getOrDefault(self.maxDepth)


class RandomForest(ForestParams, Estimator, Persistable):
    """Fits Gini trees to predict ``label`` from ``features``, each on a full-size bootstrap sample.

    A single tree is fitted without bootstrapping. Trees are written to a new subfolder of the
    shared folder.
    """

    def _fit(self, dataset: DataFrame) -> RandomForestModel:
        params = self.numTrees, self.maxDepth, self.maxBins, self.minInstancesPerNode
        num_trees, max_depth, max_bins, min_leaf = map(self.getOrDefault, params)
        if num_trees < 1 or max_depth < 0 or max_bins < 2 or min_leaf < 1:
            raise ValueError(
                "a forest needs a tree, a depth from 0, two bins and a sample a leaf"
            )
        weight_col = self.getWeightCol() if self.isDefined(self.weightCol) else None
        tree_params = max_bins, max_depth, min_leaf, self.getSeed()
        blocks, num_samples, thresholds, config = growing.bin_samples(
            dataset, weight_col, *tree_params
        )
        folder = output_folder(dataset.sparkSession)
        growing.write_trees(blocks, num_samples, num_trees, config, folder)
        model = RandomForestModel(
            folder=folder, thresholds=thresholds, classes=config.classes
        )
        return self._copyValues(model)


class RandomForestModel(ForestParams, Model, Persistable):
    """Adds ``rawPrediction`` (summed tree votes), ``probability`` and ``prediction`` columns.

    Tasks read the trees incrementally with PyArrow, so scoring needs no shuffle and supports
    streaming input. Saving copies the trees, and a loaded model reads them from the save path.
    """

    folder = declare_param("folder", "where the table of subtrees is")
    thresholds = declare_param("thresholds", "per feature, the values between its bins")
    classes = declare_param("classes", "the number of classes")

    @property
    def getNumTrees(self) -> int:
        return self.getOrDefault(self.numTrees)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's normalized impurity decrease, averaged over trees with a positive gain."""
        gains = self.subtrees().select("tree", posexplode("gains")).filter("col > 0")
        gains = gains.groupBy("tree", "pos").agg(F.sum("col").alias("gain"))
        normalized_gain = col("gain") / F.sum("gain").over(Window.partitionBy("tree"))
        feature_totals = (
            gains.withColumn("share", normalized_gain).groupBy("pos").sum("share")
        )
        importances = np.zeros(len(self.getOrDefault(self.thresholds)))
        for feature, total in feature_totals.collect():
            importances[feature] = total
        return DenseVector(importances / (importances.sum() or 1))

    def subtrees(self) -> DataFrame:
        """Read the subtrees, each with the ``path`` to it from the root of its tree."""
        reader = SparkSession.active().read.schema(growing.SUBTREES_SCHEMA)
        return reader.parquet(escape_glob(self.getOrDefault(self.folder)))

    def write(self) -> DefaultParamsWriter:
        return _ForestWriter(self)

    @classmethod
    def load(cls, path: str) -> RandomForestModel:
        return super().load(path)._set(folder=f"{path}/trees")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        params = self.folder, self.thresholds, self.classes
        folder, thresholds, num_classes = map(self.getOrDefault, params)
        files = glob(dataset.sparkSession, f"{escape_glob(folder)}/part-*")
        if not files:
            raise FileNotFoundError(f"the trees of the forest are not in {folder}")

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            binned = ([growing.to_bins(features, thresholds)] for features in batches)
            for (bins,) in growing.gathered(binned, _SCORING_BATCH_CELLS):
                votes = _votes(files, bins, num_classes)
                offsets = np.arange(0, votes.size + 1, num_classes, dtype=np.int32)
                yield pa.ListArray.from_arrays(offsets, votes.ravel())

        features = vector_to_array(col(FEATURES))
        votes = col(_VOTES_COL)
        total = greatest(sum(votes[label] for label in range(num_classes)), lit(1e-300))
        probabilities = array(*(votes[label] / total for label in range(num_classes)))
        outputs = {
            "rawPrediction": array_to_vector(votes),
            "probability": array_to_vector(probabilities),
            "prediction": (array_position(votes, array_max(votes)) - 1).cast("double"),
        }
        scored_df = dataset.withColumn(
            _VOTES_COL, arrow_udf(score_batches, "array<double>")(features)
        )
        return scored_df.withColumns(outputs).drop(_VOTES_COL)


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        writer = self.instance.subtrees().write.option(
            "maxRecordsPerFile", _SUBTREES_PER_FILE
        )
        writer.parquet(f"{path}/trees")


def _votes(files: Sequence[str], bins: np.ndarray, num_classes: int) -> np.ndarray:
    """Sum the leaf class probabilities across all trees, per sample and class.

    Probabilities are rounded to fixed point so that the sum does not depend on tree order.
    """
    votes = np.zeros((bins.shape[1], num_classes))
    scale = 2.0**32
    for path, packed in _read_subtrees(files):
        mask = np.ones(len(votes), bool)
        for feature, cut, side in path.as_py():
            mask &= bins[feature] > cut if side else bins[feature] <= cut
        if len(rows := np.flatnonzero(mask)):
            probabilities = Subtree(*growing.unpack_arrays(packed)).votes(bins, rows)
            votes[rows] = votes.take(rows, axis=0) + np.rint(probabilities * scale)
    return votes / scale


def _read_subtrees(files: Sequence[str]) -> Iterator[tuple[pa.Scalar, pa.Scalar]]:
    for file in files:
        filesystem, file_path = FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", file), safe=":/@")
        )
        with filesystem.open_input_file(file_path) as source:
            parquet_file = pq.ParquetFile(source)
            for batch in parquet_file.iter_batches(
                4, columns=["path", "subtree"], use_threads=False
            ):
                yield from zip(batch["path"], batch["subtree"])
