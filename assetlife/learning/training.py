"""Train and apply classifiers with a fleet's standard preprocessing."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, get, lit

from assetlife.fleets import Fleet, get_fleet
from assetlife.functions.costs import min_cost_class, most_likely_class
from assetlife.functions.values import column
from assetlife.learning.categorical import MAX_CATEGORIES
from assetlife.learning.features import FeatureEncoder, FeatureEncoderModel
from assetlife.learning.forest import RandomForest
from assetlife.operators.columns import WEIGHT, FeatureColumns, feature_columns
from assetlife.operators.frames import require_columns, create_small_dataframe
from assetlife.operators.labels import add_balanced_weights
from assetlife.settings import TRAINING_PARTITIONS
from assetlife.workspace import limit_codegen_method_size, materialize

# MLlib's maximum supported tree depth and its default number of bins per feature.
DEFAULT_DEPTH = 30
DEFAULT_BINS = 32


def random_forest(
    trees: int,
    max_depth: int = DEFAULT_DEPTH,
    max_bins: int = DEFAULT_BINS,
    min_leaf: int = 1,
    seed: int = 0,
) -> RandomForest:
    """Create a random forest with Gini impurity, bootstrapping and square-root feature sampling.

    Trees grow until their leaves are pure. They are stored as a table in the shared folder.
    """
    return RandomForest(
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=min_leaf,
        seed=seed,
    )


def build_pipeline(
    classifier: Estimator,
    fleet: str | Fleet,
    columns: FeatureColumns,
    scale: bool = True,
    max_categories: int = MAX_CATEGORIES,
) -> Pipeline:
    """Chain the fleet's preprocessing with any estimator that reads ``features`` and ``label``."""
    encoder = FeatureEncoder.for_fleet(get_fleet(fleet), columns, scale, max_categories)
    return Pipeline(stages=[encoder, classifier])


def materialize_samples(
    samples: DataFrame, fleet: Fleet, *, allow_empty: bool = False
) -> DataFrame:
    """Repartition, sort and materialize the samples for repeated reads during training.

    The layout depends only on the samples and on ``TRAINING_PARTITIONS``. Bootstrap sampling
    depends on partitioning and row order, so this keeps a forest reproducible regardless of input
    file layout or executor loss.
    """
    spark = samples.sparkSession
    num_partitions = (
        TRAINING_PARTITIONS.get(spark) or spark.sparkContext.defaultParallelism
    )
    keys = (fleet.asset, *fleet.order)
    key_cols = list(
        map(column, keys if set(keys) <= set(samples.columns) else samples.columns)
    )
    with limit_codegen_method_size(spark):
        df = materialize(
            samples.repartition(num_partitions, *key_cols).sortWithinPartitions(
                *key_cols
            )
        )
    if not allow_empty and df.isEmpty():
        raise ValueError(f"there are no {fleet.name} samples to learn from")
    return df


def train(
    samples: DataFrame,
    fleet: Fleet,
    classifier: Estimator,
    *,
    columns: FeatureColumns | None = None,
    scale: bool = True,
    balanced: bool = False,
    max_categories: int = MAX_CATEGORIES,
) -> PipelineModel:
    """Fit the preprocessing and classifier pipeline on the output of ``materialize_samples``.

    Args:
        columns: The feature columns. Defaults to all columns that are not keys or outcomes.
        scale: Whether to scale numeric features after imputation.
        balanced: Whether to weight the classes inversely to their frequency.
        max_categories: The maximum number of distinct categories across all columns. Exceeding it
            is an error.
    """
    require_columns(samples, ["label"])
    columns = columns or feature_columns(samples, fleet)
    if balanced:
        samples = add_balanced_weights(samples, fleet)
        classifier = classifier.copy({classifier.weightCol: WEIGHT})
    with limit_codegen_method_size(samples.sparkSession):
        return build_pipeline(classifier, fleet, columns, scale, max_categories).fit(
            samples
        )


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted class as ``prediction``. Supports streaming DataFrames."""
    return _apply(model, df, "prediction").withColumn(
        "prediction", expr("int(prediction)")
    )


def predict_with_decisions(
    model: PipelineModel, df: DataFrame, fleet: Fleet
) -> DataFrame:
    """Add the class probabilities ``p0``, ``p1``, ..., the ``likeliest`` class and a ``decision``.

    The decision is the class with the lowest expected cost. When a false negative costs far more
    than a false positive, it is often more urgent than the most likely class.
    """
    names = [f"p{label}" for label in fleet.classes]
    prob_array = vector_to_array(col("probability"))
    prob_exprs = [coalesce(get(prob_array, label), lit(0.0)) for label in fleet.classes]
    scored = _apply(model, df, "probability").withColumns(dict(zip(names, prob_exprs)))
    probabilities = [col(name) for name in names]
    return scored.drop("probability").select(
        "*",
        most_likely_class(probabilities).alias("likeliest"),
        min_cost_class(probabilities, fleet.costs).alias("decision"),
    )


def get_feature_encoder(model: PipelineModel) -> FeatureEncoderModel:
    """Return the fitted feature encoder of a model produced by ``train``."""
    return model.stages[-2]


def describe_fit(model: PipelineModel, samples: DataFrame) -> DataFrame:
    """Return one row with the sample count, feature counts by type and the dropped columns."""
    encoder = get_feature_encoder(model)
    return samples.agg(
        count("*").alias("samples"),
        lit(len(encoder.numeric)).alias("numeric_features"),
        lit(len(encoder.categories.statistics)).alias("categorical_features"),
        lit(len(encoder.dropped)).alias("dropped_features"),
        lit(encoder.dropped).cast("array<string>").alias("dropped_columns"),
    )


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each source column's ``observed`` training value count and forest ``importance``.

    A categorical column's indicators are summed, and a dropped column has importance 0.
    """
    encoder = get_feature_encoder(model)
    column_stats = [*encoder.numeric, *encoder.categories.statistics]
    observed = {stats.column: stats.observed for stats in column_stats}
    observed.update(dict.fromkeys(encoder.dropped, 0))
    importance = dict.fromkeys(observed, 0.0)
    for source, score in zip(
        encoder.sources, model.stages[-1].featureImportances.toArray()
    ):
        importance[source] += float(score)
    rows = [(name, observed[name], importance[name]) for name in observed]
    return create_small_dataframe(
        spark, rows, "feature string, observed bigint, importance double"
    )


def _apply(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Apply the model and drop every column it adds except ``output_col``."""
    scored = model.transform(df)
    return scored.drop(*(set(scored.columns) - {*df.columns, output_col}))
