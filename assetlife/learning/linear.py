"""Multinomial logistic regression with interpretable, portable coefficients."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from assetlife.fleets import Fleet
from assetlife.learning.features import FEATURES, FeatureEncoder
from assetlife.operators.columns import FeatureColumns
from assetlife.operators.frames import create_small_dataframe
from assetlife.operators.labels import distinct_classes

_MAX_ITERATIONS = 2_000


def logistic_coefficients(
    samples: DataFrame, fleet: Fleet, features: list[str], penalty: float
) -> DataFrame:
    """Fit on imputed and scaled ``features``; return a ``coefficient`` per class and feature.

    The fit minimizes the mean negative log-likelihood plus ``penalty`` times the sum of squared
    coefficients (L2). Each observed class also gets an unregularized ``intercept`` feature.
    """
    encoder = FeatureEncoder.for_fleet(fleet, FeatureColumns(features, [])).fit(samples)
    # Index only the observed classes, since the intercept of a class without samples would
    # diverge to negative infinity.
    classes = distinct_classes(samples)
    label_index = array_position(lit(classes), col("label")) - 1
    encoded_df = encoder.transform(samples).select(FEATURES, label_index.alias("label"))
    model = LogisticRegression(
        family="multinomial",
        # MLlib halves the L2 penalty and by default applies it to re-standardized features.
        regParam=2 * penalty,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(encoded_df)

    weights = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = []
    for index, label in enumerate(classes):
        # A single class has probability 1 for any intercept, so use 0 instead of MLlib's infinity.
        rows.append(
            (label, "intercept", float(intercepts[index]) if len(classes) > 1 else 0.0)
        )
        rows += [
            (label, name, float(w)) for name, w in zip(encoder.sources, weights[index])
        ]
    return create_small_dataframe(
        samples.sparkSession, rows, "label int, feature string, coefficient double"
    )
