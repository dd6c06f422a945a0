"""Kaplan-Meier estimate of the fraction of assets that remain unrepaired over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from assetlife.fleets import StudyOutcome
from assetlife.functions.values import column, reading
from assetlife.operators.sequences import PRODUCT, SUM, add_running_aggregates
from assetlife.workspace import materialize


def survival_curve(
    outcomes: DataFrame, study: StudyOutcome, group_col: str
) -> DataFrame:
    """Compute ``at_risk``, ``repairs`` and ``survival`` for each group and repair ``time``.

    Assets that leave the study unrepaired are right-censored: they count as at risk until they
    leave. Assets without a finite study length are ignored.
    """
    exit_counts = materialize(
        outcomes.groupBy(column(group_col), reading(study.length).alias("time"))
        .agg(
            count("*").alias("exits"),
            count_if(column(study.repaired) == 1).alias("repairs"),
        )
        .filter(col("time").isNotNull())
        .withColumn("backwards", -col("time"))
    )
    at_risk_df = add_running_aggregates(
        exit_counts, group_col, ["backwards"], SUM, {"at_risk": col("exits")}
    )
    survival_factor = 1 - col("repairs") / col("at_risk")
    events = at_risk_df.filter(col("repairs") > 0)
    curve = add_running_aggregates(
        events, group_col, ["time"], PRODUCT, {"survival": survival_factor}
    )
    return curve.select(column(group_col), "time", "at_risk", "repairs", "survival")
