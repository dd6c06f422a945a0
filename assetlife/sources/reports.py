"""Read and write the small report tables that accompany a job's result."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from assetlife.concurrency import map_concurrently
from assetlife.sources.files import escape_glob, glob
from assetlife.sources.stored import OverwriteTable

log = logging.getLogger(__name__)


def write_reports(
    spark: SparkSession, folder: str, **reports: DataFrame
) -> dict[str, DataFrame]:
    """Write each report to ``<folder>/reports/<name>``, and return the stored reports by name.

    Overwrites any existing report with the same name.
    """

    def write_report(name: str) -> DataFrame:
        table = OverwriteTable(spark, f"{folder}/reports/{name}")
        table.write(reports[name])
        log.info("report %s is in %s", name, table.path)
        return table.read()

    return dict(zip(reports, map_concurrently(spark, write_report, reports)))


def read_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the reports in a job's output folder, keyed by name."""
    paths = glob(spark, f"{escape_glob(folder)}/reports/*")
    tables = [OverwriteTable(spark, path) for path in paths]
    return {
        table.path.rsplit("/", 1)[1]: table.read()
        for table in tables
        if table.versions()
    }
