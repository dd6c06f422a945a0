"""Read input tables from a folder.

A table resolves to ``<name>.parquet``, then ``<name>.csv``; either may be a file or a folder of
files. If neither exists, it is assembled from one CSV file per split (see ``split_files``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assetlife.fleets import Fleet, StudyOutcome, get_fleet
from assetlife.functions.values import column
from assetlife.operators.columns import (
    feature_columns,
    sensor_columns,
    select_supplied_labels,
)
from assetlife.operators.datasets import map_labels_to_assets
from assetlife.operators.frames import require_columns
from assetlife.operators.joins import join_within_split
from assetlife.operators.naming import ensure_native
from assetlife.settings import FILES_PER_BATCH
from assetlife.sources.csv_files import read_csv
from assetlife.sources.files import escape_glob, exists, is_directory
from assetlife.sources.schemas import TABLE_TYPES
from assetlife.sources.split_files import read_split_files
from assetlife.workspace import materialize

# Spark ignores files older than maxFileAge (default: one week), relative to the newest file.
_UNLIMITED_FILE_AGE = "365000d"


def read_table(
    spark: SparkSession, folder: str, name: str, arrival_col: str | None = None
) -> DataFrame:
    """Read a table. If CSV input lacks ``arrival_col``, derive it from the line order."""
    folder = str(folder).rstrip("/")
    stem = f"{folder}/{name}"
    if exists(spark, f"{stem}.parquet"):
        return spark.read.parquet(f"{stem}.parquet")
    if exists(spark, f"{stem}.csv"):
        return read_csv(
            spark, f"{stem}.csv", TABLE_TYPES.get(name), arrival=arrival_col
        )
    combined = read_split_files(spark, folder, name, arrival_col)
    if combined is None:
        raise FileNotFoundError(
            f"found neither {stem}.parquet nor CSV files for that table"
        )
    return combined


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table as a stream that picks up newly added files.

    File age is effectively unlimited, so the stream tracks the name of every file it has read.
    """
    folder = str(folder).rstrip("/")
    path = f"{folder}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if not is_directory(spark, path):
        # The streaming file source accepts a single file only as a glob pattern.
        path = f"{escape_glob(folder)}/{{{name}.parquet}}"
    limits = {
        "maxFilesPerTrigger": FILES_PER_BATCH.get(spark),
        "maxFileAge": _UNLIMITED_FILE_AGE,
    }
    return reader.options(**limits).parquet(path)


class FleetTables:
    """Reader for a fleet's input tables, such as ``vehicle_readouts`` and ``vehicle_specs``."""

    def __init__(self, spark: SparkSession, folder: str, fleet: str | Fleet) -> None:
        self.fleet = get_fleet(fleet)
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def raw(self, kind: str) -> DataFrame:
        """Return the raw ``<fleet>_<kind>`` table."""
        if kind not in self._opened:
            arrival_col = (
                next(iter(self.fleet.tiebreak), None) if kind == "readouts" else None
            )
            table_name = f"{self.fleet.name}_{kind}"
            self._opened[kind] = read_table(
                self._spark, self._folder, table_name, arrival_col
            )
        return self._opened[kind]

    def readouts(self, *splits: str) -> DataFrame:
        """Return readouts for the given splits (default: all) with the fleet's native key names."""
        df = ensure_native(self.raw("readouts"), self.fleet)
        if not splits:
            return df
        require_columns(df, ["split"])
        return df.filter(col("split").isin(*splits))

    def sensors(self) -> list[str]:
        """Return the names of the sensor columns in the readouts."""
        return sensor_columns(self.readouts(), self.fleet)

    def attributes(self) -> list[str]:
        """Return the names of the categorical columns in the specifications."""
        return feature_columns(self.raw("specs"), self.fleet).categorical

    def specifications(self, *, with_split: bool = False) -> DataFrame:
        """Return static attributes, deduplicated by asset. An asset's rows must be identical."""
        df = self.raw("specs")
        require_columns(df, [self.fleet.asset])
        return (df if with_split else df.drop("split")).dropDuplicates(
            [self.fleet.asset]
        )

    def outcomes(self) -> DataFrame:
        """Return the study outcome for each asset."""
        required_cols = [self.fleet.asset, *self.fleet.outcome_columns]
        require_columns(self.raw("outcomes"), required_cols)
        return self.raw("outcomes").select(*map(column, required_cols))

    def feature_sides(self) -> list[DataFrame]:
        """Return side tables with extra features. Readouts with a failure flag need none."""
        return [self.specifications()] if self._is_study else []

    def training_sides(self) -> list[DataFrame]:
        """Return the side tables needed for training: extra features and outcomes."""
        return self.feature_sides() + ([self.outcomes()] if self._is_study else [])

    def case_ids(self) -> DataFrame:
        """Return the asset for each evaluation case ``id``, including ``split`` if present."""
        required_cols = ["id", self.fleet.asset]
        require_columns(self.raw("ids"), required_cols)
        return self.raw("ids").select(
            *map(column, required_cols), *self._split_of("ids")
        )

    def case_labels(self) -> DataFrame:
        """Return the ground-truth ``label`` per evaluation ``id``, with ``split`` if present."""
        if self._is_study:
            return self.asset_labels().withColumnRenamed(self.fleet.asset, "id")
        return select_supplied_labels(
            self.raw("labels"), "id", "label", self._split_of("labels")
        )

    def asset_labels(self) -> DataFrame:
        """Return the ground-truth ``label`` by asset, with ``id`` if cases have their own IDs."""
        if self._is_study:
            return select_supplied_labels(self.raw("labels"), self.fleet.asset)
        return map_labels_to_assets(self.case_ids(), self.case_labels())

    def as_cases(self, assets: DataFrame) -> DataFrame:
        """Map assets to one row per evaluation case, with the ``id`` required for submission."""
        if self._is_study:
            return assets.withColumn("id", column(self.fleet.asset))
        return join_within_split(self.case_ids(), materialize(assets), self.fleet.asset)

    def submissions(self) -> DataFrame:
        """Return submissions from external models, with ``label`` renamed to ``prediction``."""
        require_columns(self.raw("submissions"), ["model_name", "id", "label"])
        return self.raw("submissions").withColumnRenamed("label", "prediction")

    def _split_of(self, kind: str) -> list[str]:
        return ["split"] if "split" in self.raw(kind).columns else []

    @property
    def _is_study(self) -> bool:
        return isinstance(self.fleet.outcome, StudyOutcome)
