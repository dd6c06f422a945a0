"""Validation, ingestion and merging of uploaded CSV files.

Jobs with an ``output`` maintain an ``UploadStore`` there: valid rows go to a typed table, and
rejected files and rows are quarantined with a reason. Rerunning with the same ``output``, including
after a failure, processes only the uploads that have not been loaded yet.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from assetlife.concurrency import map_concurrently
from assetlife.fleets import DRIVE, VEHICLE
from assetlife.operators.columns import SUPPLIED_LABEL_COLUMN
from assetlife.operators.history import deduplicate_readouts
from assetlife.operators.joins import skew_aware_join
from assetlife.operators.labels import label_changes
from assetlife.operators.merging import LINEAGE_COLUMNS
from assetlife.plans._shared import asset_and_time
from assetlife.sources import uploads
from assetlife.sources.ingest import UploadStore, load_uploads, merge_loads
from assetlife.sources.schemas import TRAIN
from assetlife.sources.stored import KeyedTable
from assetlife.sources.tables import FleetTables, read_table
from assetlife.workspace import output_folder


def upload_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each uploaded file specifies a known fleet and has the required columns."""
    return uploads.check_headers(_read_uploads(spark, sf_dir))


def upload_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the schema of each kind of uploaded file from all of its values."""
    return uploads.infer_schemas(_read_uploads(spark, sf_dir))


def ingest_vehicle_readouts(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load vehicle readout files of any layout into one typed table."""
    return _ingest_readouts(spark, sf_dir, uploads.VEHICLE_READOUT_FILES, output)


def ingest_drive_readouts(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load daily drive files of any layout into one typed table, parsing dates and quoted text."""
    return _ingest_readouts(spark, sf_dir, uploads.DRIVE_READOUT_FILES, output)


def ingest_supplied_labels(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load vehicle label files, using ``class_label`` or falling back to the last column."""
    output_dir = output_folder(spark, output)
    records = load_uploads(
        _read_uploads(spark, sf_dir), uploads.VEHICLE_LABEL_FILES, output_dir
    )
    label = col(SUPPLIED_LABEL_COLUMN).alias("label")
    return records.select(*LINEAGE_COLUMNS, VEHICLE.asset, "source_column", label)


def ingest_drive_label_bridge(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load drive ID and label files and join them on split and ID to label each serial number.

    Identical rows are deduplicated. Conflicting rows are all retained so conflicts stay visible.
    """
    uploads_df = _read_uploads(spark, sf_dir)
    output_dir = output_folder(spark, output)

    def load_distinct_records(layout: uploads.FileLayout) -> DataFrame:
        records = (
            load_uploads(uploads_df, layout, output_dir)
            .drop(*LINEAGE_COLUMNS)
            .distinct()
        )
        return records.withColumn("case", struct("split", "id")).drop("split", "id")

    layouts = [uploads.DRIVE_ID_FILES, uploads.DRIVE_LABEL_FILES]
    ids, labels = map_concurrently(spark, load_distinct_records, layouts)
    return skew_aware_join(ids, labels, "case").select("case.*", DRIVE.asset, "label")


def drive_history_upsert(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert uploaded daily files into ``<output>/merged``, keyed by drive and day."""
    key = (DRIVE.asset, DRIVE.time)
    history = deduplicate_readouts(FleetTables(spark, sf_dir, DRIVE).readouts(), DRIVE)
    layout = replace(uploads.DRIVE_READOUT_FILES, not_null=key, canonical=False)
    return _merge_uploads(history, _read_uploads(spark, sf_dir), layout, key, output)


def vehicle_specification_upsert(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert uploaded specifications into ``<output>/merged``, keyed by vehicle."""
    existing = FleetTables(spark, sf_dir, VEHICLE).specifications()
    layout = uploads.VEHICLE_SPECIFICATION_FILES
    return _merge_uploads(
        existing, _read_uploads(spark, sf_dir), layout, (VEHICLE.asset,), output
    )


def vehicle_outcome_relabel(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert uploaded outcomes into ``<output>/merged`` and return readouts whose label changes."""
    tables = FleetTables(spark, sf_dir, VEHICLE)
    existing = tables.outcomes()
    layout = uploads.VEHICLE_OUTCOME_FILES
    merged = _merge_uploads(
        existing, _read_uploads(spark, sf_dir), layout, (VEHICLE.asset,), output
    )
    upserted = merged.filter(col("action") != "kept")
    changes = label_changes(tables.readouts(TRAIN), existing, upserted, VEHICLE)
    return changes.select("seq", VEHICLE.asset, "old_label", "new_label")


def _read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "csv_uploads")


def _ingest_readouts(
    spark: SparkSession, folder: str, layout: uploads.FileLayout, output: str | None
) -> DataFrame:
    fleet = layout.fleet
    records = load_uploads(
        _read_uploads(spark, folder), layout, output_folder(spark, output)
    )
    value_cols = [
        name for name in layout.columns if name not in (fleet.asset, fleet.time)
    ]
    return records.select(
        *LINEAGE_COLUMNS, "split", *asset_and_time(fleet.canonical()), *value_cols
    )


def _merge_uploads(
    initial: DataFrame,
    uploads_df: DataFrame,
    layout: uploads.FileLayout,
    key: tuple[str, ...],
    output: str | None,
) -> DataFrame:
    spark = initial.sparkSession
    output_dir = output_folder(spark, output)
    table = KeyedTable(spark, f"{output_dir}/merged", key)
    store = UploadStore(spark, output_dir, layout)
    store.load(uploads_df)
    merged = merge_loads(table, initial.select(*layout.columns), store)
    value_cols = [name for name in layout.columns if name not in key]
    return merged.select(*key, "action", "upload_id", *value_cols)
