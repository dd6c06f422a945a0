"""Exactly-once ingestion of uploaded files into stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from assetlife.operators.frames import create_small_dataframe, union_tagged
from assetlife.operators.merging import as_merge_base, delivered_changes
from assetlife.sources.files import escape_glob, glob
from assetlife.sources.schemas import ColumnTypes
from assetlife.sources.stored import KeyedTable, Version, VersionedFolder
from assetlife.sources.uploads import (
    HEADER,
    LOADED,
    QUARANTINED,
    FileLayout,
    needs_repartition,
    parse_uploads,
    select_uploads,
)

_LINEAGE_TYPES: ColumnTypes = {"upload_id": LongType(), "line_no": IntegerType()}
_LINE_STATUS_TYPES: ColumnTypes = {
    **_LINEAGE_TYPES,
    "reason": StringType(),
    "line": StringType(),
}


class UploadStore(VersionedFolder):
    """Versioned store for the typed rows, quarantine and ledger of one kind of upload.

    Each load parses its files once and writes all three as partitions of a single version, so they
    stay consistent if a run is interrupted. Data is stored under ``<folder>/<fleet>_<kind>``.
    """

    def __init__(self, spark: SparkSession, folder: str, layout: FileLayout) -> None:
        super().__init__(spark, f"{folder}/{layout.fleet.name}_{layout.kind}")
        self.layout = layout

    def load(self, uploads: DataFrame, number: int | None = None) -> Version:
        """Load uploads as version ``number`` (default: next), skipping any in earlier versions."""
        number = self.next_number() if number is None else number
        new_uploads = select_uploads(uploads, self.layout)
        previous_versions = self.versions(before=number)
        if previous_versions:
            ingested_ids = self._part(HEADER, _LINEAGE_TYPES, previous_versions).select(
                "upload_id"
            )
            new_uploads = new_uploads.join(ingested_ids, "upload_id", "left_anti")
        lines = parse_uploads(
            new_uploads, self.layout, spread=needs_repartition(uploads)
        )
        return self._write(lines, number, "added", ["fate"])

    def rows(self, since: int = 0) -> DataFrame:
        """Return typed, accepted rows from version ``since`` onward, with lineage and ``split``."""
        types = {**_LINEAGE_TYPES, "split": StringType()}
        for name, data_type in self.layout.columns.items():
            types[self.layout.stored_name(name)] = data_type
        if self.layout.or_last:
            types["source_column"] = StringType()
        return self._part(
            LOADED, types, [load for load in self.versions() if load.number >= since]
        )

    def quarantine(self) -> DataFrame:
        """Return rejected lines with their ``reason``. A rejected file is reported as line 1."""
        versions = self.versions()
        rejected_files = self._part(HEADER, _LINE_STATUS_TYPES, versions).filter(
            col("reason").isNotNull()
        )
        return rejected_files.unionByName(
            self._part(QUARANTINED, _LINE_STATUS_TYPES, versions)
        )

    def ledger(self, version: Version | None = None) -> DataFrame:
        """Return each file's ``accepted`` flag and line counts, for one version or all versions."""
        versions = [version] if version else self.versions()
        statuses = (HEADER, LOADED, QUARANTINED)
        lines = union_tagged(
            "fate",
            {
                status: self._part(status, _LINE_STATUS_TYPES, versions)
                for status in statuses
            },
        )
        status = col("fate")
        return lines.groupBy("upload_id").agg(
            bool_or((status == HEADER) & col("reason").isNull()).alias("accepted"),
            count_if(status == LOADED).alias("loaded"),
            count_if(status == QUARANTINED).alias("quarantined"),
        )

    def _part(
        self, status: str, types: ColumnTypes, versions: Sequence[Version]
    ) -> DataFrame:
        schema = StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )
        version_names = {version.folder.split("/")[-1] for version in versions}
        partition_paths = glob(self.spark, f"{escape_glob(self.path)}/*/fate={status}")
        folders = [
            escape_glob(folder)
            for folder in partition_paths
            if folder.split("/")[-2] in version_names
        ]
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*folders)


def load_uploads(uploads: DataFrame, layout: FileLayout, folder: str) -> DataFrame:
    """Load uploads into the store in ``folder`` and return all of its accepted rows."""
    store = UploadStore(uploads.sparkSession, folder, layout)
    store.load(uploads)
    return store.rows()


def merge_loads(table: KeyedTable, initial: DataFrame, store: UploadStore) -> DataFrame:
    """Upsert a store's new loads into a table initialized from ``initial``, and return the table.

    Table version ``n`` contains all loads before ``n``, so each load is read only once. Rows
    include an ``action`` and the ``upload_id`` and ``line_no`` of the line that last wrote them.
    """
    if not table.versions():
        table.upsert(as_merge_base(initial))
    current_version = table.versions()[-1].number
    target_version = store.next_number()
    if current_version < target_version:
        table.upsert(
            delivered_changes(
                table.read(), store.rows(since=current_version), table.key
            ),
            target_version,
        )
    return table.read()
