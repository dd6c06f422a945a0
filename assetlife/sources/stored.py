"""Versioned table and model storage with atomic commits, safe across job restarts.

Each write goes to a new versioned subfolder and is committed by creating a marker file, so readers
never see partial writes. Writes are idempotent per version: if a version is written twice, as when
a stream replays a micro-batch, only one copy is read. Nothing is overwritten or deleted.

A table supports concurrent readers but only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from assetlife.functions.values import column
from assetlife.operators.sequences import last_row
from assetlife.sources.files import escape_glob, glob, touch

_COMMIT_MARKER = "_COMMITTED"
_VERSION = "_version"
_DELETED = "_deleted"


class Version(NamedTuple):
    """Metadata for a committed write."""

    number: int
    kind: str
    folder: str


class VersionedFolder:
    """Base class that manages versioned writes under one path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def versions(self, before: int | None = None) -> list[Version]:
        """List committed versions in order, optionally only those numbered below ``before``."""
        by_num: dict[int, Version] = {}
        for marker in glob(self.spark, f"{escape_glob(self.path)}/*/{_COMMIT_MARKER}"):
            folder = marker.removesuffix(f"/{_COMMIT_MARKER}")
            number, kind, _ = folder.rsplit("/", 1)[1].split("-")
            by_num.setdefault(int(number), Version(int(number), kind, folder))
        return [
            version
            for version in by_num.values()
            if before is None or version.number < before
        ]

    def next_number(self) -> int:
        return max((version.number for version in self.versions()), default=-1) + 1

    def _commit(
        self, number: int, kind: str, write_fn: Callable[[str], None]
    ) -> Version:
        folder = f"{self.path}/{number:012d}-{kind}-{uuid.uuid4().hex}"
        write_fn(folder)
        touch(self.spark, f"{folder}/{_COMMIT_MARKER}")
        return Version(number, kind, folder)

    def _write(
        self, df: DataFrame, number: int, kind: str, partition_by: Sequence[str] = ()
    ) -> Version:
        self._schemas[kind] = df.schema
        return self._commit(number, kind, df.write.partitionBy(*partition_by).parquet)

    def _require(self, versions: Sequence[Version]) -> Sequence[Version]:
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return versions

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        schema = self._schemas.get(self._require(versions)[0].kind)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*(escape_glob(version.folder) for version in versions))


class ModelStore(VersionedFolder):
    """Versioned store for fitted models or preprocessing stages in ``<folder>/models``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, f"{folder}/models")

    def save(self, model: Model) -> None:
        self._commit(self.next_number(), "model", model.save)

    def load(self, model_type: type[Model] = PipelineModel) -> Model:
        """Load the most recently saved model."""
        return model_type.load(self._require(self.versions())[-1].folder)


class OverwriteTable(VersionedFolder):
    """A table whose contents are fully replaced by each write."""

    def write(self, df: DataFrame) -> None:
        self._write(df, self.next_number(), "whole")

    def read(self) -> DataFrame:
        return self._scan(self.versions()[-1:])


class AppendTable(VersionedFolder):
    """An append-only table."""

    def append(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Append ``df`` as version ``number`` (default: the next) and return the stored rows."""
        number = self.next_number() if number is None else number
        return self._scan([self._write(df, number, "added")])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._scan(self.versions(before))


class KeyedTable(VersionedFolder):
    """A merge-on-read table with one row per key, using null-safe key comparison.

    An upsert writes only the changed rows as a delta. To keep reads cheap, the upsert that follows
    ``max_changes`` deltas compacts them, or rewrites the table once they reach half its size.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_changes: int = 32
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self._max_changes = max_changes

    def upsert(
        self, df: DataFrame, number: int | None = None, deletes: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deletes``, committing as version ``number``.

        Keys must be unique across both inputs combined.
        """
        number = self.next_number() if number is None else number
        live_versions = self._live_versions(number)
        if not live_versions:
            self._write(df, number, "whole")
            return

        changes = df.withColumn(_DELETED, lit(False))
        if deletes is not None:
            tombstones = deletes.select(
                *map(column, self.key), lit(True).alias(_DELETED)
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn(_VERSION, lit(number).cast("long"))
        if len(live_versions) <= self._max_changes:
            self._write(changes, number, "changes")
            return

        snapshot = self._scan(live_versions[:1])
        prior_changes = self._scan(live_versions[1:])
        compacted = last_row(prior_changes.unionByName(changes), self.key, [_VERSION])
        if 2 * prior_changes.count() < snapshot.count():
            self._write(compacted, number, "gathered")
        else:
            self._write(self._apply(snapshot, compacted), number, "whole")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        live_versions = self._live_versions(before)
        snapshot = self._scan(live_versions[:1])
        if len(live_versions) == 1:
            return snapshot
        changes = self._scan(live_versions[1:])
        if len(live_versions) > 2:
            changes = last_row(changes, self.key, [_VERSION])
        return self._apply(snapshot, changes)

    def superseded(self) -> list[str]:
        """List folders no longer needed to read the current table or retry the last upsert."""
        versions = self.versions()
        required = self._live_versions(versions[-1].number) if versions else []
        return [version.folder for version in versions[:-1] if version not in required]

    def _live_versions(self, before: int | None) -> list[Version]:
        """Return the latest full snapshot, followed by the deltas to apply to it."""
        live_versions: list[Version] = []
        for version in self.versions(before):
            num_retained = {"whole": 0, "gathered": 1}.get(
                version.kind, len(live_versions)
            )
            live_versions[num_retained:] = [version]
        return live_versions

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        aliases = [f"_key_{index}" for index in range(len(self.key))]
        changed_keys = changes.select(*map(column, self.key)).toDF(*aliases)
        join_on = [
            column(name).eqNullSafe(col(alias))
            for name, alias in zip(self.key, aliases)
        ]
        upserts = changes.filter(~col(_DELETED)).drop(_DELETED, _VERSION)
        return snapshot.join(changed_keys, join_on, "left_anti").unionByName(upserts)
