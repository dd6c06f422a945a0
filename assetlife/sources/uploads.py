"""Validate and parse CSV uploads, which arrive as rows of ``upload_id``, ``dataset``, ``kind``,
``split`` and ``body``.

Each file has its own header, so columns may be reordered, missing or extra. They are matched by
exact name. A line break always ends a record, empty lines are skipped and fields are not trimmed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    floor,
    get,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType

from assetlife.fleets import (
    CANONICAL_ASSET,
    CANONICAL_TIME,
    DRIVE,
    FLEETS,
    VEHICLE,
    Fleet,
    StudyOutcome,
)
from assetlife.functions import csv_text
from assetlife.functions.values import column
from assetlife.operators.columns import SUPPLIED_LABEL_COLUMN
from assetlife.sources import schemas

# Line statuses: the header row representing a file, an accepted line, or a line with an error.
HEADER = "header"
LOADED = "loaded"
QUARANTINED = "quarantined"

_HUGE_BODY_BYTES = 8 * 1024 * 1024
_LINES_PER_CHUNK = 1_024

FieldParser = Callable[[Column, DataType], Column]


@dataclass(frozen=True)
class FileLayout:
    """Schema and validation rules for one kind of file.

    Attributes:
        fleet: The fleet that the upload's ``dataset`` must match.
        kind: The upload's ``kind``.
        columns: The columns to load. Columns missing from a file are filled with nulls.
        required: Columns that must be in the header, or the entire file is rejected.
        not_null: Columns that must be non-null, or the line is rejected.
        or_last: A column that falls back to the file's last column if missing from the header.
            The resolved header name is also loaded, as ``source_column``.
        readers: Per-column parsers that override ``csv_text.read_as`` with more lenient parsing.
        canonical: Whether the fleet's keys are stored under the canonical names.
    """

    fleet: Fleet
    kind: str
    columns: Mapping[str, DataType]
    required: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    or_last: str | None = None
    readers: Mapping[str, FieldParser] = field(default_factory=dict)
    canonical: bool = False

    def stored_name(self, name: str) -> str:
        """Map a source column name to its name in the stored table."""
        key_mapping = {
            self.fleet.asset: CANONICAL_ASSET,
            self.fleet.time: CANONICAL_TIME,
        }
        return key_mapping.get(name, name) if self.canonical else name


def _parse_truncated(text: Column, data_type: DataType) -> Column:
    return csv_text.read_as(text, DoubleType()).try_cast(data_type)


VEHICLE_READOUT_FILES = FileLayout(
    VEHICLE,
    "readouts",
    schemas.VEHICLE_READOUT,
    required=(VEHICLE.asset, VEHICLE.time),
    canonical=True,
)
VEHICLE_SPECIFICATION_FILES = FileLayout(
    VEHICLE,
    "specifications",
    schemas.VEHICLE_SPECIFICATION,
    required=(VEHICLE.asset,),
    not_null=(VEHICLE.asset,),
)
VEHICLE_OUTCOME_FILES = FileLayout(
    VEHICLE,
    "outcomes",
    schemas.VEHICLE_OUTCOME,
    required=tuple(schemas.VEHICLE_OUTCOME),
    not_null=(VEHICLE.asset,),
)
VEHICLE_LABEL_FILES = FileLayout(
    VEHICLE,
    "labels",
    {VEHICLE.asset: LongType(), SUPPLIED_LABEL_COLUMN: IntegerType()},
    required=(VEHICLE.asset,),
    not_null=(VEHICLE.asset, SUPPLIED_LABEL_COLUMN),
    or_last=SUPPLIED_LABEL_COLUMN,
    readers={SUPPLIED_LABEL_COLUMN: _parse_truncated},
)
DRIVE_READOUT_FILES = FileLayout(
    DRIVE,
    "readouts",
    schemas.DRIVE_READOUT,
    required=(DRIVE.asset, DRIVE.time),
    canonical=True,
)
DRIVE_ID_FILES = FileLayout(
    DRIVE,
    "ids",
    schemas.DRIVE_ID,
    required=("id", DRIVE.asset),
    not_null=("id", DRIVE.asset),
)
DRIVE_LABEL_FILES = FileLayout(
    DRIVE,
    "labels",
    schemas.CASE_LABEL,
    required=("id", "label"),
    not_null=("id", "label"),
)


def upload_fleet() -> Column:
    """Resolve ``dataset`` to a fleet name or null, ignoring case and surrounding whitespace."""
    names = [fleet.name for fleet in FLEETS]
    patterns = {name: rf"(?i)\A[ \t\r\n]*{name}[ \t\r\n]*\z" for name in names}
    return coalesce(
        *(when(col("dataset").rlike(patterns[name]), name) for name in names)
    )


def select_uploads(uploads: DataFrame, layout: FileLayout) -> DataFrame:
    """Filter uploads to the layout's fleet and kind."""
    return uploads.filter(
        (col("kind") == layout.kind) & (upload_fleet() == layout.fleet.name)
    )


def needs_repartition(uploads: DataFrame) -> bool:
    """Return whether parsing without a repartition would cause skew or low parallelism.

    This happens when there are few input files (text compresses well) or one upload is very large.
    """
    if len(uploads.inputFiles()) < uploads.sparkSession.sparkContext.defaultParallelism:
        return True
    return (uploads.agg(F.max(octet_length("body"))).first()[0] or 0) > _HUGE_BODY_BYTES


def check_headers(uploads: DataFrame) -> DataFrame:
    """Return each upload's ``fleet``, ``status`` (first error or ``ok``) and ``data_lines``."""
    header = col("header")
    kind = col("kind")
    lines = col("lines")

    def is_missing(*names: str | Column) -> Column:
        return size(array_except(array(*map(lit, names)), header)) > 0

    status = when(col("fleet").isNull(), "unknown_dataset").when(
        col("is_empty"), "empty"
    )
    for fleet in FLEETS:
        in_fleet = col("fleet") == fleet.name
        is_study = isinstance(fleet.outcome, StudyOutcome)
        key = when(kind == "labels", fleet.asset if is_study else "id").otherwise(
            fleet.asset
        )
        status = status.when(in_fleet & is_missing(key), "missing_id")
        status = status.when(
            in_fleet & (kind == "readouts") & is_missing(fleet.time), "missing_time"
        )
    status = status.when(
        (kind == "outcomes") & is_missing(*VEHICLE.outcome_columns), "missing_outcome"
    )

    data_line_count = size(array_remove(F.slice(lines, 2, size(lines)), ""))
    return _split_bodies(uploads).select(
        "upload_id",
        "fleet",
        status.otherwise("ok").alias("status"),
        data_line_count.cast("long").alias("data_lines"),
    )


def infer_schemas(uploads: DataFrame) -> DataFrame:
    """Return ``inferred_type`` and the ``files`` and ``observed`` counts per fleet/kind/column.

    Inference uses all values in all files, except for lines with more fields than their header.
    """
    files = _split_bodies(uploads).filter(col("fleet").isNotNull() & ~col("is_empty"))
    lines = _explode_lines(files, needs_repartition(uploads))
    is_header = col("line_no") == 1
    valid_fields = when(size("fields") <= size("header"), col("fields"))
    cells = lines.select("*", posexplode(valid_fields).alias("place", "field")).select(
        "fleet",
        "kind",
        get("header", col("place")).alias("column_name"),
        is_header.alias("is_header"),
        when(~is_header, csv_text.null_if_token(csv_text.unquote(col("field")))).alias(
            "text"
        ),
    )
    return cells.groupBy("fleet", "kind", "column_name").agg(
        count_if("is_header").alias("files"),
        count("text").alias("observed"),
        csv_text.infer_narrowest_type(col("text")).alias("inferred_type"),
    )


def parse_uploads(
    uploads: DataFrame, layout: FileLayout, spread: bool = False
) -> DataFrame:
    """Parse the uploads that match ``layout`` into typed rows.

    Rows have ``upload_id``, a 1-based ``line_no``, ``split``, the layout's columns and a status
    in ``fate``:

    * ``HEADER``: one row per file, with a ``reason`` if the entire file is rejected;
    * ``LOADED``: an accepted line;
    * ``QUARANTINED``: a rejected line of an accepted file, with its ``reason`` and raw ``line``.

    If ``spread`` is true, lines are repartitioned across all tasks before parsing.
    """
    files = _resolve_column_positions(
        _split_bodies(select_uploads(uploads, layout)), layout
    )
    parsed = _parse_fields(_explode_lines(files, spread), layout)
    line_error = coalesce(
        when(size("fields") > col("width"), "more fields than the header"),
        concat(lit("unreadable "), col("unreadable")),
        *(
            when(column(name).isNull(), f"no value for {name}")
            for name in layout.not_null
        ),
    )
    is_header = col("line_no") == 1
    reason = when(is_header, col("defect")).otherwise(line_error)
    is_rejected = col("reason").isNotNull()
    return parsed.withColumn("reason", reason).select(
        "upload_id",
        "line_no",
        "split",
        *(column(name).alias(layout.stored_name(name)) for name in layout.columns),
        *(["source_column"] if layout.or_last else []),
        "reason",
        when(is_rejected, col("line")).alias("line"),
        when(is_header, HEADER)
        .when(is_rejected, QUARANTINED)
        .otherwise(LOADED)
        .alias("fate"),
    )


def _split_bodies(uploads: DataFrame) -> DataFrame:
    """Split each body into ``lines`` and ``header``. An empty body yields one empty line."""
    body = coalesce("body", lit(""))
    return uploads.select(
        "upload_id",
        "kind",
        "split",
        upload_fleet().alias("fleet"),
        (body == "").alias("is_empty"),
        csv_text.split_lines(body).alias("lines"),
    ).withColumn("header", csv_text.header_names(col("lines")[0]))


def _column_groups(layout: FileLayout) -> dict[tuple[FieldParser, DataType], list[str]]:
    """Group columns by parser and type. Each group is parsed as one array, regardless of size."""
    groups = defaultdict(list)
    for name, data_type in layout.columns.items():
        groups[layout.readers.get(name, csv_text.read_as), data_type].append(name)
    return groups


def _resolve_column_positions(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Resolve column positions once per file. Files with a ``defect`` keep only the header line."""
    header = col("header")
    overrides, source_cols = {}, []
    if layout.or_last:
        exact_match = when(array_contains(header, layout.or_last), layout.or_last)
        overrides[layout.or_last] = exact_match.otherwise(element_at(header, -1))
        source_cols.append(overrides[layout.or_last].alias("source_column"))

    position_cols = []
    for index, names in enumerate(_column_groups(layout).values()):
        source_names = array(*(lit(overrides.get(name, name)) for name in names))
        positions = transform(
            source_names, lambda c: array_position(header, c).cast("int") - 1
        )
        position_cols.append(positions.alias(f"places_{index}"))
    file_error = coalesce(
        when(col("is_empty"), "empty file"),
        *(
            when(~array_contains(header, name), f"no column {name}")
            for name in layout.required
        ),
    )
    lines = when(file_error.isNull(), col("lines")).otherwise(F.slice("lines", 1, 1))
    return files.select(
        "upload_id",
        "split",
        size(header).alias("width"),
        file_error.alias("defect"),
        *source_cols,
        *position_cols,
        lines.alias("lines"),
    )


def _explode_lines(files: DataFrame, spread: bool) -> DataFrame:
    """Return one row per header or non-empty line, with ``line_no``, ``line`` and ``fields``."""
    line, index = col("line"), col("index")
    lines = (
        files.select("*", posexplode_outer("lines").alias("index", "line"))
        .filter((index == 0) | (line != ""))
        .withColumn("line_no", index + 1)
        .drop("lines", "index")
    )
    if spread:
        lines = lines.repartition("upload_id", floor(col("line_no") / _LINES_PER_CHUNK))
    return lines.withColumn("fields", csv_text.split_fields(line))


def _parse_fields(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse data lines into the layout's columns. ``unreadable`` names a column that failed."""

    def get_field(pos: Column) -> Column:
        return csv_text.unquote(get("fields", pos))

    raw_arrays = {}
    parsed_arrays = {}
    columns = {}
    parse_errors = []
    for index, ((parser, data_type), names) in enumerate(
        _column_groups(layout).items()
    ):
        raw_col, parsed_col = f"texts_{index}", f"values_{index}"
        positions = when(col("line_no") > 1, col(f"places_{index}"))
        raw_arrays[raw_col] = transform(
            transform(positions, get_field), csv_text.null_if_token
        )
        parsed_arrays[parsed_col] = transform(
            raw_col, lambda raw: parser(raw, data_type)
        )
        columns.update({name: get(parsed_col, pos) for pos, name in enumerate(names)})
        failed = zip_with(
            raw_col, parsed_col, lambda raw, val: raw.isNotNull() & val.isNull()
        )
        parse_errors.append(
            get(lit(names), array_position(failed, True).cast("int") - 1)
        )
    columns["unreadable"] = coalesce(*parse_errors)
    return lines.withColumns(raw_arrays).withColumns(parsed_arrays).withColumns(columns)
