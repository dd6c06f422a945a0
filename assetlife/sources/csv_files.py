"""Read and write CSV files with a header row."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    lit,
    posexplode,
    raise_error,
    size,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from assetlife.concurrency import map_concurrently
from assetlife.functions.csv_text import infer_narrowest_type, split_fields
from assetlife.functions.values import column, quoted
from assetlife.sources.files import add_text_row_positions, number_rows
from assetlife.workspace import materialize

# If true, quoted input fields may contain line breaks. Each file is then read by a single task.
MULTILINE_SETTING = "spark.assetlife.multilineCsv"

# Column in which ``read_csv_permissive`` records each row's parse error.
PARSE_ERROR = "_defect"

# Null markers written by spreadsheets, C libraries and DataFrame tools.
NULL_VALUES = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "<NA>",
        "#NA",
        "#N/A",
        "#N/A N/A",
        "null",
        "NULL",
        "None",
    ),
    *("NaN", "-NaN", "nan", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

_EXTRA_FIELDS_ERROR = "more fields than the header"
_NUMBERED_METADATA_KEY = "numbered_by_reader"

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *$"
_NUMERIC_PATTERN = r"(?i)^ *[+-]?([0-9.]+(e[+-]?[0-9]+)?|inf|infinity|nan) *$"


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, DataType] | None = None,
    arrival: str | None = None,
) -> DataFrame:
    """Read CSV files that share the same header, treating ``NULL_VALUES`` as null.

    A row with more fields than the header fails the job, since its values may have shifted into
    the wrong columns. Rows with fewer fields are padded with nulls.

    Args:
        types: Data types of known columns, by name. A value that cannot be cast fails the job.
            Other column types are inferred from all of their values, which takes an extra pass.
        arrival: Name of a column that numbers the rows in file order. Added unless the files
            already contain it.
    """
    return union_and_cast_scans([scan_csv(spark, path)], types or {}, arrival)


def read_csv_permissive(
    spark: SparkSession,
    paths: Sequence[str],
    types: Mapping[str, DataType],
    required_columns: Sequence[str] = (),
    arrival: str | None = None,
) -> DataFrame:
    """Like ``read_csv``, but allow a header per path and flag malformed rows instead of failing.

    The ``PARSE_ERROR`` column is null for valid rows. Otherwise it holds the first error found:
    a required column missing from the file, extra fields, or an unparseable value.
    """
    scans = []
    for scan in map_concurrently(spark, partial(_scan_with_errors, spark), paths):
        missing_columns = [
            name for name in required_columns if name not in scan.columns
        ]
        extra_fields_error = when(col(PARSE_ERROR).isNotNull(), _EXTRA_FIELDS_ERROR)
        error = (
            lit(f"no column {missing_columns[0]}")
            if missing_columns
            else extra_fields_error
        )
        scans.append(scan.withColumn(PARSE_ERROR, error))
    return union_and_cast_scans(scans, types, arrival)


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings, failing on extra fields. The first step of ``read_csv``."""
    raw_df = _scan_with_errors(spark, path)
    error_expr = raise_error(
        concat(lit(f"{_EXTRA_FIELDS_ERROR} in {path}, "), PARSE_ERROR)
    )
    return raw_df.filter(
        when(col(PARSE_ERROR).isNull(), True).otherwise(error_expr)
    ).drop(PARSE_ERROR)


def union_and_cast_scans(
    scans: Sequence[DataFrame],
    types: Mapping[str, DataType],
    arrival: str | None = None,
) -> DataFrame:
    """Union and cast scans, filling missing columns with null. The second step of ``read_csv``."""
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    if arrival is None or all(arrival in scan.columns for scan in scans):
        return _apply_types(reduce(union, scans), types)
    with_positions = reduce(
        union, (add_text_row_positions(scan).drop(arrival) for scan in scans)
    )
    numbered = number_rows(materialize(_apply_types(with_positions, types)), arrival)
    return numbered.withMetadata(arrival, {_NUMBERED_METADATA_KEY: True})


def is_numbered_by_reader(df: DataFrame, arrival: str) -> bool:
    """Return whether ``arrival`` was generated from row order, and so changes when a file grows."""
    return _NUMBERED_METADATA_KEY in df.schema[arrival].metadata


def write_csv(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
) -> None:
    """Write CSV files to a new folder, with nulls as empty fields and empty strings as ``""``.

    ``single_file`` moves all rows into one partition, so use it only for small results.
    """
    if single_file:
        df = df.repartition(1)
    df.write.partitionBy(*partition_by).csv(path, lineSep="\n", **_DIALECT)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read ``write_csv`` output losslessly. Strings such as ``NA`` are not treated as null."""
    # The parser maps an unquoted empty field to nullValue. Use a sentinel that differs from the
    # empty string and from any real value, so that quoted empty fields remain empty strings.
    null_sentinel = uuid.uuid4().hex
    return spark.read.csv(
        path,
        schema,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        lineSep="\n",
        nullValue=null_sentinel,
        **_DIALECT,
    )


def _scan_with_errors(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings, flagging rows with extra fields in ``PARSE_ERROR``."""
    multiline = spark.conf.get(MULTILINE_SETTING, "false")
    # Disable column pruning, which would stop the parser from detecting extra fields.
    options = {
        **_DIALECT,
        "enforceSchema": False,
        "multiLine": multiline,
        "columnPruning": False,
    }
    header = spark.read.options(**options).csv(path).schema.fields
    schema = StructType([*header, StructField(PARSE_ERROR, StringType())])
    df = spark.read.options(**options).csv(
        path, schema, columnNameOfCorruptRecord=PARSE_ERROR
    )
    # Spark disallows querying only the corrupt record column, so reference the first column too.
    message = concat(format_string("at %s: ", column(header[0].name)), PARSE_ERROR)
    return df.withColumn(
        PARSE_ERROR, when(size(split_fields(col(PARSE_ERROR))) > len(header), message)
    )


def _apply_types(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast string columns. Record failures in ``PARSE_ERROR`` if it exists, or fail the job."""
    string_columns = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name != PARSE_ERROR
    ]
    valid_df = df.filter(col(PARSE_ERROR).isNull()) if PARSE_ERROR in df.columns else df
    target_types = {
        **types,
        **_infer_types(
            valid_df, [name for name in string_columns if name not in types]
        ),
    }
    target_types = {
        name: data_type
        for name, data_type in target_types.items()
        if name in string_columns
    }
    parsed = {
        name: _parse_column(name, data_type) for name, data_type in target_types.items()
    }
    if PARSE_ERROR in df.columns:
        cast_errors = [
            when(_is_present(quoted(name)) & value.isNull(), f"unreadable {name}")
            for name, value in parsed.items()
        ]
        return df.withColumns(
            {**parsed, PARSE_ERROR: coalesce(PARSE_ERROR, *cast_errors)}
        )
    for name, data_type in target_types.items():
        message = lit(f"column {name} cannot be read as {data_type.simpleString()}: ")
        error_expr = raise_error(concat(message, column(name)))
        parsed[name] = coalesce(
            parsed[name], when(_is_present(quoted(name)), error_expr)
        )
    return df.withColumns(parsed)


def _infer_types(df: DataFrame, names: list[str]) -> dict[str, DataType]:
    if not names:
        return {}
    fields = df.select(posexplode(array(*map(column, names))).alias("index", "field"))
    field_or_null = when(_is_present("field"), col("field"))
    inferred = fields.groupBy("index").agg(
        infer_narrowest_type(field_or_null, _try_parse)
    )
    return {
        names[index]: DataType.fromDDL(data_type)
        for index, data_type in inferred.collect()
    }


def _try_parse(text: Column, data_type: DataType) -> Column:
    """Parse a number or return null. Failed casts are slow, so non-numeric strings are skipped."""
    pattern = (
        _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _NUMERIC_PATTERN
    )
    return when(text.rlike(pattern), text.try_cast(data_type))


def _is_present(text: str) -> Column:
    return expr(f"{text} NOT IN {NULL_VALUES}")


def _parse_column(name: str, data_type: DataType) -> Column:
    """Cast a column to ``data_type``, returning null for missing or unparseable values."""
    sql_expr = quoted(name)
    if isinstance(data_type, IntegralType):
        # Tools without nullable integers write 1 as 1.0 when the column contains nulls.
        sql_expr = f"regexp_replace({sql_expr}, '[.]0*$', '')"
    value = expr(f"try_cast({sql_expr} AS {data_type.simpleString()})")
    return when(_is_present(quoted(name)), value)
