"""Expressions for parsing CSV text stored in a column.

``from_csv`` maps fields by position to one fixed schema. Each input file has its own header, so
lines are split into arrays here and mapped to columns by name afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from assetlife.functions.values import finite_or_null

# Field values treated as null, including in string columns.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL")

# Required format for each type. A cast alone would also accept " 7", "1d" or "2024-1".
_TYPE_PATTERNS = {
    IntegerType(): r"\A[+-]?[0-9]+\z",
    LongType(): r"\A[+-]?[0-9]+\z",
    DoubleType(): r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z",
    DateType(): r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_LINE_END = r"\r?\n"
_FIELD_AND_COMMA = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_lines(content: Column) -> Column:
    """Split file content into lines, keeping empty ones and stripping the BOM and line endings."""
    text = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    return split(text, _LINE_END)


def split_fields(line: Column) -> Column:
    """Split a CSV line into raw fields, preserving quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_AND_COMMA)
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def header_names(line: Column) -> Column:
    """Parse the column names from a header line."""
    return transform(split_fields(line), unquote)


def null_if_token(text: Column) -> Column:
    """Return the text, or null if it is one of ``NULL_TOKENS``."""
    return when(~text.isin(*NULL_TOKENS), text)


def read_as(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null if it is malformed or out of range."""
    if data_type == StringType():
        return text
    value = text.try_cast(data_type)
    if data_type == DoubleType():
        value = finite_or_null(value)
    return (
        when(text.rlike(_TYPE_PATTERNS[data_type]), value)
        if data_type in _TYPE_PATTERNS
        else value
    )


def infer_narrowest_type(
    text: Column, parse: Callable[[Column, DataType], Column] = read_as
) -> Column:
    """Return an aggregate inferring the narrowest of bigint, double and string to fit all values.

    An all-null column is assumed to be a sensor that never reported, so it defaults to double.
    """
    type_rank = (
        when(parse(text, LongType()).isNotNull(), 0)
        .when(parse(text, DoubleType()).isNotNull(), 1)
        .when(text.isNotNull(), 2)
    )
    return coalesce(
        get(lit(["bigint", "double", "string"]), F.max(type_rank)), lit("double")
    )
