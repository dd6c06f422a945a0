"""DataFrame utilities shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StructType

from assetlife.functions.values import finite_or_null_sql, quoted
from assetlife.settings import SHUFFLE_PARTITIONS


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any named column is missing. Does not trigger a Spark job."""
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(f"the table lacks the columns {missing}; it has {available}")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    expressions = []
    for field in df.schema:
        name = quoted(field.name)
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        expressions.append(
            f"{finite_or_null_sql(name)} AS {name}" if is_float else name
        )
    return df.selectExpr(*expressions)


def move_to_front(df: DataFrame, *names: str) -> DataFrame:
    """Move the named columns to the front, preserving the order of the rest."""
    other_columns = [name for name in df.columns if name not in names]
    return df.selectExpr(*map(quoted, [*names, *other_columns]))


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to at most the partition count needed to keep the cluster busy, without a shuffle.

    In a sketch aggregation, every task sends a large sketch to a single merge task, so the task
    count should scale with cluster size rather than data size.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(SHUFFLE_PARTITIONS.get(spark), spark.sparkContext.defaultParallelism)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(tag_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``tag_column`` that holds each one's key in ``dfs``."""
    return union_all(
        df.select(lit(tag).alias(tag_column), "*") for tag, df in dfs.items()
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted statistics.

    Using Arrow produces a relation of known size that needs no Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
