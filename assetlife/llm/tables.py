"""Input column helpers and scratch table storage shared by the operators."""

from __future__ import annotations

import contextlib
import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from assetlife.llm.batches import CHUNK_BYTES
from assetlife.operators.frames import require_columns
from assetlife.operators.joins import skew_aware_join
from assetlife.workspace import materialize, output_folder

Store = Callable[[DataFrame], DataFrame]

_ROWS_PER_BATCH = 512
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitised_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and by default a batch may hold 64 MB of text.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, CHUNK_BYTES)


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the full sanitised text and any extra columns."""
    require_columns(documents, ["doc_id", "text"])
    use_small_batches(documents.sparkSession)
    return documents.select(col("doc_id").cast("long"), sanitised_text(), *extra_cols)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null key, keeping the row whose JSON sorts last.

    Keys are counted first, so the other columns are shuffled only for duplicate keys.
    """
    df = df.where(col(key).isNotNull())
    duplicate_keys = materialize(df.groupBy(key).count().where("count > 1").select(key))
    if duplicate_keys.isEmpty():
        return df
    last_row = max_by(struct("*"), to_json(struct("*"))).alias("row")
    deduplicated_df = (
        skew_aware_join(df, duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(last_row)
        .select("row.*")
    )
    return skew_aware_join(df, duplicate_keys, key, "left_anti").unionByName(
        deduplicated_df
    )


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and return the tuples it yields, using Arrow batches.

    Numeric arrays are passed to ``func`` as NumPy arrays.
    """
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def convert_column(column: pa.Array) -> Iterable:
        use_numpy = pa.types.is_list(column.type) and not pa.types.is_struct(
            column.type.value_type
        )
        return (
            column.to_numpy(zero_copy_only=False) if use_numpy else column.to_pylist()
        )

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                input_rows = zip(
                    *map(convert_column, batch.slice(start, _ROWS_PER_BATCH).columns)
                )
                output_rows = [result for row in input_rows for result in func(*row)]
                yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(map_batches, schema)


@contextlib.contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to shared storage and reads it back.

    Unlike a checkpoint, a scratch table has a known size and supports column pruning. Tables are
    written to a new directory that is deleted on exit, so materialize results inside the block.
    """
    scratch_dir = output_folder(spark)
    table_ids = itertools.count()

    def store(df: DataFrame) -> DataFrame:
        table_path = f"{scratch_dir}/{next(table_ids)}"
        df.write.parquet(table_path)
        return spark.read.schema(df.schema).parquet(table_path)

    try:
        yield store
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
