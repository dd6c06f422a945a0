"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table folder. All
stages except the last return the columns of ``documents``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from assetlife.llm.decontamination import drop_contaminated
from assetlife.llm.jaccard import drop_near_duplicates
from assetlife.llm.jobs import read_table, with_checksums
from assetlife.llm.packing import pack_documents
from assetlife.llm.quality import filter_by_quality
from assetlife.llm.secret_scan import redact_secrets
from assetlife.session import build_session
from assetlife.workspace import output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier co-trained on the ``labels`` table."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for modified documents."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks, with their token IDs, into 1024-token sequences."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", scrub_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, each writing Parquet to a new folder under ``output``."""
    folder = output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the folder under which each stage writes its result"
    )
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)
