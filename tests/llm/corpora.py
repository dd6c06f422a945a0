"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import table

DOCUMENT_SCHEMA = "doc_id long, text string"


def words(rng: random.Random, count: int, vocab_size: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def edited(rng: random.Random, original: list[str], num_edits: int) -> list[str]:
    """Return a copy with ``num_edits`` random word substitutions, insertions or deletions."""
    result = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(result))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (len(result) > 1, 0)])
        result[position : position + num_removed] = words(rng, num_added)
    return result


def documents(
    spark: SparkSession, texts: Iterable[str | list[str] | None]
) -> DataFrame:
    """Create a documents DataFrame from strings or word lists, with IDs starting at 0."""
    joined_texts = [
        " ".join(text) if isinstance(text, list) else text for text in texts
    ]
    return table(spark, enumerate(joined_texts), DOCUMENT_SCHEMA).coalesce(2)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names conflict with an operator's internal columns."""
    return df.withColumns({name: lit(f"own {name}") for name in names})


def min_component_ids(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the minimum ID in each node's connected component. Node IDs start at 0."""
    labels = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
