"""The ``LiveTable`` handle returned by every streaming job, and shared sink helpers.

Jobs keep their state in Spark's state store, so the cost of a micro-batch depends on its input and
the state it touches, not on the total stored. After a failure, Spark replays the batch from the
same state with the same batch ID. Its changes are rewritten under that ID, so no rows are lost or
duplicated.

No job uses a watermark, so late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from assetlife.sources.stored import KeyedTable
from assetlife.workspace import materialize


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the stream writer that updates it."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a streaming query that updates the table every ``interval`` until stopped."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def checkpointed_writer(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Return a stream writer that checkpoints under ``folder`` and resumes from there."""
    return stream.writeStream.option("checkpointLocation", f"{folder}/progress")


def upsert_stream(
    updates: DataFrame,
    table: KeyedTable,
    folder: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveTable:
    """Apply ``transform`` to each micro-batch of ``updates`` and upsert it into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first: an upsert may read its input twice, but state must update only once.
        table.upsert(transform(materialize(batch_df)), batch_id)

    writer = (
        checkpointed_writer(updates, folder)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return LiveTable(writer, table.read)
