"""Streaming ingestion of uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from assetlife.sources.ingest import UploadStore
from assetlife.sources.stored import AppendTable
from assetlife.sources.uploads import FileLayout, select_uploads
from assetlife.streaming.live import LiveTable, checkpointed_writer


def live_upload_ledger(
    uploads: DataFrame, layout: FileLayout, folder: str
) -> LiveTable:
    """Ingest each upload into the ``UploadStore`` in ``folder`` and log its result in a ledger."""
    store = UploadStore(uploads.sparkSession, folder, layout)
    ledger = AppendTable(uploads.sparkSession, f"{folder}/ledger")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.append(store.ledger(store.load(batch_df, batch_id)), batch_id)

    matching = select_uploads(uploads, layout)
    return LiveTable(
        checkpointed_writer(matching, folder).foreachBatch(ingest_batch), ledger.read
    )
