"""Verify that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import os
import shutil
import time
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assetlife import DRIVE
from assetlife.sources import stored
from assetlife.sources.tables import stream_table
from assetlife.streaming.failures import live_horizon_samples, live_weekly_failures
from assetlife.streaming.snapshots import live_trend_snapshot
from tests.helpers import collect_rows

TABLE_BY_STREAMING_JOB = {
    "stream_upload_ingest": "csv_uploads",
    "stream_drive_latest_readout": "drive_readouts",
    "stream_vehicle_trend_snapshot": "vehicle_readouts",
    "stream_drive_horizon_labels": "drive_readouts",
    "stream_drive_failure_counts": "drive_readouts",
    "stream_submission_cost": "drive_submissions",
}


def crash_after_first_commit(patch: pytest.MonkeyPatch) -> None:
    """Fail a micro-batch after its first table commit, before Spark marks the batch complete."""
    original_touch = stored.touch

    def touch_and_crash(spark, path):
        original_touch(spark, path)
        raise OSError("made-up crash")

    patch.setattr(stored, "touch", touch_and_crash)


@pytest.mark.parametrize(
    "keep_current",
    [
        live_trend_snapshot,
        live_horizon_samples,
        lambda df, fleet, output_dir: live_weekly_failures(
            df, fleet, "model", output_dir
        ),
    ],
)
def test_small_batch_updates_minimal_state_without_scanning_stored_tables(
    spark, tmp_path, monkeypatch, keep_current
):
    def run_batch(start: int, end: int) -> list[int]:
        spark.range(start, end, numPartitions=1).selectExpr(
            "id AS seq",
            "string(id % 100) AS serial_number",
            "date'2024-01-01' + int(id / 100 % 10) AS date",
            "int(id BETWEEN 900 AND 999) AS failure",
            "'m' AS model",
            "id / 7 AS heat",
        ).write.parquet(str(tmp_path / "reports.parquet"), mode="append")
        reports_df = stream_table(spark, str(tmp_path), "reports")
        live_table = keep_current(reports_df, DRIVE, str(tmp_path / "output"))
        query = live_table.writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return [
            operator.numRowsUpdated
            for operator in query.recentProgress[0].stateOperators
        ]

    monkeypatch.setattr(stored.VersionedFolder, "_scan", None)
    assert sum(run_batch(0, 1000)) >= 100
    assert sum(run_batch(1000, 1001)) <= 1


def test_running_stream_inserts_updates_and_retracts_labels(spark, tmp_path):
    source_dir = tmp_path / "reports.parquet"
    source_dir.mkdir()

    def write_reports(*reports: tuple[int, int]) -> None:
        rows = [
            {
                "seq": day,
                "serial_number": "d",
                "date": date(2024, 1, day),
                "failure": failure,
            }
            for day, failure in reports
        ]
        staging_path = tmp_path / "draft"
        pq.write_table(pa.Table.from_pylist(rows), staging_path)
        staging_path.rename(source_dir / f"{reports[0][0]}.parquet")

    write_reports((1, 0), (10, 0))
    reports_df = stream_table(spark, str(tmp_path), "reports")
    samples = live_horizon_samples(
        reports_df, DRIVE, str(tmp_path / "output"), horizon_days=20
    )
    query = samples.start("100 milliseconds")

    def await_labels() -> dict[int, int]:
        query.processAllAvailable()
        return dict(collect_rows(samples.read(), "seq", "label"))

    try:
        assert await_labels() == {}
        write_reports((12, 1))
        assert await_labels() == {1: 1, 10: 2, 12: 2}
        write_reports((22, 1), (23, 0))
        assert await_labels() == {10: 1, 12: 2, 22: 2}
        write_reports((5, 1))
        assert await_labels() == {5: 1, 10: 1, 12: 2, 22: 2}
    finally:
        query.stop()
