"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from assetlife.cli import main


def test_list_and_describe(capsys):
    main(["list"])
    assert "vehicle_trend_snapshot: Each training vehicle" in capsys.readouterr().out
    main(["describe", "drive_horizon_sweep"])
    assert "--set horizons=[15, 30, 60, 90]" in capsys.readouterr().out


def test_run_passes_parameters_and_writes_the_result(spark, tiny_tables, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "run",
            "drive_first_rows",
            tiny_tables,
            "--set",
            "count=3",
            "--result",
            result_path,
        ]
    )
    assert spark.read.parquet(result_path).count() == 3


def test_run_prints_reports(spark, tiny_tables, capsys):
    main(["run", "vehicle_training_set", tiny_tables])
    assert "Report class_counts" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "no_such_job", "tables"],
        ["run", "history_lengths", "tables", "--output", "somewhere"],
        ["run", "drive_first_rows", "tables", "--set", "count"],
    ],
)
def test_invalid_arguments_fail_fast_with_error_message(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "error:" in capsys.readouterr().err
