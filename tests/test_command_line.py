"""Test that CLI commands forward paths and options to their jobs and report clear errors."""

import json
import shutil
from pathlib import Path

import pytest

from loanweave import cli
from loanweave.sources.tables import read_table


def test_thresholds_command_writes_decision_policy(spark, data_dir, tmp_path, capsys):
    cli.main(["thresholds", data_dir, str(tmp_path), "--default-cost", "5"])
    record = json.loads((tmp_path / "decision_record.json").read_text())
    cost_optimal = record["thresholds"]["cost"]
    assert cost_optimal["total_cost"] == 5 * cost_optimal["fn"] + cost_optimal["fp"]
    assert (
        record["quality"]["calibrated_proba"]["brier"]
        < record["quality"]["raw_proba"]["brier"]
    )
    assert (
        read_table(spark, str(tmp_path), "oof_predictions_calibrated").count() == 3000
    )
    assert "objective" in capsys.readouterr().out


def test_command_reports_missing_input_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="No CSV or Parquet file .* application_train"):
        cli.main(["decide", str(tmp_path), str(tmp_path / "output")])
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize(
    ("command", "table", "n_rows"),
    [
        (["load"], "application_test", 20),
        (["sample", "--fraction", "0.5"], "application_train", 60),
        (["score"], "test_predictions_full", 20),
    ],
)
def test_command_writes_output_tables(
    spark, tiny_dir, tmp_path, command, table, n_rows
):
    cli.main([*command, tiny_dir, str(tmp_path)])
    assert read_table(spark, str(tmp_path), table).count() == n_rows


def test_streaming_command_stops_after_processing_available_files(
    spark, tiny_dir, tmp_path
):
    (tmp_path / "in").mkdir()
    shutil.copy(Path(tiny_dir) / "application_test.parquet", tmp_path / "in")
    cli.main(
        [
            "stream-scores",
            str(tmp_path / "in"),
            str(tmp_path / "scores"),
            "--models",
            tiny_dir,
        ]
    )
    assert spark.read.parquet(str(tmp_path / "scores")).count() == 20
