from __future__ import annotations

import logging

import pytest

from riskflow import cli


def test_job_requires_input_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["label_distribution"])
    assert "--input" in capsys.readouterr().err


def test_list_options_are_passed_to_job(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "recall_at_low_fpr",
            "--input",
            tiny_dir,
            "--max-fprs",
            "0.1",
            "0.25",
            "--save-to",
            str(tmp_path),
        ]
    )
    assert {row.max_fpr for row in spark.read.parquet(str(tmp_path)).collect()} == {
        0.1,
        0.25,
    }


def test_preview_prints_rows_and_logs_schema(spark, tiny_dir, capsys, caplog):
    with caplog.at_level(logging.INFO, "riskflow"):
        cli.main(["preview_latest_rows", "--input", tiny_dir, "--count", "2"])
    assert capsys.readouterr().out.count("\n|") == 3
    assert "transaction_amount double" in caplog.text
