"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from ratechart.cli import main
from ratechart.jobs import all_jobs
from tests.comparing import assert_matches_reference


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert all(name in help_words for name in all_jobs())


def test_job_publishes_to_output_dir(spark, tiny_dir, tmp_path):
    assert main(["rate_dashboard", tiny_dir, "--output-dir", str(tmp_path)]) == 0
    published = spark.read.parquet(str(tmp_path / "dashboard"))
    assert_matches_reference(published, "rate_dashboard", tiny_dir)


def test_reads_settings_from_cli_options_and_spec_file(spark, tiny_dir, tmp_path):
    spec_path = tmp_path / "spec.toml"
    result_dir = str(tmp_path / "result")
    spec_path.write_text('cutover = 2024-01-01\nunit_types = ["SUB_ICB_LOC"]\n')
    options = [
        "--spec",
        str(spec_path),
        "--threshold",
        "-1",
        "--result-dir",
        result_dir,
    ]
    assert main(["cusum_chart", tiny_dir, *options]) == 0
    rows = spark.read.parquet(result_dir).collect()
    assert {(row.snapshot_date.year, row.alarm) for row in rows} == {(2024, True)}
