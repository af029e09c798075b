"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from tallyhouse.cli import JOBS, main
from tests.support import collect_sorted_rows


def test_passes_options_to_job_and_writes_result(spark, small_dir, tmp_path):
    result_dir = str(tmp_path / "result")
    date_args = ["--start", "2024-05-31", "--end", "2024-05-31"]
    main(["margin_daily_summary", small_dir, *date_args, "--result-dir", result_dir])
    assert collect_sorted_rows(spark.read.parquet(result_dir), "business_date") == [
        (date(2024, 5, 31),)
    ]


def test_job_help_shows_defaults(capsys):
    with pytest.raises(SystemExit):
        main(["security_rule_search", "--help"])
    assert "203.0.113.0/32" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
