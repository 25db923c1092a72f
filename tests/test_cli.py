from __future__ import annotations

from datetime import date

import pytest

from loanlake import cli
from loanlake.catalog import discover_jobs
from tests.books import days_ago
from tests.compare import collect_by_key


@pytest.fixture(autouse=True)
def running_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_runs_job_with_job_specific_options(spark, book, tmp_path):
    data_dir = book(
        loans_raw=[{"loan_id": str(n), "due_date": days_ago(n)} for n in (90, 100, 110)]
    )
    output = str(tmp_path / "alerts")
    cli.main(
        [
            "npa_alerts",
            data_dir,
            "--as-of",
            "2025-07-01",
            "--limit",
            "2",
            "--output",
            output,
        ]
    )
    assert collect_by_key(spark.read.parquet(output), "loan_id", "dpd_days") == {
        "110": 111,
        "100": 101,
    }


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())
