"""Tests for state storage and recomputation in the scorecard and branch summary stream."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from loanlake.sources.live_book import open_lake
from loanlake.streaming import jobs
from loanlake.streaming.marts import DatedMarts
from tests.books import parse_utc, write_table
from tests.compare import assert_matches_sql


def test_stores_only_counts_and_recomputes_all_dates_for_reopened_loan(
    spark, book, tmp_path, lake_dir
):
    start_times = ["never", *(f"2025-06-{day} 09:00:00" for day in (10, 11, 12, 13))]
    calls = [
        {"call_id": start, "loan_id": "L", "call_start_time": start}
        for start in start_times
    ]
    payments = [
        {
            "payment_id": day,
            "loan_id": "L",
            "payment_date": f"2025-06-{day}",
            "amount": day,
        }
        for day in ("11", "10", "12")
    ]
    closed = {"loan_id": "L", "loan_status": "closed"}
    reopened = closed | {
        "loan_status": "active",
        "etl_loaded_at": parse_utc("2025-06-20"),
    }
    data_dir = book(
        calls_raw=calls, payments_raw=payments, loans_raw=[closed, reopened]
    )
    batches = [
        {"calls_raw": calls, "payments_raw": payments[:1], "loans_raw": [closed]},
        {"payments_raw": payments[1:], "loans_raw": [reopened]},
    ]
    arrivals_dir = tmp_path / "arrivals"
    for batch_id, batch in enumerate(batches):
        for table, rows in batch.items():
            write_table(arrivals_dir / table / f"{batch_id}.parquet", table, rows)
        result = jobs.stream_gold_refresh(
            spark, data_dir, lake_dir=lake_dir, arrivals_dir=str(arrivals_dir)
        )
    assert_matches_sql(result, data_dir, "stream_gold_refresh")

    tally_files = list(Path(lake_dir).glob("streams/*/call_tallies/**/*.parquet"))
    assert tally_files and not [
        file for file in tally_files if "last_call" in pq.read_schema(file).names
    ]


def test_each_micro_batch_input_scans_only_its_own_rows(
    spark, empty_dir, tmp_path, lake_dir, monkeypatch
):
    batch = {
        "calls_raw": [{"call_id": call_id} for call_id in ("a", "a", "", None)],
        "loans_raw": [{"loan_id": "a"}],
        "payments_raw": [],
    }
    for table, rows in batch.items():
        write_table(tmp_path / "arrivals" / table / "0.parquet", table, rows)
    ids, rows_scanned = {}, {}

    def record_inputs(view, inputs, tag) -> None:
        for table, df in inputs.items():
            ids[table] = {row[0] for row in df.collect()}
            scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
            rows_scanned[table] = scan.metrics().apply("numOutputRows").value()

    monkeypatch.setattr(DatedMarts, "absorb", record_inputs)
    writer = DatedMarts(*open_lake(spark, empty_dir, lake_dir)).writer(
        str(tmp_path / "arrivals")
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert ids == {
        "calls_raw": {"a", "", None},
        "loans_raw": {"a"},
        "payments_raw": set(),
    }
    assert rows_scanned == {"calls_raw": 3, "loans_raw": 1, "payments_raw": 0}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
