"""Test that jobs sharing a lake produce consistent results and preserve each other's writes."""

from __future__ import annotations

from datetime import date

import pytest

from loanlake import Clock
from loanlake.plain_sql import build_statement
from loanlake.plans import (
    dashboards,
    gold,
    ingest,
    maintenance,
    quality,
    reports,
)
from loanlake.plans.end_to_end import AUDIT_ITEMS, post_load_audit
from loanlake.sources import live_book
from loanlake.sources.feeds import FEEDS
from loanlake.sources.lake import POLLED
from loanlake.sources.live_book import open_book, open_lake
from loanlake.sources.tables import Table
from loanlake.streaming.jobs import stream_to_bronze
from tests.books import parse_utc, days_ago, build_spool_tables, write_table
from tests.compare import collect_by_key, rows_of, run_sql

LOAN_FILE = (
    "loans",
    "loan_id,borrower_id,Principal,disbursement_date",
    ["F,C,5,2020-01-01"],
)


def make_call(call_id: str, day: str) -> dict:
    success_fields = {"call_status": "completed", "call_duration_sec": "40"}
    return {
        "call_id": call_id,
        "loan_id": "L",
        "call_start_time": f"{day} 09:00:00",
        **success_fields,
    }


def make_payment(day: str) -> dict:
    return {"payment_id": day, "loan_id": "L", "amount": "100", "payment_date": day}


def test_backfilled_date_appears_in_dashboard_and_export(spark, book, lake_dir):
    data_dir = book(
        loans_raw=[{"loan_id": "L"}],
        calls_raw=[make_call("K", "2025-06-20")],
        payments_raw=[make_payment("2025-06-20")],
    )
    gold.branch_summary_backfill(spark, data_dir, lake_dir=lake_dir)
    backfill_clock = Clock.end_of(date(2025, 6, 20))
    kpis_df = dashboards.branch_kpis(
        spark, data_dir, lake_dir=lake_dir, clock=backfill_clock
    )
    assert rows_of(kpis_df) == [
        ("unknown", backfill_clock.today, 0, 1, 1, 100, 0, 0, 0)
    ]

    exported_df = gold.gold_json_export(spark, data_dir, lake_dir=lake_dir)
    durations = collect_by_key(exported_df, "report_date", "avg_call_duration")
    assert durations == {"2025-06-20": 40} | {
        days_ago(days): None for days in range(10)
    }


def test_newly_ingested_loan_appears_in_reports_audits_and_checks(
    spark, book, lake_dir
):
    data_dir = book(**build_spool_tables(LOAN_FILE))
    ingest.ingest_loans(spark, data_dir, lake_dir=lake_dir)
    overview_df = reports.borrower_overview(spark, data_dir, lake_dir=lake_dir)
    assert collect_by_key(overview_df, "borrower_id", "overdue_amount") == {"C": 5}
    reconciliation_df = quality.load_reconciliation(spark, data_dir, lake_dir=lake_dir)
    assert collect_by_key(reconciliation_df, "file_name", "stored_ids", "verdict") == {
        "loans_1.csv": (1, "match")
    }
    compaction_df = maintenance.bronze_compaction(spark, data_dir, lake_dir=lake_dir)
    assert collect_by_key(compaction_df, "table_name", "rows_kept") == {"loans_raw": 1}

    call_file = (
        "calls",
        "call_id,agent_id,call_start_time,loan_id",
        ["a,A,now,F", "b,A,now,G"],
    )
    validation_df = quality.validation_report(
        spark, book(**build_spool_tables(LOAN_FILE, call_file)), lake_dir=lake_dir
    )
    assert collect_by_key(validation_df, "rule_name", "first_rows") == {
        "unknown_loan": [1]
    }


def get_audit_totals(data_dir: str) -> dict:
    measures = [
        ("check_foreign_key", "table_name || '.' || column_name", "orphan_rows"),
        ("load_reconciliation", "source", "times_logged"),
        ("check_extract_contract", "source", "pending_rows"),
        ("bronze_compaction", "table_name", "rows_kept"),
        *(
            ("borrower_overview", f"'{name}'", name)
            for name in AUDIT_ITEMS["borrower_overview"]
        ),
    ]
    totals = {
        (report, item): 0 for report, items in AUDIT_ITEMS.items() for item in items
    }
    for report, item_expr, value_col in measures:
        sql = f"SELECT {item_expr}, sum({value_col}) FROM ({build_statement(report)}) GROUP BY 1"
        totals |= {
            (report, name): total for name, total in rows_of(run_sql(data_dir, sql))
        }
    return totals


def test_post_load_audit_uses_live_tables_and_recovers_from_failure(
    spark, awkward_dir, awkward_tables, book, lake_dir, monkeypatch
):
    def run_reference_query(name: str) -> list[dict]:
        return run_sql(awkward_dir, build_statement(name)).to_pylist()

    new_log_rows = [
        load | {"row_count": load["rows_written"]}
        for load in run_reference_query("ingest_all_feeds")
    ]
    sources = AUDIT_ITEMS["check_extract_contract"]
    loaded_tables = awkward_tables | {
        feed.table: run_reference_query(f"ingest_{feed.source}") for feed in FEEDS
    }
    loaded_tables["ingestion_log"] = [*awkward_tables["ingestion_log"], *new_log_rows]
    loaded_tables["etl_cursors"] = [
        {"source": s, "cursor_text": "9999-12-31 23:59:59"} for s in sources
    ]
    before = get_audit_totals(awkward_dir)
    after = get_audit_totals(book(**loaded_tables))

    def run_audit() -> dict:
        rows = rows_of(post_load_audit(spark, awkward_dir, lake_dir=lake_dir))
        return {row[:2]: row[2:] for row in rows}

    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr("loanlake.plans.end_to_end.open_copies")
        run_audit()
    assert len(before) == 30 and before != after
    assert run_audit() == {item: (before[item], after[item]) for item in before}
    assert run_audit() == {item: (after[item], after[item]) for item in before}


def test_post_load_audit_deduplicates_once_and_matches_standalone_reports(
    spark, book, lake_dir, monkeypatch
):
    later_load = {"etl_loaded_at": parse_utc("2025-06-01")}
    loan = {
        "loan_id": "L",
        "borrower_id": "C",
        "principal_amount": "9",
        "due_date": "2025-04-01",
    }
    call = make_call("a", "2025-03-03")
    payment = make_payment("2025-06-20") | {"status": "ok"}
    data_dir = book(
        loans_raw=[
            loan | {"borrower_id": "old"},
            loan | later_load,
            loan | later_load,
            {"borrower_id": "N"},
        ],
        calls_raw=[
            call,
            call | later_load | {"loan_id": "gone"},
            make_call(None, "2025-03-04"),
        ],
        payments_raw=[payment, payment, {"payment_id": ""}],
        crm_raw=[{"customer_id": "C", "name": " "}, {"customer_id": None}],
        **build_spool_tables(LOAN_FILE),
    )
    original_write = Table._write
    original_compare = live_book._differing_days
    writes = {}
    compared_keys = []

    def spy_write(table, df, path, schema) -> None:
        writes[table.path.rpartition("/")[2]] = path, df.inputFiles()
        original_write(table, df, path, schema)

    def spy_compare(copied_df, source_df, key):
        compared_keys.append(key)
        return original_compare(copied_df, source_df, key)

    clock = Clock.end_of(date(2025, 7, 9))
    with monkeypatch.context() as patch:
        patch.setattr(Table, "_write", spy_write)
        patch.setattr(live_book, "_differing_days", spy_compare)
        post_load_audit(spark, data_dir, lake_dir=lake_dir, clock=clock)

    assert sorted(compared_keys) == ["call_id", "loan_id", "payment_id"]
    standalone_reports = {
        "check_foreign_key": quality.check_foreign_key(
            spark, data_dir, lake_dir=lake_dir
        ),
        "borrower_overview": reports.borrower_overview(
            spark, data_dir, lake_dir=lake_dir, clock=clock
        ),
    }
    for name, expected_df in standalone_reports.items():
        path, input_files = writes[name]
        bronze_files = [file for file in input_files if "_raw" in file]
        assert bronze_files and all("/compacted/" in file for file in bronze_files)
        assert rows_of(spark.read.parquet(path)) == rows_of(expected_df) != []


def test_bronze_copies_are_included_only_when_they_differ_from_source(
    spark, book, lake_dir
):
    calls = [
        make_call(day, day) | {"updated_at": parse_utc(day)}
        for day in ("2025-03-03", "2025-03-04")
    ]
    initial_book, lake = open_lake(spark, book(calls_raw=calls), lake_dir)
    polled_table = lake.bronze("calls_raw", POLLED)
    polled_table.append(initial_book.as_found("calls_raw"))
    for df in (initial_book.table("calls_raw"), initial_book.current("calls_raw")):
        assert not [file for file in df.inputFiles() if polled_table.path in file]
        assert rows_of(df.select("call_id")) == [("2025-03-03",), ("2025-03-04",)]

    # Daily source row counts are unchanged, but one row now exists only in the bronze copy.
    updated_book = open_book(
        spark, book(calls_raw=[calls[0], calls[1] | {"call_id": "x"}]), lake_dir
    )
    for df in (updated_book.table("calls_raw"), updated_book.current("calls_raw")):
        assert rows_of(df.select("call_id")) == [
            ("2025-03-03",),
            ("2025-03-04",),
            ("x",),
        ]
