"""Test file profiles, scans and audits against hand-computed results. All data is synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from loanlake.plans import ingest, quality
from tests.books import parse_utc, build_spool_tables
from tests.compare import collect_by_key, rows_of


@pytest.fixture
def loan_files(book) -> str:
    return book(
        **build_spool_tables(
            ("loans", "LoanID,loan_id,tag", ["a,b, ", ",a,x", '"",,', ",,NA"]),
            (
                "loans",
                "loan_id,Amt,disbursement_date",
                ["a,1.005,2024-02-29", "A,1e3,2025-02-29"],
            ),
            ("loans", "tag", ["x", "x"]),
            ("loans", "loan_id", []),
        )
    )


def test_whitespace_counts_as_blank_but_not_null(spark, loan_files):
    profile = (
        quality.null_profile(spark, loan_files)
        .filter("file_id IN (1, 4)")
        .drop("source")
    )
    expected = [(1, "loan_id", 4, 2, 2), (1, "tag", 4, 1, 2), (4, "loan_id", 0, 0, 0)]
    assert rows_of(profile) == expected


def test_null_ids_count_as_duplicates_but_not_as_resent(spark, loan_files):
    counts = quality.duplicate_count(spark, loan_files)
    actual = collect_by_key(
        counts, "file_id", "total_rows", "duplicate_count", "resent_ids"
    )
    assert actual == {1: (4, 2, 0), 2: (2, 0, 1), 3: (2, 0, 0), 4: (0, 0, 0)}


def test_typed_scan_rounds_amounts_and_keeps_unparseable_rows(spark, loan_files):
    scanned = ingest.csv_scan_typed(spark, loan_files).filter(
        "source_file = 'loans_2.csv'"
    )
    assert collect_by_key(
        scanned, "loan_id", "principal_amount", "disbursement_date"
    ) == {
        "a": (Decimal("1.01"), date(2024, 2, 29)),
        "A": (None, None),
    }


def test_validation_warnings_do_not_invalidate_file(spark, book):
    header = "loan_id,borrower_id,Amt,disbursement_date,phone_number"
    data_dir = book(
        **build_spool_tables(
            *(("loans", header, [f"L,C,{n},2020-01-01,"]) for n in (1, 0))
        )
    )
    summary = quality.validation_summary(spark, data_dir)
    assert collect_by_key(summary, "file_id", "is_valid", "errors", "warnings") == {
        1: (True, "", "blank:phone_number"),
        2: (False, "not_positive:principal_amount", "blank:phone_number"),
    }


@pytest.mark.parametrize(
    ("job", "source", "header"),
    [
        (
            ingest.ingest_messages,
            "messages",
            "message_id,customer_id,status,sent_at,message_type",
        ),
        (ingest.ingest_tts, "tts", "tts_id,customer_id,status,delivery_time"),
    ],
)
def test_deduplicates_to_last_row_of_latest_valid_file(
    spark, book, job, source, header
):
    files = (
        ["a,C,first,now,sms", "a,C,second,now,sms"],
        ["a,C,third,now,sms", "b,C,x, ,sms"],
    )
    ingested = job(
        spark, book(**build_spool_tables(*((source, header, lines) for lines in files)))
    )
    assert collect_by_key(ingested, ingested.columns[0], "status") == {"a": "second"}


def test_foreign_key_check_uses_only_latest_record_version(spark, book):
    loan_ids = {"corrected": "gone", "blank": " ", "padded": "L ", "padded too": "L "}
    calls = [
        {"call_id": call_id, "loan_id": loan_id}
        for call_id, loan_id in loan_ids.items()
    ]
    calls.append(
        {
            "call_id": "corrected",
            "loan_id": "L",
            "etl_loaded_at": parse_utc("2025-02-01"),
        }
    )
    orphans = quality.check_foreign_key(
        spark, book(loans_raw=[{"loan_id": "L"}], calls_raw=calls)
    )
    assert rows_of(orphans) == [("calls_raw", "loan_id", "L ", 2, "padded")]


def test_reconciliation_uses_latest_non_failed_load(spark, book):
    loads = [("match", 9, "ok"), ("match", 1, "ok"), ("match", 7, " Failed")]
    loads += [("short", 2, "ok"), ("excess", 0, "ok")]
    log_defaults = {"source": "loans", "logged_at": parse_utc("2025-06-01")}
    files = ["match", "match", "short", "excess", "unlogged"]
    data_dir = book(
        ingestion_log=[
            log_defaults
            | {"log_id": n, "file_name": name, "row_count": count, "status": status}
            for n, (name, count, status) in enumerate(loads)
        ],
        loans_raw=[
            {
                "loan_id": "L",
                "source_file": name,
                "etl_loaded_at": parse_utc(f"2025-06-0{n}"),
            }
            for n, name in enumerate(files, 1)
        ],
    )
    verdicts = collect_by_key(
        quality.load_reconciliation(spark, data_dir), "file_name", "verdict"
    )
    assert verdicts == {name: name for name in files}
