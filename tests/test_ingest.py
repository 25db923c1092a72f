"""Tests for file ingestion. All names, phone numbers and malformed lines are synthetic."""

from __future__ import annotations

import gzip
import os
from datetime import datetime

import pytest

from loanlake.plain_sql import build_statement
from loanlake.plans import ingest, quality
from loanlake.plans.end_to_end import CONTROL_TOTALS, feeds_to_marts
from loanlake.quality import rules
from loanlake.quality.quarantine import valid_lines_table
from loanlake.session import union_all
from loanlake.sources import feeds, landing
from loanlake.sources.book import Book
from loanlake.sources.csv_folder import CsvFolder, lay_out
from loanlake.sources.filesystem import Folder
from loanlake.sources.inbox import Spool, read_lines
from loanlake.sources.lake import Lake
from loanlake.sources.landing import landing_table
from tests.books import parse_utc, build_spool_tables
from tests.compare import (
    assert_matches_sql,
    assert_frames_equal,
    collect_by_key,
    run_sql,
)

LOAN_HEADER = (
    "LoanID,CustomerID,Amt,disbursement_date,interest_rate,loan_status,phone_number"
)


def make_loan_csv_line(
    loan_id="L", amount="5", day="2020-01-01", rate="", status="active", phone="+01"
):
    return f"{loan_id},C,{amount},{day},{rate},{status},{phone}"


def get_invalid_rows_by_rule(spark, data_dir: str, **options) -> dict:
    report_df = quality.validation_report(spark, data_dir, **options)
    labelled_df = report_df.selectExpr(
        "concat(rule_name, ':', column_name) AS rule", "first_rows"
    )
    return collect_by_key(labelled_df, "rule", "first_rows")


def test_loan_validation_rules_at_boundary_values(spark, book):
    overrides = [
        *({"amount": amount} for amount in ("0.01", "0.004", "-1", "NaN")),
        *(
            {"day": day}
            for day in ("2010-01-01", "2025-06-30", "2009-12-31", "2025-07-01", " ")
        ),
        *({"rate": rate} for rate in ("0", "100", "n/a", "100.000000000000000001")),
        *({"status": status} for status in (" Written_off", "default", "")),
        {"phone": " "},
        {"loan_id": "L0"},
    ]
    lines = [
        make_loan_csv_line(**{"loan_id": f"L{n}"} | override)
        for n, override in enumerate(overrides)
    ]
    assert get_invalid_rows_by_rule(
        spark, book(**build_spool_tables(("loans", LOAN_HEADER, lines)))
    ) == {
        "not_positive:principal_amount": [1, 2, 3],
        "too_old:disbursement_date": [6],
        "future:disbursement_date": [7],
        "bad_date:disbursement_date": [8],
        "blank:disbursement_date": [8],
        "out_of_range:interest_rate": [12],
        "not_allowed:loan_status": [14, 15],
        "blank:phone_number": [16],
        "repeated:loan_id": [0, 17],
    }


def test_calls_can_reference_stored_loans_and_loans_from_valid_files(spark, book):
    header = "call_id,agent_id,call_start_time,loan_id,duration_seconds,call_status,transcript"
    calls = [
        "old,0,busy,",
        "good,7200,completed,hi",
        "bad,7201,busy,",
        "old ,,completed, ",
    ]
    data_dir = book(
        loans_raw=[{"loan_id": "old"}],
        **build_spool_tables(
            ("calls", header, [f"K,A,now,{call}" for call in calls]),
            ("loans", LOAN_HEADER, [make_loan_csv_line("good")]),
            ("loans", "loan_id", ["bad"] + [" "] * 30),
        ),
    )
    violations = get_invalid_rows_by_rule(spark, data_dir)
    assert (
        violations["unknown_loan:loan_id"]
        == violations["out_of_range:call_duration_sec"]
        == [2, 3]
    )
    assert violations["no_transcript:transcript"] == [3]
    assert violations["missing_column:borrower_id"] == []
    assert violations["blank:loan_id"] == list(range(1, 26))


def test_upsert_applies_explicit_nulls_and_preserves_omitted_columns(
    spark, book, lake_dir
):
    stored_loan = {"loan_id": "L", "lender_id": "N", "phone_number": "+01"}
    data_dir = book(
        loans_raw=[stored_loan | {"updated_at": parse_utc("2025-02-01")}],
        **build_spool_tables(
            ("loans", LOAN_HEADER, [make_loan_csv_line(phone="")]),
            (
                "loans",
                LOAN_HEADER,
                [
                    make_loan_csv_line(amount="9"),
                    make_loan_csv_line("other", amount="0"),
                ],
            ),
        ),
    )
    landed_df = ingest.ingest_loans(spark, data_dir, lake_dir=lake_dir)
    columns = (
        "lender_id",
        "phone_number",
        "principal_amount",
        "created_at",
        "updated_at",
    )
    assert collect_by_key(landed_df, "loan_id", *columns) == {
        "L": ("N", None, "5", datetime(2025, 2, 1), datetime(2025, 6, 30, 21, 1))
    }
    log_df = Lake(spark, lake_dir).load_log.read()
    outcomes = collect_by_key(
        log_df, "file_id", "status", "rows_written", "rows_skipped", "rows_warned"
    )
    assert outcomes == {1: ("partial", 1, 0, 1), 2: ("failed", 0, 2, 0)}


def test_every_line_is_either_valid_or_quarantined(spark, awkward_dir, lake_dir):
    quarantined_df = quality.feed_quarantine(spark, awkward_dir, lake_dir=lake_dir)
    valid_dfs = [
        valid_lines_table(Lake(spark, lake_dir), feed).read() for feed in feeds.FEEDS
    ]
    spool = Spool(Book(spark, awkward_dir))
    lines_df = spool.lines(
        [file for feed in feeds.FEEDS for file in spool.files(feed.source)]
    )
    keys = ["file_id", "row_no"]
    assert_frames_equal(
        union_all(df.select(keys) for df in [quarantined_df, *valid_dfs]),
        lines_df.select(keys),
    )


def test_row_count_variance_flags_anomalous_lake_loads(spark, book, lake_dir):
    header = "customer_id,name,phone_number"
    data_dir = book(
        **build_spool_tables(
            *(("crm", header, ["C,Ann,+01"] * size) for size in (4, 6, 8))
        )
    )
    ingest.ingest_crm(spark, data_dir, lake_dir=lake_dir)
    variance_df = quality.row_count_variance(spark, data_dir, lake_dir=lake_dir)
    assert collect_by_key(variance_df, "row_count", "warned") == {
        4: False,
        6: False,
        8: True,
    }


def test_interrupted_load_applies_and_logs_each_file_exactly_once(
    spark, awkward_dir, lake_dir, with_stops
):
    def load():
        return ingest.ingest_calls(spark, awkward_dir, lake_dir=lake_dir)

    assert_matches_sql(with_stops(load), awkward_dir, "ingest_calls")
    assert_matches_sql(load(), awkward_dir, "ingest_calls")
    lake = Lake(spark, lake_dir)
    assert len(collect_by_key(lake.load_log.read(), "file_id", "status")) == 16
    assert len(landing_table(lake, feeds.CALLS).commits()) == 1


def test_new_feed_requires_only_key_aliases_and_rules(spark, book, lake_dir):
    fees_feed = feeds.Feed(
        "fees", "fee_id", [rules.positive("amount")], {"Charge": "amount"}
    )
    data_dir = book(
        **build_spool_tables(
            ("fees", "Charge,fee_id", ["5,a", "6,a"]), ("fees", "Charge", ["7"])
        )
    )
    log_df = ingest.ingest_all_feeds(
        spark, data_dir, lake_dir=lake_dir, extra_feeds=[fees_feed]
    )
    assert collect_by_key(log_df, "file_id", "status") == {1: "success", 2: "failed"}
    landed_df = landing_table(Lake(spark, lake_dir), fees_feed).read()
    assert collect_by_key(landed_df, "fee_id", "amount") == {"a": "6"}


@pytest.mark.parametrize(
    ("header", "key"), [("a,fee_id,id", "id"), ("a,fee_id", "fee_id"), ("a,b", "a")]
)
def test_feed_infers_key_and_columns_from_header(header, key):
    feed = feeds.Feed.from_header("fees", header.split(","))
    assert (feed.key, set(feed.columns)) == (key, set(header.split(",")))


def test_ingests_csv_files_incrementally_from_inbox_dir(
    spark, book, tmp_path, lake_dir
):
    inbox, data_dir = tmp_path / "in box", book()
    (inbox / "crm").mkdir(parents=True)

    def write_and_ingest(name: str, content: bytes, minute: int) -> dict:
        (inbox / "crm" / name).write_bytes(content)
        os.utime(inbox / "crm" / name, (minute * 60, minute * 60))
        landed_df = ingest.ingest_crm(
            spark, data_dir, lake_dir=lake_dir, inbox_dir=str(inbox)
        )
        return collect_by_key(
            landed_df, "customer_id", "name", "phone_number", "source_file"
        )

    crlf_csv = 'customer_id,name,phone_number\r\nC,"Ann ""A"",\nExample",+001\r\n'
    customers = write_and_ingest("a [1].csv", crlf_csv.encode("utf-8-sig"), 1)
    assert customers == {"C": ('Ann "A",\nExample', "+001", "a [1].csv")}
    gzipped_csv = gzip.compress(
        b"phone_number,name,customer_id\n+002,NA,C\n+003,Bo,C\n"
    )
    assert write_and_ingest("b.csv.gz", gzipped_csv, 2) == {
        "C": ("Bo", "+003", "b.csv.gz")
    }
    assert (
        write_and_ingest("c.csv", b"customer_id,name,phone_number\nC,x,1\nD,,2\n", 3)[
            "C"
        ][0]
        == "Bo"
    )
    assert get_invalid_rows_by_rule(spark, data_dir, inbox_dir=str(inbox)) == {
        "blank:name": [1]
    }


def test_empty_and_binary_files_fail_without_blocking_valid_files(
    spark, empty_dir, tmp_path
):
    contents = {
        "empty.csv": b"",
        "sheet.xlsx": b"PK\x03\x04\x00\x00" + b"," * 50_000,
        "good.csv": b"customer_id,name,phone_number\nC,Ann,+01",
    }
    (tmp_path / "crm").mkdir()
    for name, content in contents.items():
        (tmp_path / "crm" / name).write_bytes(content)
    log_df = ingest.ingest_all_feeds(spark, empty_dir, inbox_dir=str(tmp_path))
    outcomes = collect_by_key(log_df, "file_name", "status")
    assert outcomes == {
        "empty.csv": "failed",
        "sheet.xlsx": "failed",
        "good.csv": "success",
    }


def test_long_header_is_not_truncated(spark, empty_dir, tmp_path):
    extra_columns = [f"unknown_column_{n}" for n in range(1200)]
    header = [
        "payment_id,loan_id,amount,payment_date,status",
        *extra_columns,
        '"a\nb",gateway_status',
    ]
    (tmp_path / "payments").mkdir()
    line = "P,L,5,2025-06-01,ok" + "," * (len(extra_columns) + 2) + "nsf"
    (tmp_path / "payments" / "wide.csv").write_text(",".join(header) + "\n" + line)
    assert len(",".join(header)) > 20_000
    landed_df = ingest.ingest_payments(spark, empty_dir, inbox_dir=str(tmp_path))
    assert collect_by_key(landed_df, "payment_id", "gateway_status") == {"P": "nsf"}


def test_backlog_loads_in_batches_independently_of_other_feeds(
    spark, book, lake_dir, monkeypatch
):
    monkeypatch.setattr(landing, "FILES_PER_LOAD", 2)
    crm_files = [
        ("crm", "customer_id,name,phone_number", [f"C,{n},1", f"C{n},x,1"])
        for n in range(5)
    ]
    data_dir = book(**build_spool_tables(*[("tts", "tts_id", [])] * 2000, *crm_files))
    customers = collect_by_key(
        ingest.ingest_crm(spark, data_dir, lake_dir=lake_dir), "customer_id", "name"
    )
    assert customers == {"C": "4"} | {f"C{n}": "x" for n in range(5)}
    load_log = Lake(spark, lake_dir).load_log
    assert [load_log.rows_of([commit]).count() for commit in load_log.commits()] == [
        2,
        2,
        1,
    ]


def test_logged_file_is_not_reopened(spark, empty_dir, tmp_path, lake_dir, monkeypatch):
    (tmp_path / "crm").mkdir()
    (tmp_path / "crm" / "a.csv").write_text("customer_id,name,phone_number\nC,Ann,+01")
    ingest.ingest_crm(spark, empty_dir, lake_dir=lake_dir, inbox_dir=str(tmp_path))
    monkeypatch.delattr(Folder, "first_bytes")
    rerun_df = ingest.ingest_crm(
        spark, empty_dir, lake_dir=lake_dir, inbox_dir=str(tmp_path)
    )
    assert rerun_df.count() == 1


def test_query_plan_does_not_grow_with_file_count(spark, book):
    def get_plan_size(num_files: int) -> int:
        spool = Spool(
            Book(
                spark,
                book(**build_spool_tables(*[("loans", LOAN_HEADER, [])] * num_files)),
            )
        )
        lines_df = read_lines(spool, feeds.LOANS, spool.files("loans"))
        return len(lines_df._jdf.queryExecution().optimizedPlan().toString())

    assert get_plan_size(5000) < 1.2 * get_plan_size(2)


def test_multipart_csv_files_round_trip(spark, awkward_dir, tmp_path):
    spool = Spool(Book(spark, awkward_dir))
    csv_folder = CsvFolder(spark, str(tmp_path))
    lay_out(spool, "messages", csv_folder.folder("messages").path, lines_per_part=7)

    def list_file_metadata(inbox) -> list[tuple]:
        return [
            (f.file_id, f.file_name, f.arrived_at, f.header)
            for f in inbox.files("messages")
        ]

    assert list_file_metadata(csv_folder) == list_file_metadata(spool)
    assert_frames_equal(
        read_lines(csv_folder, feeds.MESSAGES, csv_folder.files("messages")),
        read_lines(spool, feeds.MESSAGES, spool.files("messages")).drop("csv_line"),
    )


def test_unclosed_quote_does_not_corrupt_other_lines(spark, book):
    lines = ["a,one", 'b,"never closed', "", " ", "#", "message_id,status", "c,three"]
    data_dir = book(**build_spool_tables(("messages", "message_id,status", lines)))
    actual = collect_by_key(
        ingest.csv_scan_strings(spark, data_dir), "message_id", "status"
    )
    assert len(actual) == len(lines)
    assert (
        actual.items()
        >= {"a": "one", None: None, "message_id": "status", "c": "three"}.items()
    )


def test_end_to_end_pipeline_builds_marts_from_landed_rows(
    spark, awkward_dir, awkward_tables, book, lake_dir, with_stops
):
    landed_dir = book(
        agents=awkward_tables["agents"],
        **{
            feed.table: run_sql(
                awkward_dir, build_statement(f"ingest_{feed.source}")
            ).to_pylist()
            for feed in feeds.FEEDS
        },
    )
    totals_sql = " UNION ALL ".join(
        f"""SELECT '{mart}' AS mart, {owner} AS owner_id, count(*) AS mart_rows,
                sum({count})::BIGINT AS total_count, sum({amount})::DECIMAL(25,2) AS total_amount
            FROM ({build_statement(mart)}) GROUP BY {owner}"""
        for mart, (owner, count, amount) in CONTROL_TOTALS.items()
    )

    def run_pipeline():
        return feeds_to_marts(spark, awkward_dir, lake_dir=lake_dir)

    assert_frames_equal(with_stops(run_pipeline), run_sql(landed_dir, totals_sql))
    assert_frames_equal(run_pipeline(), run_sql(landed_dir, totals_sql))
