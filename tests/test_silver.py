from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanlake import Clock
from loanlake.plans import silver
from loanlake.plans.dashboards import npa_alerts
from loanlake.sources.lake import Lake
from tests.books import parse_utc, days_ago
from tests.compare import collect_by_key


def test_aging_bucket_boundaries(spark, book):
    expected = {
        -1: "CURRENT",
        0: "CURRENT",
        1: "1-30 DPD",
        30: "1-30 DPD",
        31: "31-60 DPD",
        60: "31-60 DPD",
        61: "61-90 DPD",
        90: "61-90 DPD",
        91: "NPA",
    }
    data_dir = book(
        loans_raw=[
            {"loan_id": str(days), "due_date": days_ago(days)} for days in expected
        ]
    )
    actual = collect_by_key(
        silver.silver_loans(spark, data_dir), "loan_id", "dpd_days", "loan_aging_bucket"
    )
    assert actual == {
        str(days): (max(days, 0), bucket) for days, bucket in expected.items()
    }


def test_derives_overdue_fields_from_status_and_due_dates(spark, book):
    data_dir = book(
        loans_raw=[
            {"loan_id": "closed", "loan_status": " closed", "due_date": days_ago(200)},
            {"loan_id": "undated", "principal_amount": "100", "total_paid": "120"},
            {"loan_id": "declared", "loan_status": "npa", "due_date": days_ago(5)},
            {"loan_id": "late", "due_date": "tbd", "next_due_date": days_ago(91)},
        ]
    )
    loans_df = silver.silver_loans(spark, data_dir)
    assert collect_by_key(
        loans_df, "loan_id", "dpd_days", "npa_flag", "overdue_amount", "tenure_months"
    ) == {
        "closed": (0, False, 0, 12),
        "undated": (0, False, -20, 12),
        "declared": (5, True, 0, 12),
        "late": (91, True, 0, 12),
    }
    assert collect_by_key(npa_alerts(spark, data_dir), "loan_id", "alert_rank") == {
        "late": 1
    }


def test_deduplication_prioritizes_load_time_over_update_time(spark, book):
    newer = {"loan_id": "L", "lender_id": "new", "updated_at": parse_utc("2025-03-01")}
    replayed = {
        "loan_id": "L",
        "updated_at": parse_utc("2025-02-01"),
        "etl_loaded_at": parse_utc("2025-04-01"),
    }
    loans_df = silver.silver_loans(spark, book(loans_raw=[replayed, newer, replayed]))
    assert collect_by_key(loans_df, "loan_id", "lender_id") == {"L": None}


def test_classifies_payments_and_compares_with_instalment_amount(spark, book):
    data_dir = book(
        loans_raw=[
            {"loan_id": "L", "emi_amount": "100"},
            {"loan_id": "free", "emi_amount": "0"},
        ],
        payments_raw=[
            {"payment_id": "half", "loan_id": "L", "amount": "50", "status": "paid"},
            {
                "payment_id": "full",
                "loan_id": "L",
                "amount": "100",
                "gateway_status": "nsf",
            },
            {
                "payment_id": "ahead",
                "loan_id": "L",
                "amount": "1500",
                "status": "refunded",
            },
            {
                "payment_id": "free",
                "loan_id": "free",
                "status": "ok",
                "gateway_status": "error",
            },
            {
                "payment_id": "stray",
                "loan_id": "?",
                "status": "ok",
                "gateway_status": " ",
            },
        ],
    )
    columns = (
        "payment_status",
        "bounce_flag",
        "partial_pay_flag",
        "collection_efficiency",
    )
    assert collect_by_key(
        silver.silver_payments(spark, data_dir), "payment_id", *columns
    ) == {
        "half": ("SUCCESS", False, True, 50),
        "full": ("BOUNCED", True, False, 100),
        "ahead": ("PENDING", False, False, 1500),
        "free": ("FAILED", False, False, 0),
        "stray": ("SUCCESS", False, False, 0),
    }


def test_flags_calls_and_numbers_attempts_without_gaps(spark, book):
    def make_call(call_id, start_time, status, duration_seconds):
        return {
            "call_id": call_id,
            "loan_id": "L",
            "call_start_time": f"2025-06-01 {start_time}",
            "call_status": status,
            "duration_seconds": duration_seconds,
        }

    calls = [
        make_call("a", "unknown", None, None),
        make_call("b", "07:59:59", "completed", "30"),
        make_call("c", "08:00:00", "completed", "31"),
        make_call("d", "19:59:59", "busy", "300"),
        make_call("e", "20:00:00", "completed", "-40"),
    ]
    data_dir = book(
        calls_raw=[*calls, calls[1] | {"etl_loaded_at": parse_utc("2025-06-02")}]
    )
    columns = ("call_success_flag", "is_within_hours", "contact_attempt_seq")
    assert collect_by_key(
        silver.silver_calls(spark, data_dir), "call_id", *columns
    ) == {
        "a": (False, None, 5),
        "b": (False, False, 1),
        "c": (True, True, 2),
        "d": (False, True, 3),
        "e": (False, False, 4),
    }


def test_rerun_overwrites_table_with_sorted_rows_and_new_refresh_timestamp(
    spark, awkward_dir, lake_dir
):
    row_count = silver.silver_loans(spark, awkward_dir, lake_dir=lake_dir).count()
    silver.silver_loans(
        spark, awkward_dir, lake_dir=lake_dir, clock=Clock.end_of(date(2025, 7, 1))
    )

    table = Lake(spark, lake_dir).silver_loans
    counts_by_timestamp = collect_by_key(
        table.read().groupBy("refreshed_at").count(), "refreshed_at", "count"
    )
    assert counts_by_timestamp == {datetime(2025, 7, 1, 23, 59, 59): row_count}
    for file in Path(table.commits()[-1].path).glob("*.parquet"):
        loan_ids = pq.read_table(file)["loan_id"].to_pylist()
        assert loan_ids == sorted(loan_ids)


@pytest.mark.parametrize("name", ["loans", "payments", "calls", "messages"])
def test_output_files_have_non_overlapping_sort_key_ranges(
    spark, sample_dir, lake_dir, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    getattr(silver, f"silver_{name}")(spark, sample_dir, lake_dir=lake_dir)
    table = Lake(spark, lake_dir).silver[f"silver_{name}"]
    files = sorted(Path(table.commits()[-1].path).glob("*.parquet"))
    sort_keys = [
        [(value is None, value) for value in row.values()]
        for file in files
        for row in pq.read_table(file, columns=list(table.order)).to_pylist()
    ]
    assert len(files) > 2 and sort_keys == sorted(sort_keys)
