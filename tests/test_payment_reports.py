"""Edge case tests for the payment reports, with manually calculated expected values."""

from __future__ import annotations

from datetime import date

from loanlake.plans import reports
from tests.books import parse_utc
from tests.compare import collect_by_key, rows_of


def june_date(day: int) -> date:
    return date(2025, 6, day)


def make_payment(
    payment_id: str, day: int | None, amount: int = 10, status: str = "ok", **overrides
) -> dict:
    fields = {
        "amount": str(amount),
        "payment_date": day and str(june_date(day)),
        "status": status,
    }
    return {"payment_id": payment_id, "loan_id": "L", **fields, **overrides}


def test_rollup_distinguishes_subtotals_from_unknown_values(spark, book):
    data_dir = book(
        loans_raw=[{"loan_id": "L", "lender_id": "N", "emi_amount": "10"}],
        payments_raw=[
            make_payment("full", 1, payment_method="upi"),
            make_payment("partial", 2, 9, payment_method=" UPI"),
            make_payment("bounced", None, status="nsf"),
            make_payment("failed", None, status="error"),
        ],
    )
    assert rows_of(reports.collections_rollup(spark, data_dir)) == [
        (0, None, None, None, 4, 19, 1, 1, 25),
        (1, "N", None, None, 4, 19, 1, 1, 25),
        (2, "N", "2025-06", None, 2, 19, 1, 1, 0),
        (2, "N", "unknown", None, 2, 0, 0, 0, 50),
        (3, "N", "2025-06", "UPI", 2, 19, 1, 1, 0),
        (3, "N", "unknown", "unknown", 2, 0, 0, 0, 50),
    ]


def test_restatement_breaks_down_adjustments_by_cause(spark, book):
    at_close, next_day = (
        {"etl_loaded_at": parse_utc(ts)} for ts in ("2025-06-01 23:59:59", "2025-06-02")
    )
    payments = [
        make_payment("reversed", 1, 1, **at_close),
        make_payment("reversed", 1, 2, "nsf", **next_day),
        make_payment("redated", 1, 20, **at_close),
        make_payment("redated", 2, 21, **next_day),
        make_payment("corrected", 1, 300, **at_close),
        make_payment("corrected", 1, 305, **next_day),
        make_payment("late", 1, 4000, **next_day),
    ]
    assert rows_of(
        reports.collections_restatement(spark, book(payments_raw=payments * 2))
    ) == [
        (june_date(1), 321, 4000, 1, 20, 5, 4305),
        (june_date(2), 21, 0, 0, 0, 0, 21),
    ]


def test_bounce_streaks_ignore_pending_payments(spark, book):
    statuses = ["nsf", "ok", "fail", "pending", "nsf", "ok", "nsf", "nsf"]
    payments = [
        make_payment(f"p{day}", day, status=status)
        for day, status in enumerate(statuses, 1)
    ]
    assert rows_of(reports.bounce_streaks(spark, book(payments_raw=payments))) == [
        ("L", "p3", june_date(3), june_date(5), 2, 1, 20, june_date(6)),
        ("L", "p7", june_date(7), june_date(8), 2, 2, 20, None),
    ]


def test_duplicate_postings_reference_earliest_successful_payment(spark, book):
    payments = [
        make_payment("a", None),
        make_payment("b", 2),
        make_payment("c", 2),
        make_payment("d", 1, status="fail"),
    ]
    data_dir = book(
        payments_raw=[payment | {"transaction_id": "T"} for payment in payments]
    )
    duplicates_df = reports.double_posted_payments(spark, data_dir)
    actual = collect_by_key(
        duplicates_df, "payment_id", "original_payment_id", "same_details"
    )
    assert actual == {"a": ("b", False), "c": ("b", True)}


def test_attributes_payments_within_seven_days_of_successful_call(spark, book):
    call = {
        "loan_id": "L",
        "call_status": "completed",
        "call_start_time": "2025-06-10 23:59:59",
    }
    data_dir = book(
        calls_raw=[
            call | {"call_id": "spoken", "agent_id": "A", "call_duration_sec": "31"},
            call | {"call_id": "too short", "agent_id": "B", "call_duration_sec": "30"},
        ],
        payments_raw=[make_payment(str(day), day) for day in (9, 10, 17, 18)],
    )
    attribution_df = reports.payment_attribution(spark, data_dir)
    assert collect_by_key(
        attribution_df, "payment_id", "agent_id", "days_after_call"
    ) == {
        "9": (None, None),
        "10": ("A", 0),
        "17": ("A", 7),
        "18": (None, None),
    }


def test_promise_to_pay_window_includes_seventh_day(spark, book):
    promise_days = {"kept": 1, "partial": 1, "broken": 1, "lapsed": 23, "open": 24}
    promise = {"interaction_type": "promise_to_pay"}
    data_dir = book(
        loans_raw=[
            {"loan_id": loan_id, "emi_amount": "10"} for loan_id in promise_days
        ],
        crm_interactions=[
            promise
            | {
                "crm_id": loan_id,
                "loan_id": loan_id,
                "interaction_date": parse_utc(f"{june_date(day)}T23"),
            }
            for loan_id, day in promise_days.items()
        ],
        payments_raw=[
            make_payment("a", 8, loan_id="kept"),
            make_payment("b", 1, 9, loan_id="partial"),
            make_payment("c", 9, loan_id="broken"),
        ],
    )
    outcomes = collect_by_key(
        reports.promises_kept(spark, data_dir), "crm_id", "outcome"
    )
    assert outcomes == {loan_id: loan_id for loan_id in promise_days} | {
        "lapsed": "broken"
    }


def test_reminder_response_counts_payments_within_three_days(spark, book):
    reminders = [
        dict(
            tts_id=day,
            customer_id="C",
            language=day,
            delivery_time=f"2025-06-{day} 23:59:59",
        )
        for day in ("06", "07", "10", "11")
    ]
    data_dir = book(
        tts_reminders=reminders, payments_raw=[make_payment("P", 10, customer_id="C")]
    )
    response_rates = collect_by_key(
        reports.reminder_response(spark, data_dir), "reminder_language", "response_pct"
    )
    assert response_rates == {"06": 0, "07": 100, "10": 100, "11": 0}
