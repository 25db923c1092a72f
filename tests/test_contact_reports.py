"""Test borrower and contact reports against hand-computed results. Phones and emails are fake."""

from __future__ import annotations

from datetime import date, datetime

from loanlake.plans import reports
from tests.books import parse_utc
from tests.compare import collect_by_key, rows_of


def make_call(
    call_id: str, start: str | None, seconds: int = 0, **overrides: str
) -> dict:
    timing = {
        "call_start_time": start and f"2025-06-{start}",
        "call_duration_sec": str(seconds),
    }
    foreign_keys = {"loan_id": "L", "customer_id": "C", "agent_id": "A"}
    return {
        "call_id": call_id,
        "call_status": "completed",
        **timing,
        **foreign_keys,
        **overrides,
    }


def test_borrower_overview_avoids_join_fan_out(spark, book):
    data_dir = book(
        loans_raw=[
            {"loan_id": loan, "borrower_id": "C", "principal_amount": "7"}
            for loan in "LM"
        ],
        payments_raw=[
            {"payment_id": status, "loan_id": "L", "amount": "5", "status": status}
            for status in ("ok", "paid", "nsf")
        ],
        calls_raw=[make_call(call_id, None) for call_id in "abc"],
        messages_raw=[{"message_id": "m", "customer_id": "C"}, {"message_id": "n"}],
    )
    columns = (
        "loans",
        "overdue_amount",
        "amount_paid",
        "calls",
        "messages",
        "reminders",
    )
    overview = collect_by_key(
        reports.borrower_overview(spark, data_dir), "borrower_id", *columns
    )
    assert overview == {"C": (2, 14, 10, 3, 1, 0)}


def test_links_customers_transitively_by_phone_or_email_ignoring_placeholders(
    spark, book
):
    contacts = {
        "a": ("+1 555-010-0001", None),
        "b": ("15550100001", "B@example.org"),
        "c": ("123456789", " b@example.org"),
        "d": ("123456789", None),
        "e": ("+10000000000", None),
        "f": ("+10000000000", None),
    }
    customers = [
        dict(customer_id=c, phone_number=p, email=e) for c, (p, e) in contacts.items()
    ]
    groups = reports.linked_borrowers(spark, book(crm_raw=customers))
    assert collect_by_key(groups, "customer_id", "group_id") == dict(
        zip("abcdef", "aaadef")
    )


def test_contact_hours_exclude_8pm_in_each_time_zone(spark, book):
    times = ["01 07:59:59", "01 08:00:00", "01 14:30:00", "01 19:59:59", "01 20:00:00"]
    calls = [make_call(time, time, call_direction="outbound") for time in times]
    audit = reports.contact_hours_audit(
        spark, book(calls_raw=[*calls, make_call("in", times[0])])
    )
    assert rows_of(audit.drop("channel")) == [
        ("+05:30", date(2025, 6, 1), 3, 0, 1, 1),
        ("+05:30", date(2025, 6, 2), 2, 2, 0, 1),
        ("UTC", date(2025, 6, 1), 5, 1, 1, 1),
    ]


def test_rolling_7_day_window_excludes_call_exactly_168_hours_earlier(spark, book):
    follow_ups = {"apart": "08 09:00:00", "within": "08 08:59:59"}
    calls = [make_call(f"{loan}1", "01 09:00:00", loan_id=loan) for loan in follow_ups]
    calls += [
        make_call(f"{loan}2", start, loan_id=loan) for loan, start in follow_ups.items()
    ]
    peaks = reports.contact_frequency(spark, book(calls_raw=calls))
    assert collect_by_key(
        peaks, "loan_id", "peak_calls_7d", "peak_at", "peak_calls_day"
    ) == {
        "apart": (1, datetime(2025, 6, 1, 9), 1),
        "within": (2, datetime(2025, 6, 8, 8, 59, 59), 1),
    }


def test_counts_attempts_until_first_successful_contact(spark, book):
    calls = [
        make_call(f"L{day}", f"0{day} 09:00:00", 31 * (day > 1)) for day in (1, 2, 3)
    ]
    calls += [
        make_call(f"M{day}", f"0{day} 09:00:00", 30, loan_id="M") for day in (1, 2, 3)
    ]
    data_dir = book(loans_raw=[{"loan_id": "L"}, {"loan_id": "M"}], calls_raw=calls)
    columns = ("loans_tried", "loans_reached", "cumulative_pct")
    attempts = collect_by_key(
        reports.attempts_to_contact(spark, data_dir), "attempt_no", *columns
    )
    assert attempts == {1: (2, 0, 0), 2: (2, 1, 50), 3: (1, 0, 50)}


def test_risk_rating_is_effective_from_load_timestamp(spark, book):
    ratings = {"2025-06-01 09:00": "low", "2025-06-01 11:00": "high"}
    data_dir = book(
        crm_raw=[
            {
                "customer_id": "C",
                "risk_category": risk,
                "etl_loaded_at": parse_utc(loaded_at),
            }
            for loaded_at, risk in ratings.items()
        ],
        calls_raw=[
            make_call(time, f"01 {time}")
            for time in ("08:59:59", "10:59:59", "11:00:00")
        ],
    )
    outcomes = collect_by_key(
        reports.call_outcomes_by_risk(spark, data_dir), "call_hour", "risk_category"
    )
    assert outcomes == {8: "UNKNOWN", 10: "LOW", 11: "HIGH"}


def test_adjacent_calls_do_not_overlap(spark, book):
    calls = [
        make_call("long", "01 09:00:00", 60),
        make_call("inside", "01 09:00:10", 10),
        make_call("beyond", "01 09:00:50", 20),
        make_call("touching", "01 09:01:10", 5),
        make_call("alone", "02 09:00:00", 5),
    ]
    overlaps = reports.agent_call_overlaps(spark, book(calls_raw=calls))
    assert rows_of(overlaps) == [("A", date(2025, 6, 1), 4, 2, 95, 75)]


def test_median_delay_is_interpolated_for_even_count(spark, book):
    deliveries = {"09:00:00": "read", "09:00:02": "delivered", "09:00:05": "delivered"}
    deliveries |= {"09:30:00": "failed", "08:59:59": "pending"}
    defaults = {"channel": "sms", "sent_time": "2025-06-01 09:00:00"}
    messages = [
        defaults
        | {"message_id": time, "delivered_time": f"2025-06-01 {time}", "status": status}
        for time, status in deliveries.items()
    ]
    funnel = reports.message_funnel(spark, book(messages_raw=messages))
    assert rows_of(funnel) == [("SMS", date(2025, 6, 1), 5, 3, 1, 1, 60, 3.5)]


def test_counts_each_placeholder_once_per_message(spark, book):
    texts = {"a": "{amount} {amount} {} {a b}", "b": "{{amount}} {Due_1}"}
    messages = [
        dict(message_id=m, customer_id="C", message_text=t) for m, t in texts.items()
    ]
    unfilled = reports.unfilled_templates(spark, book(messages_raw=messages))
    assert collect_by_key(
        unfilled, "placeholder", "texts", "customers", "first_id"
    ) == {
        "{amount}": (2, 1, "a"),
        "{Due_1}": (1, 1, "b"),
    }
