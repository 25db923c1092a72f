"""Edge case tests for the portfolio reports, with manually calculated expected values."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from loanlake.plans import reports
from tests.books import parse_utc
from tests.compare import collect_by_key, rows_of

MAY_END = date(2025, 5, 31)
JUNE_END = date(2025, 6, 30)


def make_loan_version(loan_id: str, loaded: str, **overrides: str | None) -> dict:
    return {
        "loan_id": loan_id,
        "principal_amount": "100",
        "etl_loaded_at": parse_utc(loaded),
        **overrides,
    }


@pytest.fixture
def three_loans(book) -> str:
    """Create three loans that are 30 days past due at the end of May.

    Loan "a" rolls to the next bucket, "b" closes in June and "c" closes after the June cutoff.
    """
    terms = {
        "due_date": "2025-05-01",
        "emi_amount": "10",
        "disbursement_date": "2025-03-31",
    }
    return book(
        loans_raw=[
            *(
                make_loan_version(loan_id, "2025-05-31 23:59:59", **terms)
                for loan_id in "abc"
            ),
            make_loan_version(
                "b", "2025-06-30 23:59:59", loan_status="closed", **terms
            ),
            make_loan_version("c", "2025-07-01", loan_status="closed", **terms),
        ],
        payments_raw=[
            dict(
                payment_id=day,
                loan_id=loan_id,
                amount=amount,
                payment_date=day,
                status=status,
            )
            for loan_id, amount, day, status in [
                ("a", "10", "2025-06-01", "ok"),
                ("b", "9.99", "2025-06-30", "ok"),
                ("c", "10", "2025-05-31", "ok"),
                ("c", "10", "2025-06-15", "nsf"),
            ]
        ],
    )


def test_daily_trend_uses_point_in_time_loan_versions(spark, book):
    loans = [
        make_loan_version("L", "2025-06-27 23:59:59", due_date="2025-03-30"),
        make_loan_version("L", "2025-06-30", due_date="2025-06-30"),
    ]
    trend_df = reports.portfolio_daily_trend(spark, book(loans_raw=loans))
    assert collect_by_key(
        trend_df, "snapshot_date", "loan_aging_bucket", "npa_amount"
    ) == {
        date(2025, 6, 27): ("61-90 DPD", 0),
        date(2025, 6, 28): ("61-90 DPD", 0),
        date(2025, 6, 29): ("NPA", 100),
        JUNE_END: ("CURRENT", 0),
    }


def test_roll_rates_use_inclusive_month_end_cutoff(spark, three_loans):
    rates_df = reports.bucket_roll_rates(spark, three_loans)
    assert collect_by_key(
        rates_df, "to_state", "from_date", "from_state", "loans", "roll_rate_pct"
    ) == {
        "31-60 DPD": (MAY_END, "1-30 DPD", 2, 200 / 3),
        "CLOSED": (MAY_END, "1-30 DPD", 1, 100 / 3),
    }


def test_forecast_applies_roll_rates_and_carries_forward_unobserved_states(spark, book):
    loans = [
        make_loan_version("a", "2025-05-31"),
        make_loan_version("b", "2025-05-31", due_date="2025-06-29"),
    ]
    forecast_df = reports.bucket_forecast(spark, book(loans_raw=loans), months=2)
    projected_counts = {row[1:3]: row[3] for row in rows_of(forecast_df) if row[3]}
    assert projected_counts == {
        **{
            (months_ahead, "CURRENT"): count
            for months_ahead, count in enumerate([1, 0.5, 0.25])
        },
        **{
            (months_ahead, "1-30 DPD"): count
            for months_ahead, count in enumerate([1, 1.5, 1.75])
        },
    }


def test_vintage_curves_count_only_loans_over_30_dpd(spark, three_loans):
    curves_df = reports.vintage_curves(spark, three_loans)
    assert collect_by_key(
        curves_df, "snapshot_date", "cohort_month", "months_on_book", "loans_over_30"
    ) == {
        MAY_END: (date(2025, 3, 1), 2, 0),
        JUNE_END: (date(2025, 3, 1), 3, 2),
    }


def test_collection_rate_counts_only_successful_payments_in_month(spark, three_loans):
    rates_df = reports.monthly_collection_rate(spark, three_loans)
    columns = ("loans_due", "amount_due", "amount_collected", "loans_paid_in_full")
    [(month, metrics)] = collect_by_key(rates_df, "report_month", *columns).items()
    assert (month, *map(float, metrics)) == (date(2025, 6, 1), 3, 30, 19.99, 1)


def test_month_end_loan_instalments_are_due_on_last_day_of_month(spark, book):
    terms = {"disbursement_date": "2025-01-31", "emi_amount": "10"}
    loans = [
        make_loan_version("L", "2025-06-01", total_paid="25", **terms),
        make_loan_version("short", "2025-06-01", tenure_months="1", **terms),
        make_loan_version("closed", "2025-06-01", loan_status="closed", **terms),
    ]
    assert rows_of(reports.instalment_arrears(spark, book(loans_raw=loans))) == [
        ("L", 3, date(2025, 4, 30), 5, 61),
        ("L", 4, MAY_END, 10, 30),
        ("L", 5, JUNE_END, 10, 0),
        ("short", 1, date(2025, 2, 28), 10, 122),
    ]


def test_status_history_starts_new_period_when_status_recurs(spark, book):
    statuses = ["active", " ACTIVE", "npa", "active"]
    loans = [
        make_loan_version("L", f"2025-06-0{day}", loan_status=status)
        for day, status in enumerate(statuses, 1)
    ]
    history_df = reports.loan_status_history(spark, book(loans_raw=loans * 2))
    assert collect_by_key(
        history_df, "period_no", "loan_status", "valid_to", "versions"
    ) == {
        1: ("ACTIVE", datetime(2025, 6, 3), 2),
        2: ("NPA", datetime(2025, 6, 4), 1),
        3: ("ACTIVE", None, 1),
    }


def test_reconciliation_counts_repayments_after_first_statement_through_last(
    spark, book
):
    closing_totals = {"match": "30", "unsupported": "30.01", "unbooked": "29.99"}
    loans = [
        make_loan_version(loan_id, "2025-06-01", total_paid="10")
        for loan_id in closing_totals
    ]
    loans += [
        make_loan_version(loan_id, "2025-06-10", total_paid=paid)
        for loan_id, paid in closing_totals.items()
    ]
    loans += [
        make_loan_version(loan_id, "2025-06-20", total_paid="n/a")
        for loan_id in ("match", "no_statement")
    ]
    payments = [
        dict(
            payment_id=f"{loan_id}{day}",
            loan_id=loan_id,
            amount=amount,
            payment_date=day,
            status="ok",
        )
        for loan_id in [*closing_totals, "no_statement"]
        for day, amount in {
            "2025-06-01": "1",
            "2025-06-10": "20",
            "2025-06-11": "300",
        }.items()
    ]
    result_df = reports.repayment_reconciliation(
        spark, book(loans_raw=loans, payments_raw=payments)
    )
    assert collect_by_key(
        result_df, "loan_id", "verdict", "received_amount", "later_amount"
    ) == {
        **{loan_id: (loan_id, 20, 300) for loan_id in closing_totals},
        "no_statement": ("no_statement", None, None),
    }
