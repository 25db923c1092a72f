"""Loan servicing business rules as column expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlake.functions.measures import percent
from loanlake.functions.parsing import MONEY

# Minimum days past due (DPD) for each aging bucket, from least to most delinquent.
AGING_BUCKETS = {
    "CURRENT": 0,
    "1-30 DPD": 1,
    "31-60 DPD": 31,
    "61-90 DPD": 61,
    "NPA": 91,
}

# Valid loan statuses in source data.
LOAN_STATUSES = ("ACTIVE", "CLOSED", "NPA", "WRITTEN_OFF")

# Gateway aliases for each terminal payment status. Any other value is treated as pending.
PAYMENT_STATUS_ALIASES = {
    "SUCCESS": ("SUCCESS", "SUCCEEDED", "OK", "PAID"),
    "FAILED": ("FAILED", "FAIL", "ERROR"),
    "BOUNCED": ("BOUNCE", "BOUNCED", "RETURN", "NSF"),
}

EARLIEST_DISBURSEMENT = date(2010, 1, 1)
DEFAULT_TENURE_MONTHS = 12
CONVERSATION_SECONDS = 30
FIRST_CONTACT_HOUR = 8
LAST_CONTACT_HOUR = 19


def days_past_due(status: Column, due_date: Column, as_of_date: Column) -> Column:
    """Return days since the oldest unpaid instalment was due; 0 if closed, not due or undated."""
    days = F.when(~status.eqNullSafe("CLOSED"), F.datediff(as_of_date, due_date))
    return F.greatest(days, F.lit(0))


def aging_level(dpd_days: Column) -> Column:
    """Return the index of a loan's aging bucket, from 0 (current) to 4 (non-performing)."""
    return sum(
        (dpd_days >= min_dpd).cast("int")
        for min_dpd in AGING_BUCKETS.values()
        if min_dpd
    )


def aging_bucket(dpd_days: Column) -> Column:
    current_bucket, *overdue_buckets = AGING_BUCKETS
    cases = (
        F.when(dpd_days >= AGING_BUCKETS[name], name)
        for name in reversed(overdue_buckets)
    )
    return F.coalesce(*cases, F.lit(current_bucket))


def is_non_performing(status: Column, dpd_days: Column) -> Column:
    """Return whether a loan is over 90 DPD or marked NPA (broader than the NPA bucket)."""
    return (dpd_days >= AGING_BUCKETS["NPA"]) | status.eqNullSafe("NPA")


def open_balance(principal: Column, total_paid: Column) -> Column:
    """Return principal minus total paid, regardless of due date. Interest can make it negative."""
    return (principal - total_paid).cast(MONEY)


def payment_status(gateway_status: Column) -> Column:
    """Normalize a gateway status code to SUCCESS, FAILED, BOUNCED or PENDING."""
    cases = [
        F.when(gateway_status.isin(*aliases), canonical_status)
        for canonical_status, aliases in PAYMENT_STATUS_ALIASES.items()
    ]
    return F.coalesce(*cases, F.lit("PENDING"))


def is_missed(status: Column) -> Column:
    """Return whether a payment attempt failed or bounced."""
    return status.isin("FAILED", "BOUNCED")


def is_partial_payment(amount: Column, instalment: Column) -> Column:
    return (instalment > 0) & (amount < instalment)


def instalment_coverage(amount: Column, instalment: Column) -> Column:
    """Return a payment as an uncapped percentage of the instalment, or 0 if there is none."""
    return F.when(instalment > 0, percent(amount, instalment)).otherwise(0.0)


def is_conversation(
    status: Column, seconds: Column, threshold: int = CONVERSATION_SECONDS
) -> Column:
    """Return whether a call was answered and lasted long enough to count as borrower contact."""
    return status.eqNullSafe("COMPLETED") & (seconds > threshold)


def is_contact_hour(
    hour: Column,
    first_hour: int = FIRST_CONTACT_HOUR,
    last_hour: int = LAST_CONTACT_HOUR,
) -> Column:
    """Return whether ``hour`` is within permitted contact hours (default 08:00:00 to 19:59:59)."""
    return hour.between(first_hour, last_hour)
