"""Portfolio, payment, borrower and contact reports.

If ``lake_dir`` is set, reports also include all data loaded or copied into that lake.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.analytics import borrowers, contacts, estimates, payments, portfolio
from loanlake.clock import PERIOD_END, Clock
from loanlake.operators.silver import typed_payments
from loanlake.operators.versions import LOADED_AT
from loanlake.session import union_all
from loanlake.sources import schemas
from loanlake.sources.book import Book
from loanlake.sources.live_book import open_book


def _build_month_end_snapshots(book: Book) -> DataFrame:
    return portfolio.build_month_end_snapshots(book.loan_versions, book.clock)


def portfolio_daily_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Compute each lender's point-in-time ageing profile for every day of the period."""
    book = open_book(spark, data_dir, lake_dir)
    return portfolio.compute_daily_trend(book.loan_versions, clock)


def bucket_roll_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Compute roll rates between ageing buckets, or to closure, across consecutive month-ends."""
    book = open_book(spark, data_dir, lake_dir, clock)
    return portfolio.compute_roll_rates(_build_month_end_snapshots(book))


def bucket_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    months: int = 12,
) -> DataFrame:
    """Forecast each lender's monthly loan counts per bucket from the observed roll rates."""
    book = open_book(spark, data_dir, lake_dir, clock)
    return portfolio.forecast_loan_states(
        book.loans,
        portfolio.compute_roll_rates(_build_month_end_snapshots(book)),
        months,
    )


def vintage_curves(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Compute delinquency by loan age for each monthly disbursement cohort."""
    book = open_book(spark, data_dir, lake_dir, clock)
    return portfolio.compute_vintage_curves(_build_month_end_snapshots(book))


def monthly_collection_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Compare instalments due with collections, per month, lender and opening ageing bucket."""
    book = open_book(spark, data_dir, lake_dir, clock)
    return portfolio.compute_collection_rates(
        _build_month_end_snapshots(book), book.payments, clock.today
    )


def instalment_arrears(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """List due instalments that are not fully paid, allocating payments to the oldest first."""
    book = open_book(spark, data_dir, lake_dir, clock)
    return portfolio.compute_instalment_arrears(book.loans, clock.today)


def loan_status_history(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Build an audit trail of each loan's statuses, with their validity intervals."""
    book = open_book(spark, data_dir, lake_dir)
    return portfolio.build_status_history(book.loan_versions)


def collections_rollup(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate payment outcomes by lender, month and method, with subtotals and a grand total."""
    book = open_book(spark, data_dir, lake_dir)
    return payments.rollup(book.payments, book.loans)


def collections_restatement(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Classify post-close changes to daily collections as late, reversed, re-dated or corrected."""
    book = open_book(spark, data_dir, lake_dir)
    return payments.compute_restatements(typed_payments(book.table("payments_raw")))


def repayment_reconciliation(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Reconcile each loan's lender-reported repayments against the recorded payments."""
    book = open_book(spark, data_dir, lake_dir)
    return payments.reconcile_repayments(book.table("loans_raw"), book.payments)


def bounce_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    at_least: int = 2,
) -> DataFrame:
    """Find failed or bounced payment streaks per loan, and when they ended, as an early warning."""
    book = open_book(spark, data_dir, lake_dir)
    return payments.find_bounce_streaks(book.payments, at_least)


def double_posted_payments(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Find successful payments that duplicate an earlier transaction under another payment id."""
    book = open_book(spark, data_dir, lake_dir)
    return payments.find_duplicate_postings(book.payments)


def payment_attribution(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Attribute each successful payment to at most one agent to avoid double counting."""
    book = open_book(spark, data_dir, lake_dir)
    return payments.attribute_payments_to_calls(book.payments, book.calls)


def promises_kept(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Check each logged promise to pay against the payments of the following week."""
    book = open_book(spark, data_dir, lake_dir, clock)
    interactions = book.table("crm_interactions")
    return payments.compute_promise_outcomes(
        interactions, book.payments, book.loans, clock.today
    )


def reminder_response(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Compute the payment rate within three days of a voice reminder, by language and status."""
    book = open_book(spark, data_dir, lake_dir)
    return payments.compute_reminder_response_rates(book.reminders, book.payments)


def borrower_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    book: Book | None = None,
) -> DataFrame:
    """Return one row per borrower, with exposure, payments and contacts across all channels."""
    book = book or open_book(spark, data_dir, lake_dir, clock)
    return borrowers.build_borrower_overview(
        book.loans,
        book.payments,
        book.calls,
        book.table("crm_interactions"),
        book.messages,
        book.reminders,
        book.customers,
    )


def linked_borrowers(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Find customer groups transitively linked by shared phones or emails, with their exposure."""
    book = open_book(spark, data_dir, lake_dir, clock)
    return borrowers.find_linked_customer_groups(book.customers, book.loans)


def contact_hours_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    time_zones: Sequence[str] = ("UTC", "+05:30"),
) -> DataFrame:
    """Report outbound calls, messages and reminders before 08:00 or from 20:00, per time zone."""
    book = open_book(spark, data_dir, lake_dir)
    outbound_calls = book.calls.filter("call_direction = 'OUTBOUND'")
    outbound_contacts = contacts.union_contacts(
        outbound_calls, book.messages, book.reminders
    )
    return contacts.audit_contact_hours(outbound_contacts, time_zones)


def contact_frequency(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Compute each loan's peak weekly and daily call counts to detect excessive calling."""
    book = open_book(spark, data_dir, lake_dir)
    return contacts.compute_peak_call_counts(book.calls)


def attempts_to_contact(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Report how many call attempts it takes to first reach a borrower, per ageing bucket."""
    book = open_book(spark, data_dir, lake_dir, clock)
    return contacts.compute_contact_rates_by_attempt(book.calls, book.loans)


def call_outcomes_by_risk(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate call outcomes by hour and the customer's risk category at the time of the call."""
    book = open_book(spark, data_dir, lake_dir)
    return contacts.aggregate_call_outcomes_by_risk(book.calls, book.customer_versions)


def agent_call_overlaps(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Find days on which an agent's reported talk time is overstated because calls overlap."""
    book = open_book(spark, data_dir, lake_dir)
    return contacts.find_overlapping_calls(book.calls)


def message_funnel(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Compute the daily delivery funnel and median delivery delay for each message channel."""
    book = open_book(spark, data_dir, lake_dir)
    return contacts.build_message_funnel(book.messages)


def unfilled_templates(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Find unfilled placeholders, such as ``{amount}``, sent in messages or voice reminders."""
    book = open_book(spark, data_dir, lake_dir)
    return contacts.find_unfilled_placeholders(
        {
            "messages": book.messages.select(
                "message_id", "customer_id", "message_body"
            ),
            "tts": book.reminders.select("tts_id", "customer_id", "message_text"),
        }
    )


def approx_branch_reach(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Estimate distinct agents, loans and customers per branch, by month and overall."""
    book = open_book(spark, data_dir, lake_dir)
    return estimates.estimate_branch_reach(book.calls, book.agents)


def approx_rolling_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    days: int = 30,
) -> DataFrame:
    """Estimate distinct customers contacted in each day's rolling window, by channel and overall."""
    book = open_book(spark, data_dir, lake_dir)
    contacts_df = contacts.union_contacts(book.calls, book.messages, book.reminders)
    return estimates.estimate_rolling_reach(contacts_df, clock, days)


def approx_call_duration(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile duration of each branch's completed calls."""
    book = open_book(spark, data_dir, lake_dir)
    return estimates.estimate_call_duration_quantiles(book.calls, book.agents)


def approx_load_lag(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the bronze ingestion lag of each day's changes, against a 15-minute schedule."""
    book = open_book(spark, data_dir, lake_dir)
    return estimates.estimate_ingestion_lag(
        union_all(
            book.table(name).select(
                F.lit(name).alias("table_name"),
                F.col(schemas.ID_COLUMNS[name]).alias("id"),
                "updated_at",
                LOADED_AT,
            )
            for name in schemas.BRONZE_TABLES
        )
    )
