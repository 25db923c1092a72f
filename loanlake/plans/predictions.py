"""Model training and scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.analytics.portfolio import (
    build_month_end_snapshots,
    get_loans_with_instalments_due,
)
from loanlake.clock import PERIOD_END, Clock, month_start
from loanlake.models import risks, segments, targets, topics
from loanlake.operators.marts import select_branch_call_days, build_branch_history
from loanlake.plans.publishing import publish_branch_summary
from loanlake.scratch import materialize
from loanlake.sources.live_book import open_book, open_lake


def delinquency_model(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Predict the probability that each active loan rolls to a worse ageing bucket this month."""
    book = open_book(spark, data_dir, lake_dir, clock)
    month_end_book = book.as_known_on(clock.previous_month_end)
    snapshots = build_month_end_snapshots(book.loan_versions, clock)
    month = month_start(clock.today)
    return risks.score_delinquency(
        snapshots, month_end_book.payments, month_end_book.customers, month
    )


def call_success_model(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Predict the probability that each of this month's outbound calls reaches the borrower."""
    book = open_book(spark, data_dir, lake_dir, clock)
    month_end_book = book.as_known_on(clock.previous_month_end)
    return risks.score_call_success(
        book.calls, month_end_book.customers, month_start(clock.today)
    )


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Predict the probability that each of this month's payment attempts fails or bounces."""
    book = open_book(spark, data_dir, lake_dir, clock)
    month_end_book = book.as_known_on(clock.previous_month_end)
    snapshots = build_month_end_snapshots(
        month_end_book.loan_versions, month_end_book.clock
    )
    month = month_start(clock.today)
    return risks.score_payment_failure(
        book.payments, snapshots, month_end_book.customers, month
    )


def borrower_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    count: int = 5,
) -> DataFrame:
    """Cluster borrowers by behaviour, so that each segment can have its own collection strategy."""
    book = open_book(spark, data_dir, lake_dir, clock)
    return segments.with_segments(
        segments.build_behaviour_features(book.loans, book.payments, book.calls), count
    )


def transcript_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    max_topics: int = 16,
) -> DataFrame:
    """Extract transcript topics, such as promises to pay or hardship, and tag every call."""
    book = open_book(spark, data_dir, lake_dir)
    return topics.tag_topics(book.calls, max_topics)


def branch_collection_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Predict each branch's daily collection targets for the month to date.

    Targets are stored by date. They are added to the branch summary by this job and whenever one
    of its dates is republished.
    """
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    month = month_start(clock.today)
    today = clock.today
    call_days = materialize(
        select_branch_call_days(book.calls, book.agents, today), "calls"
    )
    due_loans = get_loans_with_instalments_due(
        build_month_end_snapshots(book.loan_versions, clock), today
    )
    daily_targets = targets.predict_daily_targets(
        build_branch_history(call_days, book.loans, book.payments, clock),
        targets.aggregate_instalments_due(due_loans, call_days),
        month,
    )
    days = [day for day in clock.period_days if day >= month]
    lake.branch_targets.replace_dates(daily_targets, days)
    stored_dates = lake.branch_summary.dates()
    if refresh_dates := [day for day in days if day.isoformat() in stored_dates]:
        publish_branch_summary(
            lake, lake.branch_summary.only(refresh_dates).read(), refresh_dates
        )
    return lake.branch_targets.only(days).read()
