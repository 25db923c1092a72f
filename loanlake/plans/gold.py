"""Build, backfill and export the dashboard marts.

By convention, the marts count a payment as collected regardless of its status. Pass
``payment_statuses=["SUCCESS"]`` to count only successful payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.clock import PERIOD_END, Clock
from loanlake.operators import marts
from loanlake.operators.marts import ENTITY_GRAIN, PAIR_GRAIN, Grain
from loanlake.plans.publishing import (
    FactTables,
    export_branch_summary,
    count_mart_rows,
    publish_branch_summary,
    write_marts,
)
from loanlake.scratch import materialize
from loanlake.sources import schemas
from loanlake.sources.book import Book
from loanlake.sources.lake import Lake
from loanlake.sources.live_book import open_book, open_lake
from loanlake.sources.tables import Table


def _overwrite_and_read(table: Table, df: DataFrame) -> DataFrame:
    table.replace(df)
    return table.read()


def _filter_payments_by_status(book: Book, statuses: Sequence[str] | None) -> DataFrame:
    if statuses is None:
        return book.payments
    return book.payments.filter(F.col("payment_status").isin(list(statuses)))


def _build_branch_summary(
    book: Book, payments: DataFrame, grain: Grain = ENTITY_GRAIN
) -> DataFrame:
    today = book.clock.today
    totals = marts.aggregate_branch_totals(
        book.calls, book.loans, payments, book.agents, today, grain
    )
    return marts.branch_summary(totals, today)


def lender_portfolio_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    payment_statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Write portfolio size, NPA exposure and today's collections per lender and aging bucket."""
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    totals = marts.aggregate_portfolio(
        book.loans, _filter_payments_by_status(book, payment_statuses), clock.today
    )
    return _overwrite_and_read(lake.portfolio, marts.portfolio(totals))


def lender_portfolio_all_time(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Write the lender mart with lifetime collections, both total and successful only."""
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    totals = marts.aggregate_lifetime_portfolio(book.loans, book.payments, clock.today)
    table = lake.table("gold/lender_portfolio_all_time", schemas.LIFETIME_PORTFOLIO)
    return _overwrite_and_read(table, marts.portfolio(totals))


def agent_assigned_loans(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Write each agent's loans, with the last call and whether a follow-up is due."""
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    worklist = marts.worklist(
        book.loans, book.calls, book.agents, clock, book.customers
    )
    return _overwrite_and_read(lake.worklist, worklist)


def agent_loans_by_borrower(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Write the worklist for call systems that record a customer id but no loan id."""
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    table = lake.table(
        "gold/agent_loans_by_borrower", schemas.WORKLIST, ["agent_id", "loan_id"]
    )
    return _overwrite_and_read(
        table, marts.build_worklist_by_borrower(book.loans, book.calls, clock)
    )


def manager_branch_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    payment_statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Write today's calls, collections and pending follow-ups per branch, keeping other dates."""
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    summary = _build_branch_summary(
        book, _filter_payments_by_status(book, payment_statuses)
    )
    publish_branch_summary(lake, summary, [clock.today])
    return lake.branch_summary.only([clock.today]).read()


def branch_summary_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Backfill the branch summary for past days of the reporting period, including inactive days.

    Returns daily metrics through today. Writing today's rows is left to the daily job.
    """
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    call_days = materialize(
        marts.select_branch_call_days(book.calls, book.agents, clock.today), "calls"
    )
    history = materialize(
        marts.build_branch_history(call_days, book.loans, book.payments, clock), "days"
    )
    backfill = marts.history_to_summary(
        history.filter(F.col("report_date") < clock.today)
    )
    publish_branch_summary(lake, backfill, clock.period_days[:-1])
    return history.drop("avg_call_duration")


def hr_agent_performance_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    payment_statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Write each agent's daily calls, completion rate, talk time, collections and closed loans."""
    book, lake = open_lake(spark, data_dir, lake_dir)
    totals = marts.aggregate_scorecard_totals(
        book.calls, _filter_payments_by_status(book, payment_statuses), book.loans
    )
    return _overwrite_and_read(lake.scorecard, marts.scorecard(totals))


def lender_portfolio_summary_joined(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Return the lender mart with legacy join fan-out, counting a loan once per payment."""
    book = open_book(spark, data_dir, lake_dir, clock)
    totals = marts.aggregate_lifetime_portfolio(
        book.loans, book.payments, clock.today, PAIR_GRAIN
    )
    mart = marts.portfolio(totals).drop("total_collected_success")
    return mart.select(*mart.drop("total_collected").columns, "total_collected")


def manager_branch_summary_joined(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Return the branch mart with legacy join fan-out, counting every call-payment pair."""
    book = open_book(spark, data_dir, lake_dir, clock)
    return _build_branch_summary(book, book.payments, PAIR_GRAIN)


def hr_agent_performance_daily_joined(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Return the daily scorecard with legacy join fan-out, counting every call-payment pair."""
    book = open_book(spark, data_dir, lake_dir)
    totals = marts.aggregate_scorecard_totals(
        book.calls, book.payments, book.loans, PAIR_GRAIN
    )
    return marts.scorecard(totals)


def gold_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    stored_silver: bool = False,
) -> DataFrame:
    """Rebuild all four marts if silver passes its quality gate, and return their row counts.

    If the gate fails, nothing is written and the dashboards keep their last valid marts. Silver is
    derived from bronze, or read from the lake if ``stored_silver`` is set.
    """
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    facts = FactTables.stored(lake) if stored_silver else FactTables.cleaned(book)
    gate_passed = facts.pass_gate()
    if gate_passed:
        write_marts(lake, facts, book)
    counts = count_mart_rows(lake, if_missing=0)
    return counts.select("mart", F.lit(gate_passed).alias("gate_passed"), "row_count")


def gold_row_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Return each mart's row count as a health check, or null if it was never built.

    If ``lake_dir`` is not set, the marts are built first.
    """
    lake = Lake(spark, lake_dir)
    if not lake_dir:
        book = Book(spark, data_dir, clock)
        write_marts(lake, FactTables.cleaned(book), book)
    return count_mart_rows(lake, if_missing=None)


def gold_json_export(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Export every stored date of the branch summary as JSON and return the exported rows.

    If today's summary isn't stored yet, it is derived from bronze.
    """
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    summary = lake.branch_summary.read()
    if clock.today.isoformat() not in lake.branch_summary.dates():
        targets = lake.branch_targets.only([clock.today]).read()
        today_summary = marts.with_targets(
            _build_branch_summary(book, book.payments), targets
        )
        summary = summary.unionByName(today_summary)
    export_branch_summary(lake, summary)
    return lake.branch_export.read()
