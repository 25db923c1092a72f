"""Shared steps for building silver tables and dashboard marts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.clock import EPOCH, Clock
from loanlake.operators import marts
from loanlake.operators.joins import having_keys, join_lookup
from loanlake.operators.silver import (
    typed_calls,
    typed_payments,
    with_attempt_numbers,
    with_instalments,
)
from loanlake.operators.silver_updates import get_changed_loans, with_refreshed_at
from loanlake.operators.versions import get_latest_versions
from loanlake.quality import audits
from loanlake.scratch import materialize
from loanlake.session import run_concurrently, union_all
from loanlake.sources import feeds
from loanlake.sources.book import Book
from loanlake.sources.changes import CHANGE_SOURCES, stored_position
from loanlake.sources.feeds import Feed
from loanlake.sources.lake import BRONZE_ROUTES, POLLED, Lake
from loanlake.sources.landing import get_pending_bronze_loads
from loanlake.sources.tables import KeyedTable


def _build_silver_payments(book: Book, loans: DataFrame | None = None) -> DataFrame:
    return with_instalments(book.payments, book.loans if loans is None else loans)


# Maps each silver table to the function that builds it from bronze.
SILVER_BUILDERS: dict[str, Callable[..., DataFrame]] = {
    "silver_loans": lambda book: book.loans,
    "silver_payments": _build_silver_payments,
    "silver_calls": lambda book: with_attempt_numbers(book.calls),
    "silver_messages": lambda book: book.messages,
}

# The silver columns that the marts read.
LOAN_FACT_COLUMNS = (
    "loan_id",
    "borrower_id",
    "lender_id",
    "loan_status",
    "principal_amount",
    "total_paid",
    "dpd_days",
    "loan_aging_bucket",
    "npa_flag",
    "overdue_amount",
)
PAYMENT_FACT_COLUMNS = ("payment_id", "loan_id", "payment_date", "amount")
CALL_FACT_COLUMNS = (
    "call_id",
    "loan_id",
    "agent_id",
    "call_start_time",
    "call_date",
    "call_duration_sec",
    "call_status",
    "call_success_flag",
)


@dataclass(frozen=True)
class FactTables:
    """The three silver tables that feed the marts, in a form that is cheap to read repeatedly."""

    loans: DataFrame
    payments: DataFrame
    calls: DataFrame

    @classmethod
    def stored(cls, lake: Lake) -> FactTables:
        """Read silver. A missing table raises ``FileNotFoundError`` to avoid emptying the marts."""
        tables = (lake.silver_loans, lake.silver_payments, lake.silver_calls)
        return cls(*(table.read_existing() for table in tables))

    @classmethod
    def cleaned(cls, book: Book) -> FactTables:
        """Clean bronze once for all marts, materializing only the columns that they read."""
        projections = {
            "loans": book.loans.select(*LOAN_FACT_COLUMNS),
            "payments": book.payments.select(*PAYMENT_FACT_COLUMNS),
            "calls": book.calls.select(*CALL_FACT_COLUMNS),
        }
        tasks = [partial(materialize, df, name) for name, df in projections.items()]
        return cls(*run_concurrently(book.spark, tasks))

    @classmethod
    def current(cls, book: Book, lake: Lake) -> FactTables:
        """Return the stored loans, and all payments and calls, including those not yet in silver.

        For an incrementally refreshed silver table, only the unmerged changes are cleaned. No
        table or cursor is written, so the refresh can run concurrently.
        """
        tasks = [
            partial(
                _read_current_rows,
                book,
                lake,
                feeds.PAYMENTS,
                typed_payments,
                PAYMENT_FACT_COLUMNS,
            ),
            partial(
                _read_current_rows,
                book,
                lake,
                feeds.CALLS,
                typed_calls,
                CALL_FACT_COLUMNS,
            ),
        ]
        return cls(lake.silver_loans.read(), *run_concurrently(book.spark, tasks))

    def pass_gate(self) -> bool:
        """Return whether all three tables are non-empty and have no blank or duplicate ids."""
        report = audits.evaluate_quality_gate(
            {
                "silver_loans": (self.loans, "loan_id"),
                "silver_payments": (self.payments, "payment_id"),
                "silver_calls": (self.calls, "call_id"),
            }
        )
        return all(row["passed"] for row in report.collect())


def _read_current_rows(
    book: Book,
    lake: Lake,
    feed: Feed,
    typed: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
) -> DataFrame:
    table = lake.silver[f"silver_{feed.source}"]
    polled_table = lake.bronze(feed.table, POLLED)
    unmerged_commits, _ = table.not_yet_taken(polled_table, POLLED)
    if not table.exists or unmerged_commits == polled_table.commits():
        return materialize(
            typed(book.current(feed.table)).select(*columns), feed.source
        )

    versions = typed(_read_unmerged_versions(book, lake, feed, table))
    existing_df = table.read(partial(having_keys, keys=versions.select(feed.key)))
    latest_df = get_latest_versions(union_all([existing_df, versions]), feed.key)
    changed_df = materialize(latest_df.select(*columns), f"changed-{feed.source}")
    unchanged_df = join_lookup(
        table.read(),
        changed_df.select(feed.key),
        feed.key,
        "left_anti",
        match_nulls=True,
    )
    return unchanged_df.select(*columns).union(changed_df)


def _read_unmerged_versions(
    book: Book, lake: Lake, feed: Feed, table: KeyedTable
) -> DataFrame:
    """Read raw rows not yet in silver, upstream stages first so that no in-flight row is missed."""
    [source] = (source for source in CHANGE_SOURCES if source.table == feed.table)
    is_pending = F.col("updated_at") > stored_position(lake, source, EPOCH).cursor
    pending_dfs, _ = get_pending_bronze_loads(book, lake, feed)
    pending_dfs.append(
        Book(book.spark, book.data_dir).table(feed.table).filter(is_pending)
    )
    for route in BRONZE_ROUTES:
        bronze = lake.bronze(feed.table, route)
        commits, _ = table.not_yet_taken(bronze, route)
        pending_dfs.append(bronze.rows_of(commits))
    return union_all(pending_dfs)


def replace_silver(table: KeyedTable, df: DataFrame, clock: Clock) -> None:
    """Overwrite a silver table, range-partitioned by its sort columns to enable file skipping."""
    is_range_partitioned = "contact_attempt_seq" in df.columns
    partitioned_df = (
        df
        if is_range_partitioned
        else df.repartitionByRange(*map(F.asc_nulls_last, table.order))
    )
    table.replace(with_refreshed_at(partitioned_df, clock))


def rebuild_silver(lake: Lake, book: Book, name: str, **built: DataFrame) -> DataFrame:
    """Rebuild a silver table and return it without the ``refreshed_at`` column.

    For payments, pass prebuilt silver ``loans`` to avoid cleaning them again.
    """
    table = lake.silver[name]
    replace_silver(table, SILVER_BUILDERS[name](book, **built), book.clock)
    return table.read().drop("refreshed_at")


def merge_silver_loans(
    lake: Lake,
    existing_df: DataFrame,
    versions: DataFrame,
    clock: Clock,
    tag: str | None,
    writer: str,
) -> None:
    """Upsert newer loan versions into silver. ``tag`` must be set if there are any.

    Only the first merge of each day scans all stored loans, to update their ageing.
    """
    table = lake.silver_loans
    ageing_tag = f"aged-{clock.today}"
    loans_to_age = None if (table.last_tag or "").endswith(ageing_tag) else table.read()
    if tag or loans_to_age is not None:
        changed_df = get_changed_loans(existing_df, versions, clock.today, loans_to_age)
        table.merge(
            with_refreshed_at(changed_df, clock),
            f"{writer}+{tag or uuid.uuid4().hex}+{ageing_tag}",
        )


def publish_branch_summary(
    lake: Lake, summary: DataFrame, dates: Sequence[date], tag: str | None = None
) -> None:
    """Overwrite the given dates of the branch summary, adding any targets stored for them."""
    if lake.branch_targets.exists:
        summary = marts.with_targets(summary, lake.branch_targets.only(dates).read())
    lake.branch_summary.replace_dates(summary, dates, tag)


def write_marts(lake: Lake, facts: FactTables, book: Book) -> None:
    """Overwrite the four marts concurrently. The branch summary keeps its earlier dates."""
    loans = facts.loans
    payments = facts.payments
    calls = facts.calls
    agents = book.agents
    clock = book.clock
    today = book.clock.today

    def write_portfolio() -> None:
        lake.portfolio.replace(
            marts.portfolio(marts.aggregate_portfolio(loans, payments, today))
        )

    def write_worklist() -> None:
        lake.worklist.replace(
            marts.worklist(loans, calls, agents, clock, book.customers)
        )

    def write_branch_summary() -> None:
        totals = marts.aggregate_branch_totals(calls, loans, payments, agents, today)
        publish_branch_summary(lake, marts.branch_summary(totals, today), [today])

    def write_scorecard() -> None:
        lake.scorecard.replace(
            marts.scorecard(marts.aggregate_scorecard_totals(calls, payments, loans))
        )

    run_concurrently(
        lake.spark,
        [write_scorecard, write_branch_summary, write_worklist, write_portfolio],
    )


def export_branch_summary(lake: Lake, summary: DataFrame) -> None:
    iso_date = F.date_format("report_date", "yyyy-MM-dd")
    lake.branch_export.replace(summary.withColumn("report_date", iso_date))


def count_mart_rows(lake: Lake, if_missing: int | None) -> DataFrame:
    return union_all(
        table.read().agg(
            F.lit(name).alias("mart"),
            F.when(F.lit(table.exists), F.count("*"))
            .otherwise(if_missing)
            .alias("row_count"),
        )
        for name, table in lake.marts.items()
    )
