"""End-to-end pipelines that chain several jobs on the same lake."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.clock import PERIOD_END, Clock
from loanlake.functions.measures import MONEY_TOTAL, sum_money, sum_or_zero
from loanlake.operators import dashboards
from loanlake.plans import gold, maintenance, quality, reports
from loanlake.plans.publishing import (
    FactTables,
    export_branch_summary,
    rebuild_silver,
    write_marts,
)
from loanlake.session import run_concurrently, create_local_df, union_all
from loanlake.sources import schemas
from loanlake.sources.book import Book
from loanlake.sources.changes import CHANGE_SOURCES, open_copies
from loanlake.sources.compacted_book import CompactedBook
from loanlake.sources.feeds import FEEDS
from loanlake.sources.lake import Lake
from loanlake.sources.landing import copy_to_bronze, load_feeds
from loanlake.sources.live_book import open_book, open_lake

# Mart name -> (grouping key, count column to sum, amount column to sum).
CONTROL_TOTALS = {
    "lender_portfolio_summary": (
        "lender_id",
        "total_loans_count",
        "total_collected_today",
    ),
    "agent_assigned_loans": ("agent_id", "calls_today", "overdue_amount"),
    "manager_branch_summary": ("branch_id", "total_calls_made", "collection_today"),
    "hr_agent_performance_daily": ("agent_id", "total_calls", "amount_collected"),
}
# Report name -> items totaled by the post-load audit.
AUDIT_ITEMS = {
    "check_foreign_key": [
        f"{t}.{key}" for t, keys in quality.FOREIGN_KEYS.items() for key in keys
    ],
    "load_reconciliation": [feed.source for feed in FEEDS],
    "check_extract_contract": [source.name for source in CHANGE_SOURCES],
    "bronze_compaction": schemas.BRONZE_TABLES,
    "borrower_overview": [
        "loans",
        "overdue_amount",
        "amount_paid",
        "calls",
        "interactions",
        "messages",
        "reminders",
    ],
}


def _load_to_bronze(book: Book, lake: Lake, inbox_dir: str | None) -> None:
    load_feeds(book, lake, inbox_dir, FEEDS)
    bronze_feeds = [feed for feed in FEEDS if feed.table in schemas.BRONZE_TABLES]
    run_concurrently(
        book.spark, [partial(copy_to_bronze, book, lake, feed) for feed in bronze_feeds]
    )


def _rebuild_all_silver(book: Book, lake: Lake) -> None:
    rebuild = partial(rebuild_silver, lake, book)

    def rebuild_loans_and_payments() -> None:
        loans = rebuild("silver_loans")
        rebuild("silver_payments", loans=loans)

    independent_tasks = [
        partial(rebuild, name) for name in ("silver_calls", "silver_messages")
    ]
    run_concurrently(book.spark, [rebuild_loans_and_payments, *independent_tasks])


def _compute_control_totals(lake: Lake) -> DataFrame:
    return union_all(
        lake.marts[mart]
        .read()
        .groupBy(F.lit(mart).alias("mart"), F.col(owner_column).alias("owner_id"))
        .agg(
            F.count("*").alias("mart_rows"),
            sum_or_zero(count_column).alias("total_count"),
            sum_money(amount_column).alias("total_amount"),
        )
        for mart, (owner_column, count_column, amount_column) in CONTROL_TOTALS.items()
    )


def feeds_to_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    inbox_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Process pending files through landing, bronze and silver into the four marts.

    The job is idempotent and resumable: completed loads and bronze appends are skipped, and silver
    and gold are overwritten. Returns control totals for the stored marts.
    """
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    _load_to_bronze(book, lake, inbox_dir)

    book = open_book(spark, data_dir, lake.root, clock)
    _rebuild_all_silver(book, lake)
    write_marts(lake, FactTables.stored(lake), book)
    return _compute_control_totals(lake)


def _build_audit_reports(
    data_dir: str, lake: Lake, clock: Clock
) -> dict[str, DataFrame]:
    """Build the five audit reports for the current state of the lake.

    Compaction runs first, so reports on current rows can read the latest versions it writes.
    Reconciliation reuses its comparison of the replicated changes against the input.
    """

    def run_report(job: Callable[..., DataFrame], **options: Book) -> DataFrame:
        return job(lake.spark, data_dir, lake_dir=lake.root, **options)

    live_book = open_book(lake.spark, data_dir, lake.root)
    compaction_report = run_report(maintenance.bronze_compaction, book=live_book)
    compacted_book = CompactedBook(lake.spark, data_dir, clock, lake=lake)
    return {
        "check_foreign_key": run_report(quality.check_foreign_key, book=compacted_book),
        "load_reconciliation": run_report(quality.load_reconciliation, book=live_book),
        "check_extract_contract": run_report(quality.check_extract_contract),
        "bronze_compaction": compaction_report,
        "borrower_overview": run_report(reports.borrower_overview, book=compacted_book),
    }


def _compute_audit_totals(full: Mapping[str, DataFrame]) -> DataFrame:
    def select_items(
        report: str, item_column: Column | str, value_column: str
    ) -> DataFrame:
        return full[report].select(
            F.lit(report), item_column, F.col(value_column).cast(MONEY_TOTAL)
        )

    measures = AUDIT_ITEMS["borrower_overview"]
    borrower_totals = full["borrower_overview"].agg(
        *(sum_money(name).alias(name) for name in measures)
    )
    full = {
        **full,
        "borrower_overview": borrower_totals.unpivot([], measures, "item", "value"),
    }
    default_rows = [
        (report, item, 0) for report, names in AUDIT_ITEMS.items() for item in names
    ]
    item_dfs = [
        create_local_df(
            borrower_totals.sparkSession,
            default_rows,
            "report string, item string, value int",
        ),
        select_items(
            "check_foreign_key",
            F.concat_ws(".", "table_name", "column_name"),
            "orphan_rows",
        ),
        select_items("load_reconciliation", "source", "times_logged"),
        select_items("check_extract_contract", "source", "pending_rows"),
        select_items("bronze_compaction", "table_name", "rows_kept"),
        select_items("borrower_overview", "item", "value"),
    ]
    item_values = union_all(df.toDF("report", "item", "value") for df in item_dfs)
    return item_values.groupBy("report", "item").agg(sum_money("value").alias("value"))


def post_load_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    inbox_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Load pending files, replicate all changes, and return pre- and post-load audit totals.

    The five audit reports read the live tables, and the full post-load reports are written under
    ``audits``. Resuming an interrupted run preserves its original pre-load totals.
    """
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    schema = f"report string, item string, value {MONEY_TOTAL}"
    before, after = (
        lake.table(f"audits/totals_{phase}", schema) for phase in ("before", "after")
    )
    run_id = f"audit-{len(after.commits())}"

    def save_report(name: str, df: DataFrame) -> DataFrame:
        table = lake.table(f"audits/{name}", df.schema)
        table.replace(df, run_id)
        return table.read()

    if not before.has(run_id):
        before.replace(
            _compute_audit_totals(_build_audit_reports(data_dir, lake, clock)), run_id
        )
    _load_to_bronze(book, lake, inbox_dir)
    replicators = open_copies(book, lake, None, CHANGE_SOURCES)
    run_concurrently(
        spark, [partial(replicator.copy_all, clock) for replicator in replicators]
    )
    audits = _build_audit_reports(data_dir, lake, clock)
    saved_reports = run_concurrently(
        spark, [partial(save_report, name, df) for name, df in audits.items()]
    )
    after.replace(_compute_audit_totals(dict(zip(audits, saved_reports))), run_id)

    comparison = before.read().join(after.read(), ["report", "item"])
    return comparison.toDF("report", "item", "value_before", "value_after")


def branch_history_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    extra_branch_ids: Sequence[str] = (),
) -> DataFrame:
    """Backfill and refresh the branch summary, export all dates, and return daily KPIs.

    The result covers all known branches and any ``extra_branch_ids`` for each day of the
    reporting period, joined with the exported row count and collections for that branch and day.
    """
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    for job in (gold.branch_summary_backfill, gold.manager_branch_summary):
        job(spark, data_dir, lake_dir=lake.root, clock=clock)
    summary = lake.branch_summary.read()
    export_branch_summary(lake, summary)

    export_totals = (
        lake.branch_export.read()
        .groupBy("branch_id", F.to_date("report_date").alias("report_date"))
        .agg(
            F.count("*").alias("exported_rows"),
            sum_money("collection_today").alias("exported_collection"),
        )
    )
    branches = dashboards.resolve_requested_branches(
        book.agents, extra_branch_ids, all_known=True
    )
    return (
        dashboards.build_branch_kpis(summary, branches, clock.period_start, clock.today)
        .drop("collection_target", "target_pct")
        .join(export_totals, ["branch_id", "report_date"], "left")
        .fillna(0)
    )
