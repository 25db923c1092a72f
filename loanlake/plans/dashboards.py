"""The lender, agent, branch and HR dashboards.

Each job returns results for all entities unless filtered by id. If ``lake_dir`` is set, it reads
the tables stored there; otherwise it computes its inputs from bronze.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.clock import PERIOD_END, Clock
from loanlake.operators import dashboards, marts
from loanlake.scratch import materialize
from loanlake.sources.book import Book
from loanlake.sources.lake import Lake


def _apply_filters(df: DataFrame, **filters: object) -> DataFrame:
    """Apply equality filters, skipping ``None``. Values are treated as literals, never as SQL."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(F.col(column) == F.lit(value))
    return df


def _build_lender_overview(
    book: Book, lake_dir: str | None, lender_id: str | None
) -> DataFrame:
    if lake_dir:
        portfolio = Lake(book.spark, lake_dir).portfolio.read_existing()
    else:
        portfolio = marts.portfolio(marts.aggregate_exposure(book.loans))
    return dashboards.build_lender_overview(
        _apply_filters(portfolio, lender_id=lender_id)
    )


def _build_worklist(book: Book, lake_dir: str | None) -> DataFrame:
    if lake_dir:
        return Lake(book.spark, lake_dir).worklist.read_existing()
    return marts.worklist(
        book.loans, book.calls, book.agents, book.clock, book.customers
    )


def _build_scorecard(book: Book, lake_dir: str | None) -> DataFrame:
    if lake_dir:
        return Lake(book.spark, lake_dir).scorecard.read_existing()
    return marts.scorecard(marts.aggregate_scorecard_totals(book.calls, book.payments))


def lender_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    lender_id: str | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Return principal per lender and aging bucket, along with lender-level KPIs."""
    lender_buckets = (
        _build_lender_overview(Book(spark, data_dir, clock), lake_dir, lender_id)
        .select("*", F.inline("bucket_breakdown"))
        .selectExpr(
            "lender_id",
            "bucket AS loan_aging_bucket",
            "principal AS bucket_principal",
            "total_disbursed",
            "npa_ratio",
            "collection_efficiency",
        )
    )
    return _apply_filters(lender_buckets, loan_aging_bucket=bucket)


def lender_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    lender_id: str | None = None,
) -> DataFrame:
    """Return each lender's total disbursed amount, NPA ratio and collection efficiency."""
    lenders = _build_lender_overview(Book(spark, data_dir, clock), lake_dir, lender_id)
    return lenders.select(
        "lender_id", "total_disbursed", "npa_ratio", "collection_efficiency"
    )


def lender_bucket_array(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    lender_id: str | None = None,
) -> DataFrame:
    """Return one nested record per lender, with loan count and principal per aging bucket."""
    lenders = _build_lender_overview(Book(spark, data_dir, clock), lake_dir, lender_id)
    return lenders.select("lender_id", "total_loans", "bucket_breakdown")


def lender_bucket_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    lender_id: str | None = None,
    bucket: str | None = None,
) -> DataFrame:
    """Return each lender's principal by aging bucket as a JSON object for the bucket chart."""
    principal = F.map_from_arrays(
        "bucket_breakdown.bucket", "bucket_breakdown.principal"
    )
    if bucket is not None:
        principal = F.map_filter(principal, lambda name, _: name == F.lit(bucket))
    lenders = _build_lender_overview(Book(spark, data_dir, clock), lake_dir, lender_id)
    return lenders.select("lender_id", F.to_json(principal).alias("bucket_breakdown"))


def npa_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    limit: int = 50,
) -> DataFrame:
    """Return the most overdue non-performing loans across all lenders."""
    if lake_dir:
        return dashboards.npa_alerts(
            Lake(spark, lake_dir).silver_loans.read_existing(), limit
        )
    return dashboards.npa_alerts(Book(spark, data_dir, clock).loans, limit)


def agent_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    agent_id: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Return each agent's loans with per-agent totals, optionally filtered by last call status."""
    worklist = _apply_filters(
        _build_worklist(Book(spark, data_dir, clock), lake_dir), agent_id=agent_id
    )
    filtered = dashboards.filter_by_last_status(worklist, status)
    # The worklist is read twice, so materialize it unless it already comes from the stored mart.
    return dashboards.with_worklist_totals(
        filtered if lake_dir else materialize(filtered, "worklist")
    )


def unanswered_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    agent_id: str | None = None,
) -> DataFrame:
    """Return the redial list: each agent's loans whose last call was unanswered."""
    return agent_worklist(
        spark,
        data_dir,
        lake_dir=lake_dir,
        clock=clock,
        agent_id=agent_id,
        status="no_answer",
    )


def agent_worklist_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    agent_id: str | None = None,
    status: str | None = None,
) -> DataFrame:
    """Count each agent's assigned loans and those due for follow-up."""
    worklist = _apply_filters(
        _build_worklist(Book(spark, data_dir, clock), lake_dir), agent_id=agent_id
    )
    return dashboards.aggregate_worklist_totals(
        dashboards.filter_by_last_status(worklist, status)
    )


def branch_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    branch_ids: Sequence[str] | None = None,
    extra_branch_ids: Sequence[str] = (),
) -> DataFrame:
    """Return today's KPIs for the requested branches, zero-filled where there is no data.

    Defaults to all known branches, plus any ``extra_branch_ids`` that have no agents yet.
    """
    book = Book(spark, data_dir, clock)
    today = clock.today
    if lake_dir:
        summary = Lake(spark, lake_dir).branch_summary.read_existing()
    else:
        totals = marts.aggregate_branch_totals(
            book.calls, book.loans, book.payments, book.agents, today
        )
        summary = marts.branch_summary(totals, today)

    explicit_ids = [*(branch_ids or ()), *extra_branch_ids]
    branches = dashboards.resolve_requested_branches(
        book.agents, explicit_ids, all_known=branch_ids is None
    )
    return dashboards.build_branch_kpis(summary, branches, today, today)


def branch_top_agents(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    branch_id: str | None = None,
    report_date: str | None = None,
    limit: int = 5,
) -> DataFrame:
    """Return the top agents per branch and day, ranked by successful calls."""
    book = Book(spark, data_dir)
    calls = (
        Lake(spark, lake_dir).silver_calls.read_existing() if lake_dir else book.calls
    )
    return dashboards.rank_top_agents(
        _apply_filters(calls, call_date=report_date),
        _apply_filters(book.agents, branch_id=branch_id),
        limit,
    )


def hr_leaderboard(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None, limit: int = 50
) -> DataFrame:
    """Return the top agents by call count, with completion rate, talk time and collections."""
    return dashboards.build_leaderboard(
        _build_scorecard(Book(spark, data_dir), lake_dir), limit
    )


def hr_totals(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Return workforce-wide agent and call counts, mean completion rate and collections."""
    return dashboards.aggregate_workforce_totals(
        _build_scorecard(Book(spark, data_dir), lake_dir)
    )
