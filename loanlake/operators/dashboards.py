"""Dashboard queries over the marts.

Each query covers all lenders, agents or branches. Filter the input to query a single one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.measures import sum_money, or_else, percent, sum_or_zero
from loanlake.operators.joins import join_lookup
from loanlake.operators.ordered import rank_top_n
from loanlake.session import create_local_df


def build_lender_overview(portfolio: DataFrame) -> DataFrame:
    """Return one row per lender with its KPIs and a ``bucket_breakdown`` of up to five entries.

    ``collection_efficiency`` is the unweighted mean over the lender's buckets.
    """
    disbursed = sum_money("total_principal_disbursed")
    bucket = F.struct(
        F.col("loan_aging_bucket").alias("bucket"),
        F.col("total_loans_count").alias("loans"),
        F.col("total_principal_disbursed").alias("principal"),
    )
    npa_ratio = F.when(
        disbursed > 0, percent(F.sum("npa_amount"), disbursed)
    ).otherwise(0.0)
    return portfolio.groupBy("lender_id").agg(
        sum_or_zero("total_loans_count").alias("total_loans"),
        disbursed.alias("total_disbursed"),
        npa_ratio.alias("npa_ratio"),
        F.avg("collection_efficiency_pct").alias("collection_efficiency"),
        F.sort_array(F.collect_list(bucket)).alias("bucket_breakdown"),
    )


def npa_alerts(loans: DataFrame, limit: int) -> DataFrame:
    """Rank the most overdue NPA-bucket loans. A lender's NPA status alone raises no alert."""
    npa_loans = loans.filter("loan_aging_bucket = 'NPA'").select(
        "loan_id",
        "borrower_id",
        "dpd_days",
        "overdue_amount",
        "loan_aging_bucket",
        "due_date",
    )
    return rank_top_n(npa_loans, [F.desc("dpd_days"), "loan_id"], limit, "alert_rank")


def filter_by_last_status(worklist: DataFrame, status: str | None) -> DataFrame:
    """Filter the worklist by last call status (case-insensitive), if ``status`` is given."""
    if not status:
        return worklist
    return worklist.filter(F.col("last_call_status") == status.strip().upper())


def aggregate_worklist_totals(worklist: DataFrame) -> DataFrame:
    return worklist.groupBy("agent_id").agg(
        F.count("*").alias("total_loans"),
        F.count_if("followup_due").alias("followups_due"),
    )


def with_worklist_totals(worklist: DataFrame) -> DataFrame:
    """Add per-agent totals with a join, as a window would put all 'unassigned' rows in one task."""
    return join_lookup(
        worklist, aggregate_worklist_totals(worklist), "agent_id", "inner"
    )


def build_branch_kpis(
    summary: DataFrame, branches: DataFrame, start: date, end: date
) -> DataFrame:
    """Return one row per requested ``branch_id`` and day, filling missing metrics with zero."""
    metrics = summary.filter(
        F.col("report_date").between(start, end)
    ).withColumnsRenamed(
        {"total_calls_made": "calls_made", "target_achievement_pct": "target_pct"}
    )
    return (
        branches.distinct()
        .withColumn("report_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .join(metrics.drop("avg_call_duration"), ["branch_id", "report_date"], "left")
        .fillna(0)
    )


def resolve_requested_branches(
    agents: DataFrame, branch_ids: Sequence[str], all_known: bool
) -> DataFrame:
    """Return the given branches, plus all agents' branches and 'unknown' if ``all_known``."""
    ids = [*branch_ids, "unknown"] if all_known else branch_ids
    requested = create_local_df(
        agents.sparkSession, [(branch,) for branch in ids], "branch_id string"
    )
    return (
        requested.union(agents.select("branch_id").dropna()) if all_known else requested
    )


def rank_top_agents(calls: DataFrame, agents: DataFrame, limit: int) -> DataFrame:
    """Rank the top agents per branch and day, excluding agents without a branch."""
    exact_mean = F.sum("call_duration_sec").cast("decimal(20,0)") / F.count("*")
    daily_stats = (
        calls.filter("call_date IS NOT NULL")
        .groupBy("agent_id", F.col("call_date").alias("report_date"))
        .agg(
            F.count("*").alias("calls_made"),
            F.count_if("call_success_flag").alias("calls_successful"),
            F.bround(exact_mean, 2).cast("double").alias("avg_call_duration_sec"),
        )
    )
    agent_branches = agents.filter("branch_id IS NOT NULL").select(
        "agent_id", "branch_id"
    )
    rank_window = Window.partitionBy("branch_id", "report_date").orderBy(
        F.desc("calls_successful"), F.desc("calls_made"), "agent_id"
    )
    return (
        join_lookup(daily_stats, agent_branches, "agent_id", "inner")
        .select(
            "branch_id",
            "report_date",
            F.row_number().over(rank_window).alias("agent_rank"),
            "agent_id",
            "calls_made",
            "calls_successful",
            "avg_call_duration_sec",
        )
        .filter(F.col("agent_rank") <= limit)
    )


def aggregate_agent_stats(scorecard: DataFrame) -> DataFrame:
    """Aggregate all dates per agent. ``success_rate`` is the unweighted mean of the daily rates."""
    return scorecard.groupBy("agent_id").agg(
        sum_or_zero("total_calls").alias("total_calls"),
        F.avg("call_success_rate").alias("success_rate"),
        F.sum("total_talk_time_min").alias("talk_time"),
        sum_money("amount_collected").alias("collections"),
    )


def build_leaderboard(scorecard: DataFrame, limit: int) -> DataFrame:
    order_by = [F.desc("total_calls"), F.asc_nulls_last("agent_id")]
    return rank_top_n(aggregate_agent_stats(scorecard), order_by, limit, "agent_rank")


def aggregate_workforce_totals(scorecard: DataFrame) -> DataFrame:
    return aggregate_agent_stats(scorecard).agg(
        F.count("*").alias("total_agents"),
        sum_or_zero("total_calls").alias("total_calls"),
        or_else(F.avg("success_rate"), 0.0).alias("avg_success_rate"),
        sum_money("collections").alias("total_collections"),
    )
