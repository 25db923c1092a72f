"""Silver-to-gold transforms that build the marts for the lender, agent, branch and HR dashboards.

Calls and payments are always aggregated per loan before they are joined, which avoids double
counting and join fan-out on loans with many of both.

Three marts are built in two steps. An ``aggregate_*`` function computes only measures that are
additive across loans, so a stream can update them incrementally from the changed loans. The second
step derives the ratios. Any mart that takes ``calls`` also accepts the output of
:func:`aggregate_call_tallies`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.clock import EPOCH, Clock
from loanlake.functions.measures import (
    MONEY_TOTAL,
    sum_money,
    or_else,
    percent,
    ratio,
    sum_or_zero,
)
from loanlake.operators.joins import join_lookup
from loanlake.operators.silver import with_branch
from loanlake.session import get_parallelism, union_all

PORTFOLIO_KEY = ("lender_id", "loan_aging_bucket")
BRANCH_SUMS_KEY = ("branch_id", "active_agent")
SCORECARD_KEY = ("agent_id", "report_date")
CALL_COUNTS_KEY = ("loan_id", "agent_id", "call_date")
UNASSIGNED = "unassigned"
FOLLOW_UP_AFTER = timedelta(days=1)
_BRANCHES_PER_BLOCK = 64
# SQL expressions for a single call's contribution to each measure.
_CALL_COUNTS = {
    "calls": "1L",
    "completed": "bigint(call_status <=> 'COMPLETED')",
    "successes": "bigint(call_success_flag)",
    "timed": "bigint(call_duration_sec > 0)",
    "seconds": "call_duration_sec",
}


@dataclass(frozen=True)
class Grain:
    """A mart's aggregation weights, as SQL over a loan's ``payment_count`` and ``calls``."""

    weight: str
    payment_weight: str
    amount_type: str

    def count(self, value: str, where: str | None = None) -> Column:
        return sum_or_zero(f"{value} * {self.weight}", where)

    def amount(self, value: str, where: str | None = None) -> Column:
        return self.count(value, where).cast(self.amount_type)

    def collected(self, amount_col: str) -> Column:
        return sum_or_zero(f"{amount_col} * {self.payment_weight}").cast(
            self.amount_type
        )


# Every loan, call and payment is counted once.
ENTITY_GRAIN = Grain("1", "1", MONEY_TOTAL)
# Legacy reports joined payments before aggregating, so they counted a loan or call once per payment
# and a payment once per call. Weights reproduce those figures without the join fan-out.
PAIR_GRAIN = Grain("coalesce(payment_count, 1)", "calls", "decimal(38,2)")


def lender_id_or_unknown() -> Column:
    return or_else("lender_id", "unknown").alias("lender_id")


def _paid_today(payments: DataFrame, today: date) -> DataFrame:
    payments_today = payments.filter(F.col("payment_date") == today)
    return payments_today.groupBy("loan_id").agg(F.sum("amount").alias("paid_today"))


def _aggregate_loan_payments(payments: DataFrame, today: date) -> DataFrame:
    return payments.groupBy("loan_id").agg(
        F.count("*").alias("payment_count"),
        sum_or_zero("amount", F.col("payment_date") == today).alias("paid_today"),
        sum_or_zero("amount").alias("paid"),
        sum_or_zero("amount", "payment_status = 'SUCCESS'").alias("paid_successfully"),
    )


def aggregate_exposure(
    loans: DataFrame, *measures: Column, grain: Grain = ENTITY_GRAIN
) -> DataFrame:
    """Aggregate loan totals, NPA exposure and extra ``measures`` per lender and ageing bucket."""
    return loans.groupBy(lender_id_or_unknown(), "loan_aging_bucket").agg(
        grain.count("1").alias("total_loans_count"),
        grain.amount("principal_amount").alias("total_principal_disbursed"),
        grain.count("1", where="npa_flag").alias("npa_count"),
        grain.amount("principal_amount", where="npa_flag").alias("npa_amount"),
        grain.amount("total_paid").alias("total_paid"),
        *measures,
    )


def aggregate_portfolio(
    loans: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Aggregate exposure and today's collections, excluding payments on unknown loans."""
    return aggregate_exposure(
        loans.join(_paid_today(payments, today), "loan_id", "left"),
        sum_money("paid_today").alias("total_collected_today"),
    )


def aggregate_lifetime_portfolio(
    loans: DataFrame, payments: DataFrame, today: date, grain: Grain = ENTITY_GRAIN
) -> DataFrame:
    """Compute the :func:`aggregate_portfolio` measures plus lifetime collections."""
    return aggregate_exposure(
        loans.join(_aggregate_loan_payments(payments, today), "loan_id", "left"),
        sum_or_zero("paid_today")
        .cast(grain.amount_type)
        .alias("total_collected_today"),
        sum_or_zero("paid").cast(grain.amount_type).alias("total_collected"),
        sum_or_zero("paid_successfully")
        .cast(grain.amount_type)
        .alias("total_collected_success"),
        grain=grain,
    )


def portfolio(totals: DataFrame) -> DataFrame:
    efficiency = percent("total_paid", "total_principal_disbursed")
    return totals.withColumn("collection_efficiency_pct", efficiency).drop("total_paid")


def _with_tally_columns(calls: DataFrame) -> DataFrame:
    if _CALL_COUNTS.keys() <= set(calls.columns):
        return calls
    last_call = (
        "struct(call_start_time, call_id, call_status, call_duration_sec) AS last_call"
    )
    counts = (f"{expr} AS {name}" for name, expr in _CALL_COUNTS.items())
    return calls.selectExpr("*", last_call, *counts)


def aggregate_call_tallies(calls: DataFrame) -> DataFrame:
    """Pre-aggregate calls per loan, agent and day into the measures the marts need."""
    tallies = _with_tally_columns(calls)
    counts = (F.sum(name).alias(name) for name in _CALL_COUNTS)
    last_call = (
        [F.max("last_call").alias("last_call")]
        if "last_call" in tallies.columns
        else []
    )
    return tallies.groupBy(*CALL_COUNTS_KEY).agg(*counts, *last_call)


def _aggregate_latest_calls(
    calls: DataFrame, key: Column | str, agent_col: str, today: date
) -> DataFrame:
    return (
        _with_tally_columns(calls)
        .groupBy(key, or_else(agent_col, UNASSIGNED).alias("agent_id"))
        .agg(
            F.max("last_call").alias("last_call"),
            sum_or_zero("calls", F.col("call_date") == today).alias("calls_today"),
        )
    )


def _build_worklist_rows(
    loan_calls: DataFrame, borrower_name: Column, clock: Clock
) -> DataFrame:
    is_recent = F.col("last_call.call_start_time") >= clock.now - FOLLOW_UP_AFTER
    enriched = loan_calls.withColumns(
        {"borrower_name": borrower_name, "is_recent": is_recent}
    )
    return enriched.selectExpr(
        f"coalesce(agent_id, '{UNASSIGNED}') AS agent_id",
        "loan_id",
        "borrower_name",
        "dpd_days",
        "overdue_amount",
        "loan_aging_bucket",
        "last_call.call_start_time AS last_call_at",
        "last_call.call_status AS last_call_status",
        "coalesce(last_call.call_duration_sec, 0) AS last_call_duration",
        "loan_status <=> 'ACTIVE' AND is_recent IS NOT TRUE AS followup_due",
        "coalesce(calls_today, 0) AS calls_today",
    )


def worklist(
    loans: DataFrame,
    calls: DataFrame,
    agents: DataFrame,
    clock: Clock,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Return one row per loan and calling agent, with the latest call and a follow-up flag.

    Unlisted agents and loans with no calls are grouped under 'unassigned'. The borrower name falls
    back to the borrower ID when it is missing from ``customers``.
    """
    name = F.col("borrower_id")
    if customers is not None:
        borrower_names = customers.selectExpr("customer_id AS borrower_id", "name")
        loans = join_lookup(loans, borrower_names, "borrower_id")
        name = F.coalesce("name", name)
    latest_calls = _aggregate_latest_calls(
        with_branch(calls, agents), "loan_id", "listed_agent", clock.today
    )
    return _build_worklist_rows(
        loans.join(latest_calls, "loan_id", "left"), name, clock
    )


def build_worklist_by_borrower(
    loans: DataFrame, calls: DataFrame, clock: Clock
) -> DataFrame:
    """Build the worklist from calls keyed by customer, applying each to all the borrower's loans.

    Downstream consumers do not support nulls, so missing values become the epoch or empty strings.
    """
    borrower_id = F.col("customer_id").alias("borrower_id")
    loan_calls = join_lookup(
        loans,
        _aggregate_latest_calls(calls, borrower_id, "agent_id", clock.today),
        "borrower_id",
    )
    return _build_worklist_rows(
        loan_calls, or_else("borrower_id", ""), clock
    ).withColumns(
        {
            "last_call_at": or_else("last_call_at", EPOCH),
            "last_call_status": or_else("last_call_status", ""),
        }
    )


def aggregate_branch_totals(
    calls: DataFrame,
    loans: DataFrame,
    payments: DataFrame,
    agents: DataFrame,
    today: date,
    grain: Grain = ENTITY_GRAIN,
) -> DataFrame:
    """Return a totals row per branch (null ``active_agent``) and a row per agent who called today.

    A payment is attributed once to every branch that ever called about its loan. ``presence`` is
    positive as long as at least one call contributes to the row.
    """
    call_date = F.col("call_date")
    by_loan = ["branch_id", "loan_id"]
    by_agent = list(BRANCH_SUMS_KEY)
    call_counts = (
        with_branch(_with_tally_columns(calls), agents)
        .withColumns(
            {
                "is_today": call_date == today,
                "is_stale": call_date < today - FOLLOW_UP_AFTER,
            }
        )
        .selectExpr("*", "if(is_today, listed_agent, NULL) AS active_agent")
        .groupingSets([by_loan, by_agent], *by_loan, "active_agent")
        .agg(
            F.expr("grouping(loan_id) = 0 AS is_by_loan"),
            sum_or_zero("calls").alias("calls"),
            sum_or_zero("calls", where="is_today").alias("calls_today"),
            sum_or_zero("successes", where="is_today").alias("successes_today"),
            sum_or_zero("seconds", where="is_today").alias("seconds_today"),
            sum_or_zero("calls", where="is_stale").alias("stale_calls"),
        )
    )
    payment_totals = (
        _paid_today(payments, today)
        if grain is ENTITY_GRAIN
        else _aggregate_loan_payments(payments, today)
    )
    known_loans = loans.select("loan_id", "loan_status").join(
        payment_totals, "loan_id", "left"
    )
    return (
        join_lookup(call_counts, known_loans, "loan_id")
        .groupBy(*BRANCH_SUMS_KEY)
        .agg(
            sum_or_zero("calls").alias("presence"),
            grain.count("calls_today", where="is_by_loan").alias("calls_today"),
            grain.count("successes_today", where="is_by_loan").alias("successes_today"),
            grain.count("seconds_today", where="is_by_loan").alias("seconds_today"),
            grain.count("stale_calls", where="loan_status = 'ACTIVE'").alias(
                "followups"
            ),
            grain.collected("paid_today").alias("collected"),
        )
    )


def branch_summary(totals: DataFrame, today: date) -> DataFrame:
    """Summarize today's activity per branch. Both target columns are 0 until targets are joined."""
    amount_type = totals.schema["collected"].dataType
    return totals.groupBy("branch_id").agg(
        F.lit(today).alias("report_date"),
        F.count("active_agent").alias("agents_active_today"),
        F.sum("calls_today").alias("total_calls_made"),
        F.sum("successes_today").alias("calls_successful"),
        F.sum("collected").cast(amount_type).alias("collection_today"),
        F.lit(0).cast(amount_type).alias("collection_target"),
        F.lit(0.0).alias("target_achievement_pct"),
        ratio("sum(seconds_today)", "sum(calls_today)").alias("avg_call_duration"),
        F.sum("followups").alias("followups_pending"),
    )


def with_targets(summary: DataFrame, targets: DataFrame) -> DataFrame:
    """Populate the target columns of the branch summary, using 0 where there is no target."""
    join_keys = ["branch_id", "report_date"]
    return (
        summary.drop("collection_target")
        .join(targets.select(*join_keys, "collection_target"), join_keys, "left")
        .fillna(0, ["collection_target"])
        .withColumn(
            "target_achievement_pct", percent("collection_today", "collection_target")
        )
    )


def select_branch_call_days(
    calls: DataFrame, agents: DataFrame, today: date
) -> DataFrame:
    """Select calls dated up to today, with only the columns :func:`build_branch_history` reads."""
    branch_calls = with_branch(calls.filter(F.col("call_date") <= today), agents)
    measures = ("call_success_flag", "call_duration_sec")
    return branch_calls.select(
        "branch_id", "listed_agent", "loan_id", "call_date", *measures
    )


def build_branch_history(
    call_days: DataFrame, loans: DataFrame, payments: DataFrame, clock: Clock
) -> DataFrame:
    """Build the branch summary for each day of the reporting period since the branch's first call.

    ``call_days`` is read three times, so pass the materialized output of
    :func:`select_branch_call_days`.
    """
    activity = call_days.groupBy(
        "branch_id", F.col("call_date").alias("report_date")
    ).agg(
        F.count_distinct("listed_agent").alias("agents"),
        F.count("*").alias("calls"),
        F.count_if("call_success_flag").alias("successes"),
        F.sum("call_duration_sec").alias("seconds"),
    )
    active_loans = loans.filter("loan_status = 'ACTIVE'").select("loan_id")
    stale_date = F.date_add("call_date", FOLLOW_UP_AFTER.days + 1).alias("report_date")
    newly_stale_calls = join_lookup(
        call_days.groupBy("branch_id", "loan_id", stale_date).agg(
            F.count("*").alias("stale")
        ),
        active_loans,
        "loan_id",
        "inner",
    )
    daily_payments = (
        payments.filter(F.col("payment_date").between(clock.period_start, clock.today))
        .groupBy("loan_id", F.col("payment_date").alias("report_date"))
        .agg(F.sum("amount").alias("paid"))
        .join(loans.select("loan_id"), "loan_id")
    )
    branch_payments = join_calling_branches(daily_payments, call_days).filter(
        "first_call <= report_date"
    )

    measures = ("agents", "calls", "successes", "seconds", "paid", "stale")
    branch_window = Window.partitionBy("branch_id").orderBy("report_date")
    daily_totals = (
        union_all([activity, newly_stale_calls, branch_payments])
        .filter(F.col("report_date") <= clock.today)
        .groupBy("branch_id", "report_date")
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
        .withColumns(
            {
                "followups_pending": F.sum("stale").over(branch_window),
                "first_day": F.greatest("report_date", F.lit(clock.period_start)),
                "last_day": or_else(
                    F.lead("report_date").over(branch_window) - 1, clock.today
                ),
            }
        )
    )
    # Fill date gaps. Only pending follow-ups are forward-filled into days with no activity.
    return (
        daily_totals.filter("first_day <= last_day")
        .selectExpr("*", "explode(sequence(first_day, last_day)) AS day")
        .selectExpr(
            "branch_id",
            "day AS report_date",
            "if(day = report_date, agents, 0) AS agents_active",
            "if(day = report_date, calls, 0) AS total_calls_made",
            "if(day = report_date, successes, 0) AS calls_successful",
            f"CAST(if(day = report_date, paid, 0) AS {MONEY_TOTAL}) AS collection_amount",
            "followups_pending",
            "if(day = report_date, try_divide(seconds, calls), NULL) AS avg_call_duration",
        )
    )


def history_to_summary(history: DataFrame) -> DataFrame:
    """Convert :func:`build_branch_history` rows to the branch summary schema, with zero targets."""
    renames = {
        "agents_active": "agents_active_today",
        "collection_amount": "collection_today",
    }
    zero_targets = {"collection_target": F.lit(0), "target_achievement_pct": F.lit(0.0)}
    return history.withColumnsRenamed(renames).withColumns(zero_targets)


def join_calling_branches(loan_days: DataFrame, call_days: DataFrame) -> DataFrame:
    """Join a loan's daily rows to each branch that called about it, adding its ``first_call`` date.

    ``loan_days`` has at most one row per loan and day of the reporting period. The house account is
    a hot key called by every branch, so branches are joined to a loan's days in small blocks, which
    are repartitioned before they are exploded.
    """
    day_struct = F.struct(*loan_days.drop("loan_id").columns)
    days_by_loan = loan_days.groupBy("loan_id").agg(
        F.collect_list(day_struct).alias("days")
    )
    branch_rank = F.row_number().over(
        Window.partitionBy("loan_id").orderBy("branch_id")
    )
    return (
        call_days.groupBy("loan_id", "branch_id")
        .agg(F.min("call_date").alias("first_call"))
        .withColumn("block", F.ceil(branch_rank / _BRANCHES_PER_BLOCK))
        .groupBy("loan_id", "block")
        .agg(F.collect_list(F.struct("branch_id", "first_call")).alias("branches"))
        .join(days_by_loan, "loan_id")
        .repartition(get_parallelism(call_days.sparkSession), "loan_id", "block")
        .select(F.inline("branches"), "days")
        .select("branch_id", "first_call", F.inline("days"))
    )


def aggregate_scorecard_totals(
    calls: DataFrame,
    payments: DataFrame,
    loans: DataFrame | None = None,
    grain: Grain = ENTITY_GRAIN,
) -> DataFrame:
    """Aggregate calls and collections per agent and day.

    Each agent who called about a loan is credited with that day's payments. ``loans_resolved`` is
    included only when ``loans`` is provided.
    """
    activity = aggregate_call_tallies(calls).withColumnRenamed(
        "call_date", "report_date"
    )
    daily_payments = payments.groupBy(
        "loan_id", F.col("payment_date").alias("report_date")
    )
    activity = join_lookup(
        activity,
        daily_payments.agg(F.sum("amount").alias("paid")),
        ["loan_id", "report_date"],
    )
    if grain is not ENTITY_GRAIN:
        payment_counts = payments.groupBy("loan_id").agg(
            F.count("*").alias("payment_count")
        )
        activity = join_lookup(activity, payment_counts, "loan_id")

    measures = [
        grain.count("calls").alias("total_calls"),
        grain.count("completed").alias("calls_completed"),
        grain.count("timed").alias("timed_calls"),
        grain.count("seconds").alias("talk_seconds"),
        grain.collected("paid").alias("amount_collected"),
    ]
    if loans is not None:
        closed_loans = loans.filter("loan_status = 'CLOSED'").selectExpr(
            "loan_id", "true AS is_closed"
        )
        activity = join_lookup(activity, closed_loans, "loan_id")
        measures.append(
            grain.count(grain.payment_weight, "is_closed").alias("loans_resolved")
        )
    return activity.groupBy(*SCORECARD_KEY).agg(*measures)


def scorecard(totals: DataFrame) -> DataFrame:
    """Build the daily scorecard. The success rate counts completed calls regardless of duration."""
    return totals.select(
        *SCORECARD_KEY,
        "total_calls",
        "calls_completed",
        percent("calls_completed", "total_calls").alias("call_success_rate"),
        F.expr("talk_seconds / 60 AS total_talk_time_min"),
        ratio("talk_seconds", "timed_calls").alias("avg_call_duration_sec"),
        *(
            name
            for name in ("amount_collected", "loans_resolved")
            if name in totals.columns
        ),
    )
