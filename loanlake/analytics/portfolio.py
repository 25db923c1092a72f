"""Point-in-time loan portfolio analytics.

``versions`` is the full typed version history of all loans. A *snapshot* holds each loan's latest
version loaded by a given date, aged as of that date. Later corrections never change a snapshot.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.clock import Clock, month_start
from loanlake.functions.lending import AGING_BUCKETS, EARLIEST_DISBURSEMENT
from loanlake.functions.measures import (
    MONEY_TOTAL,
    sum_money,
    or_else,
    percent,
    sum_or_zero,
)
from loanlake.functions.parsing import MONEY
from loanlake.operators.marts import lender_id_or_unknown
from loanlake.operators.ordered import SegmentedWindow
from loanlake.operators.silver import with_aging_columns, filter_successful_payments
from loanlake.operators.versions import LOADED_AT, get_latest_versions
from loanlake.session import create_local_df

LOAN_STATES = (*AGING_BUCKETS, "CLOSED")


def _loan_state() -> Column:
    return F.expr("if(loan_status = 'CLOSED', 'CLOSED', loan_aging_bucket)")


def _build_validity_intervals(
    versions: DataFrame, clock: Clock, grain: str
) -> DataFrame:
    """Return each loan's latest version per day or month, valid over ``[known_from, known_until)``.

    Deduplicating first limits each loan's window partition to one row per day or month.
    """
    load_date = F.greatest(F.to_date(LOADED_AT), F.lit(clock.period_start))
    loaded_versions = versions.filter(load_date <= clock.today).withColumn(
        "known_from", F.to_date(F.date_trunc(grain, load_date))
    )
    next_version_date = F.lead("known_from").over(
        Window.partitionBy("loan_id").orderBy("known_from")
    )
    return get_latest_versions(loaded_versions, "loan_id", "known_from").withColumn(
        "known_until", or_else(next_version_date, clock.today + timedelta(days=1))
    )


def build_month_end_snapshots(versions: DataFrame, clock: Clock) -> DataFrame:
    """Return one row per loan and month-end ``snapshot_date`` in the reporting period."""
    months_expr = (
        "sequence(known_from, trunc(known_until, 'month') - 1, interval 1 month)"
    )
    snapshots = (
        _build_validity_intervals(versions, clock, "month")
        .filter("known_from < trunc(known_until, 'month')")
        .withColumn("snapshot_date", F.explode(F.expr(months_expr)))
        .withColumn("snapshot_date", F.last_day("snapshot_date"))
    )
    return with_aging_columns(snapshots, F.col("snapshot_date"))


def at_next_month_end(value: Column) -> Column:
    """Return ``value`` from the loan's next month-end snapshot, or null in the last month.

    Use on the output of :func:`build_month_end_snapshots`.
    """
    return F.lead(value).over(Window.partitionBy("loan_id").orderBy("snapshot_date"))


def compute_daily_trend(versions: DataFrame, clock: Clock) -> DataFrame:
    """Compute daily loan count, principal and non-performing principal by lender and ageing bucket.

    A version's due date determines when it enters and exits each bucket. Daily balances are running
    sums of those deltas, which avoids exploding loans to one row per day.
    """
    aging_start = F.expr(
        "coalesce(if(loan_status = 'CLOSED', NULL, due_date), known_until)"
    )
    boundaries = [
        F.col("known_from"),
        *(
            F.date_add(aging_start, min_dpd)
            for min_dpd in AGING_BUCKETS.values()
            if min_dpd
        ),
        F.col("known_until"),
    ]
    bucket_intervals = [
        F.struct(
            F.lit(bucket).alias("loan_aging_bucket"),
            F.greatest(start_date, "known_from").alias("enters"),
            F.least(end_date, "known_until").alias("leaves"),
        )
        for bucket, start_date, end_date in zip(
            AGING_BUCKETS, boundaries, boundaries[1:]
        )
    ]
    principal_delta = F.col("principal_amount") * F.col("step")
    is_npa = F.expr("loan_aging_bucket = 'NPA' OR loan_status = 'NPA'")
    deltas = (
        _build_validity_intervals(versions, clock, "day")
        .select("*", F.inline(F.array(*bucket_intervals)))
        .filter("enters < leaves")
        .selectExpr("*", "stack(2, enters, 1, leaves, -1) AS (day, step)")
        .groupBy(lender_id_or_unknown(), "loan_aging_bucket", "day")
        .agg(
            sum_or_zero("step").alias("loans"),
            sum_or_zero(principal_delta).alias("principal"),
            sum_or_zero(principal_delta, is_npa).alias("npa_amount"),
        )
    )
    running_window = Window.partitionBy("lender_id", "loan_aging_bucket").orderBy("day")
    balances = deltas.withColumns(
        {
            "loans": F.sum("loans").over(running_window),
            "principal": F.sum("principal").over(running_window).cast(MONEY_TOTAL),
            "npa_amount": F.sum("npa_amount").over(running_window).cast(MONEY_TOTAL),
            "next_move": F.lead("day").over(running_window),
        }
    )
    return (
        balances.filter("loans > 0")
        .selectExpr("explode(sequence(day, next_move - 1)) AS snapshot_date", "*")
        .drop("day", "next_move")
    )


def compute_roll_rates(snapshots: DataFrame) -> DataFrame:
    """Compute loan state transition counts and roll rates between consecutive month-ends."""
    starting_loans = F.sum("loans").over(Window.partitionBy("from_date", "from_state"))
    return (
        snapshots.select(
            F.col("snapshot_date").alias("from_date"),
            _loan_state().alias("from_state"),
            at_next_month_end(_loan_state()).alias("to_state"),
            "principal_amount",
        )
        .filter("to_state IS NOT NULL")
        .groupBy("from_date", "from_state", "to_state")
        .agg(
            F.count("*").alias("loans"),
            sum_money("principal_amount").alias("principal"),
        )
        .withColumn("roll_rate_pct", percent("loans", starting_loans))
    )


def forecast_loan_states(
    loans: DataFrame, roll_rates: DataFrame, horizon_months: int
) -> DataFrame:
    """Forecast loan counts by lender and state with a Markov chain of the observed roll rates.

    Only the 6x6 transition counts are collected to the driver. A state with no observed outgoing
    transitions is treated as absorbing.
    """
    transition_counts = np.zeros((len(LOAN_STATES), len(LOAN_STATES)))
    for source, target, count in (
        roll_rates.groupBy("from_state", "to_state").sum("loans").collect()
    ):
        transition_counts[LOAN_STATES.index(source), LOAN_STATES.index(target)] = count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    transition_probs = create_local_df(
        loans.sparkSession,
        [
            (LOAN_STATES[source], months_ahead, LOAN_STATES[target], float(prob))
            for months_ahead in range(horizon_months + 1)
            for (source, target), prob in np.ndenumerate(
                np.linalg.matrix_power(transition_matrix, months_ahead)
            )
        ],
        "from_state string, months_ahead int, loan_state string, chance double",
    )
    return (
        loans.groupBy(lender_id_or_unknown(), _loan_state().alias("from_state"))
        .count()
        .join(F.broadcast(transition_probs), "from_state")
        .groupBy("lender_id", "months_ahead", "loan_state")
        .agg(F.sum(F.col("count") * F.col("chance")).alias("expected_loans"))
    )


def compute_vintage_curves(snapshots: DataFrame) -> DataFrame:
    """Compute delinquency for each monthly disbursement cohort at each month-end."""
    cohort = F.trunc("disbursement_date", "month")
    months_on_book = F.months_between(F.trunc("snapshot_date", "month"), cohort).cast(
        "int"
    )
    principal = sum_money("principal_amount")
    npa_pct = percent(sum_or_zero("principal_amount", F.col("npa_flag")), principal)
    return (
        snapshots.filter(
            F.col("disbursement_date").between(
                EARLIEST_DISBURSEMENT, F.col("snapshot_date")
            )
        )
        .groupBy(
            cohort.alias("cohort_month"),
            "snapshot_date",
            months_on_book.alias("months_on_book"),
        )
        .agg(
            F.count("*").alias("loans"),
            F.count_if(F.col("dpd_days") > 30).alias("loans_over_30"),
            principal.alias("principal"),
            F.when(principal > 0, npa_pct).otherwise(0.0).alias("npa_pct"),
        )
    )


def get_loans_with_instalments_due(snapshots: DataFrame, today: date) -> DataFrame:
    """Return loans that start each ``report_month`` with an instalment due, up to today's month."""
    return (
        snapshots.filter("emi_amount > 0")
        .filter("loan_status IS NULL OR loan_status NOT IN ('CLOSED', 'WRITTEN_OFF')")
        .filter(F.col("snapshot_date") < today)
        .withColumn("report_month", F.date_add("snapshot_date", 1))
    )


def compute_collection_rates(
    snapshots: DataFrame, payments: DataFrame, today: date
) -> DataFrame:
    """Compare amounts due and collected by month, lender and opening ageing bucket."""
    receipts = (
        filter_successful_payments(payments)
        .groupBy("loan_id", F.trunc("payment_date", "month").alias("report_month"))
        .agg(F.sum("amount").alias("receipts"))
    )
    return (
        get_loans_with_instalments_due(snapshots, today)
        .join(receipts, ["loan_id", "report_month"], "left")
        .groupBy("report_month", lender_id_or_unknown(), "loan_aging_bucket")
        .agg(
            F.count("*").alias("loans_due"),
            sum_money("emi_amount").alias("amount_due"),
            sum_money("receipts").alias("amount_collected"),
            F.count_if(F.col("receipts") >= F.col("emi_amount")).alias(
                "loans_paid_in_full"
            ),
        )
        .withColumn("collection_pct", percent("amount_collected", "amount_due"))
    )


def compute_instalment_arrears(loans: DataFrame, today: date) -> DataFrame:
    """Return due instalments still outstanding after allocating ``total_paid`` oldest first."""
    disbursement_month = F.trunc("disbursement_date", "month")
    months_on_book = F.months_between(
        F.lit(month_start(today)), disbursement_month
    ).cast("int")
    first_unpaid = F.expr("greatest(total_paid DIV nullif(emi_amount, 0), 0) + 1")
    last_due = F.least("tenure_months", months_on_book)
    unpaid_instalments = F.when(
        first_unpaid <= last_due, F.sequence(first_unpaid.try_cast("int"), last_due)
    )
    shortfall = F.expr("instalment_no * emi_amount - total_paid")
    instalment_date = F.add_months("disbursement_date", "instalment_no")
    return (
        loans.filter("NOT loan_status <=> 'CLOSED' AND emi_amount > 0")
        .filter(F.col("disbursement_date") >= EARLIEST_DISBURSEMENT)
        .withColumn("instalment_no", F.explode(unpaid_instalments))
        .filter(instalment_date <= today)
        .select(
            "loan_id",
            "instalment_no",
            instalment_date.alias("instalment_date"),
            F.least(shortfall, "emi_amount").cast(MONEY).alias("unpaid_amount"),
            F.datediff(F.lit(today), instalment_date).alias("days_late"),
        )
    )


def build_status_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history, collapsing consecutive versions with the same status."""
    window = SegmentedWindow(["loan_id"], [LOADED_AT])
    distinct_versions = window.split(
        versions.select("loan_id", LOADED_AT, "loan_status").distinct()
    )
    with_previous = window.look_back(
        distinct_versions, maxima={"previous": F.struct(LOADED_AT, "loan_status")}
    )
    is_new_period = F.expr(
        "int(previous IS NULL OR NOT previous.loan_status <=> loan_status)"
    )
    with_period_count = window.look_back(
        with_previous.withColumn("opens", is_new_period), sums={"opened": "opens"}
    )

    # A version that starts a period is also assigned to the previous period to set its valid_to.
    period_numbers = F.expr("sequence(int(opened), int(opened + opens))")
    in_period = F.expr("period_no = opened + opens")
    return (
        with_period_count.withColumn("period_no", F.explode(period_numbers))
        .filter("period_no > 0")
        .groupBy("loan_id", "period_no")
        .agg(
            F.max(F.when(in_period, F.col("loan_status"))).alias("loan_status"),
            F.min(LOADED_AT).alias("valid_from"),
            F.max(F.when(~in_period, F.col(LOADED_AT))).alias("valid_to"),
            F.count_if(in_period).alias("versions"),
        )
    )
