"""Payment outcomes and attribution of payments to borrower contacts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.lending import is_missed
from loanlake.functions.measures import MONEY_TOTAL, sum_money, or_else, percent
from loanlake.functions.parsing import blank_to_null, code, money
from loanlake.operators.joins import join_lookup, with_nearby_days
from loanlake.operators.ordered import SegmentedWindow
from loanlake.operators.silver import filter_successful_payments, with_instalments
from loanlake.operators.versions import LOADED_AT

ATTRIBUTION_DAYS = 7
PROMISE_DAYS = 7
RESPONSE_DAYS = 3


def rollup(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Roll up payment outcomes by lender, month and method. A null dimension marks a subtotal."""
    dimensions = {
        "lender_id": or_else("lender_id", "unknown"),
        "payment_month": or_else(F.date_format("payment_date", "yyyy-MM"), "unknown"),
        "payment_method": or_else("payment_method", "unknown"),
    }
    is_paid = F.col("payment_status") == "SUCCESS"
    totals = (
        with_instalments(payments, loans, "lender_id")
        .withColumns(dimensions)
        .rollup(*dimensions)
        .agg(
            F.count("*").alias("payments"),
            sum_money("amount", is_paid).alias("amount_collected"),
            F.count_distinct(F.when(is_paid, F.col("loan_id"))).alias("paying_loans"),
            F.count_if(is_paid & F.col("partial_pay_flag")).alias("partial_payments"),
            percent(F.count_if("bounce_flag"), F.count("*")).alias("bounce_pct"),
        )
    )
    detail_level = sum(F.col(name).isNotNull().cast("int") for name in dimensions)
    return totals.select(detail_level.alias("detail_level"), "*")


def find_bounce_streaks(payments: DataFrame, min_length: int) -> DataFrame:
    """Find streaks of at least ``min_length`` consecutive failed or bounced payments per loan."""
    resolved_payments = payments.filter(
        "loan_id IS NOT NULL AND payment_date IS NOT NULL AND payment_status != 'PENDING'"
    ).select("loan_id", "payment_date", "payment_id", "payment_status", "amount")
    missed = is_missed(F.col("payment_status"))
    # Gaps and islands: a streak and the success that cures it share a count of prior successes.
    with_streak_key = SegmentedWindow(["loan_id"], ["payment_date", "payment_id"]).scan(
        resolved_payments, sums={"earlier_successes": (~missed).cast("int")}
    )
    return (
        with_streak_key.groupBy("loan_id", "earlier_successes")
        .agg(
            F.min(F.struct("payment_date", "payment_id"))["payment_id"].alias(
                "first_payment_id"
            ),
            F.min("payment_date").alias("first_date"),
            F.max(F.when(missed, F.col("payment_date"))).alias("last_date"),
            F.count_if(missed).alias("attempts"),
            F.count_if(F.col("payment_status") == "BOUNCED").alias("bounced"),
            sum_money("amount", missed).alias("amount_missed"),
            F.max(F.when(~missed, F.col("payment_date"))).alias("cured_on"),
        )
        .filter(F.col("attempts") >= min_length)
        .drop("earlier_successes")
    )


def find_duplicate_postings(payments: DataFrame) -> DataFrame:
    """Find successful payments that repeat the ``transaction_id`` of an earlier posting."""
    postings = filter_successful_payments(payments).filter("transaction_id IS NOT NULL")
    posting = F.struct(
        F.isnull("payment_date"), "payment_date", "payment_id", "loan_id", "amount"
    )
    originals = (
        postings.groupBy("transaction_id")
        .agg(F.min(posting).alias("original"), F.count("*").alias("postings"))
        .filter("postings > 1")
    )
    return (
        join_lookup(postings, originals, "transaction_id", "inner")
        .filter("payment_id != original.payment_id")
        .selectExpr(
            "payment_id",
            "transaction_id",
            "original.payment_id AS original_payment_id",
            "loan_id",
            "payment_date",
            "amount",
            """loan_id <=> original.loan_id AND payment_date <=> original.payment_date
               AND amount <=> original.amount AS same_details""",
        )
    )


def attribute_payments_to_calls(
    payments: DataFrame, calls: DataFrame, lookback_days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Attribute successful payments to the loan's last successful call in the lookback window."""
    last_daily_calls = (
        calls.filter(
            "call_success_flag AND agent_id IS NOT NULL AND call_date IS NOT NULL"
        )
        .groupBy("loan_id", F.col("call_date").alias("day"))
        .agg(F.max(F.struct("call_start_time", "call_id", "agent_id")).alias("call"))
    )
    return (
        with_nearby_days(
            filter_successful_payments(payments),
            last_daily_calls,
            "loan_id",
            "payment_date",
            -lookback_days,
            0,
        )
        .withColumn("credited", F.array_max("nearby"))
        .selectExpr(
            "payment_id",
            "loan_id",
            "payment_date",
            "amount",
            "credited.call.call_id",
            "credited.call.agent_id",
            "datediff(payment_date, credited.day) AS days_after_call",
        )
    )


def with_payments_in_window(
    df: DataFrame, payments: DataFrame, key: str, day: str, window_days: int
) -> DataFrame:
    """Add ``payments``, ``amount_paid`` and ``first_payment_date`` from successful payments.

    Payments must match on ``key`` and fall between ``day`` and ``day + window_days``, inclusive.
    """
    daily_payments = (
        filter_successful_payments(payments)
        .groupBy(key, F.col("payment_date").alias("day"))
        .agg(F.count("*").alias("payments"), sum_money("amount").alias("paid"))
    )
    zero = F.lit(0).cast(MONEY_TOTAL)
    amount_paid = F.aggregate(
        "nearby.paid", zero, lambda acc, x: (acc + x).cast(MONEY_TOTAL)
    )
    return (
        with_nearby_days(df, daily_payments, key, day, 0, window_days)
        .withColumns(
            {
                "payments": F.expr(
                    "aggregate(nearby.payments, 0L, (sum, more) -> sum + more)"
                ),
                "amount_paid": amount_paid,
                "first_payment_date": F.array_min("nearby.day"),
            }
        )
        .drop("nearby")
    )


def compute_promise_outcomes(
    interactions: DataFrame, payments: DataFrame, loans: DataFrame, today: date
) -> DataFrame:
    """Classify each promise to pay as kept, partial, broken or open."""
    promises = interactions.filter(
        (code("interaction_type") == "PROMISE_TO_PAY")
        & F.col("interaction_date").isNotNull()
    ).selectExpr("crm_id", "loan_id", "to_date(interaction_date) AS promise_date")
    promises_with_emi = join_lookup(
        promises, loans.select("loan_id", "emi_amount"), "loan_id"
    )
    amount_paid = F.col("amount_paid")
    instalment = or_else("emi_amount", 0)
    outcome = (
        F.when((amount_paid > 0) & (amount_paid >= instalment), "kept")
        .when(F.date_add("promise_date", PROMISE_DAYS) > today, "open")
        .when(amount_paid > 0, "partial")
        .otherwise("broken")
    )
    return with_payments_in_window(
        promises_with_emi, payments, "loan_id", "promise_date", PROMISE_DAYS
    ).select(
        *promises.columns,
        instalment.alias("emi_amount"),
        amount_paid,
        outcome.alias("outcome"),
    )


def compute_reminder_response_rates(
    reminders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute the payment response rate of voice reminders by month, language and status."""
    sent_reminders = reminders.filter(
        "customer_id IS NOT NULL AND delivery_time IS NOT NULL"
    ).withColumn("sent_on", F.to_date("delivery_time"))
    return (
        with_payments_in_window(
            sent_reminders, payments, "customer_id", "sent_on", RESPONSE_DAYS
        )
        .groupBy(
            F.trunc("sent_on", "month").alias("report_month"),
            or_else("language", "UNKNOWN").alias("reminder_language"),
            or_else("status", "UNKNOWN").alias("reminder_status"),
        )
        .agg(
            F.count("*").alias("reminders"),
            F.count_if(F.col("payments") > 0).alias("followed_by_payment"),
        )
        .withColumn("response_pct", percent("followed_by_payment", "reminders"))
    )


def compute_call_conversion(calls: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each successful loan call with the payments received within :data:`RESPONSE_DAYS`."""
    successful_calls = calls.filter(
        "call_success_flag AND loan_id IS NOT NULL AND call_date IS NOT NULL"
    )
    call_dates = successful_calls.select("call_id", "loan_id", "call_date")
    return with_payments_in_window(
        call_dates, payments, "loan_id", "call_date", RESPONSE_DAYS
    )


def compute_restatements(versions: DataFrame) -> DataFrame:
    """Break down the change in each day's successful collections between end of day and now.

    A payment can only have been reported on a payment date found in one of its versions. For each
    of those few dates, the as-of version is looked up in a history with one entry per load date.
    """
    version = F.struct(LOADED_AT, "payment_date", "payment_status", "amount")
    histories = (
        versions.groupBy("payment_id", F.to_date(LOADED_AT))
        .agg(F.max(version).alias("version"))
        .groupBy("payment_id")
        .agg(
            F.collect_list("version").alias("history"), F.max("version").alias("latest")
        )
    )
    closing_version_expr = (
        f"array_max(filter(history, v -> to_date(v.{LOADED_AT}) <= report_date))"
    )
    is_collected_template = (
        "{0}.payment_status <=> 'SUCCESS' AND {0}.payment_date <=> report_date"
    )
    is_reversed = "latest.payment_status != 'SUCCESS'"
    amount_specs = {
        "reported": ("closing.amount", "is_reported"),
        "late": ("latest.amount", "is_final AND NOT is_reported"),
        "reversed": ("closing.amount", f"is_reported AND {is_reversed}"),
        "redated": (
            "closing.amount",
            f"is_reported AND NOT is_final AND NOT {is_reversed}",
        ),
        "corrected": ("latest.amount - closing.amount", "is_reported AND is_final"),
        "final": ("latest.amount", "is_final"),
    }
    return (
        histories.withColumn(
            "report_date", F.explode(F.array_distinct("history.payment_date"))
        )
        .withColumn("closing", F.expr(closing_version_expr))
        .withColumn("is_reported", F.expr(is_collected_template.format("closing")))
        .withColumn("is_final", F.expr(is_collected_template.format("latest")))
        .filter("report_date IS NOT NULL AND (is_reported OR is_final)")
        .groupBy("report_date")
        .agg(
            *(
                sum_money(*spec).alias(f"{name}_amount")
                for name, spec in amount_specs.items()
            )
        )
    )


def reconcile_repayments(raw_loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each loan's change in lender-reported ``total_paid`` with payments in that period.

    A *statement* is a loan version with a parseable ``total_paid``, dated by its ``updated_at``.
    """
    statement = F.expr(f"if(paid IS NULL, NULL, struct(updated_at, {LOADED_AT}, paid))")
    loans = (
        raw_loans.withColumn("paid", money("total_paid"))
        .groupBy("loan_id")
        .agg(
            F.max_by(blank_to_null("lender_id"), LOADED_AT).alias("lender_id"),
            F.to_date(F.min(statement)["updated_at"]).alias("opening_date"),
            F.to_date(F.max(statement)["updated_at"]).alias("closing_date"),
            (F.max(statement)["paid"] - F.min(statement)["paid"]).alias(
                "reported_amount"
            ),
        )
        .withColumn("reported_amount", F.col("reported_amount").cast(MONEY_TOTAL))
    )
    # Pre-aggregate by day to bound the rows per loan and avoid join skew.
    grouped_payments = filter_successful_payments(payments).groupBy(
        "loan_id", "payment_date"
    )
    daily_payments = grouped_payments.agg(F.sum("amount").alias("paid"))

    def sum_payments(condition: str) -> Column:
        return F.when(F.col("closing_date").isNotNull(), sum_money("paid", condition))

    verdict_expr = """
        CASE WHEN closing_date IS NULL THEN 'no_statement'
             WHEN reported_amount > received_amount THEN 'unsupported'
             WHEN reported_amount < received_amount THEN 'unbooked'
             ELSE 'match' END"""
    in_statement_period = "payment_date > opening_date AND payment_date <= closing_date"
    return (
        loans.join(daily_payments, "loan_id", "left")
        .groupBy(*loans.columns)
        .agg(
            sum_payments(in_statement_period).alias("received_amount"),
            sum_payments("payment_date > closing_date").alias("later_amount"),
        )
        .withColumn("verdict", F.expr(verdict_expr))
    )
