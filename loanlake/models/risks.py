"""Predict the probability of worsening delinquency, call success and payment failure.

Each model scores the current month and trains only on earlier months. Callers pass the
customers, payments and loan versions as of the last month-end.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.analytics.portfolio import at_next_month_end
from loanlake.functions.lending import aging_level, days_past_due, is_missed
from loanlake.functions.measures import ratio
from loanlake.models.classifier import (
    score_month,
    target_encoding_features,
    with_target_encoding,
)
from loanlake.operators.joins import join_lookup


def _with_risk_category(
    samples: DataFrame, customers: DataFrame, join_key: str
) -> DataFrame:
    ratings = customers.select(F.col("customer_id").alias(join_key), "risk_category")
    return join_lookup(samples, ratings, join_key)


def score_delinquency(
    snapshots: DataFrame, payments: DataFrame, customers: DataFrame, month: date
) -> DataFrame:
    """Score the risk that a loan ends ``month`` in a worse aging bucket.

    Covers loans that are active and performing at the start of the month. ``worsened`` is the
    observed outcome, or null while the month is still in progress.
    """
    level = aging_level(F.col("dpd_days"))
    monthly_counts = payments.groupBy(
        "loan_id", F.last_day("payment_date").alias("snapshot_date")
    ).agg(
        F.count_if(is_missed(F.col("payment_status"))).alias("missed"),
        F.count_if(F.col("payment_status") == "SUCCESS").alias("paid"),
    )
    running_window = Window.partitionBy("loan_id").orderBy("snapshot_date")
    # Use monthly averages: cumulative counts grow over time and would be learned as a trend.
    num_months = F.count("*").over(running_window)
    dpd_if_unpaid = days_past_due(
        F.col("loan_status"), F.col("due_date"), F.last_day("month")
    )
    samples = (
        snapshots.join(monthly_counts, ["loan_id", "snapshot_date"], "left")
        .fillna(0, ["missed", "paid"])
        .withColumn("month", F.date_add("snapshot_date", 1))
        .select(
            "loan_id",
            "borrower_id",
            "loan_status",
            "loan_aging_bucket",
            "month",
            (at_next_month_end(level) > level).alias("outcome"),
            (aging_level(dpd_if_unpaid) - level).alias("slip_if_unpaid"),
            (F.sum("missed").over(running_window) / num_months).alias("miss_rate"),
            (F.count_if(F.col("paid") == 0).over(running_window) / num_months).alias(
                "silent_rate"
            ),
            (F.count_if(level > 0).over(running_window) / num_months).alias(
                "late_rate"
            ),
            (F.col("paid") > 0).alias("paid_last_month"),
        )
        .filter("loan_status = 'ACTIVE' AND loan_aging_bucket != 'NPA'")
        .filter(F.col("month") <= month)
    )
    categorical_cols = (
        "loan_aging_bucket",
        "slip_if_unpaid",
        "paid_last_month",
        "risk_category",
    )
    scored = score_month(
        _with_risk_category(samples, customers, "borrower_id"),
        month,
        numbers={
            name: F.col(name) for name in ("miss_rate", "silent_rate", "late_rate")
        },
        categories={name: F.col(name) for name in categorical_cols},
    )
    return scored.selectExpr(
        "loan_id", "loan_aging_bucket", "outcome AS worsened", "score"
    )


def score_call_success(
    calls: DataFrame, customers: DataFrame, month: date
) -> DataFrame:
    """Score outbound calls in ``month`` using hour, risk category and customer/agent history."""
    outbound = (
        calls.filter("call_direction = 'OUTBOUND'")
        .selectExpr(
            "call_id",
            "customer_id",
            "agent_id",
            "call_hour",
            "trunc(call_date, 'month') AS month",
            "call_success_flag AS outcome",
        )
        .filter(F.col("month") <= month)
    )
    samples = _with_risk_category(outbound, customers, "customer_id")
    for entity_col in ("customer_id", "agent_id"):
        samples = with_target_encoding(samples, outbound, entity_col, month)
    scored = score_month(
        samples,
        month,
        numbers=target_encoding_features("customer_id", "agent_id"),
        categories={name: F.col(name) for name in ("call_hour", "risk_category")},
    )
    return scored.selectExpr("call_id", "outcome AS call_success_flag", "score")


def score_payment_failure(
    payments: DataFrame, snapshots: DataFrame, customers: DataFrame, month: date
) -> DataFrame:
    """Score settled payments in ``month`` using amount, method, arrears and customer history."""
    settled = (
        payments.filter("payment_status != 'PENDING'")
        .select(
            "payment_id",
            "loan_id",
            "customer_id",
            "amount",
            "payment_method",
            F.trunc("payment_date", "month").alias("month"),
            is_missed(F.col("payment_status")).alias("outcome"),
        )
        .filter(F.col("month") <= month)
    )
    opening_snapshots = snapshots.selectExpr(
        "loan_id", "snapshot_date + 1 AS month", "loan_aging_bucket", "emi_amount"
    )
    payments_with_risk = _with_risk_category(settled, customers, "customer_id")
    samples = join_lookup(payments_with_risk, opening_snapshots, ["loan_id", "month"])
    amounts = {"amount": F.col("amount"), "instalments": ratio("amount", "emi_amount")}
    scored = score_month(
        with_target_encoding(samples, settled, "customer_id", month),
        month,
        numbers={
            name: F.log1p(F.greatest(amount, F.lit(0)))
            for name, amount in amounts.items()
        }
        | target_encoding_features("customer_id"),
        categories={
            name: F.col(name)
            for name in ("payment_method", "loan_aging_bucket", "risk_category")
        },
    )
    return scored.selectExpr("payment_id", "outcome AS failed", "score")
