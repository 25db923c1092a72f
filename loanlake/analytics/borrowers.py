"""Borrower-level aggregates and groups of customers linked by shared contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.measures import sum_money, sum_or_zero
from loanlake.operators.components import connected_components
from loanlake.operators.joins import join_lookup
from loanlake.operators.silver import filter_successful_payments
from loanlake.scratch import materialize

PHONE_DIGITS = 10


def build_borrower_overview(
    loans: DataFrame,
    payments: DataFrame,
    calls: DataFrame,
    interactions: DataFrame,
    messages: DataFrame,
    reminders: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Return one summary row per borrower. Activity is pre-aggregated to avoid join fan-out."""
    payment_stats = (
        filter_successful_payments(payments)
        .groupBy("loan_id")
        .agg(F.sum("amount").alias("paid"), F.max("payment_date").alias("paid_on"))
    )
    call_stats = calls.groupBy("loan_id").agg(
        F.count("*").alias("calls"), F.max("call_start_time").alias("called_at")
    )
    interaction_counts = interactions.groupBy("loan_id").agg(
        F.count("*").alias("interactions")
    )
    borrowers = (
        loans.filter("borrower_id IS NOT NULL")
        .join(payment_stats, "loan_id", "left")
        .join(call_stats, "loan_id", "left")
        .join(interaction_counts, "loan_id", "left")
        .groupBy("borrower_id")
        .agg(
            F.count("*").alias("loans"),
            sum_money("overdue_amount").alias("overdue_amount"),
            F.max("dpd_days").alias("max_dpd_days"),
            F.bool_or("npa_flag").alias("any_npa"),
            sum_money("paid").alias("amount_paid"),
            F.max("paid_on").alias("last_payment_date"),
            sum_or_zero("calls").alias("calls"),
            F.max("called_at").alias("last_call_at"),
            sum_or_zero("interactions").alias("interactions"),
        )
    )
    borrower_id = F.col("customer_id").alias("borrower_id")
    profiles = customers.select(borrower_id, "name", "risk_category")
    message_counts = messages.groupBy(borrower_id).agg(F.count("*").alias("messages"))
    reminder_counts = reminders.groupBy(borrower_id).agg(
        F.count("*").alias("reminders")
    )
    return (
        borrowers.join(profiles, "borrower_id", "left")
        .join(message_counts, "borrower_id", "left")
        .join(reminder_counts, "borrower_id", "left")
        .select(*profiles.columns, *borrowers.columns[1:], "messages", "reminders")
        .fillna(0, ["messages", "reminders"])
    )


def build_shared_contact_edges(customers: DataFrame) -> DataFrame:
    """Build edges from each customer to the lowest customer id with the same phone or email.

    This avoids generating all pairs. Short phone numbers and the all-zero placeholder are ignored.
    """
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    is_valid_phone = (F.length(digits) >= PHONE_DIGITS) & ~digits.endswith(
        "0" * PHONE_DIGITS
    )
    contact_detail = F.posexplode(
        F.array(F.when(is_valid_phone, digits), "email")
    ).alias("kind", "detail")
    contact_details = customers.select("customer_id", contact_detail).filter(
        "detail IS NOT NULL"
    )
    shared_details = (
        contact_details.groupBy("kind", "detail")
        .agg(F.min("customer_id").alias("least_id"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return join_lookup(
        contact_details, shared_details, ["kind", "detail"], "inner"
    ).select("customer_id", "least_id")


def find_linked_customer_groups(customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Return each customer's linked group (connected component) with its size and loan exposure."""
    components = connected_components(build_shared_contact_edges(customers)).toDF(
        "customer_id", "component"
    )
    exposure = loans.groupBy(F.col("borrower_id").alias("customer_id")).agg(
        F.count("*").alias("loans"),
        F.count_if("npa_flag").alias("npa_loans"),
        F.sum("principal_amount").alias("principal"),
    )
    members = materialize(
        customers.select("customer_id")
        .join(components, "customer_id", "left")
        .join(exposure, "customer_id", "left")
        .withColumn("component", F.coalesce("component", "customer_id")),
        "members",
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        sum_or_zero("loans").alias("group_loans"),
        sum_or_zero("npa_loans").alias("group_npa_loans"),
        sum_money("principal").alias("group_principal"),
    )
    return join_lookup(
        members.select("customer_id", "component"), groups, "component"
    ).drop("component")
