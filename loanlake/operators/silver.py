"""Bronze-to-silver transforms: one typed row per id, with derived columns shared by all reports.

The ``typed_*`` transforms are row-level, so they apply to streams and version histories as well
as latest versions. Rows are never dropped because of unparseable values.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions import lending
from loanlake.functions.measures import or_else
from loanlake.functions.parsing import (
    blank_to_null,
    code,
    iso_date,
    moment,
    money,
    whole,
)
from loanlake.operators.joins import join_lookup
from loanlake.operators.ordered import with_row_numbers
from loanlake.operators.versions import LOADED_AT

_PAYMENT_STATUS_COLUMNS = ("gateway_status", "payment_status", "status")


def _texts(*names: str) -> list[Column]:
    return [blank_to_null(name).alias(name) for name in names]


def _normalize_codes(*names: str) -> list[Column]:
    return [code(name).alias(name) for name in names]


def _parse_amounts(*names: str) -> list[Column]:
    return [or_else(money(name), 0).alias(name) for name in names]


def typed_loans(raw: DataFrame) -> DataFrame:
    """Parse raw loans, without aging columns. Some lenders send only ``next_due_date``."""
    return raw.select(
        "loan_id",
        *_texts("borrower_id", "lender_id"),
        *_parse_amounts("principal_amount", "emi_amount", "total_paid"),
        or_else(whole("tenure_months"), lending.DEFAULT_TENURE_MONTHS).alias(
            "tenure_months"
        ),
        *_normalize_codes("loan_status"),
        F.coalesce(iso_date("due_date"), iso_date("next_due_date")).alias("due_date"),
        iso_date("disbursement_date").alias("disbursement_date"),
        LOADED_AT,
    )


def with_aging_columns(loans: DataFrame, today: date | Column) -> DataFrame:
    """Add or refresh days past due, aging bucket, NPA flag and overdue amount."""
    status = F.col("loan_status")
    dpd_days = F.col("dpd_days")
    days_past_due = lending.days_past_due(status, F.col("due_date"), F.lit(today))
    return loans.withColumn("dpd_days", days_past_due).withColumns(
        {
            "loan_aging_bucket": lending.aging_bucket(dpd_days),
            "npa_flag": lending.is_non_performing(status, dpd_days),
            "overdue_amount": lending.open_balance(
                F.col("principal_amount"), F.col("total_paid")
            ),
        }
    )


def typed_payments(raw: DataFrame) -> DataFrame:
    """Parse raw payments and normalize the status to one of four values.

    The gateway status takes precedence over the lender's status.
    """
    status_columns = [name for name in _PAYMENT_STATUS_COLUMNS if name in raw.columns]
    parsed = raw.select(
        "payment_id",
        *_texts("loan_id", "customer_id", "transaction_id"),
        *_parse_amounts("amount"),
        iso_date("payment_date").alias("payment_date"),
        *_normalize_codes("payment_method"),
        F.coalesce(*map(code, status_columns)).alias("payment_status"),
        LOADED_AT,
    )
    return parsed.withColumn(
        "payment_status", lending.payment_status(F.col("payment_status"))
    )


def with_instalments(
    payments: DataFrame, loans: DataFrame, *loan_columns: str
) -> DataFrame:
    """Compare each payment with its loan's instalment, which is 0 for an unknown loan."""
    amount = F.col("amount")
    instalment = or_else("emi_amount", 0)
    loan_terms = loans.select("loan_id", "emi_amount", *loan_columns)
    return join_lookup(payments, loan_terms, "loan_id").withColumns(
        {
            "emi_amount": instalment,
            "bounce_flag": F.col("payment_status") == "BOUNCED",
            "partial_pay_flag": lending.is_partial_payment(amount, instalment),
            "collection_efficiency": lending.instalment_coverage(amount, instalment),
        }
    )


def typed_calls(raw: DataFrame) -> DataFrame:
    """Parse raw calls and add success and contact-hour flags.

    ``duration_seconds`` is the legacy name for ``call_duration_sec``.
    """
    duration_sec = F.coalesce(
        whole("call_duration_sec"), whole("duration_seconds"), F.lit(0)
    )
    hour = F.hour("call_start_time")
    return raw.select(
        "call_id",
        *_texts("loan_id", "customer_id", "agent_id", "transcript"),
        moment("call_start_time").alias("call_start_time"),
        duration_sec.cast("bigint").alias("call_duration_sec"),
        *_normalize_codes("call_status", "call_direction"),
        LOADED_AT,
    ).withColumns(
        {
            "call_date": F.to_date("call_start_time"),
            "call_success_flag": lending.is_conversation(
                F.col("call_status"), F.col("call_duration_sec")
            ),
            "call_hour": hour,
            "is_within_hours": lending.is_contact_hour(hour),
        }
    )


def attempt_order() -> Column:
    """Return the sort key for calls within a loan: start time (nulls last), then call id."""
    return F.struct(
        F.isnull("call_start_time").alias("untimed"), "call_start_time", "call_id"
    )


def with_attempt_numbers(calls: DataFrame) -> DataFrame:
    """Add ``contact_attempt_seq``. Output is range-partitioned by loan and attempt, nulls last."""
    loan_key = F.struct(F.isnull("loan_id").alias("unknown"), "loan_id")
    sort_key = attempt_order().withField(
        "call_start_time", F.unix_micros("call_start_time")
    )
    numbered = with_row_numbers(calls, loan_key, sort_key, "contact_attempt_seq")
    return numbered.withColumn(
        "contact_attempt_seq", F.col("contact_attempt_seq").cast("int")
    )


def clean_messages(raw: DataFrame) -> DataFrame:
    """Parse raw messages and add a business-hours flag.

    The carrier's delivery status takes precedence over the sender's status.
    """
    status = F.coalesce(code("delivery_status"), code("status"), F.lit("UNKNOWN"))
    hour = F.hour("sent_time")
    return raw.select(
        "message_id",
        *_texts("customer_id"),
        *_normalize_codes("channel"),
        moment("sent_time").alias("sent_time"),
        moment("delivered_time").alias("delivered_time"),
        status.alias("delivery_status"),
        blank_to_null("message_text").alias("message_body"),
        LOADED_AT,
    ).withColumns(
        {"sent_hour": hour, "within_business_hours": lending.is_contact_hour(hour)}
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "customer_id",
        *_texts("name", "phone_number"),
        *_normalize_codes("email", "risk_category"),
        LOADED_AT,
    )


def clean_reminders(raw: DataFrame) -> DataFrame:
    return raw.select(
        "tts_id",
        *_texts("customer_id", "message_text"),
        *_normalize_codes("language", "status"),
        moment("delivery_time").alias("delivery_time"),
    )


def clean_agents(raw: DataFrame) -> DataFrame:
    return raw.select("agent_id", *_texts("name", "branch_id"))


def with_branch(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Add ``branch_id`` ('unknown' if missing) and ``listed_agent`` (null if not in ``agents``)."""
    agent_lookup = agents.selectExpr(
        "agent_id", "agent_id AS listed_agent", "branch_id"
    )
    return join_lookup(calls, agent_lookup, "agent_id").fillna("unknown", ["branch_id"])


def filter_successful_payments(payments: DataFrame) -> DataFrame:
    return payments.filter("payment_status = 'SUCCESS'")
