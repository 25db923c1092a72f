"""Schema definitions for the input tables and the tables written by jobs."""

from __future__ import annotations

# The columns of each source, all strings. The first is the id column.
SOURCE_COLUMNS = {
    "loans_raw": (
        "loan_id",
        "borrower_id",
        "lender_id",
        "principal_amount",
        "outstanding_amount",
        "emi_amount",
        "interest_rate",
        "tenure_months",
        "total_paid",
        "due_date",
        "next_due_date",
        "days_overdue",
        "loan_status",
        "disbursement_date",
        "phone_number",
    ),
    "payments_raw": (
        "payment_id",
        "customer_id",
        "loan_id",
        "amount",
        "payment_date",
        "payment_method",
        "transaction_id",
        "status",
        "gateway_status",
    ),
    "calls_raw": (
        "call_id",
        "loan_id",
        "customer_id",
        "agent_id",
        "call_start_time",
        "call_end_time",
        "call_duration_sec",
        "duration_seconds",
        "phone_number",
        "transcript",
        "asr_confidence",
        "call_direction",
        "call_status",
    ),
    "messages_raw": (
        "message_id",
        "customer_id",
        "channel",
        "message_text",
        "sent_time",
        "delivered_time",
        "read_time",
        "status",
        "delivery_status",
    ),
    "crm_raw": (
        "customer_id",
        "name",
        "phone_number",
        "email",
        "address",
        "risk_category",
        "last_updated",
    ),
    "tts_reminders": (
        "tts_id",
        "customer_id",
        "message_text",
        "language",
        "delivery_time",
        "status",
    ),
}

BRONZE_TABLES = ("loans_raw", "payments_raw", "calls_raw", "messages_raw", "crm_raw")


def string_columns_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"`{column}` string" for column in columns)


def _build_raw_schema(table: str) -> str:
    lineage_ddl = "source_file string, updated_at timestamp"
    loaded_at_ddl = ", etl_loaded_at timestamp" if table in BRONZE_TABLES else ""
    return f"{string_columns_ddl(SOURCE_COLUMNS[table])}, {lineage_ddl}{loaded_at_ddl}"


INPUT_SCHEMAS = {
    **{table: _build_raw_schema(table) for table in SOURCE_COLUMNS},
    "crm_interactions": """
        crm_id string, loan_id string, customer_id string, interaction_type string,
        interaction_date timestamp, notes string, created_at timestamp, updated_at timestamp""",
    "agents": "agent_id string, name string, branch_id string",
    "ingestion_log": """
        log_id bigint, source string, file_name string, row_count bigint, logged_at timestamp,
        status string, error_msg string""",
    "etl_cursors": "source string, cursor_text string",
    "feed_files": """
        file_id bigint, source string, file_name string, arrived_at timestamp,
        header_line string""",
    "feed_lines": "file_id bigint, row_no bigint, csv_line string",
}

ID_COLUMNS = {
    **{table: columns[0] for table, columns in SOURCE_COLUMNS.items()},
    "crm_interactions": "crm_id",
    "agents": "agent_id",
}

LOAD_LOG = """
    file_id bigint, source string, file_name string, status string, total_rows bigint,
    rows_written bigint, rows_skipped bigint, rows_warned bigint, error_msg string,
    logged_at timestamp"""

QUARANTINE = (
    "file_id bigint, row_no bigint, source string, reasons string, csv_line string"
)

NEW_LOANS = """
    loan_id string, borrower_id string, principal_amount decimal(15,2), emi_amount decimal(15,2),
    tenure_months int, dpd_days int, npa_flag boolean, created_at timestamp"""
NEW_LOAN_DEFAULTS = {"tenure_months": 12, "dpd_days": 0, "npa_flag": False}

SILVER_LOANS = """
    loan_id string, borrower_id string, lender_id string, principal_amount decimal(15,2),
    emi_amount decimal(15,2), tenure_months int, loan_status string, due_date date,
    disbursement_date date, total_paid decimal(15,2), dpd_days int, loan_aging_bucket string,
    npa_flag boolean, overdue_amount decimal(15,2), etl_loaded_at timestamp,
    refreshed_at timestamp"""

SILVER_PAYMENTS = """
    payment_id string, loan_id string, customer_id string, amount decimal(15,2),
    emi_amount decimal(15,2), payment_date date, payment_status string, bounce_flag boolean,
    partial_pay_flag boolean, collection_efficiency double, etl_loaded_at timestamp,
    payment_method string, transaction_id string, refreshed_at timestamp"""

SILVER_CALLS = """
    call_id string, loan_id string, customer_id string, agent_id string,
    call_start_time timestamp, call_duration_sec bigint, call_status string,
    call_direction string, transcript string, call_success_flag boolean, call_hour int,
    is_within_hours boolean, contact_attempt_seq int, etl_loaded_at timestamp,
    call_date date, refreshed_at timestamp"""

SILVER_MESSAGES = """
    message_id string, customer_id string, channel string, sent_time timestamp,
    delivery_status string, message_body string, sent_hour int, within_business_hours boolean,
    etl_loaded_at timestamp, delivered_time timestamp, refreshed_at timestamp"""

PORTFOLIO = """
    lender_id string, loan_aging_bucket string, total_loans_count bigint,
    total_principal_disbursed decimal(25,2), npa_count bigint, npa_amount decimal(25,2),
    total_collected_today decimal(25,2), collection_efficiency_pct double"""

LIFETIME_PORTFOLIO = """
    lender_id string, loan_aging_bucket string, total_loans_count bigint,
    total_principal_disbursed decimal(25,2), npa_count bigint, npa_amount decimal(25,2),
    total_collected decimal(25,2), total_collected_success decimal(25,2),
    collection_efficiency_pct double"""

WORKLIST = """
    agent_id string, loan_id string, borrower_name string, dpd_days int,
    overdue_amount decimal(15,2), loan_aging_bucket string, last_call_at timestamp,
    last_call_status string, last_call_duration bigint, followup_due boolean,
    calls_today bigint"""

BRANCH_SUMMARY = """
    branch_id string, report_date date, agents_active_today bigint, total_calls_made bigint,
    calls_successful bigint, collection_today decimal(25,2), collection_target decimal(25,2),
    target_achievement_pct double, avg_call_duration double, followups_pending bigint"""

BRANCH_EXPORT = BRANCH_SUMMARY.replace("report_date date", "report_date string")

BRANCH_TARGETS = """
    branch_id string, report_date date, instalments_due decimal(25,2),
    collection_amount decimal(25,2), collection_target decimal(25,2),
    target_achievement_pct double"""

SCORECARD = """
    agent_id string, report_date date, total_calls bigint, calls_completed bigint,
    call_success_rate double, total_talk_time_min double, avg_call_duration_sec double,
    amount_collected decimal(25,2), loans_resolved bigint"""
