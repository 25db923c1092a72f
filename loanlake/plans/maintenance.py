"""Table maintenance jobs: inserts, merges and compaction."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.analytics.contacts import aggregate_monthly_calls
from loanlake.clock import PERIOD_END, Clock, start_of, to_micros
from loanlake.functions.measures import percent
from loanlake.functions.parsing import is_non_blank, money, whole
from loanlake.operators import marts, silver
from loanlake.operators.merges import find_new_rows, summed, with_defaults
from loanlake.operators.versions import (
    LOADED_AT,
    deduplicate_by_key,
    get_first_versions,
)
from loanlake.quality.audits import summarize_compaction
from loanlake.quality.validation import FeedValidation
from loanlake.session import run_concurrently, union_all
from loanlake.sources import feeds, schemas
from loanlake.sources.book import Book
from loanlake.sources.csv_folder import open_inbox
from loanlake.sources.inbox import file_has_column
from loanlake.sources.lake import Lake
from loanlake.sources.live_book import open_lake

ACTIVITY_TABLES = ("payments_raw", "calls_raw", "messages_raw", "tts_reminders")


def column_defaults(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    inbox_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Cast and register new loans from valid files, using defaults for columns a file lacks."""
    book = Book(spark, data_dir, clock)
    validated = FeedValidation(
        open_inbox(book, inbox_dir), feeds.LOANS, clock.today
    ).checked()
    accepted_df = validated.accepted_lines
    typed_df = deduplicate_by_key(
        accepted_df, ["loan_id"], ["updated_at", "file_id"]
    ).withColumns(
        {
            "principal_amount": money("principal_amount"),
            "emi_amount": money("emi_amount"),
            "tenure_months": whole("tenure_months"),
            "dpd_days": whole("days_overdue"),
            "created_at": F.col("updated_at"),
        }
    )
    column_present = {
        "tenure_months": file_has_column(feeds.LOANS, "tenure_months"),
        "dpd_days": file_has_column(feeds.LOANS, "days_overdue"),
    }
    incoming_df = with_defaults(typed_df, schemas.NEW_LOAN_DEFAULTS, column_present)

    register = Lake(spark, lake_dir).table(
        "registers/new_loans", schemas.NEW_LOANS, ["loan_id"]
    )
    existing_ids = (
        book.table("loans_raw")
        .select("loan_id")
        .union(register.read().select("loan_id"))
    )
    register.append(find_new_rows(existing_ids, incoming_df, "loan_id"))
    return register.read()


def insert_if_absent(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Insert missing customers into the customer register, leaving existing rows unchanged.

    CRM customers get their latest details. Those found only in activity tables get just an id.
    """
    book, lake = open_lake(spark, data_dir, lake_dir)
    key = "customer_id"
    crm_df = book.current("crm_raw").withColumn("inserted", F.lit(False))
    activity_ids = union_all(book.table(name).select(key) for name in ACTIVITY_TABLES)
    id_only_df = (
        activity_ids.filter(is_non_blank(key))
        .distinct()
        .withColumn("inserted", F.lit(True))
    )

    register = lake.table("registers/customers", crm_df.schema, [key])
    for incoming_df in (crm_df, union_all([crm_df.limit(0), id_only_df])):
        register.append(find_new_rows(register.read(), incoming_df, key))
    return register.read().select(key, "name", "risk_category", "inserted")


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    book: Book | None = None,
) -> DataFrame:
    """Write copies of the bronze tables with only the latest versions, and count removed rows."""
    default_book, lake = open_lake(spark, data_dir, lake_dir)
    book = book or default_book

    def compact(name: str) -> DataFrame:
        key = schemas.ID_COLUMNS[name]
        compacted_table = lake.compacted(name)
        compacted_table.replace(book.current(name))
        stats_df = summarize_compaction(book.table(name), compacted_table.read(), key)
        return stats_df.select(F.lit(name).alias("table_name"), "*")

    compactions = [partial(compact, name) for name in schemas.BRONZE_TABLES]
    return union_all(run_concurrently(spark, compactions))


def merge_additive(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
    opened_days_ago: int = 15,
) -> DataFrame:
    """Incrementally update the call summary per agent and month, then derive success rates.

    Only each call's first version counts, so the input is append-only and its sums are additive.
    A new summary is initialized with the calls loaded before the day ``opened_days_ago`` days
    ago. ``calls_added`` is the number of calls in the latest batch.
    """
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    raw_df = book.table("calls_raw")
    calls = silver.typed_calls(get_first_versions(raw_df, "call_id"))
    load_micros = F.unix_micros(LOADED_AT)
    key = ["agent_id", "report_month"]
    initial_watermark = (
        to_micros(start_of(clock.today - timedelta(opened_days_ago))) - 1
    )
    initial_totals = aggregate_monthly_calls(
        calls.filter(load_micros <= initial_watermark)
    )

    # Each write is tagged with its watermark: the last load time it covers, in microseconds.
    summary = lake.summed("gold/agent_monthly_calls", initial_totals.schema, key)
    if not summary.exists:
        summary.add(initial_totals, str(initial_watermark))
    watermark = int(summary.last_tag)
    new_watermark = max(
        raw_df.agg(F.max(load_micros)).first()[0] or watermark,
        watermark,
        initial_watermark + 1,
    )
    summary.add(
        aggregate_monthly_calls(
            calls.filter(load_micros.between(watermark + 1, new_watermark))
        ),
        str(new_watermark),
    )

    added_df = summary.rows_tagged(str(new_watermark)).select(
        *key, F.col("total_calls").alias("calls_added")
    )
    merged_df = summed([summary.read(), added_df], key)
    return merged_df.withColumn(
        "call_success_rate", percent("calls_completed", "total_calls")
    )


def merge_replacing(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Upsert today's open loans into a persistent worklist keyed by agent and loan.

    A new worklist is initialized as of the previous month-end. Rows missing from today's list,
    such as those of loans that have since closed, are left unchanged.
    """
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    key = ["agent_id", "loan_id"]

    def build_worklist(as_of_book: Book, loans: DataFrame) -> DataFrame:
        return marts.worklist(
            loans, as_of_book.calls, as_of_book.agents, as_of_book.clock
        ).select(
            *key,
            F.lit(as_of_book.clock.today).alias("snapshot_date"),
            "dpd_days",
            "overdue_amount",
            "last_call_at",
            "last_call_status",
        )

    month_end_book = book.as_known_on(clock.previous_month_end)
    initial_df = build_worklist(month_end_book, month_end_book.loans)
    worklist_table = lake.keyed("gold/standing_worklist", initial_df.schema, key)
    worklist_table.create_if_absent(initial_df)
    existing_keys = worklist_table.read().select(*key, F.lit(True).alias("was_stored"))
    worklist_table.merge(
        build_worklist(book, book.loans.filter("NOT loan_status <=> 'CLOSED'"))
    )

    action = (
        F.when(F.col("snapshot_date") != clock.today, "kept")
        .when(F.col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    merged_df = worklist_table.read().join(existing_keys, key, "left")
    return merged_df.select(
        *key, action.alias("merge_action"), *initial_df.drop(*key).columns
    )
