"""Data-quality reports on pending files, pending changes and stored tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.clock import PERIOD_END, Clock
from loanlake.plans.publishing import SILVER_BUILDERS
from loanlake.quality import audits, profiles
from loanlake.quality.quarantine import quarantine_invalid_lines
from loanlake.quality.rules import ERROR, WARNING
from loanlake.quality.validation import FeedValidation, summarize_violations
from loanlake.session import run_concurrently, union_all
from loanlake.sources import schemas
from loanlake.sources.book import Book
from loanlake.sources.changes import (
    CHANGE_SOURCES,
    ChangeSource,
    daily_checks,
    opening_cursors,
    stored_position,
)
from loanlake.sources.csv_folder import open_inbox
from loanlake.sources.feeds import FEEDS, Feed, group_by_dependency_level
from loanlake.sources.inbox import Inbox
from loanlake.sources.lake import Lake
from loanlake.sources.landing import read_load_log
from loanlake.sources.live_book import open_book, open_lake

# Each table's foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    "loans_raw": {"borrower_id": "crm_raw"},
    "payments_raw": {"loan_id": "loans_raw"},
    "calls_raw": {"loan_id": "loans_raw", "agent_id": "agents"},
    "messages_raw": {"customer_id": "crm_raw"},
    "tts_reminders": {"customer_id": "crm_raw"},
    "crm_interactions": {"loan_id": "loans_raw"},
}


def _open_pending_inbox(
    book: Book, lake_dir: str | None, inbox_dir: str | None
) -> Inbox:
    """Open the inbox. If ``lake_dir`` is set, exclude files that the lake has already processed."""
    return open_inbox(
        book, inbox_dir, Lake(book.spark, lake_dir).load_log if lake_dir else None
    )


def _validate_all_feeds(book: Book, inbox: Inbox) -> list[FeedValidation]:
    """Validate every feed. Foreign keys may reference stored ids or ids in valid pending files."""
    validations: dict[str, FeedValidation] = {}
    pending_files = inbox.files(*(feed.source for feed in FEEDS))
    parents = {source for feed in FEEDS for source in feed.parents}

    def get_known_ids(parent: FeedValidation) -> DataFrame:
        return (
            book.table(parent.feed.table)
            .select(parent.feed.key)
            .union(parent.valid_ids())
        )

    def validate_feed(feed: Feed) -> DataFrame:
        validations[feed.source] = FeedValidation(
            inbox,
            feed,
            book.clock.today,
            files=[file for file in pending_files if file.source == feed.source],
            known={
                source: get_known_ids(validations[source]) for source in feed.parents
            },
            single_pass=feed.source not in parents,
        )
        return validations[feed.source].violations

    for group in group_by_dependency_level(FEEDS):
        run_concurrently(book.spark, [partial(validate_feed, feed) for feed in group])
    return list(validations.values())


def validation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    inbox_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Report each rule that a pending file violates, with a count and the first 25 row numbers."""
    book = open_book(spark, data_dir, lake_dir, clock)
    inbox = _open_pending_inbox(book, lake_dir, inbox_dir)
    return summarize_violations(_validate_all_feeds(book, inbox))


def validation_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    inbox_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Return one row per pending file for its supplier, with validity, violations and profile.

    ``errors`` and ``warnings`` list ``rule:column``; ``null_counts`` is a JSON object by column.
    """
    book = open_book(spark, data_dir, lake_dir, clock)
    inbox = _open_pending_inbox(book, lake_dir, inbox_dir)

    def format_violations(severity: str) -> Column:
        label = F.when(
            F.col("severity") == severity, F.concat_ws(":", "rule_name", "column_name")
        )
        return F.concat_ws(";", F.sort_array(F.collect_list(label)))

    violations_df = (
        summarize_violations(_validate_all_feeds(book, inbox))
        .groupBy("file_id")
        .agg(
            format_violations(ERROR).alias("errors"),
            format_violations(WARNING).alias("warnings"),
        )
    )
    null_counts = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("column_name", "null_count")))
    )
    nulls_by_file = profiles.profile_missing_values(inbox, FEEDS).groupBy("file_id")
    return (
        profiles.profile_duplicate_ids(inbox, FEEDS)
        .drop("resent_ids")
        .join(
            nulls_by_file.agg(F.to_json(null_counts).alias("null_counts")),
            "file_id",
            "left",
        )
        .join(violations_df, "file_id", "left")
        .fillna("", ["errors", "warnings"])
        .withColumns(
            {"is_valid": F.col("errors") == "", "checked_at": F.lit(clock.now)}
        )
    )


def feed_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Store valid lines from the spooled files, and quarantine invalid ones with their reasons."""
    lake = Lake(spark, lake_dir)
    quarantine_invalid_lines(Book(spark, data_dir, clock), lake, FEEDS)
    return lake.quarantine.read()


def null_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Count the null and blank values in every column of every pending file."""
    book = open_book(spark, data_dir, lake_dir)
    return profiles.profile_missing_values(
        _open_pending_inbox(book, lake_dir, inbox_dir), FEEDS
    )


def duplicate_count(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Count duplicate ids within each pending file, and ids already sent in an earlier file."""
    book = open_book(spark, data_dir, lake_dir)
    return profiles.profile_duplicate_ids(
        _open_pending_inbox(book, lake_dir, inbox_dir), FEEDS
    )


def check_foreign_key(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    book: Book | None = None,
) -> DataFrame:
    """Find loan, agent and customer ids in current rows that are missing from the parent table."""
    book = book or open_book(spark, data_dir, lake_dir)

    def select_ids(table: str) -> DataFrame:
        return book.table(table).select(schemas.ID_COLUMNS[table])

    return union_all(
        audits.find_orphan_keys(
            book.current(table),
            schemas.ID_COLUMNS[table],
            {column: select_ids(parent) for column, parent in parents.items()},
        ).select(F.lit(table).alias("table_name"), "*")
        for table, parents in FOREIGN_KEYS.items()
    )


def check_extract_contract(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Check each day's pending changes for required columns and parseable principal amounts."""
    book, lake = open_lake(spark, data_dir, lake_dir)
    initial_cursors = opening_cursors(book.table("etl_cursors"))

    def check_source(source: ChangeSource) -> DataFrame:
        cursor = stored_position(lake, source, initial_cursors[source.name]).cursor
        return daily_checks(source, book.as_found(source.table), cursor)

    return union_all(map(check_source, CHANGE_SOURCES))


def row_count_variance(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    lookback: int = 7,
    tolerance_pct: int = 50,
) -> DataFrame:
    """Flag loads whose row count deviates too far from their source's recent average.

    Reads the lake's load log if ``lake_dir`` is set, and the ingestion log otherwise.
    """
    if lake_dir:
        log_df = read_load_log(Lake(spark, lake_dir))
    else:
        log_df = Book(spark, data_dir).table("ingestion_log")
    return audits.detect_volume_anomalies(log_df, lookback, tolerance_pct)


def silver_gold_gate(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Check that each silver table, stored or freshly built, has rows and unique, non-blank ids."""
    book = Book(spark, data_dir)
    return audits.evaluate_quality_gate(
        {
            name: (
                table.read() if lake_dir else SILVER_BUILDERS[name](book),
                table.key[0],
            )
            for name, table in Lake(spark, lake_dir).silver.items()
        }
    )


def load_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    book: Book | None = None,
) -> DataFrame:
    """Reconcile the ingestion log against the stored rows for each file to find missing loads."""
    book = book or open_book(spark, data_dir, lake_dir)
    stored_by_source = {
        feed.source: book.table(feed.table).select(feed.key, "source_file")
        for feed in FEEDS
    }
    return audits.reconcile_loads(book.table("ingestion_log"), stored_by_source)
