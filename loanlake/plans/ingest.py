"""CSV ingestion jobs.

Files are read from the spool tables in ``data_dir``, or from ``<inbox_dir>/<source>/`` if
``inbox_dir`` is set. Any error rejects the entire file. Valid files are upserted in arrival order:
new ids are inserted, and existing ids are updated with every column in the file, including nulls.
Values are stored as raw strings. Every file is logged, and logged files are not loaded again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.clock import PERIOD_END, Clock
from loanlake.functions.parsing import iso_date, money, number
from loanlake.scratch import new_scratch_path
from loanlake.sources import feeds
from loanlake.sources.book import Book
from loanlake.sources.csv_folder import CsvFolder, lay_out
from loanlake.sources.feeds import FEEDS, Feed
from loanlake.sources.inbox import Spool, read_lines, with_lineage
from loanlake.sources.lake import Lake
from loanlake.sources.landing import landing_table, load_feeds


def _load_and_read_landing(
    book: Book, lake_dir: str | None, inbox_dir: str | None, feed: Feed
) -> DataFrame:
    """Load a feed after its parent feeds and read its landing table."""
    lake = Lake(book.spark, lake_dir)
    parent_feeds = [
        candidate for candidate in FEEDS if candidate.source in feed.parents
    ]
    load_feeds(book, lake, inbox_dir, [*parent_feeds, feed])
    return landing_table(lake, feed).read().drop("file_id")


def ingest_loans(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    inbox_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Load loan files, validating ids, principals, rates, disbursement dates and statuses."""
    book = Book(spark, data_dir, clock)
    return _load_and_read_landing(book, lake_dir, inbox_dir, feeds.LOANS)


def ingest_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    inbox_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Load payment files, requiring a loan id, date, status and positive amount in every row."""
    book = Book(spark, data_dir, clock)
    return _load_and_read_landing(book, lake_dir, inbox_dir, feeds.PAYMENTS).drop(
        "created_at"
    )


def ingest_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    inbox_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Load call files after loan files, validating durations, transcripts and loan ids."""
    book = Book(spark, data_dir, clock)
    return _load_and_read_landing(book, lake_dir, inbox_dir, feeds.CALLS).drop(
        "created_at"
    )


def ingest_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    inbox_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Load SMS and chat message files."""
    book = Book(spark, data_dir, clock)
    return _load_and_read_landing(book, lake_dir, inbox_dir, feeds.MESSAGES).drop(
        "created_at"
    )


def ingest_crm(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    inbox_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Load CRM files, deduplicating each file to the most recently updated row per customer."""
    book = Book(spark, data_dir, clock)
    return _load_and_read_landing(book, lake_dir, inbox_dir, feeds.CRM).drop(
        "created_at"
    )


def ingest_tts(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    inbox_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Load voice reminder files."""
    book = Book(spark, data_dir, clock)
    return _load_and_read_landing(book, lake_dir, inbox_dir, feeds.TTS).drop(
        "created_at"
    )


def ingest_all_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    inbox_dir: str | None = None,
    clock: Clock = PERIOD_END,
    extra_feeds: Sequence[Feed] = (),
) -> DataFrame:
    """Load every feed, loans before calls, and return the load log with each file's status."""
    book = Book(spark, data_dir, clock)
    lake = Lake(spark, lake_dir)
    load_feeds(book, lake, inbox_dir, [*FEEDS, *extra_feeds])
    return lake.load_log.read().drop("logged_at")


def _scan_feed_csv(book: Book, inbox_dir: str | None, feed: Feed) -> DataFrame:
    """Read a feed's CSV files without validation. Spooled files are first written out as CSV."""
    inbox = CsvFolder(
        book.spark, inbox_dir or new_scratch_path(book.spark, "inbox"), numbered=False
    )
    if not inbox_dir:
        lay_out(Spool(book), feed.source, inbox.folder(feed.source).path)
    files = inbox.files(feed.source)
    lines = with_lineage(read_lines(inbox, feed, files), files)
    return lines.select(
        *feed.columns, "source_file", F.lit(book.clock.now).alias("ingested_at")
    )


def csv_scan_strings(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Read all message files as raw strings, adding the source file and ingestion timestamp."""
    return _scan_feed_csv(Book(spark, data_dir, clock), inbox_dir, feeds.MESSAGES)


def csv_scan_typed(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Read all lenders' loan files into one typed schema. Unparseable values become null."""
    return _scan_feed_csv(Book(spark, data_dir, clock), inbox_dir, feeds.LOANS).select(
        "loan_id",
        "borrower_id",
        "lender_id",
        money("principal_amount").alias("principal_amount"),
        number("interest_rate", "double").alias("interest_rate"),
        iso_date("disbursement_date").alias("disbursement_date"),
        "loan_status",
        "phone_number",
        "source_file",
        "ingested_at",
    )
