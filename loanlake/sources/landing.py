"""Load incoming files into the landing tables, which hold the current row for each id."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.clock import TIMESTAMP_STEP, Clock, from_micros
from loanlake.functions.parsing import moment
from loanlake.operators.joins import having_keys
from loanlake.operators.merges import apply_upserts
from loanlake.operators.versions import LOADED_AT
from loanlake.quality.validation import (
    ValidatedFiles,
    FeedValidation,
    ValidationResult,
    format_findings,
)
from loanlake.session import run_concurrently, create_local_df, union_all
from loanlake.sources import schemas
from loanlake.sources.book import Book
from loanlake.sources.csv_folder import open_inbox
from loanlake.sources.feeds import Feed, group_by_dependency_level
from loanlake.sources.inbox import FeedFile, file_has_column
from loanlake.sources.lake import BRONZE_ROUTES, LANDED, Lake
from loanlake.sources.tables import KeyedTable, Table

# These identify the last file that contained a landing row. Initial rows have no ``file_id``.
LINEAGE_COLUMNS = ("file_id", "source_file", "updated_at")
FILES_PER_LOAD = 10_000


def landing_schema(feed: Feed) -> str:
    lineage_ddl = (
        "file_id bigint, source_file string, created_at timestamp, updated_at timestamp"
    )
    return f"{schemas.string_columns_ddl(feed.columns)}, {lineage_ddl}"


def landing_table(lake: Lake, feed: Feed) -> KeyedTable:
    return lake.keyed(f"landing/{feed.source}", landing_schema(feed), [feed.key])


def get_initial_rows(book: Book, feed: Feed) -> DataFrame:
    """Return the latest stored row for each id, to seed a landing table on its first load."""
    source_df = book.table(feed.table)
    if LOADED_AT not in source_df.columns:
        return source_df.selectExpr(
            "*", "updated_at AS created_at", "bigint(NULL) AS file_id"
        )
    values = F.struct(*source_df.drop(feed.key).columns)
    return (
        source_df.groupBy(feed.key)
        .agg(
            F.max_by(values, LOADED_AT).alias("latest"),
            F.min("updated_at").alias("created_at"),
        )
        .selectExpr(feed.key, "latest.*", "created_at", "bigint(NULL) AS file_id")
    )


def delivery_tag(files: Sequence[FeedFile]) -> str:
    listing = ",".join(sorted(f"{file.source}/{file.file_id}" for file in files))
    return "files-" + hashlib.blake2b(listing.encode(), digest_size=10).hexdigest()


def log_verdicts(
    load_log: Table, results: Sequence[ValidationResult], clock: Clock
) -> None:
    """Append one row per file to the load log, including rejected files."""
    rows = [
        (
            result.file.file_id,
            result.file.source,
            result.file.file_name,
            result.status,
            result.total_rows,
            result.total_rows if result.is_valid else 0,
            0 if result.is_valid else result.total_rows,
            result.rows_warned,
            "; ".join(format_findings(result.errors)) or None,
            clock.now,
        )
        for result in results
    ]
    if rows:
        load_log.append(
            create_local_df(load_log.spark, rows, schemas.LOAD_LOG).coalesce(1)
        )


def _upsert_accepted_lines(
    target_df: DataFrame, validated: ValidatedFiles
) -> DataFrame:
    feed = validated.feed
    files = validated.accepted_files
    columns_by_files = {tuple(files): list(LINEAGE_COLUMNS)}
    for column in feed.columns[1:]:
        files_with_column = tuple(
            file for file in files if column in feed.positions(file.header)
        )
        columns_by_files.setdefault(files_with_column, []).append(column)
    update_conditions = {
        tuple(columns): (
            F.lit(True) if "file_id" in columns else file_has_column(feed, columns[0])
        )
        for columns in columns_by_files.values()
    }
    edit_time = [moment(feed.edited_at)] if feed.edited_at else []
    sort_key = F.struct("updated_at", "file_id", *edit_time, "row_no")
    return apply_upserts(
        target_df, validated.accepted_lines, feed.key, sort_key, update_conditions
    )


def _write_landing_table(
    book: Book, table: KeyedTable, validated: ValidatedFiles
) -> None:
    """Write the full table on the first load, and merge only the affected rows on later loads."""
    tag = delivery_tag(validated.accepted_files)
    if not table.exists:
        initial_df = (
            get_initial_rows(book, validated.feed)
            if validated.feed.table
            else table.read()
        )
        table.replace(_upsert_accepted_lines(initial_df, validated), tag)
    elif validated.accepted_files:
        matched_df = table.read(
            partial(having_keys, keys=validated.accepted_lines.select(table.key))
        )
        table.merge(_upsert_accepted_lines(matched_df, validated), tag)


def load_feeds(
    book: Book, lake: Lake, inbox_dir: str | None, feeds: Sequence[Feed]
) -> None:
    """Validate the unlogged files of each feed, upsert the valid ones and log them all.

    Any error rejects the whole file without affecting other files. All pending files are processed
    in arrival order, in batches of :data:`FILES_PER_LOAD`. Within a batch, each feed is committed
    atomically and the log is written last. An interrupted run therefore revalidates the same
    files on restart and skips any upsert that was already committed.
    """
    inbox = open_inbox(book, inbox_dir, lake.load_log)
    tables = {feed.source: landing_table(lake, feed) for feed in feeds}

    def load_feed(
        feed: Feed, pending_files: Sequence[FeedFile]
    ) -> Sequence[ValidationResult]:
        files = [file for file in pending_files if file.source == feed.source]
        if not files and tables[feed.source].exists:
            return []
        parent_keys = {
            name: tables[name].read().select(tables[name].key) for name in feed.parents
        }
        validated = FeedValidation(
            inbox, feed, book.clock.today, files=files, known=parent_keys
        ).checked()
        _write_landing_table(book, tables[feed.source], validated)
        return validated.verdicts

    for group in group_by_dependency_level(feeds):
        while True:
            pending_files = inbox.files(
                *(feed.source for feed in group), limit=FILES_PER_LOAD
            )
            results = run_concurrently(
                book.spark, [partial(load_feed, feed, pending_files) for feed in group]
            )
            log_verdicts(lake.load_log, list(chain.from_iterable(results)), book.clock)
            if len(pending_files) < FILES_PER_LOAD:
                break


def read_load_log(lake: Lake) -> DataFrame:
    """Read the lake's load log, mapped to the ingestion log's columns."""
    log_df = lake.load_log.read().drop("total_rows", "rows_skipped", "rows_warned")
    return log_df.withColumnsRenamed({"file_id": "log_id", "rows_written": "row_count"})


def get_pending_bronze_loads(
    book: Book, lake: Lake, feed: Feed
) -> tuple[list[DataFrame], str | None]:
    """Return each load not yet in bronze, timestamped as the latest versions, and a commit tag.

    Loads are tracked by commit rather than by ``updated_at``, so a file that arrived before the
    last copy but was loaded after it is not missed.
    """
    landing = landing_table(lake, feed)
    pending_commits, tag = lake.bronze(feed.table, LANDED).not_yet_taken(
        landing, "landing"
    )
    if not pending_commits:
        return [], None
    existing_dfs = [Book(book.spark, book.data_dir).table(feed.table)]
    existing_dfs += [lake.bronze(feed.table, route).read() for route in BRONZE_ROUTES]
    # Only load times at or after ``clock.now`` affect the new timestamp, so scans skip the rest.
    recent_df = union_all(existing_dfs).filter(
        F.col(LOADED_AT) > book.clock.now - TIMESTAMP_STEP
    )
    max_loaded_micros = recent_df.agg(F.unix_micros(F.max(LOADED_AT))).first()[0]
    first_loaded_at = max(
        book.clock.now, from_micros(max_loaded_micros or 0) + TIMESTAMP_STEP
    )
    version_dfs = [
        landing.rows_of([commit])
        .filter("file_id IS NOT NULL")
        .withColumn(LOADED_AT, F.lit(first_loaded_at + index * TIMESTAMP_STEP))
        .select(existing_dfs[0].columns)
        for index, commit in enumerate(pending_commits)
    ]
    return version_dfs, tag


def read_landed_versions(book: Book, lake: Lake, feed: Feed) -> list[DataFrame]:
    """Read the row versions created by file loads, including those not yet copied to bronze."""
    bronze = lake.bronze(feed.table, LANDED)
    pending_dfs, _ = get_pending_bronze_loads(book, lake, feed)
    return [bronze.read(), *pending_dfs] if bronze.exists else pending_dfs


def copy_to_bronze(book: Book, lake: Lake, feed: Feed) -> None:
    """Append the rows changed by pending loads to bronze."""
    pending_dfs, tag = get_pending_bronze_loads(book, lake, feed)
    if pending_dfs:
        lake.bronze(feed.table, LANDED).append(union_all(pending_dfs), tag)
