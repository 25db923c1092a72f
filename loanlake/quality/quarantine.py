"""Line-level quarantine, a lenient alternative to rejecting entire files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.quality.validation import FeedValidation
from loanlake.scratch import materialize
from loanlake.session import run_concurrently, union_all
from loanlake.sources import schemas
from loanlake.sources.book import Book
from loanlake.sources.feeds import Feed, group_by_dependency_level
from loanlake.sources.inbox import Spool
from loanlake.sources.lake import Lake
from loanlake.sources.tables import Table


def valid_lines_table(lake: Lake, feed: Feed) -> Table:
    schema = (
        f"file_id bigint, row_no bigint, {schemas.string_columns_ddl(feed.columns)}"
    )
    return lake.table(f"quarantine/kept/{feed.source}", schema)


def quarantine_invalid_lines(book: Book, lake: Lake, feeds: Sequence[Feed]) -> None:
    """Overwrite each feed's table of valid, parsed lines and the shared quarantine table.

    An id on a valid line satisfies other feeds' foreign keys, even if its file has invalid lines.
    """
    spool = Spool(book)
    validated_dfs: dict[Feed, DataFrame] = {}

    def get_valid_lines(feed: Feed) -> DataFrame:
        return validated_dfs[feed].filter("reasons = ''")

    def get_known_ids(parent: Feed) -> DataFrame:
        return (
            book.table(parent.table)
            .select(parent.key)
            .union(get_valid_lines(parent).select(parent.key))
        )

    def validate_feed(feed: Feed) -> DataFrame:
        known_ids = {
            other.source: get_known_ids(other)
            for other in feeds
            if other.source in feed.parents
        }
        validation = FeedValidation(
            spool, feed, book.clock.today, known=known_ids, single_pass=True
        )
        lines_df = validation.with_reasons()
        invalid_line = F.expr("if(reasons = '', NULL, csv_line)")
        annotated_df = lines_df.withColumns(
            {"source": F.lit(feed.source), "csv_line": invalid_line}
        )
        return materialize(annotated_df, feed.source)

    for group in group_by_dependency_level(feeds):
        validated_dfs.update(
            zip(
                group,
                run_concurrently(
                    book.spark, [partial(validate_feed, f) for f in group]
                ),
            )
        )
    write_tasks = [
        partial(valid_lines_table(lake, feed).replace, get_valid_lines(feed))
        for feed in feeds
    ]
    invalid_df = union_all(validated_dfs.values()).filter("reasons != ''")
    run_concurrently(
        book.spark, [*write_tasks, partial(lake.quarantine.replace, invalid_df)]
    )
