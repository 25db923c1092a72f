"""Read incoming CSV files, mapping columns according to each file's header.

Pending files are stored either in the spool tables (:class:`Spool`) or in a directory
(:class:`loanlake.sources.csv_folder.CsvFolder`). Both parse lines into positional fields. Each
line is joined to its file's *layout*, which maps output columns to field positions, so a single
fixed-size query plan reads any number of files with any headers.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.clock import from_micros
from loanlake.operators.joins import join_lookup
from loanlake.session import create_local_df
from loanlake.sources.book import Book
from loanlake.sources.feeds import Feed
from loanlake.sources.tables import Table

CSV_DIALECT = {"quote": '"', "escape": '"'}
FIELD_POSITIONS = "_places"


@dataclass(frozen=True)
class FeedFile:
    file_id: int
    source: str
    file_name: str
    arrived_at: datetime
    header: tuple[str, ...]


# Maps each file to the candidate field positions for each output column.
Layouts = Mapping[FeedFile, Sequence[Sequence[int]]]


class Inbox(Protocol):
    spark: SparkSession

    def files(self, *sources: str, limit: int | None = None) -> list[FeedFile]:
        """List the sources' unlogged files in arrival order, up to ``limit`` if given."""

    def records(self, files: Sequence[FeedFile], metadata_df: DataFrame) -> DataFrame:
        """Return each line's zero-based ``row_no`` and ``fields``, joined to its file metadata."""


def parse_header(text: str) -> tuple[str, ...]:
    return tuple(next(csv.reader(io.StringIO(text, newline="")), ()))


def field_names(files: Iterable[FeedFile]) -> list[str]:
    num_fields = max((len(file.header) for file in files), default=0)
    return [f"field_{position}" for position in range(max(num_fields, 1))]


def filter_unlogged_files(files_df: DataFrame, load_log: Table | None) -> DataFrame:
    """Keep the files whose ``file_id`` is not in the load log."""
    return (
        files_df.join(load_log.read(), "file_id", "left_anti")
        if load_log and load_log.exists
        else files_df
    )


def build_file_metadata(spark: SparkSession, files: Sequence[FeedFile]) -> DataFrame:
    rows = [
        (file.file_id, file.source, file.file_name, file.arrived_at) for file in files
    ]
    schema = "file_id bigint, source string, file_name string, arrived_at timestamp"
    return create_local_df(spark, rows, schema)


def with_lineage(lines_df: DataFrame, files: Sequence[FeedFile]) -> DataFrame:
    """Keep lines from ``files``, adding ``source_file`` and ``updated_at`` (file arrival time)."""
    lineage_df = build_file_metadata(lines_df.sparkSession, files).selectExpr(
        "file_id", "file_name AS source_file", "arrived_at AS updated_at"
    )
    return join_lookup(lines_df, lineage_df, "file_id", "inner")


def project_fields(inbox: Inbox, layouts: Layouts, columns: Sequence[str]) -> DataFrame:
    """Project the files' lines onto ``columns``, coalescing each column's candidate fields."""
    rows = [(file.file_id, layout) for file, layout in layouts.items()]
    layouts_df = create_local_df(
        inbox.spark, rows, f"file_id bigint, {FIELD_POSITIONS} array<array<int>>"
    )
    records_df = inbox.records(list(layouts), layouts_df)
    candidate_indices = range(
        max(
            [
                1,
                *(
                    len(positions)
                    for layout in layouts.values()
                    for positions in layout
                ),
            ]
        )
    )

    def build_column_expr(column_index: int, name: str) -> str:
        fields = (
            f"get(fields, get(get({FIELD_POSITIONS}, {column_index}), {i}))"
            for i in candidate_indices
        )
        return f"coalesce({', '.join(fields)}) AS `{name}`"

    column_exprs = (
        build_column_expr(column_index, name)
        for column_index, name in enumerate(columns)
    )
    return records_df.selectExpr(*records_df.drop("fields").columns, *column_exprs)


def read_lines(inbox: Inbox, feed: Feed, files: Sequence[FeedFile]) -> DataFrame:
    """Read the files' lines into the feed's columns. Columns missing from a file are null."""
    columns = feed.columns
    positions_by_header = {
        header: feed.positions(header) for header in {file.header for file in files}
    }
    layouts = {
        header: [positions.get(name, []) for name in columns]
        for header, positions in positions_by_header.items()
    }
    return project_fields(
        inbox, {file: layouts[file.header] for file in files}, columns
    )


def file_has_field(column_index: int) -> Column:
    """Check whether a :func:`project_fields` row's source file has a field for the column."""
    return F.expr(f"size(get({FIELD_POSITIONS}, {column_index})) > 0")


def file_has_column(feed: Feed, column: str) -> Column:
    """Check whether a :func:`read_lines` row's source file has the column."""
    return file_has_field(feed.columns.index(column))


class Spool:
    """An inbox backed by two tables: ``feed_files`` for headers and ``feed_lines`` for lines.

    Lines are parsed independently, so a file of any size is distributed across the cluster, and
    malformed quoting in one line cannot corrupt subsequent lines.
    """

    def __init__(self, book: Book, load_log: Table | None = None):
        self.spark = book.spark
        self._book, self._log = book, load_log

    def files(self, *sources: str, limit: int | None = None) -> list[FeedFile]:
        files_df = self._book.table("feed_files").filter(F.col("source").isin(*sources))
        pending_df = filter_unlogged_files(files_df, self._log).selectExpr(
            "unix_micros(arrived_at) AS arrived",
            "file_id",
            "source",
            "file_name",
            "header_line",
        )
        rows = (
            pending_df.orderBy("arrived", "file_id").take(limit)
            if limit
            else pending_df.collect()
        )
        return [
            FeedFile(
                file_id, source, name, from_micros(arrival_micros), parse_header(header)
            )
            for arrival_micros, file_id, source, name, header in sorted(rows)
        ]

    def lines(
        self, files: Sequence[FeedFile], metadata_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the files' raw lines, filtering by id range so the scan can skip older files."""
        file_ids = [file.file_id for file in files]
        in_range = F.col("file_id").between(
            min(file_ids, default=1), max(file_ids, default=0)
        )
        if metadata_df is None:
            metadata_df = build_file_metadata(self.spark, files).select("file_id")
        return join_lookup(
            self._book.table("feed_lines").filter(in_range),
            metadata_df,
            "file_id",
            "inner",
        )

    def records(self, files: Sequence[FeedFile], metadata_df: DataFrame) -> DataFrame:
        """Parse each line into ``fields``, retaining the raw ``csv_line``."""
        lines_df = self.lines(files, metadata_df)
        names = field_names(files)
        parsed = F.from_csv(
            "csv_line", ", ".join(f"{name} string" for name in names), CSV_DIALECT
        )
        # Use a generator to parse each line once; a projection is inlined into every later filter.
        parsed_df = lines_df.select("*", F.inline(F.array(parsed)))
        return parsed_df.selectExpr(
            *lines_df.columns, f"array({', '.join(names)}) AS fields"
        )
