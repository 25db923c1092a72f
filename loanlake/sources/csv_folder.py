"""CSV files in a landing directory, with one subdirectory per source.

A delivery is a CSV file with a header, or a directory of part files that all have the same header.
Quoted line breaks make CSV unsplittable, so large deliveries should be split into part files.
"""

from __future__ import annotations

import csv
import hashlib
import io
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.clock import from_micros, to_micros
from loanlake.operators.joins import join_lookup
from loanlake.scratch import materialize
from loanlake.session import (
    create_empty_df,
    get_parallelism,
    create_local_df,
    union_all,
)
from loanlake.sources.book import Book
from loanlake.sources.filesystem import FileEntry, Folder, literal_path
from loanlake.sources.inbox import (
    CSV_DIALECT,
    FeedFile,
    Inbox,
    Spool,
    field_names,
    build_file_metadata,
    filter_unlogged_files,
)
from loanlake.sources.tables import Table

_MIN_PART_SIZE = 5000
_PARTS_PER_TASK = 4
_MAX_OPEN_FILES = 16
_INITIAL_READ_BYTES = 4096
# Column limit of Spark's CSV reader.
_MAX_COLUMNS = 20_480
_FILE_PARTITION_PATTERN = re.compile(r"file=(-?\d+)_(-?\d+)_(.*)")
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


@dataclass(frozen=True)
class CsvFile(FeedFile):
    parts: tuple[FileEntry, ...]
    line_end: str = "\n"


class CsvFolder:
    """An inbox backed by the CSV files under ``<root>/<source>/``.

    A file's arrival time is its modification time. Its id is derived from that time and its name,
    so a corrected file redelivered under the same name is treated as new. Files recorded in ``log``
    are never opened. With ``numbered=False``, lines have no ``row_no`` and are not materialized.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        log: Table | None = None,
        numbered: bool = True,
    ):
        self.spark, self.root = spark, root
        self._log, self._numbered = log, numbered

    def folder(self, source: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{source}")

    def files(
        self,
        *sources: str,
        limit: int | None = None,
        paths: Collection[str] | None = None,
    ) -> list[CsvFile]:
        """List pending files in arrival order, optionally only those with a part in ``paths``."""
        entries = [
            (source, entry)
            for source in sources
            for entry in self.folder(source).entries()
        ]
        if paths is not None:
            path_prefixes = {
                path[: boundary.start()]
                for path in paths
                for boundary in re.finditer("/|$", path)
            }
            entries = [
                (source, entry)
                for source, entry in entries
                if entry.path in path_prefixes
            ]
        listed_files = [
            file for entry in entries if (file := self._identified(*entry)).parts
        ]
        id_rows = (
            filter_unlogged_files(
                build_file_metadata(self.spark, listed_files), self._log
            )
            .select("file_id")
            .collect()
        )
        files_by_id = {file.file_id: file for file in listed_files}
        pending_files = sorted(
            (files_by_id[row[0]] for row in id_rows),
            key=lambda f: (f.arrived_at, f.file_id),
        )
        with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
            return list(pool.map(self._with_header, pending_files[:limit]))

    def records(self, files: Sequence[CsvFile], metadata_df: DataFrame) -> DataFrame:
        parsed_df = self._parse(files)
        lines_df = self._with_row_numbers(parsed_df) if self._numbered else parsed_df
        return join_lookup(
            lines_df.drop("part_no", "position"), metadata_df, "file_id", "inner"
        )

    def _with_row_numbers(self, lines_df: DataFrame) -> DataFrame:
        """Materialize the parsed lines and number them consecutively across each file's parts."""
        parsed_df = materialize(lines_df, "records")
        cumulative_window = Window.partitionBy("file_id").orderBy("part_no")
        offsets_df = (
            parsed_df.groupBy("file_id", "part_no")
            .agg(F.count("*").alias("lines"), F.max("position").alias("last"))
            .withColumn(
                "shift", F.sum("lines").over(cumulative_window) - 1 - F.col("last")
            )
        )
        return parsed_df.join(offsets_df, ["file_id", "part_no"]).selectExpr(
            "file_id", "position + shift AS row_no", "fields"
        )

    def _parse(self, files: Sequence[CsvFile]) -> DataFrame:
        """Parse the files. One task reads each part, so ``position`` is contiguous within it."""
        fields_ddl = ", ".join(f"{name} string" for name in field_names(files))
        paths_by_format = defaultdict(list)
        for file in filter(lambda file: file.header, files):
            format_key = (tuple(field_names([file])), file.line_end)
            paths_by_format[format_key] += [
                literal_path(part.path) for part in file.parts
            ]
        scan_dfs = [
            self.spark.read.options(
                header=True, multiLine=True, lineSep=line_end, **CSV_DIALECT
            )
            .csv(paths, ", ".join(f"{name} string" for name in names))
            .selectExpr(*names, "_metadata.file_path AS uri")
            .withColumn("position", F.monotonically_increasing_id())
            for (names, line_end), paths in paths_by_format.items()
        ]
        parts_df = create_local_df(
            self.spark,
            [
                (part.uri, file.file_id, n)
                for file in files
                for n, part in enumerate(file.parts)
            ],
            "uri string, file_id bigint, part_no int",
        )
        empty_df = create_empty_df(
            self.spark, f"{fields_ddl}, uri string, position bigint"
        )
        file_id_expr = F.expr(
            "coalesce(file_id, raise_error(concat('line of an unlisted file: ', uri)))"
        )
        lines_df = union_all([empty_df, *scan_dfs]).join(parts_df, "uri", "left")
        field_values = F.expr(f"array({', '.join(field_names(files))})").alias("fields")
        return lines_df.select(
            file_id_expr.alias("file_id"), "part_no", "position", field_values
        )

    def _parts(self, entry: FileEntry) -> Iterator[FileEntry]:
        if not entry.is_folder:
            yield entry
            return
        for child in Folder(self.spark, entry.path).entries():
            yield from self._parts(child)

    def _with_header(self, file: CsvFile) -> CsvFile:
        """Read the header, increasing the read size until the first record is complete.

        A file that is not CSV text gets no header, so it is rejected without being parsed.
        """
        path, _, name = file.parts[0].path.rpartition("/")
        folder = Folder(self.spark, path)
        read_size = _INITIAL_READ_BYTES
        while True:
            head_bytes = folder.first_bytes(name, read_size)
            buffer = io.StringIO(
                head_bytes.decode("utf-8-sig", errors="replace"), newline=""
            )
            try:
                header = next(csv.reader(buffer), [])
            except csv.Error:
                return file
            record = buffer.getvalue()[: buffer.tell()]
            if "\0" in record or len(header) > _MAX_COLUMNS:
                return file
            if buffer.read(1) or len(head_bytes) < read_size:
                line_end = "\r\n" if record.endswith("\r\n") else "\n"
                return replace(file, header=tuple(header), line_end=line_end)
            read_size *= 4

    def _identified(self, source: str, entry: FileEntry) -> CsvFile:
        parts = tuple(self._parts(entry))
        if partition_match := _FILE_PARTITION_PATTERN.fullmatch(unquote(entry.name)):
            file_id = int(partition_match[1])
            name = unquote(partition_match[3])
            arrived_at = from_micros(int(partition_match[2]))
        else:
            name = entry.name
            arrived_at = max((p.modified_at for p in parts), default=None)
            digest = hashlib.blake2b(
                f"{source}/{name}/{arrived_at}".encode(), digest_size=7
            )
            file_id = int(digest.hexdigest(), 16)
        return CsvFile(file_id, source, name, arrived_at, (), parts)


def open_inbox(book: Book, inbox_dir: str | None, log: Table | None = None) -> Inbox:
    """Open ``inbox_dir`` if given, otherwise the book's spool tables. Logged files are skipped."""
    return CsvFolder(book.spark, inbox_dir, log) if inbox_dir else Spool(book, log)


def lay_out(
    spool: Spool, source: str, path: str, lines_per_part: int | None = None
) -> None:
    """Export a source's spooled files to a new directory as CSV with headers.

    Each file becomes a directory of part files, named after its id, arrival time and name. By
    default, parts are sized so that each core gets a few, regardless of file length.
    """
    spark, files = spool.spark, spool.files(source)
    if lines_per_part is None:
        target_part_size = spool.lines(files).count() // (
            _PARTS_PER_TASK * get_parallelism(spark)
        )
        lines_per_part = max(target_part_size, _MIN_PART_SIZE)
    metadata_df = create_local_df(
        spark,
        [
            (file.file_id, _format_partition_value(file), _format_header_line(file))
            for file in files
        ],
        "file_id bigint, file string, header string",
    )
    lines_df = spool.lines(files).withColumn(
        "part", F.floor(F.col("row_no") / lines_per_part)
    )
    first_parts_df = metadata_df.select("file_id", F.lit(0).alias("part"))
    headers_df = (
        lines_df.select("file_id", "part")
        .union(first_parts_df)
        .distinct()
        .join(metadata_df, "file_id")
        .selectExpr("file", "part", "header AS text")
    )
    body_df = lines_df.join(metadata_df, "file_id").select(
        "file", "part", "row_no", _quote_malformed_line(F.col("csv_line")).alias("text")
    )
    (
        union_all([headers_df, body_df])
        .withColumn("part", F.lpad("part", 8, "0"))
        .repartition(get_parallelism(spark), "file", "part")
        .sortWithinPartitions("file", "part", F.asc_nulls_first("row_no"))
        .drop("row_no")
        .write.partitionBy("file", "part")
        .text(path)
    )


def _format_partition_value(file: FeedFile) -> str:
    return (
        f"{file.file_id}_{to_micros(file.arrived_at)}_{quote(file.file_name, safe='')}"
    )


def _format_header_line(file: FeedFile) -> str:
    quoted_names = ('"' + name.replace('"', '""') + '"' for name in file.header or [""])
    return ",".join(quoted_names)


def _quote_malformed_line(line: Column) -> Column:
    """Quote an empty or malformed line as a single field.

    CSV readers would otherwise skip empty lines and read an unclosed quote into the next line.
    """
    quoted_line = F.concat(
        F.lit('"'), F.replace(line, F.lit('"'), F.lit('""')), F.lit('",')
    )
    return F.when(line.rlike(_CSV_RECORD_PATTERN) & (line != ""), line).otherwise(
        quoted_line
    )
