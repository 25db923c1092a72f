"""Read WARC records from ZIP packages (WACZ) without extracting them.

A package contains WARC files as *stored* (uncompressed) members, plus CDXJ indexes of their
records. Reading takes two steps; filter the index in between to fetch only the required bytes::

    index = read_index(spark, folder)
    records = read_records(index.filter("url LIKE '%.example.org/%'"))

A corrupt package fails the job with an error naming it, rather than silently dropping records.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanlake.llm.warc_records import GZIP_WBITS, resolve_file_system, parse_record
from loanlake.llm.zip_directory import STORED, ZipDirectory
from loanlake.operators.joins import join_lookup
from loanlake.sources.filesystem import literal_path

_INDEX_LINES_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "members": pa.map_(
            pa.string(), pa.struct({"offset": pa.int64(), "size": pa.int64()})
        ),
        "lines": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "digest_ok": pa.bool_(),
        "payload": pa.binary(),
        "package": pa.string(),
        "offset": pa.int64(),
    }
)
_LONGEST_READ, _LONGEST_GAP = 1 << 20, 1 << 14


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = resolve_file_system(package)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, zlib.error) as error:
            raise ValueError(f"{package}: {error}") from error


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``package``, ``member``, ``url``, ``offset`` and ``length`` for each indexed record.

    Scans the ``.wacz`` and ``.zip`` files in ``folder``; the result is empty if there are none.
    Offsets are relative to the start of the package. Only ZIP directories and indexes are read.
    """
    packages = spark.read.load(
        literal_path(folder), "binaryFile", pathGlobFilter="*.{wacz,zip}"
    )
    chunks = packages.select("path").mapInArrow(
        _read_index_batches, from_arrow_schema(_INDEX_LINES_SCHEMA)
    )

    entry_json = F.regexp_extract("line", r"(?s)^\S+ \S+ (\{.*)", 1)
    entries = (
        chunks.select(
            "package", "members", F.explode(F.split("lines", "\n")).alias("line")
        )
        .filter(F.col("line").rlike(r"^[^!\s]"))
        .withColumn("entry", F.from_json(entry_json, "map<string, string>"))
    )
    member_name = F.substring_index(F.col("entry.filename"), "/", -1)
    member = F.col("members")[member_name]
    offset, length = (
        F.col("entry")[key].try_cast("long") for key in ("offset", "length")
    )
    error_message = F.concat(
        "package", F.lit(": no stored archive member holds "), "line"
    )
    in_bounds = (offset >= 0) & (offset + length <= member["size"])
    return entries.select(
        "package",
        member_name.alias("member"),
        F.col("entry.url").alias("url"),
        F.when(in_bounds, member["offset"] + offset)
        .otherwise(F.raise_error(error_message))
        .alias("offset"),
        length.alias("length"),
    )


def _read_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for package in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open_package(package) as file:
            directory = ZipDirectory(file)
            members = {
                basename(name): {
                    "offset": directory.data_offset(member),
                    "size": member.size,
                }
                for name, member in directory.members.items()
                if name.endswith((".warc", ".warc.gz")) and member.method == STORED
            }
            for lines in _read_index_lines(directory):
                row = {"package": package, "members": members, "lines": lines}
                yield pa.RecordBatch.from_pylist([row], _INDEX_LINES_SCHEMA)


def _read_index_lines(directory: ZipDirectory) -> Iterator[str]:
    """Yield the text of a package's indexes in chunks split on line boundaries."""
    names = [
        n
        for n in directory.members
        if n.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if not names:
        raise ValueError("the package has no CDXJ index")
    for name in names:
        chunks = directory.content(directory.members[name])
        partial_line = b""
        for chunk in (
            _decompress_gzip_chunks(chunks) if name.endswith(".gz") else chunks
        ):
            lines, _, partial_line = (partial_line + chunk).rpartition(b"\n")
            yield lines.decode()
        yield partial_line.decode()


def _decompress_gzip_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(GZIP_WBITS)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data


def read_records(index: DataFrame, *, span_bytes: int = 4 << 20) -> DataFrame:
    """Fetch the record headers and ``payload`` for each row of :func:`read_index`.

    Packages are partitioned into ranges of ``span_bytes`` so large ones are read in parallel, and
    nearby records are coalesced into one range read. The payload is the HTTP message body as
    stored, or null for a revisit. ``digest_ok`` is null when a payload has no declared SHA-1.
    """
    # Index size doesn't reflect the bytes to fetch, so Spark must not coalesce these partitions.
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.select("package", "offset", "length")
        .repartition(num_partitions, "package", F.floor(F.col("offset") / span_bytes))
        .sortWithinPartitions("package", "offset")
        .mapInArrow(_fetch_records, from_arrow_schema(_RECORDS_SCHEMA))
    )


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for package, entries in groupby(rows, lambda row: row[0]):
        with _open_package(package) as file:
            for spans in _coalesce_byte_ranges(
                (offset, offset + size) for _, offset, size in entries
            ):
                base_offset = spans[0][0]
                data = file.read_at(
                    max(end for _, end in spans) - base_offset, base_offset
                )
                records = [
                    parse_record(data[start - base_offset : end - base_offset])
                    | {"package": package, "offset": start}
                    for start, end in spans
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def _coalesce_byte_ranges(
    spans: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges that are close enough to fetch in a single read."""
    group: list[tuple[int, int]] = []
    for start, end in spans:
        if group and (
            end - group[0][0] > _LONGEST_READ or start - group[-1][1] > _LONGEST_GAP
        ):
            yield group
            group = []
        group.append((start, end))
    yield group


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add or replace ``original``, a struct of ``columns`` from the record a revisit refers to.

    It is null for non-revisit records and for revisits whose original is not in ``records``.
    ``records`` is scanned three times, so materialize it first. An original may have any number
    of revisits.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    records = records.drop("original")
    originals = records.filter(~is_revisit)
    lookup = originals.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    ).dropDuplicates(["refers_to"])
    revisits = join_lookup(records.filter(is_revisit), lookup, "refers_to")
    return revisits.unionByName(originals, allowMissingColumns=True)
