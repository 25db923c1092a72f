"""Write pages as ZIP-packaged WARC files (WACZ) with deduplicated payloads."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.llm.warc_records import (
    GZIP_WBITS,
    PAGE_ID_HEADER,
    encode_base32,
    resolve_file_system,
    format_record,
)
from loanlake.scratch import materialize, materialize_result
from loanlake.sources.filesystem import Folder

PLACEHOLDER_URL = "about:blank"

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ARCHIVE_NAME = "data.warc.gz"


def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    records_per_package: int = 100_000,
    compression_level: int = 1,
) -> DataFrame:
    """Write one WARC record per page and return the record count of each ``package``.

    Only ``page_id``, ``url`` and ``html`` are used. The payload is the UTF-8 encoded HTML, or empty
    if null. Among pages with the same payload, the one with the highest ID (nulls last, ties broken
    by URL) becomes the response; all others, including exact duplicate rows, become revisits. A
    null URL is written as ``about:blank``, and spaces and control characters in URLs are
    percent-encoded. Empty input produces no packages.

    ``folder`` must be new or empty. Each package is written to a temporary file and renamed once
    complete. Task retries are idempotent: they write the same packages under the same names.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.entries():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    writer = _PackageWriter(
        target.qualified(), capture_time, records_per_package, compression_level
    )

    def write_captures() -> DataFrame:
        captures = _build_captures(pages).sortWithinPartitions(
            "digest", "page_id", "url"
        )
        return captures.mapInArrow(writer.write, "package string, records long")

    return materialize_result(spark, write_captures, "packages")


def _build_captures(pages: DataFrame) -> DataFrame:
    """Build response and revisit rows. Revisits omit ``payload`` to avoid shuffling duplicates."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.unhex(F.sha1(payload)).alias("digest"),
        F.length(payload).alias("size"),
        "page_id",
        "url",
        payload.alias("payload"),
    )
    digest_window = Window.partitionBy("digest").orderBy(
        F.desc("page_id"), F.desc("url")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("nth", F.row_number().over(digest_window))
            .filter("nth = 1")
            .drop("nth")
        )

    metadata = materialize(hashed_pages.drop("payload"), "page-digests")
    revisits = metadata.exceptAll(deduplicate(metadata))
    return deduplicate(hashed_pages).unionByName(revisits, allowMissingColumns=True)


@dataclass(frozen=True)
class _PackageWriter:
    folder: str
    captured_at: datetime
    records_per_package: int
    compression_level: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = resolve_file_system(self.folder)
        task = TaskContext.get()
        captures = (capture for batch in batches for capture in batch.to_pylist())
        for package_index, first in enumerate(captures):
            name = f"pages-{task.partitionId():05d}-{package_index:03d}.wacz"
            temp_path = f"{folder}/.{name}.{task.taskAttemptId()}"
            package_captures = chain(
                [first], islice(captures, self.records_per_package - 1)
            )
            with file_system.open_output_stream(temp_path) as file:
                with zipfile.ZipFile(file, "w") as package:
                    record_count = self._fill(package, name, package_captures)
            file_system.move(temp_path, f"{folder}/{name}")
            yield pa.record_batch(
                {"package": [f"{self.folder}/{name}"], "records": [record_count]}
            )

    def _fill(
        self, package: zipfile.ZipFile, name: str, captures: Iterable[dict]
    ) -> int:
        index_lines: list[bytes] = []
        date, timestamp = (
            self.captured_at.strftime(f) for f in ("%Y-%m-%dT%H:%M:%SZ", "%Y%m%d%H%M%S")
        )

        def generate_records() -> Iterator[bytes]:
            offset = 0
            for capture in captures:
                url = re.sub(
                    r"[\x00-\x20\x7f]",
                    lambda m: quote(m[0]),
                    capture["url"] or PLACEHOLDER_URL,
                )
                record = self._record(capture, url, date, place=f"{name}/{offset}")
                entry = {
                    "url": url,
                    "filename": _ARCHIVE_NAME,
                    "offset": offset,
                    "length": len(record),
                }
                index_lines.append(
                    f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode()
                )
                offset += len(record)
                yield record

        resources = [
            _add_member(package, f"archive/{_ARCHIVE_NAME}", generate_records())
        ]
        resources.append(
            _add_member(package, "indexes/index.cdxj", [b"".join(sorted(index_lines))])
        )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(manifest).encode()])
        return len(index_lines)

    def _record(self, capture: dict, url: str, date: str, place: str) -> bytes:
        """Serialize a capture as a gzipped WARC record.

        A response's ID is derived from its digest, so revisits can reference it without a lookup.
        """

        def make_record_id(name: str) -> str:
            return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.folder}/{date}/{name}').urn}>"

        digest = encode_base32(capture["digest"])
        is_revisit = capture["payload"] is None
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": make_record_id(place if is_revisit else digest),
            "WARC-Date": date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": f"sha1:{digest}",
            PAGE_ID_HEADER: capture["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if is_revisit:
            headers |= {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": make_record_id(digest),
            }
        block = _HTTP_HEADER_TEMPLATE % capture["size"] + (capture["payload"] or b"")
        return zlib.compress(
            format_record(headers, block), self.compression_level, GZIP_WBITS
        )


def _add_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict[str, object]:
    """Write an uncompressed ZIP member of any size and return its manifest entry."""
    digest = hashlib.sha256()
    entry = zipfile.ZipInfo(path)
    with package.open(entry, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    metadata = {"hash": f"sha256:{digest.hexdigest()}", "bytes": entry.file_size}
    return {"name": path.rpartition("/")[2], "path": path} | metadata


def _surt_key(url: str) -> str:
    """Return the URL in SURT form (host labels reversed), the sort key of web archive indexes."""
    host, _, rest = url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    return f"{quote(','.join(reversed(host.split('.'))), safe=',:')})/{rest}"
