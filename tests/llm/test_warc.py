from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import zipfile
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from loanlake.llm import jobs
from loanlake.llm.warc_reader import read_index, read_records
from loanlake.llm.warc_records import format_record, parse_record
from loanlake.llm.warc_writer import PLACEHOLDER_URL, write_packages
from loanlake.llm.zip_directory import ZipDirectory
from tests.llm.samples import (
    generate_prose,
    read_rows,
    table,
    collect_sorted,
    with_conflicting_columns,
    write_tables,
)

# Page 8 has a synthetic payload that mimics WARC and ZIP markers.
EDGE_CASE_PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (7, "http://a.example/7", "<p>same</p>"),
    (7, "http://a.example/7", "<p>same</p>"),
    (None, "http://a.example/none", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (
        8,
        "http://a.example/x y\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\r\nPK\x05\x06é😀",
    ),
    (-9, "http://é.example/long", generate_prose("long page", 400_000)),
]


def build_expected_report(pages):
    responses, report = {}, []
    for page_id, _, html in sorted(
        pages, key=lambda p: (p[0] is not None, p[0]), reverse=True
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("revisit", responses[payload])
            if payload in responses
            else ("response", None)
        )
        responses.setdefault(payload, page_id)
        report.append((page_id, len(payload), digest, *type_and_ref))
    return collect_sorted(report)


def test_archives_every_page_as_response_or_revisit(spark, sample_dir, tmp_path):
    duplicate_pages = [
        (page_id, "http://hot.example/", "<p>hot</p>") for page_id in range(5000, 5200)
    ]
    pages = read_rows(sample_dir, "pages")[10:] + EDGE_CASE_PAGES + duplicate_pages
    report = jobs.archived_pages(spark, write_tables(tmp_path, pages=pages))
    assert collect_sorted(report) == build_expected_report(pages)


def test_payloads_and_urls_round_trip_through_valid_packages(spark, tmp_path):
    output_dir = tmp_path / "web archive"
    pages = with_conflicting_columns(
        table(spark, "pages", EDGE_CASE_PAGES), "digest", "payload", "size", "nth"
    )
    captured_at = datetime(2025, 6, 30, tzinfo=UTC)
    summary = write_packages(
        pages, str(output_dir), captured_at=captured_at, records_per_package=2
    )
    assert sum(row.records for row in summary.collect()) == len(EDGE_CASE_PAGES)
    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )

    records = read_records(read_index(spark, str(output_dir)), span_bytes=300).collect()
    assert (
        len({record.record_id for record in records})
        == len(records)
        == len(EDGE_CASE_PAGES)
    )
    assert {record.date for record in records} == {"2025-06-30T00:00:00Z"}
    responses = {r.page_id: (r.url, r.payload.decode()) for r in records if r.digest_ok}
    assert responses == {
        7: EDGE_CASE_PAGES[1][1:],
        3: (PLACEHOLDER_URL, ""),
        8: ("http://a.example/x%20y%0D%0AWARC-Type:%20revisit", EDGE_CASE_PAGES[6][2]),
        -9: EDGE_CASE_PAGES[7][1:],
    }
    with pytest.raises(FileExistsError):
        write_packages(pages, str(output_dir))


def write_external_package(path: Path, compression: int = zipfile.ZIP_STORED) -> None:
    """Write two WARC members and a compressed index. Each /broken record is intentionally corrupt."""
    lines = [b"!meta 0 {}"]
    with zipfile.ZipFile(path, "w") as package:
        for name, encode in (("one.warc", bytes), ("two.warc.gz", gzip.compress)):
            content = b""
            for page in ("first", "broken", "last"):
                url = f"http://a.example/{name}/{page}"
                headers = {"WARC-Type": "resource", "WARC-Target-URI": url}
                record = (
                    b"junk"
                    if page == "broken"
                    else encode(format_record(headers, url.encode()))
                )
                location = {
                    "offset": str(len(content)),
                    "length": len(record),
                    "filename": name,
                }
                lines.append(
                    f"example,a)/ 2025 {json.dumps({'url': url} | location)}".encode()
                )
                content += record
            package.writestr(f"archive/{name}", content, compression)
        blocks = b"".join(gzip.compress(line + b"\n") for line in lines)
        package.writestr("indexes/index.cdx.gz", blocks, zipfile.ZIP_DEFLATED)


def test_filtered_index_reads_only_matching_records(spark, tmp_path):
    write_external_package(tmp_path / "crawl.zip")
    index = read_index(spark, str(tmp_path))
    records = read_records(index.filter("url NOT LIKE '%broken'")).collect()
    assert len(records) == 4
    assert all(record.payload.decode() == record.url for record in records)
    with pytest.raises(Exception, match="crawl.zip: damaged WARC record"):
        read_records(index).collect()


def test_rejects_deflated_archive_member(spark, tmp_path):
    write_external_package(tmp_path / "crawl.zip", zipfile.ZIP_DEFLATED)
    with pytest.raises(Exception, match="no stored archive member"):
        read_index(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("zip64", [False, True])
@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06" + bytes(30), bytes(65535)])
def test_zip_directory_reads_stdlib_archives(monkeypatch, zip64, comment):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {
        "a/é.txt": b"stored " * 50,
        "empty": b"",
        "tiny": b"x",
        "big": bytes(3 << 20),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for i, (name, content) in enumerate(contents.items()):
            package.writestr(name, content, zipfile.ZIP_DEFLATED * (i == 0))
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    directory = ZipDirectory(pa.BufferReader(buffer.getvalue()))
    assert {
        n: b"".join(directory.content(m)) for n, m in directory.members.items()
    } == contents


def test_reads_members_at_offsets_beyond_4_gib(tmp_path):
    path = tmp_path / "sparse.zip"
    with path.open("wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far", b"away")
    with pa.OSFile(str(path)) as file:
        directory = ZipDirectory(file)
        assert directory.data_offset(directory.members["far"]) > 5 << 30
        assert list(directory.content(directory.members["far"])) == [b"away"]


@pytest.mark.parametrize(
    "content", [b"", b"PK", b"no archive at all " * 9, b"PK\x05\x06" * 9]
)
def test_rejects_invalid_zip_files(content):
    with pytest.raises(ValueError, match="ZIP"):
        ZipDirectory(pa.BufferReader(content))


def test_flags_digest_mismatch_and_rejects_truncated_record():
    record = format_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": "sha1:AA"}, b"text"
    )
    assert parse_record(record)["digest_ok"] is False
    for truncated in (record[:-6], gzip.compress(record)[:-9]):
        with pytest.raises(ValueError, match="damaged"):
            parse_record(truncated)
