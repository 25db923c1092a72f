"""Serialize and parse individual WARC 1.1 records, and resolve the file systems that store them."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Mapping
from urllib.parse import quote

from pyarrow import fs

GZIP_WBITS = zlib.MAX_WBITS | 16
PAGE_ID_HEADER = "WARC-Page-ID"


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system (local, HDFS, S3, GCS or Azure) and path."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return fs.FileSystem.from_uri(f"{scheme}:/{quote(rest, safe='/:@')}")


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"\r\n\r\n".join([header_text.encode(), block, b""])


def parse_record(data: bytes) -> dict[str, object]:
    """Parse a plain or gzipped WARC record. Raises ``ValueError`` if it is corrupt.

    Revisits have no payload and use their declared digest. All other digests are computed.
    """
    try:
        record = (
            zlib.decompress(data, GZIP_WBITS) if data.startswith(b"\x1f\x8b") else data
        )
    except zlib.error as error:
        raise ValueError(f"damaged WARC record: {error}") from error
    header_bytes, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    content_length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= content_length <= len(body):
        raise ValueError("damaged WARC record: it lacks its header or is cut short")

    payload = body[:content_length]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    is_revisit = headers.get("warc-type") == "revisit"
    digest = (
        declared_digest if is_revisit else encode_base32(hashlib.sha1(payload).digest())
    )
    page_id = headers.get(PAGE_ID_HEADER.lower(), "")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest,
        "digest_ok": (
            digest == declared_digest
            if algorithm == "sha1" and not is_revisit
            else None
        ),
        "payload": None if is_revisit else payload,
    }
