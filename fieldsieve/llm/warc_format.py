"""WARC 1.1 (ISO 28500) record serialization, URL sort keys and executor-side file I/O."""

from __future__ import annotations

import base64
import gzip
import string
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs

COMPRESSION_LEVEL = 3
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
DEFAULT_PORTS = {"http": 80, "https": 443}


def target_uri(url: str | None) -> str:
    """Percent-encode a URL to printable ASCII so it is safe in headers and index lines."""
    return quote(url or NO_URL, safe=string.punctuation)


def url_key(url: str | None) -> str:
    """Return a SURT-style key that sorts a site's pages together: `org,example,blog)/path?a=1&b=2`.

    Ignores the scheme, user info, a leading `www`, the default port, the fragment, case and query
    parameter order. A URL without a parsable host is only percent-encoded and lowercased.
    """
    uri = target_uri(url).lower()
    try:
        parts = urlsplit(uri)
        port = (
            ""
            if parts.port in (None, DEFAULT_PORTS.get(parts.scheme))
            else f":{parts.port}"
        )
    except ValueError:
        return uri
    if not parts.hostname:
        return uri
    host = ",".join(reversed(parts.hostname.strip(".").removeprefix("www.").split(".")))
    query = "&".join(sorted(parts.query.split("&")))
    return f"{host}{port}){parts.path or '/'}" + (f"?{query}" if query else "")


def record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """Return a deterministic ID, so a revisit can reference a response not yet written."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri(url)} {page_id} {digest}').urn}>"


def page_record(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    """Build a page's header fields and gzip member, as a revisit if it has an `original`."""
    payload, digest = page["payload"], page["digest"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page["page_id"],
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers)
    if original := page["original"]:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return fields, compress(_encode_headers("WARC/1.1", fields) + block + BLANK_LINE)


def _encode_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a gzip member into header fields and HTTP payload. Raise if the record is corrupt."""
    header, _, body = decompress(member).partition(BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields.get("Content-Length", 0))
    if not version.startswith("WARC/") or body[length:] != BLANK_LINE:
        raise ValueError("Not a complete WARC record")
    return fields, body[:length].partition(BLANK_LINE)[2]


def compress(data: bytes) -> bytes:
    return gzip.compress(data, COMPRESSION_LEVEL, mtime=0)


def decompress(member: bytes) -> bytes:
    return zlib.decompress(member, wbits=zlib.MAX_WBITS | 16)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temp file and rename on success, so a failed task leaves no partial `uri`."""
    filesystem, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.open"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
