"""Tests for web archives: lossless round trips, WARC format compatibility and index searches."""

from __future__ import annotations

import gzip
import re
from datetime import UTC, datetime

import pytest

from fieldsieve.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from fieldsieve.llm.warc import WebArchive, write_archive
from fieldsieve.llm.warc_format import compress, parse_record, url_key
from tests.llm.support import (
    generate_text,
    table,
    collect_sorted_tuples,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, connect_duckdb, collect_rows, fetch_sql_rows

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
LONG_URL = "http://example.net/" + "p" * 400
ROWS = [
    (1, "http://example.org/a", LARGE),
    (9, "https://www.example.org/b", LARGE),
    (None, "http://example.com/", LARGE),
    (2, "http://example.org/a", SMALL),
    (3, "http://blog.example.org/", SMALL),
    (4, None, None),
    (5, "http://example.net/ü x\r\nEvil: 1", "\r\n\r\nWARC/1.1\r\n\r\n"),
    *[(6, LONG_URL, generate_text(6, 200_000))] * 2,
    (7, LONG_URL + "q", ""),
    *((100 + n, "http://hot.example/", f"capture {n}") for n in range(40)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    pages_df = with_conflicting_columns(table(spark, ROWS, PAGES_SCHEMA))
    write_archive(
        pages_df,
        str(archive_dir),
        datetime(2025, 1, 2, tzinfo=UTC),
        file_bytes=3000,
        block_lines=4,
    )
    return archive_dir


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://user@WWW.Example.org:443/A?b=2&a=1#top", "org,example)/a?a=1&b=2"),
        ("http://blog.example.org:8080", "org,example,blog:8080)/"),
        ("http://[broken", "http://[broken"),
        ("no host", "no%20host"),
        (None, "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_pages_round_trip_and_revisit_payloads_are_resolved(spark, folder):
    pages = (
        WebArchive.open(spark, str(folder))
        .read_urls(table(spark, ROWS, PAGES_SCHEMA))
        .collect()
    )
    actual = [
        (page.page_id, page.payload.decode(), page.record_type, page.refers_to)
        for page in pages
    ]
    assert sort_rows(actual) == sort_rows(
        (
            page_id,
            html or "",
            *(("revisit", 9) if page_id in (1, None) else ("response", None)),
        )
        for page_id, _, html in ROWS
    )
    urls = {page.page_id: page.url for page in pages}
    assert (urls[4], urls[5]) == (
        "about:blank",
        "http://example.net/%C3%BC%20x%0D%0AEvil:%201",
    )


def test_prefix_search_matches_full_index_scan(spark, folder):
    shards = [
        gzip.decompress(shard.read_bytes()).decode()
        for shard in folder.glob("*/index/*.gz")
    ]
    lines = "".join(sorted(shards)).splitlines()
    assert len(lines) == len(ROWS) and lines == sorted(lines)
    prefixes = [
        "",
        "!",
        "~",
        "org,example",
        "org,example)",
        "example,hot)/ ",
        f"{url_key(LONG_URL)} ",
    ]
    prefixes_df = table(spark, [(prefix,) for prefix in prefixes], "prefix string")
    matches_df = WebArchive.open(spark, str(folder)).index.search(prefixes_df)
    assert collect_sorted_tuples(matches_df) == sort_rows(
        (p, line) for p in prefixes for line in lines if line.startswith(p)
    )


def test_output_files_are_standard_gzipped_warc(folder):
    files = list(folder.glob("*/records/*"))
    record_count = 0
    for file in files:
        data = gzip.decompress(file.read_bytes())
        while data:
            header, _, data = data.partition(b"\r\n\r\n")
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Date: 2025-01-02T00:00:00Z" in header
            )
            length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert data[length : length + 4] == b"\r\n\r\n"
            assert length < 100 or b"WARC-Type: revisit" not in header
            data = data[length + 4 :]
            record_count = record_count + 1
    assert record_count == len(ROWS) and len(files) > 3


def test_truncated_record_is_rejected():
    with pytest.raises(ValueError, match="complete"):
        parse_record(compress(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort\r\n\r\n"))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = write_archive(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert (
        archive.read_urls(
            table(spark, [("http://example.org/",)], "url string")
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = fetch_sql_rows(connect_duckdb(data_dir), ARCHIVED_PAGES_SQL)
    assert_same_rows(collect_rows(archived_pages(spark, data_dir)), expected)
