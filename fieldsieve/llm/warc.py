"""Write pages to WARC files and read them back through a capture index.

Tasks access the files directly, so Arrow must be able to reach the folder from every executor:
HDFS, S3, GCS or a shared mount. Files not referenced by the index, such as those left by a
duplicate task attempt, are not part of the archive.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.llm.capture_index import BLOCK_LINES, CaptureIndex
from fieldsieve.llm.columns import bytes_of
from fieldsieve.llm.tables import shuffle_partitions, store
from fieldsieve.llm.warc_format import (
    new_file,
    open_file,
    page_record,
    parse_record,
    url_key,
)
from fieldsieve.operators.scale import join_lookup, map_rows
from fieldsieve.sources.files import Location
from fieldsieve.sources.versions import current_version, new_version

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
# Records that start in the same file range of this size are read by the same task.
STRETCH_BYTES = 1 << 18

INDEX_FIELDS = [
    "key",
    "timestamp",
    "record_id",
    "record_type",
    "file",
    "offset",
    "length",
]
RECORDS_SCHEMA = "page_id long, url string, record_type string, prefix string, original string, payload binary"


@dataclass(frozen=True)
class WebArchive:
    """WARC files in `folder`, and the `index` of their records."""

    folder: str
    index: CaptureIndex

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> WebArchive:
        """Open the latest version of the archive in `folder`."""
        version = current_version(spark, Location(spark, folder).uri())
        index = CaptureIndex(f"{version.path}/index", version.details["shards"])
        return cls(f"{version.path}/records", index)

    def read_urls(self, urls: DataFrame) -> DataFrame:
        """Read each capture matching a `url` by `url_key` once. See `read_prefixes` for columns."""

        @F.arrow_udf("string")
        def to_exact_prefix(urls: pa.Array) -> pa.Array:
            return pa.array(
                [f"{url_key(url)} " for url in urls.to_pylist()], pa.string()
            )

        return self.read_prefixes(
            urls.select(to_exact_prefix(F.make_valid_utf8("url")).alias("prefix"))
        )

    def read_prefixes(self, prefixes: DataFrame) -> DataFrame:
        """The captures whose key starts with a `prefix`, such as `org,example)` for one host.

        Each has `page_id`, `url`, `record_type`, `refers_to` and its full `payload`. For a revisit,
        those two come from its response, which is looked up in the index in turn.
        """
        captures = store(self._captures(prefixes), "captures")
        is_revisit = F.col("record_type") == "revisit"
        pages = self._records(captures.filter(~is_revisit))
        pages = pages.withColumn("refers_to", F.lit(None).cast("long"))
        if not captures.filter(is_revisit).isEmpty():
            revisits = store(
                self._records(captures.filter(is_revisit)).drop("payload"), "revisits"
            )
            targets = self._captures(revisits.select(F.col("original").alias("prefix")))
            originals = self._records(targets.dropDuplicates(["prefix"])).select(
                F.col("prefix").alias("original"),
                F.col("page_id").alias("refers_to"),
                "payload",
            )
            pages = pages.unionByName(
                revisits.join(originals.hint("merge"), "original", "left")
            )
        return pages.select("page_id", "url", "record_type", "refers_to", "payload")

    def _captures(self, prefixes: DataFrame) -> DataFrame:
        values = F.split("line", " ")
        index_columns = (values[i].alias(name) for i, name in enumerate(INDEX_FIELDS))
        range_columns = (F.col(name).cast("long") for name in ("offset", "length"))
        matches_df = self.index.search(prefixes).select("prefix", *index_columns)
        return matches_df.select("prefix", "record_type", "file", *range_columns)

    def _records(self, captures: DataFrame) -> DataFrame:
        range_id = F.floor(F.col("offset") / STRETCH_BYTES)
        partitioned_df = captures.repartition(
            shuffle_partitions(captures.sparkSession), "file", range_id
        )
        return map_rows(
            partitioned_df.sortWithinPartitions("file", "offset"),
            self._read_ranges,
            RECORDS_SCHEMA,
        )

    def _read_ranges(self, captures: Iterator[dict]) -> Iterator[dict]:
        for filename, file_captures in groupby(captures, itemgetter("file")):
            with open_file(f"{self.folder}/{filename}") as file:
                for capture in file_captures:
                    member = file.read_at(capture["length"], capture["offset"])
                    fields, payload = parse_record(member)
                    yield {
                        "page_id": (
                            int(fields["Page-ID"]) if "Page-ID" in fields else None
                        ),
                        "url": fields["WARC-Target-URI"],
                        "record_type": fields["WARC-Type"],
                        "prefix": capture["prefix"],
                        "original": _original_capture_key(fields),
                        "payload": payload,
                    }


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> WebArchive:
    """Write one WARC record per row of `page_id`, `url` and `html`, and publish them in `folder`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID becomes
    a response record and the others become revisits. Files roll over after `file_bytes`.
    `captured_at` defaults to the current time.

    Null html becomes an empty payload, and long payloads are not truncated. A null or empty URL is
    written as `about:blank`; other URLs are percent-encoded to ASCII. Null IDs sort lowest, and ID
    ties go to the larger URL. Duplicate rows produce identical records, so either all or none of
    them are responses. Empty input produces an empty archive, and extra columns are ignored.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with new_version(spark, Location(spark, folder).uri()) as version:
        write_partition = partial(
            _write_records, f"{version.path}/records", date, file_bytes
        )
        lines = map_rows(
            _with_originals(pages, min_revisit_bytes), write_partition, "line string"
        )
        index = CaptureIndex.write(
            store(lines, "captures"), f"{version.path}/index", block_lines
        )
        version.details["shards"] = index.shards
    return WebArchive.open(spark, folder)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with `payload`, `digest` and, for revisits, the `original` page."""
    hashed_df = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        bytes_of("html").alias("payload"),
        F.sha1(bytes_of("html")).alias("digest"),
    )
    page_key = F.struct("page_id", "url")
    duplicates_df = (
        hashed_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(page_key).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    joined_df = join_lookup(
        hashed_df, store(duplicates_df, "repeated-payloads"), "digest", "left"
    )
    return joined_df.withColumn(
        "original", F.when(F.col("original") != page_key, F.col("original"))
    )


def _write_records(
    folder: str, date: str, file_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    """Write one partition's pages to WARC files and yield their index lines (`INDEX_FIELDS`)."""
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        with new_file(f"{folder}/{filename}") as file:
            for page in chain([first_page], pages):
                fields, member = page_record(page, date)
                key = _capture_key(
                    fields["WARC-Target-URI"], date, fields["WARC-Record-ID"]
                )
                offset, length = file.tell(), file.write(member)
                yield {
                    "line": f"{key} {fields['WARC-Type']} {filename} {offset} {length}"
                }
                if offset + length >= file_bytes:
                    break


def _capture_key(url: str, date: str, record_id: str) -> str:
    return f"{url_key(url)} {re.sub('[^0-9]', '', date)} {record_id}"


def _original_capture_key(fields: dict[str, str]) -> str | None:
    if fields["WARC-Type"] != "revisit":
        return None
    return _capture_key(
        *(fields[f"WARC-Refers-To{suffix}"] for suffix in ("-Target-URI", "-Date", ""))
    )
