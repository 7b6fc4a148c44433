"""Corpus queries over a directory of `documents`, `labels`, `benchmark` and `pages` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.llm.columns import bytes_of
from fieldsieve.llm.decontamination import flag_contamination
from fieldsieve.llm.lines import deduplicate_lines
from fieldsieve.llm.mixing import mix_sources
from fieldsieve.llm.pii import detect_pii
from fieldsieve.llm.quality import resample_by_quality
from fieldsieve.llm.repeats import remove_repeats
from fieldsieve.llm.sharding import shuffle_into_shards, write_shards
from fieldsieve.llm.simhash import near_duplicate_groups
from fieldsieve.llm.warc import write_archive
from fieldsieve.queries.dataset import Dataset

SHARDS = 8
PASSAGE_WORDS = 51
BASE_PII_KINDS = ("email", "ip", "card", "phone")

# DuckDB SQL reference implementations of two queries, used by the tests to verify results.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), targets AS (
    SELECT *,
        max(page_id) FILTER (payload_bytes >= 1000) OVER (PARTITION BY payload_digest) AS target
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(target <> page_id, 'revisit', 'response') AS record_type,
    nullif(target, page_id) AS refers_to
FROM targets
"""
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
windows AS (SELECT *, unnest(range(1, octet_length(bytes) - 398)) AS start FROM texts),
hashed AS (SELECT doc_id, start, hash(bytes[start:start + 399]) AS digest FROM windows),
repeated AS (SELECT doc_id, start FROM hashed QUALIFY count(*) OVER (PARTITION BY digest) > 1),
stops AS (FROM repeated UNION ALL SELECT doc_id, octet_length(bytes) + 1 FROM texts),
gaps AS (
    SELECT doc_id, lag(start + 400, 1, 1) OVER (PARTITION BY doc_id ORDER BY start) AS low, start
    FROM stops QUALIFY low < start OR low = 1
),
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x00-\x20]+') AS parts FROM documents),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM split),
passages AS (
    SELECT doc_id, place, hash(string_agg(word, ' ') OVER passage) AS digest FROM words
    WINDOW passage AS (PARTITION BY doc_id ORDER BY place ROWS 50 PRECEDING) QUALIFY place > 50
),
recurring AS (SELECT doc_id, place FROM passages QUALIFY count(*) OVER (PARTITION BY digest) > 1),
steps AS (
    SELECT doc_id, place - lag(place, 1, 0) OVER (PARTITION BY doc_id ORDER BY place) AS step
    FROM recurring
),
covered AS (SELECT doc_id, sum(least(step, 51)) AS n_words FROM steps GROUP BY doc_id)
SELECT doc_id, any_value(octet_length(bytes)) AS n_bytes,
    (n_bytes - sum(start - low))::BIGINT AS n_removed,
    count(*) FILTER (start <= octet_length(bytes)) AS n_spans,
    sha256(unhex(string_agg(hex(bytes[low:start - 1]), '' ORDER BY low))) AS kept_sha256,
    coalesce(any_value(n_words), 0)::BIGINT AS n_repeated_words
FROM gaps JOIN texts USING (doc_id) LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether quality resampling selects it."""
    data = Dataset(spark, data_dir)
    return resample_by_quality(data.spread("documents"), data.table("labels")).scores


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 400-byte substrings, and hash the rest.

    `n_repeated_words` counts the words in repeated passages of over 50 words, removed or not.
    """
    trimmed = remove_repeats(
        Dataset(spark, data_dir).spread("documents"), min_words=PASSAGE_WORDS
    )
    removed_bytes = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    repeated_words = F.aggregate(
        "passages", F.lit(0).cast("long"), lambda acc, passage: acc + passage.words
    )
    return trimmed.select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        repeated_words.alias("n_repeated_words"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents after removing lines within edit distance 2 of an earlier line."""
    return deduplicate_lines(Dataset(spark, data_dir).spread("documents")).documents


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive and read them back by URL."""
    data = Dataset(spark, data_dir)
    archive = write_archive(data.spread("pages"), data.output_dir("web-archive"))
    return archive.read_urls(data.table("pages")).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group."""
    groups = near_duplicate_groups(Dataset(spark, data_dir).spread("documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the leaked items."""
    data = Dataset(spark, data_dir)
    return flag_contamination(data.spread("documents"), data.table("benchmark"))


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training schedule for a data mixture that downweights the largest sources."""
    sizes = (
        Dataset(spark, data_dir)
        .table("documents")
        .select("doc_id", "source", _text_size_bytes())
    )
    return mix_sources(sizes, size=F.col("size")).schedule


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts and spans, and a digest of its `BASE_PII_KINDS` spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return detect_pii(Dataset(spark, data_dir).spread("documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.col("spans.score").alias("scores"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eight shards, balanced to within one row, and return each document's position."""
    data = Dataset(spark, data_dir)
    sharded = shuffle_into_shards(data.table("documents"), SHARDS)
    return write_shards(sharded, data.output_dir("shards")).select(
        "doc_id",
        _text_size_bytes(),
        F.crc32(bytes_of("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _text_size_bytes() -> Column:
    """Return the UTF-8 byte length of `text`, plus one for a separator."""
    return (F.length(bytes_of("text")).cast("long") + 1).alias("size")
