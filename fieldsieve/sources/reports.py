"""Write reports as CSV and JSON Lines, and read them back."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import array_literal
from fieldsieve.functions.json_text import KEEP_NULLS_OPTIONS
from fieldsieve.sources.files import Location
from fieldsieve.sources.record_files import BYTE_ORDER_MARK

# Standard CSV: quotes are escaped by doubling, cells may span lines, and whitespace is preserved.
# Setting lineSep explicitly stops the parser from normalizing line breaks inside cells.
REPORT_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

SPREADSHEET_ROWS = (1 << 20) - 1
COMPRESSION_SETTING = "spark.fieldsieve.compressReports"
# Gzip files are not splittable, so cap the records per file to keep reads parallel.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": "250000",
}


def _compression(spark: SparkSession) -> dict[str, str]:
    return (
        GZIP_OPTIONS
        if spark.conf.get(COMPRESSION_SETTING, "true").lower() == "true"
        else {}
    )


def write_csv(
    report: DataFrame, path: str, byte_order_mark: bool = False, row_count: int = 0
) -> DataFrame:
    """Write UTF-8 CSV with a header to a new `path` and return a DataFrame that reads it back.

    Spreadsheet applications often need `byte_order_mark` to detect UTF-8. If `row_count` exceeds
    their row limit, the output is gzipped unless compression is disabled.
    """
    first_col, *other_cols = report.columns
    output_df = (
        report.toDF(BYTE_ORDER_MARK + first_col, *other_cols)
        if byte_order_mark
        else report
    )
    compression = (
        _compression(report.sparkSession) if row_count > SPREADSHEET_ROWS else {}
    )
    output_df.write.options(**REPORT_CSV_OPTIONS, **compression).csv(path)
    reader = report.sparkSession.read.schema(report.schema).options(
        **REPORT_CSV_OPTIONS
    )
    return reader.csv(path, mode="FAILFAST").fillna("")


def write_json(report: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines to a new `path` and return a DataFrame that reads it back.

    The output is gzipped by default because the keys and much of the text repeat on every line.
    """
    report.write.options(
        **KEEP_NULLS_OPTIONS, **_compression(report.sparkSession)
    ).json(path)
    return report.sparkSession.read.schema(report.schema).json(path, mode="FAILFAST")


def write_json_document(spark: SparkSession, document: dict, path: str) -> None:
    """Write a small summary as a single pretty-printed JSON file."""
    Location(spark, path).write_text(json.dumps(document, ensure_ascii=False, indent=2))


def write_matrix(rows: DataFrame, header: Sequence[str], path: str) -> None:
    """Write a matrix of (name, values array) rows as CSV, sorted by name.

    A large matrix spans multiple files. The header is written as the first data row because Spark
    rejects column names that differ only in case.
    """
    name, values = rows.columns
    header_df = rows.sparkSession.range(1).select(
        F.lit(0), array_literal(list(header), "string")
    )
    body_df = rows.select(
        F.lit(1), F.array_prepend(F.col(values).cast("array<string>"), F.col(name))
    )
    combined_df = header_df.union(body_df).toDF("part", "cells")
    sorted_df = combined_df.orderBy("part", F.col("cells")[0])
    output_df = sorted_df.select(
        *(F.col("cells")[index] for index in range(len(header)))
    )
    output_df.write.options(**REPORT_CSV_OPTIONS).csv(path, header=False)
