"""Strict readers for CSV and JSON files of any size, where the schema may differ between files.

Spark's CSV reader merges the records after an unclosed quote and drops extra cells, and its JSON
reader ignores anything after the first value. Either would silently omit fields from the analysis.
Instead, each file is split into small chunks and sent to one task, which parses them incrementally.
"""

from __future__ import annotations

import csv
import json
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.operators.scale import join_lookup, map_rows
from fieldsieve.session import new_scratch_dir
from fieldsieve.sources.versions import write_table

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Top-level JSON keys that may hold the record array, in order of precedence.
WRAPPER_KEYS = ["records", "data"]
# Delimiter used to split files of each format into chunks.
CHUNK_DELIMITERS = {"csv": "\n", "json": "{"}

# Each row is either a record or a per-file summary, emitted after that file's records.
_PARSED_SCHEMA = "array string, cells map<string,string>, names array<string>, fault string, arrays int"

# An (array name, record) pair. A list in place of the record only declares column names.
ParsedItem = tuple[str, dict[str, str | None] | list[str]]


def read_record_files(
    spark: SparkSession, path: str, kind: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read `csv` or `json` files at `path` as string columns, preserving record order per file.

    The result has the union of all files' columns. If any file is malformed or lacks a `required`
    column, the whole read fails with a ValueError that names the file.
    """
    chunks = spark.read.text(path, lineSep=CHUNK_DELIMITERS[kind]).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.col("value").cast("binary").alias("piece"),
    )
    sorted_chunks = (
        chunks.repartition("file").sortWithinPartitions("file", "place").drop("place")
    )
    parsed = map_rows(
        sorted_chunks, partial(_parse_files, kind, required), _PARSED_SCHEMA
    )
    parsed = write_table(parsed, new_scratch_dir(spark, "records"))

    file_summaries = parsed.filter("cells IS NULL")
    records = parsed.filter("cells IS NOT NULL")
    columns = (
        file_summaries.select(
            "fault", "arrays", F.posexplode_outer("names").alias("place", "name")
        )
        .groupBy("name")
        .agg(*(F.max(name).alias(name) for name in ("place", "fault", "arrays")))
        .collect()
    )
    if errors := [column.fault for column in columns if column.fault]:
        raise ValueError(f"Cannot read {errors[0]}")
    if any(column.arrays > 1 for column in columns):
        records = join_lookup(records, file_summaries.select("array"), "array")
    names = sorted(
        (column.place, column.name) for column in columns if column.name is not None
    )
    return records.select(*(F.col("cells")[name].alias(name) for _, name in names))


def _parse_files(
    kind: str, required: Sequence[str], rows: Iterator[dict]
) -> Iterator[dict]:
    parse = _parse_csv_items if kind == "csv" else _parse_json_items
    for file, file_rows in groupby(rows, itemgetter("file")):
        columns: dict[str, dict[str, None]] = {}
        error_msg = None
        try:
            pieces = (row["piece"].decode() for row in file_rows)
            for array, item in parse(
                chain([next(pieces).removeprefix(BYTE_ORDER_MARK)], pieces)
            ):
                columns.setdefault(array, {}).update(dict.fromkeys(item))
                if isinstance(item, dict):
                    yield {"array": f"{file}#{array}", "cells": item}
        except (ValueError, csv.Error) as error:
            error_msg = str(error)
        records_key = next((array for array in WRAPPER_KEYS if array in columns), "")
        if not error_msg and (
            missing := sorted(set(required) - set(columns.get(records_key, ())))
        ):
            error_msg = f"columns are missing: {', '.join(missing)}"
        yield {
            "array": f"{file}#{records_key}",
            "names": list(columns.get(records_key, ())),
            "fault": error_msg and f"{file}: {error_msg}",
            "arrays": len(columns),
        }


def _parse_csv_items(lines: Iterator[str]) -> Iterator[ParsedItem]:
    """Yield the CSV header, then each record.

    Empty lines are skipped and empty cells become null. For duplicate column names, the first
    column is kept.
    """
    csv.field_size_limit(2**31 - 1)
    is_exhausted = False

    def add_line_endings() -> Iterator[str]:
        nonlocal is_exhausted
        yield from (f"{line}\n" for line in lines)
        is_exhausted = True

    header = None
    for record_number, cells in enumerate(filter(None, csv.reader(add_line_endings()))):
        if is_exhausted:
            raise ValueError(f"a quote in record {record_number} is never closed")
        if header is None:
            header = [name or f"_c{index}" for index, name in enumerate(cells)]
            yield "", header
        elif len(cells) > len(header):
            raise ValueError(f"record {record_number} has more cells than the header")
        else:
            yield "", {
                name: cell or None for name, cell in reversed(list(zip(header, cells)))
            }


def _parse_json_items(pieces: Iterator[str]) -> Iterator[ParsedItem]:
    reader = _JsonStreamReader(pieces)

    def parse_records(array: str) -> Iterator[ParsedItem]:
        yield array, []
        for _ in reader.elements("[", "]"):
            if not isinstance(record := reader.value(), dict):
                raise ValueError("the records are not an array of objects")
            yield array, {name: _as_text(value) for name, value in record.items()}

    if reader.peek() != "{":
        yield from parse_records("")
    else:
        for _ in reader.elements("{", "}"):
            key = reader.value()
            reader.take(":")
            if key == WRAPPER_KEYS[0] or (key in WRAPPER_KEYS and reader.peek() == "["):
                yield from parse_records(key)
            else:
                reader.value()
    if reader.peek():
        raise ValueError(
            "text follows the JSON document; name a JSON Lines file .jsonl"
        )


def _as_text(value: object) -> str | None:
    is_null_or_string = value is None or isinstance(value, str)
    return value if is_null_or_string else json.dumps(value, ensure_ascii=False)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not valid JSON")


class _JsonStreamReader:
    """Incremental reader for JSON text split on `{`. Buffers only the value being read."""

    def __init__(self, pieces: Iterator[str]) -> None:
        self._rest, self._pieces = next(pieces), pieces
        self._decoder = json.JSONDecoder(
            parse_float=str, parse_constant=_reject_json_constant
        )

    def _read_more(self) -> bool:
        """Double the buffer to avoid decoding a long value again for every chunk."""
        initial_length = len(self._rest)
        for piece in self._pieces:
            self._rest += "{" + piece
            if len(self._rest) > 2 * initial_length:
                break
        return len(self._rest) > initial_length

    def peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at end of input."""
        self._rest = self._rest.lstrip(" \t\r\n")
        return self._rest[0] if self._rest or self._read_more() else ""

    def take(self, expected: str) -> None:
        if self.peek() != expected:
            raise ValueError(f"the file is not valid JSON: {expected} expected")
        self._rest = self._rest[1:]

    def value(self) -> object:
        self.peek()
        while True:
            try:
                value, end = self._decoder.raw_decode(self._rest)
            except json.JSONDecodeError as error:
                if not self._read_more():
                    raise ValueError(
                        f"the file is not valid JSON: {error.msg}"
                    ) from error
            else:
                self._rest = self._rest[end:]
                return value

    def elements(self, opening: str, closing: str) -> Iterator[None]:
        """Yield before each element of an array or object so the caller can consume it."""
        self.take(opening)
        if self.peek() != closing:
            yield
            while self.peek() == ",":
                self.take(",")
                yield
        self.take(closing)
