"""Opening whatever a job is given as input: a DataFrame, a file, a folder or a catalog table."""

from __future__ import annotations

import os
import re
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from fieldsieve.sources.files import Location
from fieldsieve.sources.record_files import read_record_files
from fieldsieve.sources.versions import latest_version

Source = DataFrame | str | os.PathLike

BYTES_PER_TASK = 16 << 20
TABLE_PREFIX = "table:"
UPLOADS_PREFIX = "uploads:"

# The formats of files by their names, in lower case; the first match counts.
FILE_FORMATS = {
    "*.parquet": "parquet",
    "*.csv": "csv",
    "*.txt": "csv",
    "*.jsonl": "jsonl",
    "part-*.json": "jsonl",
    "part-*.json.gz": "jsonl",
    "*.json": "json",
}


def detect_file_formats(spark: SparkSession, path: str) -> set[str]:
    """The known formats of the file at `path`, or of the files in that folder."""
    location, paths = Location(spark, path), [path]
    if location.exists() and location.is_folder():
        either_case = (
            re.sub("[a-z]", lambda c: f"[{c[0]}{c[0].upper()}]", p)
            for p in FILE_FORMATS
        )
        globs = (re.sub(r"^\*", "[^_.]*", pattern) for pattern in either_case)
        paths = [Location(spark, f"{path}/{glob}").last_match() for glob in globs]
    names = (PurePosixPath(path.lower()) for path in paths if path)
    kinds = (
        next((k for p, k in FILE_FORMATS.items() if name.match(p)), None)
        for name in names
    )
    return set(kinds) - {None}


def file_format(spark: SparkSession, source: Source) -> str | None:
    """`csv`, `json`, `jsonl` or else `parquet`; None if `source` is not a path."""
    if isinstance(source, DataFrame) or os.fspath(source).startswith(TABLE_PREFIX):
        return None
    kind, *others = sorted(detect_file_formats(spark, os.fspath(source))) or ["parquet"]
    if others:
        raise ValueError(f"{source} mixes {kind} with {' and '.join(others)} files")
    return kind


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """The rows of `source`; for a table that a job has published, those of its latest version.

    Text formats are read as text, so `007` and `NA` stay as written. Malformed files are refused.
    """
    if isinstance(source, DataFrame):
        return source
    path = os.fspath(source)
    match file_format(spark, path):
        case "csv":
            return read_record_files(spark, path, "csv")
        case "json" | "jsonl" as kind:
            reader = spark.read.options(primitivesAsString=True, mode="FAILFAST")
            return reader.json(path, multiLine=kind == "json")
        case "parquet":
            published = latest_version(spark, path)
            return spark.read.parquet(published.path if published else path)
    return spark.table(path.removeprefix(TABLE_PREFIX))


def spread(rows: DataFrame, path: str, is_splittable: bool = True) -> DataFrame:
    """Deal out the rows read from `path`, if the scan itself would leave cores idle.

    Searching a row costs far more than reading it. Small files have too few splits for that work,
    and files whose records span lines have one each. Large splittable input is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    tasks = Location(rows.sparkSession, path).total_bytes() // BYTES_PER_TASK
    return (
        rows
        if is_splittable and tasks >= cores
        else rows.repartition(max(tasks, cores))
    )
