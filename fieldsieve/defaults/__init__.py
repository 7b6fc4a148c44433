"""Default general-purpose label sheet, rule sheet and training set for getting started.

All sample values are synthetic. The rules cite no regulations; export them and add your own legal
basis.
"""

from __future__ import annotations

import csv
import io
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldsieve.sources.files import Location

# Maps each packaged file to its row number column.
FILES = {"labels.csv": "line_no", "rules.csv": "line_no", "examples.csv": "example_id"}


def _read_resource_text(filename: str) -> str:
    return resources.files(__name__).joinpath(filename).read_text(encoding="utf-8")


def load_default_table(spark: SparkSession, filename: str) -> DataFrame:
    """Load one of `FILES` as a DataFrame. Executors don't need the package installed."""
    rows = enumerate(csv.DictReader(io.StringIO(_read_resource_text(filename))), 1)
    return spark.createDataFrame(
        pa.Table.from_pylist([{FILES[filename]: n, **row} for n, row in rows])
    )


def export(spark: SparkSession, folder: str) -> list[str]:
    """Copy `FILES` to `folder` for editing and return their paths. Fails if any already exists."""
    targets = {name: Location(spark, f"{folder}/{name}") for name in FILES}
    if existing := [name for name, target in targets.items() if target.exists()]:
        raise FileExistsError(f"{folder} already holds {', '.join(existing)}")
    for name, target in targets.items():
        target.write_text(_read_resource_text(name))
    return [f"{folder}/{name}" for name in FILES]
