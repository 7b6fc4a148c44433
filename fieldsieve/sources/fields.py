"""Turning exported field lists into clean field records."""

from __future__ import annotations

import os
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fieldsieve.functions.samples import parse_samples
from fieldsieve.functions.text import field_flag, null_to_empty, trimmed
from fieldsieve.session import materialize
from fieldsieve.sources.inputs import Source, file_format, read_source, spread
from fieldsieve.sources.record_files import read_record_files
from fieldsieve.sources.schemas import (
    EXPORT_COLUMNS,
    FLAG_COLUMNS,
    LABEL_COLUMNS,
    REQUIRED_COLUMNS,
    TEXT_COLUMNS,
    require_columns,
)


def read_fields(
    spark: SparkSession, source: Source, key: str = "field_id"
) -> DataFrame:
    """The rows of a field list with all their columns, numbered if they have no `key` column.

    Table and column names repeat between databases, so they cannot identify a field. Numbers given
    here are fixed by a checkpoint, because a retried task might hand out other ones.
    """
    kind = file_format(spark, source)
    is_document = kind in ("csv", "json")
    if is_document:
        rows = read_record_files(spark, os.fspath(source), kind, REQUIRED_COLUMNS)
    else:
        rows = read_source(spark, source)
    if key not in rows.columns:
        rows = materialize(rows.select(F.monotonically_increasing_id().alias(key), "*"))
    elif is_document or kind == "jsonl":
        rows = _infer_key_type(rows, key)
    return (
        rows
        if kind is None
        else spread(rows, os.fspath(source), is_splittable=not is_document)
    )


def _infer_key_type(rows: DataFrame, key: str) -> DataFrame:
    """Keys read as text are numbers if all of them are, as they would be in a table."""
    number = F.col(key).try_cast("long")
    is_number = number.cast("string").eqNullSafe(F.col(key))
    missing, all_numbers = rows.agg(
        F.count_if(F.isnull(key)), F.bool_and(is_number)
    ).first()
    if missing:
        raise ValueError(f"{missing:,} records of the field list lack their {key}")
    return rows.withColumn(key, number) if all_numbers else rows


def read_examples(
    spark: SparkSession, source: Source, label_column: str | None = None
) -> DataFrame:
    """Annotated fields with an `example_id` and a trimmed `label`, which may be empty.

    The label is in `label_column`, else in `label` if there is such a column, else in `label_id`.
    """
    rows = read_fields(spark, source, key="example_id")
    present = (name for name in LABEL_COLUMNS if name in rows.columns)
    label_column = label_column or next(present, LABEL_COLUMNS[0])
    require_columns(rows, [*REQUIRED_COLUMNS, label_column], "labelled fields")
    return rows.withColumn("label", trimmed(F.col(label_column).cast("string")))


def clean_records(rows: DataFrame) -> DataFrame:
    """Field records: text that is never null, a list of `samples` and three-state flags.

    Only the table and column name are required. Columns that are no part of a record pass through.
    """
    require_columns(rows, REQUIRED_COLUMNS, "field list")
    known = (
        column for column in rows.schema if column.name in [*EXPORT_COLUMNS, "samples"]
    )
    shape = frozenset(
        (column.name, isinstance(column.dataType, ArrayType)) for column in known
    )
    return rows.withColumns(_record_columns(shape)).drop("sample_values")


@cache
def _record_columns(shape: frozenset[tuple[str, bool]]) -> dict[str, Column]:
    is_list = dict(shape)

    def text(name: str) -> Column:
        if name not in is_list:
            return F.lit("")
        return F.to_json(name) if is_list[name] else F.col(name).cast("string")

    listed = text("sample_values" if "sample_values" in is_list else "samples")
    return {
        **{name: null_to_empty(text(name)) for name in TEXT_COLUMNS},
        **{name: field_flag(text(name)) for name in FLAG_COLUMNS},
        "samples": parse_samples(listed, text("sample_value")),
    }
