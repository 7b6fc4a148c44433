"""Helpers shared by the tests."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldsieve.sources.fields import clean_records
from fieldsieve.sources.schemas import TABLE_SCHEMAS

EXAMPLES = Path(__file__).parents[1] / "examples"


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(files)).create_view(table_path.stem)
    return connection


def fetch_sql_rows(connection: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(got) == list(wanted)
        differences = {
            k: (got[k], wanted[k]) for k in got if not _values_match(got[k], wanted[k])
        }
        assert not differences, f"{differences} in {got}"


def _sort_key(row: dict) -> list[str]:
    return [
        str(_normalize_value(value))
        for value in row.values()
        if not isinstance(value, (float, list))
    ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return _normalize_value(got) == _normalize_value(wanted)


def collect_by_key(df: DataFrame, key: str = "field_id") -> dict:
    rows = collect_rows(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def make_table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a standard table. Ids default to 1-based row numbers, other missing columns to null."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    rows_with_ids = [
        {schema.names[0]: row_id} | row for row_id, row in enumerate(rows, 1)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows_with_ids, to_arrow_schema(schema))
    )


def make_records(spark: SparkSession, *rows: dict) -> DataFrame:
    return clean_records(make_table(spark, "field_catalog", list(rows)))


def make_column_values(
    spark: SparkSession, values_by_field: dict[int, list[str | None]]
) -> DataFrame:
    rows = [
        {"field_id": field_id, "row_no": 1, "cell_text": value}
        for field_id, values in values_by_field.items()
        for value in values
    ]
    return make_table(spark, "column_values", rows)


def make_sheet(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a spreadsheet-style DataFrame with a string column for each key in any of `rows`."""
    column_names = dict.fromkeys(name for row in rows for name in row)
    schema = pa.schema([(name, pa.string()) for name in column_names])
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def evaluate_expression(
    spark: SparkSession, expression: Callable[[Column], Column], texts: list
) -> list:
    """Apply `expression` to a `text` column containing `texts` and return the results."""
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return df.select(expression(F.col("text"))).toArrow().column(0).to_pylist()


def generate_random_texts(
    fragments: list[str], count: int, max_fragments: int
) -> list[str]:
    """Generate texts by concatenating random `fragments`, using a fixed seed."""
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def make_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 1, day, hour, tzinfo=UTC)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def read_csv_rows(csv_dir: str) -> list[list[str]]:
    """Return the header and all rows of the CSV files that Spark wrote to `csv_dir`."""
    header, rows = [], []
    for file in sorted(Path(csv_dir).glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *file_rows = csv.reader(csv_file)
        rows += file_rows
    return [header, *rows]
