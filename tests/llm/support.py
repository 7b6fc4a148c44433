"""Synthetic corpora and DataFrame helpers for the tests."""

from __future__ import annotations

import random
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ne su ta ri vo pe gu dé ñu zo bi fa".split()
VOCABULARY = [
    "".join(random.Random(rank).choices(SYLLABLES, k=len(str(rank))))
    for rank in range(1, 20_000)
]
ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row record part notes draw size bucket count fingerprint root text_hash lane".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(
        random.Random(seed).choices(
            VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows` with the given DDL `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, plus a map column with a dot in its name."""
    map_column = {"odd.name": F.create_map(F.lit("key"), F.lit(1))}
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES} | map_column
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect `df` as tuples, sorted with `sort_rows` for order-independent comparison."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
