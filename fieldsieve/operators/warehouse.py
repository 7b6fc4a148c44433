"""Derive fields directly from warehouse table columns, without a manually maintained catalogue."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from fieldsieve.functions.arrays import array_literal, empty_string_array
from fieldsieve.operators.sampling import (
    SAMPLE_SEED,
    collect_bottom_k_values,
    deterministic_uniform,
)
from fieldsieve.session import overridden

# Types whose raw values can match one of the value formats.
TEXT_AND_INTEGER_TYPES = (StringType, IntegralType)

# A value of a few bytes on disk takes about 100 bytes in memory while it is counted and ranked.
CELLS_PER_TASK = 4_000_000
SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


@dataclass(frozen=True)
class UnpivotedTables:
    """Tables unpivoted to the schema of a scanned catalogue.

    `fields` has `field_id`, `table_name`, `column_name` and `data_type` for each column. `counted`
    has each column's distinct values as strings with their counts (`copies`), and at least one row
    per column.
    """

    fields: DataFrame
    counted: DataFrame


def limit_partition_size(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> AbstractContextManager[None]:
    """Return a context manager that keeps partitions small while counting values in `tables`."""
    cell_count = sum(table.count() * len(table.columns) for table in tables.values())
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = max(
        int(spark.conf.get(conf_key)), cell_count // CELLS_PER_TASK + 1
    )
    return overridden(spark, SMALL_PARTITION_SETTINGS | {conf_key: str(num_partitions)})


def unpivot_tables(
    tables: Mapping[str, DataFrame],
    include_types: tuple[type[DataType], ...] = (DataType,),
) -> UnpivotedTables:
    """Unpivot the columns whose type is in `include_types` and count their values.

    Columns of the same type are aggregated together in their native type. This handles NaN and -0
    correctly, and only the distinct values need casting to string.
    """
    if not tables:
        raise ValueError("Name at least one table")
    fields, cells_by_type = [], defaultdict(list)
    for table_name, table in tables.items():
        columns_by_type = defaultdict(list)
        for column in table.schema:
            if isinstance(column.dataType, include_types):
                fields.append(_build_field_record(len(fields) + 1, table_name, column))
                field_id = F.lit(len(fields)).cast("long").alias("field_id")
                cell = F.struct(field_id, _to_comparable(column).alias("value"))
                columns_by_type[column.dataType].append(cell)
        for data_type, cells in columns_by_type.items():
            cells_by_type[data_type].append(table.select(F.inline(F.array(*cells))))

    spark = next(iter(tables.values())).sparkSession
    field_schema = (
        "struct<field_id:bigint,table_name:string,column_name:string,data_type:string>"
    )
    fields_df = spark.range(0, 1, numPartitions=1).select(
        F.inline(array_literal(fields, field_schema))
    )
    placeholders = fields_df.select(
        "field_id", F.lit("").alias("value"), F.lit(0).alias("copies")
    )
    counts = [
        reduce(DataFrame.union, cells)
        .groupBy("field_id", "value")
        .agg(F.count("*").alias("copies"))
        .withColumn("value", F.col("value").cast("string"))
        for cells in cells_by_type.values()
    ]
    return UnpivotedTables(fields_df, reduce(DataFrame.union, counts, placeholders))


def _build_field_record(field_id: int, table_name: str, column: StructField) -> dict:
    return {
        "field_id": field_id,
        "table_name": table_name,
        "column_name": column.name,
        "data_type": column.dataType.simpleString().replace(
            "timestamp_ntz", "timestamp"
        ),
    }


def _to_comparable(column: StructField) -> Column:
    value = F.col("`{}`".format(column.name.replace("`", "``")))
    if isinstance(column.dataType, (ArrayType, MapType, StructType, VariantType)):
        return F.to_json(value)
    return F.hex(value) if isinstance(column.dataType, BinaryType) else value


def extract_field_catalog(
    tables: Mapping[str, DataFrame], sample_size: int = 3
) -> DataFrame:
    """Build a catalogue of column types, observed nullability and uniqueness, and distinct samples."""
    unpivoted = unpivot_tables(tables)
    value, frequency = F.col("value"), F.col("copies")
    column_stats = unpivoted.counted.groupBy("field_id").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
        (F.max(F.when(value.isNotNull(), frequency)) == 1).alias("is_unique"),
    )
    # Sampling is weighted by frequency. Blank values are ranked last instead of being filtered
    # out, so that the statistics and the samples reuse the same shuffle.
    sample_key = F.when(
        value != "", deterministic_uniform(SAMPLE_SEED, value) / frequency
    ).otherwise(1.0)
    sampled_df = collect_bottom_k_values(
        unpivoted.counted.withColumn("draw", sample_key), sample_size
    )
    samples = F.coalesce(
        F.array_remove(F.array_compact("sample_values"), ""), empty_string_array()
    )
    return (
        unpivoted.fields.join(column_stats, "field_id")
        .join(sampled_df, "field_id")
        .select(
            *unpivoted.fields.columns,
            "row_count",
            "null_count",
            (F.col("null_count") > 0).alias("nullable"),
            "is_unique",
            F.size(samples).alias("sample_count"),
            samples.alias("sample_values"),
        )
    )
