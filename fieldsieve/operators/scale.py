"""Skew-tolerant joins, rankings and filters."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, StructType

from fieldsieve.functions.arrays import array_literal
from fieldsieve.session import materialize

BROADCAST_SETTING = "spark.fieldsieve.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 << 20
ROW_BATCH_SIZE = 256


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through `transform` as dicts, in small batches to bound memory use."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(
            row
            for batch in batches
            for start in range(0, len(batch), ROW_BATCH_SIZE)
            for row in batch.slice(start, ROW_BATCH_SIZE).to_pylist()
        )
        while chunk := list(islice(results, ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Each task shuffles at most one row per key."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(latest_row.alias("winner")).select(*keys, "winner.*")


def add_optimizer_barrier(df: DataFrame, column: str) -> DataFrame:
    """Ensure an expensive `column` is evaluated once, regardless of downstream transformations.

    Catalyst pushes down filters and join keys by inlining column expressions at every reference,
    which can duplicate them exponentially. It does not inline through a generator.
    """
    return df.withColumn(column, F.explode(F.array(column)))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes for tables that grow with the input."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of `df` when broadcast, in bytes."""
    return sum(
        (_estimate_value_bytes(F.col(c.name), c.dataType) for c in df.schema), F.lit(32)
    )


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the total in-memory size of `df` when broadcast, in bytes."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = F.array_size(value) * 8
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    else:
        return F.lit(8)
    return F.coalesce(payload_bytes, F.lit(0)) + 16


def find_min_broadcast_frequency(
    df: DataFrame, frequency_col: str, budget_bytes: int
) -> int:
    """Return the frequency at or above which rows fit in `budget_bytes`, or 0 if all rows fit.

    Frequencies are bucketed by power of two, which needs at most 64 sums and no distributed sort.
    """
    bit_length = F.length(F.bin(frequency_col))
    bucket_sizes = df.groupBy(bit_length).agg(F.sum(estimate_row_bytes(df))).collect()
    for num_bits, bucket_bytes in sorted(bucket_sizes, reverse=True):
        budget_bytes -= bucket_bytes
        if budget_bytes < 0:
            return 2**num_bits
    return 0


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    table_bytes: int | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df` (`inner` or `left`). Keys must be non-null, and unique in the lookup.

    A lookup table within the broadcast limit is broadcast; its size is estimated unless
    `table_bytes` is given. For a larger table, only the entries for hot keys in `df` are broadcast.
    The remaining rows have infrequent keys and shuffle evenly. Both inputs are read more than once
    and should be cheap to read.
    """
    if table_bytes is None:
        table_bytes = estimate_table_bytes(lookup_df)
    if table_bytes <= get_broadcast_limit(df.sparkSession):
        return df.join(F.broadcast(lookup_df), join_key, how)

    hot_keys = F.broadcast(_find_hot_keys(df, lookup_df, join_key))
    hot_lookup_df = F.broadcast(lookup_df.join(hot_keys, join_key, "left_semi"))
    hot_df = df.join(hot_keys, join_key, "left_semi").join(hot_lookup_df, join_key, how)
    cold_df = df.join(hot_keys, join_key, "left_anti").join(
        lookup_df.hint("merge"), join_key, how
    )
    return hot_df.unionByName(cold_df)


def _find_hot_keys(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Return the most frequent keys, matched or not, whose entries fit the broadcast limit."""
    frequency = F.col("_uses")
    repeated_keys = (
        df.groupBy(join_key).agg(F.count("*").alias("_uses")).filter(frequency > 1)
    )
    entries = materialize(repeated_keys.join(lookup_df.hint("merge"), join_key, "left"))
    threshold = find_min_broadcast_frequency(
        entries, "_uses", get_broadcast_limit(df.sparkSession)
    )
    return entries.filter(frequency >= threshold).select(join_key)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as `output_col`, ordered by `order_by`.

    An unpartitioned window would sort everything in one task. Instead, rows are range-partitioned
    and each partition's offset is computed from the per-partition row counts.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, next_rank = {}, 1
    for partition_id, min_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_rank - min_row_id
        next_rank += row_count
    offset_array = array_literal(
        [
            offsets.get(partition_id)
            for partition_id in range(max(offsets, default=0) + 1)
        ],
        "long",
    )
    return sorted_df.withColumn(
        output_col, F.col("_place") + offset_array[F.col("_range")]
    ).drop(*position_cols)


def get_rows_at_ranks(df: DataFrame, ranks: Iterable[int]) -> dict[int, Row]:
    """Return the rows at the given 1-based ranks, ordering by all columns."""
    selected_df = with_global_row_number(df, df.columns, "_rank").filter(
        F.col("_rank").isin(list(ranks))
    )
    return {row["_rank"]: row for row in selected_df.collect()}
