"""Seeded random row ordering and running totals over that order, without a global sort."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, VariantType

from fieldsieve.llm.tables import shuffle_partitions, store
from fieldsieve.operators.scale import join_lookup

MAX_COPIES_PER_KEY = 64
BUCKETS_PER_RANGE = 4096


@dataclass(frozen=True)
class RandomKeyedRows:
    """Input rows with a uniform 64-bit random key, `draw`, derived from their content and the seed.

    records: the row as `record`, its `draw`, and the requested measures.
    census: the same without `record`, materialized so that planning does not rescan the input.
    """

    records: DataFrame
    census: DataFrame


def assign_random_keys(df: DataFrame, seed: int, **measures: Column) -> RandomKeyedRows:
    """Assign a random key to each row. `df` is read more than once and must be deterministic.

    Up to `MAX_COPIES_PER_KEY` identical rows share a key. Larger groups are salted with a copy
    number so that they do not all land in one bucket.
    """
    hash_columns = [
        column for field in df.schema for column in _hashable_columns(field)
    ]
    records = df.select(
        F.struct("*").alias("record"),
        F.xxhash64(F.lit(seed), *hash_columns).alias("draw"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    metadata = store(records.drop("record"), "census")
    counts = metadata.groupBy("draw").agg(F.count("*").alias("copies"))
    hot_keys = store(
        counts.filter(F.col("copies") > MAX_COPIES_PER_KEY), "frequent-rows"
    )
    if hot_keys.isEmpty():
        return RandomKeyedRows(records, metadata)
    return RandomKeyedRows(
        _salt_hot_keys(records, hot_keys),
        store(_salt_hot_keys(metadata, hot_keys), "census"),
    )


def _hashable_columns(field: StructField) -> list[Column]:
    """Return a null flag and a hashable value, since Spark's hash skips nulls and rejects maps."""
    column = F.col("`" + field.name.replace("`", "``") + "`")
    is_primitive = (
        isinstance(field.dataType, AtomicType) and field.dataType != VariantType()
    )
    return [column.isNull(), column if is_primitive else F.to_json(F.struct(column))]


def _salt_hot_keys(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    copies, run_start = F.col("copies"), F.col("run")
    joined = join_lookup(df, hot_keys, "draw", "left")
    salted = (
        joined.filter(copies.isNotNull())
        .dropDuplicates(["draw"])
        .withColumn(
            "run", F.explode(F.sequence(F.lit(0), copies - 1, F.ceil(F.sqrt(copies))))
        )
        .repartition(shuffle_partitions(df.sparkSession), "draw", "run")
        .withColumn("stop", F.least(run_start + F.ceil(F.sqrt(copies)), copies))
        .withColumn("copy", F.explode(F.sequence(run_start, F.col("stop") - 1)))
        .withColumn("draw", F.xxhash64("draw", "copy"))
    )
    return (
        joined.filter(copies.isNull())
        .select(df.columns)
        .union(salted.select(df.columns))
    )


def compute_bucket_offsets(df: DataFrame, amount: Column) -> DataFrame:
    """Return each numbered `bucket` with its `total` amount and exclusive prefix sum, `start`.

    Prefix sums are computed within ranges of buckets, so the single-partition window only
    processes one row per range.
    """

    def exclusive_prefix_sum(order_by: str, *partition_by: str) -> Column:
        return F.sum("total").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - F.col("total")

    totals = df.groupBy("bucket").agg(F.sum(amount).alias("total"))
    with_range = totals.withColumn(
        "range", F.floor(F.col("bucket") / BUCKETS_PER_RANGE)
    )
    range_totals = with_range.groupBy("range").agg(F.sum("total").alias("total"))
    range_starts = range_totals.select(
        "range", exclusive_prefix_sum("range").alias("range_start")
    )
    start = F.col("range_start") + exclusive_prefix_sum("bucket", "range")
    return with_range.join(range_starts, "range").select(
        "bucket", "total", start.alias("start")
    )


def unpack_records(records: DataFrame, **extra_cols: Column) -> DataFrame:
    """Expand the `record` struct and append `extra_cols`, replacing columns of the same name."""
    names = [
        name
        for name in records.schema["record"].dataType.names
        if name.lower() not in extra_cols
    ]
    return records.select(
        *(F.col("record")[name].alias(name) for name in names),
        *(column.alias(name) for name, column in extra_cols.items()),
    )
