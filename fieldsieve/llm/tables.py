"""Intermediate tables, persisted to shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import array_literal
from fieldsieve.operators.scale import add_optimizer_barrier
from fieldsieve.session import new_scratch_dir
from fieldsieve.session import store as store
from fieldsieve.session import write_compressed as write_compressed

# `monotonically_increasing_id` puts the row number in these low bits and the partition ID above.
ROW_BITS = 33


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, capped at Spark's bucket limit."""
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(shuffle_partitions(spark), max_buckets)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def aggregate_by_key(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute `aggregates` per `key`, in a form that can be joined back to skewed rows.

    Spark applies skew join optimization only if both sides come directly from a shuffle, and it
    skips the shuffle for a side already partitioned by the key. The optimizer barrier hides that
    partitioning from the planner.
    """
    return add_optimizer_barrier(rows.groupBy(key).agg(*aggregates), key)


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return each duplicated `key` with its row count as `size`, using `aggregate_by_key`."""
    return aggregate_by_key(rows, key, F.count("*").alias("size")).filter("size > 1")


def write_bucketed(
    df: DataFrame, path: str, key: str, buckets: int, **options: str
) -> None:
    """Write `df` bucketed and sorted by `key`, so joining or grouping on it needs no shuffle."""
    with _temporary_table_name(df.sparkSession) as table_name:
        writer = df.write.options(**options).bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(table_name, format="parquet", path=path, compression="zstd")


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, buckets: int
) -> DataFrame:
    """Read the output of `write_bucketed`, exposing its bucketing to the planner."""
    with _temporary_table_name(spark) as table_name:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in its catalog. Dropping an external table keeps its files.
    """
    table_name = f"fieldsieve_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class StagedTable:
    """Wide records, staged so that only their annotations need to be shuffled.

    `table` holds each input row as `record`, with a unique `row` ID that distinguishes even
    identical rows. It is bucketed by `part`, which is derived from the task that wrote the row, so
    neither staging nor `attach` shuffles the records.
    """

    table: DataFrame
    buckets: int

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        path: str,
        buckets: int,
        after_row: int = -1,
        **options: str,
    ) -> StagedTable:
        """Stage `rows` at `path`, with row IDs above `after_row` and any Parquet `options`."""
        row_id = F.monotonically_increasing_id() + (
            ((after_row >> ROW_BITS) + 1) << ROW_BITS
        )
        records_df = rows.select(row_id.alias("row"), F.struct("*").alias("record"))
        staged_df = records_df.withColumn(
            "part", _task_bucket_key(rows.sparkSession, buckets)
        )
        write_bucketed(staged_df, path, "part", buckets, **options)
        schema = staged_df.schema.toNullable().toDDL()
        return cls(
            read_bucketed(rows.sparkSession, path, schema, "part", buckets), buckets
        )

    def attach(self, annotations_df: DataFrame) -> DataFrame:
        """Return every `row` and `record`, with its annotations as an unordered `notes` array."""
        annotation = F.struct(
            *(name for name in annotations_df.columns if name != "row")
        )
        grouped_df = (
            annotations_df.select("row", annotation.alias("note"))
            .withColumn(
                "part", _task_bucket_key(annotations_df.sparkSession, self.buckets)
            )
            .repartition(self.buckets, "part")
            .groupBy("part", "row")
            .agg(F.collect_list("note").alias("notes"))
        )
        # A join would shuffle both sides on all join keys; groupBy accepts partitioning by `part`.
        # The union keeps the partitioning only if the table, with its qualified names, comes last.
        merged_df = (
            grouped_df.unionByName(self.table, allowMissingColumns=True)
            .groupBy("part", "row")
            .agg(
                *(
                    F.first(name, ignorenulls=True).alias(name)
                    for name in ("record", "notes")
                )
            )
        )
        return merged_df.select(
            "row", "record", F.coalesce("notes", F.array()).alias("notes")
        )


@cache
def _task_bucket_key(spark: SparkSession, buckets: int) -> Column:
    """Return a key that Spark hashes to bucket n for rows from task n, keeping buckets balanced."""
    bucket = F.pmod(F.hash("id"), F.lit(buckets))
    min_ids = spark.range(buckets * 32).groupBy(bucket).agg(F.min("id")).collect()
    bucket_keys = array_literal([min_id for _, min_id in sorted(min_ids)], "long")
    return bucket_keys[F.shiftright("row", ROW_BITS) % len(min_ids)]


def stage_rows(rows: DataFrame, purpose: str) -> StagedTable:
    """Stage `rows` in a new scratch directory on shared storage."""
    spark = rows.sparkSession
    return StagedTable.write(rows, new_scratch_dir(spark, purpose), bucket_count(spark))
