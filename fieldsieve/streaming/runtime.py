"""Streaming file sources and idempotent micro-batch sinks."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fieldsieve.sources.files import Location
from fieldsieve.sources.schemas import TABLE_SCHEMAS

# These streams keep state for every distinct value or alert, so store it on disk in RocksDB.
# Tracking the row count for progress metrics would add a read to every write. Changelog
# checkpointing lets each batch upload only its changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `path` using the schema of the standard table `table_name`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_folder():
        return reader.parquet(path)
    # The file source requires a directory or glob, so wrap a single file name in a glob pattern.
    parent_dir, _, file_name = path.rpartition("/")
    return reader.parquet(f"{parent_dir or '.'}/{{{file_name}}}")


def start_parquet_sink(
    df: DataFrame, table_dir: str, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Append the stream `df` to a Parquet table with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", table_dir)
    return _start_query(df.sparkSession, writer, output_dir, interval)


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass the new or updated rows of each micro-batch to `handler`, which must be idempotent."""
    writer = df.writeStream.outputMode("update").foreachBatch(handler)
    return _start_query(df.sparkSession, writer, output_dir, interval)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every `interval`, or uses `availableNow` if none is given.

    A query copies the session config at startup, so `STATE_SETTINGS` are applied temporarily as
    defaults for any unset keys.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{output_dir}/checkpoint").trigger(
        **trigger
    )
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def append_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write a batch as one partition of a plain Parquet table, skipping it if it already exists."""
    partition = Location(df.sparkSession, f"{table_dir}/batch_id={batch_id}")
    if not partition.exists():
        staging_dir = f"{table_dir}/_drafts/{uuid.uuid4().hex}"
        df.write.parquet(staging_dir)
        Location(df.sparkSession, staging_dir).rename_to(partition)
