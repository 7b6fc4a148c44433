"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
import warnings
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python stack frame for every expression node doubles the cost of building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A training run generates more classes than the default codegen cache holds, and each
    # recompiled class has to go through JIT warm-up again.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project settings. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("fieldsieve")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_SETTINGS | (settings or {})).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for expensive work: max(cores, configured shuffle partitions).

    Spark's default of 200 is ignored because these partitions are not coalesced when small.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's own folder below `spark.checkpoint.dir`, visible to every executor.

    Only a local session may fall back to a temporary folder: on a cluster it would be a different
    folder on every machine and vanish with it. For the same reason a `file:` path draws a warning
    there; it is not refused, as it may be a mount that all machines share.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fieldsieve-"))
    shared_dir = sc.getCheckpointDir()
    if shared_dir.startswith("file:") and not sc.master.startswith("local"):
        warnings.warn(
            f"{shared_dir} must be the same folder on every machine of the cluster"
        )
    return shared_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def write_compressed(frame: DataFrame, path: str) -> DataFrame:
    """Write `frame` to a new directory as zstd-compressed Parquet and read it back."""
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def store(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialize `frame` as Parquet. Unlike a checkpoint, the copy is compressed and columnar."""
    return write_compressed(frame, new_scratch_dir(frame.sparkSession, prefix))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
