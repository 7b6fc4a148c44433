"""Utilities for processing Arrow batches in size-bounded chunks inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# Chunks of this size keep NumPy's temporary arrays in the CPU cache.
CHUNK_BYTES = 1 << 19
SUM_SLICE_VALUES = 1 << 15
SUM_FAN_IN = 1024
PARTIAL_SUMS_SCHEMA = "slice long, team long, values binary"


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of n non-null texts and their n + 1 boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def chunk_by_bytes(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes`. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_offset = (end_offsets[start - 1] if start else 0) + max_bytes
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset of `data`, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(count)` for each count in `counts`."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, since executors may not have this package.

    Arrays are serialised as out-of-band buffers to avoid copying them.
    """

    class PickleByValue:
        def __reduce__(self) -> tuple:
            buffers: list[pickle.PickleBuffer] = []
            payload = cloudpickle.dumps(value, buffer_callback=buffers.append)
            return partial(pickle.loads, buffers=buffers), (payload,)

    return spark.sparkContext.broadcast(PickleByValue())


def sum_over_rows(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Aggregate `df` into an array of fixed `shape`, using `add_batch` to accumulate each batch.

    Each task computes a partial sum. These are tree-reduced slice by slice, first within groups of
    tasks, so no task reads all of them and only the total is collected. The total is collected as
    Arrow batches, because rows would be copied several times in the JVM.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape, dtype)
        for batch in batches:
            add_batch(total, batch)
        group_id = TaskContext.get().partitionId() // SUM_FAN_IN
        for start in range(0, total.size, SUM_SLICE_VALUES):
            if (values := total.ravel()[start : start + SUM_SLICE_VALUES]).any():
                yield _partial_sum_batch(start, group_id, values)

    def merge_sums(batches: Batches) -> Batches:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for start, group_id, values in zip(*batch.columns):
                key = start.as_py(), group_id.as_py()
                sums[key] = sums.get(key, 0) + np.frombuffer(values.as_buffer(), dtype)
        for (start, group_id), values in sums.items():
            yield _partial_sum_batch(start, group_id, values)

    task_sums = df.mapInArrow(sum_partition, PARTIAL_SUMS_SCHEMA)
    group_sums = task_sums.repartition("slice", "team").mapInArrow(
        merge_sums, PARTIAL_SUMS_SCHEMA
    )
    single_group = group_sums.withColumn("team", F.lit(0).cast("long"))
    totals = (
        single_group.repartition("slice")
        .mapInArrow(merge_sums, PARTIAL_SUMS_SCHEMA)
        .toArrow()
    )
    result = np.zeros(shape, dtype)
    for start, data in zip(totals["slice"].to_pylist(), totals["values"]):
        result.ravel()[start : start + SUM_SLICE_VALUES] = np.frombuffer(
            data.as_buffer(), dtype
        )
    return result


def _partial_sum_batch(start: int, group_id: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"slice": [start], "team": [group_id], "values": [values.tobytes()]}
    )
