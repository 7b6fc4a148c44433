"""Mix sources to target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents, in seeded random order, form a stream that is split into fixed-size blocks.
Block k of a source with share w is released at slot floor(k / w) and due before slot
ceil((k + 1) / w). Each slot is assigned the released block with the earliest deadline. After any
number of slots, every source is therefore less than one block away from its target share.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsieve.llm.columns import integer_divide, text_or_empty
from fieldsieve.llm.scatter import (
    RandomKeyedRows,
    compute_bucket_offsets,
    assign_random_keys,
    unpack_records,
)
from fieldsieve.llm.slots import period_slots
from fieldsieve.llm.tables import store
from fieldsieve.operators.scale import (
    join_lookup,
    estimate_table_bytes,
    with_global_row_number,
)

BLOCK_SIZE = 4096
BUCKET_SIZE = 4 << 20
BUCKET_ROWS = 1 << 14
MAX_PERIOD = 1_000_000
STREAM_COLUMNS = ["lane", "weight", "blocks", "buckets"]


@dataclass(frozen=True)
class Mixture:
    """Integer target `weights` by source. Unlisted and null sources share the `others` weight.

    An optional `budget`, in the same unit as row sizes, ends the mixture once its blocks reach it.
    """

    weights: Mapping[str, int]
    others: int = 0
    budget: int | None = None

    def __post_init__(self) -> None:
        if min(self.lanes) < 0 or not 0 < sum(self.lanes) <= MAX_PERIOD:
            raise ValueError(
                f"Weights must not be negative, and must sum to 1 to {MAX_PERIOD:,}"
            )

    @property
    def lanes(self) -> list[int]:
        """The weight of each stream: `others` first, then the named sources sorted by name."""
        return [self.others, *(self.weights[name] for name in sorted(self.weights))]


@dataclass(frozen=True)
class TemperatureMixture:
    """Target weights proportional to each source's size raised to `1 / temperature`.

    Produces the largest mixture that meets the weights without repeating documents. It ends when a
    source is exhausted, so that source and any of equal size are kept in full. The first sources
    to be exhausted, up to a combined `rare_share` of the corpus, are kept in full without ending
    the mixture; otherwise a single outlier document would downsample every other source to its
    scale. If `keep_share` is set, the mixture instead uses roughly that fraction of the corpus,
    with each quota capped at the source's size.

    Every source, however small, has its own quota, rounded up to whole blocks. Its allocation is
    therefore at least its quota and exceeds it by less than one block.
    """

    temperature: float = 2.0
    keep_share: float | None = None
    rare_share: float = 0.01

    def __post_init__(self) -> None:
        if not 0 <= self.rare_share < 1:
            raise ValueError(
                "The share of rare sources must be at least 0 and less than 1"
            )

    def quotas(self, sources: DataFrame) -> DataFrame:
        """Add each source's `quota`: its weight times a common scale factor, capped at `size`."""
        size = F.col("size")
        weight = F.pow(size, 1 / self.temperature)
        total_size, total_weight = sources.agg(F.sum(size), F.sum(weight)).first()
        if not total_size:
            return sources.withColumn("quota", size)
        # Order sources by when they are exhausted as the scale factor increases.
        ordered = sources.withColumn("bucket", size if self.temperature >= 1 else -size)
        size_offsets = compute_bucket_offsets(ordered, size)
        if self.keep_share is None:
            non_rare = size_offsets.filter(
                F.col("start") + F.col("total") > self.rare_share * total_size
            )
            scale = (
                non_rare.withColumn("size", F.abs("bucket"))
                .agg(F.min(size / weight))
                .first()[0]
            )
        else:
            weight_offsets = compute_bucket_offsets(ordered, weight).selectExpr(
                "bucket", "start AS claimed"
            )
            scales = (self.keep_share * total_size - F.col("start")) / (
                total_weight - F.col("claimed")
            )
            scale = (
                size_offsets.join(weight_offsets, "bucket")
                .agg(F.max(scales))
                .first()[0]
            )
        return sources.withColumn(
            "quota", size * F.least(F.lit(1.0), scale / (size / weight))
        )


def earliest_deadline_first(weights: Sequence[int]) -> list[list[int]]:
    """Return each stream's slots within one period of `sum(weights)`, after which all lags are 0.

    Deadline ties are broken by the lowest stream index.
    """
    period = sum(weights)
    slots: list[list[int]] = [[] for _ in weights]
    releases = defaultdict(
        list, {0: [stream for stream, weight in enumerate(weights) if weight]}
    )
    ready: list[tuple[int, int]] = []
    for slot in range(period):
        for stream in releases.pop(slot, []):
            deadline = -(-(len(slots[stream]) + 1) * period // weights[stream])
            heapq.heappush(ready, (deadline, stream))
        _, stream = heapq.heappop(ready)
        slots[stream].append(slot)
        releases[max(len(slots[stream]) * period // weights[stream], slot + 1)].append(
            stream
        )
    return slots


@dataclass(frozen=True)
class MixResult:
    """Source mixing output.

    schedule: every input row, with its source's `target_weight`, the `block` of the source's
        stream in which it starts, its `block_offset`, the block's `release`, `deadline` and
        `slot`, and whether it is `selected`. These overwrite input columns with the same names.
        Unselected rows have a null slot.
    kept: the selected input rows, unchanged and unordered.
    interleaved: the selected rows in schedule order, which requires a sort. With a
        `TemperatureMixture`, this and `schedule` also shuffle the rows to join them to their slots.
    """

    schedule: DataFrame
    kept: DataFrame
    interleaved: DataFrame


def mix_sources(
    docs: DataFrame,
    target: Mixture | TemperatureMixture = TemperatureMixture(),
    size: Column | None = None,
    block_size: int = BLOCK_SIZE,
    seed: int = 42,
) -> MixResult:
    """Interleave `docs` by `source` to match `target`, until a source or the budget is exhausted.

    `size` is the size of a row in the same unit as `block_size`, and defaults to the text's UTF-8
    byte length plus one separator. A document may span blocks, and is selected if its first block
    is scheduled. No document is repeated. One period of the schedule is computed and joined to the
    rows. For a `Mixture` the period repeats; for a `TemperatureMixture` it covers the whole mixture
    and is computed in parallel. Offsets within a source of any size are also computed in parallel,
    by bucket.

    Null text, empty text and null sizes count as size 1. A null source belongs to `others` in a
    `Mixture` and is otherwise a separate source. Sources with weight 0 are not selected, and the
    weights of sources with no rows are ignored. Null ids have no effect, duplicate rows are
    scheduled separately, and empty input produces empty output.
    """
    if block_size < 1:
        raise ValueError("The block size must be positive")
    size = F.octet_length(text_or_empty("text")) + 1 if size is None else size
    size = F.greatest(size.cast("long"), F.lit(1))
    draws = assign_random_keys(
        docs, seed, source=F.col("source").cast("string"), size=size
    )
    planner = (
        _plan_weighted_mixture
        if isinstance(target, Mixture)
        else _plan_temperature_mixture
    )
    plan = planner(draws, target, block_size)

    block = F.col("block")
    weight = F.nullif("weight", F.lit(0))
    is_selected = block < F.col("blocks")
    with_blocks = _with_stream_offsets(plan.records, plan.census).withColumn(
        "block", integer_divide(F.col("offset"), F.lit(block_size))
    )
    # Unselected rows join on their block number, to avoid skew on a low-weight source's few turns.
    turn = F.when(is_selected, block % weight).otherwise(block)
    scheduled = with_blocks.withColumn("turn", turn).join(
        plan.slots, ["lane", "turn"], "left"
    )
    slot = integer_divide(block, weight) * plan.period + F.col("slot")
    decimal_period = F.lit(plan.period).cast("decimal(19, 0)")
    schedule = unpack_records(
        scheduled,
        target_weight=F.col("weight") / plan.period,
        block=block,
        block_offset=F.col("offset") % block_size,
        release=integer_divide(block * decimal_period, weight),
        deadline=integer_divide((block + 1) * decimal_period + weight - 1, weight),
        slot=F.when(is_selected, slot),
        selected=is_selected,
    )
    interleaved = scheduled.filter(is_selected).orderBy(slot, "offset")
    return MixResult(
        schedule,
        unpack_records(with_blocks.filter(is_selected)),
        unpack_records(interleaved),
    )


@dataclass(frozen=True)
class _MixPlan:
    """Randomly keyed rows with their `STREAM_COLUMNS`, and the `slots` of one `period`.

    Each stream gets `weight` slots per period, and its first `blocks` blocks are selected.
    """

    records: DataFrame
    census: DataFrame
    slots: DataFrame
    period: int


def _plan_weighted_mixture(
    draws: RandomKeyedRows, mixture: Mixture, block_size: int
) -> _MixPlan:
    spark = draws.census.sparkSession
    records, row_metadata = (
        _with_stream_ids(df, mixture) for df in (draws.records, draws.census)
    )
    sizes = [0] * len(mixture.lanes)
    bucket_counts = [1] * len(mixture.lanes)
    for stream, total, count in _compute_stream_sizes(row_metadata, "lane").collect():
        sizes[stream], bucket_counts[stream] = total, count
    weights = [weight if total else 0 for weight, total in zip(mixture.lanes, sizes)]
    period = max(sum(weights), 1)
    slots = earliest_deadline_first(weights)
    end = _first_empty_slot(slots, [math.ceil(total / block_size) for total in sizes])
    if mixture.budget is not None:
        end = min(end, math.ceil(mixture.budget / block_size))

    block_counts = [
        end // period * len(stream_slots) + bisect_left(stream_slots, end % period)
        for stream_slots in slots
    ]
    streams = _broadcast_lookup_table(
        spark,
        STREAM_COLUMNS,
        list(zip(range(len(slots)), weights, block_counts, bucket_counts)),
    )
    slot_rows = [
        (stream, *entry)
        for stream, stream_slots in enumerate(slots)
        for entry in enumerate(stream_slots)
    ]
    slot_lookup = _broadcast_lookup_table(spark, ["lane", "turn", "slot"], slot_rows)
    return _MixPlan(
        records.join(streams, "lane"),
        row_metadata.join(streams, "lane"),
        slot_lookup,
        period,
    )


def _plan_temperature_mixture(
    draws: RandomKeyedRows, target: TemperatureMixture, block_size: int
) -> _MixPlan:
    null_safe_source = text_or_empty(F.concat(F.lit("="), "source"))
    keyed_dfs = [
        df.withColumn("source", null_safe_source)
        for df in (draws.records, draws.census)
    ]
    sources = target.quotas(
        store(_compute_stream_sizes(keyed_dfs[1], "source"), "sources")
    )
    block_count = F.ceil(F.col("quota") / block_size)
    weighted = sources.withColumns({"weight": block_count, "blocks": block_count})
    streams = with_global_row_number(weighted, ["weight", "source"], "lane").select(
        "source", *STREAM_COLUMNS
    )
    period = streams.agg(F.sum("weight")).first()[0] or 1
    lookup_bytes = estimate_table_bytes(streams)
    records, row_metadata = (
        join_lookup(df, streams, "source", table_bytes=lookup_bytes) for df in keyed_dfs
    )
    return _MixPlan(records, row_metadata, period_slots(streams).hint("merge"), period)


def _compute_stream_sizes(row_metadata: DataFrame, stream_column: str) -> DataFrame:
    """Return each stream's total `size` and the number of `buckets` used to compute its offsets."""
    size = F.sum("size")
    bucket_count = (
        F.floor(F.greatest(size / BUCKET_SIZE, F.count("*") / BUCKET_ROWS)) + 1
    )
    return row_metadata.groupBy(stream_column).agg(
        size.alias("size"), bucket_count.alias("buckets")
    )


def _broadcast_lookup_table(
    spark: SparkSession, column_names: list[str], rows: list[tuple[int, ...]]
) -> DataFrame:
    """Build a broadcast table of integers, with one row per stream or per slot in a period."""
    columns = [
        pa.array([row[index] for row in rows], pa.int64())
        for index in range(len(column_names))
    ]
    return F.broadcast(spark.createDataFrame(pa.table(columns, column_names)))


def _with_stream_ids(df: DataFrame, mixture: Mixture) -> DataFrame:
    names = pa.array(sorted(mixture.weights), pa.string())
    stream_ids = pa.table(
        {"source": names, "lane": pa.array(range(1, len(names) + 1), pa.int64())}
    )
    stream_lookup = F.broadcast(df.sparkSession.createDataFrame(stream_ids))
    return df.join(stream_lookup, "source", "left").fillna({"lane": 0})


def _first_empty_slot(slots: list[list[int]], block_counts: list[int]) -> int:
    period = sum(map(len, slots))
    streams = (
        (stream_slots, count)
        for stream_slots, count in zip(slots, block_counts)
        if stream_slots
    )
    ends = (
        count // len(stream_slots) * period + stream_slots[count % len(stream_slots)]
        for stream_slots, count in streams
    )
    return min(ends, default=0)


def _with_stream_offsets(records: DataFrame, row_metadata: DataFrame) -> DataFrame:
    """Add `offset`, the cumulative size of all preceding records in the same stream."""

    def preceding_size(order_column: str, *partition_columns: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(order_column)
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return F.sum("size").over(running_window) - F.col("size")

    bucket = F.pmod("draw", "buckets")
    bucket_sizes = row_metadata.groupBy("lane", bucket.alias("bucket")).agg(
        F.sum("size").alias("size")
    )
    bucket_offsets = bucket_sizes.select(
        "lane", "bucket", preceding_size("bucket", "lane").alias("start")
    )
    return (
        records.withColumn("bucket", bucket)
        .withColumn("within", preceding_size("draw", "lane", "bucket"))
        .join(bucket_offsets, ["lane", "bucket"])
        .select(
            "record",
            "lane",
            "weight",
            "blocks",
            F.expr("start + within").alias("offset"),
        )
    )
