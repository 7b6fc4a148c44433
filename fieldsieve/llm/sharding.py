"""Random sharding with a two-pass external shuffle, using only built-in Spark functions.

The first pass distributes records across buckets of bounded size by a seeded hash. The second
applies a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniform permutation
of the corpus, which is split into shards with equal row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import bind_once
from fieldsieve.llm.columns import binary_search_max, integer_divide, text_or_empty
from fieldsieve.llm.scatter import (
    compute_bucket_offsets,
    assign_random_keys,
    unpack_records,
)
from fieldsieve.llm.tables import shuffle_partitions

BUCKET_BYTES = 8 << 20
RECORD_OVERHEAD_BYTES = 128
# A record moves about once on average. In a bucket of a million, the probability that any reaches
# this limit is below 1e-40; if one does, the job fails rather than misplacing the record.
MAX_MOVES = 100


def swap_partner(seed: int, bucket: Column, step: Column) -> Column:
    """Return the position to swap with position `step`, uniform from 0 to `step` inclusive."""
    return F.pmod(
        F.xxhash64(F.lit(seed), bucket.cast("long"), step.cast("long")), step + 1
    )


def fisher_yates(seed: int, bucket: Column, size: Column) -> Column:
    """Return the final position of each of `size` records after a Fisher-Yates shuffle.

    Spark arrays are immutable, and copying on every swap would be quadratic. Instead, sort the
    swaps by partner and trace each record: its own step moves it to its partner's position, and
    each later step that picks its current position moves it to that step's position.
    """
    size = size.cast("long")
    steps = F.sequence(F.lit(0).cast("long"), size - 1)

    def encode_swap(step: Column) -> Column:
        return swap_partner(seed, bucket, step) * size + step

    def decode_position(swap: Column) -> Column:
        return integer_divide(swap, size)

    def make_state(swap: Column, is_final: bool) -> Column:
        return F.struct(swap.alias("swap"), F.lit(is_final).alias("is_final"))

    def trace_position(swaps: Column, step: Column) -> Column:
        def advance(state: Column, _: Column) -> Column:
            next_index = binary_search_max(
                F.size(swaps), lambda count: swaps[count - 1] <= state.swap
            )
            next_state = bind_once(
                F.get(swaps, next_index),
                lambda swap: F.when(
                    decode_position(swap) == decode_position(state.swap),
                    make_state(swap % size * (size + 1), False),
                ).otherwise(make_state(state.swap, True)),
            )
            return F.when(state.is_final, state).otherwise(next_state)

        def finish(state: Column) -> Column:
            error = F.raise_error("A record is still moving; shuffle with another seed")
            return F.when(
                state.is_final, decode_position(state.swap).cast("int")
            ).otherwise(error)

        iterations = F.array_repeat(F.lit(0), MAX_MOVES)
        return F.aggregate(
            iterations, make_state(encode_swap(step), False), advance, finish
        )

    return bind_once(
        F.sort_array(F.transform(steps, encode_swap)),
        lambda swaps: F.transform(steps, lambda step: trace_position(swaps, step)),
    )


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 42, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within it.

    Shard row counts differ by at most one. The result depends on the rows, the seed and
    `bucket_bytes`, but not on the input partitioning. Records are shuffled once.

    Null, empty and long texts and null ids get no special handling. Duplicate rows each get their
    own slot, and empty input returns no rows. Columns named `shard` or `slot` are replaced; all
    others pass through.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("The number of shards and the bucket size must be positive")
    keyed = assign_random_keys(
        docs, seed, size=F.octet_length(text_or_empty("text")) + RECORD_OVERHEAD_BYTES
    )
    num_rows, total_bytes = keyed.census.agg(F.count("*"), F.sum("size")).first()
    bucket = F.pmod("draw", F.lit((total_bytes or 0) // bucket_bytes + 1))

    permutations = (
        compute_bucket_offsets(keyed.census.withColumn("bucket", bucket), F.lit(1))
        .repartition(shuffle_partitions(docs.sparkSession), "bucket")
        .withColumn("places", fisher_yates(seed, F.col("bucket"), F.col("total")))
    )
    rank_in_bucket = F.row_number().over(Window.partitionBy("bucket").orderBy("draw"))
    positioned = (
        keyed.records.withColumn("bucket", bucket)
        .withColumn("arrival", rank_in_bucket)
        .join(permutations.hint("shuffle_hash"), "bucket")
        .select("record", F.expr("start + places[arrival - 1]").alias("position"))
    )
    shard = integer_divide(F.col("position") * shards, F.lit(max(num_rows, 1)))
    shard_start = integer_divide(shard * num_rows + (shards - 1), F.lit(shards))
    return unpack_records(
        positioned, shard=shard.cast("int"), slot=F.col("position") - shard_start
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of `shuffle_into_shards` to a new directory and read it back.

    Each shard is a `shard=N` partition directory of Parquet files, each sorted by `slot`.
    """
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.parquet(path, partitionBy="shard", compression="zstd")
    schema = sharded.schema.toNullable()
    return sharded.sparkSession.read.schema(schema).parquet(path).to(schema)
