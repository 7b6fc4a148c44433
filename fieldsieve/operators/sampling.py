"""Deterministic random sampling of each field's values.

Randomness comes from hashing the seed with the entire row, so samples are stable across task
retries and row orderings. Only these hashes are counted across tasks; large fields are then
downsampled map-side. Exact duplicates share a hash and would be selected or dropped together, so
duplicate counts are used to give each copy its own chance of selection.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import empty_string_array
from fieldsieve.operators.formats import with_pattern_mask
from fieldsieve.operators.profiling import filter_non_empty_cells
from fieldsieve.operators.scale import join_lookup
from fieldsieve.operators.scanning import count_mask_hits
from fieldsieve.session import materialize, get_partition_count

# Up to this many rows per group, Spark applies a ranking window's limit before the shuffle.
MAX_SMALL_SAMPLE_SIZE = 1000
SAMPLE_SEED = 42
SKETCH_BUCKETS = 256
# Sampling duplicates together multiplies an estimate's variance by the mean number of copies.
DUPLICATION_THRESHOLD = 1.3


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform pseudorandom number in (0, 1), determined by `seed` and `key_cols`."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 12)
    return (bits + 0.5) / float(2**52)


def collect_bottom_k_values(candidates: DataFrame, size: int) -> DataFrame:
    """Collect the `size` values with the lowest `draw` per `field_id` into `sample_values`."""
    if size < 1:
        raise ValueError("The sample size must be positive")

    def filter_bottom_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("draw", "value")
        )
        return df.withColumn("place", row_number).filter(F.col("place") <= size)

    if size > MAX_SMALL_SAMPLE_SIZE:
        salt = F.pmod(
            F.xxhash64("draw", "value"),
            F.lit(get_partition_count(candidates.sparkSession)),
        )
        candidates = filter_bottom_k(candidates, "field_id", salt)
    sorted_entries = F.sort_array(F.collect_list(F.struct("place", "value")))
    by_field = filter_bottom_k(candidates, "field_id").groupBy("field_id")
    return by_field.agg(sorted_entries["value"].alias("sample_values"))


def sample_values(
    cells: DataFrame, size: int = 3, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample up to `size` non-empty cells per field, uniformly and without replacement.

    Each cell gets an exponentially distributed arrival time, and the earliest arrivals form the
    sample. For `c` duplicate rows, the first arrival has rate `c`, the next `c - 1`, and so on.
    Rows are dropped before the shuffle if their first arrival is past the cutoff, the time by which
    `oversample_size` arrivals are expected. The probability of fewer than `size` is below 1e-15.
    """
    oversample_size = size + 9 * math.sqrt(max(size, 0)) + 30
    copies = F.col("copies")

    def draw_wait_time(n: Column) -> Column:
        return -F.log(deterministic_uniform(seed, "row_hash", n.cast("long"))) / (
            copies - n + 1
        )

    cutoff = -F.log1p(-oversample_size / F.col("total"))
    stats = _estimate_field_stats(cells)
    is_large = F.col("total") > oversample_size
    candidates = _downsample_large_fields(
        cells, stats.filter(is_large), is_large, keep=draw_wait_time(F.lit(1)) <= cutoff
    )
    duplicate_groups = candidates.groupBy(
        "field_id", "row_hash", F.col("cell_text").alias("value")
    )
    arrivals = duplicate_groups.agg(F.count("*").alias("copies")).withColumn(
        "nth", F.explode(_sequence_from_one(F.least(copies, F.lit(size))))
    )
    arrival_time = F.aggregate(
        _sequence_from_one(F.col("nth")),
        F.lit(0.0),
        lambda acc, n: acc + draw_wait_time(n),
    )
    samples = F.coalesce("sample_values", empty_string_array())
    sampled_df = collect_bottom_k_values(
        arrivals.withColumn("draw", arrival_time), size
    )
    return stats.join(sampled_df, "field_id", "left").select(
        "field_id",
        F.col("total").alias("value_count"),
        F.size(samples).alias("sample_count"),
        samples.alias("sample_values"),
    )


def estimate_pattern_ratios(
    cells: DataFrame, size: int = 1000, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Estimate each format's hit ratio per field by scanning about `size` distinct rows per field.

    Smaller fields are scanned in full. In larger fields, each row is sampled in proportion to its
    number of copies, using stochastic rounding. Copies are only counted in fields that exceed
    `DUPLICATION_THRESHOLD`. No text is shuffled.
    """
    draw_count = F.floor(
        F.col("copies") * size / F.col("total")
        + deterministic_uniform(seed, "row_hash")
    )
    # Split the draw count across duplicates. Decimal weights make the sum independent of row order.
    weight = F.coalesce(draw_count / F.col("copies"), F.lit(1)).cast("decimal(18,16)")
    large_fields = _estimate_field_stats(cells).filter(F.col("total") > size)
    sampled_df = _downsample_large_fields(
        cells,
        large_fields,
        F.col("mean_copies") > DUPLICATION_THRESHOLD,
        keep=draw_count > 0,
    )
    scanned_df = with_pattern_mask(sampled_df, F.col("cell_text"))
    mask_weights = scanned_df.groupBy("field_id", "total", "pattern_mask").agg(
        F.sum(weight).alias("weight")
    )
    return count_mask_hits(
        mask_weights, ["field_id", "total"], copies=F.col("weight")
    ).select(
        "field_id",
        "pattern_name",
        F.coalesce("total", F.col("value_count").cast("long")).alias("value_count"),
        F.col("hit_ratio").alias("ratio_estimate"),
    )


def _row_hash() -> Column:
    return F.xxhash64(F.struct("*")).alias("row_hash")


def _estimate_field_stats(cells: DataFrame) -> DataFrame:
    """Count each field's non-empty rows as `total` and estimate their `mean_copies`.

    Uses a count sketch: each row adds 1 or -1 to a bucket, with both sign and bucket chosen by its
    hash. Duplicates share both, so the sum of squared counters approximates the sum of squared
    duplicate counts.
    """
    is_non_empty = F.col("cell_text") != ""
    row_hash = F.col("row_hash")
    return materialize(
        cells.select("field_id", _row_hash(), is_non_empty.alias("is_filled"))
        .groupBy("field_id", row_hash.bitwiseAND(SKETCH_BUCKETS - 1))
        .agg(
            F.count_if("is_filled").alias("rows"),
            F.sum(F.when(F.col("is_filled"), F.signum(row_hash))).alias("counter"),
        )
        .groupBy("field_id")
        .agg(
            F.sum("rows").alias("total"),
            F.try_divide(F.sum(F.col("counter") ** 2), F.sum("rows")).alias(
                "mean_copies"
            ),
        )
    )


def _downsample_large_fields(
    cells: DataFrame, large_fields: DataFrame, should_count_copies: Column, keep: Column
) -> DataFrame:
    """Filter non-empty rows of `large_fields` by `keep`; other fields keep all, with a null `total`.

    `keep` may reference `row_hash`, `total` and `copies`, and must be monotonic: increasing `copies`
    must never drop a row. `copies` defaults to 1 unless the field satisfies `should_count_copies`.
    """
    df = filter_non_empty_cells(cells).select("field_id", "cell_text", _row_hash())
    df = join_lookup(df, large_fields, "field_id", "left")
    if large_fields.filter(should_count_copies).isEmpty():
        df = df.withColumn("copies", F.lit(1))
    else:
        by_hash = df.filter(should_count_copies).groupBy("row_hash", "total")
        duplicate_counts = by_hash.agg(F.count("*").alias("copies")).filter(
            (F.col("copies") > 1) & keep
        )
        df = join_lookup(
            df, materialize(duplicate_counts.drop("total")), "row_hash", "left"
        )
    return df.fillna({"copies": 1}).filter(F.col("total").isNull() | keep)


def _sequence_from_one(stop: Column) -> Column:
    return F.sequence(F.lit(1), stop)
