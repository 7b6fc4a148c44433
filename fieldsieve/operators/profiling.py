"""Profile fields using all of their scanned cells.

Profiling starts from `count_values`. Grouping by field *and* value avoids skew from large fields,
pre-aggregates duplicates before the shuffle, and ensures each distinct value is scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.functions.profiles import is_mostly_unique, profile_of, tally_of_rows
from fieldsieve.functions.text import has_han, is_digits
from fieldsieve.operators.formats import with_pattern_mask

# A sketch of 2**13 hashes is exact up to that many distinct values, with about 1% error above it.
SKETCH_SIZE_LOG2 = 13


def filter_non_empty_cells(cells: DataFrame) -> DataFrame:
    """Return cells whose text is neither null nor empty."""
    return cells.filter(F.col("cell_text") != "")


def count_values(cells: DataFrame) -> DataFrame:
    """Count rows per `field_id` and `value` as `copies`, including null and empty values."""
    by_value = cells.groupBy("field_id", F.col("cell_text").alias("value"))
    return by_value.agg(F.count("*").alias("copies"))


def with_value_features(df: DataFrame, value: Column) -> DataFrame:
    """Add the features of `value` that `tally_of_rows` needs. `length` is null for empty values."""
    features = {
        "length": F.when(value != "", F.length(value)),
        "is_numeric": is_digits(value),
        "has_chinese": has_han(value),
    }
    return with_pattern_mask(df, value).withColumns(features)


def profile_values(value_counts: DataFrame, hits: Column | None = None) -> DataFrame:
    """Compute each field's `profile` from its value counts.

    If a per-value `hits` array is given, also collect its union as `value_hits` in the same pass.
    """
    features_df = with_value_features(value_counts, F.col("value"))
    is_counted, hit_aggs = F.col("value") != "", []
    if hits is not None:
        features_df = features_df.select(
            "*", F.posexplode_outer(hits).alias("nth", "hit")
        )
        is_counted &= F.coalesce("nth", F.lit(0)) == 0
        hit_aggs = [F.collect_set("hit").alias("value_hits")]
    weights = {
        "is_new": is_counted,
        "copies": F.when(is_counted, F.col("copies")).otherwise(0),
    }
    by_field = features_df.withColumns(weights).groupBy("field_id")
    aggregated_df = by_field.agg(tally_of_rows().alias("tally"), *hit_aggs)
    return aggregated_df.withColumn("profile", profile_of("tally")).drop("tally")


def estimate_uniqueness(cells: DataFrame) -> DataFrame:
    """Estimate each field's distinct count without shuffling the values.

    A theta sketch keeps the smallest hashes, so the estimate is independent of row order.
    """
    sketch = F.theta_sketch_agg("cell_text", SKETCH_SIZE_LOG2)
    estimate = F.least(F.theta_sketch_estimate(sketch), F.count("*"))
    return (
        filter_non_empty_cells(cells)
        .groupBy("field_id")
        .agg(F.count("*").alias("value_count"), estimate.alias("distinct_estimate"))
        .withColumn("unique_ratio", F.col("distinct_estimate") / F.col("value_count"))
        .withColumn(
            "high_unique_ratio",
            is_mostly_unique(F.col("unique_ratio"), F.col("value_count")),
        )
    )
