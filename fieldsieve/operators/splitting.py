"""Deterministic train/test splits of exact size.

Rows are ordered by a seeded hash of their key, and the first rows of each label form the test set.
Only the cutoff row of each label has to be found. Every row is then assigned by comparison with
that cutoff, so label skew adds no cost. Sizes, quotas and cutoffs stay in DataFrames, so the number
of labels is unbounded.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.operators.scale import join_lookup, with_global_row_number
from fieldsieve.session import materialize

DEFAULT_TEST_FRACTION = 0.4
SPLIT_SEED = 42


@dataclass(frozen=True)
class Split:
    """Examples with their split assignment in the `side` column: `train`, `test` or `excluded`."""

    rows: DataFrame
    stratified: bool
    test_count: int

    def side(self, name: str) -> DataFrame:
        return self.rows.filter(F.col("side") == name).drop("side")


def stratified_split(
    examples: DataFrame,
    test_size: float = DEFAULT_TEST_FRACTION,
    seed: int = SPLIT_SEED,
    key: str = "example_id",
) -> Split:
    """Split examples into train and test sets, stratified by `label`.

    Rows whose label is empty or occurs only once cannot be stratified and are marked `excluded`.
    """
    is_usable = (F.col("stratum") != "") & (F.col("size") >= 2)
    sizes = materialize(_count_by_stratum(examples, F.col("label")).filter(is_usable))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    test_count = _resolve_test_count(test_size, total)
    if test_count > total:
        raise ValueError("The test size exceeds the number of usable examples")
    quotas = _allocate_quotas(sizes, total, test_count)
    return Split(
        _assign_splits(examples, F.col("label"), quotas, seed, key), True, test_count
    )


def safe_split(
    examples: DataFrame,
    test_size: float = DEFAULT_TEST_FRACTION,
    seed: int = SPLIT_SEED,
    key: str = "example_id",
) -> Split:
    """Split examples, stratifying where possible and excluding only rows with an empty label.

    Falls back to an unstratified split if any label occurs only once. The train and test sets are
    always non-empty.
    """
    has_label = F.col("label") != ""
    sizes = _count_by_stratum(examples.filter(has_label), F.col("label"))
    total, label_count, min_label_size = sizes.agg(
        F.sum("size"), F.count("*"), F.min("size")
    ).first()
    if (total or 0) < 2:
        raise ValueError("A split needs at least two labelled examples")

    stratified = min_label_size >= 2
    min_split_size = label_count if stratified else 1
    test_count = min(
        max(_resolve_test_count(test_size, total), min_split_size),
        total - min_split_size,
    )
    stratum = F.col("label") if stratified else F.when(has_label, "all")
    quotas = _allocate_quotas(
        _count_by_stratum(examples.filter(has_label), stratum), total, test_count
    )
    return Split(
        _assign_splits(examples, stratum, quotas, seed, key), stratified, test_count
    )


def _resolve_test_count(test_size: float, total: int) -> int:
    """Convert `test_size` to a row count. A value below 1 is a fraction of `total`, rounded up."""
    if 0 < test_size < 1:
        return math.ceil(Fraction(str(test_size)) * total)
    if test_size >= 1 and test_size == int(test_size):
        return int(test_size)
    raise ValueError(
        "The test size must be a share between 0 and 1 or a whole number of rows"
    )


def _count_by_stratum(examples: DataFrame, stratum: Column) -> DataFrame:
    return examples.groupBy(stratum.alias("stratum")).agg(F.count("*").alias("size"))


def _allocate_quotas(sizes: DataFrame, total: int, test_count: int) -> DataFrame:
    """Allocate each stratum a proportional `quota` of test rows by the largest remainder method."""
    numerator = F.col("size").cast("decimal(19)") * test_count
    denominator = F.lit(max(total, 1))
    quota_columns = {
        "quota": F.call_function("div", numerator, denominator),
        "remainder": numerator % denominator,
    }
    ranked = with_global_row_number(
        sizes.withColumns(quota_columns), [F.desc("remainder"), "stratum"], "turn"
    )
    unallocated_count = test_count - (ranked.agg(F.sum("quota")).first()[0] or 0)
    increment = (F.col("turn") <= unallocated_count).cast("long")
    return ranked.select("stratum", (F.col("quota") + increment).alias("quota"))


def _assign_splits(
    examples: DataFrame, stratum: Column, quotas: DataFrame, seed: int, key: str
) -> DataFrame:
    """Add the `side` column. Rows whose stratum is missing from `quotas` are marked `excluded`."""
    sort_key = F.struct(
        F.xxhash64(F.lit(seed), key).alias("draw"), F.col(key).alias("key")
    )
    sort_keys_df = examples.select(stratum.alias("stratum"), sort_key.alias("ticket"))
    ranked = with_global_row_number(sort_keys_df, sort_keys_df.columns, "rank")
    start_ranks = ranked.groupBy("stratum").agg(F.min("rank").alias("start"))
    cutoff_rank = F.col("start") + F.greatest(F.col("quota") - 1, F.lit(0))
    cutoffs = (
        quotas.join(start_ranks, "stratum")
        .select("quota", cutoff_rank.alias("rank"))
        .join(ranked, "rank")
        .select(
            F.col("stratum").alias("_stratum"),
            F.struct("quota", "ticket").alias("_last"),
        )
    )
    keyed = examples.withColumn("_stratum", F.coalesce(stratum, F.lit("")))
    cutoff = F.col("_last")
    assignment = (
        F.when(cutoff.isNull(), "excluded")
        .when((cutoff.quota > 0) & (sort_key <= cutoff.ticket), "test")
        .otherwise("train")
    )
    joined = join_lookup(keyed, materialize(cutoffs), "_stratum", "left")
    return joined.withColumn("side", assignment).drop("_stratum", "_last")
