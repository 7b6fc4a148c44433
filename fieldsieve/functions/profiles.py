"""Field value profiles, which contain statistics and pattern matches but never raw values.

A profile is derived from a *tally*, a struct of raw counts computed from an array column or by
aggregating rows. Both paths go through `profile_of`, which keeps their results consistent.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import non_empty_array_of
from fieldsieve.functions.json_text import named_struct
from fieldsieve.functions.numbers import rounded_ratio
from fieldsieve.functions.patterns import (
    FIELD_PATTERNS,
    PATTERN_NAMES,
    PATTERNS,
    Pattern,
    to_java_regex,
    pattern_bit,
)
from fieldsieve.functions.text import has_han, is_digits

PROFILE_SCALARS = [
    "sample_count",
    "avg_length",
    "min_length",
    "max_length",
    "fixed_length",
    "length_bucket",
    "numeric_ratio",
    "contains_chinese_ratio",
    "unique_ratio",
    "high_unique_ratio",
]
PROFILE_COLUMNS = [*PROFILE_SCALARS, "pattern_names", "pattern_ratios"]

# Inclusive upper bound on average length per bucket; anything longer is `len_very_long`.
LENGTH_BUCKETS = {"len_empty": 0, "len_short": 4, "len_medium": 12, "len_long": 32}

# Minimum fraction of a field's values needed to treat a property as typical of the field.
UNIQUE_RATIO_THRESHOLD = 0.8
NUMERIC_RATIO_THRESHOLD = 0.8
CHINESE_RATIO_THRESHOLD = 0.5
DOMINANT_PATTERN_THRESHOLD = 0.6
MIN_VALUES_FOR_UNIQUENESS = 3

# `trait_counts` holds one count per pattern in `PATTERNS` order, followed by these two.
_NUMERIC_INDEX = len(PATTERN_NAMES)
_CHINESE_INDEX = _NUMERIC_INDEX + 1


@cache
def tally_of_list(values: str) -> Column:
    """Compute the tally of the column `values`, an array of non-empty strings.

    Requires a `pattern_mask` computed from a text containing all the values, space-delimited.
    Patterns absent from the mask cannot match any value and are skipped. The exception is `amount`,
    which only matches a whole value.
    """

    def count_where(condition: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(values, condition))

    def count_matches(pattern: Pattern) -> Column:
        match_count = count_where(lambda value: value.rlike(to_java_regex(pattern)))
        if pattern.name not in FIELD_PATTERNS:
            return match_count
        return F.when(pattern_bit(pattern.name) == 1, match_count).otherwise(0)

    lengths = F.transform(values, F.length)
    return named_struct(
        values=F.size(values).cast("long"),
        distinct_values=F.size(F.array_distinct(values)),
        total_length=F.length(F.concat_ws("", values)),
        min_length=F.array_min(lengths),
        max_length=F.array_max(lengths),
        trait_counts=F.array(
            *map(count_matches, PATTERNS), count_where(is_digits), count_where(has_han)
        ),
    )


@cache
def tally_of_rows() -> Column:
    """Return an aggregate expression that computes the tally of a group of rows.

    Each row represents `copies` values with the same `length`, `pattern_mask`, `is_numeric` and
    `has_chinese`. `is_new` flags one row per distinct value.
    """
    length = F.col("length")
    frequency = F.col("copies")
    flags = (F.col(name).cast("int") for name in ["is_numeric", "has_chinese"])
    indicators = [*map(pattern_bit, PATTERN_NAMES), *flags]
    return named_struct(
        values=F.sum(frequency),
        distinct_values=F.count_if("is_new"),
        total_length=F.sum(length * frequency),
        min_length=F.min(length),
        max_length=F.max(length),
        trait_counts=F.array(
            *(F.sum(indicator * frequency) for indicator in indicators)
        ),
    )


def is_mostly_unique(unique_ratio: Column, value_count: Column) -> Column:
    """Check whether enough values are distinct for the field to look like an identifier."""
    return (unique_ratio >= UNIQUE_RATIO_THRESHOLD) & (
        value_count >= MIN_VALUES_FOR_UNIQUENESS
    )


@cache
def profile_of(column: str) -> Column:
    """Build a struct of `PROFILE_COLUMNS` and the exact `total_length` from a tally column."""
    tally = F.col(column)
    count = tally["values"]
    avg_length = rounded_ratio(tally.total_length, count, 2)
    unique_ratio = rounded_ratio(tally.distinct_values, count)
    buckets = (
        F.when(avg_length <= limit, name) for name, limit in LENGTH_BUCKETS.items()
    )
    match_counts = F.slice(tally.trait_counts, 1, len(PATTERN_NAMES))
    matched_names = (
        F.when(tally.trait_counts[i] > 0, name) for i, name in enumerate(PATTERN_NAMES)
    )
    return named_struct(
        sample_count=count,
        avg_length=avg_length,
        min_length=F.coalesce(tally.min_length, F.lit(0)),
        max_length=F.coalesce(tally.max_length, F.lit(0)),
        fixed_length=(count > 0) & (tally.min_length == tally.max_length),
        length_bucket=F.coalesce(*buckets, F.lit("len_very_long")),
        numeric_ratio=rounded_ratio(tally.trait_counts[_NUMERIC_INDEX], count),
        contains_chinese_ratio=rounded_ratio(tally.trait_counts[_CHINESE_INDEX], count),
        unique_ratio=unique_ratio,
        high_unique_ratio=is_mostly_unique(unique_ratio, count),
        pattern_names=non_empty_array_of(*matched_names),
        pattern_ratios=F.transform(
            F.array_remove(match_counts, 0), lambda n: rounded_ratio(n, count)
        ),
        total_length=F.coalesce(tally.total_length, F.lit(0)),
    )


def flatten_profile(profile: Column) -> list[Column]:
    """Flatten a profile struct into one column per metric."""
    return [profile[name].alias(name) for name in PROFILE_COLUMNS]


def profile_report_struct(profile: Column) -> Column:
    """Build the nested profile struct for JSON reports, with pattern match ratios as a map."""
    return named_struct(
        **{name: profile[name] for name in PROFILE_SCALARS},
        regex_match_ratios=F.map_from_arrays(
            profile.pattern_names, profile.pattern_ratios
        ),
    )


def profile_tokens(profile: Column) -> Column:
    """Convert a profile to the feature tokens that the model uses instead of raw values."""

    def build_match_tokens(name: Column, ratio: Column) -> Column:
        repeats = (
            F.when(ratio >= DOMINANT_PATTERN_THRESHOLD, 3)
            .when(ratio > 0, 1)
            .otherwise(0)
        )
        return F.array_repeat(F.concat(F.lit("sample_regex_"), name), repeats)

    stat_tokens = non_empty_array_of(
        F.concat(F.lit("sample_count_"), profile.sample_count.cast("string")),
        profile.length_bucket,
        F.when(profile.fixed_length, "sample_fixed_length"),
        F.when(
            profile.numeric_ratio >= NUMERIC_RATIO_THRESHOLD, "sample_mostly_numeric"
        ),
        F.when(
            profile.contains_chinese_ratio >= CHINESE_RATIO_THRESHOLD,
            "sample_contains_chinese",
        ),
        F.when(profile.high_unique_ratio, "sample_high_unique_ratio"),
    )
    match_tokens = F.zip_with(
        profile.pattern_names, profile.pattern_ratios, build_match_tokens
    )
    return F.concat(stat_tokens, F.flatten(match_tokens))


def format_average_length(profile: Column) -> Column:
    """Format the mean length: `11` for an exact integer, otherwise `11.5`, `11.67` or `12.0`."""
    is_integer = F.try_mod(profile.total_length, profile.sample_count) == 0
    two_decimals = profile.avg_length.cast("decimal(20,2)").cast("string")
    return F.when(is_integer, F.substring_index(two_decimals, ".", 1)).when(
        ~is_integer, F.regexp_replace(two_decimals, "0$", "")
    )
