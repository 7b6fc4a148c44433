"""Pattern matching for sensitive data formats in arbitrary text."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsieve.functions.patterns import (
    PATTERN_NAMES,
    PATTERNS,
    Pattern,
    to_java_regex,
)
from fieldsieve.operators.scale import add_optimizer_barrier

# Every match of a pattern contains one of its prefilter substrings. Substring checks are much
# faster than regexes and skip most regex evaluations. These are checked against the text's
# *shape*, in which every digit and uppercase letter is replaced with 0.
_SHAPE_PREFILTERS = {
    "mobile_phone": ["0" * 11, "****0000"],
    "id_number": ["0" * 17, "********000"],
    "bank_card": ["0" * 13, "****0000"],
    "ip_address": [".0.0", ".00.0", ".000.0"],
    "date": ["0000-0", "0000/0", "0000年0"],
    "datetime": ["0:00"],
    "amount": ["0"],
    "social_credit_code": ["0" * 18],
}
# Case-insensitive regexes also match these characters as "s" or "i".
_CASE_FOLDING_VARIANTS = ["ſ", "ı", "İ".lower()]
_SECRET_MARKERS = ["sk-", "token_", "eyj", "akia", "key", "secret", "session", "passw"]
# These are checked against the lowercased text.
_SUBSTRING_PREFILTERS = {
    "email": ["@"],
    "url": ["://", "www."],
    "mac_address": [":", "-"],
    "secret_token": _SECRET_MARKERS + _CASE_FOLDING_VARIANTS,
    "location": ["lat", "lng", "gps", "gpſ", "tude", "经度", "纬度", "定位", "轨迹"],
}
# Where the substring prefilter is not selective, run a cheaper regex before the full one.
_REGEX_PREFILTERS = {"mac_address": "[:-]..[:-]..[:-]..[:-]"}


def with_pattern_mask(
    df: DataFrame, text: Column, names: Sequence[str] = PATTERN_NAMES
) -> DataFrame:
    """Add `pattern_mask`, a bitmask of the patterns in `names` found in `text` (0 for null)."""
    # Separate columns ensure each text variant is computed once, however many prefilters use it.
    zero, unchanged = F.lit("0"), F.lit(None)
    temp_cols = {
        "_text": text,
        "_lowered": F.lower(text),
        "_shape": F.mask(text, upperChar=zero, lowerChar=unchanged, digitChar=zero),
        # `mask` leaves digits above U+FFFF unchanged. Their UTF-8 encoding starts with this byte.
        "_may_hide_digits": F.contains(text.cast("binary"), F.lit(b"\xf0")),
    }
    with_mask = df.withColumns(temp_cols).withColumn(
        "pattern_mask", _build_pattern_mask(tuple(names))
    )
    return add_optimizer_barrier(with_mask.drop(*temp_cols), "pattern_mask")


@cache
def _build_pattern_mask(names: tuple[str, ...]) -> Column:
    bits = (
        F.when(_matches_pattern(pattern), 1 << position).otherwise(0)
        for position, pattern in enumerate(PATTERNS)
        if pattern.name in names
    )
    return reduce(operator.add, bits)


@cache
def _matches_pattern(pattern: Pattern) -> Column:
    def contains_any(col_name: str, substrings: list[str]) -> Column:
        return reduce(operator.or_, map(F.col(col_name).contains, substrings))

    if pattern.name in _SHAPE_PREFILTERS:
        passes_prefilter = F.col("_may_hide_digits") | contains_any(
            "_shape", _SHAPE_PREFILTERS[pattern.name]
        )
    else:
        passes_prefilter = contains_any("_lowered", _SUBSTRING_PREFILTERS[pattern.name])
    if pattern.name in _REGEX_PREFILTERS:
        passes_prefilter &= F.col("_text").rlike(_REGEX_PREFILTERS[pattern.name])
    return passes_prefilter & F.col("_text").rlike(to_java_regex(pattern))
