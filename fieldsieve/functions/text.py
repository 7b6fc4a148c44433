"""Clean and parse manually entered text: whitespace, boolean flags and delimited lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import filter_non_empty

# Spark's `trim` strips only ASCII spaces by default. U+3000 is the highest whitespace code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Regex character class contents, without the enclosing brackets.
HAN = r"\u4e00-\u9fff"
WORD_CHARACTERS = r"\p{L}\p{N}_"

# Accepted boolean strings. Field exports may use Chinese; label and rule sheets may not.
SHEET_TRUE_WORDS = ["true", "1", "yes", "y"]
FIELD_TRUE_WORDS = ["true", "1", "yes", "y", "是"]
FIELD_FALSE_WORDS = ["false", "0", "no", "n", "否"]

DISPLAY_SEPARATOR = " | "


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, treating null as the empty string."""
    return F.btrim(null_to_empty(text), F.lit(WHITE_SPACE))


def sheet_flag(text: Column | str) -> Column:
    """Parse a boolean flag, treating null and unrecognized values as false."""
    return F.lower(trimmed(text)).isin(SHEET_TRUE_WORDS)


def field_flag(text: Column | str) -> Column:
    """Parse a nullable boolean flag, returning null for unrecognized values."""
    value = F.lower(trimmed(text))
    return F.when(value.isin(FIELD_TRUE_WORDS), True).when(
        value.isin(FIELD_FALSE_WORDS), False
    )


def split_items(text: Column | str, separator: str) -> Column:
    """Split `text` on a literal `separator` into trimmed, non-empty items."""
    return filter_non_empty(
        F.transform(F.split(null_to_empty(text), re.escape(separator)), trimmed)
    )


def pipe_list(text: Column | str) -> Column:
    """Split a pipe-delimited value such as `a | b||c`, preserving order, case and duplicates."""
    return split_items(text, "|")


def format_list(items: Column | str) -> Column:
    """Join an array into a single display string for reports."""
    return F.array_join(items, DISPLAY_SEPARATOR)


def is_digits(text: Column) -> Column:
    """Check whether `text` consists entirely of Unicode decimal digits."""
    return text.rlike(r"(?U)\A\d++\z")


def has_han(text: Column) -> Column:
    """Check whether `text` contains a Chinese character."""
    return (F.octet_length(text) > F.length(text)) & text.rlike(f"[{HAN}]")
