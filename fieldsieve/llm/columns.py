"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(column: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(column, F.lit(""))


def bytes_of(column: Column | str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return text_or_empty(column).cast("binary")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, which unlike `/` is exact for all long values."""
    return F.call_function("div", dividend, divisor)


def document_sort_key(doc_id: Column, text: Column) -> Column:
    """Build a key that sorts documents by id, with nulls last and ties broken by text hash."""
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.hash(text).alias("text_hash"),
    )


def binary_search_max(limit: Column, predicate: Callable[[Column], Column]) -> Column:
    """Binary-search for the largest n <= `limit` that satisfies `predicate`, or 0 if none does.

    The predicate must be monotonic: if true for n, it must be true for every smaller positive n.
    """

    def try_set_bit(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when((candidate <= limit) & predicate(candidate), candidate).otherwise(
            acc
        )

    top_bit = F.length(F.bin(limit)) - 1
    return F.aggregate(F.sequence(top_bit, F.lit(0), F.lit(-1)), F.lit(0), try_set_bit)
