"""Helpers for array column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass the result to `func`.

    Spark's subexpression elimination does not extend to lambdas, so an expression referenced in
    one is recomputed for every element. Aggregating over an empty array binds the value without
    copying it.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: func(acc))


def array_literal(items: Sequence, element_type: str) -> Column:
    """Encode a list of scalars or dicts as a single literal to keep query plans small."""
    return F.from_json(
        F.lit(json.dumps(items, ensure_ascii=False)), f"array<{element_type}>"
    )


def map_literal(entries: dict[str, object], value_type: str) -> Column:
    """Convert a small dict to a map literal."""
    values = array_literal(list(entries.values()), value_type)
    return F.map_from_arrays(array_literal(list(entries), "string"), values)


def elements_at(items: Column, indices: Column | str) -> Column:
    """Return the elements of `items` at the zero-based `indices`."""
    return F.transform(indices, lambda index: items[index])


def empty_string_array() -> Column:
    """Return an empty `array<string>`."""
    return F.array().cast("array<string>")


def non_empty_array_of(*texts: Column) -> Column:
    """Build an array of the non-null, non-empty `texts`, preserving order.

    Avoids `array_compact`, which uses a lambda internally and would disable codegen for `texts`.
    """
    empty = F.lit("")
    return F.array_remove(F.array(*(F.coalesce(text, empty) for text in texts)), "")


def filter_non_empty(texts: Column) -> Column:
    """Remove nulls and empty strings from the array `texts`."""
    return F.filter(texts, lambda text: text != "")


def ordered_union(*arrays: Column) -> Column:
    """Concatenate and deduplicate `arrays` in first-occurrence order, dropping empty strings."""
    return F.array_distinct(F.array_remove(F.concat(*arrays), ""))
