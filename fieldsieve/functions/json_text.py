"""Strict parsing and null-preserving serialization of JSON columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's JSON parser is lenient by default.
STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
# A schema field with this name receives the raw text when another field fails to parse.
CORRUPT_RECORD_COLUMN = "_unparsed"


def is_strict_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value.

    `from_json` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own hash appended as a sentinel. The sentinel is the only other
    element if and only if there is no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    elements = F.from_json(wrapped, "array<string>", STRICT_OPTIONS)
    return F.slice(elements, 2, 2).eqNullSafe(F.array(sentinel))


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse `text` with `schema`, returning null unless it is exactly one JSON value."""
    parsed = F.from_json(
        text, schema, {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    )
    return F.when(is_strict_json(text), parsed)


def is_json_string(value: Column) -> Column:
    """Check whether a variant is a string, the only JSON type that can be cast to binary."""
    return value.try_cast("binary").isNotNull()


def is_json_array(value: Column) -> Column:
    """Check whether a variant is an array."""
    return value.try_cast("array<variant>").isNotNull()


def is_truthy(value: Column, text: Column) -> Column:
    """Check that a variant with string form `text` is not missing, null, false, zero or empty."""
    is_truthy_literal = text.isNotNull() & ~text.isin(
        "false", "0", "0.0", "-0.0", "[]", "{}"
    )
    return F.when(is_json_string(value), text != "").otherwise(is_truthy_literal)


def named_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct to JSON, including null fields."""
    return F.to_json(value, KEEP_NULLS_OPTIONS)
