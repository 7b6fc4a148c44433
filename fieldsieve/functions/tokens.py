"""Build feature tokens from names, comments, declared types and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import (
    array_literal,
    empty_string_array,
    non_empty_array_of,
)
from fieldsieve.functions.text import HAN, trimmed

ASCII_WORD = "[A-Za-z0-9_]+"

# Keywords that identify each type family. The first keyword that is a substring of the declared
# type takes precedence, so `datetime` maps to date and `point` to integer.
TYPE_FAMILIES = {
    "type_string": ["char"],
    "type_text": ["text"],
    "type_json": ["json"],
    "type_integer": ["int"],
    "type_decimal": ["decimal", "number", "numeric", "float", "double"],
    "type_date": ["date"],
    "type_datetime": ["timestamp"],
    "type_boolean": ["bool"],
    "type_binary": ["binary", "blob"],
}


def name_pieces(name: Column | str) -> Column:
    """Split a snake_case, kebab-case, camelCase or Chinese name into words, preserving case.

    An uppercase letter splits a word only after a lowercase letter or digit, so `peerIPAddr2`
    yields `peer` and `IPAddr2`.
    """
    word_regex = f"[A-Za-z0-9{HAN}](?:[a-z0-9{HAN}]++|(?<![a-z0-9])[A-Z]++)*+"
    return F.regexp_extract_all(name, F.lit(word_regex), 0)


def tokenize_name(name: Column) -> Column:
    """Return the full name followed by its words, or an empty array for an empty name."""
    return F.when(name != "", F.concat(F.array(name), name_pieces(name))).otherwise(
        empty_string_array()
    )


def tokenize_comment(comment: Column | str) -> Column:
    """Extract Chinese character runs and ASCII words from a comment, preserving order and case."""
    return F.regexp_extract_all(comment, F.lit(f"[{HAN}]+|{ASCII_WORD}"), 0)


def word_tokens(words: Column, prefix: str) -> Column:
    """Lowercase each word and prepend a `prefix` identifying its source."""
    return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}_"), F.lower(word)))


def joined_word_tokens(words: Column, prefix: str) -> Column:
    """Build `word_tokens` as one string with a space before each token, avoiding a lambda."""
    return F.lower(F.concat_ws(f" {prefix}_", F.lit(""), words))


def type_tokens(data_type: Column) -> Column:
    """Return tokens for the declared type (without parameters) and its type family, if any."""
    family_by_keyword = {
        word: family for family, words in TYPE_FAMILIES.items() for word in words
    }
    base_type = trimmed(F.regexp_replace(F.lower(data_type), r"\([^\n]*\)", ""))
    match_position = F.array_position(
        F.array(*map(base_type.contains, family_by_keyword)), True
    )
    family = F.get(
        array_literal(list(family_by_keyword.values()), "string"),
        match_position.cast("int") - 1,
    )
    return non_empty_array_of(
        F.when(trimmed(data_type) != "", F.concat(F.lit("raw_type_"), base_type)),
        family,
    )


def flag_token(flag: Column, name: str) -> Column:
    """Return `<name>_true` or `<name>_false`, or null if the flag is null."""
    return F.concat(F.lit(f"{name}_"), flag.cast("string"))
