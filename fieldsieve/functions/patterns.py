"""Regex patterns for the thirteen sensitive data formats.

Matching a text produces a `pattern_mask` with one bit per pattern. The bitmask is cheap to shuffle,
aggregate with `bit_or` and count, so it is decoded to names only for output.
"""

from __future__ import annotations

import re
from dataclasses import asdict, dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import map_literal, non_empty_array_of
from fieldsieve.functions.text import WORD_CHARACTERS


@dataclass(frozen=True)
class Pattern:
    """A named regex with its weight (feature token repeat count) and evidence text for reports."""

    name: str
    weight: int
    evidence: str
    regex: str


# All outputs list patterns in this order. `\d`, `\w` and `\b` are Unicode-aware.
PATTERNS = (
    Pattern(
        "mobile_phone",
        5,
        "手机号正则匹配",
        r"(?<!\d)1[3-9]\d{9}(?!\d)|1[3-9]\d\*{4}\d{4}",
    ),
    Pattern("email", 5, "邮箱正则匹配", r"[A-Za-z0-9._%+-]+@[\w.-]+\.[A-Za-z]{2,}"),
    Pattern(
        "id_number",
        6,
        "身份证正则匹配",
        r"(?<!\d)(\d{17}[\dXx]|\d{6}\*{8,}\d{3,4})(?!\d)",
    ),
    Pattern(
        "bank_card", 6, "银行卡号正则匹配", r"(?<!\d)(\d{13,19}|\d{4}\*{4,}\d{4})(?!\d)"
    ),
    Pattern("ip_address", 4, "IP地址正则匹配", r"\b(?:\d{1,3}\.){3}\d{1,3}\b"),
    Pattern("url", 3, "URL正则匹配", r"(?i)https?://[\w./?=&%:-]+|www\.[\w./?=&%:-]+"),
    Pattern("date", 2, "日期格式匹配", r"\b\d{4}[-/年]\d{1,2}[-/月]\d{1,2}日?\b"),
    Pattern(
        "datetime",
        2,
        "日期时间格式匹配",
        r"\b\d{4}[-/]\d{1,2}[-/]\d{1,2}[ T]\d{1,2}:\d{2}(:\d{2})?\b",
    ),
    Pattern("amount", 2, "金额数值格式", r"^-?\d+(\.\d{1,4})?$"),
    Pattern("social_credit_code", 5, "统一社会信用代码正则匹配", r"\b[0-9A-Z]{18}\b"),
    Pattern(
        "mac_address",
        4,
        "MAC地址正则匹配",
        r"\b[0-9A-Fa-f]{2}([:-][0-9A-Fa-f*]{2}){5}\b",
    ),
    Pattern(
        "secret_token",
        5,
        "密钥令牌格式特征",
        r"(?i)(sk-|token_|eyJ|AKIA|api[_-]?key|secret|session|passwd|password)",
    ),
    Pattern(
        "location",
        3,
        "位置字段特征",
        r"(?i)(lat|lng|gps|longitude|latitude|经度|纬度|定位|轨迹)",
    ),
)
PATTERN_NAMES = tuple(pattern.name for pattern in PATTERNS)

# `amount` matches any number, so it is used in value profiles but not as a field-level signal.
FIELD_PATTERNS = tuple(name for name in PATTERN_NAMES if name != "amount")

# Patterns for which a single match is actionable.
STRONG_PATTERNS = (
    "mobile_phone",
    "email",
    "id_number",
    "bank_card",
    "social_credit_code",
    "secret_token",
)


def to_java_regex(pattern: Pattern) -> str:
    """Translate the regex for Java, which defines word characters and line endings more broadly."""
    word_class = f"[{WORD_CHARACTERS}]"
    regex = pattern.regex.replace(r"\w", WORD_CHARACTERS).replace("$", r"\n?\z")
    if regex.startswith(r"\b"):
        regex = rf"(?<!{word_class})" + regex.removeprefix(r"\b")
    regex = regex.replace(
        r"\b",
        rf"(?:(?<={word_class})(?!{word_class})|(?<!{word_class})(?={word_class}))",
    )
    if leading_class := re.match(r"(\[[^]]+])\+", regex):
        # Avoid quadratic time from retrying the match at every character of a long run.
        regex = f"(?<!{leading_class[1]}){regex}"
    if "(?<" in regex:
        # Java lookbehinds operate on whole code points only if a supplementary character appears
        # later in the pattern. This zero-width group supplies one.
        regex += "(?:\U00010000){0}"
    return f"(?U){regex}"


def pattern_bit(name: str) -> Column:
    """Return 1 if the bit for pattern `name` is set in `pattern_mask`, else 0."""
    return F.getbit("pattern_mask", F.lit(PATTERN_NAMES.index(name)))


@cache
def pattern_names() -> Column:
    """Decode `pattern_mask` into an array of pattern names, in `PATTERNS` order."""
    return non_empty_array_of(
        *(F.when(pattern_bit(name) == 1, name) for name in PATTERN_NAMES)
    )


def pattern_evidence(names: Column) -> Column:
    """Map each pattern name to the evidence text shown in reports."""
    return F.transform(names, lambda name: _lookup_pattern(name).evidence)


def pattern_tokens(names: Column) -> Column:
    """Return a feature token for each pattern name, repeated according to the pattern's weight."""

    def repeat_token(name: Column) -> Column:
        return F.array_repeat(
            F.concat(F.lit("regex_"), name), _lookup_pattern(name).weight
        )

    return F.flatten(F.transform(names, repeat_token))


def _lookup_pattern(name: Column) -> Column:
    definitions = {pattern.name: asdict(pattern) for pattern in PATTERNS}
    return map_literal(definitions, "struct<weight:int,evidence:string>")[name]
