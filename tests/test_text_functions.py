"""Edge-case tests for row-level expressions. All values are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from fieldsieve.functions import tokens
from fieldsieve.functions.json_text import is_strict_json
from fieldsieve.functions.keywords import (
    KeywordSearch,
    delimit_keyword,
    join_delimited_words,
)
from fieldsieve.functions.levels import level_name, apply_level_floors
from fieldsieve.functions.numbers import rounded_ratio
from fieldsieve.functions.patterns import PATTERN_NAMES, PATTERNS
from fieldsieve.functions.terms import counted_terms
from fieldsieve.functions.text import field_flag, pipe_list, sheet_flag, trimmed
from fieldsieve.operators.formats import with_pattern_mask
from tests.support import evaluate_expression, generate_random_texts, make_sheet

FORMAT_PIECES = """
    15400000000 154****0000 990000190001010012 99000019000101001X 990000********001 0000****0000
    a.b@example.com @ 192.0.2.7 1.2 http://x HTTPS://é WWW.x
    2025-1-2 2025年12月3日 2025/01/02 T3:04 :05
    -12.5 ABCDEFGHI 123456789 02:00:5e:00:53:af 02-00-5e-00-53-** SK- toKen_ apikey ſecret İ apıkey
    AKİA ſk- toKen_ gpſ EyJ PassWd seſſion 纬度 定位 轨迹 longıtude LNG 𝟏𝟐𝟑𝟒-𝟏-𝟐 10.20.300.4
    LaT 经度 ０１２３４５６７８９ ² _ - . * 0 7 x é 日 𠀾 𝟗 👍
""".split() + [
    " ",
    " ",
    " ",
    "\n",
    "\r",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{LINE SEPARATOR}",
]


def assert_expression_results(spark, expression, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases)))) == cases
    )


def compute_pattern_masks(spark, texts: list, pattern_names=PATTERN_NAMES) -> list[int]:
    df = make_sheet(spark, *({"text": text} for text in texts))
    return (
        with_pattern_mask(df, df.text, pattern_names)
        .toArrow()["pattern_mask"]
        .to_pylist()
    )


def test_pattern_masks_match_python_regex_results(spark):
    texts = generate_random_texts(FORMAT_PIECES, 30_000, 5)
    masks = compute_pattern_masks(spark, texts)
    for bit, pattern in enumerate(PATTERNS):
        expected = {text for text in texts if re.search(pattern.regex, text)}
        assert expected, pattern.name
        assert {text for text, mask in zip(texts, masks) if mask >> bit & 1} == expected


def test_detects_pattern_at_end_of_long_text(spark):
    texts = ["a" * 2_000_000 + " b@example.com", "1" * 2_000_000 + "@", None]
    assert compute_pattern_masks(spark, texts, ["email"]) == [2, 0, 0]


@pytest.mark.parametrize("longest", [6, 600])
def test_keywords_match_literally_in_short_and_long_texts(spark, longest):
    keywords = [
        "ip",
        "ipv4",
        "peer_ip",
        "a b",
        "c++",
        "%",
        "\\d",
        "(x)",
        "证照",
        "证",
        "照ip",
        "é",
    ]
    keywords += ["𠀾证", "\0"]
    search = KeywordSearch(
        [(keyword.upper(), index) for index, keyword in enumerate(keywords)]
    )
    texts = generate_random_texts(
        [*"ip_ab c+%\\d(x)证照É4𠀾\0", "IPv", "peer", "zzzzzzzz"], 2000, longest
    )
    for text, matches in zip(
        texts, evaluate_expression(spark, search.in_columns, texts)
    ):
        assert matches == [
            index for index, keyword in enumerate(keywords) if keyword in text.lower()
        ]


def test_keywords_apply_per_column_and_whole_words_match_exactly(spark):
    search = KeywordSearch([], [("b", 2), ("c", 2)], [(delimit_keyword("ab"), 1)])

    def match_keywords(text):
        return search.in_columns(text, text, join_delimited_words(F.split(text, " ")))

    assert_expression_results(
        spark, match_keywords, {"c AB": [1, 2], "abc": [2], "a": [], "": [], None: []}
    )


def test_counts_unigrams_and_bigrams(spark):
    texts = generate_random_texts(
        ["ab", "AB", "c", "d_e", "字段", "é", "𠀾", " ", " ", "-", "👍"], 2000, 25
    )
    for text, terms in zip(texts, evaluate_expression(spark, counted_terms, texts)):
        words = re.findall(r"\w{2,}", text.lower())
        expected = Counter(words) + Counter(map(" ".join, zip(words, words[1:])))
        assert [tuple(term.values()) for term in terms] == sorted(expected.items())


def test_ratios_use_exact_half_even_rounding(spark):
    df = spark.range(40_000).select(
        (F.col("id") % 400).alias("n"), F.expr("id div 400 * 160 d")
    )
    for numerator, denominator, actual in df.select(
        "*", rounded_ratio(df.n, df.d)
    ).collect():
        assert actual == (
            float(round(Fraction(numerator, denominator), 4)) if denominator else 0
        )


def test_trims_unicode_whitespace(spark):
    padded = "\N{NO-BREAK SPACE}\t a b\N{IDEOGRAPHIC SPACE}\r\n"
    assert_expression_results(spark, trimmed, {padded: "a b", None: "", " ": ""})


def test_parses_boolean_flags_and_pipe_delimited_lists(spark):
    assert_expression_results(
        spark,
        field_flag,
        {" Y": True, "是": True, "FALSE\t": False, "?": None, None: None},
    )
    assert_expression_results(
        spark, sheet_flag, {" Y": True, "1": True, "是": False, "": False, None: False}
    )
    assert_expression_results(
        spark, pipe_list, {"a | B||a|": ["a", "B", "a"], " | ": [], None: []}
    )


def test_strict_json_requires_single_complete_value(spark):
    valid = ['{"a": [1, null]}', " [] ", '"x"', '{"a": 1, "a": 2}']
    invalid = [
        '{"a": 1} more',
        "[1,]",
        "['a']",
        "[NaN]",
        "[01]",
        "[1], [2]",
        "[1]]",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        is_strict_json,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_splits_identifiers_across_naming_conventions(spark):
    cases = {
        "peerIPAddr2": ["peer", "IPAddr2"],
        "APP_MEMBER-v2X": ["APP", "MEMBER", "v2", "X"],
        "客户Name é1": ["客户Name", "1"],
        "__": [],
    }
    assert_expression_results(spark, tokens.name_pieces, cases)


def test_token_array_matches_joined_token_string(spark):
    cases = {"Id": ["t_id", "t_id"], "ΟΔΟΣ a": ["t_οδος a", "t_a"], "": []}
    assert_expression_results(
        spark, lambda name: tokens.word_tokens(tokens.tokenize_name(name), "t"), cases
    )
    joined_cases = {
        name: "".join(f" {token}" for token in token_list)
        for name, token_list in cases.items()
    }
    assert_expression_results(
        spark,
        lambda name: tokens.joined_word_tokens(tokens.tokenize_name(name), "t"),
        joined_cases,
    )


def test_first_matching_keyword_determines_type_family(spark):
    cases = {
        " INT(11) UNSIGNED": ["raw_type_int unsigned", "type_integer"],
        "datetime": ["raw_type_datetime", "type_date"],
        "point": ["raw_type_point", "type_integer"],
        "enum('char')": ["raw_type_enum"],
        "(5)": ["raw_type_"],
        "\t": [],
    }
    assert_expression_results(spark, tokens.type_tokens, cases)


def test_invalid_level_ranks_lowest_and_is_preserved_unless_floor_applies(spark):
    assert_expression_results(
        spark,
        lambda floor: apply_level_floors(F.lit("x"), floor),
        {"L1": "L1", "l3": "x", None: "x"},
    )
    assert_expression_results(
        spark,
        lambda floor: apply_level_floors(F.lit("L3"), floor),
        {"L4": "L4", "L5": "L3"},
    )
    assert_expression_results(spark, level_name, {"L3": "敏感数据", "x": "x"})
