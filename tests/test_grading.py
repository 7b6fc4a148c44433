"""Unit tests for rules, grading and advice. Sample values and model responses are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from fieldsieve.operators import boosts, rules, summaries
from fieldsieve.operators.grading import REASON_TEMPLATES, grade_annotated
from fieldsieve.operators.profiling import count_values
from fieldsieve.sources.fields import clean_records
from fieldsieve.sources.sheets import RuleSet
from tests.support import (
    make_timestamp,
    collect_by_key,
    make_column_values,
    make_records,
    collect_rows,
    make_sheet,
    make_table,
)


def make_rule_book(spark, *rows: dict) -> RuleSet:
    rows_with_ids = ({"rule_id": f"R{n}"} | row for n, row in enumerate(rows, 1))
    return RuleSet.read(spark, make_sheet(spark, *rows_with_ids))


def grade_rows(spark, analyzer, *rows: dict) -> dict:
    records = clean_records(make_table(spark, "labeled_fields", list(rows)))
    return collect_by_key(
        grade_annotated(records, analyzer.labels, analyzer.book), "example_id"
    )


def test_rule_conditions_match_substrings_samples_and_named_patterns(spark):
    rule_set = make_rule_book(
        spark,
        {"keywords": "IP|c++|ip", "priority": "-1"},
        {"regex_features": "EMAIL|.*|rip"},
        {"keywords": " | "},
    )
    records = make_records(
        spark, {"column_name": "Trip", "sample_values": "C++;a@example.com"}, {}
    )
    matches = collect_rows(rules.explain_matches(records, rule_set))
    assert [
        (m["field_id"], m["rule_id"], m["match_rank"], m["matched_by"]) for m in matches
    ] == [
        (1, "R2", 1, ["regex:EMAIL", "regex:rip"]),
        (1, "R1", 2, ["keyword:IP", "keyword:c++", "keyword:ip"]),
    ]


def test_categories_use_first_rule_with_level1_category_or_fall_back_to_last(spark):
    rule_set = make_rule_book(
        spark,
        {"keywords": "aa", "output_category_level2": "first", "minimum_level": "l4"},
        {"keywords": "bb", "output_category_level1": "named", "minimum_level": "L1"},
        {"keywords": "aa", "output_category_level2": "last"},
    )
    records = make_records(spark, {"table_name": "aa"}, {"table_name": "aabb"}, {})
    result_df = rules.apply_rules(records, rule_set).orderBy("field_id")
    actual_df = result_df.select(
        "rule_category_level1", "rule_category_level2", "rule_floor"
    )
    assert actual_df.collect() == [
        ("", "last", None),
        ("named", "", "L1"),
        ("", "", None),
    ]


def test_plain_keyword_boost_requires_whole_word_match_in_name(spark, analyzer):
    records = make_records(
        spark,
        {"column_name": "lateFee"},
        {"column_name": "coffee", "column_comment": "fee", "sample_value": "text_to"},
        {"column_comment": "CONTEXT_TOKENS 提醒号码"},
    )
    hits = boosts.find_keyword_hits(records, analyzer.labels).select(
        "field_id", "keyword", "weight"
    )
    assert sorted(hits.collect()) == [
        (1, "fee", 1.0),
        (3, "text_to", 1.3),
        (3, "提醒号码", 1.6),
    ]


def test_grading_signals_can_only_raise_level(spark, analyzer):
    public_field = {"label_id": "open_listing", "label_confidence": 0.9}
    rows = grade_rows(
        spark,
        analyzer,
        public_field,
        public_field | {"label_id": "reader_name "},
        public_field | {"pattern_hints": "x | looks_like_secret"},
        public_field | {"column_comment": "善本"},
    )
    assert [rows[n]["level"] for n in sorted(rows)] == ["L1", "L3", "L4", "L3"]
    assert rows[3]["matched_rules"] == ["LIB-2"]
    assert (rows[4]["review_causes"], rows[4]["grading_confidence"]) == (
        ["candidate_tag"],
        0.5,
    )
    assert rows[4]["reason"].endswith(
        REASON_TEMPLATES["review_tag"] + REASON_TEMPLATES["review"]
    )


def test_low_confidence_or_explicit_unknown_label_requires_review(spark, analyzer):
    nan = float("nan")
    cases = [
        ("email", 0.55),
        ("email", 0.5499),
        ("email", nan),
        ("unknown", 1),
        ("new", 1),
    ]
    rows = grade_rows(
        spark, analyzer, *({"label_id": x, "label_confidence": c} for x, c in cases)
    )
    assert [rows[n]["requires_review"] for n in sorted(rows)] == [
        False,
        True,
        True,
        True,
        False,
    ]
    assert [rows[n]["grading_confidence"] for n in sorted(rows)] == [
        0.55,
        0.5,
        0,
        0.5,
        1,
    ]


def test_undefined_label_raises_only_without_fallback(spark, analyzer):
    label_rows = [row for row in analyzer.labels.rows if row["label_id"] != "unknown"]
    strict_analyzer = replace(
        analyzer, labels=replace(analyzer.labels, rows=label_rows)
    )
    assert grade_rows(spark, strict_analyzer, {"label_id": "email"})[1]["level"] == "L3"
    with pytest.raises(PySparkException, match="neither unknown nor new"):
        grade_rows(spark, strict_analyzer, {"label_id": "new"})


def test_rules_match_any_single_value_but_not_across_values(spark, analyzer):
    rule_set = make_rule_book(
        spark, *({"keywords": f"<{n}>|aa bb"} for n in range(1, 131))
    )
    matching_values = ["<1>", "<64>", "x<65>x", "<130>", "a@example.com"]
    cells = make_column_values(
        spark, {1: ["12"] * 5000 + matching_values, 2: ["aa", "bb"], 9: ["<1>"]}
    )
    records = make_records(spark, {}, {"sample_value": "<2>"}, {})
    rows = collect_by_key(
        replace(analyzer, book=rule_set).analyze_values(records, count_values(cells))
    )
    assert {key: row["matched_rules"] for key, row in rows.items()} == {
        1: ["R1", "R64", "R65", "R130"],
        2: [],
    }
    assert rows[1]["matched_patterns"] == ["email"]


def test_summaries_rank_invalid_levels_lowest_and_include_empty_levels(spark):
    fields = [("t", "x"), ("t", "L1"), ("t", "L1"), ("u", "x"), ("u", "y")]
    analysis = spark.createDataFrame(
        [
            (n, table, level, False, [], ["b", "a"])
            for n, (table, level) in enumerate(fields)
        ],
        "field_id long, table_name string, level string, requires_review boolean, "
        "risk_tags array<string>, controls array<string>",
    )
    assert sorted(summaries.rollup_by_table(analysis).collect()) == [
        ("t", "L1", 3, 0, 0, 1, [], ["a", "b"]),
        ("u", "y", 2, 0, 0, 4, [], ["a", "b"]),
    ]
    assert collect_by_key(summaries.summarize_levels(analysis), "level").keys() == {
        *"L1 L2 L3 L4 x y".split()
    }
    empty_summary = summaries.summarize_levels(analysis.limit(0))
    assert {tuple(row[2:]) for row in empty_summary.collect()} == {(0,) * 5}
