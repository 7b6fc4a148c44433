"""Tests for audits and roll-ups on small, hand-checkable cases. All values are synthetic."""

from __future__ import annotations

import json
import math

import pytest

from fieldsieve.operators import (
    audits,
    bayes,
    boosts,
    metrics,
    rules,
    scanning,
    summaries,
)
from fieldsieve.operators.features import with_patterns
from fieldsieve.queries.scanning import scan_text_corpora
from fieldsieve.sources.fields import clean_records, read_examples
from fieldsieve.sources.sheets import RuleSet, load_taxonomy
from tests.support import (
    make_timestamp,
    make_column_values,
    make_records,
    make_sheet,
    make_table,
)

CATEGORY = {"output_category_level1": "Net", "output_category_level2": "Peers"}
RULES = [
    {"rule_id": "A", "keywords": "ip|IP", "minimum_level": "L3", "priority": "5"}
    | CATEGORY,
    {"rule_id": "A", "keywords": "peer", "minimum_level": "L3", "priority": "5"},
    {"rule_id": "B", "keywords": "备注", "minimum_level": "", "priority": "9"},
    {"rule_id": "C", "keywords": "never", "minimum_level": "L4"},
    {
        "rule_id": "OFF",
        "keywords": "trip",
        "minimum_level": "L4",
        "enabled": "n",
        "priority": "-1",
    },
    {"rule_id": "ASK", "keywords": "trip|备注", "review_required": "y", "enabled": ""},
    {"rule_id": "LOW", "keywords": "peer", "minimum_level": "L1", "enabled": "no"},
]
FIELDS = [
    {"table_name": "t", "column_name": "peer_ip"},
    {"table_name": "t", "column_name": "trip"},
    {"table_name": "u", "column_comment": "备注", "sample_value": "zip or IP"},
    {"table_name": "u", "column_comment": "备注"},
    {"table_name": "v"},
]


def collect_findings(df) -> set[tuple]:
    rows = [
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in df.collect()
    ]
    assert len(rows) == len(set(rows))
    return set(rows)


def make_review(field_id: int, day: int, **columns) -> dict:
    return {"field_id": field_id, "reviewed_at": make_timestamp(day), **columns}


@pytest.fixture(scope="module")
def sheet(spark):
    return make_sheet(
        spark,
        *({"line_no": str(n), "enabled": "y"} | r for n, r in enumerate(RULES, 1)),
    )


@pytest.fixture(scope="module")
def book(spark, sheet) -> RuleSet:
    return RuleSet.read(spark, sheet)


@pytest.fixture(scope="module")
def records(spark):
    return make_records(spark, *FIELDS)


def test_rules_that_lose_ties_or_have_no_level_are_not_decisive(records, book):
    assert collect_findings(audits.rule_coverage(records, book)) == {
        (1, "A", 3, 2, 2, 1, 2),
        (2, "A", 1, 1, 0, 0, 0),
        (3, "B", 2, 1, 2, 1, 0),
        (4, "C", 0, 0, 0, 0, 0),
    }


def test_keyword_counts_as_embedded_only_without_a_whole_word_match(records, book):
    assert collect_findings(audits.keyword_overmatch(records, book)) == {
        (1, "ip", "A", 3, 1, 1),
        (2, "peer", "A", 1, 0, 0),
        (3, "备注", "B", 2, 0, 0),
        (4, "never", "C", 0, 0, 0),
    }


def test_disabled_rule_is_reported_only_if_minimum_level_or_review_flag_changes(
    spark, records, sheet
):
    all_rules = RuleSet.read(spark, sheet, include_disabled=True)
    assert collect_findings(audits.disabled_rule_impact(records, all_rules)) == {
        (2, "L3", "L4", False, True, ("ASK", "OFF")),
        (3, "L3", "L3", False, True, ("ASK",)),
        (4, None, None, False, True, ("ASK",)),
    }


def test_rule_comparison_groups_by_rule_id(spark, records, book):
    reviews = [
        make_review(1, 2, rule_ids="C"),
        make_review(1, 2, rule_ids=" A |A|a"),
        make_review(1, 1, rule_ids="B"),
        make_review(3, 1, rule_ids="B|OFF"),
        make_review(99, 1, rule_ids="C|X"),
    ]
    reviewed_df = audits.with_latest_review(
        records, make_table(spark, "field_reviews", reviews)
    )
    assert collect_findings(audits.compare_rules(reviewed_df, book)) == {
        ("A", True, 1, 2, 1, 0.5, 1.0),
        ("B", True, 1, 1, 1, 1.0, 1.0),
        ("C", True, 0, 0, 0, 0.0, 0.0),
        ("a", False, 1, 0, 0, 0.0, 0.0),
        ("OFF", False, 1, 0, 0, 0.0, 0.0),
    }


def test_levels_are_compared_with_the_latest_review(spark):
    analysis_df = spark.createDataFrame(
        [
            (1, "L2", False),
            (2, "L2", True),
            (3, "L4", False),
            (4, "L1", False),
            (5, "L1", False),
        ],
        "field_id long, level string, requires_review boolean",
    )
    reviews = [
        make_review(1, 1, suggested_level="L2"),
        make_review(1, 1, suggested_level=" l3", need_manual_review="是"),
        make_review(2, 1, suggested_level="L3", need_manual_review="y"),
        make_review(3, 1, suggested_level="L1", need_manual_review="?"),
        make_review(4, 1, suggested_level="L5"),
        make_review(5, 1, suggested_level="L1"),
        make_review(99, 1, suggested_level="L4"),
    ]
    reviewed_df = audits.with_latest_review(
        analysis_df, make_table(spark, "field_reviews", reviews)
    )
    assert collect_findings(audits.compare_levels(reviewed_df)) == {
        ("L3", "L2", "under", 2, 1),
        ("L1", "L4", "over", 1, 0),
        ("invalid", "L1", "unrated", 1, 0),
        ("L1", "L1", "agree", 1, 0),
    }


def test_taxonomy_rollup_keeps_last_duplicate_and_empty_categories(
    spark, records, book
):
    rows = [("Net", "Peers", "L1"), (" Net", "Peers ", "L4"), ("Net", "Unused", None)]
    column_names = ["category_level1", "category_level2", "default_level"]
    taxonomy = load_taxonomy(
        make_sheet(spark, *(dict(zip(column_names, row)) for row in rows))
    )
    assert collect_findings(
        summaries.rollup_by_taxonomy(rules.apply_rules(records, book), taxonomy)
    ) == {
        ("Net", "Peers", True, "L4", 3, 3),
        ("Net", "Unused", True, "", 0, 0),
        ("", "", False, None, 2, 0),
    }


def test_reports_sensitive_formats_missing_from_the_catalog_entry(spark, book):
    email = "a@example.com"
    rule_results_df = rules.apply_rules(
        make_records(spark, FIELDS[0], {"sample_value": email}), book
    )
    values = {1: [email] * 3 + ["x", "192.0.2.1", None], 2: [email], 9: [email, "x"]}
    assert collect_findings(
        scanning.find_undeclared_sensitive_formats(
            make_column_values(spark, values), rule_results_df
        )
    ) == {
        (1, "email", True, 3, 5, 0.6, True, "L3"),
        (9, "email", False, 1, 2, 0.5, False, None),
    }


def test_conflict_with_a_blank_label_counts_only_against_the_blank(spark, analyzer):
    examples = [
        ("a", " email"),
        ("a", "email"),
        ("a", "Email"),
        ("b", "email"),
        ("b", None),
        ("c", ""),
    ]
    examples_df = make_table(
        spark,
        "labeled_fields",
        [{"column_name": c, "label_id": x} for c, x in examples],
    )
    assert collect_findings(
        audits.audit_labels(
            clean_records(read_examples(spark, examples_df)), analyzer.labels
        )
    ) == {
        ("email", 3, True, True, True, 2),
        ("Email", 1, True, False, False, 1),
        ("", 2, False, False, False, 1),
    }


def test_top_terms_break_ties_in_code_point_order(spark):
    examples = [("x", "bb"), ("x", "aa"), ("x", "cc"), ("x", "cc"), ("y", "bb")]
    model = bayes.fit(
        make_sheet(
            spark, *({"label": label, "feature_text": text} for label, text in examples)
        )
    )
    top_terms = sorted(bayes.get_top_terms(model, count=2).collect())
    assert [row[:3] for row in top_terms] == [
        ("x", 1, "cc"),
        ("x", 2, "aa"),
        ("y", 1, "bb"),
    ]
    assert top_terms[0][3:] == pytest.approx((2, math.log(2.05 / 4.15), 1))
    assert top_terms[2][3:] == pytest.approx((1, math.log(1.05 / 1.15), 0.5))


def test_formats_boost_labels_missing_from_the_label_catalog(spark, analyzer):
    fields = [
        {"column_name": "mail_mailbox", "sample_value": "a@example.com"},
        {"data_type": "sk-"},
        {},
    ]
    assert collect_findings(
        boosts.compute_label_boosts(
            with_patterns(make_records(spark, *fields)), analyzer.labels
        )
    ) == {
        (1, "email", 2.0, 1.4, 3.4),
        (2, "auth_token", 0.0, 1.4, 1.4),
        (2, "password", 0.0, 0.6, 0.6),
    }


def test_confidence_at_the_threshold_is_accepted(spark):
    predictions_df = spark.createDataFrame(
        [("a", "a", 0.55), ("a", "b", 0.55), ("a", "b", 0.5499), ("a", "a", 0.9)],
        "expected_label string, predicted_label string, confidence double",
    )
    assert collect_findings(
        metrics.sweep_review_thresholds(predictions_df, [5, 55, 60, 95])
    ) == {
        (5, 0, 4, 0, 2, 0.5),
        (55, 1, 3, 1, 1, 2 / 3),
        (60, 3, 1, 2, 0, 1.0),
        (95, 4, 0, 2, 0, None),
    }


def test_obligations_are_counted_once_per_field_and_kind(spark):
    analysis_df = spark.createDataFrame(
        [
            ("t", "L4", True, ["mask", "mask"], ["law"], ["mask"]),
            ("t", "L3", False, ["mask"], [], []),
            ("", "L4", False, ["mask", "Mask"], [], []),
            ("u", "L4", True, [], [], []),
        ],
        "table_name string, level string, requires_review boolean, controls array<string>, "
        "legal_basis array<string>, risk_tags array<string>",
    )
    assert collect_findings(summaries.count_obligations(analysis_df)) == {
        ("control", "mask", 3, 2, 2, 1),
        ("control", "Mask", 1, 1, 1, 0),
        ("legal_basis", "law", 1, 1, 1, 1),
        ("risk_tag", "mask", 1, 1, 1, 1),
    }


def test_corpus_scan_counts_matching_texts_not_occurrences(spark, tmp_path):
    two_emails = "a@example.com b@example.com"
    tables = {
        "documents": [
            {"source": "s", "text": text}
            for text in (two_emails, two_emails, None, "plain")
        ],
        "pages": [{"html": '<a href="https://example.org">'}],
        "conversations": [
            {"role": None, "text": "192.0.2.1"},
            {"role": "", "text": "hello"},
        ],
    }
    for name, rows in tables.items():
        make_sheet(spark, *rows).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = collect_findings(scan_text_corpora(spark, str(tmp_path)))
    assert len(rows) == 3 * 13
    assert {row for row in rows if row[4]} == {
        ("documents", "s", "email", 4, 2, 0.5),
        ("pages", "", "url", 1, 1, 1.0),
        ("conversations", "", "ip_address", 2, 1, 0.5),
    }
